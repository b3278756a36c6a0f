"""Sliding windows aligned so they end at multiples of the slide after the origin.

With 3 s batches, a 9 s length and a 6 s slide, windows end at 6, 12, 18 ... s
and hold batches {0, 1}, {1, 2, 3}, {3, 4, 5} ...: the first window is partial
and odd batches fall in two windows. Windows are identified by an index ``k``
(the window ends ``k * slide`` after the origin); start and end timestamps are
added at the end.

Three plans give the same counts:

* ``window_counts``: copy every token into its windows, then count (plain);
* ``fused_window_counts``: count per batch first, then add batch counts into
  windows, which shuffles far fewer rows;
* ``incremental_window_counts``: carry each word's count from window to
  window, adding entering batches and subtracting leaving ones.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import BATCH_SECONDS, SLIDE_SECONDS, WINDOW_SECONDS
from tidewater.functions.time import _origin_us, floor_div, window_end_indexes


def add_window_bounds(
    df: DataFrame,
    slide: int = SLIDE_SECONDS,
    length: int = WINDOW_SECONDS,
    origin: datetime | int | None = None,
    index: str = "window_idx",
    with_start: bool = True,
) -> DataFrame:
    """Turn a window index into ``window_start`` / ``window_end`` timestamps."""
    o = F.lit(_origin_us(origin))
    end_us = o + F.col(index) * F.lit(slide * 1_000_000)
    out = df.withColumn("window_end", F.timestamp_micros(end_us))
    if with_start:
        out = out.withColumn(
            "window_start", F.timestamp_micros(end_us - F.lit(length * 1_000_000))
        )
    return out


def explode_windows(
    df: DataFrame,
    batch: str = "batch_id",
    batch_seconds: int = BATCH_SECONDS,
    length: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
    index: str = "window_idx",
) -> DataFrame:
    """One copy of each row per window holding its batch."""
    return df.withColumn(
        index, F.explode(window_end_indexes(batch, batch_seconds, length, slide))
    )


def window_rows(
    tokens: DataFrame,
    batch: str = "batch_id",
    batch_seconds: int = BATCH_SECONDS,
    length: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
    origin: datetime | int | None = None,
) -> DataFrame:
    """Every row inside each window, unaggregated."""
    rows = explode_windows(tokens, batch, batch_seconds, length, slide)
    return add_window_bounds(rows, slide, length, origin)


def window_counts(
    tokens: DataFrame,
    word: str = "word",
    batch: str = "batch_id",
    batch_seconds: int = BATCH_SECONDS,
    length: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
    origin: datetime | int | None = None,
) -> DataFrame:
    """Plain windowed count: copy tokens into windows, then count per word."""
    rows = explode_windows(tokens.select(batch, word), batch, batch_seconds, length, slide)
    counts = rows.groupBy("window_idx", word).agg(F.count(F.lit(1)).alias("cnt"))
    return _finish(counts, word, slide, length, origin)


def fused_window_counts(
    batch_counts: DataFrame,
    word: str = "word",
    batch: str = "batch_id",
    cnt: str = "cnt",
    batch_seconds: int = BATCH_SECONDS,
    length: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
    origin: datetime | int | None = None,
) -> DataFrame:
    """Windowed count from per-batch counts (reduce first, then window)."""
    rows = explode_windows(batch_counts, batch, batch_seconds, length, slide)
    counts = rows.groupBy("window_idx", word).agg(F.sum(cnt).cast("bigint").alias("cnt"))
    return _finish(counts, word, slide, length, origin)


def _finish(counts, word, slide, length, origin):
    out = add_window_bounds(counts, slide, length, origin)
    return out.select("window_start", "window_end", word, "cnt")


def incremental_window_deltas(
    batch_counts: DataFrame,
    word: str = "word",
    batch: str = "batch_id",
    cnt: str = "cnt",
    batch_seconds: int = BATCH_SECONDS,
    length: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
    state_partitions: int | None = None,
) -> DataFrame:
    """Per word, the window count after every change, with the window range it
    holds for: ``(word, window_idx, next_idx, cnt, rows)``.

    A batch enters at the first window holding it and leaves after the last;
    its count is added on entry and subtracted on exit. ``rows`` tracks how many
    batch entries are inside, so a signed measure summing to 0 is not mistaken
    for a departed key. ``state_partitions`` hash-partitions the word state.
    """
    start = F.col(batch) * F.lit(batch_seconds)
    enter = -floor_div(-(start + F.lit(batch_seconds)), slide)
    leave = floor_div(start + F.lit(length), slide) + 1
    deltas = batch_counts.select(
        word,
        F.explode(
            F.array(
                F.struct(enter.alias("w"), F.col(cnt).cast("bigint").alias("d"), F.lit(1).alias("r")),
                F.struct(leave.alias("w"), (-F.col(cnt)).cast("bigint").alias("d"), F.lit(-1).alias("r")),
            )
        ).alias("e"),
    ).select(word, F.col("e.w").alias("window_idx"), F.col("e.d").alias("d"), F.col("e.r").alias("r"))
    changes = deltas.groupBy(word, "window_idx").agg(
        F.sum("d").alias("d"), F.sum("r").alias("r")
    )
    if state_partitions:
        changes = changes.repartition(state_partitions, word)
    w = Window.partitionBy(word).orderBy("window_idx")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        word,
        "window_idx",
        F.lead("window_idx").over(w).alias("next_idx"),
        F.sum("d").over(running).alias("cnt"),
        F.sum("r").over(running).alias("rows"),
    )


def incremental_window_counts(
    batch_counts: DataFrame,
    word: str = "word",
    batch: str = "batch_id",
    cnt: str = "cnt",
    batch_seconds: int = BATCH_SECONDS,
    length: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
    origin: datetime | int | None = None,
    state_partitions: int | None = None,
    keep_departed: bool = False,
    last_window: int | None = None,
) -> DataFrame:
    """Windowed counts kept by adding entering and subtracting leaving batches.

    Without ``keep_departed`` words whose count fell to zero are removed (the
    ``cnt > 0`` filter). With it, a word stays in every later window up to
    ``last_window`` (default: the last window holding any token) with count 0.
    """
    changes = incremental_window_deltas(
        batch_counts, word, batch, cnt, batch_seconds, length, slide, state_partitions
    )
    if keep_departed:
        if last_window is None:
            last_idx = (
                batch_counts.agg(F.max(batch).alias("b"))
                .select(F.element_at(window_end_indexes("b", batch_seconds, length, slide), -1))
                .scalar()
            )
        else:
            last_idx = F.lit(last_window)
        upto = F.least(F.coalesce(F.col("next_idx") - 1, last_idx), last_idx)
        live = changes.where(F.col("window_idx") <= last_idx)
    else:
        upto = F.col("next_idx") - 1
        live = changes.where((F.col("rows") > 0) & (F.col("cnt") > 0))
    spans = live.withColumn("window_idx", F.explode(F.sequence("window_idx", upto)))
    out = add_window_bounds(spans, slide, length, origin)
    return out.select("window_start", "window_end", word, F.col("cnt").cast("bigint").alias("cnt"))
