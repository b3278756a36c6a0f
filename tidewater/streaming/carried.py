"""Word state that streams carry from batch to batch in their checkpoints.

Each stream holds one row for a word and batch: ``word``, ``batch_id``, ``cnt`` and
``ts``, the start of the batch, in the order of batches. The watermark tells how
far the batches have come, so words without new tokens get their turn too: their
totals are repeated, their windows empty, or their state is deleted. A row without
a word only moves the watermark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.config import BATCH_SECONDS, ORIGIN_US, SLIDE_SECONDS, WINDOW_SECONDS
from tidewater.functions.time import batch_start

# Groups of words with one state. A large vocabulary needs more of them; a
# checkpoint can only go on with the number that it began with.
BUCKETS = 64

BATCH_MS = BATCH_SECONDS * 1000
ORIGIN_MS = ORIGIN_US // 1000

SPANS = "word string, first_batch long, last_batch long, total long"
LIVES = "batch_id long, word string, total long, life_start long"
WINDOWS = "word string, window_idx long, cnt long"


def with_time(batch_counts: DataFrame, ends: DataFrame) -> DataFrame:
    """Per-batch counts as these streams need them: with the start of the batch,
    and up to the last ``batch_id`` of ``ends``, be there a word or not."""
    last = ends.agg(F.max("batch_id").alias("batch_id")).where("batch_id is not null")
    rows = batch_counts.select("word", "batch_id", "cnt").unionByName(
        last.select(F.lit(None).cast("string").alias("word"), "batch_id", F.lit(0).cast("long").alias("cnt"))
    )
    return rows.withColumn("ts", batch_start("batch_id", BATCH_SECONDS))


def _start_ms(batch: int) -> int:
    return ORIGIN_MS + batch * BATCH_MS


def _by_word(counts: DataFrame, each: Callable, output: str, held: str) -> DataFrame:
    """Run ``each(word, rows, held, done)`` for words with new rows, and for those
    whose time has come.

    ``rows`` are (batch, count) pairs, ``held`` the state or None, and ``done``
    the last batch that is known to be over, given where ``rows`` is empty. It
    returns output rows, the new state (None: delete it) and the batch that must
    be over before the word's next turn. Words share a state by buckets, as
    calling Python for one word takes far longer than its work.
    """
    names = [column.split()[0] for column in output.split(", ")]
    columns = ["word string", "wait long", *held.split(", ")]
    state_schema = ", ".join(f"{name} array<{kind}>" for name, kind in (c.split() for c in columns))

    def call(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        words = {word: (wait, tuple(own)) for word, wait, *own in zip(*state.get)} if state.exists else {}
        new = defaultdict(list)
        if not state.hasTimedOut:
            for frame in frames:
                for word, batch, count in zip(frame["word"], frame["batch_id"].tolist(), frame["cnt"].tolist()):
                    if word is not None:
                        new[word].append((batch, count))
        done = (state.getCurrentWatermarkMs() - ORIGIN_MS) // BATCH_MS
        found = []
        for word in [*new, *(w for w, (wait, _) in words.items() if wait <= done and w not in new)]:
            rows, own = sorted(new.get(word, ())), words.pop(word)[1] if word in words else None
            out, own, wait = each(word, rows, own, None if rows else done)
            found += out
            if own is not None:
                words[word] = wait, own
        if words:
            state.update(tuple(map(list, zip(*((word, wait, *own) for word, (wait, own) in words.items())))))
            state.setTimeoutTimestamp(_start_ms(min(wait for wait, _ in words.values())) - 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame(found, columns=names)

    watched = counts.withWatermark("ts", "0 seconds").withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(BUCKETS)))
    return watched.groupBy("bucket").applyInPandasWithState(
        call, output, state_schema, "append", GroupStateTimeout.EventTimeTimeout
    )


def total_spans(counts: DataFrame) -> DataFrame:
    """Every word's running total after every batch, as spans of batches with the
    same total. No word ever leaves."""

    def each(word, rows, held, done):
        total, upto = held or (0, None)
        found = []
        for batch, count in rows:
            if upto is not None and batch > upto + 1:
                found.append((word, upto + 1, batch - 1, total))
            total, upto = total + count, batch
            found.append((word, batch, batch, total))
        if not rows:
            found.append((word, upto + 1, done, total))
            upto = done
        return found, (total, upto), upto + 1

    return _by_word(counts, each, SPANS, "total long, upto long")


def snapshots(spans: DataFrame) -> DataFrame:
    """One row for each word and batch of the spans, from the first batch on."""
    batches = F.sequence(F.greatest("first_batch", F.lit(0)), F.col("last_batch"))
    return spans.where("last_batch >= 0").select(F.explode(batches).alias("batch_id"), "word", "total")


def expiring_totals(counts: DataFrame, idle_batches: int) -> DataFrame:
    """A word's running total in each batch that has it, and the batch in which
    it started. After ``idle_batches`` batches without it, its state is deleted
    and its total starts anew."""

    def each(word, rows, held, done):
        if not rows:
            return [], None, None
        total, life_start, last = held or (0, None, None)
        found = []
        for batch, count in rows:
            if last is None or batch - last > idle_batches:
                total, life_start = 0, batch
            total, last = total + count, batch
            found.append((batch, word, total, life_start))
        return found, (total, life_start, last), last + idle_batches

    return _by_word(counts, each, LIVES, "total long, life_start long, last long")


def window_counts(counts: DataFrame, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    """A word's count in each window that has it, kept up to date by adding the
    batches that enter and subtracting those that leave.

    The state holds the batches that are in a window yet to come; a word without
    any has no state. Windows are numbered by their ends, in slides after the
    origin.
    """
    per_window, per_slide = length // BATCH_SECONDS, slide // BATCH_SECONDS

    def each(word, rows, held, done):
        batches, sizes, entered, cnt, window = held or ([], [], 0, 0, None)
        ring = [*zip(batches, sizes), *rows]
        over = rows[-1][0] if rows else done
        found = []
        while ring:
            if entered == 0:  # go on with the first window that holds the next batch
                first = -(-(ring[0][0] + 1) // per_slide)
                window = first if window is None else max(window, first)
            end = window * per_slide
            if end - 1 > over:
                break
            while entered < len(ring) and ring[entered][0] < end:
                cnt, entered = cnt + ring[entered][1], entered + 1
            while ring and ring[0][0] < end - per_window:
                cnt, entered, ring = cnt - ring[0][1], entered - 1, ring[1:]
            if cnt > 0:
                found.append((word, window, cnt))
            window += 1
        if not ring:
            return found, None, None
        return found, ([b for b, _ in ring], [c for _, c in ring], entered, cnt, window), window * per_slide - 1

    held = "batches array<long>, sizes array<long>, entered long, cnt long, next_window long"
    return _by_word(counts, each, WINDOWS, held)
