"""Bounded-memory summaries: distinct counts, heavy hitters, frequencies and
quantiles.

All summaries are mergeable, so they are built per batch (and per partition)
and merged into windows instead of rescanning raw rows.

* Distinct counts use Spark's HLL sketches (``hll_sketch_agg``): a fixed
  register array per group, exact for small sets and about 0.8 % standard
  error at ``lg_k = 14``.
* Heavy hitters use Misra-Gries summaries of ``k`` counters per batch, merged
  into windows; a merged summary undercounts each word by at most
  ``N / (k + 1)``.
* Frequencies use a count-min sketch of ``depth x width`` counters per batch,
  built with Spark's own hashing and aggregation; it never undercounts.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna).
"""

from __future__ import annotations

import math
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.config import BATCH_SECONDS, SLIDE_SECONDS, WINDOW_SECONDS
from tidewater.operators.windows import add_window_bounds, explode_windows


# ---------------------------------------------------------------- distinct


def sketch_input(value: str) -> "F.Column":
    """A never-empty, one-to-one form of a string or binary value for HLL
    sketches, which skip empty inputs (the empty token is a word)."""
    c = F.col(value)
    return F.concat(F.lit(bytearray(b"\x01")), c.cast("binary"))


def batch_hll(
    rows: DataFrame, groups: list[str], value: str, lg_k: int = 14, out: str = "sketch"
) -> DataFrame:
    """One HLL sketch of ``value`` per group."""
    return rows.groupBy(*groups).agg(F.hll_sketch_agg(sketch_input(value), lg_k).alias(out))


def distinct_per_window(
    batch_sketches: DataFrame,
    batch: str = "batch_id",
    sketch: str = "sketch",
    batch_seconds: int = BATCH_SECONDS,
    length: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
) -> DataFrame:
    """Estimated distinct values per window from per-batch sketches."""
    per_window = explode_windows(batch_sketches, batch, batch_seconds, length, slide).groupBy(
        "window_idx"
    ).agg(F.hll_union_agg(sketch, True).alias(sketch))
    out = add_window_bounds(per_window, slide, length)
    return out.select(
        "window_start", "window_end", F.hll_sketch_estimate(sketch).cast("bigint").alias("est_distinct")
    )


# ---------------------------------------------------------------- heavy hitters


def misra_gries_prune(counters: DataFrame, group: str, item: str, est: str, k: int) -> DataFrame:
    """Reduce each group's counters to at most ``k`` (Misra-Gries merge step):
    subtract the (k+1)-th largest counter from all and keep the positive ones.

    Summing the counters of several summaries and pruning gives a summary of
    their union whose estimates fall short of the true counts by at most
    ``N / (k + 1)``, N being the union's total weight.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(group).orderBy(F.col(est).desc())
    ranked = counters.withColumn("_rn", F.row_number().over(w))
    cut = F.max(F.when(F.col("_rn") == k + 1, F.col(est))).over(Window.partitionBy(group))
    return (
        ranked.where(F.col("_rn") <= k)
        .withColumn(est, F.col(est) - F.coalesce(cut, F.lit(0)))
        .where(F.col(est) > 0)
        .drop("_rn")
    )


def heavy_hitters_per_window(
    tokens: DataFrame,
    share: float = 0.01,
    k: int = 4000,
    batch: str = "batch_id",
    word: str = "word",
    batch_seconds: int = BATCH_SECONDS,
    length: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
) -> DataFrame:
    """Words holding at least ``share`` of a window's tokens, with estimates.

    Per-batch counts (partial aggregation) are pruned to ``k``-counter
    Misra-Gries summaries, summaries of a window's batches are summed and
    pruned again, so each window keeps at most ``k`` counters. A word is
    reported when ``est + N / (k + 1) >= share * N``: no true heavy hitter is
    missed, and the reported estimate (the midpoint of the interval) is within
    ``N / (2 (k + 1))`` of the count.
    """
    counts = tokens.groupBy(batch, word).agg(F.count(F.lit(1)).alias("est"))
    summaries = misra_gries_prune(counts, batch, word, "est", k)
    totals = counts.groupBy(batch).agg(F.sum("est").alias("n"))
    win_sum = explode_windows(summaries, batch, batch_seconds, length, slide).groupBy(
        "window_idx", word
    ).agg(F.sum("est").alias("est"))
    merged = misra_gries_prune(win_sum, "window_idx", word, "est", k)
    win_tot = explode_windows(totals, batch, batch_seconds, length, slide).groupBy(
        "window_idx"
    ).agg(F.sum("n").alias("n"))
    slack = F.col("n") / F.lit(k + 1)
    out = merged.join(win_tot, "window_idx").where(
        F.col("est") + slack >= F.lit(share) * F.col("n")
    ).withColumn("est_cnt", F.round(F.col("est") + slack / 2).cast("bigint"))
    out = add_window_bounds(out, slide, length, with_start=False)
    return out.select("window_end", word, "est_cnt")


# ---------------------------------------------------------------- frequencies


def count_min_estimates(
    tokens: DataFrame,
    epsilon: float = 0.001,
    delta: float = 0.01,
    batch: str = "batch_id",
    word: str = "word",
) -> DataFrame:
    """Per (batch, word) present in the batch, a count-min estimate.

    The sketch has ``ceil(e / epsilon)`` columns and ``ceil(ln(1 / delta))``
    rows of counters per batch; an estimate is never below the true count and
    exceeds it by more than ``epsilon * N`` with probability at most ``delta``.
    """
    width = int(math.ceil(math.e / epsilon))
    depth = int(math.ceil(math.log(1.0 / delta)))
    rows = F.array(*[F.lit(i) for i in range(depth)])
    cells = tokens.select(batch, word, F.explode(rows).alias("_row")).withColumn(
        "_cell", F.pmod(F.xxhash64(F.col("_row"), F.col(word)), F.lit(width))
    )
    sketch = cells.groupBy(batch, "_row", "_cell").agg(F.count(F.lit(1)).alias("_c"))
    present = tokens.select(batch, word).distinct()
    probes = present.select(batch, word, F.explode(rows).alias("_row")).withColumn(
        "_cell", F.pmod(F.xxhash64(F.col("_row"), F.col(word)), F.lit(width))
    )
    # There is a sketch for every batch, so all of them together are not small,
    # however few bytes the tokens come from: broadcasting them would fill the driver.
    return probes.join(sketch.hint("merge"), [batch, "_row", "_cell"]).groupBy(batch, word).agg(
        F.min("_c").cast("bigint").alias("est_cnt")
    )


# ---------------------------------------------------------------- quantiles


def approx_quantiles(
    rows: DataFrame,
    group: str,
    value: str,
    qs: tuple[float, ...] = (0.5, 0.9, 0.99),
    names: tuple[str, ...] = ("q50", "q90", "q99"),
    accuracy: int = 10_000,
) -> DataFrame:
    """Row count and approximate quantiles of ``value`` per group."""
    agg = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(value, list(qs), accuracy).alias("_q"),
    )
    return agg.select(
        group, "lines", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)]
    )
