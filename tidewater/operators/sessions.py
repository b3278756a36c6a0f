"""Gap-based sessions per key that survive a key holding a large share of rows.

Records are first sessionized inside (key, time slice) groups, which bounds any
one task by a slice of one key. The per-slice sessions (few rows per slice)
are then chained across slices: a slice session continues the previous one
when its first record is less than ``gap`` after the previous last record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import floor_div


def gap_sessions(
    records: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    sums: list[str] | None = None,
    slice_seconds: int = 60,
) -> DataFrame:
    """One row per session: key, session_start (first ts), session_end (last
    ts + gap), records and the sum of each column in ``sums``."""
    sums = list(sums or [])
    gap_us = gap_seconds * 1_000_000
    r = records.select(
        key, F.unix_micros(ts).alias("_t"), *sums
    ).withColumn("_slice", floor_div(F.col("_t"), slice_seconds * 1_000_000))
    w = Window.partitionBy(key, "_slice").orderBy("_t")
    local = r.withColumn(
        "_new",
        F.when(
            F.lag("_t").over(w).isNull() | ((F.col("_t") - F.lag("_t").over(w)) >= gap_us), 1
        ).otherwise(0),
    ).withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = local.groupBy(key, "_slice", "_sid").agg(
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.count(F.lit(1)).alias("records"),
        *[F.sum(c).alias(c) for c in sums],
    )
    kw = Window.partitionBy(key).orderBy("_first")
    chained = pieces.withColumn(
        "_new",
        F.when(
            F.lag("_last").over(kw).isNull()
            | ((F.col("_first") - F.lag("_last").over(kw)) >= gap_us),
            1,
        ).otherwise(0),
    ).withColumn("_session", F.sum("_new").over(kw.rowsBetween(Window.unboundedPreceding, 0)))
    return chained.groupBy(key, "_session").agg(
        F.timestamp_micros(F.min("_first")).alias("session_start"),
        F.timestamp_micros(F.max("_last") + F.lit(gap_us)).alias("session_end"),
        F.sum("records").cast("bigint").alias("records"),
        *[F.sum(c).cast("bigint").alias(c) for c in sums],
    ).drop("_session")
