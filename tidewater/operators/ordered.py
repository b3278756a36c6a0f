"""Order-dependent operators that stay parallel when one group is huge.

A running maximum over a whole log partition would put the partition in a
single task. Instead rows are cut into fixed offset ranges: each range computes
its own running maximum, the per-range maxima (one row per range) are combined
into a prefix maximum, and the two are merged. No task ever holds more than
one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import floor_div


def prior_max(
    df: DataFrame,
    groups: list[str],
    order: str,
    value: str,
    out: str = "prior_max",
    bucket_size: int = 100_000,
) -> DataFrame:
    """Add the largest ``value`` among rows of the same group with a smaller
    ``order`` (null for the first row). ``order`` must be unique per group."""
    b = df.withColumn("_bucket", floor_div(F.col(order), bucket_size))
    in_bucket = Window.partitionBy(*groups, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = b.withColumn("_local", F.max(value).over(in_bucket))
    bucket_max = b.groupBy(*groups, "_bucket").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = bucket_max.select(
        *groups, "_bucket", F.max("_bmax").over(before).alias("_carry")
    )
    return (
        local.join(carried, [*groups, "_bucket"], "left")
        .withColumn(out, F.greatest("_local", "_carry"))
        .drop("_bucket", "_local", "_carry")
    )


def global_position(df: DataFrame, time: str, tie: str, out: str = "position", slice_us: int = 100_000) -> DataFrame:
    """1-based position of every row in the order of ``time``, then ``tie``.

    Rows are numbered inside short slices of time, on top of the number of rows
    in earlier slices (one row per slice), so no task sees the whole table.
    """
    sliced = df.withColumn("_slice", floor_div(F.unix_micros(time), slice_us))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n")).select(
        "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy("_slice").orderBy(time, tie))
    return sliced.withColumn("_within", within).join(before, "_slice").withColumn(
        out, F.col("_before") + F.col("_within")
    ).drop("_slice", "_within", "_before")
