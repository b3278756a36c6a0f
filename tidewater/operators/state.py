"""Keyed state carried across batches, in table form.

Every operator first reduces to one row per (key, batch), so a key's ordered
history has at most one row per batch and a hot key costs no more than any
other; the carried state is then a window function over that short history, or
a user function's state in a stream's checkpoint.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.functions.time import floor_div


def running_totals_changed(
    batch_counts: DataFrame,
    key: str = "word",
    batch: str = "batch_id",
    cnt: str = "cnt",
    total: str = "total",
) -> DataFrame:
    """Running total per key, emitted only in batches where the key occurs."""
    w = Window.partitionBy(key).orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    return batch_counts.select(batch, key, F.sum(cnt).over(w).cast("bigint").alias(total))


def running_totals_snapshot(
    batch_counts: DataFrame,
    last_batch,
    key: str = "word",
    batch: str = "batch_id",
    cnt: str = "cnt",
    total: str = "total",
) -> DataFrame:
    """Full snapshot after every batch: each known key's total in every batch
    from its first occurrence to ``last_batch`` (a Column or int), idle keys
    included and none expiring.

    Each change is carried forward to the key's next change, so the work is
    proportional to the output rows.
    """
    last = last_batch if not isinstance(last_batch, int) else F.lit(last_batch)
    w = Window.partitionBy(key).orderBy(batch)
    changes = batch_counts.select(
        key,
        batch,
        F.sum(cnt).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(total),
        F.lead(batch).over(w).alias("_next"),
    )
    upto = F.coalesce(F.col("_next") - 1, last)
    return changes.select(
        F.explode(F.sequence(F.col(batch), upto)).alias(batch),
        key,
        F.col(total).cast("bigint").alias(total),
    )


def running_totals_with_expiry(
    batch_counts: DataFrame,
    idle_batches: int = 100,
    key: str = "word",
    batch: str = "batch_id",
    cnt: str = "cnt",
) -> DataFrame:
    """Running totals whose state is dropped after ``idle_batches`` batches
    without the key; a returning key starts a new life at zero."""
    w = Window.partitionBy(key).orderBy(batch)
    marked = batch_counts.withColumn(
        "_new",
        F.when(
            F.lag(batch).over(w).isNull()
            | ((F.col(batch) - F.lag(batch).over(w)) > idle_batches),
            1,
        ).otherwise(0),
    ).withColumn("_life", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    lw = Window.partitionBy(key, "_life").orderBy(batch)
    return marked.select(
        batch,
        key,
        F.sum(cnt).over(lw.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("total"),
        F.min(batch).over(Window.partitionBy(key, "_life")).cast("bigint").alias("life_start"),
    )


def decayed_scores(
    batch_counts: DataFrame,
    decay: float = 0.5,
    key: str = "word",
    batch: str = "batch_id",
    cnt: str = "cnt",
) -> DataFrame:
    """``score(b) = decay * score(b - 1) + cnt(b)``, emitted for batches where
    the key occurs; ``decay`` lies between 0 and 1.

    Counts weigh ``decay ** -batch`` within a block of batches, whose length
    keeps that in a double's range. The block before is carried over; what is
    older has decayed below the last digit of any score.
    """
    size = int(-480 / math.log2(decay))
    block = floor_div(F.col(batch), size)
    at = (F.col(batch) - F.col("_block") * size).cast("double")
    so_far = Window.partitionBy(key, "_block").orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    block_before = Window.partitionBy(key).orderBy("_block").rangeBetween(-1, -1)
    weighted = batch_counts.withColumn("_block", block).withColumn("_own", F.col(cnt) * F.pow(F.lit(1 / decay), at))
    carried = F.coalesce(F.sum("_own").over(block_before), F.lit(0.0)) * decay**size
    return weighted.select(
        batch, key, ((F.sum("_own").over(so_far) + carried) * F.pow(F.lit(decay), at)).alias("score")
    )


def keyed_state(
    rows: DataFrame,
    key: str,
    update: Callable[[object, pd.DataFrame, tuple | None], tuple[pd.DataFrame, tuple]],
    output: str,
    held: str,
) -> DataFrame:
    """A user function over the keys of a stream, with a state for each key.

    ``update`` gets a key, its new rows and its state (None at first), and
    returns rows of schema ``output`` and the new state, of schema ``held``.
    Spark keeps the state in the query's checkpoint.
    """

    def each(keys: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        out, new = update(keys[0], pd.concat(list(frames)), state.get if state.exists else None)
        state.update(new)
        yield out

    return rows.groupBy(key).applyInPandasWithState(each, output, held, "append", GroupStateTimeout.NoTimeout)
