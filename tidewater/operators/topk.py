"""Top-k with ties kept.

``rank = 1 + number of rows with a larger count`` is SQL ``rank()``. For a
global top-k a single-partition window is avoided: the k-th largest count is
found with a distributed top-k (``limit`` after ``orderBy`` plans as a partial
top-k per partition), and only rows at or above it are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    counts: DataFrame, group: str, cnt: str, k: int, rank: str = "rank"
) -> DataFrame:
    """Rows whose rank within their group is at most ``k``."""
    w = Window.partitionBy(group).orderBy(F.col(cnt).desc())
    return counts.withColumn(rank, F.rank().over(w).cast("int")).where(F.col(rank) <= k)


def top_k_overall(counts: DataFrame, cnt: str, k: int, rank: str = "rank") -> DataFrame:
    """Rows whose global rank is at most ``k``, all ties at the cutoff kept."""
    cutoff = counts.select(cnt).orderBy(F.col(cnt).desc()).limit(k).agg(F.min(cnt)).scalar()
    head = counts.where(F.col(cnt) >= cutoff)
    # Every row with a larger count is in ``head``, so ranking ``head`` alone
    # gives the global rank; ``head`` holds k rows plus ties.
    w = Window.orderBy(F.col(cnt).desc())
    return head.withColumn(rank, F.rank().over(w).cast("int"))


def keywords(counts: DataFrame, key: str, word: str = "word", cnt: str = "cnt", n: int = 10) -> DataFrame:
    """The ``n`` words with the largest weight under each key, ties included.

    ``counts`` has one row per key and word. A word weighs its count times the
    logarithm of how many keys there are for each key that uses it. Weights
    within a billionth of each other are equal.
    """
    keys = counts.select(key).distinct().agg(F.count(F.lit(1))).scalar()
    spread = counts.groupBy(word).agg(F.count(F.lit(1)).alias("keys_with_word"))
    weighed = counts.join(spread, word).withColumn("weight", F.col(cnt) * F.log(keys / F.col("keys_with_word")))
    down = Window.partitionBy(key).orderBy(F.col("weight").desc())
    # Spark drops all but the first n rows of a key before it sorts them together
    least = weighed.withColumn("_n", F.row_number().over(down)).where(F.col("_n") <= n).groupBy(key).agg(
        F.min("weight").alias("_least")
    )
    near = weighed.join(least, key).where(F.col("weight") >= F.col("_least") * (1 - 1e-9))
    above = F.lag("weight").over(down)
    ranked = near.withColumn(
        "_start", F.when(above.isNull() | (above - F.col("weight") > 1e-9 * above), F.row_number().over(down))
    ).withColumn("rank", F.max("_start").over(down.rowsBetween(Window.unboundedPreceding, 0)))
    return ranked.where(F.col("rank") <= n).select(key, word, cnt, "keys_with_word", "weight", "rank")
