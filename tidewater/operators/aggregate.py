"""Per-batch keyed and global reductions.

Counts restart every batch: the batch id is part of the grouping key, so a
stored table and a replayed stream give the same rows. Catalyst plans these as
a partial (map-side) aggregate, one exchange on the key and a final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_word_counts(
    tokens: DataFrame, batch: str = "batch_id", word: str = "word", cnt: str = "cnt"
) -> DataFrame:
    """One row per (batch, word) with the number of tokens."""
    return tokens.groupBy(batch, word).agg(F.count(F.lit(1)).alias(cnt))


def batch_sums(
    values: DataFrame, value: str, batch: str = "batch_id", total: str = "total"
) -> DataFrame:
    """One 64-bit sum per batch that holds at least one value.

    Grouping by the batch column means an empty batch yields no row rather
    than a null sum.
    """
    return values.groupBy(batch).agg(F.sum(F.col(value).cast("bigint")).alias(total))


def sum_partial_counts(
    partials: DataFrame, keys: list[str], cnt: str = "cnt"
) -> DataFrame:
    """Merge partial counts of the same key (from several micro-batches)."""
    return partials.groupBy(*keys).agg(F.sum(cnt).cast("bigint").alias(cnt))
