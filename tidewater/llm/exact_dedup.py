"""Exact deduplication by sorting texts.

Texts that differ only in white space count as equal. A range partitioning
with sampled splitters and an external sort bring equal texts together, where
Spark compares each text in full with its neighbour; the smallest identifier
of each run of equal texts stays.

A text held by more than a thousandth of all rows would crowd one sort task.
There are fewer than a thousand such texts at any size, so their counts,
summed before the shuffle, are broadcast, and their rows are dealt by identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A text on more than one row in this many is counted apart from the sort.
COMMON_SHARE = 1000

# Characters of text that the range splitters hold; a hash breaks their ties.
SPLITTER_CHARS = 16


def normalised(text: str) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row of ``docs`` with the copy group that its text belongs to.

    Returns ``doc`` (a struct of all columns of the row, so their names can't
    clash), ``keep_id`` (smallest non-null identifier with that text),
    ``group_size``, ``kept`` and ``text_sha256``. Exactly one row of a group
    has ``kept``, also where rows repeat with the same identifier; null
    identifiers give way to others. A null text equals an empty one, and an
    empty table gives an empty result.
    """
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(doc_id).alias("id"),
        F.sha2(normalised(text), 256).alias("text_sha256"),
    )
    n_rows = docs.agg(F.count(F.lit(1))).scalar()
    common = (
        rows.groupBy("text_sha256")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where((F.col("group_size") > 1) & (F.col("group_size") * COMMON_SHARE > n_rows))
        .checkpoint()
    )
    return _common_copies(rows, common).unionByName(_sorted_copies(rows, common, text))


def _sorted_copies(rows: DataFrame, common: DataFrame, text: str) -> DataFrame:
    clean = normalised(f"doc.{text}")
    ranged = (
        rows.join(F.broadcast(common.select("text_sha256")), "text_sha256", "left_anti")
        .withColumn("head", F.substring(clean, 1, SPLITTER_CHARS))
        .withColumn("tie", F.xxhash64(clean))
        .repartitionByRange("head", "tie")
        .withColumn("content", clean)
    )
    equal = Window.partitionBy("head", "tie", "content")
    return ranged.select(
        "doc",
        F.min("id").over(equal).alias("keep_id"),
        F.count(F.lit(1)).over(equal).alias("group_size"),
        (F.row_number().over(equal.orderBy(F.col("id").asc_nulls_last())) == 1).alias("kept"),
        "text_sha256",
    )


def _common_copies(rows: DataFrame, common: DataFrame) -> DataFrame:
    # rows that repeat the smallest identifier too: one of them stays
    same_row = Window.partitionBy("text_sha256", "id").orderBy("id")
    return rows.join(F.broadcast(common), "text_sha256").select(
        "doc",
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(same_row) == 1)).alias("kept"),
        "text_sha256",
    )
