"""Exact top-k inner products in three phases with a uniform threshold.

Components are dealt to a few slices, and the score of a pair is the sum of
its slices' scores. First every slice lists its best vectors for each query;
the k-th best full score among them is safe to reach. A vector that reaches it
must have an equal share of it in at least one slice, so each slice then hands
in only what is above that share. What is still missing of these scores is
looked up at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 10
SLICES = 2
# Components are scaled by this and rounded down.
SCALE = 1024
# Vectors and queries that are multiplied at once.
BLOCK_ROWS = 4096


def whole_numbers(vector: str, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of all components; null if any isn't finite."""
    doubles = F.col(vector).cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def _blocks(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows gathered to blocks: an array for each column."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[at : at + BLOCK_ROWS]
                flat = np.concatenate(part["vector"].to_list()).astype(np.int64)
                yield pd.DataFrame({"flat": [flat]} | {c: [part[c].to_numpy()] for c in columns})

    kinds = ", ".join(f"{c} array<{'double' if c == 'cutoff' else 'long'}>" for c in columns)
    return rows.mapInPandas(gather, f"flat array<long>, {kinds}")


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products; doubles are exact, and fast, up to 2^53."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    return (left.astype(float) @ right.T.astype(float)).astype(np.int64) if largest < 2**53 else left @ right.T


def _sliced_scores(pairs: pd.DataFrame) -> Iterator[tuple]:
    """Scores of each slice for each pair of blocks: vectors x queries."""
    for row in pairs.itertuples():
        vectors = np.asarray(row.flat).reshape(len(row.vec_id), -1)
        queries = np.asarray(row.query_flat).reshape(len(row.query_id), -1)
        other = np.asarray(row.vec_id)[:, None] != np.asarray(row.query_id)[None, :]
        for no in range(SLICES):
            yield row, no, _products(vectors[:, no::SLICES], queries[:, no::SLICES]), other


def top_k(vectors: DataFrame, is_query: Column, k: int = K, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vector`` is an array of whole numbers; rows where it is null take no part,
    and vectors of different length are never compared. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, with ties to the smaller
    ``vec_id``; fewer rows where there are fewer others. Rows without
    identifier take no part, and of rows with the same identifier and vector
    one does.
    """
    rows = (
        vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("asks"))
        .where("vec_id is not null and vector is not null and size(vector) > 0")
        .distinct()
        .withColumn("width", F.size("vector"))
        .checkpoint()
    )
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector", "width")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    widths = [r["width"] for r in rows.select("width").distinct().collect()]
    found = [_of_one_width(rows.where(F.col("width") == w), queries.where(F.col("width") == w), k) for w in widths]
    if not found:
        found = [rows.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0).cast("long").alias("score")).limit(0)]
    together = found[0]
    for part in found[1:]:
        together = together.unionByName(part)
    return together.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score")


def _of_one_width(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    blocks = _blocks(vectors.select("vec_id", "vector"), ["vec_id"])

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, no, scores, other in _sliced_scores(batch):
                scores = np.where(other, scores, np.iinfo(np.int64).min)
                top = np.argpartition(-scores, min(k, len(scores)) - 1, axis=0)[:k]
                query = np.broadcast_to(np.arange(top.shape[1]), top.shape)
                real = other[top, query]
                yield pd.DataFrame(
                    {"query_id": np.asarray(row.query_id)[query[real]], "slice": no,
                     "vec_id": np.asarray(row.vec_id)[top[real]], "part": scores[top, query][real]}
                )

    def enough(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, no, scores, other in _sliced_scores(batch):
                vec, query = np.nonzero(other & (scores >= np.asarray(row.cutoff)[None, :] / SLICES))
                yield pd.DataFrame(
                    {"query_id": np.asarray(row.query_id)[query], "slice": no,
                     "vec_id": np.asarray(row.vec_id)[vec], "part": scores[vec, query]}
                )

    entry = "query_id long, slice int, vec_id long, part long"

    def asked(rows: DataFrame, columns: list[str]) -> DataFrame:
        own = _blocks(rows.withColumnRenamed("query", "vector"), columns).withColumnRenamed("flat", "query_flat")
        return blocks.crossJoin(own)  # blocks of the stated queries with blocks of vectors

    # 1: the best of each slice, and a score that k vectors reach
    first = asked(queries.select("query_id", "vector"), ["query_id"]).mapInPandas(lists, entry)
    in_slice = Window.partitionBy("query_id", "slice").orderBy(F.desc("part"), "vec_id")
    listed = first.withColumn("at", F.row_number().over(in_slice)).where(F.col("at") <= k)
    known = _resolved(listed.select("query_id", "vec_id").distinct(), vectors, queries)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"))
    reached = known.withColumn("at", F.row_number().over(by_score)).where(F.col("at") == k)
    # a query with fewer than k candidates takes all there are
    cutoffs = queries.join(reached.select("query_id", F.col("score").cast("double").alias("cutoff")), "query_id", "left")
    cutoffs = cutoffs.select("query_id", "vector", F.coalesce("cutoff", F.lit(float("-inf"))).alias("cutoff"))

    # 2: what has its share of the cutoff in some slice
    entries = asked(cutoffs, ["query_id", "cutoff"]).mapInPandas(enough, entry)
    summed = entries.groupBy("query_id", "vec_id").agg(F.sum("part").alias("score"), F.count("part").alias("slices"))

    # 3: the scores that lack a slice
    summed = summed.checkpoint()
    whole = summed.where(F.col("slices") == SLICES).select("query_id", "vec_id", "score")
    rest = _resolved(summed.where(F.col("slices") < SLICES).select("query_id", "vec_id"), vectors, queries)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return whole.unionByName(rest).withColumn("at", F.row_number().over(ranked)).where(F.col("at") <= k).drop("at")


def _resolved(pairs: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The full scores of some pairs."""
    product = F.aggregate(
        F.zip_with("vector", "query", lambda a, b: a * b), F.lit(0).cast("long"), lambda total, x: total + x
    )
    return (
        pairs.join(vectors.select("vec_id", "vector"), "vec_id")
        .join(queries.select("query_id", F.col("vector").alias("query")), "query_id")
        .select("query_id", "vec_id", product.alias("score"))
    )
