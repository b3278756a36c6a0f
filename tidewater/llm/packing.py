"""Packing documents into token-budget batches of similar length.

Sequences are padded to the upper bound of their length bucket. Dynamic
programming over the global length histogram picks the bounds that give the
least padding, and each bucket is filled into batches of a fixed token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536

# Sequences that are numbered by one task.
ROWS_PER_PART = 10_000


def bucket_bounds(histogram: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least padding.

    ``histogram[n]`` sequences have length n. A bucket reaches from above the
    bound before it up to its own, to which its sequences are padded.
    """
    lengths = np.flatnonzero(histogram)
    if not len(lengths):
        return []
    count = histogram[lengths].astype(np.float64)
    n = len(lengths)
    rows = np.concatenate(([0.0], np.cumsum(count)))
    tokens = np.concatenate(([0.0], np.cumsum(count * lengths)))
    # padding[i, j]: lengths[i..j] padded to lengths[j]
    padding = lengths[None, :] * (rows[None, 1:] - rows[:-1, None]) - (tokens[None, 1:] - tokens[:-1, None])
    padding[np.tril_indices(n, -1)] = np.inf
    best, cuts = padding[0], []
    for _ in range(min(buckets, n) - 1):
        # total[i, j]: the last bucket is i..j, the others end before i
        total = padding + np.concatenate(([np.inf], best[:-1]))[:, None]
        cut = total.argmin(axis=0)
        better = total[cut, np.arange(n)] < best
        cuts.append(np.where(better, cut, -1))
        best = np.where(better, total[cut, np.arange(n)], best)
    bounds, j = [], n - 1
    for cut in reversed(cuts):
        if cut[j] > 0:
            bounds.append(int(lengths[j]))
            j = cut[j] - 1
    return sorted([*bounds, int(lengths[j])])


def pack(
    docs: DataFrame,
    length: Column,
    doc_id: str = "doc_id",
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Place every document of ``docs`` in batches; ``length`` counts its tokens.

    Documents over ``max_length`` are cut into pieces of that length and a
    rest. Returns one row per piece: ``doc_id, piece, start, length``, the
    ``padded_length`` of its bucket, ``batch`` (from 0 in each bucket) and
    ``slot``. A batch holds ``batch_tokens // padded_length`` pieces, at least
    one, and only the last of a bucket may be unfilled. An empty document is a
    piece of length 0; null lengths count as 0. Repeated rows are all packed.
    """
    counted = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(length, F.lit(0)).cast("long").alias("total"))
    last_piece = F.greatest(F.ceil(F.col("total") / max_length), F.lit(1)) - 1
    pieces = (
        counted.select("doc_id", "total", F.explode(F.sequence(F.lit(0).cast("long"), last_piece)).alias("piece"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece") * max_length).alias("start"),
            F.least(F.col("total") - F.col("piece") * max_length, F.lit(max_length)).alias("length"),
        )
        .checkpoint()
    )
    # at most max_length + 1 rows
    found = pieces.groupBy("length").count().collect()
    histogram = np.zeros(max_length + 1, np.int64)
    for row in found:
        histogram[row["length"]] = row["count"]
    bounds = bucket_bounds(histogram, buckets) or [0]

    # the first bound that is not below the length
    padded = F.element_at(F.filter(F.lit(bounds), lambda b: b >= F.col("length")), 1)
    parts = int(histogram.sum() // ROWS_PER_PART) + 1
    dealt = pieces.withColumn("padded_length", padded.cast("long")).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts))
    )
    before = Window.partitionBy("padded_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("padded_length", "part")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("padded_length", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("padded_length", "part").orderBy("doc_id", "piece")
    place = F.col("offset") + F.row_number().over(within) - 1
    capacity = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return (
        dealt.join(offsets, ["padded_length", "part"])
        .withColumn("place", place)
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "padded_length",
            F.floor(F.col("place") / capacity).alias("batch"),
            (F.col("place") % capacity).alias("slot"),
        )
    )
