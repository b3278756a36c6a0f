"""Ranked lexical search over an inverted index, for a stated set of queries.

The index is cut into shards of neighbouring documents. In each shard a query's
short lists are summed term by term into accumulators, which then act as one
more list with a known largest score. The long lists are read document by
document beside it: a document is only looked at if the lists that have it can
lift it into the best ones found so far, and the others are skipped.

All scores are whole numbers, so they are the same in any order of summation.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 20

# Terms are runs of ASCII letters and digits and of all other characters beyond
# ASCII; A-Z count as a-z.
SEPARATED = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)

# A shard ends at either bound, or after the document that crosses the second.
SHARD_DOCUMENTS = 1 << 15
SHARD_POSTINGS = 1 << 22
# A list is short if it holds at most this share of a shard's documents.
SHORT_SHARE = 1 / 16
# Documents that are looked at together.
RANGE = 4096
# Query terms, repeats included, that are searched in one pass over the index.
BLOCK_TERMS = 200_000

# The documents of a shard are its row without a term.
INDEX = "shard long, term string, places binary, counts binary, doc_ids array<long>, n_docs long, n_terms long"


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order and with repeats."""
    return (text or "").encode().translate(SEPARATED).split()


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Slices of an array, each as one binary value."""
    offsets = np.concatenate(([0], ends)) * values.itemsize
    return pa.Array.from_buffers(
        pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]
    )


class _Shard:
    """Postings of documents that come one after another."""

    def __init__(self):
        self.numbers = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.doc_ids, self.lengths, self.term_nos, self.counts = [], [], [], []
        self.size = 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        found = Counter(terms(text))
        self.doc_ids.append(doc_id)
        self.lengths.append(found.total())
        self.term_nos.append(np.fromiter(map(self.numbers.__getitem__, found), np.int32, len(found)))
        self.counts.append(np.fromiter(found.values(), np.uint32, len(found)))
        self.size += len(found)

    def rows(self, shard: int) -> Iterator[pa.RecordBatch]:
        sizes = [len(t) for t in self.term_nos]
        term_nos, counts = np.concatenate(self.term_nos), np.concatenate(self.counts)
        places = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
        order = np.argsort(term_nos, kind="stable")
        ends = np.cumsum(np.bincount(term_nos, minlength=len(self.numbers)))
        n = len(self.numbers)
        lists = pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())
        names = ["shard", "term", "places", "counts", "doc_ids", "n_docs", "n_terms"]
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, shard)), pa.array(list(self.numbers), pa.binary()).cast(pa.string()),
                 _packed(places[order], ends), _packed(counts[order], ends), *lists], names,
            )
        lengths = np.array(self.lengths, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard]), pa.nulls(1, pa.string()), pa.nulls(1, pa.binary()), pa.array([lengths.tobytes()], pa.binary()),
             pa.array([self.doc_ids], pa.list_(pa.int64())), pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())])],
            names,
        )


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, shard = TaskContext.get().partitionId() << 32, _Shard()
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            shard.add(doc_id.as_py(), text.as_py())
            if len(shard.doc_ids) == SHARD_DOCUMENTS or shard.size >= SHARD_POSTINGS:
                yield from shard.rows(number)
                number, shard = number + 1, _Shard()
    if shard.doc_ids:
        yield from shard.rows(number)


def build_index(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write an index of all terms of all documents to ``folder``.

    A null text has no terms. Repeated rows are documents of their own.
    """
    docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(_indexed, INDEX).write.parquet(folder)


def _best_of_shard(lists: list[tuple[np.ndarray, np.ndarray]], doc_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best documents of a shard.

    Each list has ascending places and their scores, all above zero.
    """
    short = [x for x in lists if len(x[0]) <= len(doc_ids) * SHORT_SHARE]
    bounded = [x for x in lists if len(x[0]) > len(doc_ids) * SHORT_SHARE]
    least = 1  # the score that a document must reach
    if short:
        # term at a time: the short lists become one
        places, scores = np.concatenate([p for p, _ in short]), np.concatenate([s for _, s in short])
        order = np.argsort(places, kind="stable")
        places, first = np.unique(places[order], return_index=True)
        scores = np.add.reduceat(scores[order], first)
        bounded.append((places, scores))
        if len(scores) >= k:
            least = max(1, int(np.partition(scores, -k)[-k]))
    bounded = sorted(((p, s, int(s.max())) for p, s in bounded), key=lambda x: x[2])
    reach = np.cumsum([b for _, _, b in bounded])

    # document at a time, over ranges of places
    best_places, best_scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, len(doc_ids), RANGE):
        # documents that only the first lists have can't reach the least score
        needed = int(np.searchsorted(reach, least))
        total = np.zeros(RANGE, np.int64)
        for places, scores, _ in bounded[needed:]:
            a, b = np.searchsorted(places, (start, start + RANGE))
            total[places[a:b] - start] += scores[a:b]
        found = np.flatnonzero(total)
        for at in range(needed - 1, -1, -1):
            found = found[total[found] + reach[at] >= least]
            if not len(found):
                break
            places, scores, _ = bounded[at]
            there = np.minimum(np.searchsorted(places, found + start), len(places) - 1)
            total[found] += np.where(places[there] == found + start, scores[there], 0)
        found = found[total[found] >= least]
        best_places, best_scores = np.append(best_places, found + start), np.append(best_scores, total[found])
        if len(best_places) > k:
            order = np.lexsort((doc_ids[best_places], -best_scores))[:k]
            best_places, best_scores = best_places[order], best_scores[order]
            least = max(least, int(best_scores[-1]))
    return best_places, best_scores


def _searcher(queries: list[tuple[int, dict[str, int]]], weights: dict[str, int], n_docs: int, n_terms: int, k: int):
    """Search one shard for all queries of a block."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        about = rows[rows["term"].isna()].iloc[0]
        lengths = np.frombuffer(about["counts"], np.int64)
        known = np.array([i is not None and i == i for i in about["doc_ids"]], bool)
        # rows without identifier are last among equal scores
        doc_ids = np.array([int(i) if ok else np.iinfo(np.int64).max for i, ok in zip(about["doc_ids"], known)], np.int64)
        norm = 12 * (75 + 25 * lengths * n_docs // max(1, n_terms))
        scores = {}
        for term, places, counts in zip(rows["term"], rows["places"], rows["counts"]):
            if term is not None and weights.get(term):
                at, tf = np.frombuffer(places, np.uint16).astype(np.int64), np.frombuffer(counts, np.uint32).astype(np.int64)
                one = weights[term] * (1_000_000_000 * tf // (1000 * tf + norm[at]))
                scores[term] = at[one > 0], one[one > 0]
        found = []
        for query, wanted in queries:
            lists = [(scores[t][0], scores[t][1] * n) for t, n in wanted.items() if t in scores and len(scores[t][0])]
            if lists:
                places, best = _best_of_shard(lists, doc_ids, k)
                ids = [int(i) if ok else None for i, ok in zip(doc_ids[places], known[places])]
                found.append(pd.DataFrame({"query": query, "doc_id": pd.array(ids, "Int64"), "score": best}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "doc_id": [], "score": []}).astype("int64")

    return search


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, object, Counter]]]:
    """The queries with their terms, as many at a time as ``BLOCK_TERMS`` allows."""
    block, size = [], 0
    for number, row in enumerate(items.toLocalIterator()):
        wanted = Counter(t.decode() for t in terms(row["text"]))
        if block and size + wanted.total() > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append((number, row["item_id"], wanted))
        size += wanted.total()
    if block:
        yield block


def search(spark: SparkSession, folder: str, items: DataFrame, k: int = K, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents of the index for each row of ``items``.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` (above zero),
    ties to the smaller ``doc_id``. Rare terms weigh more, repeats in a document
    count less and less, and long documents need more of them. Items without
    text, or without a term that the index has, give no rows; of equal rows one
    is searched, and different texts with the same identifier each on their own.
    """
    index = spark.read.schema(INDEX).parquet(folder)
    n_docs, n_terms = index.where("term is null").agg(F.sum("n_docs"), F.sum("n_terms")).first()
    found = None
    for block in _blocks(items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).distinct()):
        vocabulary = sorted({t for _, _, wanted in block for t in wanted})
        # no more terms than a block has
        asked = F.broadcast(spark.createDataFrame([(t,) for t in vocabulary], "term string"))
        lists = index.join(asked, "term", "left_semi")
        held = lists.groupBy("term").agg(F.sum(F.octet_length("places") / 2).cast("long").alias("df")).collect()
        weights = {r["term"]: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["df"] + 1))) for r in held}
        queries = [(number, dict(wanted)) for number, _, wanted in block]
        per_shard = (
            lists.unionByName(index.where("term is null"))
            .groupBy("shard")
            .applyInPandas(_searcher(queries, weights, n_docs, n_terms, k), "query long, doc_id long, score long")
        )
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = per_shard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        kind = items.schema[item_id].dataType.simpleString()
        names = F.broadcast(spark.createDataFrame([(n, i) for n, i, _ in block], f"query long, item_id {kind}"))
        part = ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.unionByName(part)
    if found is None:
        kind = items.schema[item_id].dataType.simpleString()
        found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return found
