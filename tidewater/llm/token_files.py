"""Token files in byte planes.

A file holds the ids of whole documents in order of their identifiers. Ids are
taken in blocks of fixed size. The first bytes of all ids of a block stand
together, then the second bytes, and so on; each of these planes is compressed
with zstandard. High bytes hardly vary, so their planes shrink to almost nothing.

The files are Parquet: a row is a chunk of some documents with its planes, and
its other columns are the index, which can be read without the planes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.vocabulary import ByteLevelVocabulary, concatenated_ranges, text_slices

# Ids in a block, all of whose planes are compressed by themselves.
BLOCK_IDS = 1 << 16
# Bytes of text in a chunk; a longer document has a chunk of its own.
CHUNK_BYTES = 1 << 24
# Words whose ids a Python worker remembers, about 20 MB.
REMEMBERED_WORDS = 500_000

CHUNKS = "shard int, chunk int, doc_ids array<long>, sizes array<long>, n_ids long, planes array<binary>"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Four compressed byte planes for each block of ids."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return [
        pack(plane.tobytes())
        for at in range(0, len(ids), BLOCK_IDS)
        for plane in ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4).T
    ]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids whose planes these are."""
    unpack = zstandard.ZstdDecompressor().decompress
    read = [np.frombuffer(unpack(p), np.uint8) for p in planes]
    blocks = [np.stack(read[k : k + 4], axis=1).reshape(-1).view("<u4") for k in range(0, len(read), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


class WordMemory:
    """Ids of the words that occurred more than once in some chunk, for the
    chunks and tasks that a Python worker takes later."""

    def __init__(self, vocabulary: ByteLevelVocabulary):
        self.vocabulary = vocabulary
        self.words = pa.array([], pa.string())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    @staticmethod
    @cache
    def load(definition: str) -> WordMemory:
        return WordMemory(ByteLevelVocabulary.load(definition))

    def encode(self, words: pa.Array, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of some words together, how many each of them has, and which
        of them is each of the distinct ``words``, which occur ``uses`` times."""
        place = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(place < 0)
        place[new] = len(self.words) + np.arange(len(new))
        new_words = words.take(pa.array(new))
        new_ids, new_sizes = self.vocabulary.encode_words(new_words)
        ids, sizes = np.concatenate((self.ids, new_ids)), np.concatenate((self.sizes, new_sizes))
        again = np.flatnonzero(uses[new] > 1)[: REMEMBERED_WORDS - len(self.words)]
        if len(again):
            starts = (np.cumsum(new_sizes) - new_sizes)[again]
            self.ids = np.concatenate((self.ids, new_ids[concatenated_ranges(starts, new_sizes[again])]))
            self.sizes = np.concatenate((self.sizes, new_sizes[again]))
            self.words = pa.concat_arrays([self.words, new_words.take(pa.array(again))])
        return ids, sizes, place


def write(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode all texts, put ``end_id`` after each, and write them under ``path``.

    A null text is empty and leaves only its end. Documents without identifier
    come first; repeated rows are all written. Only this process reads the
    tokenizer file. Texts are sorted before they are encoded, so that each is
    encoded once.
    """
    load = partial(WordMemory.load, Path(tokenizer_file).read_text(encoding="utf-8"))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, row = batch.column("doc_id"), 0
            for part in text_slices(batch.column("text").cast(pa.string()).fill_null(""), CHUNK_BYTES):
                words, n_words = load().vocabulary.split(part)
                tokens, sizes = _encoded(load(), words, n_words, end_id)
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array([shard], pa.int32()),
                        "chunk": pa.array([chunk], pa.int32()),
                        "doc_ids": pa.array([ids.slice(row, len(part)).to_pylist()], pa.list_(pa.int64())),
                        "sizes": pa.array([sizes], pa.list_(pa.int64())),
                        "n_ids": pa.array([len(tokens)], pa.int64()),
                        "planes": pa.array([to_planes(tokens)], pa.list_(pa.binary())),
                    }
                )
                row, chunk = row + len(part), chunk + 1

    (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(chunks, CHUNKS)
        .write.parquet(path)
    )


def _encoded(memory: WordMemory, words: pa.Array, n_words: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all documents with their ends, and the size of each document."""
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy()
    ids, sizes, place = memory.encode(coded.dictionary, np.bincount(codes, minlength=len(coded.dictionary)))
    # the end is one more word, after the last of each document
    ids, sizes = np.append(ids, np.uint32(end_id)), np.append(sizes, 1)
    places = np.insert(place[codes], np.cumsum(n_words), len(sizes) - 1)
    tokens = ids[concatenated_ranges((np.cumsum(sizes) - sizes)[places], sizes[places])]
    total = np.concatenate(([0], np.cumsum(sizes[places])))
    ends = np.cumsum(n_words + 1)
    return tokens, total[ends] - total[ends - n_words - 1]


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (little-endian unsigned 32-bit integers) of each document under ``path``."""
    stored = spark.read.schema(CHUNKS).parquet(path)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shards = shards.select("shard", F.coalesce(F.sum("n_ids").over(earlier.orderBy("shard")), F.lit(0)).alias("before"))
    in_shard = F.coalesce(F.sum("n_ids").over(earlier.partitionBy("shard").orderBy("chunk")), F.lit(0))
    starts = stored.select("shard", "chunk", in_shard.alias("inside")).join(shards, "shard")
    placed = stored.join(starts.select("shard", "chunk", (F.col("before") + F.col("inside")).alias("start")), ["shard", "chunk"])

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = from_planes(row.planes)
                ends = np.cumsum(row.sizes)
                starts = ends - row.sizes
                raw = [ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
                yield pd.DataFrame({"doc_id": row.names, "start": row.start + starts, "ids": raw})

    # as text, identifiers stay exact beside nulls
    return (
        placed.select("start", F.col("doc_ids").cast("array<string>").alias("names"), "sizes", "planes")
        .mapInPandas(documents, "doc_id string, start long, ids binary")
        .withColumn("doc_id", F.col("doc_id").cast("long"))
    )
