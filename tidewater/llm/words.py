"""Values of distinct words, joined back to every place where a word stands.

A word is worked on once however often it occurs. Documents are taken in
blocks, the batches in which Spark hands them over. A block lists its distinct
words, and its documents are places in that list. Words move through the
shuffle once for each block that has them, which also thins out frequent ones,
and their values move back to the block the same way.

A block is named by a hash of its content. Should a source give its rows in
another order when a lost part is computed anew, names no longer match and the
job fails instead of mixing words up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.vocabulary import returning_memory, text_bytes, text_slices

# Bytes of text in a block; a longer text has a block of its own.
BLOCK_BYTES = 1 << 25

# Words that are worked on together.
WORDS_AT_ONCE = 200_000

# Places of words that are packed, and later looked up, together.
PLACES_AT_ONCE = 1 << 20

# Makes an object whose split(texts) gives the words and their number in each text.
Splitter = Callable[[], object]


def pack_numbers(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte: the lowest of all of them, then the next."""
    octets = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    return zstandard.ZstdCompressor(level=1).compress(octets.T.tobytes())


def unpack_numbers(packed: Iterable[bytes], dtype: type) -> np.ndarray:
    """The numbers of all parts together, which :func:`pack_numbers` got as ``dtype``."""
    unpack, size = zstandard.ZstdDecompressor().decompress, np.dtype(dtype).itemsize
    parts = [np.frombuffer(unpack(p), np.uint8).reshape(size, -1).T.tobytes() for p in packed]
    return np.frombuffer(b"".join(parts), dtype)


def _coded_blocks(batches: Iterator[pa.RecordBatch], splitter: Splitter) -> Iterator[tuple]:
    """Name, first row and rows of each block, its distinct words, the place of
    each word in them, and the number of words in each document."""
    words_of = splitter()
    for batch in batches:
        texts, row = batch.column("text").cast(pa.string()).fill_null(""), 0
        for block in text_slices(texts, BLOCK_BYTES):
            data, n_bytes = text_bytes(block)
            name = xxhash.xxh3_64(np.ascontiguousarray(data))
            name.update(n_bytes.tobytes())
            # only a slice's words are held in full
            split = [words_of.split(part) for part in text_slices(block)]
            coded = pa.chunked_array([words.dictionary_encode() for words, _ in split]).unify_dictionaries()
            codes = np.concatenate([c.indices.to_numpy() for c in coded.chunks])
            yield (
                int(np.uint64(name.intdigest()).astype(np.int64)),
                batch.slice(row, len(block)),
                coded.chunk(0).dictionary,
                codes,
                np.concatenate([sizes for _, sizes in split]),
            )
            del split, coded, codes
            pa.default_memory_pool().release_unused()
            row += len(block)


def _runs(n_words: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Runs of whole documents with about ``PLACES_AT_ONCE`` words each: where
    their documents start and end, and where their words do."""
    ends = np.cumsum(n_words, dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // PLACES_AT_ONCE, prepend=0)) + 1
    edges = sorted({0, *cuts.tolist(), len(ends)})
    ends = np.concatenate(([0], ends))
    return [(a, b, ends[a], ends[b]) for a, b in zip(edges, edges[1:])]


def read_alike(docs: DataFrame) -> DataFrame:
    """The same columns for both readings, as Spark may deal out rows by them."""
    return docs.select(F.col("doc_id").cast("string"), "text", "counted")


def block_words(docs: DataFrame, splitter: Splitter) -> DataFrame:
    """``(block, place, word, uses)`` for the distinct words of each block.

    ``docs`` has ``doc_id``, ``text`` and the boolean ``counted``; ``uses`` is the number
    of times that counted documents of the block have the word.
    """

    @returning_memory
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, part, words, codes, sizes in _coded_blocks(batches, splitter):
            uses, ends = np.zeros(len(words), np.int64), np.cumsum(sizes)
            for counted, start, end in zip(part.column("counted").to_pylist(), ends - sizes, ends):
                if counted:
                    np.add.at(uses, codes[start:end], 1)
            n = len(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, name)), pa.array(np.arange(n, dtype=np.int32)), words, pa.array(uses)],
                ["block", "place", "word", "uses"],
            )

    return read_alike(docs).mapInArrow(rows, "block long, place int, word string, uses long")


def block_runs(batches: Iterator[pa.RecordBatch], splitter: Splitter) -> Iterator[tuple]:
    """Runs of documents: name of the block, number of the run, the block's distinct
    words, places of the run's words in them, words in each document, and which
    documents are ``counted``."""
    for name, part, words, codes, sizes in _coded_blocks(batches, splitter):
        counted = part.column("counted").to_numpy(zero_copy_only=False).astype(bool)
        for number, (first, end, a, b) in enumerate(_runs(sizes)):
            yield name, number, words, codes[a:b], sizes[first:end], counted[first:end]


def gathered(batches: Iterator[pa.RecordBatch], rows: int = WORDS_AT_ONCE) -> Iterator[pa.Table]:
    """Consecutive batches together, with about ``rows`` rows each time."""
    part: list[pa.RecordBatch] = []
    for batch in batches:
        part.append(batch)
        if sum(map(len, part)) >= rows:
            yield pa.Table.from_batches(part).combine_chunks()
            part = []
    if part:
        yield pa.Table.from_batches(part).combine_chunks()


def word_values(words: DataFrame, value_of: Callable[[pa.Array, np.ndarray], dict], schema: str) -> DataFrame:
    """Work on each distinct word once, for all blocks that have it.

    ``words`` is the result of :func:`block_words`, with all rows of a word in
    one partition and next to each other. ``value_of`` gets distinct words and
    their uses, and returns columns: an array with a number for each word, or a
    list with bytes for each. What belongs to the same block goes back in one
    row in order of its places, numbers as :func:`pack_numbers` gives them and
    bytes joined and compressed. ``schema`` names the columns, all binary.
    """

    @returning_memory
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for table in gathered(batches):
            coded = table["word"].combine_chunks().dictionary_encode()
            if isinstance(coded, pa.ChunkedArray):
                coded = coded.combine_chunks()
            word = coded.indices.to_numpy()
            first = np.unique(word, return_index=True)[1]
            found = value_of(coded.dictionary, table["uses"].to_numpy()[first])
            block, place = table["block"].to_numpy(), table["place"].to_numpy()
            order = np.lexsort((place, block))
            names, starts = np.unique(block[order], return_index=True)
            parts = np.split(order, starts[1:])
            # steps from place to place are small
            columns = {"block": names, "place": [pack_numbers(np.diff(place[rows], prepend=np.int32(0))) for rows in parts]}
            for name, values in found.items():
                if isinstance(values, list):
                    columns[name] = [pack(b"".join([values[w] for w in word[rows].tolist()])) for rows in parts]
                else:
                    columns[name] = [pack_numbers(values[word[rows]]) for rows in parts]
            yield pa.RecordBatch.from_pydict(columns)

    return words.select("block", "place", "word", "uses").mapInArrow(packed, f"block long, place binary, {schema}")


def join_by_place(
    docs: DataFrame,
    splitter: Splitter,
    values: DataFrame,
    combine: Callable[[pd.DataFrame, np.ndarray], Callable[[np.ndarray, np.ndarray], pd.DataFrame]],
    schema: str,
) -> DataFrame:
    """Each document's result from the values of its words.

    ``docs`` is what :func:`block_words` got; ``values`` comes from
    :func:`word_values`. ``combine`` gets all rows of a block's values and the
    index of each place among them. It returns a function that gets the places
    of the words in some documents and the number of words in each of these,
    and returns the columns of ``schema`` for each. It gets one run of documents
    after another, as :func:`block_runs` gives them. ``doc_id`` stands before
    them in the result. ``values`` may have more rows of a block, without places.
    """

    @returning_memory
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, part, words, codes, sizes in _coded_blocks(batches, splitter):
            packed = pa.array([[pack_numbers(codes[a:b]) for _, _, a, b in _runs(sizes)]], pa.list_(pa.binary()))
            ids = part.column("doc_id").to_pylist()
            yield pa.RecordBatch.from_pydict(
                {"block": [name], "ids": [ids], "sizes": [sizes], "words": [len(words)], "codes": packed}
            )

    def joined(key: tuple, blocks: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        for ids, sizes, n_words, packed in zip(blocks["ids"], blocks["sizes"], blocks["words"], blocks["codes"]):
            # equal blocks have the same name and the same words
            steps = [np.cumsum(unpack_numbers([p], np.int32)) for p in found["place"].dropna()]
            places = np.concatenate([np.zeros(0, np.int64), *steps])
            known, at = np.unique(places, return_index=True)
            if len(known) != n_words:
                raise RuntimeError("The documents changed while their words were looked up.")
            results = combine(found, at)
            for (first, end, _, _), run in zip(_runs(sizes), packed):
                out.append(results(unpack_numbers([run], np.int32), np.asarray(sizes[first:end])))
                out[-1].insert(0, "doc_id", ids[first:end])
        return pd.concat(out) if out else pd.DataFrame(columns=["doc_id", *columns])

    columns = [c.split()[0] for c in schema.split(", ")]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = read_alike(docs).mapInArrow(
        coded, "block long, ids array<string>, sizes array<long>, words long, codes array<binary>"
    )
    return (
        blocks.groupBy("block")
        .cogroup(values.groupBy("block"))
        .applyInPandas(joined, f"doc_id string, {schema}")
        .withColumn("doc_id", F.col("doc_id").cast(id_type))
    )


def count_tokens(
    docs: DataFrame, splitter: Splitter, tokens_of: Callable[[pa.Array], np.ndarray], doc_id: str, text: str
) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each document.

    ``tokens_of`` gets distinct words in sorted order and returns the number of
    tokens of each.
    """

    def values(words: pa.Array, uses: np.ndarray) -> dict:
        return {"tokens": tokens_of(words).astype(np.int32)}

    def add_up(found: pd.DataFrame, at: np.ndarray) -> Callable[[np.ndarray, np.ndarray], pd.DataFrame]:
        tokens = unpack_numbers(found["tokens"], np.int32)[at]

        def of_documents(codes: np.ndarray, n_words: np.ndarray) -> pd.DataFrame:
            total = np.concatenate(([0], np.cumsum(tokens[codes], dtype=np.int64)))
            ends = np.cumsum(n_words)
            return pd.DataFrame({"n_words": n_words, "n_tokens": total[ends] - total[ends - n_words]})

        return of_documents

    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.lit(True).alias("counted"))
    by_word = block_words(own, splitter).drop("uses").repartition("word").sortWithinPartitions("word")
    found = word_values(by_word.withColumn("uses", F.lit(1)), values, "tokens binary")
    return join_by_place(own, splitter, found, add_up, "n_words long, n_tokens long")
