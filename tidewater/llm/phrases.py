"""How often the learned texts have each run of two and of three tokens.

Texts are taken in runs of documents. A run lists its distinct phrases as sorted
48-bit hashes, cut into ranges. All lists of a range meet in one task, which adds
up the uses of each phrase and hands the sums back in the order of each list.
Hashes deal phrases evenly, so a frequent word or phrase weighs on no single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tidewater.llm.vocabulary import returning_memory
from tidewater.llm.words import Splitter, block_runs, pack_numbers, read_alike, unpack_numbers

# Bytes of text for each range of hashes.
RANGE_BYTES = 1 << 24
BITS = 48

START, END = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
SUMS = "block long, run int, range int, sums binary, once array<long>, twice array<long>"


def word_keys(words: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words))


def with_ends(values: np.ndarray, n_words: np.ndarray, end) -> np.ndarray:
    """The values of the words, with that of an end after each text."""
    return np.insert(values, np.cumsum(n_words), end)


def one_before(values: np.ndarray, n_words: np.ndarray, start) -> np.ndarray:
    """For each word and end the value of the token before it, ``start`` at a text's start."""
    before = np.roll(values, 1)
    before[np.cumsum(n_words + 1) - n_words - 1] = start
    return before


def phrase_keys(keys: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Two rows with a hash for each word and end: of the two and of the three
    tokens that end there. The last bit tells which."""

    def joined(before: np.ndarray, own: np.ndarray) -> np.ndarray:
        both = (before ^ before >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) + own
        both = (both ^ both >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
        return both ^ both >> np.uint64(32)

    own = with_ends(keys, n_words, END)
    two = joined(one_before(own, n_words, START), own)
    three = joined(one_before(two, n_words, START), own)
    rest = np.uint64(64 - BITS)
    return np.array([two >> rest & ~np.uint64(1), three >> rest | np.uint64(1)])


def count_phrases(docs: DataFrame, splitter: Splitter, n_bytes: int) -> DataFrame:
    """The sums for each run of documents; ``docs`` as in :func:`words.block_words`,
    with ``n_bytes`` of text. ``once`` and ``twice`` are the numbers of phrases of
    two and of three tokens with so many uses, given once for each range."""
    ranges = 1 + n_bytes // RANGE_BYTES
    edges = np.array([(i << BITS) // ranges for i in range(1, ranges)], np.uint64)

    @returning_memory
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for name, run, words, codes, sizes, counted in block_runs(batches, splitter):
            if words is not block:
                block, keys = words, word_keys(words)
            phrases, at = np.unique(phrase_keys(keys[codes], sizes), return_inverse=True)
            uses = np.bincount(at.ravel(), weights=np.tile(np.repeat(counted, sizes + 1), 2), minlength=len(phrases)).astype(np.int64)
            cuts = np.searchsorted(phrases, edges)
            parts = [(pack_numbers(np.diff(p, prepend=np.uint64(0))), pack_numbers(u)) for p, u in zip(np.split(phrases, cuts), np.split(uses, cuts))]
            yield pa.RecordBatch.from_pydict({
                "block": [name] * ranges, "run": pa.array([run] * ranges, pa.int32()), "range": pa.array(range(ranges), pa.int32()),
                "phrases": [p for p, _ in parts], "uses": [u for _, u in parts],
            })

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        phrases = [unpack_numbers([p], np.uint64) for p in rows["phrases"]]
        ends = np.cumsum([len(p) for p in phrases])
        known, at = np.unique(np.concatenate([np.cumsum(p, dtype=np.uint64) for p in phrases]), return_inverse=True)
        sums = np.bincount(at, weights=unpack_numbers(rows["uses"], np.int64), minlength=len(known)).astype(np.int64)
        three = known & np.uint64(1) == 1
        found = rows[["block", "run", "range"]].assign(sums=[pack_numbers(s) for s in np.split(sums[at], ends[:-1])])
        for name, n in (("once", 1), ("twice", 2)):
            numbers = [int((sums[~three] == n).sum()), int((sums[three] == n).sum())]
            found[name] = [numbers] + [None] * (len(found) - 1)
        return found

    listed = read_alike(docs).mapInArrow(lists, "block long, run int, range int, phrases binary, uses binary")
    return listed.groupBy("range").applyInPandas(add_up, SUMS)


def uses_of_phrases(sums: pd.DataFrame, keys: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """The uses of the phrases that end at each word and end of a run, in rows as
    in :func:`phrase_keys`; ``sums`` are the run's."""
    phrases, at = np.unique(phrase_keys(keys, n_words), return_inverse=True)
    parts = sums.drop_duplicates("range").sort_values("range")["sums"]  # equal blocks have equal sums
    found = unpack_numbers(parts, np.int64)
    if len(found) != len(phrases):
        raise RuntimeError("The documents changed while their phrases were counted.")
    return found[at].reshape(2, -1).astype(np.float64)
