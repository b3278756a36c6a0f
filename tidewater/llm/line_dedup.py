"""Removal of passages that an earlier document has already.

A passage is looked up by its runs: from each line, and up to each line, the
fewest whole lines that together have enough words. Each run leads by its hash
to the first document that has it, so a run gives one candidate however many
documents share it, and frequent passages cost no more than rare ones. Every
line of a long enough common passage lies in one of its runs, also where single
lines of it are common elsewhere.

Two documents that meet this way are aligned by patience sorting: their common
runs are dealt into sequences that stand in the same order on both sides, and
runs that continue each other become one block. Passages that moved are in
another sequence and are found too. The blocks go from the later document.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that a common block must have.
MIN_WORDS = 20

# An odd number, so that its powers have inverses among 64-bit integers.
BASE = 0x9E3779B97F4A7C15

BLANK = " \t\n\x0b\f\r"


def rising_sequences(values: list[int]) -> list[list[int]]:
    """All places of ``values``, dealt into the fewest sequences that never fall.

    As in patience sorting, a value goes on the pile with the largest last value
    that isn't above it.
    """
    lasts: list[int] = []
    piles: list[list[int]] = []
    for i, value in enumerate(values):
        at = bisect_right(lasts, value) - 1
        if at < 0:
            lasts.insert(0, value)
            piles.insert(0, [i])
        else:
            lasts[at] = value
            piles[at].append(i)
    return piles


def common_blocks(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Blocks of two aligned documents, from their common runs.

    Runs and blocks are first and last place in the later document, and first
    place in the earlier one.
    """
    runs = sorted(runs, key=lambda r: (r[0], -r[2], r[1]))
    blocks = []
    for sequence in rising_sequences([earlier for _, _, earlier in runs]):
        block = None
        for first, last, earlier in (runs[i] for i in sequence):
            if block and first <= block[1] + 1 and first - earlier == block[0] - block[2]:
                block[1] = max(block[1], last)
            else:
                block = [first, last, earlier]
                blocks.append(block)
    return sorted(map(tuple, blocks))


def run_edges(words: np.ndarray, sizes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and line after the last of every shortest run, for documents
    of ``sizes`` lines that stand one after the other."""
    before = np.concatenate(([0], np.cumsum(words)))
    ends = np.cumsum(sizes)
    at = np.arange(len(words))
    forward = np.searchsorted(before, before[:-1] + min_words, "left")
    backward = np.searchsorted(before, before[1:] - min_words, "right") - 1
    whole, back = forward <= np.repeat(ends, sizes), backward >= np.repeat(ends - sizes, sizes)
    edges = np.concatenate((at[whole], backward[back])), np.concatenate((forward[whole], at[back] + 1))
    first, size = np.divmod(np.unique(edges[0] * (len(words) + 1) + edges[1] - edges[0]), len(words) + 1)
    return first, first + size


def run_hashes(lines: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run from the hashes of its lines and their order."""

    def powers(base: int) -> np.ndarray:
        factors = np.full(len(lines) + 1, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(lines.view(np.uint64) * powers(BASE)[:-1], dtype=np.uint64)))
    return ((total[end] - total[first]) * powers(pow(BASE, -1, 1 << 64))[first]).view(np.int64)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Every document without the lines that repeat an earlier one.

    A line goes if it belongs to a run of lines with at least ``min_words`` words
    that an earlier document has in full. Documents are in the order of their
    identifiers; different texts that share an identifier are documents of their
    own, in the order of a hash, and equal ones are the same document. Lines are
    equal when identical without the white space around them; lines without
    words neither match, break a run, nor go.

    Returns ``doc_id``, ``text`` (the lines that stay), ``n_lines``, ``removed``
    (numbers of the removed lines, from 0) and ``blocks`` (first and last line of
    each common block, the earlier document and its first line there; blocks with
    different documents may overlap). Null texts stay null, documents without
    identifier stay whole, and an empty table gives no rows.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    id_type = own.schema["doc_id"].dataType.simpleString()
    numbered = F.transform(
        F.split("text", "\n"), lambda line, i: F.struct(i.alias("no"), F.regexp_replace(line, r"^\s+|\s+$", "").alias("line"))
    )
    lines = F.transform(
        F.filter(numbered, lambda x: x["line"] != ""),
        lambda x: F.struct(
            x["no"].alias("no"), F.xxhash64(x["line"]).alias("hash"), F.regexp_count(x["line"], F.lit(r"\S+")).alias("words")
        ),
    )

    def shortest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("lines")
            no, hashes, words = (c.to_numpy(zero_copy_only=False) for c in found.flatten().flatten())
            sizes = found.value_lengths().to_numpy(zero_copy_only=False)
            first, end = run_edges(words, sizes, min_words)
            row = np.repeat(np.arange(len(sizes)), sizes)[first]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "text_key": batch.column("text_key").take(pa.array(row)),
                "first": no[first].astype(np.int32),
                "last": no[end - 1].astype(np.int32),
                "run": run_hashes(hashes, first, end),
            })

    runs = (
        own.where("doc_id is not null and text is not null")
        .select("doc_id", "text_key", lines.alias("lines"))
        .mapInArrow(shortest_runs, f"doc_id {id_type}, text_key long, first int, last int, run long")
        .checkpoint()
    )
    document = F.struct("doc_id", "text_key")
    origins = (
        runs.groupBy("run")
        .agg(F.min(F.struct(document.alias("document"), "first")).alias("origin"), F.max(document).alias("latest"))
        .where("origin.document < latest")
        .select("run", "origin")
    )
    match = F.struct(
        "first", "last", F.col("origin.document.doc_id").alias("earlier_id"),
        F.col("origin.document.text_key").alias("earlier_key"), F.col("origin.first").alias("earlier_first"),
    )
    matches = (
        runs.join(origins, "run")
        .where(document > F.col("origin.document"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(match).alias("matches"))
    )

    block = f"struct<first int, last int, earlier_id {id_type}, earlier_first int>"

    @F.pandas_udf(f"text string, removed array<int>, blocks array<{block}>")
    def shortened(texts: pd.Series, matches: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, matches):
            if found is None:
                out.append((None, [], []))
                continue
            partners = defaultdict(list)
            for m in found:
                partners[m["earlier_id"], m["earlier_key"]].append((m["first"], m["last"], m["earlier_first"]))
            blocks = sorted(
                (first, last, earlier_id, at)
                for (earlier_id, _), runs in partners.items()
                for first, last, at in common_blocks(runs)
            )
            kept, removed, upto, at = [], [], -1, 0
            for no, line in enumerate(text.split("\n")):
                while at < len(blocks) and blocks[at][0] <= no:
                    upto, at = max(upto, blocks[at][1]), at + 1
                if no <= upto and line.strip(BLANK):
                    removed.append(no)
                else:
                    kept.append(line)
            names = ("first", "last", "earlier_id", "earlier_first")
            out.append(("\n".join(kept), removed, [dict(zip(names, b)) for b in blocks]))
        return pd.DataFrame(out, columns=["text", "removed", "blocks"])

    # texts without a match stay out of Python
    change = shortened(F.when(F.col("matches").isNotNull(), F.col("text")), F.col("matches"))
    return (
        own.join(matches, ["doc_id", "text_key"], "left")
        .withColumn("change", change)
        .select(
            "doc_id",
            F.coalesce("change.text", "text").alias("text"),
            F.size(F.split("text", "\n")).alias("n_lines"),
            "change.removed",
            "change.blocks",
        )
    )
