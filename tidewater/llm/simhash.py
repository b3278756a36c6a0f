"""SimHash near-duplicates with a Gray-ordered hierarchical index.

Two fingerprints that differ in few bits agree on most of their eight bytes.
The upper nodes of the index are masked bit patterns: a fingerprint lies under
one node for each choice of bytes that may differ, and all fingerprints of a
node share the other bytes. Below a node they are sorted by Gray rank, so that
those sharing further leading bits stand side by side and form lower nodes.
The search walks pairs of nodes downwards, adds up the differing bits and drops
a pair of whole groups as soon as the sum is over the limit.

With a limit of two bits, sixteen bits are free below an upper node: it holds
at most 65,536 different fingerprints, however large the table is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

# Bits that each level of lower nodes adds to the shared pattern.
LEVEL_BITS = 4
# Node pairs that are expanded at once.
PAIRS_AT_ONCE = 1 << 17
# Shingles whose bits are counted at once.
HASHES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A bit is set if it is set in over half of the shingles' hashes. A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), last.tolist())),
        np.uint64,
        n,
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        octets = hashes[at : at + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each unsigned value in the Gray-code sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(values: np.ndarray, free_bits: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ``i < j`` in ``values`` (distinct, sorted by Gray rank) that differ
    in at most ``max_bits`` of their lowest ``free_bits`` bits."""
    # Levels from the whole group down to single fingerprints; a node is a run of places.
    levels = []
    for low in range(free_bits - LEVEL_BITS, -LEVEL_BITS, -LEVEL_BITS):
        pattern = values >> np.uint64(max(low, 0))
        levels.append((pattern, np.flatnonzero(np.concatenate(([True], pattern[1:] != pattern[:-1])))))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]  # level, node pair
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            waiting += [(level, a[k : k + PAIRS_AT_ONCE], b[k : k + PAIRS_AT_ONCE]) for k in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        pattern, nodes = levels[level]
        above = levels[level - 1][1] if level else np.zeros(1, np.int64)
        first = np.searchsorted(nodes, above)
        count = np.diff(np.append(first, len(nodes)))
        # every child of a with every child of b
        width, pairs = count[b], count[a] * count[b]
        owner = np.repeat(np.arange(len(a)), pairs)
        k = np.arange(len(owner)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        left, right = first[a][owner] + k // width[owner], first[b][owner] + k % width[owner]
        # the pattern holds all bits so far, so this is the accumulated difference
        differing = np.bitwise_count(pattern[nodes[left]] ^ pattern[nodes[right]])
        near = (differing <= max_bits) & (left <= right)
        left, right = left[near], right[near]
        if level + 1 < len(levels):
            if len(left):
                waiting.append((level + 1, left, right))
        else:
            apart = left != right
            found.append((left[apart], right[apart]))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def spanning_links(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each place, the smallest place that the links ``a, b`` connect it with."""
    root = np.arange(size)
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _links_below(groups: Iterator[pd.DataFrame], free_masks: list[int], max_bits: int) -> Iterator[pd.DataFrame]:
    for batch in groups:
        out_a, out_b = [], []
        for mask_no, members in zip(batch["mask_no"], batch["members"]):
            prints = np.sort(np.asarray(members, dtype="int64").view("uint64"))
            # the free bytes side by side, as the lowest bits
            octets = prints.astype(">u8").view(np.uint8).reshape(-1, 8)
            free = [i for i in range(8) if free_masks[mask_no] >> (8 * (7 - i)) & 255]
            low = np.zeros(len(prints), np.uint64)
            for i in free:
                low = (low << np.uint64(8)) | octets[:, i].astype(np.uint64)
            order = np.argsort(gray_rank(low))
            i, j = close_pairs(low[order], 8 * len(free), max_bits)
            root = spanning_links(len(order), i, j)
            linked = np.flatnonzero(root != np.arange(len(order)))
            out_a.append(prints[order][linked])
            out_b.append(prints[order][root[linked]])
        if out_a:
            yield pd.DataFrame(
                {"a": np.concatenate(out_a).view("int64"), "b": np.concatenate(out_b).view("int64")}
            )


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has one column ``fingerprint`` of distinct values. Not every
    close pair is returned, but each is connected through returned links.
    """
    free_masks = [
        sum(255 << (8 * i) for i in places) for places in combinations(range(8), max_bits)
    ]
    signed = [~m if ~m >= -(1 << 63) else ~m + (1 << 64) for m in free_masks]
    nodes = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])
    groups = (
        prints.select("fingerprint", F.posexplode(nodes).alias("mask_no", "pattern"))
        .groupBy("mask_no", "pattern")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    return groups.select("mask_no", "members").mapInPandas(
        lambda batches: _links_below(batches, free_masks, max_bits), "a long, b long"
    )


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it is in.

    Returns ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``:
    the smallest identifier reachable over links of at most ``max_bits``
    differing bits. Copies share a fingerprint and therefore a group. A null
    text counts as empty; texts without words have fingerprint zero and are
    linked like others. Repeated rows stay repeated. Null identifiers are
    passed over when the smallest is chosen.
    """
    prints = docs.select(
        F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle_words).alias("fingerprint")
    ).checkpoint()
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    links = linked_fingerprints(smallest.select("fingerprint"), max_bits)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = smallest.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    components = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
