"""Near-duplicates by a chosen-path set similarity join.

A document is the set of its word pairs, and a row of minwise tokens stands for
the set: two documents agree in each of them with the probability that is their
similarity. Every tree starts with all documents in one node. A node selects a
few tokens by chance and hands each document on to one child for each of them,
so that similar documents stay together somewhere while others part. Nodes
branch until they are small, or until they hold hardly anything but similar
documents; then their documents are compared. Further trees, with other choices,
find what one has missed.

A pair of documents of similarity 0.8 escapes one tree with a probability of
0.06 and all of them with one of about 0.0001.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.vocabulary import returning_memory

# Documents are linked from this share of common word pairs, in hundredths.
SIMILARITY = 80

TOKENS = 64
TREES = 4
# Tokens that a node selects.
CHOSEN = 2
# A node with at most so many documents is compared instead of branching,
SMALL = 64
# and so is one that keeps more than this share of the node above it.
DENSE = 0.6
# A sketch has two bits of each token. So many tokens must agree for a closer
# comparison: at similarity 0.8, 54 of 64 do on average, and fewer than 42 in one
# of 30,000 pairs.
AGREEING = 42
# From here on, a pair is nearly always similar enough.
LIKELY = 59
# Rows that meet in one task when a large node is compared in blocks: first
# sketches, then whole sets.
SKETCH_BLOCK = 8192
BLOCK = 512
# Numbers that are broadcast, at eight bytes each.
BROADCAST_NUMBERS = 4_000_000
# Bytes that Python tasks get at once.
BATCH_BYTES = 16 << 20

# Word hashes that a task keeps.
KNOWN_WORDS = 1 << 18
SETS = "doc_id long, n_shingles long, set_key binary, tokens binary, low long, high long, shingles binary"
FOUND = "member long, low long, high long, node long, above long"
NODES = f"{FOUND}, size long, final boolean"
MERGED = "member long, set_size long, node long, label long, low long, high long, asks boolean"


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with all bits depending on each other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


# One odd factor for each minwise token.
FACTORS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


class _Words(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingles(text: str | None, known: dict | None = None) -> np.ndarray:
    """The hashes of a text's distinct word pairs, ascending.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    single word is a set of its own; a text without words gives an empty set.
    """
    words = (text or "").encode().lower().split()
    known = _Words() if known is None else known
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    if len(words) < 2:
        return mixed(hashes)
    return np.unique(mixed(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]))


def minwise_tokens(hashes: np.ndarray) -> np.ndarray:
    """For each factor, the smallest product with any of the hashes."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[at : at + 4096, None] * FACTORS).min(axis=0))
    return mixed(least)


@returning_memory
def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = _Words()
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = [shingles(text.as_py(), known) for text in part.column(1)]
            tokens = [minwise_tokens(s) for s in sets]
            bits = np.array(tokens).reshape(-1, TOKENS)
            low, high = (np.packbits((bits >> np.uint64(i) & np.uint64(1)).astype(bool), axis=1).view(np.int64)[:, 0] for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([t.astype(np.uint16).tobytes() for t in tokens], pa.binary()), pa.array(low), pa.array(high),
                 pa.array([s.tobytes() for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "tokens", "low", "high", "shingles"],
            )


def _children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every node's children for one document: a token selects the child."""
    for batch in batches:
        sizes = batch["nodes"].map(len).to_numpy()
        row = np.repeat(np.arange(len(batch)), sizes)
        nodes = np.array([n["node"] for nodes in batch["nodes"] for n in nodes], np.int64).view(np.uint64)
        above = np.array([n["size"] for nodes in batch["nodes"] for n in nodes], np.int64)
        tokens = np.frombuffer(b"".join(batch["tokens"]), np.uint16).reshape(-1, TOKENS)
        first = mixed(nodes) % np.uint64(TOKENS)
        for nth in range(CHOSEN):
            # another token each time
            place = (first + np.uint64(nth) * (np.uint64(1) + mixed(nodes + np.uint64(1)) % np.uint64(TOKENS - 1))) % np.uint64(TOKENS)
            token = tokens[row, place.astype(np.int64)].astype(np.uint64)
            child = mixed(mixed(nodes + place + np.uint64(1)) ^ token)
            yield pd.DataFrame(
                {"member": batch["member"].to_numpy()[row], "low": batch["low"].to_numpy()[row], "high": batch["high"].to_numpy()[row],
                 "node": child.view(np.int64), "above": above}
            )


def _final_nodes(members: DataFrame, folder: str) -> DataFrame:
    """The nodes in which documents are compared: ``node``, ``size``, ``member``, ``low``, ``high``."""
    spark, level, n = members.sparkSession, 0, members.count()
    roots = [F.struct(F.lit(tree).cast("long").alias("node"), F.lit(n).cast("long").alias("size")) for tree in range(TREES)]
    waiting = members.withColumn("nodes", F.array(*roots))
    while True:
        path = f"{folder}/found/level={level}"
        waiting.select("member", "low", "high", "tokens", "nodes").mapInPandas(_children, FOUND).write.parquet(path)
        found = spark.read.schema(FOUND).parquet(path)
        sizes = found.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        final = (F.col("size") <= SMALL) | (F.col("size") > DENSE * F.col("above"))
        path = f"{folder}/nodes/level={level}"
        found.join(sizes, "node").withColumn("final", final).write.parquet(path)
        branching = spark.read.schema(NODES).parquet(path).where("not final")
        if not branching.head(1):
            break
        waiting = members.join(branching.groupBy("member").agg(F.collect_list(F.struct("node", "size")).alias("nodes")), "member")
        level += 1
    every = spark.read.schema(NODES).parquet(*[f"{folder}/nodes/level={i}" for i in range(level + 1)])
    return every.where("final").select("node", "size", "member", "low", "high")


def _runs(part: np.ndarray) -> int:
    """The length of the longest run of equal values."""
    starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
    return int(np.diff(starts).max())


def _agreeing(rows: pd.DataFrame) -> Callable[[slice, slice], np.ndarray]:
    """Compares two selections of rows: tokens that agree, or 0 in different parts."""
    part = rows["part"].to_numpy()
    low, high = (rows[c].to_numpy().view(np.uint64) for c in ("low", "high"))

    def count(a: slice, b: slice) -> np.ndarray:
        return np.where(part[a] == part[b], TOKENS - np.bitwise_count((low[a] ^ low[b]) | (high[a] ^ high[b])), 0)

    return count


def partners(rows: pd.DataFrame) -> pd.DataFrame:
    """For each row the member of its part that it should be compared with first.

    That is the smallest one of those likely to be similar, or else the one that
    agrees most. Rows are sorted by ``part`` and ``member``."""
    member, agreeing = rows["member"].to_numpy(), _agreeing(rows)
    best, partner = np.full(len(rows), AGREEING - 1), np.zeros(len(rows), np.int64)
    longest = _runs(rows["part"].to_numpy()) if len(rows) else 0
    # smaller members first, from the smallest; then larger ones, from the nearest
    for apart in [*range(longest - 1, 0, -1), *range(-1, -longest, -1)]:
        own, other = (slice(apart, None), slice(None, -apart)) if apart > 0 else (slice(None, apart), slice(-apart, None))
        score = np.minimum(agreeing(own, other), LIKELY)
        at = np.flatnonzero(score > best[own])
        best[at + max(apart, 0)] = score[at]
        partner[at + max(apart, 0)] = member[other][at]
    named = best >= AGREEING
    return pd.DataFrame({"a": member[named], "b": partner[named], "agreeing": best[named]})


def pairs_between(rows: pd.DataFrame) -> pd.DataFrame:
    """All pairs of a part with different labels that may be similar."""
    member, label, agreeing = rows["member"].to_numpy(), rows["label"].to_numpy(), _agreeing(rows)
    found = [(member[:0], member[:0])]
    for apart in range(1, _runs(rows["part"].to_numpy()) if len(rows) else 0):
        earlier, later = slice(None, -apart), slice(apart, None)
        close = (agreeing(earlier, later) >= AGREEING) & (label[earlier] != label[later])
        found.append((member[earlier][close], member[later][close]))
    a, b = (np.concatenate(x) for x in zip(*found))
    return pd.DataFrame({"a": a, "b": b})


def _comparable(size: np.ndarray, low: np.ndarray, high: np.ndarray, own: tuple[int, int, int]) -> np.ndarray:
    """Which sets may be similar to one with the size and sketch ``own``, by their
    sizes and the tokens that agree."""
    alike = np.minimum(size, own[0]) * 100 >= np.maximum(size, own[0]) * SIMILARITY
    return alike & (np.bitwise_count((low ^ own[1]) | (high ^ own[2])) <= TOKENS - AGREEING)


def rows_to_compare(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows whose whole sets must be looked at: those that ``ask`` and may be
    similar to others of their part with another label, and these others."""
    found = [rows[:0]]
    for _, part in rows.groupby("part"):
        held, asking = part[~part["asks"]], part[part["asks"]]
        label, size, needed, asked = held["label"].to_numpy(), held["set_size"].to_numpy(), np.zeros(len(held), bool), []
        low, high = (held[c].to_numpy().view(np.uint64) for c in ("low", "high"))
        sketches = zip(asking["set_size"], *(asking[c].to_numpy().view(np.uint64) for c in ("low", "high")))
        for own_label, own in zip(asking["label"], sketches):
            near = _comparable(size, low, high, own) & (label != own_label)
            needed |= near
            asked.append(near.any())
        found += [held[needed], asking[np.array(asked, bool)]]
    return pd.concat(found)[["node", "member", "asks"]]


def links_between(rows: pd.DataFrame) -> pd.DataFrame:
    """Links from the rows that ``ask`` to others of their part, as few as it
    takes to join all labels that have similar members.

    Where rows have sketches (``low`` and ``high``), only sets that may be
    similar by them are compared."""
    found = []
    if "low" not in rows:
        rows = rows.assign(low=0, high=0)
    for _, part in rows.groupby("part"):
        held, asking = part[~part["asks"]], part[part["asks"]]
        if not len(held):
            continue
        sets = [np.frombuffer(s, np.uint64) for s in held["shingles"]]
        sizes = np.array([len(s) for s in sets])
        member, label = held["member"].to_numpy(), held["label"].to_numpy()
        low, high = (held[c].to_numpy().view(np.uint64) for c in ("low", "high"))
        labels = dict(zip(asking["member"], asking["label"]))
        sketches = zip(*(asking[c].to_numpy().view(np.uint64) for c in ("low", "high")))
        for asks, own, sketch in zip(asking["member"], asking["shingles"], sketches):
            own_label, own = labels[asks], np.frombuffer(own, np.uint64)
            near = np.flatnonzero(_comparable(sizes, low, high, (len(own), *sketch)) & (label != own_label))
            if not len(near):
                continue
            values, size = np.concatenate([sets[i] for i in near]), sizes[near]
            there = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
            common = np.add.reduceat(there, np.cumsum(size) - size, dtype=np.int64)
            similar = near[100 * common >= SIMILARITY * (len(own) + size - common)]
            joined, one = np.unique(label[similar], return_index=True)
            found += [(asks, other) for other in member[similar][one]]
            label = np.where(np.isin(label, joined), own_label, label)
            labels = {m: own_label if x in joined else x for m, x in labels.items()} if len(joined) else labels
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _in_parts(rows: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame], found: str = "a long, b long") -> DataFrame:
    """Compare the rows of each ``part``, many parts at a time."""

    def whole_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (batch["part"] == batch["part"].iloc[-1]).to_numpy()  # it may go on in the next batch
            yield compare(batch[~last])
            rest = batch[last]
        if rest is not None:
            yield compare(rest)

    return rows.repartition("part").sortWithinPartitions("part", "member").mapInPandas(whole_parts, found)


def _small(rows: DataFrame) -> DataFrame:
    """Stored rows of numbers, to be broadcast if they are few enough. Then the
    other side of their join, which has far more bytes, isn't shuffled."""
    return F.broadcast(rows) if rows.count() * len(rows.columns) <= BROADCAST_NUMBERS else rows


def _sets_of(members: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """The whole sets of some members, stored apart from all others."""
    spark = members.sparkSession
    members.select(F.col("member").alias("row")).distinct().write.parquet(f"{folder}/members")
    wanted = spark.read.schema("row long").parquet(f"{folder}/members")
    few = sets.join(_small(wanted), "row", "left_semi").select(F.col("row").alias("member"), F.col("n_shingles").alias("size"), "shingles")
    few.write.parquet(f"{folder}/sets")
    return spark.read.schema("member long, size long, shingles binary").parquet(f"{folder}/sets")


def _linked(pairs: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    spark = pairs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.schema("a long, b long").parquet(f"{folder}/pairs")
    few = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("member")), sets, folder)

    # sets of very different sizes can't be similar, so they needn't meet
    size_a, size_b = (few.select(F.col("member").alias(x), F.col("size").alias(f"size_{x}")) for x in ("a", "b"))
    alike = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * SIMILARITY
    pairs = pairs.join(size_a, "a").join(size_b, "b").where(alike).select("a", "b")

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                common = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * common >= SIMILARITY * (len(left) + len(right) - common))
            yield batch.loc[keep, ["a", "b"]]

    both = pairs.join(few.select(F.col("member").alias("a"), F.col("shingles").alias("left")), "a")
    both = both.join(few.select(F.col("member").alias("b"), F.col("shingles").alias("right")), "b")
    both.select("a", "b", "left", "right").mapInPandas(similar, "a long, b long").write.parquet(f"{folder}/links")
    return spark.read.schema("a long, b long").parquet(f"{folder}/links")


def _mixed_nodes(nodes: DataFrame, involved: DataFrame, roots: DataFrame) -> DataFrame:
    """Nodes with documents of several components, each with its ``label``."""
    small = nodes.where(F.col("size") <= SMALL).join(involved, "member", "left_semi")
    known = small.unionByName(nodes.where(F.col("size") > SMALL)).join(roots, "member", "left")
    known = known.withColumn("label", F.coalesce("root", "member")).drop("root")
    several = known.groupBy("node").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    return known.join(several.select("node"), "node", "left_semi").checkpoint()


def _in_blocks(rows: DataFrame, block: int) -> DataFrame:
    """Deal the stored rows of each node to parts in which every row that ``asks``
    meets every other one once, a ``block`` of either at a time."""
    counts = rows.groupBy("node").agg(F.count_if("asks").alias("asking"), F.count_if(~F.col("asks")).alias("held"))
    counts = _small(counts.where("asking > 0 and held > 0").checkpoint())
    asking, held = (F.ceil(F.col(c) / block).cast("int") for c in ("asking", "held"))
    own = F.pmod(F.xxhash64("member", "asks"), F.when(F.col("asks"), asking).otherwise(held)).cast("int")
    every = F.sequence(F.lit(0), F.when(F.col("asks"), held).otherwise(asking) - 1)
    dealt = rows.join(counts, "node").withColumns({"own": own, "other": F.explode(every)})
    i, j = (F.when(F.col("asks"), F.col(a)).otherwise(F.col(b)) for a, b in (("own", "other"), ("other", "own")))
    return dealt.withColumn("part", F.xxhash64("node", i, j)).drop("asking", "held", "own", "other")


def _merged(large: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """Large nodes with the same main component as one node, named after it, in
    which each document stands once however many of the nodes have it.
    Documents outside the main component stand there a second time, as rows that ask."""
    counts = large.groupBy("node", "label").agg(F.count("*").alias("n"))
    main = _small(counts.groupBy("node").agg(F.max_by("label", "n").alias("main")).checkpoint())
    once = large.join(main, "node").select(F.col("main").alias("node"), "member", "label", "low", "high").distinct().checkpoint()
    sizes = sets.select(F.col("row").alias("member"), F.col("n_shingles").alias("set_size"))
    roles = F.when(F.col("label") == F.col("node"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    sizes.join(_small(once), "member").withColumn("asks", F.explode(roles)).write.parquet(f"{folder}/merged")
    return large.sparkSession.read.schema(MERGED).parquet(f"{folder}/merged")


def _links_in_large(large: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """Links between the components of large nodes.

    Such a node holds one large component and some other documents, and several
    nodes share most of both, so they are merged first. The other documents meet
    all documents of the node, a block of either at a time, and name one that is
    similar for each component, so that nothing grows with the number of pairs.
    They meet by their sketches first: whole sets, which are far larger, follow
    only for documents that may be similar to one of another component.
    """
    spark = large.sparkSession
    large = _merged(large, sets, folder)
    wanted = "node long, member long, asks boolean"
    _in_parts(_in_blocks(large, SKETCH_BLOCK), rows_to_compare, wanted).distinct().write.parquet(f"{folder}/wanted")
    rows = large.join(_small(spark.read.schema(wanted).parquet(f"{folder}/wanted")), ["node", "member", "asks"])
    met = _in_blocks(rows, BLOCK).join(_sets_of(rows, sets, folder).drop("size"), "member")
    return _in_parts(met, links_between)


def near_duplicates(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's number of distinct word pairs and its group of near-duplicates.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``: the smallest
    identifier that links lead to, where a link joins documents that share at
    least ``SIMILARITY`` hundredths of all word pairs that either has. Links are
    confirmed on whole sets. A document without words (or with a null text) is
    linked with none. Repeated rows stay repeated; null identifiers are passed
    over when the smallest is chosen. ``folder`` takes what is stored on the way.
    """
    spark = docs.sparkSession
    # long documents have large sets, and a task holds a batch of them at a time
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .mapInArrow(_sets, SETS)
        .withColumn("row", F.monotonically_increasing_id())
        .write.parquet(f"{folder}/documents")
    )
    sets = spark.read.schema(f"{SETS}, row long").parquet(f"{folder}/documents")
    # equal sets are one member, named after their first row
    filled = sets.where("n_shingles > 0")
    classes = filled.groupBy("set_key").agg(F.min("row").alias("member"), F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    classes = classes.checkpoint()
    members = filled.select(F.col("row").alias("member"), "tokens", "low", "high").join(_small(classes.select("member")), "member", "left_semi")
    members.write.parquet(f"{folder}/members")
    members = spark.read.schema("member long, tokens binary, low long, high long").parquet(f"{folder}/members")

    nodes = _final_nodes(members, folder)
    # A large node is dealt to parts; what doesn't meet here does so later.
    parts = F.ceil(F.col("size") / SMALL)
    part = F.when(parts > 1, F.xxhash64("node", F.pmod(F.xxhash64("node", "member"), parts))).otherwise(F.col("node"))
    near = _in_parts(nodes.select(part.alias("part"), "member", "low", "high"), partners, "a long, b long, agreeing long")
    near = near.groupBy("a").agg(F.min(F.struct(-F.col("agreeing"), "b")).alias("first")).select("a", "first.b").checkpoint()
    pairs = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = _linked(pairs, sets, f"{folder}/first")

    # only what isn't in one component by now is left to compare
    roots = connected_components(links).withColumnRenamed("node", "member")
    left = _mixed_nodes(nodes, near.select(F.col("a").alias("member")), roots)
    small = left.where(F.col("size") <= SMALL).select(F.col("node").alias("part"), "member", "low", "high", "label")
    # a star for each component says as much as its links, and takes fewer passes
    links = roots.select(F.col("member").alias("a"), F.col("root").alias("b"))
    links = links.unionByName(_linked(_in_parts(small, pairs_between).distinct(), sets, f"{folder}/second"))
    _links_in_large(left.where(F.col("size") > SMALL), sets, f"{folder}/large").distinct().write.parquet(f"{folder}/large/links")
    links = links.unionByName(spark.read.schema("a long, b long").parquet(f"{folder}/large/links"))

    roots = connected_components(links).withColumnRenamed("node", "member")
    rooted = classes.join(roots, "member", "left").where("root is not null or copies > 1")
    rooted = rooted.select("set_key", "least", F.coalesce("root", "member").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    grouped = rooted.join(groups, "root").select("set_key", "component_id", F.lit(True).alias("grouped"))
    return sets.join(grouped, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
