"""A Merkle manifest of a table: stored levels, climbed by a recursive query.

Rows are the leaves. In each group of rows, every three consecutive nodes have
their hash above them, until one is left; the groups' last nodes are joined to
one root the same way. Neighbouring nodes are stored together with the levels
above them, as a block that names the block over it. A recursive query climbs
from block to block and collects what stands beside the way to the root. Each
row's hash is then folded with its siblings, level by level.

If that ends in another root, the row isn't what it was.
"""

from __future__ import annotations

from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FANOUT = 3

# Levels in a block, and the nodes in its lowest one.
LEVELS_AT_ONCE = 6
WIDTH = FANOUT**LEVELS_AT_ONCE

# Identifiers of blocks: the storey, then the place of the first leaf of the tree plus that of the block in it.
STOREY = 1 << 48
# Storeys that join the groups are numbered from here.
JOINING = 64

BLOCKS = (
    "id long, parent long, place int, tree long, tree_no long, size long, at long, hash binary, levels array<array<binary>>"
)


def _run_hash(*nodes: str) -> str:
    return f"unhex(sha2(lower(concat_ws('', {', '.join(f'hex({n})' for n in nodes)})), 256))"


def _run(nodes: str, number: str) -> list[str]:
    """The nodes of a run; what a shorter one lacks is null."""
    return [f"get({nodes}, cast({FANOUT} * ({number}) + {i} AS int))" for i in range(FANOUT)]


# All levels over ``nodes``, up to ``height``.
LEVELS = f"""
aggregate(array_repeat(0, height), array(nodes), (levels, _) -> concat(levels, array(
  transform(sequence(0, (size(element_at(levels, -1)) - 1) div {FANOUT}), i -> {_run_hash(*_run("element_at(levels, -1)", "i"))})
)))
"""

# For each level of a block the run that the way up from ``place`` leads through, and the place in it.
WAY = f"""
transform(levels, (nodes, up) -> struct(
  cast(place div cast(power({FANOUT}, up) AS int) % {FANOUT} AS int) AS place,
  array({", ".join(_run("nodes", f"place div cast(power({FANOUT}, up + 1) AS int)"))}) AS run
))
"""

CLIMB = f"""
WITH RECURSIVE climb(block, parent, place, way) AS (
  SELECT id, parent, place, CAST(array() AS array<struct<place: int, run: array<binary>>>) FROM {{lowest}}
  UNION ALL
  SELECT block, next, next_place, concat(way, {WAY}) FROM climb JOIN {{above}} ON id = parent
)
SELECT block, way AS way_above FROM climb WHERE parent IS NULL
"""

FOLDED = f"""
aggregate(way, claimed, (folded, step) -> {_run_hash(*[f"if(step.place = {i}, folded, step.run[{i}])" for i in range(FANOUT)])})
"""

PROOF = """
unhex(sha2(lower(concat_ws('', transform(way, step ->
  concat_ws('', transform(filter(step.run, (h, i) -> i <> step.place), h -> hex(h)))))), 256))
"""


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 of some columns, each with its length in bytes; null is ``-``."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _numbered(rows: DataFrame, name: str, *keys: str) -> DataFrame:
    """Rows with their place, from 0, in the order of ``keys`` over the whole table."""
    # the identifier holds the number of the partition and of the row inside it
    spread = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    spread = spread.withColumn("_part", F.shiftright("_at", 33)).checkpoint()
    parts, starts, before = sorted(spread.groupBy("_part").count().collect()), [], 0
    for _, n in parts:
        starts.append(before)
        before += n
    starts = pa.table({"_part": pa.array([p for p, _ in parts], pa.int64()), "_before": pa.array(starts, pa.int64())})
    inside = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = spread.join(F.broadcast(rows.sparkSession.createDataFrame(starts)), "_part")
    return numbered.withColumn(name, F.col("_before") + inside).drop("_part", "_before", "_at")


def _above(storey: int, tree: str, at: str) -> dict[str, Column]:
    """The block that holds a node, and the node's place in it."""
    return {
        "parent": (storey * STOREY + F.expr(f"{tree} + {at} div {WIDTH}")).cast("long"),
        "place": (F.col(at) % WIDTH).cast("int"),
    }


def _store_levels(nodes: DataFrame, folder: str, largest: int, storey: int = 0) -> None:
    """Write the levels over ``nodes`` until each tree has one node.

    A block of neighbours is hashed over several levels at once, so a few
    shuffles are enough for any number of rows.
    """
    while True:
        within = _above(storey + 1, "tree", "at")
        # a tree's last node goes on to the levels that join trees
        joined = _above(JOINING, "0", "tree_no") if storey < JOINING else dict.fromkeys(within, F.lit(None))
        blocks = (
            nodes.groupBy("tree", "tree_no", "size", F.expr(f"at div {WIDTH}").alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("at", "hash")))["hash"].alias("nodes"))
            .withColumn("height", sum((F.col("size") > FANOUT**i).cast("int") for i in range(LEVELS_AT_ONCE)))
            .withColumn("all", F.expr(LEVELS))
            .withColumns({"at": F.col("block"), "size": F.expr(f"(size + {WIDTH - 1}) div {WIDTH}")})
            .withColumns({
                "id": storey * STOREY + F.col("tree") + F.col("at"),
                "hash": F.element_at("all", -1)[0],
                "levels": F.slice("all", 1, F.col("height")),
                **{name: F.when(F.col("size") == 1, joined[name]).otherwise(within[name]) for name in within},
            })
        )
        path = f"{folder}/blocks/{storey}"
        blocks.select(*[c.split()[0] for c in BLOCKS.split(", ")]).write.parquet(path)
        storey, largest = storey + 1, ceil(largest / WIDTH)
        if largest <= 1:
            return
        nodes = nodes.sparkSession.read.schema(BLOCKS).parquet(path).where("size > 1")


def build(rows: DataFrame, folder: str, leaf: str = "leaf", group: str = "group", order: str = "order") -> DataFrame:
    """Store the levels over ``rows`` under ``folder`` and return the leaves.

    ``leaf`` is a row's hash (binary). Groups are in their own order, null
    first, and rows of a group in that of ``order``, null first and ties by
    hash. Returns all columns with ``leaf_no`` (the row's place in the table),
    ``parent`` (its block) and ``place`` (in the block), ``subroot`` and ``root``.
    Repeated rows are leaves of their own. An empty table has no root.
    """
    leaves = _numbered(rows, "leaf_no", group, order, leaf)
    trees = leaves.groupBy(F.col(group).alias("_group")).agg(F.min("leaf_no").alias("tree"), F.count("*").alias("size"))
    trees = _numbered(trees, "tree_no", "tree")
    n_trees, largest = trees.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()

    leaves = leaves.join(trees, leaves[group].eqNullSafe(trees["_group"])).drop("_group")
    leaves = leaves.withColumn("at", F.col("leaf_no") - F.col("tree"))
    _store_levels(leaves.select("tree", "tree_no", "size", "at", F.col(leaf).alias("hash")), folder, largest)

    stored = blocks(rows.sparkSession, folder)
    subroots = stored.where(f"size = 1 AND id < {JOINING * STOREY}").select("tree", "tree_no", "hash")
    zero = F.lit(0).cast("long")
    joined = subroots.select(
        zero.alias("tree"), zero.alias("tree_no"), F.lit(n_trees).cast("long").alias("size"), F.col("tree_no").alias("at"), "hash"
    )
    _store_levels(joined, folder, n_trees, JOINING)
    root = blocks(rows.sparkSession, folder).where("parent IS NULL").select("hash").first()
    leaves = leaves.withColumns(_above(0, "tree", "at")).join(subroots.select("tree", F.col("hash").alias("subroot")), "tree")
    return leaves.drop("tree", "size", "tree_no", "at").withColumn("root", F.lit(root and bytes(root[0])))


def blocks(spark: SparkSession, folder: str) -> DataFrame:
    """All blocks that ``build`` has stored."""
    return spark.read.schema(BLOCKS).option("recursiveFileLookup", "true").parquet(f"{folder}/blocks")


def verify(leaves: DataFrame, folder: str, claimed: str = "claimed") -> DataFrame:
    """Carry a hash of each row up to the root, with the stored siblings.

    ``leaves`` comes from ``build``; ``claimed`` is the hash of the row as it is
    now. Adds ``proof`` (SHA-256 of all siblings on the way, as hexadecimal
    text), ``folded_root`` and ``verified``: whether that is the stored root.
    """
    spark = leaves.sparkSession
    # a block comes back for each storey, so no fixed number of rows is too many
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    stored = blocks(spark, folder)
    lowest = stored.where(F.col("id") < STOREY)
    above = stored.where(F.col("id") >= STOREY).select(
        "id", F.col("parent").alias("next"), F.col("place").alias("next_place"), "levels"
    )
    ways = spark.sql(CLIMB, lowest=lowest.select("id", "parent", "place"), above=above)
    known = lowest.select(F.col("id").alias("block"), "levels").join(ways, "block")
    carried = (
        leaves.join(known, leaves["parent"] == known["block"])
        .withColumn("way", F.concat(F.expr(WAY), "way_above"))
        .drop("block", "levels", "way_above")
    )
    found = {"proof": F.expr(PROOF), "folded_root": F.expr(FOLDED.replace("claimed", f"`{claimed}`"))}
    return carried.withColumns(found).drop("way").withColumn("verified", F.col("folded_root") == F.col("root"))
