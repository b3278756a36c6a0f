"""The manifest and its proofs against hashes folded one by one, on rows made up here."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import merkle
from tidewater.llm.queries import tampered_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, root string, size long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(hashes):
    out = [hashes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i : i + 3])) for i in range(0, len(out[-1]), 3)])
    return out


def way_up(tree, at, carried):
    """The siblings of a leaf and the last hash, if ``carried`` takes its place."""
    siblings = ""
    for level in tree[:-1]:
        run = level[at // 3 * 3 : at // 3 * 3 + 3]
        siblings += "".join(h for i, h in enumerate(run) if i != at % 3)
        run[at % 3] = carried
        carried, at = sha("".join(run)), at // 3
    return siblings, carried


def plain_leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


# Made-up documents: one source holds most, one a single row, one is null.
ROWS = [(i, f"line {i}\nnext é", "en", "web", 5, "x", "y", 1) for i in range(40)] + [
    (40, None, None, None, None, None, None, None), (41, "", "de", None, 0, None, None, None),
    (42, "alone\n", "de", "Zoo", 6, None, None, None), (43, "w\n" * 100_000, "fr", "é", 1, None, None, None),
    (44, "\n", "fr", "é", 1, None, None, None),
]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:10], ROWS[40:43]], ids=["all", "one", "one source", "few"])
def test_documents_and_their_proofs(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in tampered_documents(spark, str(tmp_path)).collect()}
    assert sorted(found) == [r[0] for r in rows]
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: [r for r in rows if r[3] == s] for s in sources}
    trees = {s: levels([plain_leaf(r, r[1]) for r in members[s]]) for s in sources}
    top = levels([trees[s][-1][0] for s in sources])
    for at_top, source in enumerate(sources):
        for at, row in enumerate(members[source]):
            even = spark.range(1).select(F.crc32(F.lit(str(row[0])))).first()[0] % 2 == 0
            text = row[1].replace("\n", "") if even and row[1] is not None else row[1]
            low, carried = way_up(trees[source], at, plain_leaf(row, text))
            high, carried = way_up(top, at_top, carried)
            got = found[row[0]]
            assert (got["leaf"], got["subroot"], got["root"]) == (trees[source][0][at], trees[source][-1][0], top[-1][0])
            assert (got["proof_sha256"], got["folded_root"]) == (sha(low + high), carried)
            assert got["verified"] == (text == row[1])


def test_repeated_rows_and_null_order(spark, tmp_path):
    """Each row has its own leaf, whether or not others are equal to it."""
    rows = [(None, "a", "x"), (None, "b", "x"), (3, "a", None), (3, "a", None), (3, "c", None), (3, "a", None)]
    docs = spark.createDataFrame(rows, "id long, text string, kind string")
    leaves = docs.select("*", merkle.row_hash([F.col("text")]).alias("leaf"))
    built = merkle.build(leaves, str(tmp_path), group="kind", order="id")
    found = merkle.verify(built, str(tmp_path), claimed="leaf").collect()
    assert len(found) == len(rows) and all(r["verified"] for r in found)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert tampered_documents(spark, str(tmp_path)).count() == 0


def test_taller_trees_take_no_more_stages(spark, tmp_path):
    """Levels are climbed block by block, not one by one."""
    stages, tracker = {}, spark.sparkContext.statusTracker()
    for n in (30, 700):
        rows = spark.range(n).select("id", F.lit("x").alias("kind"), merkle.row_hash([F.col("id")]).alias("leaf"))
        built = merkle.build(rows, str(tmp_path / str(n)), group="kind", order="id")
        spark.sparkContext.setJobGroup(f"climb {n}", "carry hashes up")
        assert merkle.verify(built, str(tmp_path / str(n)), claimed="leaf").where("verified").count() == n
        stages[n] = sum(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(f"climb {n}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < stages[700] <= stages[30]


def test_trees_of_several_blocks(spark, tmp_path):
    """More rows than a block holds, in more groups than one block joins."""
    rows = [(i, f"g{i:04}" if i < 800 else "h") for i in range(2400)]
    docs = spark.createDataFrame(rows, "id long, kind string").select("*", merkle.row_hash([F.col("id")]).alias("leaf"))
    built = merkle.build(docs, str(tmp_path), group="kind", order="id")
    found = merkle.verify(built, str(tmp_path), claimed="leaf").collect()
    hashes = [sha(f"{len(str(i))}:{i}") for i, _ in rows]
    tree = levels(hashes[800:])
    top = levels([*hashes[:800], tree[-1][0]])
    assert len(found) == len(rows)
    for row in found:
        low, carried = ("", hashes[row["id"]]) if row["id"] < 800 else way_up(tree, row["id"] - 800, hashes[row["id"]])
        high, carried = way_up(top, min(row["id"], 800), carried)
        assert carried == top[-1][0] == row["root"].hex() == row["folded_root"].hex()
        assert row["proof"].hex() == sha(low + high)
