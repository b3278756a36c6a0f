"""Exact and near deduplication against brute force, on rows made up here."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from tidewater.llm import exact_dedup, simhash
from tidewater.llm.components import connected_components

SCHEMA = "doc_id long, text string, keep_id string, doc string"
ROWS = [
    (1, "a  b", "x", "y"), (2, "a b", None, None), (3, "a\n\tb", "x", None), (4, None, None, None),
    (5, "", None, None), (6, " ", None, None), (7, "a b ", None, None), (7, "a b ", None, None),
    (None, "a b", None, None), (None, "lone", None, None), (9, "word " * 30_000, None, None),
    (8, "word  " * 30_000, None, None), (10, "é b", None, None), (11, "é b", None, None),
]


def unify(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("common_share", [1, 1000])
def test_exact_copies(spark, monkeypatch, common_share):
    """Both ways of counting, for common and for other texts, give the same groups."""
    monkeypatch.setattr(exact_dedup, "COMMON_SHARE", common_share)
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = exact_dedup.mark_copies(docs).select("doc.doc_id", "doc.text", "*").collect()
    assert len(found) == len(ROWS)
    for text in {unify(r[1]) for r in ROWS}:
        ids = [r[0] for r in ROWS if unify(r[1]) == text]
        group = [r for r in found if unify(r["text"]) == text]
        least = min((i for i in ids if i is not None), default=None)
        assert {(r["keep_id"], r["group_size"]) for r in group} == {(least, len(ids))}
        assert [r["doc_id"] for r in group if r["kept"]] == [least]
        assert {r["text_sha256"] for r in group} == {hashlib.sha256(text.encode()).hexdigest()}


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_copies(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "É É é a b c a b c", "x y z\x1cw v u t"])
def test_fingerprint(text):
    assert simhash.fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)


def roots(n, pairs):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_fingerprints_within_the_limit_are_connected(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 5, 30])):
            prints.add(value)
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
    prints = sorted(prints)
    rows = [(int(np.uint64(p).astype("int64")),) for p in prints]
    links = simhash.linked_fingerprints(spark.createDataFrame(rows, "fingerprint long"), max_bits)
    found = {(r.a & (1 << 64) - 1, r.b & (1 << 64) - 1) for r in links.collect()}
    place = {p: i for i, p in enumerate(prints)}
    near = [(i, j) for i, a in enumerate(prints) for j in range(i) if (a ^ prints[j]).bit_count() <= max_bits]
    assert roots(len(prints), [(place[a], place[b]) for a, b in found]) == roots(len(prints), near)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(10, 50)] + [(3, 49), (3, 3)]
    links = spark.createDataFrame(chain + star + star, "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 3 for i in [3, 7, *range(10, 50)]}


def test_near_duplicates_join_copies(spark):
    rows = [(5, "a b c d"), (3, "A  b\tc d"), (None, "a b c d"), (8, None), (9, " "), (9, " "), (2, "other words here")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 3), (2, 2), (3, 3), (5, 3), (8, 8), (9, 8), (9, 8)]
