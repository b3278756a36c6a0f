"""Ranked search against scoring every document, on rows made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import lexical_search
from tidewater.llm.queries import benchmark_sources

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(docs, text):
    """All documents with a score above 0, best first."""
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    total, n_docs = sum(c.total() for _, c in counts), sum(c.total() > 0 for _, c in counts)
    out = []
    for doc_id, found in counts:
        score = 0
        for term in plain_terms(text):
            if term in found:
                df = sum(term in c for _, c in counts)
                m = 100 - 25 + 25 * found.total() * n_docs // total
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * found[term] // (1000 * found[term] + 12 * m))
        if score > 0:
            out.append((-score, doc_id))
    return [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(out)[:20], 1)]


@pytest.mark.parametrize("text", [None, "", "A-b_c", "É é\x85x \x7f~Zz9", "a　b\x00c"])
def test_terms(text):
    assert [t.decode() for t in lexical_search.terms(text)] == plain_terms(text)


def test_benchmark_sources(spark, tmp_path):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Über", "the", "THE", "x-ray"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40])))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "-- !"), (303, "the " * 100_000), (304, docs[7][1]), (305, docs[7][1])]
    items = [(1, "w1 w2 w3 the the"), (2, None), (3, "unseen"), (4, docs[7][1]), (5, "über, X-RAY!"), (5, "über, X-RAY!")]
    # columns that the search has names of its own for
    spark.createDataFrame([(*d, "s", 1) for d in docs], "doc_id long, text string, term string, shard long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = sorted(map(tuple, benchmark_sources(spark, str(tmp_path)).collect()))
    assert found == sorted((i, *row) for i, text in dict(items).items() for row in scored(docs, text))


def test_no_documents_or_no_items(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    lexical_search.build_index(none, str(tmp_path / "none"))
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(spark, str(tmp_path / "none"), items).count() == 0
    lexical_search.build_index(spark.createDataFrame([(None, "a b"), (None, "b")], none.schema), str(tmp_path / "two"))
    assert lexical_search.search(spark, str(tmp_path / "two"), items.limit(0)).count() == 0
    assert [r["doc_id"] for r in lexical_search.search(spark, str(tmp_path / "two"), items).collect()] == [None]


@pytest.mark.parametrize("seed", range(8))
def test_skipping_loses_nothing(seed):
    """Lists of all lengths over several ranges of documents, with many equal scores."""
    rng = np.random.default_rng(seed)
    n = 3 * lexical_search.RANGE + 100
    doc_ids = rng.permutation(n)
    lists, total = [], np.zeros(n, np.int64)
    for share in rng.choice([0.0001, 0.01, 0.05, 0.3, 0.9], size=rng.integers(1, 9)):
        places = np.flatnonzero(rng.random(n) < share)
        if len(places):
            scores = rng.integers(1, 5, len(places)) * 10 ** int(rng.integers(0, 3))
            lists.append((places, scores))
            total[places] += scores
    expected = [i for i in np.lexsort((doc_ids, -total)) if total[i]][:20]
    places, scores = lexical_search._best_of_shard(lists, doc_ids, 20)
    order = np.lexsort((doc_ids[places], -scores))[:20]
    assert places[order].tolist() == expected and scores[order].tolist() == total[expected].tolist()
