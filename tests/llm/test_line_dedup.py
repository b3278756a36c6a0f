"""Removal of repeated passages against brute force, on lines made up here."""

import random

import pytest

from tidewater.llm import line_dedup

SCHEMA = "doc_id long, text string"


def plain_removal(rows, min_words):
    """Numbers of the lines in runs that a document with a smaller id has in full."""

    def lines(text):
        return [(i, line.strip()) for i, line in enumerate(text.split("\n")) if line.strip()]

    removed = {}
    for doc_id, text in rows:
        own, gone = lines(text), set()
        for other, earlier in rows:
            theirs = [line for _, line in lines(earlier)] if other < doc_id else []
            for a in range(len(own)):
                for b in range(len(theirs)):
                    n = 0
                    while a + n < len(own) and b + n < len(theirs) and own[a + n][1] == theirs[b + n]:
                        n += 1
                    if sum(len(line.split()) for _, line in own[a : a + n]) >= min_words:
                        gone |= {no for no, _ in own[a : a + n]}
        removed[doc_id] = sorted(gone)
    return removed


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(12)] + ["", " "]
    passages = [rng.choices(lines, k=rng.randint(2, 8)) for _ in range(8)]
    rows = []
    for doc_id in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else rng.choices(lines, k=3) for _ in range(rng.randint(0, 5))]
        rows.append((doc_id, "\n".join(line for part in parts for line in part)))
    found = line_dedup.without_repeats(spark.createDataFrame(rows, SCHEMA), min_words=9).collect()
    assert {r.doc_id: r.removed for r in found} == plain_removal(rows, 9)
    texts = dict(rows)
    for r in found:
        split = texts[r.doc_id].split("\n")
        assert r.text == "\n".join(line for i, line in enumerate(split) if i not in r.removed)
        for block in r.blocks:
            theirs = [s.strip() for s in texts[block.earlier_id].split("\n")[block.earlier_first :] if s.strip()]
            own = [s.strip() for s in split[block.first : block.last + 1] if s.strip()]
            assert block.earlier_id < r.doc_id and theirs[: len(own)] == own


def test_texts_that_share_an_identifier(spark):
    passage = "\n".join(["one two three four", "five six seven eight", "nine ten eleven twelve"])
    rows = [(1, passage), (2, passage + "\nown"), (2, "a text\nof its own"), (2, "a text\nof its own"), (3, passage)]
    found = line_dedup.without_repeats(spark.createDataFrame(rows, SCHEMA), min_words=10).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [
        (1, passage), (2, "a text\nof its own"), (2, "a text\nof its own"), (2, "own"), (3, "")
    ]


def test_a_line_of_the_passage_is_common_elsewhere(spark):
    passage = ["a b c d e", "f g h i j", "k l m n o", "p q r s t"]
    rows = [(1, passage[1]), (2, "\n".join(passage)), (3, "\n".join(["own", *passage]))]
    found = line_dedup.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in found} == dict(rows) | {3: "own"}


def test_moved_passages_odd_rows_and_no_rows(spark):
    first, second = " ".join("abcdefghijkl"), " ".join("mnopqrstuvwx")
    rows = [(1, f"{first}\n{second}", "x"), (2, f"{second}\n-\n{first}", None), (3, None, "y"), (4, "", None), (None, first, None)]
    docs = spark.createDataFrame(rows, SCHEMA + ", run string")
    found = line_dedup.without_repeats(docs, min_words=10)
    assert {r.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: "-", 3: None, 4: "", None: first}
    assert line_dedup.without_repeats(docs.limit(0)).count() == 0


def test_a_very_long_text_in_reverse(spark):
    lines = [f"{i} " * 20 for i in range(20_000)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(reversed(lines)))]
    found = line_dedup.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: len(r.removed) for r in found} == {1: 0, 2: 20_000}
