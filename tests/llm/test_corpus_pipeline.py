"""The stages of the corpus pipeline, on rows made up here."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, found string, row int"
WORDS = "the with thing which would there that have this from they weather said over new year".split()


def words(seed, n=200):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


LONG = words(1, 2000)
ROWS = [
    (1, words(2), "en", "x", 1), (2, words(2).replace(" ", "  "), None, None, None), (3, words(3), None, None, 3),
    (3, words(4), "en", None, 3), (None, words(5), "en", None, None), (None, words(6), "en", None, None),
    (4, LONG, "en", None, None), (5, LONG + " end", "en", None, None), (None, LONG + " year", "en", None, None),
    (6, None, "en", None, None), (7, "", None, None, None), (8, "12 + 3", "en", None, None),
]


def test_near_copies_lose_no_other_document(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.schema == docs.schema
    found = [(r.doc_id, r.text) for r in kept.collect()]
    expected = [r[:2] for r in ROWS if r[0] not in (2, 5, 7) and r[1] != LONG + " year"]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_stages_in_sequence(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    batches = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert sorted(batches["doc_id"].dropna().unique()) == [1, 3, 4]
    pieces = batches.groupby("doc_id", dropna=False)["length"].sum()
    assert pieces[4] == 2000 and pieces[3] == 400
    assert batches["doc_id"].isna().sum() == 2


def test_documents_without_any_label_stay(spark):
    docs = spark.createDataFrame([(*r[:2], None, *r[3:]) for r in ROWS], SCHEMA)
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted(map(repr, kept)) == sorted(repr(r) for r in docs.collect() if r.text and r.text != "12 + 3")


def test_text_unlike_all_known_languages_goes(spark):
    # the second and third text are made up to resemble no language, or one without labels
    odd = [(20, words(7), None), (21, "xqzv kjwq zzxv qpwj vvkx jqxz wqkp", None), (22, "żółw źdźbło szczęście przyjaciół", None)]
    rows = [(i, words(i), "en") for i in range(20)] + odd
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(i, "en") for i in range(21)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_no_documents(spark, name, stage):
    docs = spark.createDataFrame([], SCHEMA)
    assert stage(spark, docs, "").count() == 0
