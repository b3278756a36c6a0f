"""Language labels and packing, on rows made up here."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import language, packing

WORDS = {
    "en": "the with thing which would there that have this from they weather",
    "de": "der und nicht schon über straße machen ich auch einer zwischen",
    "el": "και είναι αυτό που για από στην των ένα",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, " ".join(np.random.default_rng(i).choice(WORDS[lang].split(), 30)), lang) for i in range(60) for lang in WORDS]
    return spark.createDataFrame([*rows, (None, None, "en"), (1, "text", None)], "doc_id long, text string, lang string")


def test_spans_of_mixed_text(spark, labelled):
    model = language.fit(labelled)
    text = "THE weather that they have. 12 der Straße und nicht auch schon! και αυτό που"
    texts = [text, None, "", "123 ?!", "the " * 50_000, "мир"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = [r.found for r in docs.select("i", language.identify(F.col("text"), model).alias("found")).orderBy("i").collect()]
    assert [(s.lang, s.words, text.lower()[s.start : s.start + 3]) for s in found[0].spans] == [
        ("en", 5, "the"), ("de", 6, "der"), ("el", 3, "και")
    ]
    assert found[0].lang == "de" and 0.3 < found[0].score < 0.6
    assert [(f.lang, f.score, f.spans) for f in found[1:4]] == [("und", 0.0, [])] * 3
    assert found[4].lang == "en" and found[4].score == 1.0
    assert found[5].lang in WORDS


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    found = docs.select(language.identify(F.col("text"), language.fit(docs)).alias("f")).first().f
    assert (found.lang, found.score) == ("und", 0.0)


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [(i, WORDS["en"], "en") for i in range(3000)] + [(i, WORDS["de"], "de") for i in range(3000, 3005)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs, sample_docs=20)
    found = docs.where("doc_id >= 2999").select(language.identify(F.col("text"), model).alias("f"))
    assert [r.f.lang for r in found.collect()] == ["en"] + ["de"] * 5


def test_viterbi_equals_trying_all_labels():
    rng = np.random.default_rng(1)
    sizes = np.array([3, 0, 5, 1])
    scores = rng.normal(size=(9, 3)) * 3
    label = language.best_labels(scores, sizes, 2.0)
    for end, size in zip(np.cumsum(sizes), sizes):
        part = scores[end - size : end]

        def value(seq, part=part):
            return sum(part[i, s] for i, s in enumerate(seq)) - 2.0 * sum(a != b for a, b in zip(seq, seq[1:]))

        every = np.stack(np.meshgrid(*[range(3)] * size), -1).reshape(-1, size) if size else [[]]
        assert np.isclose(value(label[end - size : end]), max(value(s) for s in every))


def test_marks_without_a_letter_are_no_words(spark):
    rows = [(0, "\u0301\u0302 \u0301", None), (1, "the e\u0301 \u0302", None), (2, "the weather that they have", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = docs.orderBy("doc_id").select(language.identify(F.col("text"), language.fit(docs)).alias("f")).collect()
    assert [(r.f.lang, sum(s.words for s in r.f.spans)) for r in found] == [("und", 0), ("en", 2), ("en", 5)]


def test_bounds_have_the_least_padding():
    rng = np.random.default_rng(2)
    for buckets in (1, 2, 3, 20):
        histogram = rng.integers(0, 9, 12) * rng.integers(0, 2, 12)
        histogram[11] = 1
        lengths = np.flatnonzero(histogram)

        def padding(bounds, lengths=lengths, histogram=histogram):
            return sum(histogram[n] * (min(b for b in bounds if b >= n) - n) for n in lengths)

        best = min(padding([*c, 11]) for k in range(min(buckets, len(lengths))) for c in combinations(lengths[:-1], k))
        found = packing.bucket_bounds(histogram, buckets)
        assert len(found) <= buckets and padding(found) == best


def test_every_token_is_packed_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_PART", 7)
    rows = [(i, i * 7 % 50) for i in range(100)] + [(3, 5), (3, 5), (None, 4), (200, None), (201, 1000)]
    docs = spark.createDataFrame(rows, "doc_id long, length long")
    found = packing.pack(docs, F.col("length"), max_length=40, buckets=4, batch_tokens=100).toPandas()
    assert found["length"].sum() == sum(n or 0 for _, n in rows)
    assert sorted(found[found.doc_id == 201]["start"]) == list(range(0, 1000, 40))
    assert not found.duplicated(["padded_length", "batch", "slot"]).any()
    for padded, bucket in found.groupby("padded_length"):
        filled = bucket.groupby("batch").size().sort_index()
        assert (bucket["length"] <= padded).all()
        assert (filled[:-1] == max(1, 100 // max(padded, 1))).all()
        assert list(filled.index) == list(range(len(filled)))


def test_nothing_to_pack(spark):
    docs = spark.createDataFrame([], "doc_id long, length long")
    assert packing.pack(docs, F.col("length")).count() == 0
