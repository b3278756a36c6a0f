"""Tokens, scores, repeated passages and vector search against brute force.

All texts and vectors are made up here.
"""

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidewater.llm import bpe, line_dedup, packing, queries, suffix_tree, token_counts, token_files, top_k, words
from tidewater.llm.vocabulary import ByteLevelVocabulary, WhitespaceWords

PARTS = ["a", "the", " ", "  ", "\n", "'s", "'", "12", "²", "é", "中", "😀", "<|endoftext|>", ".", "\xa0", "Word"]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [None, "", " ", "x" * 50_000, "same text", "same text", *("".join(rng.choices(PARTS, k=12)) for _ in range(80))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i != 4 else None, t, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_encode_and_decode(spark, docs, texts, file):
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, file), file).collect()}
    plain = Tokenizer.from_file(file)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row = found[i if i != 4 else None]
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids
        assert row.text == (text or "")
    at_once = bpe.encode(docs, file, decoded=True)
    assert sorted((r.ids, r.text) for r in at_once.collect()) == sorted((r.ids, r.text) for r in found.values())


def test_batches_hold_the_tokens_that_are_encoded(spark, docs, texts, file, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    plain = Tokenizer.from_file(file)
    sizes = {i: len(plain.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts) if i != 4}
    for found in (queries.length_buckets(spark, str(tmp_path)), corpus_pipeline.training_batches(spark, docs, "")):
        packed = found.toPandas().dropna(subset="doc_id").groupby("doc_id")["length"].sum()
        assert packed.to_dict() == sizes


def test_lengths_read_each_text_once(spark, file):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    docs = spark.createDataFrame([(i, f"word{i} and more") for i in range(30)], "doc_id long, text string")
    found = packing.pack(bpe.lengths(docs.withColumn("text", counted("text")), file), F.col("n_tokens"))
    assert found.count() == 30
    assert read.value == 30


def test_token_files(spark, docs, texts, file, tmp_path):
    token_files.write(docs, str(tmp_path / "ids"), file, end_id=0)
    found = sorted(token_files.read(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(file), 0
    for row, i in zip(found, [4, *(i for i in range(len(texts)) if i != 4)], strict=True):
        ids = [*plain.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start) == (i if i != 4 else None, start)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


@pytest.mark.parametrize("remembered", [0, 2, 100])
def test_remembered_words_keep_their_ids(monkeypatch, file, remembered):
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", remembered)
    vocabulary = ByteLevelVocabulary.load(open(file, encoding="utf-8").read())
    memory = token_files.WordMemory(vocabulary)
    for words in (["unheard", " of", "é", ""], [" of", "new", "unheard"], [], ["é", " other", "new"]):
        ids, sizes, place = memory.encode(pa.array(words, pa.string()), np.full(len(words), 2))
        ends = np.cumsum(sizes)
        found = [ids[ends[p] - sizes[p] : ends[p]].tolist() for p in place]
        assert found == [vocabulary.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
        assert len(memory.words) == len(memory.sizes) <= remembered


def test_trie_finds_the_most_probable_segmentation():
    pieces = [b"a", b"b", b"ab", b"aba", b"c", b"bc", b"abc"]
    scores = np.log([0.2, 0.1, 0.15, 0.05, 0.3, 0.12, 0.08])
    trie = token_counts.UnigramTrie(pieces, scores)

    def best(word):
        if not word:
            return 0.0, 0
        ends = [(best(word[len(p) :]), scores[r]) for r, p in enumerate(pieces) if word.startswith(p)]
        return max((value + own, tokens - 1) for (value, tokens), own in ends)

    rng = random.Random(5)
    for word in sorted({bytes(rng.choices(b"abc", k=rng.randint(1, 8))) for _ in range(200)}):
        assert trie.tokens(word) == -best(word)[1]
        found = trie.segment(word)
        assert b"".join(pieces[i] for i in reversed(found)) == word and np.isclose(scores[found].sum(), best(word)[0])


def test_frequent_words_are_one_token_whatever_their_id(spark, file):
    vocabulary = Tokenizer.from_file(file).get_vocab()
    late = [p[1:] for p, i in sorted(vocabulary.items(), key=lambda x: -x[1]) if p[0] == "Ġ" and p[1:].isascii() and p[1:].isalpha()][:50]
    docs = spark.createDataFrame([(i, f" {word}" * 20) for i, word in enumerate(late)], "doc_id long, text string")
    assert all(r.n_tokens == r.n_words == 20 for r in token_counts.count_tokens(docs, file).collect())


def test_token_counts_of_rows(spark, docs, texts, file):
    found = {r.doc_id: r for r in token_counts.count_tokens(docs, file).collect()}
    assert len(found) == len(texts) and found[0].n_tokens == found[1].n_tokens == 0
    assert found[5].n_words == 2 and found[None].n_tokens == found[5].n_tokens


def test_scores_of_held_out_texts(spark):
    rng = random.Random(7)

    def word():
        return "".join(rng.choices(["th", "er", "in", "on", "at"], k=rng.randint(1, 5)))

    rows = [(i, " ".join(word() for _ in range(60)), i % 5 != 0) for i in range(200)] + [(None, None, None)]
    found = suffix_tree.score(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).toPandas()
    held_out = found[found.doc_id % 5 == 0]
    assert len(found) == 201 and found.train_tokens.unique().tolist() == [160 * 61]
    assert held_out.score.sum() > held_out.base_score.sum()
    assert found[found.doc_id.isna()].n_tokens.tolist() == [1]


def test_scores_depend_on_context(spark):
    """The order of words counts, and so do the letters of words never seen; uses of phrases are exact."""
    learned = [(i, "the cat sat on a mat and the dog ran to a cat", True) for i in range(20)]
    asked = ["the cat sat on a mat", "mat a on sat cat the", "the cats", "the zzqx", "Q" * 5000, ""]
    docs = spark.createDataFrame(learned + [(100 + i, t, False) for i, t in enumerate(asked)], "doc_id long, text string, learn boolean")
    found = {r.doc_id: r for r in suffix_tree.score(docs).collect()}
    ordered, shuffled, near, far, long, empty = (found[100 + i].score for i in range(6))
    assert ordered > shuffled + 1 and near > far and np.isfinite([long, empty]).all()
    tokens = [w for _, t, _ in learned for w in [*t.split(), None]]
    for i, text in enumerate(asked):
        plain = [math.log10((tokens.count(w) + 0.1) / (len(tokens) + 0.1 * (len(set(tokens)) + 1))) for w in [*text.lower().split(), None]]
        assert np.isclose(found[100 + i].base_score, sum(plain))


def test_repeated_passages_go(spark):
    long = ["one two three four", "five six seven eight", "nine ten eleven twelve"]
    rows = [
        (1, "\n".join(["start", *long, "end"])), (2, "\n".join(["intro", " " + long[0], "", *long[1:], "own"])),
        (3, long[0]), (4, None), (None, "\n".join(long)), (5, "\n".join([long[2], long[0]])),
    ]
    found = line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), min_words=10)
    kept = {r.doc_id: r.text for r in found.collect()}
    assert kept == dict(rows) | {2: "intro\n\nown"}


def test_top_k_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.integers(-3, 4, 6) / 1024).tolist()) for i in range(150)]
    odd = [(200, None), (300, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (400, [math.nan] * 6), (None, [1.0] * 6), (500, [2.0])]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    docs = docs.withColumn("vector", top_k.whole_numbers("embedding"))
    found = top_k.top_k(docs, F.col("vec_id") % 50 == 0, k=7).collect()
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in rows}
    expected = []
    for q in (0, 50, 100):
        order = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)]
    assert sorted(map(tuple, found)) == expected


def test_values_of_words_take_few_bytes(spark):
    """Places and small numbers take less than a byte for each word on their way back."""
    docs = spark.createDataFrame([(1, " ".join(f"w{i * 7919 % 5000}" for i in range(5000)), True)], "doc_id long, text string, counted boolean")
    by_word = words.block_words(docs, WhitespaceWords).coalesce(1).sortWithinPartitions("word")
    row = words.word_values(by_word, lambda _, uses: {"uses": uses}, "uses binary").first()
    assert isinstance(row.place, (bytes, bytearray)) and len(row.place) + len(row.uses) < 5000
    assert words.unpack_numbers([row.place], np.int32).cumsum().tolist() == list(range(5000))
    assert words.unpack_numbers([row.uses, row.uses], np.int64).tolist() == [1] * 10_000


def test_scores_split_texts_three_times(spark):
    """For the words, the phrases and the scores; a fourth reading takes sizes only."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    rows = [(i, f"word{i} and more", i % 3 > 0) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").withColumn("text", counted("text"))
    assert len(suffix_tree.score(docs).collect()) == 30
    assert read.value <= 4 * 30
