"""Language identification with spans for mixed-language text.

The script of a word narrows down which languages it can belong to. Letter
n-grams score it under each of them, and a Viterbi pass over the document's
words, where every change of language costs a penalty, labels whole spans.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"

# Labelled documents of each language that a model is fitted on, at most (up to chance).
SAMPLE_DOCS = 20_000
# Hashed features for each n-gram length.
FEATURES = 1 << 16
# Log-probability that a change of language between two words costs.
SWITCH_PENALTY = 12.0
# A language is a candidate in a script that holds this share of its letters.
SCRIPT_SHARE = 0.01
# What a word's letter scores where its script rules a language out.
RULED_OUT = -30.0
# Characters that are scored at once.
CHARS_AT_ONCE = 1 << 20

# First code points of script ranges, and the script from there on.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"),
    (0x0A00, "other_indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
    (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFF00, "latin"),
    (0xFF66, "kana"), (0xFFA0, "hangul"), (0xFFE0, "other"), (0x20000, "han"), (0x323B0, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})


@cache
def _letter_table() -> np.ndarray:
    """2 for each code point that is a letter, 1 for marks, 0 for others."""
    kinds = {"L": 2, "M": 1}
    return np.fromiter((kinds.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)), np.uint8, 0x110000)


def _script_of(points: np.ndarray) -> np.ndarray:
    starts = np.array([start for start, _ in SCRIPT_RANGES])
    names = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])
    return names[np.searchsorted(starts, points, side="right") - 1]


class Letters:
    """The letters of some texts, with their words and n-gram features."""

    def __init__(self, texts: list[str]):
        # two separators: no n-gram reaches into the next text
        joined = "\n\n".join([*(t.lower() for t in texts), ""])
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        kind = _letter_table()[points]
        at = np.flatnonzero(kind)
        if len(at):
            # marks belong to the word that they stand in, but make none alone
            word = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[np.repeat(np.maximum.reduceat(kind[at], word) == 2, np.diff(np.append(word, len(at))))]
        shown = np.where(kind > 0, points, 32)
        padded = np.concatenate(([32, 32], shown, [32, 32]))
        near = [padded[at + k] for k in range(5)]  # two before the letter to two after it
        three = (near[1] * 0x9E3779B1 ^ near[2] * 0x85EBCA77 ^ near[3] * 0xC2B2AE3D) & 0xFFFFFFFFFFFF
        five = (three * 0x27D4EB2F + near[0] * 0x165667B1 ^ near[4] * 0x2545F491) & 0xFFFFFFFFFFFF
        self.features = [(three ^ three >> 17) % FEATURES, FEATURES + (five ^ five >> 17) % FEATURES]
        self.points = points[at]
        #: for each word: its first place among the letters, and its text
        new = np.concatenate(([True], np.diff(at) > 1))[: len(at)]
        self.word_start = np.flatnonzero(new)
        lengths = np.array([len(t.lower()) + 2 for t in texts], np.int64)
        self.text_end = np.cumsum(lengths)
        self.word_text = np.searchsorted(self.text_end, at[self.word_start], side="right")
        #: places of the words in their own lower-cased text
        self.word_at = at[self.word_start] - (self.text_end - lengths)[self.word_text]
        self.word_size = np.diff(np.append(self.word_start, len(at)))


class LanguageModel:
    """Letter n-gram log-probabilities and the scripts of each language."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray):
        """``counts``: languages x features; ``scripts``: languages x scripts."""
        self.languages = languages
        smooth = counts.reshape(len(languages), 2, FEATURES) + 0.5  # two n-gram lengths
        log = np.log(smooth / smooth.sum(axis=2, keepdims=True)).reshape(len(languages), 2 * FEATURES)
        # only differences between languages matter
        mean = log.sum(axis=0) / max(len(languages), 1)
        self.scores = np.ascontiguousarray((log - mean).T, dtype=np.float32)
        #: what a score lacks to compare its language with text in which all n-grams are equally frequent
        self.above_chance = (mean + np.log(FEATURES)).astype(np.float32)
        share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
        self.candidates = share >= SCRIPT_SHARE

    def word_scores(self, letters: Letters) -> np.ndarray:
        """A row for each word, a column for each language."""
        if not len(letters.points):
            return np.zeros((0, len(self.languages)), np.float32)
        total = sum(self.scores[f] for f in letters.features)
        script = _script_of(letters.points)
        allowed = self.candidates.T[script]
        # a script that no language uses tells nothing
        total = np.where(allowed | ~allowed.any(axis=1, keepdims=True), total, RULED_OUT)
        return np.add.reduceat(total, letters.word_start, axis=0)

    def word_offsets(self, letters: Letters) -> np.ndarray:
        """What to add to a word's scores to compare each language with chance."""
        if not len(letters.points):
            return np.zeros(0, np.float32)
        return np.add.reduceat(sum(self.above_chance[f] for f in letters.features), letters.word_start)


def best_labels(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The best sequence of columns of ``scores`` for texts of ``sizes`` words each.

    All texts take their next word in the same step; longer ones stay on.
    """
    label = np.zeros(len(scores), np.int16)
    order = np.argsort(-sizes, kind="stable")
    first, size = (np.cumsum(sizes) - sizes)[order], sizes[order]
    steps = int(size[0]) if len(size) else 0
    # texts that still have a word at each step
    active = np.searchsorted(-size, -np.arange(steps), side="left")
    came_from = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    value = np.zeros((len(size), scores.shape[1]), np.float64)
    for t in range(steps):
        n = active[t]
        now = value[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - penalty
        stay = now >= switched
        came_from[first[:n] + t] = np.where(stay, own, top[:, None])
        value[:n] = np.where(stay, now, switched) + scores[first[:n] + t]
    at = value.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        word = first[:n] + t
        label[word] = at[:n]
        at[:n] = came_from[word, at[:n]]
    return label


def _in_slices(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= CHARS_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for part in _in_slices(texts.tolist()):
                letters = Letters(part)
                found = np.concatenate([*letters.features, 2 * FEATURES + _script_of(letters.points)])
                feature, n = np.unique(found, return_counts=True)
                yield pd.DataFrame({"lang": lang, "feature": feature, "n": n})


def fit(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", sample_docs: int = SAMPLE_DOCS
) -> LanguageModel:
    """A model of the languages in ``docs``, fitted on about ``sample_docs``
    labelled rows of each, picked by a hash of the identifier; all rows of a
    language that has fewer.

    Rows without text or label are passed over. The model has a fixed number
    of counts for each language, and only these come to the driver.
    """
    labelled = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang")
    ).dropna(subset=["text", "lang"])
    languages = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not languages:
        return LanguageModel([], np.zeros((0, 2 * FEATURES)), np.zeros((0, len(SCRIPTS))))
    limits = {name: int(min(1.0, sample_docs / n) * (1 << 20)) + 1 for name, n in languages.items()}
    limit = F.element_at(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]), F.col("lang"))
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < limit)
    sums = (
        picked.select("lang", "text")
        .mapInPandas(_count_features, "lang string, feature long, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    names = sorted(languages)
    counts = np.zeros((len(names), 2 * FEATURES + len(SCRIPTS)))
    counts[sums["lang"].map(names.index).to_numpy(int), sums["feature"].to_numpy(int)] = sums["n"]
    return LanguageModel(names, counts[:, : 2 * FEATURES], counts[:, 2 * FEATURES :])


LABELLED = "lang string, score double, confidence double, spans array<struct<start: int, words: int, lang: string>>"


def identify(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """Label a text column: a struct of ``lang``, ``score``, ``confidence`` and ``spans``.

    ``lang`` is the language with the most letters and ``score`` its share of
    all letters. ``confidence`` is how much likelier a letter's n-grams are in
    the languages found than if all n-grams were equally frequent (mean log
    ratio); below 0 the text resembles no known language. ``spans`` lists the runs of words in one language, each with
    the place of its first character in the lower-cased text. A text that is
    null or has no letter gets ``und``, zeros and no spans.
    """
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf(LABELLED)
    def label(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for part in _in_slices([t or "" for t in texts]):
            rows += _label_texts(part, sent.value, penalty)
        return pd.DataFrame(rows, columns=["lang", "score", "confidence", "spans"])

    # Spark would otherwise label a text anew for each filter on the result
    return label.asNondeterministic()(text)


def _label_texts(texts: list[str], model: LanguageModel, penalty: float) -> list[tuple]:
    letters = Letters(texts)
    sizes = np.bincount(letters.word_text, minlength=len(texts))
    if not model.languages:
        return [(UNKNOWN, 0.0, 0.0, [])] * len(texts)
    scores = model.word_scores(letters)
    label = best_labels(scores, sizes, penalty)
    ratio = scores[np.arange(len(label)), label] + model.word_offsets(letters)
    # each letter has two n-grams
    confidence = np.bincount(letters.word_text, weights=ratio, minlength=len(texts)) / 2
    n = len(model.languages)
    held = np.bincount(
        letters.word_text * n + label, weights=letters.word_size, minlength=len(texts) * n
    ).reshape(len(texts), n)
    best, total = held.argmax(axis=1), held.sum(axis=1)
    change = np.ones(len(label), bool)
    change[1:] = (np.diff(label) != 0) | (np.diff(letters.word_text) != 0)
    start = np.flatnonzero(change)
    run = np.diff(np.append(start, len(label)))
    spans: list[list] = [[] for _ in texts]
    for text, at, words, lang in zip(
        letters.word_text[start].tolist(), letters.word_at[start].tolist(), run.tolist(), label[start].tolist()
    ):
        spans[text].append({"start": at, "words": words, "lang": model.languages[lang]})
    return [
        (model.languages[b], float(h[b] / t), float(c / t), s) if t else (UNKNOWN, 0.0, 0.0, [])
        for b, h, t, c, s in zip(best, held, total, confidence, spans)
    ]
