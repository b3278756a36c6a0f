"""Language-model scores from a probabilistic suffix tree.

Each word, and the end of each text, is predicted from the two tokens before it.
The prediction of a longer context is smoothed with that of the next shorter one:
two words, one word, none. Trees with contexts of at most none, one and two words
are mixed for each text, so that contexts only count where they help to predict it.
Without context, a word's own frequency is smoothed with the probability of its
characters, which also tells words apart that the learned texts don't have.

Characters are predicted from those before them in the word, by contexts of up to
six bytes. A longer one is kept where its predictions diverge from those of the
longest kept context inside it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.phrases import count_phrases, one_before, uses_of_phrases, with_ends, word_keys
from tidewater.llm.vocabulary import WhitespaceWords
from tidewater.llm.words import block_words, gathered, join_by_place, unpack_numbers, word_values
from tidewater.session import job_dir

# White space never occurs inside a word, so these bytes are free for its edges.
WORD_START, WORD_END, TEXT_END = 10, 32, 11

# Bytes of context at most; with the next byte they fill a 64-bit integer.
MAX_DEPTH = 6
# Share of all characters that a context must precede. There can be no more
# than its inverse at each depth, whatever the size of the corpus.
MIN_SHARE = 1e-5
# Mean divergence (nats for each character) from the shorter context.
MIN_DIVERGENCE = 0.003
# A context with n places has about n to this power different successors.
SUCCESSORS = 0.75


def _windows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each character and end of each word: the bytes up to it as one
    integer, and the place of the word."""
    edge = bytes([WORD_START] * MAX_DEPTH)
    data = np.frombuffer(b"".join(edge + w for w in words), np.uint8)
    shown = np.flatnonzero(data != WORD_START)
    grams = np.zeros(len(shown), np.int64)
    for back in range(MAX_DEPTH, -1, -1):
        grams = grams << 8 | data[shown - back]
    return grams, np.repeat(np.arange(len(words)), [len(w) for w in words])


def _ended(words: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return [w.encode() + bytes([WORD_END]) for w in words.to_pylist()]


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The uses of each byte after each context, from the longest contexts to none."""
    for batch in gathered(batches):
        grams, word = _windows(_ended(batch["word"]))
        uses = batch["uses"].to_numpy()[word]
        for depth in range(MAX_DEPTH, -1, -1):
            grams, at = np.unique(grams & (1 << 8 * (depth + 1)) - 1, return_inverse=True)
            # whole numbers up to 2^53 add up exactly
            uses = np.bincount(at, weights=uses)
            yield _followed(depth, grams, uses.astype(np.int64))


def _followed(depth: int, grams: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
    depths = np.full(len(grams), depth, np.int32)
    return pa.RecordBatch.from_pydict({"depth": depths, "context": grams >> 8, "next": grams & 255, "uses": uses})


class SuffixTree:
    """Smoothed next-character distributions of the kept contexts."""

    def __init__(self, contexts: pd.DataFrame):
        """``contexts``: depth, context, next (bytes) and uses (their counts)."""
        nodes: dict[tuple[int, int], tuple[dict[int, float], float]] = {}

        def probability(depth: int, context: int, byte: int) -> float:
            weight = 1.0
            for d in range(depth, -1, -1):
                node = nodes.get((d, context & (1 << 8 * d) - 1))
                if node:
                    if byte in node[0]:
                        return weight * node[0][byte]
                    weight *= node[1]
            return weight / 256

        for row in contexts.sort_values("depth").itertuples():
            total, kinds = sum(row.uses), len(row.uses)
            before = [probability(row.depth - 1, row.context, b) for b in row.next]
            gain = sum(n / total * math.log(n / total / p) for n, p in zip(row.uses, before))
            if row.depth == 0 or gain >= MIN_DIVERGENCE:
                # as much weight for the shorter context as there are different successors
                seen = {b: (n + kinds * p) / (total + kinds) for b, n, p in zip(row.next, row.uses, before)}
                nodes[row.depth, row.context] = seen, kinds / (total + kinds)

        self.levels = []
        for depth in range(MAX_DEPTH + 1):
            own = sorted((c, seen, rest) for (d, c), (seen, rest) in nodes.items() if d == depth)
            pairs = sorted((c << 8 | b, math.log10(p)) for c, seen, _ in own for b, p in seen.items())
            self.levels.append((
                np.array([c for c, _, _ in own], np.int64), np.log10([r for _, _, r in own]),
                np.array([k for k, _ in pairs], np.int64), np.array([p for _, p in pairs]),
            ))

    def scores(self, words: list[bytes]) -> np.ndarray:
        """The log10 probability of each word with its end."""
        grams, word = _windows(words)
        value = np.zeros(len(grams))
        waiting = np.arange(len(grams))
        for depth in range(MAX_DEPTH, -1, -1):
            contexts, rest, pairs, known = self.levels[depth]
            if not len(contexts):
                continue
            key = grams[waiting] & (1 << 8 * (depth + 1)) - 1
            at = np.minimum(np.searchsorted(contexts, key >> 8), len(contexts) - 1)
            kept = contexts[at] == key >> 8
            pair = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
            seen = pairs[pair] == key
            value[waiting] += np.where(seen, known[pair], np.where(kept, rest[at], 0.0))
            waiting = waiting[~seen]
        value[waiting] -= math.log10(256)
        return np.bincount(word, weights=value, minlength=len(words))


def fit(words: DataFrame, n_texts: int) -> SuffixTree:
    """A tree from ``words (word, uses)`` and the number of texts they end in."""
    end = int.from_bytes(bytes([WORD_START] * MAX_DEPTH + [TEXT_END]))
    ends = [
        _followed(depth, np.array([end & (1 << 8 * (depth + 1)) - 1]), np.array([n_texts])) for depth in range(MAX_DEPTH + 1)
    ]
    # each word has its bytes and an end
    total = n_texts + (words.agg(F.sum(F.col("uses") * (F.octet_length("word") + 1))).first()[0] or 0)
    contexts = (
        words.mapInArrow(_count_windows, "depth int, context long, next long, uses long")
        .unionByName(words.sparkSession.createDataFrame(pa.Table.from_batches(ends)))
        .where("uses > 0")
        .repartition("depth", "context")  # serves both groupings
        .groupBy("depth", "context", "next")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("depth", "context")
        .agg(F.sum("uses").alias("total"), F.collect_list(F.struct("next", "uses")).alias("seen"))
        .where((F.col("depth") == 0) | (F.col("total") >= total * MIN_SHARE))
        .select("depth", "context", F.col("seen.next").alias("next"), F.col("seen.uses").alias("uses"))
    )
    return SuffixTree(contexts.toPandas())


def smoothed(uses: np.ndarray, context: np.ndarray, weight: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The log10 probability of tokens that follow a context in ``uses`` of its
    places, with the ``shorter`` context's (log10) weighing as much as ``weight`` places."""
    # very long words have probabilities that only a logarithm can hold
    own = np.log10(np.maximum(uses, 1) + weight * 10**shorter)
    return np.where(uses > 0, own, np.log10(weight) + shorter) - np.log10(context + weight)


def mixed(scores: np.ndarray) -> np.ndarray:
    """The log10 probability of texts under several trees, one row for each. A tree
    with one more word of context weighs a tenth."""
    prior = 10.0 ** -np.arange(len(scores))[:, None]
    best = scores.max(axis=0)
    return best + np.log10((prior / prior.sum() * 10 ** (scores - best)).sum(axis=0))


def _weights(sums: DataFrame) -> list[float]:
    """What the shorter context weighs after one and after two tokens. The more
    phrases occur once only, the more of them are there by chance."""
    counts = [F.coalesce(F.sum(F.col(c)[i]), F.lit(0)) for i in (0, 1) for c in ("once", "twice")]
    once_2, twice_2, once_3, twice_3 = sums.agg(*counts).first()
    return [(once_2 + 1) / (2 * twice_2 + 1), (once_3 + 1) / (2 * twice_3 + 1)]


def _stored_words(blocks: DataFrame) -> DataFrame:
    """The words of all blocks, sorted, with their uses in all of them. One row
    of each word is its ``first``. They are stored, as several steps read them."""
    rows = Window.partitionBy("word").orderBy("block")
    everywhere = rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = blocks.withColumns({"uses": F.sum("uses").over(everywhere), "first": F.row_number().over(rows) == 1})
    path = f"{job_dir(blocks.sparkSession, 'scores')}/words"
    found.write.parquet(path)
    return blocks.sparkSession.read.schema(found.schema).parquet(path)


def score(docs: DataFrame, learn: str = "learn", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all texts with models learned from the rows where ``learn`` is true.

    Tokens are the words between ASCII white space, with A-Z in lower case, and
    one end for each text. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    that the learned texts have), ``train_tokens``, ``base_score`` (log10
    probability under token frequencies with 0.1 added to each) and ``score``
    (under the suffix tree). A null text is empty and has one token, its end;
    a null in ``learn`` counts as false. Repeated rows stay repeated.
    """
    own = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("counted")
    )
    everywhere = _stored_words(block_words(own, WhitespaceWords))
    words = everywhere.where("first AND uses > 0").select("word", "uses")
    n_texts, n_bytes = own.agg(F.count_if("counted"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    used, distinct = words.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("word")).first()
    n, vocabulary = used + n_texts, distinct + (n_texts > 0)
    tree = docs.sparkSession.sparkContext.broadcast(fit(words, n_texts))

    def base(uses: np.ndarray) -> np.ndarray:
        return np.log10((uses + 0.1) / (n + 0.1 * (vocabulary + 1)))

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How well words are predicted from all places but their own, by weight of the spelling."""
        weights = n * 2.0 ** np.arange(-10, 5)
        for batch in gathered(batches):
            uses, spelled = batch["uses"].to_numpy(), tree.value.scores(_ended(batch["word"]))
            found = [(uses * smoothed(uses - 1, n - 1, weight, spelled)).sum() for weight in weights]
            yield pa.RecordBatch.from_pydict({"weight": weights, "fit": found})

    fits = words.mapInArrow(left_out, "weight double, fit double").groupBy("weight").agg(F.sum("fit").alias("fit"))
    spelling = fits.agg(F.max_by("weight", "fit")).first()[0] or 1.0
    sums = count_phrases(own, WhitespaceWords, n_bytes).checkpoint()
    weights = _weights(sums)

    def scored(words: pa.Array, uses: np.ndarray) -> dict:
        value = smoothed(uses, n, spelling, tree.value.scores(_ended(words)))
        return {"uses": uses, "score": value, "key": word_keys(words)}

    def add_up(found: pd.DataFrame, at: np.ndarray) -> Callable[[np.ndarray, np.ndarray], pd.DataFrame]:
        columns = (("uses", np.int64), ("score", np.float64), ("key", np.uint64))
        uses, value, keys = (unpack_numbers(found[c].dropna(), dtype)[at] for c, dtype in columns)
        known, by_uses = uses > 0, base(uses)
        end = smoothed(np.array([n_texts]), n, spelling, tree.value.scores([bytes([TEXT_END])]))[0]
        runs = iter([rows for _, rows in found.dropna(subset="run").groupby("run")])

        def of_documents(codes: np.ndarray, n_words: np.ndarray) -> pd.DataFrame:
            row = np.repeat(np.arange(len(n_words)), n_words)

            def total(values: np.ndarray) -> np.ndarray:
                return np.bincount(row, weights=values[codes], minlength=len(n_words))

            def of_texts(values: np.ndarray) -> np.ndarray:
                return np.bincount(np.repeat(np.arange(len(n_words)), n_words + 1), weights=values, minlength=len(n_words))

            score, seen = with_ends(value[codes], n_words, end), with_ends(uses[codes], n_words, n_texts)
            by_depth = [of_texts(score)]
            for longer, weight in zip(uses_of_phrases(next(runs), keys[codes], n_words), weights):
                context = one_before(seen, n_words, n_texts)
                score = smoothed(longer, context, weight * np.maximum(context, 1) ** SUCCESSORS, score)
                by_depth.append(of_texts(score))
                seen = longer
            return pd.DataFrame({
                "n_tokens": n_words + 1,
                "n_known": total(known).astype(np.int64) + (n_texts > 0),
                "train_tokens": n,
                "base_score": total(by_uses) + base(np.array(n_texts)),
                "score": mixed(np.array(by_depth)),
            })

        return of_documents

    values = word_values(everywhere, scored, "uses binary, score binary, key binary")
    values = values.unionByName(sums.select("block", "run", "range", "sums"), allowMissingColumns=True)
    schema = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return join_by_place(own, WhitespaceWords, values, add_up, schema)
