"""Token counts of documents under a unigram model, by a shared trie.

The most probable segmentation of a word is found by dynamic programming over
its prefixes. Distinct words arrive in sorted order, which is the order of a
walk through their trie: a prefix shared with the word before has its forward
scores already, and only the current path is kept.

Probabilities of pieces are learned from the texts: counts start from the BPE
segmentation, and each round counts the pieces of the most probable one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import words
from tidewater.llm.vocabulary import ByteLevelVocabulary, returning_memory

# Rounds in which words are segmented and pieces counted anew.
ROUNDS = 3
# Added to each piece's count, so that unused ones stay possible.
PRIOR = 0.1


class UnigramTrie:
    """Segments words of a sorted sequence, sharing the work on prefixes."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        """``scores``: the log-probability of each piece."""
        self.next: dict[int, int] = {}  # 256 * node + byte -> node of the vocabulary
        self.score = [-math.inf]
        self.piece = [-1]
        for i, (piece, score) in enumerate(zip(pieces, scores.tolist())):
            node = 0
            for byte in piece:
                node = self.next.setdefault(node << 8 | byte, len(self.score))
                if node == len(self.score):
                    self.score.append(-math.inf)
                    self.piece.append(-1)
            if piece and score > self.score[node]:
                self.score[node], self.piece[node] = score, i
        self.word = b""
        #: for each prefix of the word: forward score, its tokens, pieces still open, last piece and its start
        self.path: list[tuple[float, int, list[tuple[int, float, int, int]], int, int]] = [(0.0, 0, [], -1, 0)]

    @staticmethod
    @lru_cache(maxsize=1)
    def load(definition: str, scores: bytes) -> UnigramTrie:
        vocabulary = ByteLevelVocabulary.load(definition)
        data, starts, sizes = vocabulary.pieces
        raw = data.tobytes()
        return UnigramTrie([raw[a : a + n] for a, n in zip(starts.tolist(), sizes.tolist())], np.frombuffer(scores))

    def tokens(self, word: bytes) -> int:
        """The number of tokens in the most probable segmentation."""
        shared, most = 0, min(len(word), len(self.word))
        while shared < most and word[shared] == self.word[shared]:
            shared += 1
        del self.path[shared + 1 :]
        score, tokens, waiting, _, _ = self.path[-1]
        for at, byte in enumerate(word[shared:], shared):
            best, fewest, still_open, last, begin = -math.inf, 0, [], -1, at
            for node, start_score, start_tokens, start in [*waiting, (0, score, tokens, at)]:
                node = self.next.get(node << 8 | byte)
                if node is not None:
                    still_open.append((node, start_score, start_tokens, start))
                    if start_score + self.score[node] > best:
                        best, fewest = start_score + self.score[node], start_tokens + 1
                        last, begin = self.piece[node], start
            score, tokens, waiting = best, fewest, still_open
            self.path.append((score, tokens, waiting, last, begin))
        self.word = word
        return tokens

    def segment(self, word: bytes) -> list[int]:
        """The pieces of the most probable segmentation, from the last to the first."""
        self.tokens(word)
        found, at = [], len(word)
        while at:
            found.append(self.path[at][3])
            at = self.path[at][4]
        return found


def fit(distinct: DataFrame, definition: str) -> np.ndarray:
    """The log-probability of each piece, from ``distinct (word, uses)``."""
    load = partial(ByteLevelVocabulary.load, definition)
    n_pieces, scores = len(load().pieces[1]), None
    # sorted, so that words share the work on their prefixes
    ordered = distinct.repartition("word").sortWithinPartitions("word").checkpoint()
    for _ in range(ROUNDS):
        known = None if scores is None else scores.tobytes()

        @returning_memory
        def count(batches: Iterator[pa.RecordBatch], known: bytes | None = known) -> Iterator[pa.RecordBatch]:
            total = np.zeros(n_pieces, np.int64)
            for batch in batches:
                if known is None:
                    ids, sizes = load().encode_words(batch["word"])
                else:
                    trie = UnigramTrie.load(definition, known)
                    found = [trie.segment(w.encode()) for w in batch["word"].to_pylist()]
                    ids, sizes = np.fromiter(chain.from_iterable(found), np.int64), [len(f) for f in found]
                np.add.at(total, ids, np.repeat(batch["uses"].to_numpy(), sizes))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"piece": used, "uses": total[used]})

        counts = np.full(n_pieces, PRIOR)
        # at most one row for each piece
        for row in ordered.mapInArrow(count, "piece long, uses long").groupBy("piece").agg(F.sum("uses").alias("n")).collect():
            counts[row["piece"]] += row["n"]
        scores = np.log(counts / counts.sum())
    return scores


def count_tokens(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each document.

    Texts are cut into words as the tokenizer file says, and each distinct word
    is segmented once. The vocabulary must hold every single byte. A null text
    is empty and has no tokens; repeated rows stay repeated.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    load = partial(ByteLevelVocabulary.load, definition)

    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.lit(True).alias("counted"))
    used = words.block_words(own, load).groupBy("word").agg(F.sum("uses").alias("uses"))
    scores = docs.sparkSession.sparkContext.broadcast(fit(used, definition).tobytes())

    def tokens_of(distinct: pa.Array) -> np.ndarray:
        trie = UnigramTrie.load(definition, scores.value)
        return np.array([trie.tokens(w.encode()) for w in distinct.to_pylist()], np.int32)

    return words.count_tokens(docs, load, tokens_of, doc_id, text)
