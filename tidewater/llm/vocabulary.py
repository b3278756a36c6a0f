"""Byte-level vocabularies in the format of the tokenizers library."""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Callable, Iterator
from functools import cache, cached_property, wraps
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

LETTER, NUMBER, OTHER, SPACE = 1, 2, 3, 4

# Endings that a word's apostrophe takes with it.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Bytes of text that are split, and words that are encoded, at once.
CHARS_AT_ONCE = 1 << 20
WORDS_AT_ONCE = 8192


def concatenated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each range, one after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def text_slices(texts: pa.Array, size: int = CHARS_AT_ONCE) -> list[pa.Array]:
    """Runs of whole texts with about ``size`` bytes each."""
    ends = np.cumsum(np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]))
    cuts = np.flatnonzero(np.diff(ends // size, prepend=0)) + 1
    edges = [*sorted({0, *cuts.tolist()} - {len(texts)}), len(texts)] if len(texts) else [0, 0]
    return [texts.slice(a, b - a) for a, b in zip(edges, edges[1:])]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and the size of each text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, np.diff(offsets).astype(np.int64)


def as_words(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A string array over ``data``, cut at ``starts``."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))


def joined_pieces(pieces: tuple[np.ndarray, np.ndarray, np.ndarray], ids: np.ndarray) -> str:
    """The text that ``ids`` stand for; ``pieces`` as in :attr:`ByteLevelVocabulary.pieces`."""
    data, starts, sizes = pieces
    return data[concatenated_ranges(starts[ids], sizes[ids])].tobytes().decode("utf-8", "replace")


class ByteLevelVocabulary:
    """A tokenizer file: where it splits a text, the ids of a piece, and back."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = np.zeros(0x110000, np.uint8)
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = {i: t.content for i, t in added.items()}

    @staticmethod
    @cache
    def load(definition: str) -> ByteLevelVocabulary:
        return ByteLevelVocabulary(definition)

    @cached_property
    def pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all pieces by id: joined, with their starts and sizes."""
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        found = [b""] * self.tokenizer.get_vocab_size()
        for piece, i in self.tokenizer.get_vocab().items():
            found[i] = self.special[i].encode() if i in self.special else bytes(byte_of[c] for c in piece)
        sizes = np.array([len(p) for p in found], np.int64)
        return np.frombuffer(b"".join(found), np.uint8), np.cumsum(sizes) - sizes, sizes

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words together, and how many each has."""
        # a task has one core; more threads would only hold more memory
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        # encodings hold far more than ids, so few are kept at a time
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words.slice(at, WORDS_AT_ONCE).to_pylist()
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate(ids), np.concatenate(sizes)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The texts cut where the tokenizer cuts before it merges: the parts
        of all texts, and how many each text has."""
        parts = [self._split(part) for part in text_slices(texts)]
        return pa.concat_arrays([p for p, _ in parts]), np.concatenate([n for _, n in parts])

    def _kinds(self, points: np.ndarray) -> np.ndarray:
        kinds = self.kind[points]
        if not kinds.all():
            # The tokenizer itself tells what a character is: it keeps like with like.
            count = lambda s: len(self.tokenizer.pre_tokenizer.pre_tokenize_str(s))
            for point in np.unique(points[kinds == 0]).tolist():
                like = [k for k, c in ((LETTER, "a"), (NUMBER, "1"), (OTHER, ".")) if count(c + chr(point)) == 1]
                self.kind[point] = like[0] if like else SPACE
            kinds = self.kind[points]
        return kinds

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, sizes = text_bytes(texts)
        raw = data.tobytes()
        points = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
        n = len(points)
        at = np.zeros(n + 1, np.int64)  # the byte at which each character starts
        np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF), out=at[1:])
        text_start = np.cumsum(sizes) - sizes
        # special tokens stand alone; what is left and right of them is split by itself
        special = [
            (m.start(), m.end())
            for m in re.finditer(b"|".join(re.escape(t.encode()) for t in self.special.values()) or b"(?!)", raw)
            if np.searchsorted(text_start, m.start(), "right") == np.searchsorted(text_start, m.end() - 1, "right")
        ]
        edge = np.zeros(n + 1, bool)
        edge[np.searchsorted(at, [*text_start[sizes > 0], *(x for pair in special for x in pair), at[-1]])] = True

        kind = self._kinds(points)
        before = np.concatenate(([0], kind[:-1])) if n else kind
        after_blank = np.concatenate(([False], points[:-1] == 32)) if n else edge[:0]
        # a run of spaces gives its last one to what follows
        next_text = np.concatenate((kind[1:] != SPACE, [False])) & ~edge[1:] if n else edge[:0]
        start = np.where(kind == SPACE, (before != SPACE) | next_text, (kind != before) & ~after_blank)
        start |= edge[:-1]
        for i in np.flatnonzero((points == 39) & start).tolist():
            tail = points[i + 1 : i + 3].tolist()
            for ending in CONTRACTIONS:
                end = i + 1 + len(ending)
                if tail[: len(ending)] == [ord(c) for c in ending] and not edge[i + 1 : end].any():
                    start[i + 1] = False
                    if end < n and kind[end] == LETTER:
                        start[end] = True
                    break
        for a, b in special:
            start[np.searchsorted(at, a) + 1 : np.searchsorted(at, b)] = False
        starts = at[:-1][start]
        ends = np.searchsorted(starts, np.cumsum(sizes), "left")
        return as_words(data, starts), np.diff(ends, prepend=0)


class WhitespaceWords:
    """Splits at ASCII white space, with A-Z in lower case."""

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, sizes = text_bytes(texts)
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        text_start = (np.cumsum(sizes) - sizes)[sizes > 0]
        after_blank = np.concatenate(([True], blank[:-1])) if len(data) else blank
        after_blank[text_start] = True
        start = ~blank & after_blank
        lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        place = np.cumsum(~blank) - 1  # with the white space left out
        counts = np.concatenate(([0], np.cumsum(start)))
        ends = np.cumsum(sizes)
        return as_words(lower[~blank], place[start]), counts[ends] - counts[ends - sizes]


def returning_memory(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``step``, a task's function over batches, with what it held given back to
    the system at its end: Spark keeps Python workers for later stages."""

    @wraps(step)
    def run(batches: Iterator) -> Iterator:
        yield from step(batches)
        ByteLevelVocabulary.load.cache_clear()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
        if trim:
            trim(0)

    return run
