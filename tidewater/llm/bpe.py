"""BPE encoding of each distinct word once, and decoding through the vocabulary."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewater.llm.token_files import CHUNK_BYTES, WordMemory
from tidewater.llm.vocabulary import ByteLevelVocabulary, concatenated_ranges, joined_pieces, text_slices
from tidewater.llm.words import block_words, join_by_place, unpack_numbers, word_values

# Texts that are decoded at once.
TEXTS_AT_ONCE = 500


def encode(
    docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", decoded: bool = False
) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of each text.

    The ids are those that the tokenizers library gives with the file, special
    tokens in the text included and none added. A null text is empty and has
    no ids; repeated rows stay repeated. Only this process reads the file.
    ``decoded`` adds the column ``text`` that :func:`decode` gives for the ids,
    without a second pass over them.
    """
    load = partial(ByteLevelVocabulary.load, Path(tokenizer_file).read_text(encoding="utf-8"))
    pieces = load().pieces if decoded else None

    def ids_of(words: pa.Array, uses: np.ndarray) -> dict:
        ids, sizes = load().encode_words(words)
        ends = np.cumsum(sizes)
        return {"sizes": sizes.astype(np.int32), "ids": [ids[a:b].tobytes() for a, b in zip((ends - sizes).tolist(), ends.tolist())]}

    def spell(found: pd.DataFrame, at: np.ndarray) -> Callable[[np.ndarray, np.ndarray], pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        ids = np.frombuffer(b"".join(map(unpack, found["ids"])), "<u4")
        sizes = unpack_numbers(found["sizes"], np.int32).astype(np.int64)
        starts, sizes = (np.cumsum(sizes) - sizes)[at], sizes[at]

        def of_documents(codes: np.ndarray, n_words: np.ndarray) -> pd.DataFrame:
            ends = np.cumsum(n_words)
            rows, texts = [], []
            for a, b in zip((ends - n_words).tolist(), ends.tolist()):
                own = codes[a:b]
                document = ids[concatenated_ranges(starts[own], sizes[own])]
                rows.append(document.tobytes())
                if decoded:
                    texts.append(joined_pieces(pieces, document))
            return pd.DataFrame({"ids": rows, "text": texts} if decoded else {"ids": rows})

        return of_documents

    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.lit(True).alias("counted"))
    by_word = block_words(own, load).drop("uses").repartition("word").sortWithinPartitions("word")
    values = word_values(by_word.withColumn("uses", F.lit(1)), ids_of, "sizes binary, ids binary")
    return join_by_place(own, load, values, spell, "ids binary, text string" if decoded else "ids binary")


def lengths(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens``: the number of ids that :func:`encode`
    gives each text, without the ids. Repeated rows stay repeated.

    Each text is split once, and its words are encoded where it is read: a number
    for each word is less work than moving all words through a shuffle and back.
    """
    load = partial(WordMemory.load, Path(tokenizer_file).read_text(encoding="utf-8"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, row = batch.column("doc_id"), 0
            for part in text_slices(batch.column("text").cast(pa.string()).fill_null(""), CHUNK_BYTES):
                words, n_words = load().vocabulary.split(part)
                coded = words.dictionary_encode()
                codes = coded.indices.to_numpy()
                _, sizes, place = load().encode(coded.dictionary, np.bincount(codes, minlength=len(coded.dictionary)))
                total = np.concatenate(([0], np.cumsum(sizes[place][codes])))
                ends = np.cumsum(n_words)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, len(part)), pa.array(n_words), pa.array(total[ends] - total[ends - n_words])],
                    ["doc_id", "n_words", "n_tokens"],
                )
                row += len(part)

    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    numbers = [StructField(name, LongType()) for name in ("n_words", "n_tokens")]
    return own.mapInArrow(counted, StructType([own.schema["doc_id"], *numbers]))


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with the column ``text``: the pieces that its ``ids`` name in
    the vocabulary, joined. Special tokens are kept; null ids give null.
    Tasks get the table of pieces alone, not the tokenizer."""
    pieces = ByteLevelVocabulary.load(Path(tokenizer_file).read_text(encoding="utf-8")).pieces

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = part.column("ids").to_pylist()
                text = [None if raw is None else joined_pieces(pieces, np.frombuffer(raw, "<u4")) for raw in ids]
                yield part.append_column("text", pa.array(text, pa.string()))

    return encoded.mapInArrow(spelled, StructType([*encoded.schema, StructField("text", StringType())]))
