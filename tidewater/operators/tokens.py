"""Lines to tokens, (word, 1) pairs, batch stamps and document lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import java_split_tokens, split_text_lines
from tidewater.functions.time import batch_id, batch_start


def tokenize(
    lines: DataFrame,
    value: str = "value",
    keep: list[str] | None = None,
    pos: str = "pos",
    word: str = "word",
) -> DataFrame:
    """One row per token of every line, with its 0-based position.

    Tokens follow Java's single-space split; null lines give no rows. ``keep``
    names the line columns carried onto each token row.
    """
    keep = list(keep or [])
    return lines.select(
        *keep, F.posexplode(java_split_tokens(value)).alias(pos, word)
    ).withColumn(pos, F.col(pos).cast("int"))


def pair_with_one(tokens: DataFrame, cnt: str = "cnt") -> DataFrame:
    """Turn each token row into a (word, 1) pair, keeping duplicates."""
    return tokens.withColumn(cnt, F.lit(1))


def stamp_batches(
    df: DataFrame,
    ts: str,
    seconds: int,
    origin: datetime | int | None = None,
    out: str = "batch_id",
) -> DataFrame:
    """Add the fixed-interval batch of each row's timestamp."""
    return df.withColumn(out, batch_id(ts, seconds, origin))


def batch_bounds(
    df: DataFrame, seconds: int, origin: datetime | int | None = None,
    batch: str = "batch_id",
) -> DataFrame:
    """Add ``batch_start`` and ``batch_end`` for a batch id column."""
    start = batch_start(batch, seconds, origin)
    return df.withColumn("batch_start", start).withColumn(
        "batch_end", batch_start(F.col(batch) + 1, seconds, origin)
    )


def document_lines(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Split each document's text at every newline, keeping every piece."""
    keep = list(keep or [])
    return docs.select(*keep, F.explode(split_text_lines(text)).alias("value"))
