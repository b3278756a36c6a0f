"""Operators over collector chunks: decoding to lines, gaps and health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import split_line_breaks
from tidewater.functions.utf8 import decode_utf8, is_valid_utf8

CHUNK_ID = ["receiver", "seq"]


def distinct_chunks(chunks: DataFrame) -> DataFrame:
    """One row per (receiver, seq): a resend equals the original chunk in
    every column, so a whole-row distinct removes it (as a hash aggregate)."""
    return chunks.distinct()


def chunk_lines(chunks: DataFrame) -> DataFrame:
    """Lines of each distinct chunk: receiver, seq, line_no, recv_ts, value."""
    c = distinct_chunks(chunks)
    return c.select(
        "receiver",
        "seq",
        "recv_ts",
        F.posexplode(split_line_breaks(decode_utf8("payload"))).alias("line_no", "value"),
    ).select("receiver", "seq", F.col("line_no").cast("int"), "recv_ts", "value")


def sequence_gaps(chunks: DataFrame) -> DataFrame:
    """Maximal runs of sequence numbers missing between 1 and each receiver's
    highest sequence."""
    seqs = chunks.select(*CHUNK_ID).distinct()
    w = Window.partitionBy("receiver").orderBy("seq")
    prev = seqs.withColumn("_prev", F.coalesce(F.lag("seq").over(w), F.lit(0)))
    gaps = prev.where(F.col("seq") - F.col("_prev") > 1)
    return gaps.select(
        "receiver",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("seq") - 1).alias("gap_end"),
        (F.col("seq") - F.col("_prev") - 1).alias("missing"),
    )


def receiver_health(chunks: DataFrame) -> DataFrame:
    """Per receiver: chunks, resends, missing, lines, bytes, invalid payloads,
    first and last receive time."""
    rows = chunks.groupBy("receiver").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("recv_ts").alias("first_ts"),
        F.max("recv_ts").alias("last_ts"),
    )
    d = distinct_chunks(chunks).select(
        "receiver",
        "seq",
        F.octet_length("payload").alias("_bytes"),
        F.size(split_line_breaks(decode_utf8("payload"))).alias("_lines"),
        F.when(~is_valid_utf8("payload"), 1).otherwise(0).alias("_bad"),
    )
    per = d.groupBy("receiver").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.max("seq").alias("_max"),
        F.sum("_lines").alias("lines"),
        F.sum("_bytes").alias("payload_bytes"),
        F.sum("_bad").alias("invalid_chunks"),
    )
    return per.join(rows, "receiver").select(
        "receiver",
        F.col("chunks").cast("bigint"),
        (F.col("rows") - F.col("chunks")).cast("bigint").alias("resent_rows"),
        (F.col("_max") - F.col("chunks")).cast("bigint").alias("missing"),
        F.col("lines").cast("bigint"),
        F.col("payload_bytes").cast("bigint"),
        F.col("invalid_chunks").cast("bigint"),
        "first_ts",
        "last_ts",
    )
