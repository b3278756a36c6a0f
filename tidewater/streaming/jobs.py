"""Streaming forms of the word-count jobs.

Every job reads a replayable stream, handles each micro-batch in
``foreachBatch`` and keeps its output exactly once (see ``runner``). Lines are
assigned to 3 s batches by their own timestamp, so a logical batch may span
micro-batches; per-batch outputs are therefore partial counts merged on read.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewater.config import BATCH_SECONDS, ORIGIN
from tidewater.functions.time import batch_id
from tidewater.operators.aggregate import batch_word_counts, sum_partial_counts
from tidewater.operators.tokens import tokenize
from tidewater.streaming.runner import BatchLog, preview_rows, print_preview, run_in_stages


COUNTS = StructType([StructField("batch_id", LongType()), StructField("word", StringType()), StructField("cnt", LongType())])


def batch_header(seconds: int = BATCH_SECONDS, origin: datetime = ORIGIN) -> Callable[[object], str]:
    """Console header of a batch: its start time in epoch milliseconds."""

    def header(b) -> str:
        start = origin + timedelta(seconds=int(b) * seconds)
        return f"Time: {int(start.timestamp() * 1000)} ms"

    return header


def count_preview(counts: DataFrame, out=None, n: int = 10) -> None:
    """Print at most ``n`` (word, cnt) rows per batch."""
    p = preview_rows(counts, "batch_id", [F.col("cnt").desc(), F.col("word")], n)
    print_preview(p, "batch_id", batch_header(), ["word", "cnt"], out)


class WordCountJob:
    """Per-batch word counts of a line stream, kept as a partial-count log.

    ``lines_of`` turns a micro-batch of the source into ``(ts, value)`` lines;
    ``transform`` (optional) replaces the word count with any function from a
    batch's lines to rows (see ``transform_batches``).
    """

    def __init__(
        self,
        job_dir: str,
        lines_of: Callable[[DataFrame], DataFrame],
        preview: bool = True,
        preview_out=None,
    ):
        self.folder = job_dir
        self.log = BatchLog(os.path.join(job_dir, "counts"), COUNTS)
        self.checkpoint = os.path.join(job_dir, "checkpoint")
        self.lines_of = lines_of
        self.preview = preview
        self.preview_out = preview_out

    def on_batch(self, micro: DataFrame, epoch_id: int) -> None:
        lines = self.lines_of(micro).withColumn("batch_id", batch_id("ts", BATCH_SECONDS))
        counts = batch_word_counts(tokenize(lines, keep=["batch_id"])).persist()
        try:
            self.log.write(counts, epoch_id)
            if self.preview:
                count_preview(counts, self.preview_out)
        finally:
            counts.unpersist()

    def run(self, make_stream, stops=(None,)) -> None:
        run_in_stages(make_stream, self.on_batch, self.checkpoint, stops)

    def counts(self, spark: SparkSession) -> DataFrame:
        """Complete per-batch counts: partials of all micro-batches merged."""
        return sum_partial_counts(
            self.log.read(spark).drop("_epoch"), ["batch_id", "word"]
        )


def transform_batches(
    lines: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    batch: str = "batch_id",
) -> DataFrame:
    """Apply a caller's function to each batch's lines separately.

    ``fn`` receives one pandas frame holding exactly the lines of one batch
    and returns rows; the batch id is added to its output. Each batch is one
    group, so a batch must fit in one task's memory.
    """

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        b = pdf[batch].iloc[0]
        out = fn(pdf.drop(columns=[batch]))
        out.insert(0, batch, b)
        return out

    return lines.groupBy(batch).applyInPandas(apply, f"{batch} bigint, {schema}")


def pandas_word_count(lines: pd.DataFrame) -> pd.DataFrame:
    """Word count of one batch's lines with Java single-space split rules."""
    words = []
    for v in lines["value"]:
        if v is None:
            continue
        if v == "":
            words.append("")
            continue
        words.extend(v.rstrip(" ").split(" ") if v.rstrip(" ") else [])
    s = pd.Series(words, dtype="object")
    vc = s.value_counts(sort=False)
    return pd.DataFrame({"word": vc.index.astype(object), "cnt": vc.to_numpy(dtype="int64")})


def live_socket_word_count(
    spark: SparkSession,
    host: str,
    port: int,
    job_dir: str,
    trigger_seconds: int = BATCH_SECONDS,
    preview_out=None,
):
    """Word counts per batch of a live TCP line feed, batches cut by the
    processing clock (one micro-batch per ``trigger_seconds``). Returns the
    running query; its counts land in ``<job_dir>/counts``."""
    from tidewater.sources.live import socket_lines

    log = BatchLog(os.path.join(job_dir, "counts"))

    def on_batch(micro: DataFrame, epoch_id: int) -> None:
        counts = batch_word_counts(
            tokenize(micro.withColumn("batch_id", F.lit(epoch_id).cast("bigint")), keep=["batch_id"])
        ).persist()
        try:
            log.write(counts, epoch_id)
            count_preview(counts, preview_out)
        finally:
            counts.unpersist()

    return (
        socket_lines(spark, host, port)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", os.path.join(job_dir, "checkpoint"))
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )
