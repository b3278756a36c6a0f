"""Shared building blocks of the jobs: loading tables and common derivations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import BATCH_SECONDS
from tidewater.functions.time import batch_id
from tidewater.operators.aggregate import batch_word_counts
from tidewater.operators.tokens import tokenize
from tidewater.session import prepare
from tidewater.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


def with_batch(lines: DataFrame, ts: str = "recv_ts", seconds: int = BATCH_SECONDS) -> DataFrame:
    return lines.withColumn("batch_id", batch_id(ts, seconds))


def socket_tokens(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Tokens of socket lines with their batch (and any ``keep`` columns)."""
    keep = keep or ["line_id", "batch_id"]
    return tokenize(with_batch(lines), keep=keep)


def socket_batch_counts(lines: DataFrame) -> DataFrame:
    return batch_word_counts(socket_tokens(lines, ["batch_id"]))


def log_texts(records: DataFrame) -> DataFrame:
    """Distinct log records with decoded text and their 3 s batch."""
    from tidewater.operators.log import decode_records, distinct_records

    r = decode_records(distinct_records(records))
    return r.withColumn("batch_id", batch_id("timestamp", BATCH_SECONDS))


def last_batch(batch_rows: DataFrame, batch: str = "batch_id"):
    """The largest batch id, as a scalar subquery column."""
    return batch_rows.agg(F.max(batch)).scalar()


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores
    (a table stored as one large row group) before heavy per-row work; inputs
    already split into enough partitions are left as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
