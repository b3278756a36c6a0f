"""Jobs that follow a live consumer of the log.

What arrives in these streams is the list of offset ranges that the consumer's
batches fetched. Each micro-batch reads the records of its new ranges, as a
broker's consumer does, so counts belong to the moment at which a record was
read and not to its own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import BATCH_SECONDS
from tidewater.functions.time import batch_id
from tidewater.functions.utf8 import decode_utf8
from tidewater.operators import log
from tidewater.operators.tokens import tokenize
from tidewater.plans.common import load
from tidewater.plans.stream_jobs import RESTART_AT
from tidewater.session import job_dir, prepare
from tidewater.sources.tables import FETCH_RANGES
from tidewater.streaming.keyed_table import KeyedTable
from tidewater.streaming.runner import ARRIVAL, BatchLog, arriving, preview_rows, print_preview, run_in_stages

LIVE_COUNTS = "batch_ts timestamp, word string, cnt long"
REVISIONS = "batch_id long, word string, published_at timestamp, cnt long, revision int"
CURRENT = "batch_id long, word string, cnt long, revisions int"


def _print_counts(counts: DataFrame, time: str) -> None:
    """Print at most ten words of each live batch."""
    top = preview_rows(counts, time, [F.col("cnt").desc(), "word"], 10).withColumn(time, F.unix_millis(time))
    print_preview(top, time, lambda ms: f"Time: {ms} ms", ["word", "cnt"])


def _follow(spark: SparkSession, data_dir: str, folder: str, on_batch, stops) -> None:
    """Run a job over the consumer's ranges, in the order of its batches."""
    ranges = arriving(load(spark, data_dir, "fetch_ranges"), ARRIVAL["fetch_ranges"], f"{folder}/arrived")
    run_in_stages(ranges, on_batch, f"{folder}/checkpoint", stops)


def kafka_live_word_count(spark: SparkSession, data_dir: str, stops=(RESTART_AT, None)) -> DataFrame:
    """Word counts of each live batch: of the records that it fetched, however
    often others fetched them too."""
    prepare(spark)
    folder = job_dir(spark, "live-counts")
    records = load(spark, data_dir, "topic_records").select(*log.RECORD_ID, "value")
    out = BatchLog(f"{folder}/counts", LIVE_COUNTS)

    def on_batch(ranges: DataFrame, epoch_id: int) -> None:
        lines = log.fetched_records(records, ranges).select("batch_ts", decode_utf8("value").alias("value"))
        counts = tokenize(lines, keep=["batch_ts"]).groupBy("batch_ts", "word").agg(F.count("*").alias("cnt")).persist()
        try:
            out.write(counts, epoch_id)
            _print_counts(counts, "batch_ts")
        finally:
            counts.unpersist()

    _follow(spark, data_dir, folder, on_batch, stops)
    return out.read(spark).select("batch_ts", "word", "cnt")


def revised_counts(arrived: DataFrame, current: DataFrame) -> DataFrame:
    """Counts that new tokens correct, with the number of each correction.

    ``arrived`` has ``cnt`` new tokens for each ``batch_id``, ``word`` and
    ``published_at``; ``current`` the counts so far. A word's corrections of one
    batch come in the order of their times.
    """
    in_order = Window.partitionBy("batch_id", "word").orderBy("published_at")
    before = current.withColumnRenamed("cnt", "_cnt")
    return arrived.join(before, ["batch_id", "word"], "left").select(
        "batch_id",
        "word",
        "published_at",
        (F.coalesce("_cnt", F.lit(0)) + F.sum("cnt").over(in_order)).cast("long").alias("cnt"),
        (F.coalesce("revisions", F.lit(0)) + F.row_number().over(in_order) - 1).cast("int").alias("revision"),
    )


def kafka_count_revisions(spark: SparkSession, data_dir: str, stops=(RESTART_AT, None)) -> DataFrame:
    """Word counts by the records' own time, published as records arrive and
    corrected when late ones do.

    A record counts when it is first fetched. The table of current counts is
    corrected in place; what is returned are all its corrections.
    """
    prepare(spark)
    folder = job_dir(spark, "count-revisions")
    records = load(spark, data_dir, "topic_records").select(*log.RECORD_ID, "timestamp", "value")
    current = KeyedTable(spark, f"{folder}/current", CURRENT, ["batch_id", "word"])
    fetched = BatchLog(f"{folder}/fetched", FETCH_RANGES)
    out = BatchLog(f"{folder}/revisions", REVISIONS)

    def on_batch(ranges: DataFrame, epoch_id: int) -> None:
        fetched.write(ranges, epoch_id)
        earlier = fetched.read(spark).where(F.col("_epoch") < epoch_id).drop("_epoch")
        # only the records that these ranges hold are looked up in the earlier ones
        read = log.fetched_records(records, ranges).groupBy(*records.columns).agg(F.min("batch_ts").alias("published_at"))
        known = log.fetched_records(read.select(*log.RECORD_ID), earlier).select(*log.RECORD_ID)
        new = read.join(known, log.RECORD_ID, "left_anti").select(
            batch_id("timestamp", BATCH_SECONDS).alias("batch_id"), "published_at", decode_utf8("value").alias("value")
        )
        keys = ["batch_id", "word", "published_at"]
        arrived = tokenize(new, keep=["batch_id", "published_at"]).groupBy(*keys).agg(F.count("*").alias("cnt"))
        revisions = revised_counts(arrived, current.rows(before=epoch_id)).persist()
        try:
            out.write(revisions, epoch_id)
            last = revisions.groupBy("batch_id", "word").agg(
                F.max("cnt").alias("cnt"), (F.max("revision") + 1).alias("revisions")
            )
            current.merge(last, epoch_id)
        finally:
            revisions.unpersist()

    _follow(spark, data_dir, folder, on_batch, stops)
    return out.read(spark).select("batch_id", "word", "published_at", "cnt", "revision")
