"""Jobs over the message log (Kafka layout) in table form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import BATCH_SECONDS, SLIDE_SECONDS, WINDOW_SECONDS, ORIGIN_US
from tidewater.functions.text import java_split_tokens
from tidewater.functions.time import batch_id
from tidewater.operators import log, sketches, windows
from tidewater.operators.sessions import gap_sessions
from tidewater.operators.tokens import tokenize
from tidewater.operators.topk import keywords
from tidewater.plans.common import load, log_texts


def _records(spark, data_dir):
    return load(spark, data_dir, "topic_records")


def kafka_record_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records projected to their identity and decoded key and value text."""
    return log.record_values(_records(spark, data_dir))


def kafka_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's committed position and lag per partition."""
    return log.consumer_lag(load(spark, data_dir, "consumer_offsets"), _records(spark, data_dir))


def kafka_partition_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, tombstones, bytes and distinct keys per partition and batch."""
    r = log.distinct_records(_records(spark, data_dir).select(
        *log.RECORD_ID, "timestamp", "key", F.octet_length("value").alias("bytes")
    )).withColumn("batch_id", batch_id("timestamp", BATCH_SECONDS))
    return r.groupBy("topic", "partition", "batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("bytes").isNull(), 1)).alias("tombstones"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count_distinct("key").alias("distinct_keys"),
    )


def kafka_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records stamped behind an earlier offset of their partition."""
    return log.late_records(_records(spark, data_dir))


def kafka_key_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per record key; the hot key is spread by map-side partial
    aggregation on (key, word), so no task holds the whole key."""
    r = log_texts(_records(spark, data_dir))
    t = tokenize(r, value="value_text", keep=["key_text"])
    return t.groupBy("key_text", "word").agg(F.count(F.lit(1)).alias("cnt"))


def approx_distinct_keys_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and HLL-estimated distinct keys per topic and batch."""
    r = log.distinct_records(_records(spark, data_dir).select(*log.RECORD_ID, "timestamp", "key")).withColumn(
        "batch_id", batch_id("timestamp", BATCH_SECONDS)
    )
    return r.groupBy("topic", "batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg(sketches.sketch_input("key"), 14)).cast("bigint").alias("est_keys"),
    )


def kafka_key_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per record key closed by 30 s without a record of the key."""
    r = log_texts(_records(spark, data_dir)).where(F.col("key").isNotNull())
    r = r.withColumn("tokens", F.coalesce(F.size(java_split_tokens("value_text")), F.lit(0)).cast("bigint"))
    r = r.withColumn("tokens", F.when(F.col("value_text").isNull(), 0).otherwise(F.col("tokens")))
    s = gap_sessions(r, "key_text", "timestamp", 30, sums=["tokens"])
    return s.select("key_text", "session_start", "session_end", "records", "tokens")


def kafka_window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed word counts on record time, every record in its own windows."""
    r = log_texts(_records(spark, data_dir))
    t = tokenize(r, value="value_text", keep=["batch_id"])
    return windows.window_counts(t)


def kafka_running_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word totals over all records, for words of each batch."""
    from tidewater.operators.aggregate import batch_word_counts
    from tidewater.operators.state import running_totals_changed

    r = log_texts(_records(spark, data_dir))
    counts = batch_word_counts(tokenize(r, value="value_text", keep=["batch_id"]))
    return running_totals_changed(counts)


def kafka_chat_feed_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chat record with the latest feed record of its key at that time."""
    return log.feed_context(_records(spark, data_dir), "chat-text", "feed-text")


def kafka_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that the live consumer lost or read more than once."""
    return log.delivery_faults(_records(spark, data_dir), load(spark, data_dir, "fetch_ranges"))


def kafka_key_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words most characteristic of each record key."""
    return keywords(kafka_key_word_counts(spark, data_dir).where("key_text is not null"), "key_text")


def kafka_invalid_value_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose value is not valid UTF-8, with raw bytes and bad index."""
    return log.quarantine_invalid(_records(spark, data_dir))


def wordcount_read_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions the word-count group reads: from its committed offsets, else
    nothing of partitions it would start at the end of."""
    from tidewater.config import LOG_TOPICS, WORDCOUNT_GROUP

    records = _records(spark, data_dir)
    pos = log.start_positions(load(spark, data_dir, "consumer_offsets"), records, WORDCOUNT_GROUP)
    positions = log.distinct_records(records.select(*log.RECORD_ID, "timestamp"))
    return log.read_from_positions(positions, pos, LOG_TOPICS)


def kafka_offset_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next offset and records read per partition after each batch."""
    r = wordcount_read_set(spark, data_dir).withColumn("batch_id", batch_id("timestamp", BATCH_SECONDS))
    per = r.groupBy("batch_id", "topic", "partition").agg(
        F.max("offset").alias("_max"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("topic", "partition").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        "batch_id", "topic", "partition",
        (F.max("_max").over(w) + 1).alias("next_offset"),
        F.sum("_n").over(w).cast("bigint").alias("records_read"),
    )


def key_rate_anomaly(
    spark: SparkSession, data_dir: str, history: int = 20, min_history: int = 5, z: float = 3.0
) -> DataFrame:
    """Record keys whose per-window record count departs from their norm.

    Counts per (key, window) (9 s windows sliding 6 s, record time) are filled
    with zeros between a key's first and last window. A key's normal rate is
    the mean and standard deviation of its previous ``history`` windows; a
    window is flagged when at least ``min_history`` earlier windows exist and
    the count is more than ``z`` deviations (with a floor of 1 record) away.
    Output: key_text, window_end, records, expected, stddev, zscore, anomaly.
    """
    r = log_texts(_records(spark, data_dir)).where(F.col("key").isNotNull())
    per_batch = r.groupBy("key_text", "batch_id").agg(F.count(F.lit(1)).alias("n"))
    per_window = windows.explode_windows(per_batch).groupBy("key_text", "window_idx").agg(
        F.sum("n").alias("records")
    )
    spans = per_window.groupBy("key_text").agg(F.min("window_idx").alias("a"), F.max("window_idx").alias("b"))
    grid = spans.select("key_text", F.explode(F.sequence("a", "b")).alias("window_idx"))
    filled = grid.join(per_window, ["key_text", "window_idx"], "left").withColumn(
        "records", F.coalesce("records", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("key_text").orderBy("window_idx").rowsBetween(-history, -1)
    mean = F.avg("records").over(w)
    sd = F.stddev_pop("records").over(w)
    n = F.count(F.lit(1)).over(w)
    out = filled.select(
        "key_text", "window_idx", "records",
        mean.alias("expected"), sd.alias("stddev"), n.alias("_n"),
    ).withColumn(
        "zscore", (F.col("records") - F.col("expected")) / F.greatest(F.col("stddev"), F.lit(1.0))
    ).withColumn(
        "anomaly", (F.col("_n") >= min_history) & (F.abs("zscore") > z)
    )
    out = windows.add_window_bounds(out, with_start=False)
    return out.select("key_text", "window_end", "records", "expected", "stddev", "zscore", "anomaly")


def kafka_event_time_window_counts(
    spark: SparkSession, data_dir: str, delay_seconds: int = 60
) -> DataFrame:
    """Event-time window counts with a per-partition watermark.

    Records of a partition arrive in offset order. A record's watermark is the
    largest timestamp among earlier offsets of its partition minus
    ``delay_seconds``; it is dropped from windows that ended at or before that
    watermark. Output: window_start, window_end, word, cnt and dropped.
    """
    from tidewater.operators.ordered import prior_max

    r = log_texts(_records(spark, data_dir)).withColumn("_t", F.unix_micros("timestamp"))
    r = prior_max(r, ["topic", "partition"], "offset", "_t", "_wm_src")
    wm = F.col("_wm_src") - F.lit(delay_seconds * 1_000_000)
    t = tokenize(r, value="value_text", keep=["batch_id", "_wm_src"])
    rows = windows.explode_windows(t).withColumn(
        "_end", F.lit(ORIGIN_US) + F.col("window_idx") * F.lit(SLIDE_SECONDS * 1_000_000)
    ).withColumn("_late", F.coalesce(F.col("_end") <= wm, F.lit(False)))
    agg = rows.groupBy("window_idx", "word").agg(
        F.sum(F.when(~F.col("_late"), 1).otherwise(0)).cast("bigint").alias("cnt"),
        F.sum(F.when(F.col("_late"), 1).otherwise(0)).cast("bigint").alias("dropped"),
    )
    return windows.add_window_bounds(agg).select("window_start", "window_end", "word", "cnt", "dropped")
