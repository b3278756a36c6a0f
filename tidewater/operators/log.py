"""Operators over records in the Kafka source layout (key, value, topic,
partition, offset, timestamp, timestampType)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import BATCH_SECONDS
from tidewater.functions.time import batch_id, floor_div
from tidewater.functions.utf8 import decode_utf8, first_bad_utf8_byte, is_valid_utf8

RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Redelivered copies are equal in every column, so a whole-row distinct
    removes them; it plans as a hash aggregate, where keeping the first of the
    binary columns per id would fall back to a sort-based one. Callers that
    need few columns select them first, as all of them are shuffled."""
    return records.distinct()


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text`` (UTF-8, invalid sequences replaced)."""
    return records.withColumn("key_text", decode_utf8("key")).withColumn(
        "value_text", decode_utf8("value")
    )


def record_values(records: DataFrame) -> DataFrame:
    """Project records to their identity and decoded text."""
    return decode_records(distinct_records(records)).select(
        *RECORD_ID, "key_text", "value_text"
    )


def quarantine_invalid(records: DataFrame) -> DataFrame:
    """Records whose value is present but not well-formed UTF-8, with the raw
    bytes and the index of the first bad byte."""
    bad = distinct_records(records).where(F.col("value").isNotNull() & ~is_valid_utf8("value"))
    return bad.select(
        *RECORD_ID,
        "timestamp",
        F.col("value").alias("raw_value"),
        first_bad_utf8_byte("value").alias("bad_at"),
    )


def current_commits(offsets: DataFrame, group: str | None = None) -> DataFrame:
    """Latest committed offset per (group, topic, partition); duplicate copies
    of a commit are one commit."""
    if group is not None:
        offsets = offsets.where(F.col("group_id") == F.lit(group))
    w = Window.partitionBy("group_id", "topic", "partition").orderBy(
        F.col("commit_ts").desc(), F.col("committed_offset").desc()
    )
    return (
        offsets.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("group_id", "topic", "partition", "committed_offset")
    )


def log_bounds(records: DataFrame) -> DataFrame:
    """Per (topic, partition): first kept offset and one past the last."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("log_end")
    )


def consumer_lag(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Committed position, log bounds, status and lag per group partition."""
    cur = current_commits(offsets)
    bounds = log_bounds(records)
    j = cur.join(bounds, ["topic", "partition"], "left")
    status = (
        F.when(F.col("log_start").isNull(), "unknown")
        .when(F.col("committed_offset") < F.col("log_start"), "expired")
        .when(F.col("committed_offset") > F.col("log_end"), "ahead")
        .otherwise("ok")
    )
    return j.select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        "log_start",
        "log_end",
        status.alias("status"),
        F.when(status == "ok", F.col("log_end") - F.col("committed_offset")).alias("lag"),
    )


def start_positions(offsets: DataFrame, records: DataFrame, group: str) -> DataFrame:
    """Where a consumer group starts on each partition of the log.

    A partition is read from the group's current commit when that offset lies
    within ``[log_start, log_end]``; otherwise (no commit, or expired / ahead)
    the group starts at the end, as with ``auto.offset.reset = latest``, and
    the partition gets no row. The result has one row per partition, which is
    small, so joining it to the records broadcasts it.
    """
    cur = current_commits(offsets, group)
    bounds = log_bounds(records)
    ok = cur.join(bounds, ["topic", "partition"]).where(
        (F.col("committed_offset") >= F.col("log_start"))
        & (F.col("committed_offset") <= F.col("log_end"))
    )
    return ok.select("topic", "partition", F.col("committed_offset").alias("start_offset"))


def read_from_positions(records: DataFrame, positions: DataFrame, topics=None) -> DataFrame:
    """Records at or after the start position of their partition."""
    if topics is not None:
        records = records.where(F.col("topic").isin(list(topics)))
    return records.join(positions, ["topic", "partition"]).where(
        F.col("offset") >= F.col("start_offset")
    ).drop("start_offset")


def key_traffic(records: DataFrame) -> DataFrame:
    """Records, value bytes and latest time (microseconds) per key and batch."""
    r = distinct_records(records.where("key is not null").select(
        *RECORD_ID, "timestamp", "key", F.octet_length("value").alias("bytes")
    ))
    return r.groupBy(decode_utf8("key").alias("key_text"), batch_id("timestamp", BATCH_SECONDS).alias("batch_id")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
        F.max(F.unix_micros("timestamp")).alias("last_us"),
    )


def feed_context(records: DataFrame, topic: str, feed: str, slice_us: int = 10_000_000) -> DataFrame:
    """Each keyed record of ``topic`` with the latest record of the same key in
    ``feed`` at that time, null if there is none.

    Of several at the same time, the one with the largest partition and then
    offset counts. A key's records are cut into slices of time, and the latest
    of the slices before is carried on, so that a frequent key is many tasks' work.
    """
    r = distinct_records(records.where(F.col("key").isNotNull() & F.col("topic").isin(topic, feed)).select(
        *RECORD_ID, "timestamp", "key"
    )).select(
        *RECORD_ID,
        "timestamp",
        decode_utf8("key").alias("key_text"),
        floor_div(F.unix_micros("timestamp"), slice_us).alias("_slice"),
        F.when(F.col("topic") == feed, F.struct("timestamp", "partition", "offset")).alias("_feed"),
    )
    earlier = Window.partitionBy("key_text").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = r.groupBy("key_text", "_slice").agg(F.max("_feed").alias("_last")).select(
        "key_text", "_slice", F.max("_last").over(earlier).alias("_carried")
    )
    # a range frame holds all records of the same time
    until_now = Window.partitionBy("key_text", "_slice").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    found = F.coalesce("_near", "_carried")
    return (
        r.withColumn("_near", F.max("_feed").over(until_now))
        .where(F.col("topic") == topic)
        .join(carried, ["key_text", "_slice"])
        .select(
            "partition", "offset", "key_text", "timestamp",
            found["partition"].alias("feed_partition"),
            found["offset"].alias("feed_offset"),
            found["timestamp"].alias("feed_ts"),
        )
    )


def fetched_records(records: DataFrame, ranges: DataFrame, bucket_size: int = 256) -> DataFrame:
    """Each record with the ``batch_ts`` of every batch that fetched it.

    A batch fetches the offsets of a partition from ``from_offset`` to before
    ``until_offset``. Ranges are cut at multiples of ``bucket_size``, so that
    records meet them in an equi-join. Copies of a record or range count once.
    """
    first, last = floor_div(F.col("from_offset"), bucket_size), floor_div(F.col("until_offset") - 1, bucket_size)
    pieces = (
        ranges.dropDuplicates(["topic", "partition", "batch_ts"])
        .where("from_offset < until_offset")
        .withColumn("_bucket", F.explode(F.sequence(first, last)))
    )
    dealt = distinct_records(records).withColumn("_bucket", floor_div(F.col("offset"), bucket_size))
    return (
        dealt.join(pieces, ["topic", "partition", "_bucket"])
        .where("offset >= from_offset and offset < until_offset")
        .select(*records.columns, "batch_ts")
    )


def delivery_faults(records: DataFrame, ranges: DataFrame, bucket_size: int = 256) -> DataFrame:
    """Records that a consumer did not read exactly once, by the offset ranges
    that its batches fetched (``from_offset`` to before ``until_offset``).

    Only records between the first and the last offset that the consumer
    fetched of their partition count. Ranges are cut at multiples of
    ``bucket_size``, so that records meet them in an equi-join.
    """
    partition = ["topic", "partition"]
    ranges = ranges.dropDuplicates([*partition, "batch_ts"])
    span = ranges.groupBy(*partition).agg(F.min("from_offset").alias("_first"), F.max("until_offset").alias("_end"))
    pieces = ranges.where("from_offset < until_offset").withColumn(
        "_bucket", F.explode(F.sequence(floor_div(F.col("from_offset"), bucket_size), floor_div(F.col("until_offset") - 1, bucket_size)))
    )
    inside = (
        distinct_records(records.select(*RECORD_ID, "timestamp"))
        .join(span, partition)
        .where("offset >= _first and offset < _end")
        .select(*RECORD_ID, "timestamp", floor_div(F.col("offset"), bucket_size).alias("_bucket"))
    )
    r, p = inside.alias("r"), pieces.alias("p")
    covers = F.expr(
        "r.topic = p.topic and r.partition = p.partition and r._bucket = p._bucket"
        " and r.offset >= p.from_offset and r.offset < p.until_offset"
    )
    return (
        r.join(p, covers, "left")
        .groupBy("r.topic", "r.partition", "r.offset", "r.timestamp")
        .agg(
            F.count("p.batch_ts").alias("reads"),
            F.min("p.batch_ts").alias("first_batch_ts"),
            F.max("p.batch_ts").alias("last_batch_ts"),
        )
        .where("reads <> 1")
        .select(
            *RECORD_ID, "timestamp", "reads",
            F.when(F.col("reads") == 0, "lost").otherwise("repeated").alias("problem"),
            "first_batch_ts", "last_batch_ts",
        )
    )


def late_records(records: DataFrame, bucket_size: int = 100_000) -> DataFrame:
    """Records whose timestamp is behind an earlier offset of the partition."""
    from tidewater.operators.ordered import prior_max

    r = distinct_records(records.select(*RECORD_ID, "timestamp"))
    r = r.withColumn("_t", F.unix_micros("timestamp"))
    pm = prior_max(r, ["topic", "partition"], "offset", "_t", "_prior", bucket_size)
    return pm.where(F.col("_t") < F.col("_prior")).select(
        *RECORD_ID, "timestamp", (F.col("_prior") - F.col("_t")).alias("lateness_us")
    )


LATEST = "topic string, key_text string, value_text string, timestamp timestamp, partition int, offset long, deleted boolean"


def latest_per_key(records: DataFrame) -> DataFrame:
    """Latest record per (topic, key_text) by timestamp, then partition, then
    offset; ``deleted`` if it is a tombstone. Records without key are left out."""
    keyed = distinct_records(records.where(F.col("key").isNotNull()).select(*RECORD_ID, "timestamp", "key", "value"))
    order, record = F.struct("timestamp", "partition", "offset"), F.struct("value_text", "timestamp", "partition", "offset", "deleted")
    decoded = keyed.select(
        "topic", decode_utf8("key").alias("key_text"), decode_utf8("value").alias("value_text"),
        "timestamp", "partition", "offset", F.col("value").isNull().alias("deleted"),
    )
    return decoded.groupBy("topic", "key_text").agg(F.max_by(record, order).alias("r")).select("topic", "key_text", "r.*")


def newer_than(changes: DataFrame, current: DataFrame) -> DataFrame:
    """Of the latest records of some keys, those that are later than what a
    table of latest records has."""
    known = current.select("topic", "key_text", F.struct("timestamp", "partition", "offset").alias("_known"))
    later = F.col("_known").isNull() | (F.struct("timestamp", "partition", "offset") > F.col("_known"))
    return changes.join(known, ["topic", "key_text"], "left").where(later).drop("_known")
