"""Jobs that run as Structured Streaming queries over replayed tables.

Each job starts a stream on the stored table (see ``streaming.runner``) with a
fresh checkpoint in the shared folder, runs it to the end (or stops and
restarts it where the job is about restarts), and returns what its sink holds.
"""

from __future__ import annotations

import math
import os
from datetime import timedelta
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import (
    BATCH_SECONDS,
    LOG_TOPICS,
    ORIGIN,
    QUEUE_BATCH_SECONDS,
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    WINDOW_STATE_PARTITIONS,
    WORDCOUNT_GROUP,
    WORDCOUNT_STOP_MARKER,
    WORDPAIRS_STOP_MARKER,
)
from tidewater.functions.time import batch_id
from tidewater.operators import collector, kvstore, log, state, windows
from tidewater.operators.aggregate import batch_word_counts, sum_partial_counts
from tidewater.operators.tokens import tokenize
from tidewater.plans.common import load, socket_batch_counts, with_batch
from tidewater.session import job_dir, path_exists, prepare
from tidewater.sources.chunks import chunk_stream
from tidewater.sources.tables import RECEIVER_CHUNKS, SOCKET_LINES, table_path
from tidewater.streaming import carried
from tidewater.streaming.control import StoredFeed, run_until_marker
from tidewater.streaming.jobs import (
    WordCountJob,
    batch_header,
    count_preview,
    pandas_word_count,
    transform_batches,
)
from tidewater.streaming.keyed_table import KeyedTable
from tidewater.streaming.kvsink import FileKVStore, store_contents, write_partitions
from tidewater.streaming.runner import (
    BatchLog,
    arriving,
    preview_rows,
    print_preview,
    replay,
    run_available,
    run_in_stages,
)

# Where restart jobs stop their first run: half way through the data span.
RESTART_AT = ORIGIN + timedelta(hours=2, seconds=1)
RESTART_BATCH = 2400

# Lines whose tokens one task holds and sorts.
LINES_AT_ONCE = 100_000


def _socket_lines(micro: DataFrame) -> DataFrame:
    return micro.select(F.col("recv_ts").alias("ts"), "value", "line_id")


def _log_lines(micro: DataFrame) -> DataFrame:
    r = log.decode_records(log.distinct_records(micro))
    return r.select(F.col("timestamp").alias("ts"), F.col("value_text").alias("value"))


def _chunk_lines(micro: DataFrame) -> DataFrame:
    return collector.chunk_lines(micro).select(F.col("recv_ts").alias("ts"), "value")


def _socket_counts(
    spark: SparkSession, data_dir: str, name: str, stops=(None,), preview: bool = False
) -> DataFrame:
    """Per-batch word counts of the socket stream, from a job of its own."""
    prepare(spark)
    folder = job_dir(spark, name)
    job = WordCountJob(folder, _socket_lines, preview=preview)
    job.run(replay(spark, data_dir, "socket_lines", folder, stops), stops)
    return job.counts(spark)


# ------------------------------------------------------------ per-batch counts


def socket_batch_word_count(spark: SparkSession, data_dir: str, stops=(None,)) -> DataFrame:
    """Per-batch word counts of the socket stream with a console preview."""
    return _socket_counts(spark, data_dir, "socket-wordcount", stops, preview=True)


def _carried(spark: SparkSession, data_dir: str, name: str, carry, schema: str, stops, beyond: int = 0) -> tuple[DataFrame, str]:
    """Run a stream that carries word state over the batches of the socket stream.

    What arrives are the counts of each batch, so a frequent word has one row in
    a batch. ``stops`` are batch numbers; the watermark moves ``beyond`` the last
    batch. Returns what the stream put out, and its checkpoint.
    """
    lines = with_batch(load(spark, data_dir, "socket_lines"))
    folder = job_dir(spark, name)
    counts = carried.with_time(socket_batch_counts(lines), lines.select((F.col("batch_id") + beyond).alias("batch_id")))
    stream, out = arriving(counts, "batch_id", f"{folder}/arrived"), BatchLog(f"{folder}/rows", schema)
    run_in_stages(lambda until: carry(stream(until)), out.write, f"{folder}/checkpoint", stops)
    return out.read(spark).drop("_epoch"), f"{folder}/checkpoint"


def running_word_totals(spark: SparkSession, data_dir: str, stops=(None,)) -> DataFrame:
    """Full snapshot of every word's running total after each batch, from totals
    that the stream keeps in its checkpoint.

    Lines from before the first batch count, but have no snapshot of their own.
    """
    spans, _ = _carried(spark, data_dir, "running-totals", carried.total_spans, carried.SPANS, stops)
    totals = carried.snapshots(spans)
    last = spans.agg(F.max("last_batch")).scalar()
    count_preview(totals.where(F.col("batch_id") == last).withColumnRenamed("total", "cnt"))
    return totals


def resume_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals from a job stopped half way and restarted on its
    checkpoint: the snapshots of both runs together."""
    return running_word_totals(spark, data_dir, (RESTART_BATCH, None))


def running_totals_with_expiry(spark: SparkSession, data_dir: str, idle_batches: int = 100, stops=(None,)) -> DataFrame:
    """Running totals whose state is deleted after 100 batches without the word."""
    carry = partial(carried.expiring_totals, idle_batches=idle_batches)
    return _carried(spark, data_dir, "expiring-totals", carry, carried.LIVES, stops)[0]


def running_word_totals_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals emitted only for words of the current batch."""
    counts = _socket_counts(spark, data_dir, "running-changed")
    return state.running_totals_changed(counts)


def fused_window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed counts as a windowed reduce of per-batch counts."""
    counts = _socket_counts(spark, data_dir, "fused-window")
    return windows.fused_window_counts(counts)


def incremental_window_word_count(spark: SparkSession, data_dir: str, stops=(None,)) -> DataFrame:
    """Windowed counts carried by adding entering and subtracting leaving
    batches. Word state is in the checkpoint, in two partitions by word."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, WINDOW_STATE_PARTITIONS)  # a stream's state has as many
    try:
        beyond = WINDOW_SECONDS // BATCH_SECONDS  # so that the last windows close
        counts, _ = _carried(spark, data_dir, "incremental-window", carried.window_counts, carried.WINDOWS, stops, beyond)
    finally:
        spark.conf.set(setting, before)
    found = windows.add_window_bounds(counts).select("window_start", "window_end", "word", "cnt")
    top = preview_rows(found, "window_end", [F.col("cnt").desc(), "word"], 10)
    print_preview(top, "window_end", lambda end: f"Window ending {end}", ["word", "cnt"])
    return found


def receiver_batch_word_count(spark: SparkSession, data_dir: str, stops=(None,)) -> DataFrame:
    """Per-batch word counts of collector chunks read through the
    offset-based collector source."""
    prepare(spark)
    job = WordCountJob(job_dir(spark, "receiver-wordcount"), _chunk_lines)
    path = table_path(data_dir, "receiver_chunks")
    job.run(lambda until: chunk_stream(spark, path, RECEIVER_CHUNKS, until), stops)
    return job.counts(spark)


def receiver_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector word counts across a stop and a restart from the checkpoint."""
    return receiver_batch_word_count(spark, data_dir, (RESTART_AT, None))


def kafka_batch_word_count(spark: SparkSession, data_dir: str, stops=(None,)) -> DataFrame:
    """Per-batch word counts of the log read as group wordcount-main from its
    committed offsets (else the end), positions kept in the checkpoint."""
    prepare(spark)
    folder = job_dir(spark, "kafka-wordcount")
    commits, records = (load(spark, data_dir, name) for name in ("consumer_offsets", "topic_records"))
    # kept with the job, so that a restart starts from the same positions
    log.start_positions(commits, records, WORDCOUNT_GROUP).write.parquet(f"{folder}/start")
    start = spark.read.parquet(f"{folder}/start")
    stream = replay(spark, data_dir, "topic_records", folder, stops)
    job = WordCountJob(folder, _log_lines)
    job.run(lambda until: log.read_from_positions(stream(until), start, LOG_TOPICS), stops)
    return job.counts(spark)


def kafka_resume_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log word counts across a stop and a restart from the job checkpoint."""
    return kafka_batch_word_count(spark, data_dir, (RESTART_AT, None))


def transform_batch_word_count(spark: SparkSession, data_dir: str, fn=pandas_word_count) -> DataFrame:
    """A caller's per-batch function applied to each batch of socket lines."""
    prepare(spark)
    d = job_dir(spark, "transform")
    out = BatchLog(os.path.join(d, "rows"))

    def on_batch(micro, epoch_id):
        lines = micro.select("value", batch_id("recv_ts", BATCH_SECONDS).alias("batch_id"))
        rows = transform_batches(lines, fn, "word string, cnt bigint").persist()
        try:
            out.write(rows, epoch_id)
            count_preview(rows)
        finally:
            rows.unpersist()

    run_available(replay(spark, data_dir, "socket_lines", d)(None), on_batch, os.path.join(d, "checkpoint"))
    return out.read(spark).drop("_epoch")


def queue_batch_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all queued integers per 6 s batch; empty batches give no row."""
    prepare(spark)
    d = job_dir(spark, "queue-sum")
    out = BatchLog(os.path.join(d, "sums"))

    def on_batch(micro, epoch_id):
        vals = micro.select(
            batch_id("enqueue_ts", QUEUE_BATCH_SECONDS).alias("batch_id"), F.explode("nums").alias("v")
        )
        sums = vals.groupBy("batch_id").agg(F.sum(F.col("v").cast("bigint")).alias("total")).persist()
        try:
            out.write(sums, epoch_id)
            p = preview_rows(sums, "batch_id", ["batch_id"], 10)
            print_preview(p, "batch_id", batch_header(QUEUE_BATCH_SECONDS), ["total"])
        finally:
            sums.unpersist()

    run_available(replay(spark, data_dir, "queue_datasets", d)(None), on_batch, os.path.join(d, "checkpoint"))
    return out.read(spark).groupBy("batch_id").agg(F.sum("total").cast("bigint").alias("total"))


# ------------------------------------------------------------ windows


def _window_job(spark, data_dir, stops) -> DataFrame:
    """Plain windowed count as a streaming aggregation.

    Windows of 9 s sliding 6 s (``startTime`` 3 s makes them end at multiples
    of 6 s after the origin) are kept in the state store until the watermark,
    61 s behind the latest line, passes their end; then each is emitted once.
    After the replay, one punctuation row far in the future (written to the
    job's own control folder) moves the watermark past the last windows.
    """
    prepare(spark)
    d = job_dir(spark, "window")
    control = os.path.join(d, "control")
    spark.createDataFrame([], SOCKET_LINES).write.parquet(control)
    stream = replay(spark, data_dir, "socket_lines", d, stops)
    out = BatchLog(os.path.join(d, "windows"))

    def make(until):
        lines = stream(until).select("recv_ts", "value")
        punct = spark.readStream.schema(SOCKET_LINES).parquet(control).select("recv_ts", "value")
        both = lines.unionByName(punct).withWatermark("recv_ts", "61 seconds")
        words = both.select("recv_ts", F.explode(tokenize_expr("value")).alias("word"))
        w = F.window("recv_ts", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds", "3 seconds")
        return words.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("cnt"))

    def on_batch(micro, epoch_id):
        rows = micro.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "cnt"
        ).persist()
        try:
            out.write(rows, epoch_id)
            p = preview_rows(rows, "window_end", [F.col("cnt").desc(), "word"], 10)
            print_preview(p, "window_end", lambda e: f"Window ending {e}", ["word", "cnt"])
        finally:
            rows.unpersist()

    ck = os.path.join(d, "checkpoint")
    run_in_stages(make, on_batch, ck, stops)
    # The watermark moves one micro-batch after the row that raises it, so a
    # second punctuation row gives the micro-batch that emits the last windows.
    far = ORIGIN + timedelta(days=3650)
    for _ in range(2):
        spark.createDataFrame([(None, None, None, far, None)], SOCKET_LINES).write.mode(
            "append"
        ).parquet(control)
        run_available(make(None), on_batch, ck)
    return out.read(spark).drop("_epoch")


def tokenize_expr(col):
    from tidewater.functions.text import java_split_tokens

    return java_split_tokens(col)


def window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per 9 s window sliding 6 s, each window emitted once closed."""
    return _window_job(spark, data_dir, (None,))


def resume_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed counts across a stop with open windows and a restart."""
    return _window_job(spark, data_dir, (RESTART_AT, None))


# ------------------------------------------------------------ stop and drain


def _run_until_marker(spark, data_dir, folder, marker, on_batch) -> None:
    """Run a job over the socket stream until its marker path appears."""
    lines, paths = (load(spark, data_dir, name) for name in ("socket_lines", "stop_markers"))
    feed = StoredFeed(lines, "recv_ts", paths, folder)
    run_until_marker(
        lambda: feed.stream, on_batch, f"{folder}/checkpoint", lambda: feed.marker_exists(marker), trigger_seconds=0, feed=feed
    )


def drain_stop_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch counts until the word-count marker appears; the batch in
    flight is finished by a drain run on the same checkpoint."""
    prepare(spark)
    job = WordCountJob(job_dir(spark, "drain-stop"), _socket_lines)
    _run_until_marker(spark, data_dir, job.folder, WORDCOUNT_STOP_MARKER, job.on_batch)
    return job.counts(spark)


def marker_stop_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, 1) pairs of every token until the word-pair marker appears."""
    prepare(spark)
    d = job_dir(spark, "marker-pairs")
    out = BatchLog(os.path.join(d, "pairs"))

    def on_batch(micro, epoch_id):
        lines = micro.withColumn("batch_id", batch_id("recv_ts", BATCH_SECONDS))
        pairs = tokenize(lines, keep=["line_id", "batch_id"]).withColumn("cnt", F.lit(1)).persist()
        try:
            out.write(pairs.drop("batch_id"), epoch_id)
            p = preview_rows(pairs, "batch_id", ["line_id", "pos"], 10)
            print_preview(p, "batch_id", batch_header(), ["word", "cnt"])
        finally:
            pairs.unpersist()

    _run_until_marker(spark, data_dir, d, WORDPAIRS_STOP_MARKER, on_batch)
    if out.schema is None:  # stopped before the first line
        return spark.createDataFrame([], "line_id long, pos int, word string, cnt int")
    return out.read(spark).select("line_id", F.col("pos").cast("int"), "word", F.col("cnt").cast("int"))


# ------------------------------------------------------------ sinks


def socket_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Socket lines landed unchanged in an hour-partitioned table with batch
    ids; the file sink's log plus the checkpoint keep each line once across
    the restart."""
    prepare(spark)
    d = job_dir(spark, "ingest")
    table = os.path.join(d, "table")
    stops = (RESTART_AT, None)
    stream = replay(spark, data_dir, "socket_lines", d, stops)
    for until in stops:
        s = stream(until).withColumn(
            "batch_id", batch_id("recv_ts", BATCH_SECONDS)
        ).withColumn("recv_hour", F.date_trunc("hour", "recv_ts"))
        q = (
            s.writeStream.format("parquet").partitionBy("recv_hour")
            .option("path", table).option("checkpointLocation", os.path.join(d, "checkpoint"))
            .trigger(availableNow=True).start()
        )
        q.awaitTermination()
    landed = "line_id long, host string, port int, recv_ts timestamp, value string, batch_id long, recv_hour timestamp"
    return spark.read.schema(landed).parquet(table).select(
        "line_id", "host", "port", "recv_ts", "value", "batch_id", F.col("recv_hour").cast("timestamp")
    )


def batch_word_count_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch counts written to a table partitioned by batch_id; each
    touched batch is rewritten whole from the partial-count log, so a retried
    or repeated batch leaves one copy."""
    prepare(spark)
    d, stops = job_dir(spark, "table-sink"), (RESTART_AT, None)
    parts, table = BatchLog(f"{d}/partials"), f"{d}/table"

    def on_batch(micro, epoch_id):
        lines = micro.withColumn("batch_id", batch_id("recv_ts", BATCH_SECONDS))
        parts.write(batch_word_counts(tokenize(lines, keep=["batch_id"])), epoch_id)
        counts = parts.read(spark).where(F.col("_epoch") <= epoch_id)
        touched = counts.where(F.col("_epoch") == epoch_id).select("batch_id").distinct()
        whole = sum_partial_counts(counts.join(touched, "batch_id", "left_semi"), ["batch_id", "word"])
        # clustered by batch, so that every batch folder gets one file
        whole.repartition("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch_id"
        ).parquet(table)

    run_in_stages(replay(spark, data_dir, "socket_lines", d, stops), on_batch, f"{d}/checkpoint", stops)
    return spark.read.schema("word string, cnt bigint, batch_id bigint").parquet(table).select("batch_id", "word", "cnt")


def socket_words_to_kv_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token written to the key-value store under '<line_id>:<pos>',
    with a console preview of the same batch; returns the store contents."""
    prepare(spark)
    d = job_dir(spark, "kv-words")
    store = FileKVStore(os.path.join(d, "store"))

    def on_batch(micro, epoch_id):
        parts = max(spark.sparkContext.defaultParallelism, math.ceil(micro.count() / LINES_AT_ONCE))
        lines = micro.repartition(parts, "line_id").withColumn("batch_id", batch_id("recv_ts", BATCH_SECONDS))
        tokens = tokenize(lines, keep=["line_id", "recv_ts", "batch_id"]).persist()
        try:
            write_partitions(kvstore.token_entries(tokens), store, tag=f"{epoch_id:012d}")
            p = preview_rows(tokens, "batch_id", ["line_id", "pos"], 10)
            print_preview(p, "batch_id", batch_header(), ["word"])
        finally:
            tokens.unpersist()

    run_available(replay(spark, data_dir, "socket_lines", d)(None), on_batch, os.path.join(d, "checkpoint"))
    written = store.written(spark).drop("tag")
    kept = load(spark, data_dir, "kv_store").join(written.select("entry_key").distinct(), "entry_key", "left_anti")
    latest = written.dropDuplicates(["entry_key"])
    return kept.unionByName(latest.select(*kvstore.KV_COLUMNS))


def kv_word_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's running total upserted under 'word:<word>' every batch,
    from a streaming aggregation in update mode (state in the checkpoint)."""
    prepare(spark)
    d = job_dir(spark, "kv-totals")
    store, stops = FileKVStore(os.path.join(d, "store")), (RESTART_AT, None)
    stream = replay(spark, data_dir, "socket_lines", d, stops)

    def make(until):
        t = tokenize(stream(until), keep=["recv_ts"])
        return t.groupBy("word").agg(F.count(F.lit(1)).alias("total"), F.max("recv_ts").alias("last_ts"))

    def on_batch(changed, epoch_id):
        entries = changed.select(
            F.concat(F.lit("word:"), "word").alias("entry_key"),
            F.col("total").cast("string").alias("entry_value"),
            F.col("last_ts").alias("written_ts"),
        )
        write_partitions(entries, store, tag=f"{epoch_id:012d}")

    run_in_stages(make, on_batch, os.path.join(d, "checkpoint"), stops, output_mode="update")
    return store_contents(load(spark, data_dir, "kv_store"), store.written(spark)).select(*kvstore.KV_COLUMNS)


def batch_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch feeds the key-value store and per-batch counts from one
    persisted copy; returns per batch the entries written and tokens counted."""
    prepare(spark)
    d = job_dir(spark, "fan-out")
    store = FileKVStore(os.path.join(d, "store"))
    counts_log = BatchLog(os.path.join(d, "counts"))

    def on_batch(micro, epoch_id):
        tokens = tokenize(micro.withColumn("batch_id", batch_id("recv_ts", BATCH_SECONDS)),
                          keep=["line_id", "recv_ts", "batch_id"]).persist()
        try:
            write_partitions(kvstore.token_entries(tokens), store, tag=f"{epoch_id:012d}")
            counts_log.write(batch_word_counts(tokens), epoch_id)
        finally:
            tokens.unpersist()

    run_available(replay(spark, data_dir, "socket_lines", d)(None), on_batch, os.path.join(d, "checkpoint"))
    written = store.written(spark).dropDuplicates(["entry_key"])
    kv = written.select(
        F.regexp_extract("entry_key", r"^([0-9]+):", 1).cast("bigint").alias("line_id")
    ).join(load(spark, data_dir, "socket_lines").select("line_id", batch_id("recv_ts", BATCH_SECONDS).alias("batch_id")), "line_id")
    kv_per = kv.groupBy("batch_id").agg(F.count(F.lit(1)).alias("kv_entries"))
    counted = counts_log.read(spark).groupBy("batch_id").agg(F.sum("cnt").cast("bigint").alias("counted_tokens"))
    return kv_per.join(counted, "batch_id", "full").select(
        "batch_id",
        F.coalesce("kv_entries", F.lit(0)).cast("bigint").alias("kv_entries"),
        F.coalesce("counted_tokens", F.lit(0)).cast("bigint").alias("counted_tokens"),
    )


LANDED_RECORDS = (
    "partition int, offset long, timestamp timestamp, timestampType int, "
    "key_text string, value_text string, valid_utf8 boolean, topic string"
)


def kafka_record_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct log records with decoded text merged into a topic-partitioned
    table by (topic, partition, offset); a redelivered copy, or a replay of a
    micro-batch, finds its key present and adds nothing."""
    prepare(spark)
    d = job_dir(spark, "record-ingest")
    table = os.path.join(d, "table")

    def on_batch(micro, epoch_id):
        r = log.decode_records(log.distinct_records(micro)).select(
            *log.RECORD_ID, "timestamp", "timestampType", "key_text", "value_text",
            F.coalesce(F.is_valid_utf8(F.col("value").cast("string")), F.lit(True)).alias("valid_utf8"),
        )
        if path_exists(spark, table):
            existing = spark.read.schema(LANDED_RECORDS).parquet(table).select(*log.RECORD_ID)
            r = r.join(existing, log.RECORD_ID, "left_anti")
        r.write.mode("append").partitionBy("topic").parquet(table)

    stops = (RESTART_AT, None)
    run_in_stages(replay(spark, data_dir, "topic_records", d, stops), on_batch, f"{d}/checkpoint", stops)
    return spark.read.schema(LANDED_RECORDS).parquet(table).select(
        "topic", "partition", "offset", "timestamp", "timestampType", "key_text", "value_text", "valid_utf8"
    )


def kafka_key_latest_values(spark: SparkSession, data_dir: str, stops=(None,)) -> DataFrame:
    """Latest value per (topic, key), merged batch by batch into a table.

    A tombstone deletes its key. The table keeps its position without the value,
    so that a late record from before it can't bring the key back.
    """
    prepare(spark)
    folder = job_dir(spark, "latest-values")
    table = KeyedTable(spark, f"{folder}/latest", log.LATEST, ["topic", "key_text"])

    def on_batch(micro, epoch_id):
        table.merge(log.newer_than(log.latest_per_key(micro), table.rows(before=epoch_id)), epoch_id)

    run_in_stages(replay(spark, data_dir, "topic_records", folder, stops), on_batch, f"{folder}/checkpoint", stops)
    return table.rows().where("not deleted").drop("deleted")


# ------------------------------------------------------------ state by a user function


def add_traffic(key: str, batches: pd.DataFrame, state: tuple | None) -> tuple[pd.DataFrame, tuple]:
    """A record key's running totals after each of its new batches."""
    records, size, last = state or (0, 0, 0)
    batches = batches.sort_values("batch_id")
    out = pd.DataFrame({
        "batch_id": batches["batch_id"],
        "key_text": key,
        "records_total": batches["records"].cumsum() + records,
        "bytes_total": batches["bytes"].cumsum() + size,
        "last_us": batches["last_us"].cummax().clip(lower=last),
    })
    return out, tuple(int(v) for v in out.iloc[-1, 2:])


def custom_keyed_state(spark: SparkSession, data_dir: str, stops=(None,)) -> DataFrame:
    """Per record key: running records, bytes and latest time after each batch,
    carried by a user function whose state is in the checkpoint.

    What reaches the function is summed by key and batch, so a frequent key has
    no more rows than there are batches. ``stops`` are batch numbers.
    """
    prepare(spark)
    folder = job_dir(spark, "keyed-state")
    out = BatchLog(f"{folder}/totals")
    stream = arriving(log.key_traffic(load(spark, data_dir, "topic_records")), "batch_id", f"{folder}/arrived")
    totals = "batch_id long, key_text string, records_total long, bytes_total long, last_us long"
    run_in_stages(
        lambda until: state.keyed_state(stream(until), "key_text", add_traffic, totals, "records long, bytes long, last_us long"),
        out.write, f"{folder}/checkpoint", stops,
    )
    return out.read(spark).select(
        "batch_id", "key_text", "records_total", "bytes_total", F.timestamp_micros("last_us").alias("last_ts")
    )
