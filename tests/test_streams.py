"""Streaming jobs on small tables built by the test: a stop and restart on
the checkpoint neither loses nor repeats data, and retried writes to the
key-value store leave the same contents."""

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidewater.config import ORIGIN
from tidewater.operators.tokens import tokenize
from tidewater.plans import stream_jobs
from tidewater.sources.tables import SOCKET_LINES
from tidewater.streaming.kvsink import FileKVStore, write_partitions


def make_lines(spark, folder):
    # Made-up lines: two hosts, a late-stamped line, an empty line and a line
    # of spaces, spread over ten minutes.
    rows = []
    for i in range(200):
        ts = ORIGIN + timedelta(seconds=3 * i + 0.5)
        if i == 120:
            ts -= timedelta(seconds=50)
        value = ["a b a", "b  c ", "", "   ", "c"][i % 5]
        rows.append((i, f"h{i % 2}", 9000, ts, value))
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, SOCKET_LINES).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "socket_lines.parquet")
    )
    return rows


def test_restart_equals_single_run(spark, tmp_path, capsys):
    data = str(tmp_path / "data")
    make_lines(spark, data)
    once = stream_jobs.socket_batch_word_count(spark, data)
    cut = ORIGIN + timedelta(minutes=4)
    twice = stream_jobs.socket_batch_word_count(spark, data, stops=(cut, cut, None))
    key = lambda df: sorted((r.batch_id, r.word, r.cnt) for r in df.collect())
    assert key(once) == key(twice)
    lines = spark.read.parquet(os.path.join(data, "socket_lines.parquet"))
    tokens = tokenize(lines).count()
    assert once.agg(F.sum("cnt")).first()[0] == tokens


def test_windows_survive_restart(spark, tmp_path, capsys):
    data = str(tmp_path / "data")
    make_lines(spark, data)
    a = stream_jobs.window_word_count(spark, data)
    b = stream_jobs.resume_window_counts(spark, data)
    key = lambda df: sorted((r.window_end, r.word, r.cnt) for r in df.collect())
    assert key(a) == key(b)
    assert len(key(a)) > 0


def test_parts_of_the_store_grow_with_it(spark, tmp_path, monkeypatch, capsys):
    data, parts = str(tmp_path / "data"), []
    make_lines(spark, data)
    spark.createDataFrame([("7", "x", ORIGIN)], "entry_key string, entry_value string, written_ts timestamp").write.parquet(
        os.path.join(data, "kv_store.parquet")
    )

    def written(entries, store, tag):
        parts.append(entries.rdd.getNumPartitions())
        write_partitions(entries, store, tag=tag)

    monkeypatch.setattr(stream_jobs, "write_partitions", written)
    monkeypatch.setattr(stream_jobs, "LINES_AT_ONCE", 20)
    tokens = tokenize(spark.read.parquet(os.path.join(data, "socket_lines.parquet"))).count()
    assert stream_jobs.socket_words_to_kv_store(spark, data).count() == tokens + 1
    assert parts == [10]


def test_writes_of_a_key_are_read_together(spark, tmp_path):
    store = FileKVStore(str(tmp_path / "store"))
    entries = spark.range(40).selectExpr("string(id % 10) entry_key", "'v' entry_value", "timestamp_micros(id) written_ts")
    write_partitions(entries.repartition(4), store)
    places = store.written(spark).select("entry_key", F.spark_partition_id().alias("part")).distinct()
    assert places.count() == 10
