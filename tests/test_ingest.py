"""Landing lines and records when the first micro-batch, or the whole table, is empty."""

import os
from datetime import timedelta

import pytest

from tidewater.config import ORIGIN
from tidewater.plans import stream_jobs
from tidewater.sources.tables import SOCKET_LINES, TOPIC_RECORDS

LATE = ORIGIN + timedelta(hours=3)  # after the jobs' restart


@pytest.mark.parametrize("n", [0, 2])
def test_nothing_before_the_restart(spark, tmp_path, n):
    lines = [(i, "h", 1, LATE, "a") for i in range(n)]
    records = [(b"k", b"v", "chat-text", 0, i, LATE, 0) for i in range(n)]
    spark.createDataFrame(lines, SOCKET_LINES).write.parquet(os.path.join(tmp_path, "socket_lines.parquet"))
    spark.createDataFrame(records, TOPIC_RECORDS).write.parquet(os.path.join(tmp_path, "topic_records.parquet"))
    assert stream_jobs.socket_lines_ingest(spark, str(tmp_path)).count() == n
    found = stream_jobs.kafka_record_ingest(spark, str(tmp_path)).collect()
    assert [(r["topic"], r["value_text"]) for r in found] == [("chat-text", "v")] * n
