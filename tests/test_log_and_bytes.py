"""Decoding of log records, the invalid-UTF-8 quarantine and collectors."""

from datetime import datetime, timezone

from tidewater.operators import collector, log
from tidewater.sources.tables import RECEIVER_CHUNKS, TOPIC_RECORDS

T0 = datetime(2026, 3, 2, 8, 0, 1, tzinfo=timezone.utc)


def records(spark, values):
    rows = [(b"k", v, "feed-text", 0, i, T0, 0) for i, v in enumerate(values)]
    # A redelivered copy of the first record.
    rows.append(rows[0])
    return spark.createDataFrame(rows, TOPIC_RECORDS)


def test_decode_and_quarantine(spark):
    # Made-up byte strings: valid text, a truncated sequence, a Latin-1 byte,
    # a surrogate encoding and a tombstone.
    values = [b"hello spark", b"ab\xe2\x82", b"caf\xe9 x", b"\xed\xa0\x80A", None]
    r = records(spark, values)
    vals = {row.offset: row.value_text for row in log.record_values(r).collect()}
    assert vals == {0: "hello spark", 1: "ab�", 2: "caf� x", 3: "���A", 4: None}
    bad = {row.offset: row.bad_at for row in log.quarantine_invalid(r).collect()}
    assert bad == {1: 2, 2: 3, 3: 0}


def test_start_positions_and_lag(spark):
    recs = spark.createDataFrame(
        [(None, b"x", "t", p, o, T0, 0) for p in (0, 1) for o in (5, 6, 7)], TOPIC_RECORDS
    )
    offs = spark.createDataFrame(
        [("g", "t", 0, 6, T0, None), ("g", "t", 0, 6, T0, None), ("g", "t", 1, 2, T0, None),
         ("g", "t", 2, 1, T0, None)],
        "group_id string, topic string, partition int, committed_offset long, commit_ts timestamp, metadata string",
    )
    pos = {(r.partition, r.start_offset) for r in log.start_positions(offs, recs, "g").collect()}
    assert pos == {(0, 6)}
    lag = {r.partition: (r.status, r.lag) for r in log.consumer_lag(offs, recs).collect()}
    assert lag == {0: ("ok", 2), 1: ("expired", None), 2: ("unknown", None)}


def test_chunk_lines_and_gaps(spark):
    rows = [("c", 1, T0, b"a b\r\nc\n"), ("c", 1, T0, b"a b\r\nc\n"), ("c", 4, T0, b""),
            ("c", 5, T0, b"x\ny"), ("d", 2, T0, b"\xff")]
    df = spark.createDataFrame(rows, RECEIVER_CHUNKS)
    lines = {(r.receiver, r.seq, r.line_no, r.value) for r in collector.chunk_lines(df).collect()}
    assert lines == {("c", 1, 0, "a b"), ("c", 1, 1, "c"), ("c", 5, 0, "x"), ("c", 5, 1, "y"), ("d", 2, 0, "�")}
    gaps = {(r.receiver, r.gap_start, r.gap_end, r.missing) for r in collector.sequence_gaps(df).collect()}
    assert gaps == {("c", 2, 3, 2), ("d", 1, 1, 1)}
    h = {r.receiver: r for r in collector.receiver_health(df).collect()}
    assert (h["c"].chunks, h["c"].resent_rows, h["c"].missing, h["c"].lines) == (3, 1, 2, 4)
    assert h["d"].invalid_chunks == 1
