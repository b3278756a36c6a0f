"""Jobs over what a live consumer fetched, against plain loops over made-up records."""

import os
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tidewater.config import ORIGIN
from tidewater.plans import live_log, stream_jobs
from tidewater.sources.tables import FETCH_RANGES, TOPIC_RECORDS
from tidewater.streaming.keyed_table import KeyedTable

at = lambda seconds: ORIGIN + timedelta(seconds=seconds)
CUT = at(60)


def words(value):
    text = (value or b"").decode("utf-8", "replace")
    if value is None or (text and not text.strip(" ")):
        return []
    return text.rstrip(" ").split(" ")


@pytest.fixture
def tables(spark, tmp_path):
    """Two partitions with late records and copies; batches that skip offsets,
    read some again, overlap each other, and are logged twice."""
    rng = random.Random(2)
    values = [b"a b a", b"b  c ", b"", b"  ", None, b"caf\xe9 a", "é a".encode()]
    records = [
        (None, rng.choice(values), "feed-text", p, o, at(o / 2 - rng.choice([0, 0, 0, 40])), 0)
        for p in (0, 1) for o in range(0, 600, rng.choice([1, 2]))
    ]
    ranges, position = [], {0: 5, 1: 0}
    for batch in range(1, 40):
        for p in (0, 1):
            start = max(0, position[p] + rng.choice([0, 0, 0, 0, 7, -15]))
            position[p] = start + rng.choice([0, 3, 20])
            ranges.append(("feed-text", p, at(3 * batch), start, position[p]))
    spark.createDataFrame(records + records[::9], TOPIC_RECORDS).write.parquet(os.path.join(tmp_path, "topic_records.parquet"))
    spark.createDataFrame(ranges + ranges[::5], FETCH_RANGES).write.parquet(os.path.join(tmp_path, "fetch_ranges.parquet"))
    return str(tmp_path), records, ranges


def inside(record, ranges):
    return [r[2] for r in ranges if r[:2] == record[2:4] and r[3] <= record[4] < r[4]]


def test_live_counts(spark, tables, capsys):
    folder, records, ranges = tables
    expected = Counter((t, w) for record in records for t in inside(record, ranges) for w in words(record[1]))
    utc = lambda t: t.astimezone(ORIGIN.tzinfo)
    for stops in ((None,), (CUT, None)):
        found = live_log.kafka_live_word_count(spark, folder, stops).collect()
        assert len(found) == len(expected) and {(utc(r["batch_ts"]), r["word"]): r["cnt"] for r in found} == expected
    assert "Time: " in capsys.readouterr().out


def test_revisions_go_on_after_a_restart(spark, tables):
    folder, records, ranges = tables
    arrived = defaultdict(Counter)
    for record in records:
        if times := inside(record, ranges):
            batch = (record[5] - ORIGIN) // timedelta(seconds=3)
            for word in words(record[1]):
                arrived[batch, word][min(times)] += 1
    expected = set()
    for (batch, word), counts in arrived.items():
        total = 0
        for revision, time in enumerate(sorted(counts)):
            total += counts[time]
            expected.add((batch, word, time, total, revision))
    assert any(r[4] > 1 for r in expected)
    for stops in ((None,), (CUT, CUT, at(90), None)):
        found = live_log.kafka_count_revisions(spark, folder, stops).collect()
        assert len(found) == len(expected)
        assert {(r[0], r[1], r[2].astimezone(ORIGIN.tzinfo), r[3], r[4]) for r in found} == expected


def test_keyed_table(spark, tmp_path):
    """Rows are replaced and deleted by key, and a repeated merge changes nothing."""
    table = KeyedTable(spark, str(tmp_path / "t"), "k string, n long", ["k"], buckets=3)
    changes = lambda *rows: spark.createDataFrame(rows, "n long, gone boolean, k string")
    held = lambda **at: {r["k"]: r["n"] for r in table.rows(**at).collect()}
    assert held() == {}
    table.merge(changes(*[(i, False, f"k{i}") for i in range(9)]), 0, "gone")
    for _ in range(2):
        table.merge(changes((70, False, "k7"), (None, True, "k1"), (None, True, "new")), 1, "gone")
        assert held() == {f"k{i}": i for i in (0, 2, 3, 4, 5, 6, 8)} | {"k7": 70}
    table.merge(changes(), 2, "gone")
    table.merge(changes(*[(None, True, f"k{i}") for i in range(9)]), 3, "gone")
    assert held() == {} and len(held(before=1)) == 9


@pytest.mark.parametrize("stops", [(None,), (at(30), at(30), at(60), None)])
def test_latest_values(spark, tmp_path, stops):
    """Made-up records of a few keys, many of them late, with tombstones."""
    rng = random.Random(8)
    records = [
        (rng.choice([None, b"k1", b"k2", b"k3", b"k4", b"k\xff"]), rng.choice([None, b"", b"v%d" % o]), rng.choice(["chat-text", "feed-text"]),
         rng.randrange(3), o, at(rng.randrange(90)), 0)
        for o in range(120)
    ]
    spark.createDataFrame(records + records[::7], TOPIC_RECORDS).write.parquet(os.path.join(tmp_path, "topic_records.parquet"))
    latest = {}
    for key, value, topic, partition, offset, time, _ in sorted(records, key=lambda r: (r[5], r[3], r[4])):
        if key is not None:
            latest[topic, key.decode("utf-8", "replace")] = (value or b"").decode(), partition, offset
            if value is None:
                del latest[topic, key.decode("utf-8", "replace")]
    found = stream_jobs.kafka_key_latest_values(spark, str(tmp_path), stops).collect()
    assert len(latest) < 10 and len(found) == len(latest)
    assert {(r["topic"], r["key_text"]): (r["value_text"], r["partition"], r["offset"]) for r in found} == latest
