"""Sources: one dataset per trigger, collectors read in ranges, characteristic words."""

import math
from datetime import timedelta

from tidewater.config import ORIGIN
from tidewater.operators.topk import keywords
from tidewater.sources.chunks import chunk_stream
from tidewater.sources.tables import QUEUE_DATASETS, RECEIVER_CHUNKS, stream_table
from tidewater.streaming.runner import run_available


def test_one_dataset_per_trigger(spark, tmp_path):
    for i in range(3):
        spark.createDataFrame([(i, ORIGIN, [i, 1])], QUEUE_DATASETS).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "queue_datasets.parquet")
        )
    stream = stream_table(spark, str(tmp_path), "queue_datasets", max_files_per_trigger=1)
    batches = []
    run_available(stream, lambda rows, epoch: batches.append([r.dataset_id for r in rows.collect()]), str(tmp_path / "ck"))
    assert [b for b in batches if b] == [[0], [1], [2]]


def test_collectors_are_read_once_across_a_restart(spark, tmp_path):
    path = str(tmp_path / "chunks.parquet")
    # made-up chunks of a busy and a quiet collector, over several files
    rows = [(f"c{i % 5 == 0}", i // 5 + 1 if i % 5 == 0 else i, ORIGIN + timedelta(seconds=i), b"a\n") for i in range(1, 100)]
    spark.createDataFrame(rows, RECEIVER_CHUNKS).repartition(4).write.parquet(path)
    seen = []
    for until in (ORIGIN + timedelta(seconds=40), None):
        run_available(
            chunk_stream(spark, path, RECEIVER_CHUNKS, until),
            lambda batch, epoch: seen.append([(r.receiver, r.seq) for r in batch.collect()]),
            str(tmp_path / "ck"),
        )
    assert sorted(sum(seen, [])) == sorted((r[0], r[1]) for r in rows)
    assert len([part for part in seen if part]) == 2


def test_keywords_weigh_rare_words_more(spark):
    counts = [("k1", "all", 9), ("k1", "own", 2), ("k1", "two", 4), ("k2", "all", 1), ("k2", "two", 1), ("k3", "all", 5), ("k4", "all", 1)]
    found = {(r.k, r.word): r for r in keywords(spark.createDataFrame(counts, "k string, word string, cnt long"), "k", n=2).collect()}
    # 2 ln(4/1) equals 4 ln(4/2)
    assert {w: found["k1", w]["rank"] for w in ("own", "two")} == {"own": 1, "two": 1}
    assert ("k1", "all") not in found and found["k3", "all"].weight == 0
    assert math.isclose(found["k2", "two"].weight, math.log(2))
