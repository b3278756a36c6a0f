"""Word state carried by streams equals what is worked out from all counts at
once, also across restarts, on lines made up here."""

import os
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tidewater.config import ORIGIN
from tidewater.operators import state, windows
from tidewater.plans import stream_jobs
from tidewater.plans.common import socket_batch_counts
from tidewater.sources.tables import SOCKET_LINES, read_table
from tidewater.streaming import carried

STOPS = [(None,), (7, 7, 20, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Words with long pauses, a line from before the first batch, and a last one without words."""
    rng, path = random.Random(4), str(tmp_path_factory.mktemp("lines"))
    seconds = [-5, *sorted(rng.choices(range(0, 90), k=60)), 200, 203, 209]
    texts = [" ".join(rng.choices(["a", "b", "", "c", "rare"], [5, 3, 1, 1, 0.3], k=4)) for _ in seconds[:-1]] + ["  "]
    rows = [(i, "h", 1, ORIGIN + timedelta(seconds=s), t) for i, (s, t) in enumerate(zip(seconds, texts))]
    spark.createDataFrame(rows, SOCKET_LINES).write.parquet(os.path.join(path, "socket_lines.parquet"))
    return path


def counts(spark, folder):
    return socket_batch_counts(read_table(spark, folder, "socket_lines"))


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


@pytest.mark.parametrize("stops", STOPS)
def test_snapshots(spark, folder, stops, capsys):
    expected = state.running_totals_snapshot(counts(spark, folder), 209 // 3).where("batch_id >= 0")
    columns = ["batch_id", "word", "total"]
    assert rows(stream_jobs.running_word_totals(spark, folder, stops), *columns) == rows(expected, *columns)
    assert "Time: " in capsys.readouterr().out


@pytest.mark.parametrize("stops", STOPS)
def test_totals_that_expire(spark, folder, stops):
    columns = ["batch_id", "word", "total", "life_start"]
    expected = state.running_totals_with_expiry(counts(spark, folder), 6)
    assert rows(stream_jobs.running_totals_with_expiry(spark, folder, 6, stops), *columns) == rows(expected, *columns)


@pytest.mark.parametrize("stops", STOPS)
def test_windows(spark, folder, stops, capsys):
    columns = ["window_end", "word", "cnt"]
    expected = windows.fused_window_counts(counts(spark, folder))
    assert rows(stream_jobs.incremental_window_word_count(spark, folder, stops), *columns) == rows(expected, *columns)


def test_idle_words_leave_the_checkpoint(spark, folder):
    """Only words of the last batches still have state in the end."""
    _, checkpoint = stream_jobs._carried(
        spark, folder, "idle", lambda s: carried.expiring_totals(s, 6), carried.LIVES, (20, None)
    )
    held = spark.read.format("statestore").load(checkpoint).select(F.explode("value.groupState.word")).collect()
    recent = counts(spark, folder).where("batch_id > 209 div 3 - 6").select("word").distinct().collect()
    assert sorted(r[0] for r in held) == sorted(r[0] for r in recent)
