"""Jobs that stop on a marker path: no batch is lost or repeated."""

import os
from collections import Counter
from datetime import timedelta

import pytest

from tidewater.config import ORIGIN, WORDCOUNT_STOP_MARKER, WORDPAIRS_STOP_MARKER
from tidewater.plans import stream_jobs
from tidewater.sources.tables import SOCKET_LINES, STOP_MARKERS
from tidewater.streaming.control import run_until_marker
from tidewater.streaming.runner import BatchLog


def test_marker_created_while_the_stream_runs(spark, tmp_path):
    """The job makes its own marker in its second micro-batch."""
    source, marker, epochs = str(tmp_path / "in"), tmp_path / "marker", []
    spark.range(60).repartition(6).write.parquet(source)
    out = BatchLog(str(tmp_path / "out"))

    def on_batch(micro, epoch):
        epochs.append(epoch)
        out.write(micro, epoch)
        if epoch == 1:
            marker.touch()

    run_until_marker(
        lambda: spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(source),
        on_batch, str(tmp_path / "checkpoint"), marker.exists, trigger_seconds=0.5, poll_seconds=0.1,
    )
    assert marker.exists() and epochs[:2] == [0, 1]
    assert sorted(r["id"] for r in out.read(spark).collect()) == list(range(60))


@pytest.mark.parametrize(
    "created, removed, batches",
    [(31, None, 11), (31, 32, 11), (30, None, 10), (-60, None, 0), (-60, -30, 40), (9999, None, 40)],
)
def test_stored_markers(spark, tmp_path, capsys, created, removed, batches):
    """One made-up line a second for two minutes; times are seconds after the start."""
    at = lambda s: None if s is None else ORIGIN + timedelta(seconds=s)
    lines = [(i, "h", 1, at(i), f"a w{i}") for i in range(120)]
    markers = [(path, "job", at(created), at(removed)) for path in (WORDCOUNT_STOP_MARKER, WORDPAIRS_STOP_MARKER)]
    markers.append((WORDCOUNT_STOP_MARKER.upper() + " ", "job", at(3), None))
    spark.createDataFrame(lines, SOCKET_LINES).write.parquet(os.path.join(tmp_path, "socket_lines.parquet"))
    spark.createDataFrame(markers, STOP_MARKERS).write.parquet(os.path.join(tmp_path, "stop_markers.parquet"))
    counts = Counter({(r["batch_id"], r["word"]): r["cnt"] for r in stream_jobs.drain_stop_batch_counts(spark, str(tmp_path)).collect()})
    kept = range(3 * batches)
    assert counts == Counter((i // 3, w) for i in kept for w in ("a", f"w{i}"))
    pairs = stream_jobs.marker_stop_word_pairs(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, pairs)) == sorted((i, pos, w, 1) for i in kept for pos, w in enumerate(("a", f"w{i}")))
