"""Stopping a running stream on a marker path, and draining what it began.

A job looks for its marker path between micro-batches. When the marker is there
the query is stopped (an interrupted micro-batch stays uncommitted), and one more
run on the same checkpoint completes it, so that every batch begun before the
stop is delivered exactly once. The marker is left in place.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.config import BATCH_SECONDS, MARKER_POLL_SECONDS, ORIGIN
from tidewater.session import path_exists
from tidewater.streaming.runner import arriving, run_available

EPOCH = datetime.fromtimestamp(0, timezone.utc)


class Feed(Protocol):
    """What brings a stream its data, where that doesn't come by itself."""

    def advance(self) -> bool:
        """Bring more; False if there is no more."""

    def finish_batch(self) -> None:
        """Bring the rest of the batch that has begun."""


def run_until_marker(
    make_stream: Callable[[], DataFrame],
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    marker_exists: Callable[[], bool],
    trigger_seconds: float = BATCH_SECONDS,
    poll_seconds: float = MARKER_POLL_SECONDS,
    feed: Feed | None = None,
) -> None:
    """Run a stream until ``marker_exists()``, then stop and drain it.

    A live stream is polled every ``poll_seconds``. With a ``feed``, it is
    polled each time that what the feed brought has been processed.
    """
    query = (
        make_stream()
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{int(trigger_seconds * 1000)} milliseconds")
        .start()
    )
    try:
        while query.isActive and not marker_exists():
            if feed is None:
                query.awaitTermination(poll_seconds)
            elif feed.advance():
                query.processAllAvailable()
            else:
                break
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    if feed is not None:
        feed.finish_batch()
    run_available(make_stream(), on_batch, checkpoint)


class StoredFeed:
    """Stored lines and stop markers, brought in the order of their times.

    The clock of the feed moves on to the next moment at which a marker is
    created or removed. Lines stamped before it are added to the job's folder,
    and markers become files there, which the job finds as it would any other.
    """

    def __init__(self, lines: DataFrame, time: str, markers: DataFrame, folder: str):
        self.spark, self.folder = lines.sparkSession, folder
        self.add = arriving(lines, time, f"{folder}/arrived")
        # a job has a handful of markers
        spans = markers.select("marker_path", F.unix_micros("created_ts"), F.unix_micros("removed_ts")).distinct().collect()
        self.markers = [(path, *(None if t is None else EPOCH + timedelta(microseconds=t) for t in span)) for path, *span in spans]
        self.names = {path: f"{folder}/markers/{i}" for i, path in enumerate(sorted({m[0] for m in self.markers}))}
        changes = {t for _, *span in self.markers for t in span if t is not None and t > ORIGIN}
        self.ahead: list[datetime | None] = [*sorted(changes), None]
        self._move(ORIGIN)

    def _move(self, now: datetime | None) -> None:
        self.now = now
        self.stream = self.add(now)
        there = {path for path, since, until in self.markers if now is not None and since <= now and (until is None or until > now)}
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for path, name in self.names.items():
            file = jvm.org.apache.hadoop.fs.Path(name)
            fs = file.getFileSystem(conf)
            if path in there and not fs.exists(file):
                fs.create(file).close()
            elif path not in there and fs.exists(file):
                fs.delete(file, False)

    def advance(self) -> bool:
        if not self.ahead:
            return False
        self._move(self.ahead.pop(0))
        return True

    def finish_batch(self) -> None:
        if self.now is not None:
            begun = -((ORIGIN - self.now) // timedelta(seconds=BATCH_SECONDS))  # batches, rounded up
            self.add(ORIGIN + begun * timedelta(seconds=BATCH_SECONDS))

    def marker_exists(self, path: str) -> bool:
        """Whether the marker is there now. Paths are compared exactly."""
        return path in self.names and path_exists(self.spark, self.names[path])
