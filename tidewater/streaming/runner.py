"""Running streaming jobs to completion and keeping their output exactly once.

A job's output is a *batch log*: every micro-batch writes its result to its
own folder ``<log>/_epoch=<id>`` with overwrite, so a retried micro-batch
replaces its earlier attempt instead of adding to it, and the checkpoint makes
a restarted query continue after the last committed micro-batch. Final views
(totals, windows, snapshots) are declarative reads of the log.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import path_exists
from tidewater.sources.tables import read_table, stream_table

# When the rows of each stored stream table became available.
ARRIVAL = {"socket_lines": "recv_ts", "topic_records": "timestamp", "queue_datasets": "enqueue_ts", "fetch_ranges": "batch_ts"}


def arriving(rows: DataFrame, time: str, folder: str) -> Callable[[object], DataFrame]:
    """``rows`` as a stream that gets more of them before each run of a job.

    A call adds to ``folder`` the rows that are left with ``time`` before its
    argument (None: all of them) and returns the stream of the folder's files.
    A job that was stopped so finds what came in the meantime.
    """
    left = rows

    def more(until: object) -> DataFrame:
        nonlocal left
        came = F.lit(True) if until is None else F.coalesce(F.col(time) < until, F.lit(False))
        left.where(came).write.mode("append").parquet(folder)
        left = left.where(~came)
        return rows.sparkSession.readStream.schema(rows.schema).parquet(folder)

    return more


def replay(
    spark: SparkSession, data_dir: str, table: str, folder: str, stops: Iterable[datetime | None] = (None,)
) -> Callable[[datetime | None], DataFrame]:
    """The stream of a stored table for each run of a job in ``folder``: the
    table's own files or, if the job stops on the way, what arrived by then."""
    if tuple(stops) == (None,):
        return lambda until: stream_table(spark, data_dir, table)
    return arriving(read_table(spark, data_dir, table), ARRIVAL[table], f"{folder}/arrived")


class BatchLog:
    """Per-micro-batch output folders under one path, read back as a table."""

    def __init__(self, path: str, schema: T.StructType | str | None = None):
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, epoch_id: int, partition_by: list[str] | None = None) -> None:
        target = os.path.join(self.path, f"_epoch={epoch_id}")
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(target)
        if self.schema is None:
            self.schema = df.schema

    def read(self, spark: SparkSession) -> DataFrame:
        if self.schema is None:  # written by an earlier process
            return spark.read.parquet(self.path)
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.path)


def run_available(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Process everything the source offers now, then stop."""
    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_in_stages(
    make_stream: Callable[[datetime | None], DataFrame],
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    stops: Iterable[datetime | None] = (None,),
    output_mode: str = "append",
) -> None:
    """Run a job once per entry of ``stops`` on the same checkpoint.

    Each run replays the source up to its stop (None: everything) and ends;
    the next run is a restart that continues from the committed offsets and
    state, as after a shutdown.
    """
    for until in stops:
        run_available(make_stream(until), on_batch, checkpoint, output_mode)


def preview_rows(
    rows: DataFrame,
    batch: str,
    order: list,
    n: int = 10,
) -> DataFrame:
    """First ``n`` rows of every batch in ``order``, with ``more`` flagging
    batches that have further rows."""
    from pyspark.sql import Window

    w = Window.partitionBy(batch).orderBy(*order)
    ranked = rows.withColumn("rn", F.row_number().over(w))
    return ranked.where(F.col("rn") <= n + 1).withColumn(
        "more", F.max("rn").over(Window.partitionBy(batch)) > n
    ).where(F.col("rn") <= n)


def print_preview(
    preview: DataFrame,
    batch: str,
    header: Callable[[object], str],
    columns: list[str],
    out=None,
) -> None:
    """Print a preview batch by batch under a time header, with '...' when a
    batch has more rows."""
    import sys

    out = out or sys.stdout
    more = False
    for row in preview.select(batch, "rn", "more", *columns).orderBy(batch, "rn").toLocalIterator():
        if row["rn"] == 1:
            out.write(("...\n" if more else "") + f"{'-' * 41}\n{header(row[batch])}\n{'-' * 41}\n")
        out.write("(" + ",".join(str(row[c]) for c in columns) + ")\n")
        more = row["more"]
    out.write("...\n" if more else "")
    out.flush()
