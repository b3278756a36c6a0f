"""Delivery of entries to a key-value store from executors.

The writer opens one connection per non-empty partition (on its first row),
writes one entry per row and always closes the connection. The store client is
supplied by the caller as a factory, since it must be created on executors.
``FileKVStore`` is a store kept as files in a shared folder; any client with
``set(key, value, ts)`` and ``close()`` fits; ``ts`` is in microseconds since 1970.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import path_exists


class FileKVStoreConnection:
    """One open connection: buffered entries appended to one new file."""

    def __init__(self, folder: str, tag: str):
        self._fs, folder = FileSystem.from_uri(folder)
        self._fs.create_dir(folder, recursive=True)
        self._tag = tag
        self._path = f"{folder}/{tag}-{uuid.uuid4().hex}.jsonl"
        self._fh = self._fs.open_output_stream(self._path + ".inprogress")

    def set(self, key: str, value: str, ts) -> None:
        entry = {"entry_key": key, "entry_value": value, "written_ts": ts, "tag": self._tag}
        self._fh.write((json.dumps(entry) + "\n").encode())

    def close(self) -> None:
        self._fh.close()
        self._fs.move(self._path + ".inprogress", self._path)


class FileKVStore:
    """Factory of connections to a store kept under ``folder``.

    Each write is an upsert: reading the store gives, per key, the entry of
    the latest write (writes of one key in one run carry the same value, so a
    retried batch leaves the same contents).
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, tag: str = "w") -> FileKVStoreConnection:
        return FileKVStoreConnection(f"{self.folder}/writes", tag)

    def written(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("entry_key", T.StringType()),
                T.StructField("entry_value", T.StringType()),
                T.StructField("written_ts", T.LongType()),
                T.StructField("tag", T.StringType()),
            ]
        )
        path = f"{self.folder}/writes"
        if not path_exists(spark, path):
            return spark.createDataFrame([], "entry_key string, entry_value string, written_ts timestamp, tag string")
        df = spark.read.schema(schema).option("pathGlobFilter", "*.jsonl").json(path)
        # The writes of a key meet in one of as many parts as are read. A fixed
        # number of parts, or one that goes by their compressed size, would let
        # them grow with the store.
        df = df.repartition(df.rdd.getNumPartitions(), "entry_key")
        return df.withColumn("written_ts", F.timestamp_micros("written_ts"))


def write_partitions(
    rows: DataFrame,
    connect: Callable[[str], object],
    key: str = "entry_key",
    value: str = "entry_value",
    ts: str = "written_ts",
    tag: str = "w",
) -> None:
    """Write every row to the store, one connection per non-empty partition."""

    def write(it):
        conn = None
        try:
            for r in it:
                if conn is None:
                    conn = connect(tag)
                conn.set(r[key], r[value], r[ts])
        finally:
            if conn is not None:
                conn.close()

    # microseconds, as a timestamp would reach Python in the worker's time zone
    rows.select(key, value, F.unix_micros(ts).alias(ts)).foreachPartition(write)


def store_contents(before: DataFrame, written: DataFrame) -> DataFrame:
    """Store contents: the latest write per key (by connection tag, which
    callers make the zero-padded batch id, then time) over the entries before
    the run."""
    from pyspark.sql import Window

    latest = written.withColumn(
        "_rn",
        F.row_number().over(
            Window.partitionBy("entry_key").orderBy(
                F.col("tag").desc(), F.col("written_ts").desc_nulls_last(), F.col("entry_value")
            )
        ),
    ).where("_rn = 1").drop("_rn")
    kept = before.join(latest.select("entry_key"), "entry_key", "left_anti")
    cols = ["entry_key", "entry_value", "written_ts"]
    return kept.select(*cols).unionByName(latest.select(*cols))
