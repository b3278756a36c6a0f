"""Declared schemas and readers for the stored stream tables.

Reads always name the schema, so nothing is inferred and a stream can be
started on the same folder. A stored table replays as a stream through Spark's
file source: the folder is watched and each file is read once, with offsets
kept in the query checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

CONSUMER_OFFSETS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_ts", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

SOCKET_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("recv_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

RECEIVER_CHUNKS = T.StructType(
    [
        T.StructField("receiver", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("recv_ts", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

QUEUE_DATASETS = T.StructType(
    [
        T.StructField("dataset_id", T.LongType()),
        T.StructField("enqueue_ts", T.TimestampType()),
        T.StructField("nums", T.ArrayType(T.IntegerType())),
    ]
)

KV_STORE = T.StructType(
    [
        T.StructField("entry_key", T.StringType()),
        T.StructField("entry_value", T.StringType()),
        T.StructField("written_ts", T.TimestampType()),
    ]
)

STOP_MARKERS = T.StructType(
    [
        T.StructField("marker_path", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("created_ts", T.TimestampType()),
        T.StructField("removed_ts", T.TimestampType()),
    ]
)

FETCH_RANGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("batch_ts", T.TimestampType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
    ]
)

SCHEMAS = {
    "fetch_ranges": FETCH_RANGES,
    "topic_records": TOPIC_RECORDS,
    "consumer_offsets": CONSUMER_OFFSETS,
    "socket_lines": SOCKET_LINES,
    "receiver_chunks": RECEIVER_CHUNKS,
    "queue_datasets": QUEUE_DATASETS,
    "kv_store": KV_STORE,
    "stop_markers": STOP_MARKERS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table (a parquet file or folder) in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stored table as a stream with its declared schema.

    Spark's file source reads each file once and keeps its progress in the
    query's checkpoint. All that is pending is one micro-batch, unless
    ``max_files_per_trigger`` limits it; files come in order of modification.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # as a pattern, the path may name a single file as well as a folder
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
