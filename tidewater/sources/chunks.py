"""A user-defined streaming source: what collectors delivered, by chunk number.

Collectors number their chunks from 1. An offset holds the last number read of
each collector, so it stays small, and a restarted query goes on after what its
checkpoint holds. Spark finds beforehand what is available. A task reads one row
group of one file and keeps the rows between the two offsets, so that a busy
collector is spread over as many tasks as its data fill.
"""

from __future__ import annotations

import json
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

FORMAT = "collector_chunks"


class RowGroup(InputPartition):
    def __init__(self, fragment: ds.Fragment, start: dict, end: dict):
        self.fragment, self.start, self.end = fragment, start, end


class ChunkReader(DataSourceStreamReader):
    def __init__(self, schema: StructType, options: dict):
        self.names = [field.name for field in schema.fields]
        self.path = options["path"]
        self.available = json.loads(options["available"])

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return self.available

    def partitions(self, start: dict, end: dict) -> list[RowGroup]:
        unread = ds.field("seq") > min((start.get(name, 0) for name in end), default=0)
        files = ds.dataset(self.path, format="parquet").get_fragments(unread)
        return [RowGroup(part, start, end) for file in files for part in file.split_by_row_group(unread)]

    def read(self, partition: RowGroup):
        for batch in partition.fragment.to_batches(columns=self.names):
            receiver = batch.column("receiver").dictionary_encode()
            code, names = receiver.indices.to_numpy(), receiver.dictionary.to_pylist()
            after, last = (
                np.array([offset.get(name, 0) for name in names], np.int64)[code]
                for offset in (partition.start, partition.end)
            )
            seq = batch.column("seq").to_numpy()
            batch = batch.filter(pa.array((seq > after) & (seq <= last)))
            # Spark takes times in microseconds only
            yield pa.RecordBatch.from_arrays(
                [c.cast(pa.timestamp("us", tz="UTC")) if pa.types.is_timestamp(c.type) else c for c in batch.columns],
                self.names,
            )


class ChunkSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return self.options["schema"]

    def streamReader(self, schema: StructType) -> ChunkReader:
        return ChunkReader(schema, self.options)


def chunk_stream(spark: SparkSession, path: str, schema: StructType, until: datetime | None = None) -> DataFrame:
    """The chunks stored under ``path`` as a stream that ends before ``until``.

    ``path`` must be on a file system that Arrow can open as well as Spark.
    """
    chunks = spark.read.schema(schema).parquet(path)
    if until is not None:
        chunks = chunks.where(F.col("recv_ts") < until)
    # one row for each collector
    last = chunks.groupBy("receiver").agg(F.max("seq").alias("seq")).orderBy("receiver").collect()
    return (
        spark.readStream.format(FORMAT)
        .option("path", path)
        .option("schema", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields))
        .option("available", json.dumps({row["receiver"]: row["seq"] for row in last}))
        .load()
    )


def register(spark: SparkSession) -> None:
    """Register the source with a session.

    Spark plans it in a process that does not see files added with
    ``addPyFile``, so this module is pickled by value.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ChunkSource)
