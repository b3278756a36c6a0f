"""A stored table whose rows are corrected and deleted by key, batch by batch.

Rows are dealt to buckets by key. A merge writes new versions of the buckets that
it touches and leaves the others alone; the latest version of each bucket is the
table. A version carries the number of its micro-batch, so a merge that is
repeated after a failure starts from the same rows and replaces its own output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.session import path_exists

BUCKETS = 16


class KeyedTable:
    """Rows of ``schema`` under ``folder``, one for each combination of ``keys``.

    A merge reads and writes whole buckets, so a large table needs many.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, keys: list[str], buckets: int = BUCKETS):
        self.spark, self.path, self.keys, self.buckets = spark, folder, keys, buckets
        self.names = StructType.fromDDL(schema).names
        # every version of a bucket has one row more, so that one without rows is there too
        self.stored = f"{schema}, _is_version boolean, _epoch long, _bucket int"

    def _latest(self, before: int | None) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.stored)
        versions = self.spark.read.schema(self.stored).parquet(self.path)
        if before is not None:
            versions = versions.where(F.col("_epoch") < before)
        # one row for each bucket; as a filter, it keeps other versions from being read
        latest = versions.where("_is_version").groupBy("_bucket").agg(F.max("_epoch").alias("_epoch")).collect()
        chosen = [(F.col("_bucket") == r["_bucket"]) & (F.col("_epoch") == r["_epoch"]) for r in latest]
        return versions.where(reduce(lambda a, b: a | b, chosen, F.lit(False)))

    def rows(self, before: int | None = None) -> DataFrame:
        """The table as it is, or as it was before a micro-batch."""
        return self._latest(before).where("not _is_version").select(*self.names)

    def merge(self, changes: DataFrame, epoch_id: int, deleted: str | None = None) -> None:
        """Put the rows of ``changes`` in place of those with the same keys.

        There must be one row for each combination of keys. Where the column
        ``deleted`` is true, the row is taken out of the table.
        """
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        changes = changes.withColumns({"_bucket": bucket, "_is_version": F.lit(False)}).persist()
        try:
            touched = [r["_bucket"] for r in changes.select("_bucket").distinct().collect()]
            if not touched:
                return
            columns = [*self.names, "_is_version", "_bucket"]
            before = self._latest(epoch_id).where(F.col("_bucket").isin(touched) & ~F.col("_is_version"))
            kept = before.join(changes.select(*self.keys), self.keys, "left_anti").select(*columns)
            new = changes if deleted is None else changes.where(~F.col(deleted))
            versions = self.spark.createDataFrame([(True, b) for b in touched], "_is_version boolean, _bucket int")
            (
                kept.unionByName(new.select(*columns))
                .unionByName(versions, allowMissingColumns=True)
                .repartition("_bucket")
                .write.mode("overwrite")
                .partitionBy("_bucket")
                .option("partitionOverwriteMode", "static")
                .parquet(f"{self.path}/_epoch={epoch_id}")
            )
        finally:
            changes.unpersist()
