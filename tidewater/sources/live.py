"""Live sources: a TCP line socket and a Kafka topic subscription.

Neither is replayable from a stored table; they are configuration of Spark's
built-in sources. The socket source keeps no offsets, so a restart loses what
was in flight; use the Kafka source (or a replayed table) where delivery must
survive restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Consumer settings Spark's Kafka source manages itself and rejects.
_UNSUPPORTED = {"enable.auto.commit", "key.deserializer", "value.deserializer", "auto.offset.reset"}


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP endpoint with their receive time (``value``, ``timestamp``)."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", int(port))
        .option("includeTimestamp", True)
        .load()
    )


def kafka_options(
    bootstrap_servers: str,
    topics: list[str],
    group_id: str | None = None,
    auto_offset_reset: str = "latest",
    consumer: dict | None = None,
) -> dict:
    """Spark Kafka source options from consumer-style settings.

    ``auto.offset.reset`` becomes ``startingOffsets``; the group id is passed
    as ``kafka.group.id``; offsets are kept in the query checkpoint instead of
    being auto-committed, and the string deserializers are replaced by casting
    ``key`` and ``value``.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": {"earliest": "earliest", "latest": "latest"}[auto_offset_reset],
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    for k, v in (consumer or {}).items():
        if k not in _UNSUPPORTED:
            opts[f"kafka.{k}"] = str(v)
    return opts


def kafka_records(spark: SparkSession, options: dict) -> DataFrame:
    """Records of the subscribed topics in the Kafka source layout."""
    reader = spark.readStream.format("kafka")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
