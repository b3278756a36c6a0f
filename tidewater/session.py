"""Session settings and the shared work folder for checkpoints and tables."""

from __future__ import annotations

import re
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs rely on: UTC clock, AQE with skew handling and Arrow.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and small runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tidewater")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs need to an existing session.

    The state store provider is only fixed when no streaming query has set it,
    since a checkpoint remembers the provider it was written with.
    """
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static or locked settings stay as the cluster set them
            pass


# Folders made for local sessions that name no shared folder, by application.
_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), which
    may be on any file system that Spark can write.

    A local session without the setting gets one fresh local folder.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_CONF, None) or _LOCAL_FOLDERS.get(sc.applicationId)
    if not base:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster"
            )
        base = tempfile.mkdtemp(prefix="tidewater-")
        _LOCAL_FOLDERS[sc.applicationId] = base
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system Spark can read."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job (checkpoint, output tables). Spark
    deletes it when the application ends."""
    folder = f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Spark copies the archive from this process to the executors, so it needs
    no shared folder."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="tidewater-lib-"), "tidewater.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for source in sorted(root.rglob("*.py")):
            zf.write(source, source.relative_to(root.parent))
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)


def prepare(spark: SparkSession) -> SparkSession:
    """Everything a job needs from the session: settings, the shared folder,
    the package on the workers and the collector source registered."""
    apply_job_settings(spark)
    shared_dir(spark)
    ship_package(spark)
    if spark.conf.get("spark.tidewater.chunks", "") != "1":
        from tidewater.sources.chunks import register

        register(spark)
        spark.conf.set("spark.tidewater.chunks", "1")
    return spark
