"""Spark session helpers shared by the command-line jobs and the reports."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC so that day and hour boundaries, gaps and
# formatted times never shift with the machine's zone; adaptive execution so
# shuffle partitions are coalesced and skewed joins are split at run time;
# sessions merged before the shuffle, so a busy visitor sends few rows.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "hitcount", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Read from ``SparkContext.getCheckpointDir`` or ``spark.checkpoint.dir``.
    If neither is set, a session whose executors run in the driver's own process
    gets a new temporary folder; on a cluster this is an error, because no
    machine-local folder is shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root and re.fullmatch(r"local(\[.*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hitcount-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/hitcount-{purpose}-{uuid.uuid4().hex}"


#: Rows that are worth a file of their own in ``checkpoint_rows``.
_FILE_ROWS = 8192


def checkpoint_rows(rows: DataFrame, most: int, costly: bool = False) -> DataFrame:
    """Checkpoint narrow ``rows``, about ``most`` of them at most, in no more files than so many rows fill.

    A checkpoint has a file for every partition, and for each one an executor may have to start a
    process that sets its permissions. The step that makes the rows runs in as many tasks as there are files.
    If it is ``costly``, it keeps its own tasks and its rows are shuffled into the files.
    """
    files = -(-most // _FILE_ROWS) or 1
    return (rows.repartition(files) if costly else rows.coalesce(files)).checkpoint()


@contextmanager
def shuffling_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Let what runs inside shuffle into at least ``partitions``, for steps whose rows outgrow their input.

    Spark may merge small partitions, but only up to 16 MB, which take some hundred megabytes once unpacked.
    """
    count = "spark.sql.shuffle.partitions"
    before = {s: spark.conf.get(s) for s in (count, "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    spark.conf.set(count, str(max(int(before[count]), partitions)))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
    try:
        yield
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)


_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Let streams started inside keep their state in RocksDB, so that it may outgrow the executors' memory.

    A stream that goes on from a checkpoint keeps the kind of store it began with.
    """
    before = {s: spark.conf.get(s, None) for s in _STATE_ON_DISK}
    for setting, value in _STATE_ON_DISK.items():
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        for setting, value in before.items():
            spark.conf.unset(setting) if value is None else spark.conf.set(setting, value)
