"""Spark session and checkpoint-folder helpers.

Library functions take a ``SparkSession`` from the caller; these helpers only
give scripts and tests a session configured the way the library expects
(UTC session time zone, adaptive execution, no web UI) and a place for
checkpoints and job outputs.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sensorflow") -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the session settings the library needs on an existing session.

    The time zone matters because window ends and arrival windows are derived
    from epoch values; the state store provider is required by stateful
    streaming operators.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


# Rows that a shuffle partition should hold at most, on average.
ROWS_PER_PARTITION = 1 << 18


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Shuffle partitions for ``rows`` rows: more of them, not larger ones, as a table grows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_PARTITION)


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Queries that run inside shuffle into partitions sized for ``rows`` rows."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions_for(spark, rows)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    This is the folder named by ``spark.checkpoint.dir``. Where that is unset it is the
    Spark context's checkpoint folder, which local runs without one get as a new
    temporary folder. On a cluster an unset folder is an error, because executors
    can't see a local one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    context = getattr(spark, "sparkContext", None)  # sessions of a remote client have none
    if context is None or context.getCheckpointDir() is None:
        if not root and not (context and re.match(r"local(\[|$)", context.master)):
            raise ValueError(f"set {CHECKPOINT_CONF} to shared storage: executors can't see a local folder")
        if context is None:
            return root
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="sensorflow-ckpt-"))
    return root or re.sub(r"^file:(?=/[^/])", "", context.getCheckpointDir())


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{label}-{uuid.uuid4().hex}")
    return path
