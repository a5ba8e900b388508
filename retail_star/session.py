"""Spark session settings and the shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job of this package relies on: UTC dates, ANSI arithmetic,
#: adaptive execution with runtime broadcast and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Rows that a task can group in a few hundred MB of memory.
ROWS_PER_TASK = 1_000_000


def build_session(master: str | None = None, app_name: str = "retail-star",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with this package's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only when nothing is configured (a local run or a test) is a private
    folder created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="retail-star-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run's written tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def deal(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``rows`` shuffled so that equal ``keys`` meet, about ROWS_PER_TASK to a task however many there are.

    For steps that keep all rows of a task in memory, such as grouping by
    nearly unique keys.  ``n_rows`` is about how many rows there are.  Left to
    itself, Spark would deal more rows into the same number of partitions, and
    adaptive execution would join these up to one for each core.
    """
    spark = rows.sparkSession
    parts = -(-n_rows // ROWS_PER_TASK)
    if parts <= spark.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def spread_shuffles(spark: SparkSession, n_rows: int) -> None:
    """Have the session's joins start from at least one partition for each ROWS_PER_TASK of ``n_rows``.

    With a fixed number, a task sorts more rows the more there are.  Adaptive
    execution still joins small partitions up to its advisory size, and splits
    one that a single key, such as the guest account, makes much larger.
    """
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    parts = -(-n_rows // ROWS_PER_TASK)
    if parts > int(spark.conf.get(initial, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(initial, str(parts))
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64MB")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and continue from the copy.

    Used at stage boundaries (file catalog, dimension histories) so later plans
    start from a stored, column-pruned table instead of repeating a long
    lineage.  One job computes and writes the rows.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
