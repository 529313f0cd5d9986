"""Spark session settings and the shared work folder.

Jobs run on a cluster take their session from ``spark-submit``; ``build_session`` is for
local runs and tests.  Whatever the session, intermediate tables and stream checkpoints
go below the folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage that every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every tezgah job relies on: adaptive execution re-plans joins from measured
# shuffle sizes (broadcasting a side only when it is measured small) and splits skewed
# partitions; timestamps are interpreted in UTC.
#
# Order lines take under 20 bytes each in Parquet, but over 200 in a hash table or a sort, so
# tasks of Spark's usual size would hold gigabytes.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
#: Bytes of Parquet files for each partition that a shuffle starts with; adaptive execution
#: merges those that turn out small.
SHUFFLE_FILE_BYTES = 8 << 20
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    **TASK_SIZES,
}


def limit_task_sizes(spark: SparkSession) -> None:
    """Lower the session's partition sizes to :data:`TASK_SIZES`; smaller ones stay.

    A task's memory then stays the same however large the tables are: there are more tasks instead.
    """
    in_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, size in TASK_SIZES.items():
        if in_bytes(spark.conf.get(key)) > in_bytes(size):
            spark.conf.set(key, size)


def spread_shuffles(table: DataFrame) -> None:
    """Let the session's shuffles start with enough partitions for a table just read from files.

    With a fixed number of partitions, what a task sorts or groups would grow with the table.
    """
    spark, key = table.sparkSession, "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    wanted = size // SHUFFLE_FILE_BYTES
    if wanted > int(spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(key, str(wanted))


def build_session(
    master: str = "local[*]",
    app_name: str = "tezgah",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with tezgah's recommended settings and the web UI switched off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only for local sessions.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a folder on one
    machine's disk would be invisible to the other executors, so none is invented there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on shared storage"
            )
        configured = tempfile.mkdtemp(prefix="tezgah-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run's tables."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "tezgah-work", f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df below the shared checkpoint folder and read it back.

    This cuts the lineage: losing an executor later never repeats the work behind df.
    """
    path = os.path.join(work_folder(df.sparkSession, purpose), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
