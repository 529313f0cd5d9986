"""The catalogue as a versioned table.

Each application of the change log writes the new catalogue into a fresh folder below
``<root>/data`` and then appends its version number (1, 2, ...) and folder to the
publication log ``<root>/log``.  Readers take the highest logged version, so a write
that fails half-way never becomes current, a retry simply writes another folder, and
earlier versions stay readable.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah import schemas
from tezgah.operators.catalogue import catalogue_upsert


def _log_path(root: str) -> str:
    return os.path.join(root, "log")


_LOG_SCHEMA = "version INT, folder STRING, published_at TIMESTAMP"


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(_log_path(root))
    except AnalysisException:
        return None


def current_version(spark: SparkSession, root: str) -> int | None:
    """The highest version recorded in the publication log, or None for a new table."""
    log = _log(spark, root)
    return None if log is None else log.agg(F.max("version")).first()[0]


def _data_path(spark: SparkSession, root: str, version: int) -> str:
    log = _log(spark, root)
    row = None if log is None else log.where(F.col("version") == version).orderBy(
        F.col("published_at").desc()
    ).select("folder").first()
    if row is None:
        raise FileNotFoundError(f"catalogue version {version} is not published under {root}")
    return os.path.join(root, "data", row.folder)


def read_catalogue(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """A published catalogue version (default: the current one)."""
    version = version if version is not None else current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no catalogue version under {root}")
    return spark.read.schema(schemas.PRODUCTS).parquet(_data_path(spark, root, version))


def publish_catalogue(spark: SparkSession, root: str, catalogue: DataFrame) -> int:
    """Write ``catalogue`` as the next version; returns its number."""
    version = (current_version(spark, root) or 0) + 1
    folder = f"version={version}-{uuid.uuid4().hex[:12]}"
    catalogue.select(*schemas.PRODUCTS.fieldNames()).write.parquet(
        os.path.join(root, "data", folder)
    )
    # The version counts only once its data is complete: the log row is written last.
    spark.range(1).select(
        F.lit(version).alias("version"),
        F.lit(folder).alias("folder"),
        F.current_timestamp().alias("published_at"),
    ).write.mode("append").parquet(_log_path(root))
    return version


def apply_change_log(
    spark: SparkSession, root: str, updates: DataFrame, snapshot: DataFrame | None = None
) -> int:
    """Merge ``updates`` into the current catalogue (or ``snapshot`` when the table is
    new) and publish the result as a new version.  Applying the same change log again
    publishes an identical catalogue: the last change of each key already decided it."""
    base = snapshot if current_version(spark, root) is None else read_catalogue(spark, root)
    if base is None:
        raise ValueError("a new catalogue table needs a snapshot")
    return publish_catalogue(spark, root, catalogue_upsert(base, updates))
