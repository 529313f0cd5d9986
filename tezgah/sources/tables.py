"""Parquet tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named ``<table>.parquet``.
Each reader selects and casts the declared columns, so later projections prune the
scan down to what a calculation needs and filters reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tezgah import schemas
from tezgah.session import limit_task_sizes, spread_shuffles


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and keep the declared columns with their types."""
    limit_task_sizes(spark)
    df = spark.read.parquet(table_path(folder, name))
    spread_shuffles(df)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines", schemas.ORDER_LINES)


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products", schemas.PRODUCTS)


def order_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_feed", schemas.ORDER_FEED)


def product_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_updates", schemas.PRODUCT_UPDATES)
