"""Stored price changes that take in order lines batch by batch, late ones included.

A line's change depends on the line before it, so a late line can change an old result.  The
Created lines are kept by day, each with its change against the line before it *in the same
chunk* of its product's history (an hour, see :func:`tezgah.operators.prices.history_chunk`).
A batch rewrites only the days that its own lines fall on.  What changes from one chunk to the
next is worked out when the table is read, from the first and last line of every chunk, so a
late line never touches the days after it.

Days are written to a new attempt folder, and one commit (:mod:`tezgah.plans.commit_log`) makes
all of them current.  A batch that stops half-way therefore changes nothing, and each day is read
from one folder however many batches have touched it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tezgah.functions import dates
from tezgah.functions import status as st
from tezgah.operators.enrich import in_catalogue
from tezgah.operators.prices import HISTORY_ORDER, NO_CHANGE, change_label, history_chunk
from tezgah.plans.commit_log import CommitLog, new_attempt
from tezgah.schemas import PRICE_CHANGE_COLUMNS

#: Lines whose order date holds no real calendar day share this many folders.
UNDATED_FOLDERS = 16

LINE = "product_id string, order_date string, order_id string, price double, batch_id long"
STORED = f"{LINE}, chunk string, change string, is_first boolean, is_last boolean"


def day_folder() -> Column:
    """The order's day as a number (20260131), or below ``UNDATED_FOLDERS`` without a real one.

    All lines of a chunk get the same number.
    """
    undated = F.pmod(F.xxhash64(history_chunk()), F.lit(UNDATED_FOLDERS)).cast("int")
    return F.when(dates.valid_day(), F.replace(dates.day_of(), F.lit("-"), F.lit("")).try_cast("int")).otherwise(undated)


def labelled_in_chunks(lines: DataFrame) -> DataFrame:
    """Add each line's change within its chunk, and whether it is the chunk's first or last."""
    history = Window.partitionBy("product_id", "chunk").orderBy(*[F.col(c).asc_nulls_first() for c in HISTORY_ORDER])
    return (
        lines.withColumn("chunk", history_chunk())
        .withColumns({
            "previous_price": F.lag("price").over(history),
            "is_first": F.lag(F.lit(False), 1, True).over(history),
            "is_last": F.lead(F.lit(False), 1, True).over(history),
        })
        .withColumn("change", change_label())
        .drop("previous_price")
    )


class StoredPriceChanges:
    """The price changes of all batches so far, below ``<root>/price_changes``."""

    name = "price_changes"

    def __init__(self, spark: SparkSession, root: str, products: DataFrame):
        self.spark = spark
        self.products = products
        self.path = os.path.join(root, self.name)
        self.log = CommitLog(spark, root)

    def _stored(self, days: list[int] | None = None) -> DataFrame:
        """The current lines of some days, or of all; one small row per day reaches the driver."""
        current = self.log.latest(self.name, "bucket")
        if days is not None:
            current = current.where(F.col("bucket").isin(days))
        paths = [os.path.join(self.path, r.attempt, f"day={r.bucket}") for r in current.collect()]
        return self.spark.read.schema(STORED).parquet(*paths) if paths else self.spark.createDataFrame([], STORED)

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add a batch of order lines.  A batch that comes again, with the same lines, changes nothing."""
        new = (
            lines.where(st.is_created() & F.col("product_id").isNotNull())
            .select("product_id", *HISTORY_ORDER, F.lit(batch_id).cast("long").alias("batch_id"))
            .persist()
        )
        try:
            # The distinct days of one batch.
            days = [r.day for r in new.select(day_folder().alias("day")).distinct().collect()]
            if not days:
                return
            before = self._stored(days).where(F.col("batch_id") != batch_id).select(*new.columns)
            attempt = new_attempt()
            # Rebalancing gives a small day one file and splits a large one.
            labelled_in_chunks(before.unionByName(new)).withColumn("day", day_folder()).hint(
                "rebalance", F.col("day")
            ).write.partitionBy("day").parquet(os.path.join(self.path, attempt))
        finally:
            new.unpersist()
        self.log.commit(self.name, attempt, batch_id=batch_id, buckets=days)

    def read(self) -> DataFrame:
        """Every rise and fall over all batches so far, for products of the catalogue."""
        lines = in_catalogue(self._stored(), self.products)
        # The edge before a chunk's first line is the last line of the chunk before it.
        edges = Window.partitionBy("product_id").orderBy("chunk", F.col("is_first").desc())
        firsts = (
            lines.where(F.col("is_first") | F.col("is_last"))
            .withColumn("previous_price", F.lag("price").over(edges))
            .where("is_first")
            .withColumn("change", change_label())
        )
        changes = [df.where(F.col("change") != NO_CHANGE).select(*PRICE_CHANGE_COLUMNS) for df in (lines, firsts)]
        return changes[0].unionByName(changes[1])
