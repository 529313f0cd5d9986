"""Stored totals that grow batch by batch, for figures that add up.

A batch is aggregated by itself, and only its totals are stored; reading adds up the totals
of all batches and finishes the figures.  So neither a batch nor a late line ever touches
what came before.

After every few batches their totals are folded into a snapshot together with the one before
it.  Readers open the latest snapshot and the batches after it, a bounded number of folders,
while older ones stay for readers that began earlier.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.operators import reports, sales
from tezgah.plans.commit_log import CommitLog, new_attempt
from tezgah.schemas import ORDER_LINES

#: Batches that are folded into a snapshot together.
FOLD = 16


class StoredTotals:
    """Totals of all batches so far below ``<root>/<name>``.

    ``totals(lines)`` aggregates order lines by ``keys``; all its other columns must add up.
    ``figures(totals)`` finishes the result from the totals of all batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        totals: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        figures: Callable[[DataFrame], DataFrame],
        fold: int = FOLD,
    ):
        self.spark = spark
        self.name = name
        self.path = os.path.join(root, name)
        self.totals = totals
        self.keys = list(keys)
        self.figures = figures
        self.fold = fold
        self.log = CommitLog(spark, root)
        self.schema = totals(spark.createDataFrame([], ORDER_LINES)).schema

    def _snapshot(self) -> tuple[int, str | None]:
        """The last batch in the latest snapshot, and the snapshot's attempt."""
        latest = self.log.entries(f"{self.name}-snapshot").agg(F.max(F.struct("batch_id", "attempt"))).first()[0]
        return (latest.batch_id, latest.attempt) if latest else (-1, None)

    def _after(self, batch_id: int) -> list[tuple[int, str]]:
        """The committed batches after a snapshot: fewer than ``fold``, but for a failed fold."""
        newer = self.log.latest(self.name, "batch_id").where(F.col("batch_id") > batch_id)
        return [(r.batch_id, r.attempt) for r in newer.collect()]

    def _sum(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(self.schema).parquet(*paths)
        added = [F.sum(c).alias(c) for c in self.schema.names if c not in self.keys]
        return stored.groupBy(*self.keys).agg(*added).select(*self.schema.names)

    def _paths(self, snapshot: str | None, batches: Sequence[tuple[int, str]]) -> list[str]:
        first = [os.path.join(self.path, f"snapshot-{snapshot}")] if snapshot else []
        return first + [os.path.join(self.path, f"batch-{n}-{attempt}") for n, attempt in batches]

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add a batch of order lines.  Batches are numbered in order, from 0.

        A batch that comes again replaces its earlier totals.  Once it is part of a snapshot
        it is left out, so a replay must bring the same lines.
        """
        upto, snapshot = self._snapshot()
        if batch_id <= upto:
            return
        attempt = new_attempt()
        self.totals(lines).write.parquet(os.path.join(self.path, f"batch-{batch_id}-{attempt}"))
        self.log.commit(self.name, attempt, batch_id=batch_id)
        batches = self._after(upto)
        if len(batches) >= self.fold:
            folded = new_attempt()
            self._sum(self._paths(snapshot, batches)).write.parquet(os.path.join(self.path, f"snapshot-{folded}"))
            self.log.commit(f"{self.name}-snapshot", folded, batch_id=max(n for n, _ in batches))

    def read(self) -> DataFrame:
        """The figures over all batches so far."""
        upto, snapshot = self._snapshot()
        return self.figures(self._sum(self._paths(snapshot, self._after(upto))))


def product_summary_table(spark: SparkSession, root: str, products: DataFrame) -> StoredTotals:
    """The product summary; the catalogue is joined when it is read."""
    return StoredTotals(
        spark, root, "product_summary", sales.figure_totals, sales.FIGURE_KEYS,
        lambda totals: sales.summary_of(totals, products),
    )


def daily_sales_table(spark: SparkSession, root: str, products: DataFrame) -> StoredTotals:
    """Created units and money per product and day."""
    return StoredTotals(
        spark, root, "daily_product_sales", reports.daily_totals, ("product_id", "day"),
        lambda totals: reports.daily_figures(totals, products),
    )


def location_sales_table(spark: SparkSession, root: str) -> StoredTotals:
    """Gross and net units and money per location."""
    return StoredTotals(
        spark, root, "location_sales", reports.location_totals, ("location",), reports.location_figures
    )
