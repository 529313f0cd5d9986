"""Streaming ingestion of the raw order feed and the tables kept current from it.

The feed arrives as records ``(record_id, source_file, received_at, payload)``.  A
stream of them is processed in micro-batches with ``foreachBatch``; batch ``n``:

1. parses every payload (see :mod:`tezgah.sources.feed`) and writes rejected records to
   ``quarantine/batch_id=n/attempt=a``;
2. drops redeliveries: within the batch the lowest ``record_id`` of each payload text
   wins, and payloads already stored by an earlier batch are removed with an anti-join
   on a SHA-256 of the text.  The clean table is partitioned by the order's day, and
   the anti-join reads only the days present in the batch, however late the record;
3. writes the new lines to ``clean/batch_id=n/attempt=a`` and, when asked, the
   catalogue-joined lines to ``enriched/batch_id=n/attempt=a``;
4. adds the new lines to the requested result tables (:mod:`tezgah.plans.totals`,
   :mod:`tezgah.plans.stored_prices`, :mod:`tezgah.plans.stored_lines`);
5. commits the batch in the commit log (:mod:`tezgah.plans.commit_log`).

Nothing is overwritten or deleted.  Readers see, per batch, its latest committed
attempt, so when a stopped query restarts from its checkpoint and replays its last
batch, nothing is lost or counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tezgah import schemas
from tezgah.functions import dates
from tezgah.operators import enrich
from tezgah.plans import totals
from tezgah.plans.commit_log import CommitLog, committed_rows, new_attempt
from tezgah.plans.stored_lines import StoredLines
from tezgah.plans.stored_prices import StoredPriceChanges
from tezgah.sources.feed import quarantine_feed_records, with_parsed_payload

CLEAN_COLUMNS = ("record_id", "received_at", *schemas.ORDER_LINE_FIELDS)

OUTPUTS = ("enriched", "price_changes", "product_summary", "daily_product_sales", "location_sales", "order_lines")

# Lines whose order date holds no real calendar day share this many partitions.
UNDATED_PARTITIONS = 16

CLEAN_BATCH = StructType(
    [
        StructField("record_id", LongType(), True),
        StructField("received_at", TimestampType(), True),
        *schemas.ORDER_LINES.fields,
        StructField("payload_sha", StringType(), True),
        StructField("day", StringType(), True),
    ]
)
CLEAN_TABLE = StructType(
    [
        *CLEAN_BATCH.fields,
        StructField("batch_id", LongType(), True),
        StructField("attempt", StringType(), True),
    ]
)


_BATCH_COLUMNS = [
    StructField("batch_id", LongType(), True),
    StructField("attempt", StringType(), True),
]
QUARANTINE_TABLE = StructType(
    [*schemas.ORDER_FEED.fields, StructField("reason", StringType(), True), *_BATCH_COLUMNS]
)
ENRICHED_TABLE = StructType(
    [
        StructField("record_id", LongType(), True),
        *[f for f in schemas.ORDER_LINES_JSON.fields],
        *[f for f in schemas.PRODUCTS_JSON.fields if f.name != "productid"],
        *_BATCH_COLUMNS,
    ]
)


def day_partition() -> Column:
    """The clean table's partition value: the order's calendar day.

    Any other date text is dealt over a fixed number of partitions, so a feed full of
    malformed dates can't create a folder for each of them.
    """
    undated = F.pmod(F.xxhash64("order_date"), F.lit(UNDATED_PARTITIONS))
    return F.when(dates.valid_day(), dates.day_of()).otherwise(
        F.concat(F.lit("undated-"), undated.cast("string"))
    )


def read_feed_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of feed records from files landing in ``path`` (oldest files first)."""
    reader = spark.readStream.schema(schemas.ORDER_FEED).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


class FeedPipeline:
    """Ingests feed micro-batches into clean, quarantine and derived tables under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        products: DataFrame | None = None,
        outputs: Sequence[str] = (),
    ):
        unknown = set(outputs) - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs: {sorted(unknown)}")
        if set(outputs) - {"location_sales", "order_lines"} and products is None:
            raise ValueError("derived outputs need the product catalogue")
        self.spark = spark
        self.root = root
        self.products = products
        self.outputs = tuple(outputs)
        self.clean_path = os.path.join(root, "clean")
        self.quarantine_path = os.path.join(root, "quarantine")
        self.enriched_path = os.path.join(root, "enriched")
        builders = {
            "price_changes": lambda: StoredPriceChanges(spark, root, products),
            "product_summary": lambda: totals.product_summary_table(spark, root, products),
            "daily_product_sales": lambda: totals.daily_sales_table(spark, root, products),
            "location_sales": lambda: totals.location_sales_table(spark, root),
            "order_lines": lambda: StoredLines(spark, root),
        }
        self.tables = {name: builders[name]() for name in self.outputs if name in builders}
        self.log = CommitLog(spark, root)

    def _batch_path(self, base: str, batch_id: int, attempt: str) -> str:
        return os.path.join(base, f"batch_id={batch_id}", f"attempt={attempt}")

    def _committed(self, base: str, part: str, schema: StructType) -> DataFrame | None:
        stored = _read_if_present(self.spark, base, schema)
        if stored is None:
            return None
        return committed_rows(stored, self.log, part, "batch_id")

    def _stored_before(self, batch_id: int, days: list[str]) -> DataFrame | None:
        stored = self._committed(self.clean_path, "clean", CLEAN_TABLE) if days else None
        if stored is None:
            return None
        return stored.where(
            (F.col("batch_id") < F.lit(batch_id)) & F.col("day").isin(days)
        ).select("day", "payload_sha")

    def process_batch(self, records: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        quarantine_feed_records(records).write.parquet(self._batch_path(self.quarantine_path, batch_id, attempt))
        self.log.commit("quarantine", attempt, batch_id=batch_id)

        readable = with_parsed_payload(records).where(F.col("reason").isNull()).withColumn(
            "payload_sha", F.sha2(F.col("payload"), 256)
        )
        firsts = (
            readable.groupBy("payload_sha")
            .agg(F.min_by(F.struct(*CLEAN_COLUMNS), F.col("record_id")).alias("r"))
            .select("payload_sha", "r.*")
            .withColumn("day", day_partition())
        ).persist()
        clean_batch = self._batch_path(self.clean_path, batch_id, attempt)
        try:
            # Distinct calendar days of one micro-batch, and the few undated partitions.
            days = [r.day for r in firsts.select("day").distinct().collect()]
            stored = self._stored_before(batch_id, days)
            new_lines = (
                firsts.join(stored, ["day", "payload_sha"], "left_anti") if stored is not None else firsts
            )
            # Without rebalancing, every task would write a file for nearly every day.
            new_lines.select(*CLEAN_COLUMNS, "payload_sha", "day").hint(
                "rebalance", F.col("day")
            ).write.partitionBy("day").parquet(clean_batch)
        finally:
            firsts.unpersist()

        lines = self.spark.read.schema(CLEAN_BATCH).parquet(clean_batch).select(*CLEAN_COLUMNS)
        if "enriched" in self.outputs:
            enriched_batch = enrich.enrich_orders(lines, self.products, keep=("record_id",))
            enriched_batch.write.parquet(self._batch_path(self.enriched_path, batch_id, attempt))
        for table in self.tables.values():
            table.add(lines.select(*schemas.ORDER_LINE_FIELDS), batch_id)
        # The batch counts once everything it feeds has been written.
        self.log.commit("clean", attempt, batch_id=batch_id)

    def start(self, records: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Start the stream; ``available_now`` processes what has landed and then stops."""
        writer = records.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute"
        )
        return writer.start()

    def clean_lines(self) -> DataFrame:
        """The ingested lines: one per distinct readable payload, first record's id and time."""
        return self._committed(self.clean_path, "clean", CLEAN_TABLE).select(*CLEAN_COLUMNS)

    def quarantined(self) -> DataFrame:
        return self._committed(self.quarantine_path, "quarantine", QUARANTINE_TABLE).select(
            "record_id", "source_file", "received_at", "payload", "reason"
        )

    def enriched(self) -> DataFrame:
        return self._committed(self.enriched_path, "clean", ENRICHED_TABLE).select(
            "record_id", *schemas.ORDER_LINE_FIELDS, *schemas.CATALOGUE_ATTRIBUTES
        )

    def table(self, name: str) -> DataFrame:
        return self.tables[name].read()


def _read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None
