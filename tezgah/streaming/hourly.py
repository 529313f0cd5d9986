"""Hourly counts of Created order lines from the raw feed, with an allowance for late data.

The stream parses each record's order time, drops redeliveries and counts Created
lines per UTC hour.  A watermark on the order time bounds the state: once the greatest
order time seen is more than a day past an hour's end, no on-time line can reach that hour
any more, its count is final and its state is dropped.  Lines more than 24 hours behind
are late and may be ignored.

Counts are written in update mode through ``foreachBatch``: each micro-batch appends
the new counts of the hours it changed, and an hour reads as its latest count, so the
table always holds the current count of every hour.  ``is_final`` tells the hours that
can't change any more from those still open.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tezgah.functions import dates
from tezgah.plans.commit_log import CommitLog, committed_rows, new_attempt
from tezgah.functions import status as st
from tezgah.sources.feed import with_parsed_payload

# A watermark drops what lies exactly at its edge.  The millisecond, the finest step of a
# watermark, keeps lines that are exactly 24 hours behind.
LATENESS = "24 hours 1 millisecond"

HOURLY_TABLE = StructType(
    [
        StructField("hour_start", TimestampType(), True),
        StructField("created_lines", LongType(), True),
        StructField("last_order_time", TimestampType(), True),
        StructField("batch_id", LongType(), True),
        StructField("attempt", StringType(), True),
    ]
)


def hourly_created_counts(records: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming aggregate over a stream of feed records: ``hour_start``, ``created_lines``
    and ``last_order_time``, the latest order time within the hour."""
    lines = (
        with_parsed_payload(records)
        .where(F.col("reason").isNull())
        .withColumn("order_time", dates.order_time())
        .where(F.col("order_time").isNotNull() & st.is_created())
        # The state that finds redeliveries keeps a digest, not the text.
        .select("order_time", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    return (
        lines.withWatermark("order_time", lateness)
        .dropDuplicates(["digest", "order_time"])
        .groupBy(F.window("order_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("created_lines"),
            F.max("order_time").alias("last_order_time"),
        )
        .select(F.col("w.start").alias("hour_start"), "created_lines", "last_order_time")
    )


class HourlySales:
    """The stored hourly table under ``root`` and the stream that maintains it.

    Each micro-batch appends the current counts of the hours it changed as a new
    attempt and commits it; an hour reads as its count from the latest committed batch
    that changed it.  Nothing is overwritten, and a replayed batch supersedes its
    earlier attempt.
    """

    def __init__(self, spark: SparkSession, root: str, lateness: str = LATENESS):
        self.spark = spark
        self.lateness = lateness
        self.path = os.path.join(root, "hourly_created")
        self.log = CommitLog(spark, root)

    def _append(self, updates: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        updates.write.parquet(
            os.path.join(self.path, f"batch_id={batch_id}", f"attempt={attempt}")
        )
        self.log.commit("hourly", attempt, batch_id=batch_id)

    def start(self, records: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = (
            hourly_created_counts(records, self.lateness)
            .writeStream.outputMode("update")
            .foreachBatch(self._append)
            .option("checkpointLocation", checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute"
        )
        return writer.start()

    def read(self) -> DataFrame:
        """``(hour_start, created_lines, is_final)``: the current count of every hour."""
        try:
            stored = self.spark.read.schema(HOURLY_TABLE).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame(
                [], "hour_start timestamp, created_lines long, is_final boolean"
            )
        current = committed_rows(stored, self.log, "hourly", "batch_id")
        # A batch drops late lines by the watermark of the batches before it, so the latest
        # batch doesn't make an hour final yet.  One time comes back to the driver.
        by_batch = current.groupBy("batch_id").agg(F.max("last_order_time").alias("last"))
        seen = by_batch.orderBy(F.desc("batch_id")).offset(1).agg(F.max("last")).first()[0]
        closed = F.col("hour_start") + F.expr(f"INTERVAL 1 hour + INTERVAL {self.lateness}")
        return (
            current.groupBy("hour_start")
            .agg(F.max_by("created_lines", "batch_id").alias("created_lines"))
            .withColumn("is_final", F.coalesce(closed <= F.lit(seen).cast("timestamp"), F.lit(False)))
        )
