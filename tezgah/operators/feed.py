"""Reports over the raw order feed: per landing file counts and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah.functions import dates
from tezgah.sources.feed import FEED_FIELDS_SQL, FEED_PARSED_SQL, with_parsed_payload

DEFAULT_LATE_HOURS = 24.0


def feed_file_report(feed: DataFrame) -> DataFrame:
    """Per landing file: records, unreadable records, redeliveries, first and last arrival.

    A readable record is a redelivery when a record with a lower ``record_id`` (in any
    file) has the same payload text.  Redeliveries are counted with aggregations only:
    per ``(payload, file)`` the count and lowest id, per payload the lowest id overall;
    a file's group holds one first delivery exactly when its lowest id is the payload's.
    """
    parsed = with_parsed_payload(feed).select(
        "record_id", "source_file", "received_at", "payload", "reason"
    )
    per_file = parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNotNull()).alias("unreadable"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    # Payloads are compared through a 256-bit digest, which keeps the shuffles small.
    readable = parsed.where(F.col("reason").isNull()).withColumn(
        "payload", F.unhex(F.sha2(F.col("payload"), 256))
    )
    per_payload_file = readable.groupBy("payload", "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("record_id").alias("first_in_file")
    )
    per_payload = per_payload_file.groupBy("payload").agg(
        F.min("first_in_file").alias("first_overall")
    )
    redelivered = (
        per_payload_file.join(per_payload, "payload")
        .groupBy("source_file")
        .agg(
            F.sum(
                F.col("n")
                - F.when(F.col("first_in_file") == F.col("first_overall"), 1).otherwise(0)
            ).alias("redelivered")
        )
    )
    return per_file.join(redelivered, "source_file", "left").select(
        "source_file",
        "records",
        "unreadable",
        F.coalesce(F.col("redelivered"), F.lit(0)).cast("long").alias("redelivered"),
        "first_received",
        "last_received",
    )


def late_arrivals(feed: DataFrame, threshold_hours: float = DEFAULT_LATE_HOURS) -> DataFrame:
    """Records received more than ``threshold_hours`` after their order time.

    The order time comes from ``order_date`` (ISO forms, optional offset, UTC otherwise);
    records without one are skipped.  Redeliveries count separately.
    """
    lines = _lines_with_arrival(feed)
    timed = lines.withColumn("order_time", dates.order_time()).where(
        F.col("order_time").isNotNull()
    )
    delay = (F.unix_micros("received_at") - F.unix_micros("order_time")) / F.lit(3.6e9)
    return (
        timed.withColumn("delay_hours", delay)
        .where(F.col("delay_hours") > F.lit(float(threshold_hours)))
        .select("record_id", "order_id", "product_id", "order_time", "received_at", "delay_hours")
    )


def _lines_with_arrival(feed: DataFrame) -> DataFrame:
    parsed = with_parsed_payload(feed)
    return parsed.where(F.col("reason").isNull()).select(
        "record_id", "received_at", "order_id", "product_id", "order_date"
    )


# Expected-result SQL (DuckDB dialect) over ``order_feed``.
FEED_FILE_REPORT_SQL = f"""
WITH p AS ({FEED_PARSED_SQL}),
r AS (SELECT *, record_id > min(record_id) OVER (PARTITION BY payload) AS again
      FROM p WHERE reason IS NULL)
SELECT p.source_file, count(*) AS records, count(*) FILTER (WHERE p.reason IS NOT NULL) AS unreadable,
       coalesce((SELECT count(*) FROM r WHERE r.source_file = p.source_file AND again), 0) AS redelivered,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM p GROUP BY p.source_file
"""

LATE_ARRIVALS_SQL = f"""
WITH l AS (SELECT record_id, received_at, {FEED_FIELDS_SQL} FROM ({FEED_PARSED_SQL}) WHERE reason IS NULL),
t AS (SELECT *, {dates.ORDER_TIME_SQL} AS order_time FROM l)
SELECT record_id, order_id, product_id, order_time, received_at,
       (epoch_us(received_at) - epoch_us(order_time)) / 3.6e9 AS delay_hours
FROM t WHERE order_time IS NOT NULL AND (epoch_us(received_at) - epoch_us(order_time)) / 3.6e9 > 24
"""
