"""Feed streams over small landed records that the tests make up."""

import datetime
import glob
import json
import os

from tezgah import schemas
from tezgah.streaming.feed_pipeline import UNDATED_PARTITIONS, FeedPipeline, read_feed_stream
from tezgah.streaming.hourly import HourlySales

LINE = {
    "customer_id": "1", "location": "Izmir", "seller_id": "2", "order_id": "3", "price": 5.0,
    "product_id": "4", "status": "Created",
}


def _records(spark, times, first_id=0):
    received = datetime.datetime(2026, 1, 5)
    rows = [
        (first_id + i, "feed-1", received, json.dumps(LINE | {"order_id": str(first_id + i), "order_date": t}))
        for i, t in enumerate(times)
    ]
    return spark.createDataFrame(rows, schemas.ORDER_FEED)


def test_hours_count_to_the_edge_of_the_allowance_and_become_final(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "hourly")
    hourly = HourlySales(spark, root)
    batches = [
        ["2026-01-01T10:00:00", "2026-01-02T10:30:00"],
        ["2026-01-01T10:30:00", "2026-01-02T10:30:00"],  # exactly 24 hours behind
        ["2026-01-04T00:00:00"],
        ["2026-01-04T00:10:00"],
        ["2026-01-01T10:45:00"],  # days late
    ]
    for i, times in enumerate(batches):
        _records(spark, times, 10 * i).coalesce(1).write.mode("append").parquet(landing)
        hourly.start(read_feed_stream(spark, landing), os.path.join(root, "_checkpoint")).awaitTermination()
    got = {r.hour_start.strftime("%d %H"): (r.created_lines, r.is_final) for r in hourly.read().selectExpr(
        "hour_start", "created_lines", "is_final").collect()}
    assert got == {"01 10": (2, True), "02 10": (2, True), "04 00": (2, False)}


def test_malformed_dates_share_a_few_partitions(spark, scratch):
    landing = os.path.join(scratch, "landing")
    times = [f"no date {i}" for i in range(500)] + ["2026-02-30T00:00:00", "2026-02-03T00:00:00", None, ""]
    for first_id in (0, 0):  # delivered twice
        _records(spark, times, first_id).coalesce(1).write.mode("append").parquet(landing)
    pipeline = FeedPipeline(spark, os.path.join(scratch, "feed"), spark.createDataFrame(
        [("4", "b", "c", "n")], "productid string, brandname string, categoryname string, productname string"
    ), ("daily_product_sales",))
    stream = read_feed_stream(spark, landing, max_files_per_trigger=1)
    pipeline.start(stream, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert pipeline.clean_lines().count() == len(times)
    days = spark.read.parquet(pipeline.clean_path).select("day").distinct().count()
    assert days <= UNDATED_PARTITIONS + 1
    assert pipeline.table("daily_product_sales").count() > 0


def test_a_batch_writes_one_file_for_a_small_day(spark, scratch):
    # Order lines made up for this test: 300 on each of three days.
    payload = """to_json(named_struct('order_id', cast(id AS string), 'status', 'Created',
                 'order_date', concat('2026-07-0', 1 + id % 3, 'T10:00:00')))"""
    records = spark.range(0, 900, 1, 8).selectExpr(
        "id AS record_id", "'made-up.jsonl' AS source_file", "timestamp'2026-07-04' AS received_at", f"{payload} AS payload"
    )
    pipeline = FeedPipeline(spark, scratch)
    pipeline.process_batch(records, 0)
    assert pipeline.clean_lines().count() == 900
    assert len(glob.glob(f"{scratch}/clean/**/*.parquet", recursive=True)) == 3
