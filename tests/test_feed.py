"""Parsing raw feed payloads; every payload here is made up for the test."""

import datetime

from tezgah import schemas
from tezgah.operators import feed

T = datetime.datetime(2026, 7, 1, 12, 0)

PAYLOADS = [
    (1, '{"order_id": "1", "price": 9.5, "status": "Created", "extra": {"a": 1}}'),
    (2, '{"price": "9.5", "order_id": "2", "location": null}'),
    (3, '{"order_id": "3", "pri'),
    (4, "   "),
    (5, None),
    (6, '{"order_id": "1", "price": 9.5, "status": "Created", "extra": {"a": 1}}'),
    (7, '[{"order_id": "7"}]'),
    (8, '{"order_id": "8", "price": 12, "order_date": "2026-06-29T10:00:00+02:00"}'),
]


def _feed(spark):
    rows = [(rid, f"landing/f{rid % 2}.jsonl", T, p) for rid, p in PAYLOADS]
    return spark.createDataFrame(rows, schemas.ORDER_FEED)


def test_file_report_counts_redeliveries_across_files(spark):
    got = {r.source_file: tuple(r)[1:4] for r in feed.feed_file_report(_feed(spark)).collect()}
    assert got == {"landing/f1.jsonl": (4, 3, 0), "landing/f0.jsonl": (4, 1, 1)}


def test_late_arrivals_use_the_offset(spark):
    got = [(r.record_id, round(r.delay_hours, 3)) for r in feed.late_arrivals(_feed(spark)).collect()]
    assert got == [(8, 52.0)]
