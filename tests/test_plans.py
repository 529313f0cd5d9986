"""Physical plans: no Python in the hot path, no Cartesian products, filters and column
pruning reaching the Parquet scans."""

import pytest

from tests.conftest import data_folder
from tezgah.plans import table_queries as q

PLANNED = [
    q.enrich_orders,
    q.product_summary,
    q.full_product_summary,
    q.price_changes,
    q.price_intervals,
    q.seller_price_changes,
    q.brand_sales,
    q.top_products_per_location,
    q.validate_order_lines,
    q.enrich_orders_as_of,
    q.catalogue_history,
    q.read_order_lines,
    q.feed_file_report,
    q.late_arrivals,
    q.approx_price_quantiles,
    q.co_purchase_pairs,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PLANNED, ids=lambda f: f.__name__)
def test_no_python_and_no_cartesian_product(spark, query):
    plan = _plan(query(spark, data_folder("sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_status_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(q.price_changes(spark, data_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Created)" in plan
    scan = [line for line in plan.splitlines() if "order_lines" in line and "ReadSchema" in line]
    assert scan and all("customer_id" not in line for line in scan)


def test_summary_reads_the_fact_table_once(spark):
    plan = _plan(q.product_summary(spark, data_folder("sf0.001")))
    assert plan.count("order_lines.parquet") == 1


def test_each_payload_is_parsed_once(spark):
    for query in (q.late_arrivals, q.read_order_lines, q.quarantine_feed_records):
        plan = query(spark, data_folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1


def test_quarantine_takes_no_fields_out_of_payloads(spark):
    plan = q.quarantine_feed_records(spark, data_folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "$.customer_id" not in plan
