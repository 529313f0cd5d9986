"""Estimates held against exact results, and forecasts against days that they have not seen."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from tezgah.operators import approx, forecast
from tezgah.sources import tables


def _tables(spark):
    folder = data_folder("sf0.01")
    return tables.order_lines(spark, folder), tables.products(spark, folder)


def test_distinct_buyers_are_close(spark):
    lines, products = _tables(spark)
    exact = lines.where("status = 'Created'").groupBy("product_id").agg(F.countDistinct("customer_id").alias("n"))
    found = approx.approx_distinct_buyers(lines, products).join(exact, "product_id").collect()
    assert found
    # Five standard deviations of the sketch, and one buyer for rounding.
    assert all(abs(r.buyers_estimate - r.n) <= 1 + 5 * approx.BUYERS_RSD * r.n for r in found)


def test_price_quantiles_have_the_right_rank(spark):
    lines, products = _tables(spark)
    prices = lines.where("status = 'Created' and price is not null").join(
        products, F.col("product_id") == F.col("productid")
    ).select("categoryname", "price")
    found = approx.approx_price_quantiles(lines, products)
    ranks = prices.alias("p").join(found.alias("q"), F.expr("p.categoryname <=> q.categoryname")).groupBy(
        "q.categoryname", "lines"
    ).agg(
        F.count("*").alias("n"),
        *[F.count_if(F.expr(f"price {op} {q}_price")).alias(f"{q}_{name}")
          for q in ("p50", "p90") for op, name in (("<", "below"), ("<=", "upto"))],
    ).collect()
    assert ranks
    for r in ranks:
        assert r.lines == r.n
        error = 1 + r.n / approx.QUANTILE_ACCURACY
        assert r.p50_below - error <= 0.5 * r.n <= r.p50_upto + error
        assert r.p90_below - error <= 0.9 * r.n <= r.p90_upto + error


def test_forecast_beats_the_mean_of_the_last_week(spark):
    lines, products = _tables(spark)
    daily = forecast.daily_units(lines, products).persist()
    last = daily.agg(F.max("date")).first()[0]
    ours = plain = 0.0
    for weeks in range(1, 7):
        as_of = last - datetime.timedelta(days=1 + 7 * weeks)
        week = daily.where(F.col("date").between(as_of - datetime.timedelta(days=6), as_of))
        mean = week.groupBy("product_id").agg((F.sum("units") / 7).alias("mean"))
        compared = (
            forecast.demand_forecast(lines, products, as_of=as_of)
            .join(mean, "product_id", "left")
            .join(daily.withColumnRenamed("date", "forecast_date"), ["product_id", "forecast_date"], "left")
            .na.fill(0, ["mean", "units"])
        )
        row = compared.agg(
            F.sum(F.pow(F.col("forecast_units") - F.col("units"), 2)),
            F.sum(F.pow(F.col("mean") - F.col("units"), 2)),
        ).first()
        ours, plain = ours + row[0], plain + row[1]
    daily.unpersist()
    assert ours < plain


def test_products_first_sold_on_the_latest_day_have_a_forecast(spark):
    lines = spark.createDataFrame(
        [("old", f"2023-01-{day:02}T09:00:00", "Created") for day in range(1, 11)]
        + [("new", "2023-01-10T09:00:00", "Created")] * 3,
        "product_id string, order_date string, status string",
    )
    products = spark.createDataFrame([("old",), ("new",)], "productid string")
    found = forecast.demand_forecast(lines, products).collect()
    days = [datetime.date(2023, 1, day) for day in range(10, 17)]
    for product in ("old", "new"):
        assert sorted(r.forecast_date for r in found if r.product_id == product) == days
    assert all(r.forecast_units > 0 for r in found)
    earlier = forecast.demand_forecast(lines, products, as_of=datetime.date(2023, 1, 9)).collect()
    assert {r.product_id for r in earlier} == {"old"}
    # The open day of a product with a history stays out of its forecast.
    old = lambda rows: {r.forecast_date: r.forecast_units for r in rows if r.product_id == "old"}
    # Sums of fractions depend on the order of the rows in their last digits.
    assert old(found) == pytest.approx(old(earlier), rel=1e-12)


def test_distinct_buyers_of_few_are_exact(spark):
    rows = spark.range(201).selectExpr("id AS n", "explode(sequence(0, id)) AS buyer", "explode(array(1, 2)) AS copy")
    lines = rows.selectExpr(
        "concat('p', n) AS product_id", "if(buyer = 0, '', concat('c', n, '-', buyer)) AS customer_id", "'Created' AS status"
    )
    products = spark.range(201).selectExpr("concat('p', id) AS productid")
    found = approx.approx_distinct_buyers(lines, products).collect()
    assert {r.product_id: r.buyers_estimate for r in found} == {f"p{n}": n + 1 for n in range(201)}
