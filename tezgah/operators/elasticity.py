"""How strongly weekly units of a product react to its price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tezgah.functions import dates
from tezgah.functions import status as st
from tezgah.operators.enrich import in_catalogue


def weekly_prices(order_lines: DataFrame) -> DataFrame:
    """``(product_id, week, units, price)``: Created lines per week and their median price.

    The median is the lowest price that at least half of the lines do not exceed.  It comes
    from the number of lines at each price, so the busiest product of a week costs one row
    for each of its prices, not one for each line.
    """
    priced = order_lines.where(st.is_created() & F.col("product_id").isNotNull() & (F.col("price") > 0) & dates.valid_day())
    week = F.date_trunc("week", F.to_date(dates.day_of())).cast("date").alias("week")
    per_price = priced.groupBy("product_id", week, "price").agg(F.count(F.lit(1)).alias("units"))
    by_week = Window.partitionBy("product_id", "week")
    up_to = by_week.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_price.withColumns({
        "up_to": F.sum("units").over(up_to), "in_week": F.sum("units").over(by_week)
    })
    half = F.when(2 * F.col("up_to") >= F.col("in_week"), F.col("price"))
    return running.groupBy("product_id", "week").agg(F.max("in_week").alias("units"), F.min(half).alias("price"))


def price_elasticity(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product: weeks with sales, and the slope of ln(units) on ln(price).

    A slope of -2 says that a price 1% higher went with about 2% fewer units.  It is null if
    the weekly price never changed.  Weeks without sales are left out.  A key that occurs on
    several catalogue rows multiplies all its weeks alike, which changes neither column, so
    lines are only checked against the catalogue and not joined to it.
    """
    weekly = in_catalogue(weekly_prices(order_lines), products)
    slope = F.regr_slope(F.log("units"), F.log("price"))
    return weekly.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.when(F.min("price") < F.max("price"), slope).alias("elasticity"),
    )


# Expected-result SQL (DuckDB dialect) over ``order_lines`` and ``products``.
PRICE_ELASTICITY_SQL = r"""
WITH j AS (SELECT product_id, price, date_trunc('week', CAST(substring(order_date, 1, 10) AS DATE)) AS week
           FROM order_lines o JOIN products p ON o.product_id = p.productid
           WHERE status = 'Created' AND price > 0
             AND regexp_full_match(substring(order_date, 1, 10), '\d{4}-\d{2}-\d{2}')
             AND try_cast(substring(order_date, 1, 10) AS DATE) IS NOT NULL),
w AS (SELECT product_id, week, count(*) AS units, quantile_disc(price, 0.5) AS price FROM j GROUP BY ALL)
SELECT product_id, count(*) AS weeks,
       CASE WHEN min(price) < max(price) THEN regr_slope(ln(units), ln(price)) END AS elasticity
FROM w GROUP BY product_id
"""
