"""Marketplace reports: sales by brand, category, location, seller and day, rankings,
status breakdowns and rates.

Catalogue-joined reports aggregate the order lines per product first (with partial
aggregation before the shuffle) and join the catalogue to that per-product table: a
catalogue row contributes its product's totals once, which is exactly what joining
every line to every matching row would sum to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tezgah import schemas
from tezgah.functions import dates
from tezgah.functions import status as st
from tezgah.operators.enrich import with_copies

DEFAULT_TOP_K = 10

_MEASURES = (
    "created_units",
    "cancelled_units",
    "returned_units",
    "created_money",
    "cancelled_money",
    "returned_money",
)


def _money_or_zero(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0.0))


def _sales_columns() -> list:
    """Gross and net units and money, money summing non-null prices (0 if none)."""
    return [
        F.col("created_units").alias("gross_units"),
        st.money_total(_money_or_zero("created_money")).alias("gross_money"),
        (F.col("created_units") - F.col("cancelled_units") - F.col("returned_units")).alias(
            "net_units"
        ),
        st.money_total(
            _money_or_zero("created_money")
            - _money_or_zero("cancelled_money")
            - _money_or_zero("returned_money")
        ).alias("net_money"),
    ]


def _sum_measures() -> list:
    return [F.sum(c).alias(c) for c in _MEASURES]


def _per_product(order_lines: DataFrame) -> DataFrame:
    return (
        order_lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(*st.status_measures())
    )


def _sales_by_attribute(order_lines: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    per_product = _per_product(order_lines)
    catalogue = products.where(F.col("productid").isNotNull()).select("productid", attribute)
    joined = per_product.join(catalogue, per_product["product_id"] == catalogue["productid"])
    return joined.groupBy(attribute).agg(*_sum_measures()).select(attribute, *_sales_columns())


def brand_sales(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per brand (null is one brand): gross and net units and money of joined lines."""
    return _sales_by_attribute(order_lines, products, "brandname")


def category_sales(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per category path (null is one group): gross and net units and money of joined lines."""
    return _sales_by_attribute(order_lines, products, "categoryname")


def location_sales(order_lines: DataFrame) -> DataFrame:
    """Per location over all order lines, no catalogue join; null is one location."""
    return location_figures(location_totals(order_lines))


def location_totals(order_lines: DataFrame) -> DataFrame:
    """Status totals per location; those of separate sets of lines can be added up."""
    return order_lines.groupBy("location").agg(*st.status_measures())


def location_figures(totals: DataFrame) -> DataFrame:
    return totals.select("location", *_sales_columns())


def seller_sales(order_lines: DataFrame) -> DataFrame:
    """Per seller over all order lines: gross and net units and money, and the number of
    distinct products among the seller's Created lines."""
    per_pair = order_lines.groupBy("seller_id", "product_id").agg(*st.status_measures())
    return per_pair.groupBy("seller_id").agg(
        *_sum_measures(),
        F.count_if((F.col("created_units") > 0) & F.col("product_id").isNotNull()).alias(
            "products"
        ),
    ).select("seller_id", *_sales_columns(), "products")


def _top_k(counts: DataFrame, group: str, k: int) -> DataFrame:
    ranking = Window.partitionBy(group).orderBy(
        F.col("created_lines").desc(), F.col("product_id").asc()
    )
    return (
        counts.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select(group, "rank", "product_id", "created_lines")
    )


def top_products_per_location(order_lines: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Per location, the ``k`` products with the most Created lines (ties by product id)."""
    counts = (
        order_lines.where(st.is_created() & F.col("product_id").isNotNull())
        .groupBy("location", "product_id")
        .agg(F.count(F.lit(1)).alias("created_lines"))
    )
    return _top_k(counts, "location", k)


def top_products_per_category(
    order_lines: DataFrame, products: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Per category, the ``k`` catalogue products with the most joined Created lines."""
    per_product = (
        order_lines.where(st.is_created() & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    catalogue = products.where(F.col("productid").isNotNull()).select("productid", "categoryname")
    counts = (
        per_product.join(catalogue, per_product["product_id"] == catalogue["productid"])
        .groupBy("categoryname", "product_id")
        .agg(F.sum("n").alias("created_lines"))
    )
    return _top_k(counts, "categoryname", k)


def daily_net_sales(order_lines: DataFrame) -> DataFrame:
    """Per day (first ten characters of the order date), marketplace-wide status counts
    and net units and money; lines without an order date are left out."""
    return (
        order_lines.where(F.col("order_date").isNotNull())
        .groupBy(dates.day_of().alias("day"))
        .agg(*st.status_measures())
        .select(
            "day",
            F.col("created_units").alias("created"),
            F.col("cancelled_units").alias("cancelled"),
            F.col("returned_units").alias("returned"),
            (F.col("created_units") - F.col("cancelled_units") - F.col("returned_units")).alias(
                "net_units"
            ),
            st.money_total(
                _money_or_zero("created_money")
                - _money_or_zero("cancelled_money")
                - _money_or_zero("returned_money")
            ).alias("net_money"),
        )
    )


def cancellation_return_rates(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per joined product: created, cancelled and returned lines and the cancel and return
    rates against created lines (null without created lines; can exceed 1)."""
    per_product = with_copies(_per_product(order_lines), products)
    created = F.col("created_units") * F.col("copies")
    cancelled = F.col("cancelled_units") * F.col("copies")
    returned = F.col("returned_units") * F.col("copies")
    return per_product.select(
        "product_id",
        created.alias("created"),
        cancelled.alias("cancelled"),
        returned.alias("returned"),
        F.when(created > 0, cancelled / created).alias("cancel_rate"),
        F.when(created > 0, returned / created).alias("return_rate"),
    )


def seller_cancellation_rates(order_lines: DataFrame) -> DataFrame:
    """Per seller over all order lines (null is one seller): created, cancelled and
    returned lines and the cancel and return rates against created lines (null without
    created lines), to spot sellers whose orders are often cancelled or sent back."""
    per_seller = order_lines.groupBy("seller_id").agg(*st.status_measures()[:3])
    created = F.col("created_units")
    return per_seller.select(
        "seller_id",
        created.alias("created"),
        F.col("cancelled_units").alias("cancelled"),
        F.col("returned_units").alias("returned"),
        F.when(created > 0, F.col("cancelled_units") / created).alias("cancel_rate"),
        F.when(created > 0, F.col("returned_units") / created).alias("return_rate"),
    )


def daily_product_sales(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per joined product and day: Created units and money (null if no price)."""
    return daily_figures(daily_totals(order_lines), products)


def daily_totals(order_lines: DataFrame) -> DataFrame:
    """Created units and money per product and day, before the catalogue join.

    Totals of separate sets of lines can be added up.
    """
    return (
        order_lines.where(
            st.is_created() & F.col("product_id").isNotNull() & F.col("order_date").isNotNull()
        )
        .groupBy("product_id", dates.day_of().alias("day"))
        .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("money"))
    )


def daily_figures(totals: DataFrame, products: DataFrame) -> DataFrame:
    return with_copies(totals, products).select(
        "product_id",
        "day",
        (F.col("units") * F.col("copies")).alias("units"),
        st.money_total(F.col("money") * F.col("copies")).alias("money"),
    )


def product_status_counts(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per joined product and raw status value (null included): lines and money."""
    counts = (
        order_lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "status")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("money"))
    )
    return with_copies(counts, products).select(
        "product_id",
        "status",
        (F.col("lines") * F.col("copies")).alias("lines"),
        st.money_total(F.col("money") * F.col("copies")).alias("money"),
    )


def _sales_sql(group: str, source: str) -> str:
    return f"""
SELECT {group},
       count(*) FILTER (WHERE status = 'Created') AS gross_units,
       round(coalesce(sum(price) FILTER (WHERE status = 'Created'), 0), 6) AS gross_money,
       count(*) FILTER (WHERE status = 'Created')
         - count(*) FILTER (WHERE status = 'Cancelled')
         - count(*) FILTER (WHERE status = 'Returned') AS net_units,
       round(coalesce(sum(price) FILTER (WHERE status = 'Created'), 0)
         - coalesce(sum(price) FILTER (WHERE status = 'Cancelled'), 0)
         - coalesce(sum(price) FILTER (WHERE status = 'Returned'), 0), 6) AS net_money
FROM {source} GROUP BY {group}"""


_JOINED = "(SELECT o.*, p.brandname, p.categoryname FROM order_lines o JOIN products p ON o.product_id = p.productid)"

# Expected-result SQL (DuckDB dialect) over the tables ``order_lines`` and ``products``.
BRAND_SALES_SQL = _sales_sql("brandname", _JOINED)
CATEGORY_SALES_SQL = _sales_sql("categoryname", _JOINED)
LOCATION_SALES_SQL = _sales_sql("location", "order_lines")

SELLER_SALES_SQL = """
SELECT s.*, coalesce(c.products, 0) AS products
FROM (""" + _sales_sql("seller_id", "order_lines") + """) s
LEFT JOIN (SELECT seller_id, count(DISTINCT product_id) AS products FROM order_lines
           WHERE status = 'Created' GROUP BY seller_id) c
  ON s.seller_id IS NOT DISTINCT FROM c.seller_id
"""

TOP_PRODUCTS_PER_LOCATION_SQL = """
SELECT location, CAST(rank AS INTEGER) AS rank, product_id, created_lines FROM (
  SELECT location, product_id, count(*) AS created_lines,
         row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, product_id) AS rank
  FROM order_lines WHERE status = 'Created' AND product_id IS NOT NULL
  GROUP BY location, product_id)
WHERE rank <= 10
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT categoryname, CAST(rank AS INTEGER) AS rank, product_id, created_lines FROM (
  SELECT categoryname, product_id, count(*) AS created_lines,
         row_number() OVER (PARTITION BY categoryname ORDER BY count(*) DESC, product_id) AS rank
  FROM {_JOINED} WHERE status = 'Created'
  GROUP BY categoryname, product_id)
WHERE rank <= 10
"""

DAILY_NET_SALES_SQL = """
SELECT substring(order_date, 1, 10) AS day,
       count(*) FILTER (WHERE status = 'Created') AS created,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'Returned') AS returned,
       count(*) FILTER (WHERE status = 'Created') - count(*) FILTER (WHERE status = 'Cancelled')
         - count(*) FILTER (WHERE status = 'Returned') AS net_units,
       round(coalesce(sum(price) FILTER (WHERE status = 'Created'), 0)
         - coalesce(sum(price) FILTER (WHERE status = 'Cancelled'), 0)
         - coalesce(sum(price) FILTER (WHERE status = 'Returned'), 0), 6) AS net_money
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1
"""

CANCELLATION_RETURN_RATES_SQL = f"""
SELECT product_id, created, cancelled, returned,
       CASE WHEN created > 0 THEN cancelled / created END AS cancel_rate,
       CASE WHEN created > 0 THEN returned / created END AS return_rate
FROM (SELECT product_id,
             count(*) FILTER (WHERE status = 'Created') AS created,
             count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
             count(*) FILTER (WHERE status = 'Returned') AS returned
      FROM {_JOINED} GROUP BY product_id)
"""

DAILY_PRODUCT_SALES_SQL = f"""
SELECT product_id, substring(order_date, 1, 10) AS day, count(*) AS units, round(sum(price), 6) AS money
FROM {_JOINED} WHERE status = 'Created' AND order_date IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_STATUS_COUNTS_SQL = f"""
SELECT product_id, status, count(*) AS lines, round(sum(price), 6) AS money
FROM {_JOINED} GROUP BY 1, 2
"""

SELLER_CANCELLATION_RATES_SQL = """
SELECT seller_id, created, cancelled, returned,
       CASE WHEN created > 0 THEN cancelled / created END AS cancel_rate,
       CASE WHEN created > 0 THEN returned / created END AS return_rate
FROM (SELECT seller_id,
             count(*) FILTER (WHERE status = 'Created') AS created,
             count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
             count(*) FILTER (WHERE status = 'Returned') AS returned
      FROM order_lines GROUP BY seller_id)
"""
