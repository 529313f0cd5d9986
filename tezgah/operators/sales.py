"""Per-product sales figures: net and gross sales, recent daily average, top location.

All figures are defined over the catalogue-joined lines (see :mod:`tezgah.operators.enrich`).
Each figure groups the order lines by just the keys that it needs, with partial
aggregation before the shuffle, and reads only the Created lines where the others don't
count.  The catalogue is joined afterwards, to multiply by the number of catalogue rows
per key.  Multiplying by a constant per product leaves rankings (latest days, top
location) unchanged and scales counts, sums and the average exactly as the duplicated
lines would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tezgah import schemas
from tezgah.functions import dates
from tezgah.functions import status as st
from tezgah.operators.catalogue import ENRICH_ORDERS_AS_OF_SQL, enrich_orders_as_of
from tezgah.operators.enrich import with_copies

DEFAULT_DAYS = 5


def _created(order_lines: DataFrame) -> DataFrame:
    return order_lines.where(F.col("product_id").isNotNull() & st.is_created())


def _scaled(col, copies: str = "copies"):
    return col * F.col(copies)


def net_sales(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per joined product: Created units and money minus Cancelled and Returned ones.

    Units count lines; a null price counts as a unit and adds no money.  Net money is
    null when any of the three status totals is null.  Net figures can be negative,
    as cancellations and returns are not matched to sales.
    """
    return net_and_gross(order_lines, products).select(
        "product_id", "net_sales_amount", "net_sales_price"
    )


def gross_sales(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per joined product: number of Created lines and their money (0 and 0.0 if none)."""
    return net_and_gross(order_lines, products).select(
        "product_id", "gross_sales_amount", "gross_sales_price"
    )


def net_and_gross(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Net and gross units and money per joined product, from one aggregation."""
    lines = order_lines.where(F.col("product_id").isNotNull())
    totals = lines.groupBy("product_id").agg(*st.status_measures())
    return with_copies(totals, products).select(
        "product_id",
        _scaled(st.net_units()).alias("net_sales_amount"),
        st.money_total(_scaled(st.net_money())).alias("net_sales_price"),
        _scaled(F.col("created_units")).alias("gross_sales_amount"),
        st.money_total(_scaled(F.col("created_money"))).alias("gross_sales_price"),
    )


def _daily_created(order_lines: DataFrame) -> DataFrame:
    """Created lines per ``(product_id, day)`` on dated lines.

    ``day`` is the first ten characters of ``order_date``.
    """
    return (
        _created(order_lines)
        .where(F.col("order_date").isNotNull())
        .groupBy("product_id", dates.day_of().alias("day"))
        .agg(F.count(F.lit(1)).alias("units"))
    )


def _created_by_location(order_lines: DataFrame) -> DataFrame:
    return _created(order_lines).groupBy("product_id", "location").agg(F.count(F.lit(1)).alias("n"))


def _latest_days(daily: DataFrame, days: int) -> DataFrame:
    latest_first = Window.partitionBy("product_id").orderBy(F.col("day").desc())
    return (
        daily.withColumn("_tz_rank", F.row_number().over(latest_first))
        .where(F.col("_tz_rank") <= days)
        .drop("_tz_rank")
    )


def _recent_averages(order_lines: DataFrame, days: int) -> DataFrame:
    return (
        _latest_days(_daily_created(order_lines), days)
        .groupBy("product_id")
        .agg((F.sum("units") / F.count(F.lit(1))).alias("_tz_avg"))
    )


def _top_locations(order_lines: DataFrame) -> DataFrame:
    best_first = Window.partitionBy("product_id").orderBy(
        F.col("n").desc(), F.col("location").asc_nulls_last()
    )
    return (
        _created_by_location(order_lines)
        .withColumn("_tz_rank", F.row_number().over(best_first))
        .where(F.col("_tz_rank") == 1)
        .select("product_id", F.col("location").alias("top_selling_location"))
    )


def last_selling_days(
    order_lines: DataFrame, products: DataFrame, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Per joined product, its ``days`` latest distinct selling days, as
    ``(product_id, selected_date)``; a selling day is a day with a Created line."""
    daily = _daily_created(order_lines)
    latest = _latest_days(daily, days)
    return with_copies(latest, products).select(
        "product_id", F.col("day").alias("selected_date")
    )


def recent_sales_average(
    order_lines: DataFrame, products: DataFrame, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Per joined product, Created lines per day over its ``days`` latest selling days.

    Only selling days count, so the mean is over at most ``days`` days and is at least 1.
    Lines with a null order date are ignored.
    """
    averages = _recent_averages(order_lines, days)
    return with_copies(averages, products).select(
        "product_id", _scaled(F.col("_tz_avg")).alias(schemas.average_column(days))
    )


def product_location_counts(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Created lines per joined ``(product_id, location)``; null is a location of its own."""
    return with_copies(_created_by_location(order_lines), products).select(
        "product_id", "location", _scaled(F.col("n")).alias("created_lines")
    )


def top_selling_location(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per joined product with a Created line, the location with the most Created lines.

    Null is a location and can win; ties go to the smallest location, null last.
    """
    top = _top_locations(order_lines)
    return with_copies(top, products).select("product_id", "top_selling_location")


# grouping_id() of the three grouping sets over (product_id, day, location).
_BY_PRODUCT = 3
_BY_DAY = 1
_BY_LOCATION = 2


def product_figures(order_lines: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per product id (before the catalogue join): the six status totals, the recent
    daily average (null without a dated Created line) and the top location with a flag
    telling whether the product has a Created line at all.

    One scan of the order lines feeds one aggregation over three grouping sets --
    per product, per (product, day) and per (product, location) -- with partial
    aggregation before its shuffle.  One window pass ranks days and locations within
    each product, and a last aggregation folds the three kinds of rows into one row
    per product.  No branch of the plan reads the fact table twice.
    """
    return figures_of(figure_totals(order_lines), days)


#: What the rows of :func:`figure_totals` are about; everything else in them adds up.
FIGURE_KEYS = ("product_id", "day", "location", "_tz_set")


def figure_totals(order_lines: DataFrame) -> DataFrame:
    """Status totals per product, per product and day, and per product and location.

    Totals of separate sets of lines can be added up by :data:`FIGURE_KEYS`.
    """
    return (
        order_lines.where(F.col("product_id").isNotNull())
        .withColumn("day", dates.day_of())
        .groupingSets(
            [["product_id"], ["product_id", "day"], ["product_id", "location"]],
            "product_id",
            "day",
            "location",
        )
        .agg(*st.status_measures(), F.grouping_id().alias("_tz_set"))
    )


def figures_of(totals: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """The figures of :func:`product_figures` from its totals."""
    kind = F.col("_tz_set")
    useful = (
        (kind == _BY_PRODUCT)
        | ((kind == _BY_DAY) & F.col("day").isNotNull() & (F.col("created_units") > 0))
        | ((kind == _BY_LOCATION) & (F.col("created_units") > 0))
    )
    per_set = Window.partitionBy("product_id", "_tz_set")
    ranked = (
        totals.where(useful)
        .withColumn("_tz_day_rank", F.row_number().over(per_set.orderBy(F.col("day").desc())))
        .withColumn(
            "_tz_location_rank",
            F.row_number().over(
                per_set.orderBy(F.col("created_units").desc(), F.col("location").asc_nulls_last())
            ),
        )
    )
    recent = (kind == _BY_DAY) & (F.col("_tz_day_rank") <= days)
    top = (kind == _BY_LOCATION) & (F.col("_tz_location_rank") == 1)
    by_product = [
        F.max(F.when(kind == _BY_PRODUCT, F.col(c))).alias(c)
        for c in (
            "created_units",
            "cancelled_units",
            "returned_units",
            "created_money",
            "cancelled_money",
            "returned_money",
        )
    ]
    return ranked.groupBy("product_id").agg(
        *by_product,
        (
            F.sum(F.when(recent, F.col("created_units")))
            / F.count(F.when(recent, F.lit(1)))
        ).alias("_tz_avg"),
        F.max(F.when(top, F.struct(F.col("location").alias("v")))).alias("_tz_top"),
    ).select(
        "product_id",
        *[
            F.col(c)
            for c in (
                "created_units",
                "cancelled_units",
                "returned_units",
                "created_money",
                "cancelled_money",
                "returned_money",
                "_tz_avg",
            )
        ],
        F.col("_tz_top.v").alias("top_selling_location"),
        F.col("_tz_top").isNotNull().alias("_tz_sold"),
    )


def _summary_columns(days: int) -> list:
    return [
        "product_id",
        _scaled(st.net_units()).alias("net_sales_amount"),
        st.money_total(_scaled(st.net_money())).alias("net_sales_price"),
        _scaled(F.col("created_units")).alias("gross_sales_amount"),
        st.money_total(_scaled(F.col("created_money"))).alias("gross_sales_price"),
        _scaled(F.col("_tz_avg")).alias(schemas.average_column(days)),
        "top_selling_location",
    ]


def product_summary(
    order_lines: DataFrame, products: DataFrame, days: int = DEFAULT_DAYS
) -> DataFrame:
    """One row per product sold (a joined Created line with a non-null date): net and
    gross sales, recent daily average and top selling location.

    All four figures come from :func:`product_figures`, one pass over the order lines;
    the catalogue joins the per-product result only.
    """
    return summary_of(figure_totals(order_lines), products, days)


def summary_of(totals: DataFrame, products: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """The product summary from the totals of :func:`figure_totals`."""
    figures = figures_of(totals, days).where(F.col("_tz_avg").isNotNull() & F.col("_tz_sold"))
    return with_copies(figures, products).select(*_summary_columns(days))


def full_product_summary(
    order_lines: DataFrame, products: DataFrame, days: int = DEFAULT_DAYS
) -> DataFrame:
    """The summary for every distinct catalogue key, including products never sold.

    Without joined lines a product gets 0 units and 0.0 money; without a dated Created
    line a null average; without a Created line a null location.
    """
    figures = product_figures(order_lines, days)
    keys = (
        products.where(F.col("productid").isNotNull())
        .groupBy(F.col("productid").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    combined = keys.join(figures, "product_id", "left")
    sold = F.col("created_units").isNotNull()
    return combined.select(
        "product_id",
        F.coalesce(_scaled(st.net_units()), F.lit(0).cast("long")).alias("net_sales_amount"),
        F.when(sold, st.money_total(_scaled(st.net_money()))).otherwise(F.lit(0.0)).alias(
            "net_sales_price"
        ),
        F.coalesce(_scaled(F.col("created_units")), F.lit(0).cast("long")).alias(
            "gross_sales_amount"
        ),
        F.when(sold, st.money_total(_scaled(F.col("created_money")))).otherwise(F.lit(0.0)).alias(
            "gross_sales_price"
        ),
        _scaled(F.col("_tz_avg")).alias(schemas.average_column(days)),
        "top_selling_location",
    )


def product_report(
    order_lines: DataFrame, products: DataFrame, days: int = DEFAULT_DAYS
) -> DataFrame:
    """The product summary with brand, category and name; one row per catalogue row."""
    summary = product_summary(order_lines, products, days)
    catalogue = products.select("productid", *schemas.CATALOGUE_ATTRIBUTES)
    return summary.join(catalogue, summary["product_id"] == catalogue["productid"]).drop(
        "productid"
    )


def product_summary_as_of(
    order_lines: DataFrame, products: DataFrame, updates: DataFrame, days: int = DEFAULT_DAYS
) -> DataFrame:
    """The product summary split by the brand and category that were valid at each order.

    A product that changed its brand has a row for each, over the lines sold under it, so
    that brand reports stay right after the catalogue has moved on.  Lines are enriched as
    in :func:`tezgah.operators.catalogue.enrich_orders_as_of`.
    """
    parts = ("product_id", "brandname", "categoryname")
    lines = enrich_orders_as_of(order_lines, products, updates).withColumn("product_id", F.struct(*parts))
    figures = figures_of(figure_totals(lines), days).where("_tz_sold").withColumn("copies", F.lit(1).cast("long"))
    return figures.select(*_summary_columns(days)).select(
        *[F.col(f"product_id.{part}").alias(part) for part in parts],
        *[c for c in schemas.SUMMARY_COLUMNS if c != "product_id"],
    )


def summary_preview(summary: DataFrame, rows: int = 20) -> DataFrame:
    """The ``rows`` summary rows with the smallest product ids, as a job previews them."""
    return summary.orderBy(F.col("product_id").asc()).limit(rows)


# Expected-result SQL (DuckDB dialect) stating each figure over the tables ``order_lines`` and
# ``products``; the tests compare the Spark plans with it.
JOINED_LINES_SQL = """
SELECT o.*, p.brandname, p.categoryname, p.productname
FROM order_lines o JOIN products p ON o.product_id = p.productid
"""

NET_SALES_SQL = f"""
WITH j AS ({JOINED_LINES_SQL})
SELECT product_id,
       count(*) FILTER (WHERE status = 'Created')
         - count(*) FILTER (WHERE status IN ('Cancelled', 'Returned')) AS net_sales_amount,
       round(sum(CASE WHEN status = 'Created' THEN price ELSE 0 END)
         - (sum(CASE WHEN status = 'Cancelled' THEN price ELSE 0 END)
            + sum(CASE WHEN status = 'Returned' THEN price ELSE 0 END)), 6) AS net_sales_price
FROM j GROUP BY product_id
"""

GROSS_SALES_SQL = f"""
WITH j AS ({JOINED_LINES_SQL})
SELECT product_id, count(*) FILTER (WHERE status = 'Created') AS gross_sales_amount,
       round(sum(CASE WHEN status = 'Created' THEN price ELSE 0 END), 6) AS gross_sales_price
FROM j GROUP BY product_id
"""

LAST_SELLING_DAYS_SQL = f"""
WITH j AS ({JOINED_LINES_SQL}),
d AS (SELECT DISTINCT product_id, substring(order_date, 1, 10) AS selected_date
      FROM j WHERE status = 'Created' AND order_date IS NOT NULL)
SELECT product_id, selected_date FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY selected_date DESC) AS rn FROM d)
WHERE rn <= 5
"""

RECENT_SALES_AVERAGE_SQL = f"""
WITH j AS ({JOINED_LINES_SQL}),
d AS (SELECT product_id, substring(order_date, 1, 10) AS day, count(*) AS n
      FROM j WHERE status = 'Created' AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT product_id, CAST(sum(n) AS DOUBLE) / count(*) AS average_sales_amount_of_last_5_selling_days
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day DESC) AS rn FROM d)
WHERE rn <= 5 GROUP BY product_id
"""

TOP_SELLING_LOCATION_SQL = f"""
WITH j AS ({JOINED_LINES_SQL})
SELECT product_id, location AS top_selling_location FROM (
  SELECT product_id, location, row_number() OVER (
           PARTITION BY product_id ORDER BY count(*) DESC, location ASC NULLS LAST) AS rn
  FROM j WHERE status = 'Created' GROUP BY product_id, location)
WHERE rn = 1
"""

PRODUCT_SUMMARY_SQL = f"""
SELECT * FROM ({NET_SALES_SQL}) n
JOIN ({GROSS_SALES_SQL}) g USING (product_id)
JOIN ({RECENT_SALES_AVERAGE_SQL}) a USING (product_id)
JOIN ({TOP_SELLING_LOCATION_SQL}) t USING (product_id)
"""

PRODUCT_LOCATION_COUNTS_SQL = f"""
WITH j AS ({JOINED_LINES_SQL})
SELECT product_id, location, count(*) AS created_lines
FROM j WHERE status = 'Created' GROUP BY product_id, location
"""

FULL_PRODUCT_SUMMARY_SQL = f"""
WITH k AS (SELECT DISTINCT productid AS product_id FROM products WHERE productid IS NOT NULL)
SELECT k.product_id,
       coalesce(n.net_sales_amount, 0) AS net_sales_amount,
       CASE WHEN n.product_id IS NULL THEN 0.0 ELSE n.net_sales_price END AS net_sales_price,
       coalesce(g.gross_sales_amount, 0) AS gross_sales_amount,
       CASE WHEN g.product_id IS NULL THEN 0.0 ELSE g.gross_sales_price END AS gross_sales_price,
       a.average_sales_amount_of_last_5_selling_days,
       t.top_selling_location
FROM k
LEFT JOIN ({NET_SALES_SQL}) n USING (product_id)
LEFT JOIN ({GROSS_SALES_SQL}) g USING (product_id)
LEFT JOIN ({RECENT_SALES_AVERAGE_SQL}) a USING (product_id)
LEFT JOIN ({TOP_SELLING_LOCATION_SQL}) t USING (product_id)
"""

PRODUCT_REPORT_SQL = f"""
SELECT s.*, p.brandname, p.categoryname, p.productname
FROM ({PRODUCT_SUMMARY_SQL}) s JOIN products p ON s.product_id = p.productid
"""

SUMMARY_PREVIEW_SQL = f"""
SELECT * FROM ({PRODUCT_SUMMARY_SQL}) ORDER BY product_id LIMIT 20
"""

PRODUCT_SUMMARY_AS_OF_SQL = f"""
WITH j AS ({ENRICH_ORDERS_AS_OF_SQL}),
t AS (SELECT product_id, brandname, categoryname,
             count(*) FILTER (WHERE status = 'Created') AS created,
             count(*) FILTER (WHERE status IN ('Cancelled', 'Returned')) AS reversed,
             sum(CASE WHEN status = 'Created' THEN price ELSE 0 END) AS created_money,
             sum(CASE WHEN status = 'Cancelled' THEN price ELSE 0 END)
               + sum(CASE WHEN status = 'Returned' THEN price ELSE 0 END) AS reversed_money
      FROM j GROUP BY 1, 2, 3),
d AS (SELECT product_id, brandname, categoryname, avg(n) AS average FROM (
        SELECT product_id, brandname, categoryname, substring(order_date, 1, 10) AS day, count(*) AS n,
               row_number() OVER (PARTITION BY product_id, brandname, categoryname ORDER BY substring(order_date, 1, 10) DESC) AS rn
        FROM j WHERE status = 'Created' GROUP BY 1, 2, 3, 4) WHERE rn <= 5 GROUP BY 1, 2, 3),
l AS (SELECT product_id, brandname, categoryname, location FROM (
        SELECT product_id, brandname, categoryname, location, row_number() OVER (
                 PARTITION BY product_id, brandname, categoryname ORDER BY count(*) DESC, location ASC NULLS LAST) AS rn
        FROM j WHERE status = 'Created' GROUP BY 1, 2, 3, 4) WHERE rn = 1)
SELECT t.product_id, t.brandname, t.categoryname, created - reversed AS net_sales_amount,
       round(created_money - reversed_money, 6) AS net_sales_price, created AS gross_sales_amount,
       round(created_money, 6) AS gross_sales_price, average AS average_sales_amount_of_last_5_selling_days,
       location AS top_selling_location
FROM t JOIN d ON t.product_id = d.product_id AND t.brandname IS NOT DISTINCT FROM d.brandname
           AND t.categoryname IS NOT DISTINCT FROM d.categoryname
       JOIN l ON t.product_id = l.product_id AND t.brandname IS NOT DISTINCT FROM l.brandname
           AND t.categoryname IS NOT DISTINCT FROM l.categoryname
"""
