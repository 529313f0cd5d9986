"""Price histories: each product's Created lines compared with the line before.

A product's Created lines (catalogue-joined) are ordered by ``order_date``, then
``order_id``, then ``price``, ascending with nulls first, compared as text.  Lines tied on
all three are interchangeable, since they also share the price.  A line's change is
``rise`` or ``fall`` against the previous line's price and ``no_change`` otherwise (first
line, equal price, null price or a null price before it).

The previous line is found with :func:`tezgah.operators.ordered.previous_value`, which
splits the history of a hot product into chunks of an hour, so that many tasks window it.

Duplicated catalogue keys repeat each line once per catalogue row.  The repeats sit
next to each other in the order with the same price, so only the first copy can be a
rise or fall; the extra copies are ``no_change``.  Rises and falls are therefore
kept by a semi-join, and only ``price_movements`` and the unit counts expand the copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.functions import status as st
from tezgah.operators.enrich import in_catalogue, with_copies
from tezgah.operators.ordered import mark_large, previous_value, running_count

RISE = "rise"
FALL = "fall"
NO_CHANGE = "no_change"

HISTORY_ORDER = ("order_date", "order_id", "price")

# Lengths of the prefixes that cut a history into chunks: 13 characters of
# ``yyyy-MM-ddTHH:mm:ss`` are one hour.  Lines without a date are cut by order id.
DATE_CHARS = 13
ORDER_ID_CHARS = 10


def history_chunk() -> Column:
    """A text that never decreases along the history order."""
    undated = F.concat(F.lit("0"), F.substring(F.coalesce("order_id", F.lit("")), 1, ORDER_ID_CHARS))
    return F.coalesce(F.concat(F.lit("1"), F.substring("order_date", 1, DATE_CHARS)), undated)


def change_label(price: str = "price", previous: str = "previous_price") -> Column:
    return (
        F.when(F.col(price) > F.col(previous), F.lit(RISE))
        .when(F.col(price) < F.col(previous), F.lit(FALL))
        .otherwise(F.lit(NO_CHANGE))
    )


def labelled_lines(lines: DataFrame, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Add ``previous_price`` and ``change`` to Created lines, history per ``keys``."""
    created = mark_large(lines.where(st.is_created()), keys, "_tz_cut")
    with_previous = previous_value(
        created,
        keys=keys,
        order=HISTORY_ORDER,
        value="price",
        chunk=history_chunk(),
        out="previous_price",
        cut="_tz_cut",
    )
    return with_previous.drop("_tz_cut").withColumn("change", change_label())


def _changes(
    order_lines: DataFrame, products: DataFrame, keys: tuple[str, ...] = ("product_id",)
) -> DataFrame:
    """The rises and falls.  The catalogue keeps or drops whole histories, so it joins only these."""
    labelled = labelled_lines(order_lines.where(st.is_created() & F.col("product_id").isNotNull()), keys)
    return in_catalogue(labelled.where(F.col("change") != F.lit(NO_CHANGE)), products)


def price_movements(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every joined Created line labelled ``rise``, ``fall`` or ``no_change``."""
    labelled = with_copies(labelled_lines(order_lines.where(st.is_created() & F.col("product_id").isNotNull())), products)
    copy_no = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_tz_copy")
    return labelled.select("product_id", "price", "order_date", "change", copy_no).select(
        "product_id",
        "price",
        "order_date",
        F.when(F.col("_tz_copy") == 1, F.col("change")).otherwise(F.lit(NO_CHANGE)).alias("change"),
    )


def price_changes(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Dated rises and falls of each product's price: new price and full order date."""
    return _changes(order_lines, products).select("product_id", "price", "order_date", "change")


def price_change_deltas(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each rise or fall with the previous price and the change in percent
    (null when the previous price is 0)."""
    pct = F.when(
        F.col("previous_price") != 0,
        (F.col("price") - F.col("previous_price")) / F.col("previous_price") * F.lit(100.0),
    )
    return _changes(order_lines, products).select(
        "product_id",
        "order_date",
        "previous_price",
        "price",
        "change",
        pct.alias("pct_change"),
    )


def price_change_counts(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product with a joined Created line: its Created lines, rises and falls."""
    labelled = labelled_lines(order_lines.where(st.is_created() & F.col("product_id").isNotNull()))
    counts = labelled.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("change") == F.lit(RISE)).alias("rises"),
        F.count_if(F.col("change") == F.lit(FALL)).alias("falls"),
    )
    return with_copies(counts, products).select(
        "product_id",
        (F.col("lines") * F.col("copies")).alias("created_lines"),
        "rises",
        "falls",
    )


def seller_price_changes(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rises and falls of each seller's price per product; a null seller is one seller."""
    return _changes(order_lines, products, ("product_id", "seller_id")).select(
        "product_id", "seller_id", "price", "order_date", "change"
    )


def brand_price_changes(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per brand and day (first ten characters of the order date, null for a null date):
    how many product price rises and falls happened.  A product counts once for each
    distinct brand its catalogue rows carry; a null brand is one brand."""
    changes = price_changes(order_lines, products)
    per_product_day = changes.groupBy("product_id", F.substring("order_date", 1, 10).alias("day")).agg(
        F.count_if(F.col("change") == F.lit(RISE)).alias("rises"),
        F.count_if(F.col("change") == F.lit(FALL)).alias("falls"),
    )
    brands = (
        products.where(F.col("productid").isNotNull()).select("productid", "brandname").distinct()
    )
    return (
        per_product_day.join(brands, per_product_day["product_id"] == brands["productid"])
        .groupBy("brandname", "day")
        .agg(F.sum("rises").alias("rises"), F.sum("falls").alias("falls"))
    )


def price_intervals(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, the maximal runs of consecutive priced Created lines at one price.

    ``period_no`` counts from 1 along the history; ``first_date`` and ``last_date`` are
    the order dates of the run's first and last line; ``lines`` counts joined lines.
    """
    lines = order_lines.where(
        st.is_created() & F.col("product_id").isNotNull() & F.col("price").isNotNull()
    )
    priced = with_copies(lines, products)
    with_previous = previous_value(
        priced,
        keys=("product_id",),
        order=HISTORY_ORDER,
        value="price",
        chunk=history_chunk(),
        out="previous_price",
    ).withColumn(
        "_tz_start",
        F.col("previous_price").isNull() | (F.col("price") != F.col("previous_price")),
    )
    numbered = running_count(
        with_previous,
        keys=("product_id",),
        order=HISTORY_ORDER,
        flag="_tz_start",
        chunk=history_chunk(),
        out="period_no",
    )
    return numbered.groupBy("product_id", F.col("period_no").cast("int").alias("period_no")).agg(
        F.first("price").alias("price"),
        F.when(
            F.count("order_date") == F.count(F.lit(1)), F.min("order_date")
        ).alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.sum("copies").alias("lines"),
    )


def product_price_range(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product with a joined Created line: lowest, highest and mean non-null price
    and the number of priced lines.  The mean divides the rounded money total by the
    count, so it does not depend on the order of addition either."""
    lines = order_lines.where(st.is_created() & F.col("product_id").isNotNull())
    ranges = lines.groupBy("product_id").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (st.money_total(F.sum("price")) / F.count("price")).alias("avg_price"),
        F.count("price").alias("priced"),
    )
    return with_copies(ranges, products).select(
        "product_id",
        "min_price",
        "max_price",
        "avg_price",
        (F.col("priced") * F.col("copies")).alias("priced_lines"),
    )


# Expected-result SQL (DuckDB dialect) over the tables ``order_lines`` and ``products``.
LABELLED_LINES_SQL = """
WITH j AS (SELECT o.* FROM order_lines o JOIN products p ON o.product_id = p.productid
           WHERE o.status = 'Created')
SELECT product_id, price, order_date, previous_price,
       CASE WHEN price > previous_price THEN 'rise' WHEN price < previous_price THEN 'fall'
            ELSE 'no_change' END AS change
FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY
        order_date ASC NULLS FIRST, order_id ASC NULLS FIRST, price ASC NULLS FIRST) AS previous_price
      FROM j)
"""

PRICE_MOVEMENTS_SQL = f"""
SELECT product_id, price, order_date, change FROM ({LABELLED_LINES_SQL})
"""

PRICE_CHANGES_SQL = f"""
SELECT product_id, price, order_date, change FROM ({LABELLED_LINES_SQL}) WHERE change <> 'no_change'
"""

PRICE_CHANGE_DELTAS_SQL = f"""
SELECT product_id, order_date, previous_price, price, change,
       CASE WHEN previous_price <> 0 THEN (price - previous_price) / previous_price * 100 END AS pct_change
FROM ({LABELLED_LINES_SQL}) WHERE change <> 'no_change'
"""

PRICE_CHANGE_COUNTS_SQL = f"""
SELECT product_id, count(*) AS created_lines,
       count(*) FILTER (WHERE change = 'rise') AS rises,
       count(*) FILTER (WHERE change = 'fall') AS falls
FROM ({PRICE_MOVEMENTS_SQL}) GROUP BY product_id
"""

SELLER_PRICE_CHANGES_SQL = """
WITH j AS (SELECT o.* FROM order_lines o JOIN products p ON o.product_id = p.productid
           WHERE o.status = 'Created'),
m AS (SELECT *, lag(price) OVER (PARTITION BY product_id, seller_id ORDER BY
        order_date ASC NULLS FIRST, order_id ASC NULLS FIRST, price ASC NULLS FIRST) AS prev FROM j)
SELECT product_id, seller_id, price, order_date,
       CASE WHEN price > prev THEN 'rise' ELSE 'fall' END AS change
FROM m WHERE price > prev OR price < prev
"""

PRICE_INTERVALS_SQL = """
WITH j AS (SELECT o.* FROM order_lines o JOIN products p ON o.product_id = p.productid
           WHERE o.status = 'Created' AND o.price IS NOT NULL),
m AS (SELECT *, lag(price) OVER w AS prev,
             row_number() OVER w AS pos
      FROM j WINDOW w AS (PARTITION BY product_id ORDER BY
        order_date ASC NULLS FIRST, order_id ASC NULLS FIRST, price ASC NULLS FIRST)),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR price <> prev THEN 1 ELSE 0 END)
                  OVER (PARTITION BY product_id ORDER BY pos) AS period_no FROM m)
SELECT product_id, CAST(period_no AS INTEGER) AS period_no, min(price) AS price,
       first(order_date ORDER BY pos) AS first_date, last(order_date ORDER BY pos) AS last_date,
       count(*) AS lines
FROM s GROUP BY product_id, period_no
"""

PRODUCT_PRICE_RANGE_SQL = """
WITH j AS (SELECT o.* FROM order_lines o JOIN products p ON o.product_id = p.productid
           WHERE o.status = 'Created')
SELECT product_id, min(price) AS min_price, max(price) AS max_price,
       round(sum(price), 6) / count(price) AS avg_price,
       count(price) AS priced_lines
FROM j GROUP BY product_id
"""

BRAND_PRICE_CHANGES_SQL = f"""
WITH c AS ({PRICE_CHANGES_SQL}),
b AS (SELECT DISTINCT productid, brandname FROM products WHERE productid IS NOT NULL)
SELECT b.brandname, substring(c.order_date, 1, 10) AS day,
       count(*) FILTER (WHERE change = 'rise') AS rises,
       count(*) FILTER (WHERE change = 'fall') AS falls
FROM c JOIN b ON c.product_id = b.productid
GROUP BY 1, 2
"""
