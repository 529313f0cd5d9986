"""Joining order lines to the product catalogue.

Every metric is defined over the *joined* lines: ``order_lines`` inner-joined to
``products`` on ``product_id = productid`` by exact string match.  Lines with a null or
unknown product drop out, and a product id that occurs on several catalogue rows
multiplies each of its lines once per row.

Only ``enrich_orders`` needs the catalogue attributes row by row.  Aggregates need just
each key's number of catalogue rows (:func:`catalogue_copies`): they aggregate the lines
first and then join the much smaller per-product result, multiplying by that number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah import schemas
from tezgah.functions.status import money_total


def catalogue_copies(products: DataFrame) -> DataFrame:
    """``(productid, copies)``: how many catalogue rows each non-null key has."""
    return (
        products.where(F.col("productid").isNotNull())
        .groupBy("productid")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def with_copies(per_product: DataFrame, products: DataFrame, key: str = "product_id") -> DataFrame:
    """Keep rows whose ``key`` is in the catalogue and add its ``copies`` column."""
    copies = catalogue_copies(products)
    return per_product.join(copies, per_product[key] == copies["productid"], "inner").drop(
        "productid"
    )


def in_catalogue(lines: DataFrame, products: DataFrame, key: str = "product_id") -> DataFrame:
    """Keep lines whose product id is in the catalogue, without multiplying them."""
    keys = products.where(F.col("productid").isNotNull()).select("productid")
    return lines.join(keys, lines[key] == keys["productid"], "left_semi")


def enrich_orders(
    order_lines: DataFrame, products: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Each order line with the brand, category and name of every matching catalogue row.

    Values pass through unchanged; columns follow :data:`schemas.ENRICHED_COLUMNS`,
    after any extra line columns named in ``keep`` (for example a record id).
    Spark chooses the join: a broadcast of the catalogue when its measured size is
    under the broadcast threshold, otherwise a sort-merge join whose skewed partitions
    (a hot product) adaptive execution splits.
    """
    catalogue = products.select("productid", *schemas.CATALOGUE_ATTRIBUTES)
    joined = order_lines.join(
        catalogue, order_lines["product_id"] == catalogue["productid"], "inner"
    )
    return joined.select(*[F.col(c) for c in (*keep, *schemas.ENRICHED_COLUMNS)])


def orphan_order_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id the catalogue join drops (null, or matching no ``productid``):
    its lines, its Created lines and the money of their non-null prices (null if none).

    The anti-join runs on ids only; lines are aggregated per id before anything else.
    """
    per_id = order_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == F.lit(schemas.CREATED)).alias("created_lines"),
        F.sum("price").alias("money"),
    )
    keys = products.where(F.col("productid").isNotNull()).select("productid").distinct()
    return per_id.join(keys, per_id["product_id"] == keys["productid"], "left_anti").select(
        "product_id", "lines", "created_lines", money_total("money").alias("money")
    )


# Expected-result SQL (DuckDB dialect) over the tables ``order_lines`` and ``products``.
ENRICH_ORDERS_SQL = """
SELECT o.customer_id, o.location, o.order_date, o.order_id, o.price, o.product_id,
       o.seller_id, o.status, p.brandname, p.categoryname, p.productname
FROM order_lines o JOIN products p ON o.product_id = p.productid
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT product_id, count(*) AS lines, count(*) FILTER (WHERE status = 'Created') AS created_lines,
       round(sum(price), 6) AS money
FROM order_lines o
WHERE product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.productid = o.product_id)
GROUP BY product_id
"""
