"""The co-purchase graph: products bought in the same order.

A basket is the set of distinct products of an order's Created lines.  Baskets are
de-duplicated before anything is paired, so repeated lines never inflate a pair, and
pairs are counted with partial aggregation.

A very large basket has more pairs than one task can form.  Its products are dealt into parts,
and every pair of parts is a cell of its own that any task can take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah.functions import status as st
from tezgah.operators.components import connected_components
from tezgah.session import stored

DEFAULT_MIN_ORDERS = 2
# Products in a part of a basket, on average: a cell forms up to a million pairs.
PART_PRODUCTS = 1000


def baskets(order_lines: DataFrame) -> DataFrame:
    """Distinct ``(order_id, product_id)`` of Created lines with both ids present."""
    return (
        order_lines.where(
            st.is_created() & F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
        )
        .select("order_id", "product_id")
        .distinct()
    )


def basket_cells(items: DataFrame, part_products: int = PART_PRODUCTS) -> tuple[DataFrame, DataFrame]:
    """The two sides of a join that pairs the products of every basket.

    A product of part p is ``product_a`` in all cells of row p and ``product_b`` in all cells
    of column p, so two products meet as (a, b) in exactly one cell of
    ``(order_id, row, col)``.  Baskets of up to ``part_products`` products have one cell.
    """
    large = items.groupBy("order_id").agg(F.count("*").alias("n")).where(F.col("n") > part_products)
    parts = F.coalesce(F.ceil(F.col("n") / part_products), F.lit(1)).cast("int")
    dealt = items.join(large, "order_id", "left").select(
        "order_id", "product_id", F.pmod(F.xxhash64("product_id"), parts).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"),
    )
    side = lambda name, row, col: dealt.select(
        "order_id", F.col(row).alias("row"), F.col(col).alias("col"), F.col("product_id").alias(name)
    )
    return side("product_a", "part", "other"), side("product_b", "other", "part")


def co_purchase_pairs(
    order_lines: DataFrame, min_orders: int = DEFAULT_MIN_ORDERS, part_products: int = PART_PRODUCTS
) -> DataFrame:
    """Unordered product pairs (``product_a < product_b``) found together in at least
    ``min_orders`` baskets, with that number of baskets."""
    items = stored(baskets(order_lines), "baskets")
    # A product in fewer baskets can't be in a pair that counts.
    common = items.groupBy("product_id").count().where(F.col("count") >= min_orders)
    left, right = basket_cells(items.join(common, "product_id", "left_semi"), part_products)
    pairs = left.join(right, ["order_id", "row", "col"]).where(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= F.lit(min_orders))
    )


def co_purchase_components(order_lines: DataFrame) -> DataFrame:
    """Connected components of products linked through shared orders.

    Each product's component is the smallest product id reachable from it, with the number
    of products in it.  Linking every product of a basket to the smallest one connects the
    basket without forming its pairs.
    """
    items = baskets(order_lines)
    smallest = items.groupBy("order_id").agg(F.min("product_id").alias("b"))
    links = items.join(smallest, "order_id").select(F.col("product_id").alias("a"), "b")
    linked = connected_components(links).withColumnRenamed("node", "product_id")
    labels = items.select("product_id").distinct().join(linked, "product_id", "left").select(
        "product_id", F.coalesce("component", "product_id").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("product_id", "component", "component_size")


# Expected-result SQL (DuckDB dialect) over ``order_lines``.
CO_PURCHASE_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines
           WHERE status = 'Created' AND order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""
