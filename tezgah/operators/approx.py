"""Approximate aggregates: distinct buyers per product and price quantiles per category.

Both use mergeable sketches (HyperLogLog and Greenwald-Khanna summaries), so every
task aggregates its share of the lines before the shuffle and a hot product or
category costs no more than any other group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah.functions import status as st
from tezgah.operators.enrich import in_catalogue

# Relative standard deviation of the distinct-count sketch.
BUYERS_RSD = 0.02
# Rank accuracy of the quantile sketch: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers(
    order_lines: DataFrame, products: DataFrame, rsd: float = BUYERS_RSD
) -> DataFrame:
    """Per catalogue product, an estimate of the distinct customers of its Created lines.

    Repeated catalogue rows repeat lines but add no customers, so a semi-join suffices.
    A product's sketch grows with its customers, so the many products that few have bought
    take little memory.
    """
    # A sketch of 2^k registers has a relative standard deviation of 1.04 / sqrt(2^k).
    registers = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    lines = order_lines.where(
        st.is_created() & F.col("product_id").isNotNull() & F.col("customer_id").isNotNull()
    )
    # Hashes, as a sketch leaves out empty texts.
    buyers = F.hll_sketch_agg(F.xxhash64("customer_id"), registers)
    return (
        in_catalogue(lines, products)
        .groupBy("product_id")
        .agg(F.hll_sketch_estimate(buyers).alias("buyers_estimate"))
    )


def approx_price_quantiles(
    order_lines: DataFrame, products: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per category path (null is one group), the number of priced Created joined lines
    and approximate 50th and 90th percentiles of their prices."""
    lines = order_lines.where(
        st.is_created() & F.col("product_id").isNotNull() & F.col("price").isNotNull()
    ).select("product_id", "price")
    catalogue = products.where(F.col("productid").isNotNull()).select("productid", "categoryname")
    joined = lines.join(catalogue, lines["product_id"] == catalogue["productid"])
    quantiles = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        joined.groupBy("categoryname")
        .agg(F.count(F.lit(1)).alias("lines"), quantiles.alias("q"))
        .select(
            "categoryname",
            "lines",
            F.col("q")[0].alias("p50_price"),
            F.col("q")[1].alias("p90_price"),
        )
    )
