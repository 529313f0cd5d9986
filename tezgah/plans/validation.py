"""Check tables against their rules, keeping what fails apart from what is clean."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.operators import catalogue, quality
from tezgah.session import stored


def validate_order_lines(
    spark: SparkSession, order_lines: DataFrame, products: DataFrame, root: str
) -> DataFrame:
    """Write ``<root>/quarantine`` (lines breaking any check, with their rules) and
    ``<root>/clean`` (the others), and return how many lines break each check.

    Together both tables hold every input line, repeats included.
    """
    violations = stored(quality.order_line_violations(order_lines, products), "line-checks")
    quarantine = os.path.join(root, "quarantine")
    quality.quarantined_lines(violations).write.parquet(quarantine)
    quality.clean_lines(violations).write.parquet(os.path.join(root, "clean"))
    return catalogue.rule_counts(spark.read.parquet(quarantine), quality.ORDER_LINE_RULES)


def validate_products(spark: SparkSession, products: DataFrame, root: str) -> DataFrame:
    """Write ``<root>/quarantine`` (catalogue rows breaking any check, with their rules) and
    return how many rows break each check."""
    quarantine = os.path.join(root, "quarantine")
    violations = catalogue.product_rule_violations(products)
    violations.where(F.size("rules") > 0).write.parquet(quarantine)
    return catalogue.rule_counts(spark.read.parquet(quarantine), catalogue.PRODUCT_RULES)
