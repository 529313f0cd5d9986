"""Order-line checks and exact de-duplication.

Rows that are exact repeats (all eight fields equal, nulls equal) are found by
grouping on the whole row, so a large group of copies collapses in the partial
aggregation of each task instead of being ranked in a single window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah import schemas
from tezgah.functions import dates

# Order-line checks, in report order.
ORDER_LINE_RULES = (
    "null_product",
    "unknown_product",
    "bad_status",
    "bad_date",
    "bad_price",
    "null_location",
    "repeated_row",
)


def dedupe_order_lines(order_lines: DataFrame) -> DataFrame:
    """Each distinct order line once, values unchanged."""
    return order_lines.select(*schemas.ORDER_LINE_FIELDS).distinct()


def order_line_violations(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines with ``rows`` (how often the line occurs) and ``rules``: the
    checks broken by the line's first occurrence.  The other ``rows - 1`` occurrences
    break the same checks plus ``repeated_row``, reported by :func:`quarantined_lines`.
    """
    distinct = order_lines.groupBy(*schemas.ORDER_LINE_FIELDS).agg(
        F.count(F.lit(1)).alias("rows")
    )
    keys = (
        products.where(F.col("productid").isNotNull())
        .select(F.col("productid").alias("_tz_key"))
        .distinct()
    )
    flagged = distinct.join(keys, distinct["product_id"] == keys["_tz_key"], "left")
    checks = {
        "null_product": F.col("product_id").isNull(),
        "unknown_product": F.col("product_id").isNotNull() & F.col("_tz_key").isNull(),
        "bad_status": ~F.coalesce(F.col("status").isin(*schemas.STATUSES), F.lit(False)),
        "bad_date": ~dates.valid_day(),
        "bad_price": F.coalesce(F.col("price") < 0, F.lit(True)),
        "null_location": F.col("location").isNull(),
    }
    rules = F.filter(
        F.array(*[F.when(checks[r], F.lit(r)) for r in ORDER_LINE_RULES if r in checks]),
        lambda x: x.isNotNull(),
    )
    return flagged.select(*schemas.ORDER_LINE_FIELDS, "rows", rules.alias("rules"))


def quarantined_lines(violations: DataFrame) -> DataFrame:
    """Lines breaking any check, one row each, with ``rules``: the first occurrence with
    its own checks, and every repeat with ``repeated_row`` added."""
    first = violations.where(F.size("rules") > 0).select(
        *schemas.ORDER_LINE_FIELDS, "rules"
    )
    repeats = violations.where(F.col("rows") > 1).select(
        *schemas.ORDER_LINE_FIELDS,
        F.array_append(F.col("rules"), F.lit("repeated_row")).alias("rules"),
        F.explode(F.sequence(F.lit(2), F.col("rows"))).alias("_tz_copy"),
    )
    return first.unionByName(repeats.drop("_tz_copy"))


def clean_lines(violations: DataFrame) -> DataFrame:
    """Lines breaking no check, each once."""
    return violations.where(F.size("rules") == 0).select(*schemas.ORDER_LINE_FIELDS)


# Expected-result SQL (DuckDB dialect) over ``order_lines`` and ``products``.
DEDUPE_ORDER_LINES_SQL = """
SELECT DISTINCT customer_id, location, seller_id, order_date, order_id, price, product_id, status
FROM order_lines
"""

VALIDATE_ORDER_LINES_SQL = """
WITH k AS (SELECT DISTINCT productid FROM products WHERE productid IS NOT NULL),
l AS (SELECT o.*, k.productid AS known FROM order_lines o LEFT JOIN k ON o.product_id = k.productid)
SELECT * FROM (VALUES
  ('null_product', (SELECT count(*) FROM l WHERE product_id IS NULL)),
  ('unknown_product', (SELECT count(*) FROM l WHERE product_id IS NOT NULL AND known IS NULL)),
  ('bad_status', (SELECT count(*) FROM l WHERE status IS NULL
                    OR status NOT IN ('Created', 'Cancelled', 'Returned'))),
  ('bad_date', (SELECT count(*) FROM l WHERE order_date IS NULL
                  OR NOT regexp_full_match(substring(order_date, 1, 10), '\\d{4}-\\d{2}-\\d{2}')
                  OR try_strptime(substring(order_date, 1, 10), '%Y-%m-%d') IS NULL)),
  ('bad_price', (SELECT count(*) FROM l WHERE price IS NULL OR price < 0)),
  ('null_location', (SELECT count(*) FROM l WHERE location IS NULL)),
  ('repeated_row', (SELECT coalesce(sum(n - 1), 0) FROM (
      SELECT count(*) AS n FROM order_lines
      GROUP BY customer_id, location, seller_id, order_date, order_id, price, product_id, status)))
) t(rule, bad_rows)
"""
