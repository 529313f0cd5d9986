"""How many customers come back after their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tezgah.functions import dates
from tezgah.functions import status as st


def customer_retention(order_lines: DataFrame) -> DataFrame:
    """Per month of first purchase: how many customers bought ``months_later``, and their share.

    Only Created lines with a customer and a real calendar day count.  A customer's months
    are gathered as a set, so that the shuffle carries a few months for each customer and
    task, however many lines one customer has.
    """
    bought = order_lines.where(st.is_created() & F.col("customer_id").isNotNull() & dates.valid_day())
    months = bought.groupBy("customer_id").agg(F.collect_set(F.substring("order_date", 1, 7)).alias("months"))
    number = lambda month: F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counted = active.groupBy(
        "cohort_month", (number(F.col("month")) - number(F.col("cohort_month"))).alias("months_later")
    ).agg(F.count(F.lit(1)).alias("customers"))
    # Everybody buys in the first month, so that row has the size of the cohort.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counted.withColumn("retention", F.col("customers") / size)


# Expected-result SQL (DuckDB dialect) over ``order_lines``.
CUSTOMER_RETENTION_SQL = r"""
WITH l AS (SELECT DISTINCT customer_id, substring(order_date, 1, 7) AS month FROM order_lines
           WHERE status = 'Created' AND customer_id IS NOT NULL
             AND regexp_full_match(substring(order_date, 1, 10), '\d{4}-\d{2}-\d{2}')
             AND try_cast(substring(order_date, 1, 10) AS DATE) IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM l GROUP BY customer_id),
n AS (SELECT cohort_month, count(*) AS size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', CAST(cohort_month || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS INTEGER) AS months_later,
       count(*) AS customers, count(*) / any_value(size) AS retention
FROM l JOIN c USING (customer_id) JOIN n USING (cohort_month) GROUP BY 1, 2
"""
