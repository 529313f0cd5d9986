"""Monthly statements for sellers.

A month with more reversals than sales leaves a debt, which later months pay off before
anything is due.  That carry needs no month-by-month loop: what is left of a debt is how far
the running balance lies below its highest point so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tezgah.functions import dates
from tezgah.schemas import CREATED, STATUSES

STATEMENT_COLUMNS = ("seller_id", "month", "sales", "reversals", "debt_before", "due", "debt_after")


def seller_statements(order_lines: DataFrame) -> DataFrame:
    """One row per seller and month with a line: sales, reversals, carried debt and amount due.

    Only lines with a seller, a known status and a real calendar day count.  Prices are
    rounded to cents one by one, halves away from zero, and all sums are exact decimals; a
    null price adds nothing.  A reversal belongs to its own month, not to that of its sale.
    """
    lines = order_lines.where(F.col("seller_id").isNotNull() & F.col("status").isin(*STATUSES) & dates.valid_day())
    cents = F.coalesce(F.round("price", 2).cast("decimal(18, 2)"), F.lit(0).cast("decimal(18, 2)"))
    created = F.col("status") == CREATED
    zero = F.lit(0).cast("decimal(18, 2)")
    monthly = lines.groupBy("seller_id", F.substring("order_date", 1, 7).alias("month")).agg(
        F.sum(F.when(created, cents).otherwise(zero)).alias("sales"),
        F.sum(F.when(created, zero).otherwise(cents)).alias("reversals"),
    )
    by_month = Window.partitionBy("seller_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = (
        monthly.withColumn("balance", F.sum(F.col("sales") - F.col("reversals")).over(so_far))
        .withColumn("debt_after", F.greatest(zero, F.max("balance").over(so_far)) - F.col("balance"))
        .withColumn("debt_before", F.coalesce(F.lag("debt_after").over(by_month), zero))
        .withColumn("due", F.greatest(zero, F.col("sales") - F.col("reversals") - F.col("debt_before")))
    )
    money = {c: F.col(c).cast("decimal(18, 2)") for c in STATEMENT_COLUMNS[2:]}
    return carried.withColumns(money).select(*STATEMENT_COLUMNS)
