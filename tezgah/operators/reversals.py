"""Which sale each cancellation or return takes back.

The export lists a reversal as a line of its own, without a link to its sale.  Within one
order and product, sales wait in a queue: each reversal takes the earliest sale that is left
and not later than itself.

Nothing has to replay that queue.  A reversal finds it empty exactly when there are more
reversals than sales so far than ever before, so the running maximum of that surplus counts
the reversals without a sale.  All others take the sales one by one, in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tezgah.functions import dates
from tezgah.functions import status as st
from tezgah.schemas import CANCELLED, CREATED, RETURNED

REVERSAL_COLUMNS = ("order_id", "product_id", "status", "price", "reversed_at", "sold_at")


def match_reversals(order_lines: DataFrame) -> DataFrame:
    """One row per Cancelled or Returned line, with the times of the reversal and of its sale.

    ``sold_at`` is null when no sale is left.  Reversals of the same moment are served
    cancellations first, then lower prices, null prices before all.  Lines without an order,
    a product or a readable time are never matched; such reversals keep their row, and only
    the others are brought together, so that missing ids form no group.

    All windows share one shuffle by order and product.
    """
    lines = order_lines.where(F.col("status").isin(CREATED, CANCELLED, RETURNED)).select(
        "order_id", "product_id", "status", "price", dates.order_time().alias("at")
    )
    complete = F.col("order_id").isNotNull() & F.col("product_id").isNotNull() & F.col("at").isNotNull()
    sale = st.is_created()
    step = F.when(sale, 0).when(F.col("status") == CANCELLED, 1).otherwise(2)
    queue = Window.partitionBy("order_id", "product_id").orderBy("at", step, F.col("price").asc_nulls_first())
    so_far = queue.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (
        lines.where(complete)
        .withColumn("sales", F.count_if(sale).over(so_far))
        .withColumn("reversals", F.count_if(~sale).over(so_far))
        .withColumn("unmatched", F.greatest(F.lit(0), F.max(F.col("reversals") - F.col("sales")).over(so_far)))
        .withColumn("unmatched_before", F.coalesce(F.lag("unmatched").over(queue), F.lit(0)))
    )
    # The n-th sale and the n-th matched reversal belong together.
    pair = F.when(sale, F.col("sales")).when(
        F.col("unmatched") == F.col("unmatched_before"), F.col("reversals") - F.col("unmatched")
    )
    matched = counted.withColumn("pair", pair).withColumn(
        "sold_at", F.max(F.when(sale, F.col("at"))).over(Window.partitionBy("order_id", "product_id", "pair"))
    )
    rest = lines.where(~complete).withColumn("sold_at", F.lit(None).cast("timestamp"))
    return (
        matched.select(*rest.columns).unionByName(rest).where(~sale).withColumnRenamed("at", "reversed_at")
        .select(*REVERSAL_COLUMNS)
    )
