"""Daily demand forecast per product from its Created-line history.

The forecast of a product's daily Created units for each of the next ``horizon`` days
is a level times a weekday factor:

- the level is an exponentially weighted mean of the last ``history_days`` daily
  counts (days without sales count as zero), weight ``(1 - alpha) ** age``;
- the weekday factor compares the product's units on that weekday with its average
  day over the last ``season_weeks`` weeks, shrunk towards 1 by a prior of
  ``prior_units`` so that sparse histories stay close to the level.

Everything is an aggregation over the per-product daily series, so a hot product costs
one row per task before the shuffle.  The series uses the catalogue-joined lines and
the day key of the order date; days that are not real calendar dates are ignored.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tezgah.functions import dates
from tezgah.functions import status as st
from tezgah.operators.enrich import with_copies

DEFAULT_HORIZON = 7
DEFAULT_HISTORY_DAYS = 56
DEFAULT_ALPHA = 0.05
DEFAULT_SEASON_WEEKS = 8
DEFAULT_PRIOR_UNITS = 200.0


def daily_units(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """``(product_id, date, units)``: joined Created lines per product and calendar day."""
    lines = order_lines.where(
        st.is_created() & F.col("product_id").isNotNull() & dates.valid_day()
    )
    per_day = lines.groupBy("product_id", F.to_date(dates.day_of()).alias("date")).agg(
        F.count(F.lit(1)).alias("units")
    )
    return with_copies(per_day, products).select(
        "product_id", "date", (F.col("units") * F.col("copies")).alias("units")
    )


def demand_forecast(
    order_lines: DataFrame,
    products: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    as_of: datetime.date | None = None,
    history_days: int = DEFAULT_HISTORY_DAYS,
    alpha: float = DEFAULT_ALPHA,
    season_weeks: int = DEFAULT_SEASON_WEEKS,
    prior_units: float = DEFAULT_PRIOR_UNITS,
) -> DataFrame:
    """``(product_id, forecast_date, forecast_units)`` for the ``horizon`` days after
    ``as_of``, for every product sold by then.

    By default ``as_of`` is the day before the latest day with sales, which may still be
    open.  Products first sold on that latest day have no other history, so their sales
    count as if made on ``as_of``: every product with sales gets a forecast.
    """
    daily = daily_units(order_lines, products)
    every_product = as_of is None
    if every_product:
        # One scalar comes back to the driver.
        as_of = daily.agg(
            F.greatest(F.min("date"), F.date_sub(F.max("date"), 1))
        ).first()[0]
        if as_of is None:
            return daily.select(
                "product_id",
                F.col("date").alias("forecast_date"),
                F.col("units").cast("double").alias("forecast_units"),
            ).limit(0)
    cutoff = F.lit(as_of).cast("date")
    known = F.col("date") <= cutoff
    if every_product:
        daily = daily.withColumn("first_day", F.min("date").over(Window.partitionBy("product_id")))
        known = known | (F.col("first_day") > cutoff)
    history = daily.where(known).withColumn(
        "age", F.greatest(F.datediff(cutoff, F.col("date")), F.lit(0))
    )
    decay = 1.0 - alpha
    weight_total = sum(decay**age for age in range(history_days))
    season_days = 7 * season_weeks
    per_product = history.groupBy("product_id").agg(
        (
            F.sum(
                F.when(F.col("age") < history_days, F.col("units") * F.pow(F.lit(decay), F.col("age")))
                .otherwise(0.0)
            )
            / F.lit(weight_total)
        ).alias("level"),
        F.sum(F.when(F.col("age") < season_days, F.col("units")).otherwise(0)).alias("season_units"),
    )
    per_weekday = (
        history.where(F.col("age") < season_days)
        .groupBy("product_id", F.dayofweek("date").alias("weekday"))
        .agg(F.sum("units").alias("weekday_units"))
    )
    steps = per_product.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ).withColumn("forecast_date", F.date_add(cutoff, F.col("step")))
    with_weekday = steps.withColumn("weekday", F.dayofweek("forecast_date")).join(
        per_weekday, ["product_id", "weekday"], "left"
    )
    prior = F.lit(prior_units)
    factor = (F.coalesce(F.col("weekday_units"), F.lit(0)) + prior / 7.0) / (
        F.col("season_units") / 7.0 + prior / 7.0
    )
    return with_weekday.select(
        "product_id",
        "forecast_date",
        (F.col("level") * factor).alias("forecast_units"),
    )
