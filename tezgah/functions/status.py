"""Status tests and per-status measures.

A status matches only when it is exactly one of the known values; other spellings and
null count in no status.  One order line is one unit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tezgah.schemas import CANCELLED, CREATED, RETURNED


def has_status(status: str, col: str = "status") -> Column:
    """True for lines with exactly this status; null when the status is null."""
    return F.col(col) == F.lit(status)


def is_created(col: str = "status") -> Column:
    return has_status(CREATED, col)


def units(status: str) -> Column:
    """Number of lines with this status."""
    return F.count_if(has_status(status))


def money(status: str, price: str = "price") -> Column:
    """Sum of price over lines with this status; other lines add 0.

    A line of the status with a null price adds nothing, so the total is null only when
    every line in the group has this status and a null price.
    """
    return F.sum(F.when(has_status(status), F.col(price)).otherwise(F.lit(0.0)))


# Money totals are reported rounded to this many decimals.  Sums of doubles pick up
# rounding noise that depends on the order of addition; rounding removes it, so a total
# is the same however the lines were partitioned (and equals the exact decimal sum for
# prices with up to this many decimals).
MONEY_DECIMALS = 6


def money_total(col) -> Column:
    """A money total as reported: rounded to :data:`MONEY_DECIMALS` decimals (null stays null)."""
    return F.round(col if isinstance(col, Column) else F.col(col), MONEY_DECIMALS)


def status_measures() -> list[Column]:
    """Unit counts and money totals of the three statuses, for one aggregation."""
    return [
        units(CREATED).alias("created_units"),
        units(CANCELLED).alias("cancelled_units"),
        units(RETURNED).alias("returned_units"),
        money(CREATED).alias("created_money"),
        money(CANCELLED).alias("cancelled_money"),
        money(RETURNED).alias("returned_money"),
    ]


def net_units() -> Column:
    return F.col("created_units") - (F.col("cancelled_units") + F.col("returned_units"))


def net_money() -> Column:
    """Created money minus cancelled and returned money; null if any of them is null."""
    return F.col("created_money") - (F.col("cancelled_money") + F.col("returned_money"))
