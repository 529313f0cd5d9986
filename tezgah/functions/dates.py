"""Day keys and order times taken from the textual ``order_date``.

Order dates stay text for grouping and ordering: the day of a line is the first ten
characters, whatever they are, and lines are ordered by the full string.  Where a real
instant is needed (delays, hourly counts, catalogue versions) ``order_time`` parses the
ISO forms and returns null for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order-time text: yyyy-MM-dd, 'T' or a space, HH:mm:ss, an optional fraction
# of a second and an optional +HH:MM / -HH:MM offset (UTC when absent).  The pattern
# ends with \z, not $, so text with a trailing line break does not match.
ORDER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?\z"


def day_of(col: str = "order_date") -> Column:
    """The day key of a line: the first ten characters of its order date."""
    return F.substring(F.col(col), 1, 10)


def order_time(col: str = "order_date") -> Column:
    """The instant an order date denotes, or null when it is not in an accepted form.

    The text is rebuilt as ``yyyy-MM-ddTHH:mm:ss.ffffff±HH:MM`` and parsed with the
    offset it carries, so the result does not depend on the session time zone.
    Impossible dates such as February 30 give null.
    """
    text = F.col(col)
    matched = text.rlike(ORDER_TIME_PATTERN)
    # Once the pattern matched, every part sits at a known position: the day in
    # characters 1-10, the clock in 12-19, then an optional fraction starting with a
    # dot and an optional offset in the last six characters (only an offset puts a
    # sign there).  Substrings are far cheaper than one regex extraction per part.
    has_offset = F.substring(text, -6, 1).isin("+", "-")
    offset = F.when(has_offset, F.substring(text, -6, 6)).otherwise(F.lit("+00:00"))
    fraction_end = F.length(text) - F.when(has_offset, F.lit(6)).otherwise(F.lit(0))
    digits = text.substr(F.lit(21), fraction_end - F.lit(20))
    micros = F.rpad(F.substring(digits, 1, 6), 6, "0")
    normalized = F.concat(
        F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), micros, offset
    )
    # The cast reads this fixed ISO form with its own parser, much faster than a
    # formatter pattern; it gives null for impossible dates and times.
    return F.when(matched, normalized.try_cast("timestamp"))


def valid_day(col: str = "order_date") -> Column:
    """True when the first ten characters are a real calendar date ``yyyy-MM-dd``."""
    day = day_of(col)
    parsed = F.try_to_date(day, "yyyy-MM-dd")
    return F.coalesce(day.rlike(r"^\d{4}-\d{2}-\d{2}$") & parsed.isNotNull(), F.lit(False))


# The same parse as :func:`order_time`, as a DuckDB expression over ``order_date``;
# the expected-result SQL of the queries uses it.
ORDER_TIME_SQL = r"""CASE WHEN regexp_full_match(order_date,
    '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?')
  THEN try_cast(replace(order_date, 'T', ' ')
       || CASE WHEN regexp_matches(order_date, '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END
       AS TIMESTAMPTZ) END"""
