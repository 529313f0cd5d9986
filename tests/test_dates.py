"""Order-time parsing against a plain Python parse of the accepted forms."""

from __future__ import annotations

import datetime as dt
import re

from tezgah.functions import dates

_ACCEPTED = re.compile(
    r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?([+-]\d{2}:\d{2})?"
)


def _expected(text):
    if text is None:
        return None
    m = _ACCEPTED.fullmatch(text)
    if m is None:
        return None
    day, clock, fraction, offset = m.groups()
    micros = ((fraction or "")[:6]).ljust(6, "0")
    try:
        local = dt.datetime.fromisoformat(f"{day}T{clock}.{micros}")
        sign = -1 if (offset or "+").startswith("-") else 1
        hours, minutes = (offset or "+00:00")[1:].split(":")
        zone = dt.timezone(sign * dt.timedelta(hours=int(hours), minutes=int(minutes)))
    except ValueError:
        return None
    return local.replace(tzinfo=zone).astimezone(dt.timezone.utc).replace(tzinfo=None)


CASES = [
    "2024-03-05T10:20:30",
    "2024-03-05 10:20:30",
    "2024-03-05T10:20:30.5",
    "2024-03-05T10:20:30.123456",
    "2024-03-05T10:20:30.1234567891",
    "2024-03-05T10:20:30+02:00",
    "2024-03-05T10:20:30-05:30",
    "2024-03-05T10:20:30.25+02:00",
    "2024-03-05T23:59:59.999999-01:00",
    "2024-02-29T00:00:00",
    "2023-02-29T00:00:00",
    "2024-02-30T12:00:00",
    "2024-13-01T00:00:00",
    "2024-03-05T25:00:00",
    "2024-03-05",
    "2024-03-05T10:20",
    "2024-03-05T10:20:30Z",
    "2024-03-05T10:20:30+0200",
    "2024-03-05T10:20:30.",
    "2024-03-05T10:20:30\n",
    "2024-03-05T10:20:30+02:00\n",
    " 2024-03-05T10:20:30",
    "2024/03/05T10:20:30",
    "",
    None,
]


def test_order_time_matches_a_plain_parse(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(CASES)], "i int, order_date string")
    got = {r.i: r.t for r in df.select("i", dates.order_time().alias("t")).collect()}
    for i, text in enumerate(CASES):
        assert got[i] == _expected(text), text
