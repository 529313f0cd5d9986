"""Seller statements against a plain month-by-month settlement."""

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tezgah import schemas
from tezgah.operators.statements import seller_statements


def settled(rows):
    months = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for _, _, seller, day, _, price, _, status in rows:
        if seller is None or status not in schemas.STATUSES or day is None or day[4] != "-" or day[5:7] == "13":
            continue
        cents = Decimal(0) if price is None else Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        months[seller, day[:7]][status != "Created"] += cents
    debts, out = defaultdict(Decimal), []
    for (seller, month), (sales, reversals) in sorted(months.items()):
        before = debts[seller]
        balance = sales - reversals - before
        debts[seller] = max(-balance, Decimal(0))
        out.append((seller, month, sales, reversals, before, max(balance, Decimal(0)), debts[seller]))
    return out


def test_equals_a_settlement_month_by_month(spark):
    rng = random.Random(12)
    rows = [
        (
            "c", "X", rng.choice(["s1", "s2", "s3", "S3", None]),
            rng.choice([f"2026-0{rng.randint(1, 9)}-11T10:00:00"] * 9 + ["2026-13-01T10:00:00", "11.02.2026 10:00", None]),
            "o", rng.choice([1.005, 2.675, 0.125, 19.99, 0.0, None, 250.0]), "p",
            rng.choice(["Created", "Created", "Cancelled", "Returned", "returned", None]),
        )
        for _ in range(700)
    ]
    found = seller_statements(spark.createDataFrame(rows, schemas.ORDER_LINES)).orderBy("seller_id", "month")
    assert {kind for _, kind in found.dtypes[2:]} == {"decimal(18,2)"}
    expected = settled(rows)
    assert list(map(tuple, found.collect())) == expected
    assert any(r[4] > 0 for r in expected) and any(r[5] > 0 for r in expected)
