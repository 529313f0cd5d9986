"""Matching reversals to sales, against a queue that is replayed line by line."""

import datetime
import random
from collections import Counter, deque

from tezgah import schemas
from tezgah.operators.reversals import match_reversals


def replayed(rows):
    """Reversals with the times at which they took place and at which their sale did."""
    groups, out = {}, Counter()
    for _, _, _, at, order, price, product, status in rows:
        if status not in schemas.STATUSES:
            continue
        time = datetime.datetime.fromisoformat(at) if at and at[4] == "-" else None
        if None in (order, product, time):
            if status != "Created":
                out[order, product, status, price, time, None] += 1
            continue
        rank = ("Created", "Cancelled", "Returned").index(status)
        groups.setdefault((order, product), []).append((time, rank, price is not None, price or 0.0, status, price))
    for (order, product), lines in groups.items():
        waiting = deque()
        for time, rank, *_, status, price in sorted(lines, key=lambda x: x[:4]):
            if rank == 0:
                waiting.append(time)
            else:
                out[order, product, status, price, time, waiting.popleft() if waiting else None] += 1
    return out


def test_equals_a_replayed_queue(spark):
    rng = random.Random(9)
    rows = [
        (
            "c", "X", "s", rng.choice([f"2026-01-0{rng.randint(1, 4)}T0{rng.randint(0, 3)}:00:00"] * 15 + [None, "03.01.2026 10:00"]),
            rng.choice(["o1", "o2", "o3", None]), rng.choice([1.0, 2.5, None]), rng.choice(["p1", "p2", "p3", None]),
            rng.choice(["Created"] * 4 + ["Cancelled", "Cancelled", "Returned", "created", None]),
        )
        for _ in range(900)
    ]
    found = match_reversals(spark.createDataFrame(rows, schemas.ORDER_LINES)).collect()
    expected = replayed(rows)
    assert Counter(map(tuple, found)) == expected
    assert sum(n for key, n in expected.items() if key[-1] is None and None not in key[:2]) > 20
    assert sum(n for key, n in expected.items() if key[-1]) > 100


def test_one_shuffle_serves_all_windows(spark):
    lines = spark.createDataFrame([], schemas.ORDER_LINES)
    plan = match_reversals(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert match_reversals(lines).count() == 0
