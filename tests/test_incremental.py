"""Tables kept current by batch: late lines, replayed batches and the work of a batch."""

import os
import random

from pyspark.sql import functions as F

from tests import fixture_data
from tezgah import schemas
from tezgah.operators import prices, reports, sales
from tezgah.plans import totals
from tezgah.plans.stored_prices import StoredPriceChanges


def _key(row):
    return [(v is None, str(v)) for v in row]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_batches_with_late_lines_match_the_batch_result(spark, scratch):
    lines = fixture_data.order_lines(spark)
    products = fixture_data.products(spark)
    # Load order: the newest lines first, then older ones arriving late.
    late = F.coalesce(F.col("order_date") < "2023-01-03", F.lit(True))
    batches = [lines.where(~late), lines.where(late)]
    root = os.path.join(scratch, "store")
    changes = StoredPriceChanges(spark, root, products)
    summary = totals.product_summary_table(spark, root, products)
    assert changes.read().count() == 0
    for table in (changes, summary):
        table.add(batches[0], 0)
    assert _rows(changes.read()) == _rows(prices.price_changes(batches[0], products))
    # Replaying a batch, the first one too, leaves both tables unchanged.
    for batch_id in (1, 1, 0):
        for table in (changes, summary):
            table.add(batches[batch_id], batch_id)
        assert _rows(changes.read()) == _rows(prices.price_changes(lines, products))
        assert _rows(summary.read()) == _rows(sales.product_summary(lines, products))


def test_price_changes_of_shuffled_batches(spark, scratch):
    rng = random.Random(4)
    date = lambda: rng.choice([None, "", "soon", "2026-02-30", f"2026-01-0{rng.randint(1, 4)}T{rng.randint(8, 12):02}:{rng.randint(0, 2)}0:00"])
    rows = [
        ("c", "X", "s", date(), rng.choice([None, f"40000000{rng.randint(0, 99999):05}"]), rng.choice([None, 1.0, 2.0, 3.0]),
         rng.choice(["hot", "hot", "P2", "unknown", None]), rng.choice(["Created", "Created", "Returned"]))
        for _ in range(900)
    ]
    products = spark.createDataFrame([("hot", "b", "c", "n")] * 2 + [("P2", "b", "c", "n")], schemas.PRODUCTS)
    table = StoredPriceChanges(spark, os.path.join(scratch, "store"), products)
    for n in range(3):
        table.add(spark.createDataFrame(rows[n::3], schemas.ORDER_LINES), n)
    expected = _rows(prices.price_changes(spark.createDataFrame(rows, schemas.ORDER_LINES), products))
    assert len(expected) > 100 and _rows(table.read()) == expected


def test_a_batch_rewrites_only_its_own_days(spark, scratch):
    day = lambda n: spark.createDataFrame(
        [("c", "X", "s", f"2026-01-{n:02}T{hour:02}:00:00", f"{n}-{hour}", float(hour % 3), "P1", "Created") for hour in range(24)],
        schemas.ORDER_LINES,
    )
    products = spark.createDataFrame([("P1", "b", "c", "n")], schemas.PRODUCTS)
    table = StoredPriceChanges(spark, os.path.join(scratch, "store"), products)
    written = []
    for batch_id, n in enumerate([1, 2, 4, 5, 3]):  # the third day comes late
        table.add(day(n), batch_id)
        newest = max(os.listdir(table.path))
        written.append(spark.read.parquet(os.path.join(table.path, newest)).count())
    assert written == [24] * 5
    assert table.read().count() == 5 * 24 - 1


def test_totals_are_folded_and_read_as_one_result(spark, scratch):
    lines = fixture_data.order_lines(spark)
    parts = [lines.where(F.pmod(F.xxhash64(*lines.columns), F.lit(7)) == n) for n in range(7)]
    table = totals.location_sales_table(spark, os.path.join(scratch, "store"))
    table.fold = 3
    assert table.read().count() == 0
    for n, part in enumerate(parts):
        table.add(part, n)
    # The first six batches lie in snapshots, and a reader opens two folders.
    upto, snapshot = table._snapshot()
    assert upto == 5 and len(table._after(upto)) == 1
    expected = _rows(reports.location_sales(lines))
    assert _rows(table.read()) == expected
    for n in (6, 2, 0):
        table.add(parts[n], n)
        assert _rows(table.read()) == expected
