"""Product pairs of baskets, very large ones included."""

from collections import Counter
from itertools import combinations

from tezgah import schemas
from tezgah.operators.copurchase import basket_cells, co_purchase_pairs


def test_large_baskets_are_paired_in_many_cells(spark):
    baskets = {"big": range(300), "also big": range(150, 400), "small": range(148, 152), "one": [7]}
    items = [(order, f"P{i:03}") for order, products in baskets.items() for i in products]
    lines = spark.createDataFrame(
        [("c", "X", "s", "2026-01-01T10:00:00", order, 1.0, product, "Created") for order, product in items + items[:50]],
        schemas.ORDER_LINES,
    )
    pairs = Counter(pair for products in baskets.values() for pair in combinations([f"P{i:03}" for i in products], 2))
    for part_products in (20, 1000):
        found = {(r.product_a, r.product_b): r.orders for r in co_purchase_pairs(lines, 2, part_products).collect()}
        assert found == {pair: n for pair, n in pairs.items() if n >= 2}

    left, right = basket_cells(spark.createDataFrame(items, "order_id string, product_id string"), 20)
    for side in (left, right):
        cells = {(r.order_id, r.row, r.col): r["count"] for r in side.groupBy("order_id", "row", "col").count().collect()}
        # 15 parts of the largest basket, paired with each other.
        assert len([c for c in cells if c[0] == "big"]) == 15 * 15
        assert max(cells.values()) < 3 * 20
