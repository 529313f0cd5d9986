"""Every figure on the hand-built fixture, against results worked out by hand."""

import pytest

from tests import fixture_data
from tezgah.operators import enrich, prices, sales


@pytest.fixture(scope="module")
def inputs(spark):
    return fixture_data.order_lines(spark), fixture_data.products(spark)


def _by_product(df):
    return {r["product_id"]: tuple(r)[1:] for r in df.collect()}


def test_enrich_drops_orphans_and_repeats_duplicate_keys(inputs):
    rows = enrich.enrich_orders(*inputs).collect()
    assert len(rows) == 26
    ids = [r.order_id for r in rows]
    assert "o26" not in ids and "o27" not in ids
    assert ids.count("o23") == 2
    assert list(rows[0].asDict()) == [
        "customer_id", "location", "order_date", "order_id", "price", "product_id",
        "seller_id", "status", "brandname", "categoryname", "productname",
    ]


def test_product_summary(inputs):
    got = _by_product(sales.product_summary(*inputs))
    assert got == {
        "P1": (6, -16.5, 8, 92.5, 1.2, "Ankara"),
        "P2": (-1, -25.0, 1, 20.0, 1.0, "Bursa"),
        "P4": (2, 14.0, 2, 14.0, 2.0, "Adana"),
        "P5": (3, 12.0, 3, 12.0, 1.0, None),
        "P8": (2, 6.0, 2, 6.0, 2.0, "Van"),
        "P9": (2, 3.0, 2, 3.0, 1.0, "Van"),
    }


def test_individual_figures_of_unsummarised_products(inputs):
    net = _by_product(sales.net_sales(*inputs))
    gross = _by_product(sales.gross_sales(*inputs))
    assert net["P3"] == (-1, -30.0) and gross["P3"] == (0, 0.0)
    assert net["P6"] == (0, 0.0) and gross["P6"] == (0, 0.0)
    assert net["P7"] == (1, None) and gross["P7"] == (1, None)
    averages = _by_product(sales.recent_sales_average(*inputs))
    assert not {"P3", "P6", "P7"} & set(averages)
    top = _by_product(sales.top_selling_location(*inputs))
    assert top["P7"] == ("Konya",) and "P3" not in top and "P6" not in top


def test_last_selling_days(inputs):
    days = sorted(
        r.selected_date for r in sales.last_selling_days(*inputs).collect() if r.product_id == "P1"
    )
    assert days == ["2023-01-02", "2023-01-04", "2023-01-10", "2023-02-01", "2023-03-01"]


def test_price_changes(inputs):
    got = sorted(tuple(r) for r in prices.price_changes(*inputs).collect())
    assert got == sorted(
        [
            ("P1", 12.0, "2023-01-02T09:00:00", "rise"),
            ("P1", 11.0, "2023-01-10T09:00:00", "fall"),
            ("P1", 15.5, "2023-03-01T18:00:00", "rise"),
            ("P4", 6.0, "2023-01-01T09:00:00", "fall"),
            ("P9", 2.0, "2023-01-01T09:00:00", "rise"),
        ]
    )


def test_price_movements_label_every_joined_created_line(inputs):
    rows = prices.price_movements(*inputs).collect()
    # 18 Created lines join the catalogue, and P8's line is repeated by its two rows.
    assert len(rows) == 19
    assert sum(r.change != "no_change" for r in rows) == 5


def test_full_summary_lists_every_catalogue_key(inputs):
    got = _by_product(sales.full_product_summary(*inputs))
    assert set(got) == {f"P{i}" for i in range(10)}
    assert got["P0"] == (0, 0.0, 0, 0.0, None, None)
    assert got["P7"] == (1, None, 1, None, None, "Konya")
