import os
from collections import Counter

from tests import fixture_data
from tezgah import schemas
from tezgah.plans import validation


def test_clean_and_quarantined_lines_make_up_the_input(spark, scratch):
    lines, products = fixture_data.order_lines(spark), fixture_data.products(spark)
    lines = lines.unionByName(lines.limit(5)).unionByName(lines.limit(5))
    counts = {r.rule: r.bad_rows for r in validation.validate_order_lines(spark, lines, products, scratch).collect()}
    clean = spark.read.parquet(os.path.join(scratch, "clean")).select(*schemas.ORDER_LINE_FIELDS).collect()
    bad = spark.read.parquet(os.path.join(scratch, "quarantine")).collect()
    whole = Counter(tuple(r) for r in lines.select(*schemas.ORDER_LINE_FIELDS).collect())
    assert Counter(tuple(r) for r in clean) + Counter(tuple(r)[:8] for r in bad) == whole
    assert counts == {rule: sum(rule in r.rules for r in bad) for rule in counts}
    assert counts["repeated_row"] >= 10 and all(r.rules for r in bad)


def test_product_rows_with_faults_are_written_with_their_rules(spark, scratch):
    products = spark.createDataFrame([("P1", "b", "c", "n"), ("P1", None, "c", " n"), ("P2", "b", "c", "n")], schemas.PRODUCTS)
    counts = {r.rule: r.bad_rows for r in validation.validate_products(spark, products, scratch).collect()}
    bad = spark.read.parquet(os.path.join(scratch, "quarantine")).collect()
    assert sorted(sorted(r.rules) for r in bad) == [["null_brand", "repeated_key", "untrimmed_name"], ["repeated_key"]]
    assert counts["repeated_key"] == 2 and counts["null_key"] == 0
    clean = os.path.join(scratch, "none")
    assert {r.bad_rows for r in validation.validate_products(spark, products.limit(0), clean).collect()} == {0}
