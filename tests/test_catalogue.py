"""Catalogue change log: merge, idempotence, history and as-of enrichment."""

import datetime
import os

from tezgah import schemas
from tezgah.plans import catalogue_versions

T = datetime.datetime


def _updates(spark, rows):
    return spark.createDataFrame(rows, schemas.PRODUCT_UPDATES)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is None, str(v)) for v in r])


def test_applying_the_same_log_twice_changes_nothing(spark, scratch):
    products = spark.createDataFrame([("P1", "a", "c", "n"), ("P2", "b", "c", "n")], schemas.PRODUCTS)
    updates = _updates(spark, [(1, "P1", "z", "c", "n", "upsert", T(2026, 1, 1)), (2, "P2", None, None, None, "delete", T(2026, 1, 2))])
    root = os.path.join(scratch, "catalogue")
    v1 = catalogue_versions.apply_change_log(spark, root, updates, products)
    v2 = catalogue_versions.apply_change_log(spark, root, updates)
    assert (v1, v2) == (1, 2)
    assert _sorted(catalogue_versions.read_catalogue(spark, root, 1)) == _sorted(
        catalogue_versions.read_catalogue(spark, root)
    )
