"""Partition sizes of a caller's own session."""

from tests.conftest import data_folder
from tezgah import session as settings
from tezgah.sources import tables

SIZES = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_reading_tables_lowers_large_partition_sizes_only(spark):
    session = spark.newSession()
    session.conf.set(SIZES[0], "128m")
    session.conf.set(SIZES[1], "2m")
    tables.order_lines(session, data_folder("sf0.001"))
    assert [session.conf.get(size) for size in SIZES] == ["16m", "2m"]


def test_shuffles_of_large_tables_start_with_more_partitions(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    lines = tables.order_lines(session, data_folder("sf0.001"))
    assert lines.distinct()._jdf.queryExecution().executedPlan().toString().count(", 3)") == 1
    monkeypatch.setattr(settings, "SHUFFLE_FILE_BYTES", 1000)
    lines = tables.order_lines(session, data_folder("sf0.001"))
    started = int(session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"))
    assert started > 10
    assert f", {started})" in lines.distinct()._jdf.queryExecution().executedPlan().toString()
