"""Stored order lines: merging, readers, stops and replays."""

import os

import pytest

from tests import fixture_data
from tezgah.plans.stored_lines import StoredLines


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def test_many_batches_leave_few_folders(spark, scratch):
    lines = fixture_data.order_lines(spark).coalesce(1).persist()
    table = StoredLines(spark, scratch, fan_in=3, keep_seconds=0)
    assert table.read().count() == 0
    for batch_id in range(14):
        table.add(lines if batch_id % 2 else lines.limit(0), batch_id)
        assert len(os.listdir(os.path.join(table.path, "data"))) <= 6
        assert len(os.listdir(os.path.join(table.path, "versions"))) == 1
    assert _rows(table.read()) == sorted(_rows(lines) * 7, key=lambda row: [(v is None, str(v)) for v in row])
    lines.unpersist()


def test_readers_stops_and_replays(spark, scratch, monkeypatch):
    lines = fixture_data.order_lines(spark).coalesce(1)
    n = lines.count()
    table = StoredLines(spark, scratch, fan_in=2)
    table.add(lines, 0)
    reader = table.read()

    def stop(*args):
        raise RuntimeError("stopped")

    # A stop after the lines were written, but before they count.
    with monkeypatch.context() as patch:
        patch.setattr(table, "_commit", stop)
        with pytest.raises(RuntimeError):
            table.add(lines, 1)
    assert table.read().count() == n
    # A stop between the batch and the merge that follows it.
    restarted = StoredLines(spark, scratch, fan_in=2)
    with monkeypatch.context() as patch:
        patch.setattr(restarted, "_due", stop)
        with pytest.raises(RuntimeError):
            restarted.add(lines, 1)
    assert restarted.read().count() == 2 * n
    for batch_id in (1, 0):
        restarted.add(lines, batch_id)
        assert restarted.read().count() == 2 * n
    assert len(restarted._current()[2]) == 1
    # The merge has replaced what this reader opened, and left it in place.
    assert reader.count() == n
