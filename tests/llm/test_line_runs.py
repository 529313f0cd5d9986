import pytest

from tests.llm.rows import SCHEMA, odd_documents
from tezgah.llm import line_runs
from tezgah.llm.line_runs import LineRuns, drop_common_lines

SPACES = " \t\n\x0b\f\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))


def plain_drop(rows):
    """(doc_id, text) to (lines, dropped lines, text), deciding over all rows in memory."""
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(doc_id)
    last = {k: max((d for d in ids if d is not None), default=None) for k, ids in holders.items() if len(ids) >= 3}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if last.get(key(x), doc_id) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), text if len(kept) == len(lines) else "\n".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("batches", [1, 4, 6])
def test_drops_what_a_decision_in_memory_drops(spark, batches):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as line", "1 as n_dropped")
    found = drop_common_lines(docs, batches=batches)
    got = sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in found.collect()), key=str)
    assert got == plain_drop([(r[0], r[1]) for r in rows])
    assert sum(r[2] for r in got) > 10
    assert "line" in found.columns


def test_runs_are_compacted_by_level(spark):
    runs = LineRuns(spark, fan_in=2)
    for doc_id in range(5):
        runs.add(spark.createDataFrame([(b"same", doc_id), (b"own%d" % doc_id, doc_id)], "line binary, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    held = {bytes(r.line): (r.n_docs, r.last_doc) for r in runs.lines().collect()}
    assert held == {b"same": (5, 4)} | {b"own%d" % d: (1, d) for d in range(5)}


def test_empty_table(spark):
    assert line_runs.drop_common_lines(spark.createDataFrame([], SCHEMA)).count() == 0
