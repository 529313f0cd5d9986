import math
import random
import re
from collections import Counter

import pytest

from tests.llm.rows import SCHEMA, odd_documents, prose
from tezgah.llm import ranked_search as rs


def terms(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(rows, queries, top):
    docs = [(doc_id, Counter(terms(text))) for doc_id, text in rows]
    docs = [(doc_id, found) for doc_id, found in docs if found]
    n_docs, n_terms = len(docs), sum(sum(found.values()) for _, found in docs)
    df = Counter(t for _, found in docs for t in found)
    asked = {}
    for item_id, text in queries:
        asked.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, wanted in asked.items():
        scored = []
        for doc_id, found in docs:
            length = 10 + 90 * sum(found.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * found[t] // (1000 * found[t] + 8 * length))
                for t in wanted if t in found
            )
            if score:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_bytes,bundle", [(2_000, 7), (4 << 20, 256)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, shard_bytes, bundle):
    monkeypatch.setattr(rs, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(rs, "BUNDLE_QUERIES", bundle)
    rng = random.Random(11)
    rare = [f"word{i}" for i in range(80)]
    rows = [(r[0], r[1]) for r in odd_documents()]
    rows += [(1000 + i, prose(rng, rng.randint(5, 60)) + " " + " ".join(rng.choices(rare, k=4))) for i in range(300)]
    queries = [(i, prose(rng, rng.randint(1, 12)) + " Word%d" % rng.randint(0, 90)) for i in range(40)]
    queries += [(50, None), (51, ""), (52, "!?"), (53, "nowhere"), (None, "river"), (3, "stone"), queries[4]]
    index = rs.build_index(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, shard int"))
    found = rs.search(index, spark.createDataFrame([(*q, "x") for q in queries], "item_id long, text string, term string"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(rows, queries, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert rs.search(rs.build_index(docs.limit(0)), queries).count() == 0
    assert rs.search(rs.build_index(docs), queries.limit(0)).count() == 0
