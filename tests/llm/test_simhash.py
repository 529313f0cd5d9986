import numpy as np
import pytest
import xxhash

from tests.llm.rows import SCHEMA, odd_documents
from tezgah.llm import simhash


def plain_fingerprint(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in lowered.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest index that each fingerprint reaches over links of three bits or fewer."""
    top = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin(a ^ b).count("1") <= 3 and top[j] < top[i]:
                    top[i], changed = top[j], True
    return top


def test_groups_equal_comparing_all_pairs(spark):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as component_id", "1 as node")
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    prints = [plain_fingerprint(r[1]) for r in rows]
    top = plain_groups(prints)
    expected = [
        (r[0], p, min(s[0] for s, t in zip(rows, top) if t == own and s[0] is not None))
        for r, p, own in zip(rows, prints, top)
    ]
    got = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("split", [50_000, 7])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, split):
    monkeypatch.setattr(simhash, "NODE_SPLIT", split)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 6, dtype=np.uint64)
    values = {int(c) for c in centres} | {0, 2**64 - 1}
    for centre in centres:
        for _ in range(40):
            flips = rng.choice(64, rng.integers(1, 6), replace=False)
            values.add(int(centre) ^ sum(1 << int(b) for b in flips))
    signed = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    top = list(range(len(signed)))

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for link in links:
        assert bin((link.a ^ link.b) % 2**64).count("1") <= 64
        a, b = root(signed.index(link.a)), root(signed.index(link.b))
        top[max(a, b)] = min(a, b)
    assert [root(i) for i in range(len(signed))] == plain_groups([v % 2**64 for v in signed])


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
