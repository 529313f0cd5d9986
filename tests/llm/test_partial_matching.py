import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import SCHEMA, odd_documents
from tezgah.llm import partial_matching as pm


def plain_trie(texts, order):
    """Context to counts of the bytes that followed it, for all contexts up to that length."""
    trie = defaultdict(Counter)
    for text in texts:
        data = b"\xff" * order + text + b"\xff"
        for i in range(order, len(data)):
            for k in range(order + 1):
                trie[data[i - k : i]][data[i]] += 1
    return trie


def plain_chance(trie, context, byte):
    excluded, chance = set(), 1.0
    for k in range(len(context), -1, -1):
        found = {b: n for b, n in trie.get(context[len(context) - k :], {}).items() if b not in excluded}
        if not found:
            continue
        whole = sum(found.values()) + len(found)
        if byte in found:
            return chance * found[byte] / whole
        chance *= len(found) / whole
        excluded |= found.keys()
    return chance / (256 - len(excluded))


def plain_score(trie, text, order):
    data = b"\xff" * order + text + b"\xff"
    return sum(math.log10(plain_chance(trie, data[i - order : i], data[i])) for i in range(order, len(data)))


@pytest.mark.parametrize("block_bytes", [3_000, 8 << 20])
def test_scores_equal_a_trie_in_memory(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(pm, "BLOCK_BYTES", block_bytes)
    rows = [r for r in odd_documents() if len(r[1] or "") < 30_000]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "doc_id % 3 != 0 as learn", "'x' as word", "1 as score")
    learn = [(r[1] or "").encode() for r in rows if r[0] is not None and r[0] % 3]
    trie = plain_trie(learn, 4)
    known = Counter(w for t in learn for w in [*t.lower().split(), b""])
    n, v = sum(known.values()), len(known)

    expected = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        words = [*data.lower().split(), b""]
        base = sum(math.log10((known[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        expected.append((doc_id, len(words), sum(w in known for w in words), n, base, plain_score(trie, data, 4)))
    found = pm.score_texts(docs, "learn")
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "learn", "word", *pm.RESULTS.fieldNames()]
    got = [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found.collect()]
    key = lambda r: (str(r[0]), r[1], round(r[5], 4))
    assert [tuple(map(str, r[:4])) for r in sorted(got, key=key)] == [tuple(map(str, r[:4])) for r in sorted(expected, key=key)]
    for a, b in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert a[4:] == pytest.approx(b[4:], rel=1e-9)


def test_chances_after_a_context_add_up_to_one():
    rng = random.Random(4)
    texts = [bytes(rng.choices(b"abcab ", k=50)) for _ in range(20)]
    strings, _ = pm.byte_strings(texts, 4)
    pairs, pair_n = pm.summed(strings & 0xFFFF, np.ones(len(strings), np.int64))
    for context in (b"abca", b"zzab", b"zzzz", b"\xff\xff\xff\xff"):
        asked = (int.from_bytes(context) << 8) + np.arange(256)
        alike = np.unique(strings[(strings >> 8) & 0xFFFF == int.from_bytes(context) & 0xFFFF])
        every = np.union1d(asked, alike)
        counts = np.array([np.count_nonzero(strings == s) for s in every])
        found = pm.prices(every, counts, pairs, pair_n, 4)
        assert (10 ** found[np.isin(every, asked)]).sum() == pytest.approx(1)


def test_held_out_prose_is_likelier_than_shuffled_prose(spark):
    rng = random.Random(8)
    words = ["river", "stone", "lamp", "garden", "window", "paper", "cloud", "winter"]
    prose = [" ".join(rng.choices(words, k=60)) for _ in range(60)]
    rows = [(i, t, i >= 10) for i, t in enumerate(prose)]
    rows += [(100 + i, "".join(rng.sample(t, len(t))), False) for i, t in enumerate(prose[:10])]
    scores = {r.doc_id: r.score for r in pm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), "learn").collect()}
    assert all(scores[i] > scores[100 + i] / 3 for i in range(10))


def test_empty_table_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string").selectExpr("*", "false as learn")
    assert pm.score_texts(docs.limit(0), "learn").count() == 0
    got = {r.doc_id: (r.n_tokens, r.n_known, r.base_score, r.score) for r in pm.score_texts(docs, "learn").collect()}
    assert got[1] == pytest.approx((2, 0, 0, -3 * math.log10(256)))
    assert got[2] == pytest.approx((1, 0, 0, -math.log10(256)))


def test_a_block_is_taken_apart_in_slices(monkeypatch):
    monkeypatch.setattr(pm, "SLICE_BYTES", 100_000)
    text = "river stone lamp " * 300
    block = pa.table({"text": [text] * 1000, "_learn": [True] * 1000, "_block": [0] * 1000})
    tracemalloc.start()
    found = pm.contents(block, 4)
    values = found.set_column(found.schema.get_field_index("n"), "value", found["n"].cast("double"))
    sizes, known, *_ = pm.scores(block, values, 4, 1000, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < len(text) * 1000
    assert (sizes.tolist(), known.tolist()) == ([901] * 1000, [901] * 1000)
    assert dict(zip(found["word"].to_pylist(), found["n"].to_pylist()))[b"lamp"] == 300_000
