import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import SCHEMA, odd_documents, prose
from tezgah.llm import repeated_strings
from tezgah.llm.repeated_strings import cut_repeats, string_ranks, suffix_order


def plain_cut(texts, length=200):
    """Removed runs and remaining bytes of each text, by counting every string."""
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for r in raws:
        gone = np.zeros(len(r) + 2, int)
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i + 1] += 1
                gone[i + length + 1] -= 1
        cover = np.cumsum(gone) > 0
        edges = np.flatnonzero(np.diff(cover))
        out.append((len(r), list(zip(edges[::2].tolist(), edges[1::2].tolist())), bytes(b for b, g in zip(r, cover[1:]) if not g)))
    return out


def test_suffixes_are_ordered_in_two_stages():
    rng = random.Random(1)
    for letters in ("ab", "abcdefgh", "a"):
        text = "".join(rng.choices(letters, k=300)).encode() + b"aaaa" * 30 + b"\0"
        raw = np.frombuffer(text, np.uint8)
        order = suffix_order(raw, string_ranks(raw))
        assert sorted(order.tolist()) == list(range(len(text)))
        suffixes = [text[i : i + 200] for i in order]
        assert suffixes == sorted(suffixes)


@pytest.mark.parametrize("contexts", [20_000, 2])
def test_cuts_what_counting_every_string_cuts(spark, monkeypatch, contexts):
    monkeypatch.setattr(repeated_strings, "CONTEXTS", contexts)
    rng = random.Random(11)
    rows = [r for r in odd_documents() if len(r[1] or "") < 6000]
    passage = prose(rng, 45)
    for i in range(40):  # parts of one passage, cut at any place
        a, b = sorted(rng.sample(range(len(passage)), 2))
        rows.append((2000 + i, prose(rng, 6) + passage[a:b] + prose(rng, 6), "en", "a", 0))
    rows.append((3000, passage + " between " + passage, "en", "a", 0))
    rows.append((3001, "abcdefg" * 100 + "é" * 150, "en", "a", 0))
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as kept", "2 as start")
    got = [(r.n_bytes, [(s.start, s.end) for s in r.removed], bytes(r.kept)) for r in cut_repeats(docs).collect()]
    assert sorted(got) == sorted(plain_cut([r[1] for r in rows]))


@pytest.mark.parametrize("chunk", [1 << 20, 1000])
def test_every_string_has_one_context(monkeypatch, chunk):
    monkeypatch.setattr(repeated_strings, "CHUNK", chunk)
    text = prose(random.Random(2), 2000).encode() + b"aaaa" * 100 + b"abcd" * 100
    start, end, grams, contexts = repeated_strings.anchors(np.frombuffer(text, np.uint8))
    assert np.array_equal(np.concatenate([np.arange(a, b - 199) for a, b in zip(start, end)]), np.arange(len(text) - 199))
    # Equal contexts have equal hashes, and different ones don't.
    assert len(set(contexts.tolist())) == len({text[a:b] for a, b in zip(start, end)})
    assert all(len(repeated_strings.anchors(np.frombuffer(text[:n], np.uint8))[0]) == (n > 199) for n in (0, 31, 199, 200))


def test_empty_table(spark):
    assert cut_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
