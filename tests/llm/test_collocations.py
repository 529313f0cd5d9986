import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import SCHEMA, odd_documents
from tezgah.llm import collocations as c


def plain_collocations(rows, least, top):
    """(text, lang) to the ranking, counting every phrase in memory."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang if lang is not None else "und"
        lowered = "".join(x.lower() if x.isascii() else x for x in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    frequent = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    covered = Counter()
    for (lang, *words), n in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inner = (lang, *words[i : i + k])
                covered[inner] = max(covered[inner], n)
    found = {}
    for phrase, a in frequent.items():
        if 100 * covered[phrase] >= 80 * a:
            continue
        lang, *words = phrase
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return [
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, all_found in sorted(found.items())
        for rank, (score, a, phrase, left, right) in enumerate(sorted(all_found)[:top], 1)
    ]


def talk(rng, n):
    words = ["New", "york", "city", "the", "of", "is", "a", "b c", "Straße", "漢", "in", "\x1cx"]
    return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "! "]) for _ in range(n))


@pytest.mark.parametrize("small_tasks", [False, True])
def test_equals_counting_every_phrase(spark, monkeypatch, small_tasks):
    if small_tasks:
        monkeypatch.setattr(c, "ROUTE_BYTES", 5_000)
        monkeypatch.setattr(c, "SLICE_BYTES", 3_000)
        monkeypatch.setattr(c, "TASK_SUFFIXES", 300)
        monkeypatch.setattr(c, "SORT_SUFFIXES", 70)
    rng = random.Random(3)
    rows = [(r[1], r[2]) for r in odd_documents()]
    rows += [(talk(rng, rng.randint(0, 300)), rng.choice(["en", "de", "und", None])) for _ in range(120)]
    rows += [("New York City is the talk of the town", "en")] * 40
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, route int, phrase string")
    got = [tuple(r) for r in c.collocations(docs, least=8, top=50).orderBy("lang", "rank").collect()]
    assert got == plain_collocations(rows, 8, 50)
    assert len(got) > 100


def test_quicksort_yields_the_sizes_of_frequent_prefixes():
    rng = np.random.default_rng(1)
    columns = rng.integers(0, 6, (3, 5000)).astype(np.int32)
    columns[2, columns[1] == 5] = -1
    counts = rng.integers(1, 4, 5000)
    expected = Counter()
    for column, n in zip(columns.T.tolist(), counts.tolist()):
        for depth in range(3):
            if column[depth] >= 0:
                expected[tuple(column[: depth + 1])] += n
    got = {
        tuple(columns[: depth + 1, p].tolist()): n
        for depth, pointers, sizes in c.equal_partitions(columns, counts, np.array([1, 300, 60]))
        for p, n in zip(pointers.tolist(), sizes.tolist())
    }
    assert got == {k: n for k, n in expected.items() if n >= (1, 300, 60)[len(k) - 1] and (len(k) < 3 or expected[k[:2]] >= 300)}


def test_few_words_are_python_objects_at_a_time():
    texts = ["river stone lamp " * 100] * 2000
    tracemalloc.start()
    words, columns = c.suffixes(texts, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words.tolist() == [b".", b"lamp", b"river", b"stone"]
    assert columns.shape == (4, 602_000)
    assert peak < 60 * columns.shape[1]


def test_packs_hold_each_distinct_suffix_once():
    texts = ["river stone lamp. garden river stone"]
    (pack,) = [p for p in c.packs_of("en", texts, 4, 1) if p["length"][0].as_py() == 4]
    words, columns, counts = c.unpack(pa.Table.from_batches([pack]), 4)
    found = sorted(tuple(words[i].as_py() for i in column if i >= 0) for column in columns.T.tolist())
    assert found == [(b"garden", b"river", b"stone"), (b"river", b"stone"), (b"river", b"stone", b"lamp"), (b"stone", b"lamp")]
    assert counts.tolist() == [1] * 4


def test_empty_table(spark):
    assert c.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
