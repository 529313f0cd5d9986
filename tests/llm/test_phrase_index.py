import random
import re

import pytest

from tests.llm.rows import SCHEMA, odd_documents
from tezgah.llm.phrase_index import Phrases, find_phrases


def plain_words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def least_edits(window, words):
    """Words to replace, insert or leave out until the window stands somewhere in the text."""
    column = list(range(len(window) + 1))
    best = column[-1]
    for word in words:
        above, column = column, [0]
        for i, own in enumerate(window):
            column.append(min(above[i] + (own != word), above[i + 1] + 1, column[i] + 1))
        best = min(best, column[-1])
    return best


def plain_overlap(text, items):
    """Hit positions, items found exactly, and items with at most a fifth of a window wrong."""
    words, hit, exact, near = plain_words(text), set(), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if own[i : i + size] == words[at : at + size]:
                    hit.update(range(at, at + size))
                    exact.add(item_id)
            if item_id not in near and least_edits(own[i : i + size], words) <= size // 5:
                near.add(item_id)
    return len(words), hit, exact, near - exact


@pytest.mark.parametrize("block_bytes", [1 << 24, 200])
def test_overlap_equals_sliding_every_window(spark, block_bytes):
    rows = [r for r in odd_documents() if len(r[1] or "") < 3000]
    items = [(1, " ".join(rows[31][1].split()[25:60])), (2, rows[4][1]), (3, "A"), (4, None), (5, "..."), (2, rows[4][1])]
    changed = rows[33][1].split()[25:50]
    changed[::9] = ["other"] * len(changed[::9])
    items.append((6, " ".join(changed)))
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 as n_words", "'x' as item_id")
    found = find_phrases(docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    got = [
        (r.text, r.n_words, {i for a, b in r.hits for i in range(a, b)}, set(r.item_ids), set(r.near_item_ids))
        for r in found.collect()
    ]
    named = lambda ids: {str(i) for i in ids}
    expected = []
    for r in rows:
        n, hit, exact, near = plain_overlap(r[1], items)
        expected.append((r[1], n, hit, named(exact), named(near)))
    order = lambda x: (str(x[0]), sorted(x[2]))
    assert sorted(got, key=order) == sorted(expected, key=order)
    assert any(x[3] for x in got) and any(x[4] for x in got)


def test_near_matches_belong_to_their_own_text():
    item = "one two three four five six seven eight nine ten"
    texts = {
        "nothing in common": False,
        "three four five six seven eight nine ten and more": True,
        "four five six seven eight nine ten and more": False,
        "so one two three four five six seven eight": True,
        "one two three four five new six seven eight nine ten": True,
        "one two three four six seven eight nine ten": True,
        "one two a three b four c five six seven eight nine ten": False,
        "": False,
    }
    phrases = Phrases([("a", item)])
    for order in (list(texts), list(texts)[::-1], list(texts)[1:]):
        assert [bool(near) for _, _, _, near in phrases.search(order)] == [texts[t] for t in order]
        assert not any(hits or exact for _, hits, exact, _ in phrases.search(order))


def test_near_matches_equal_edit_distances():
    rng = random.Random(3)
    draw = lambda n: " ".join(rng.choice("abcdef") for _ in range(n))
    items = [(i, draw(rng.randint(3, 14))) for i in range(12)]
    texts = [draw(rng.randint(0, 25)) for _ in range(300)]
    phrases = Phrases(items)
    for text, (n, _, exact, near) in zip(texts, phrases.search(texts)):
        assert (n, exact, near - exact) == (plain_overlap(text, items)[0], *plain_overlap(text, items)[2:])


def test_empty_benchmark_and_documents(spark):
    docs = spark.createDataFrame(odd_documents()[:3], SCHEMA)
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.hits for r in find_phrases(docs, none).collect()] == [[], [], []]
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_phrases(docs.limit(0), some).count() == 0
