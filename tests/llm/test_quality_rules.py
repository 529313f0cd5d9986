import re
from collections import Counter

from tests.llm.rows import SCHEMA, odd_documents, prose
from tezgah.llm.quality_rules import BUCKET_STEP, FENCE, MEASURES, RATES, adaptive_limits, judge_texts


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_equal_plain_counts(spark):
    rows = odd_documents()
    rows.append((950, " ".join(["one two three four five six seven eight nine"] * 3 + ["a b c d e f g h i j k"] * 2), "en", "a", 1))
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as n_words", "'y' as kept")
    found = judge_texts(docs).collect()
    got = [(r.doc_id, r.text, *[r[m] for m in MEASURES]) for r in found]
    assert sorted(got, key=str) == sorted([(r[0], r[1], *plain_measures(r[1])) for r in rows], key=str)
    assert all(not r.kept for r in found if r.base_failed)


def test_limits_follow_language_and_source(spark):
    import random

    rng = random.Random(2)
    rows = [(i, prose(rng, 100), "en", "plain", 0) for i in range(60)]
    # In this source every text is full of symbols, which is usual there.
    rows += [(100 + i, prose(rng, 100).replace(" ", " $ "), "en", "code", 0) for i in range(60)]
    rows.append((200, prose(rng, 100).replace(" ", " $ "), "en", "plain", 0))
    kept = {r.doc_id: r.kept for r in judge_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i, k in kept.items() if not k] == [200]


def test_limits_are_near_exact_quantiles_and_do_not_depend_on_partitions(spark):
    import random

    rng = random.Random(5)
    rows = [
        (rng.choice(["en", None]), rng.choice("ab"), False, *[rng.choice([0.0, rng.lognormvariate(0, 2)]) for _ in RATES])
        for _ in range(3000)
    ] + [("en", "a", True, 1e9, 1e9, 1e9)] * 500
    measured = spark.createDataFrame(rows, ["lang", "source", "base_failed", *RATES])
    limits = lambda df: sorted((tuple(r) for r in adaptive_limits(df).collect()), key=str)
    found = limits(measured)
    assert found == limits(measured.repartition(13)) == limits(measured.orderBy("symbol_rate").coalesce(1))
    assert len(found) == 4
    for lang, source, *most in found:
        for i, (least, limit) in enumerate(zip(RATES.values(), most)):
            values = sorted(r[3 + i] for r in rows if r[:3] == (lang, source, False))
            half, upper = [values[-(-len(values) * k // 4) - 1] for k in (2, 3)]
            exact = upper + FENCE * max(upper - half, least)
            assert abs(limit - exact) <= (1 + FENCE) * (BUCKET_STEP - 1) * upper + 1e-9


def test_empty_table(spark):
    assert judge_texts(spark.createDataFrame([], SCHEMA)).count() == 0
