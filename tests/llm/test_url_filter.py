import random
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tezgah.llm.url_filter import RULES, block_scores, filter_urls


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:].split("?")[0].split("#")[0]
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), path


def plain_rule(host, path):
    fits = [
        (len(rule), rule, verdict) for verdict, rule in RULES
        if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])
    ]
    return max(fits)[1:] if fits else None


URLS = [
    None, "", "no scheme/net/", "http://", "http://net/", "http://NET", "http://a.net/x?y=1#z", "https://www.Example.net/en/1", "http://example.com/de/?a",
    "http://x.example.com/de/a/b", "http://x.example.com/en/a", "http://b.org/fr/", "http://b.org?/fr/", "http://planet/", "http://a.net#/x", "http://a.b/c://d.net/", "http://a.org/fr/\nx",
]


def test_hosts_paths_and_rules(spark):
    rows = [(i, u) for i, u in enumerate(URLS * 2)]
    found = filter_urls(spark.createDataFrame(rows, "page_id long, url string").withColumn("rule", F.lit(3))).collect()
    assert len(found) == len(rows)
    for row in found:
        host, path = plain_parts(row.url)
        rule = plain_rule(host, path)
        assert (row.host, row.path, row.rule) == (host, path, rule and rule[0])
        assert row.verdict == rule[1] if rule else row.verdict in ("allow", "block")


def test_held_out_urls_are_told_apart(spark):
    rng = random.Random(3)
    word = lambda k: "".join(rng.choices("abcdefghijklmnop", k=k))
    rows = []
    for i in range(600):
        bad = i % 3 == 0
        host = f"{word(4)}-{word(5)}-{rng.randint(100, 999)}.shop.test" if bad else f"{word(6)}.{word(4)}.test"
        path = f"/{rng.randint(10**6, 10**8)}?id={rng.randint(1, 999)}&ref={word(9)}" if bad else f"/{word(5)}/{word(7)}"
        rows.append((i, f"http://{host}{path}", int(bad)))
    urls = spark.createDataFrame(rows, "page_id long, url string, bad int")
    scored = block_scores(urls, F.when(F.col("page_id") < 400, F.col("bad"))).where("page_id >= 400").collect()
    assert sum((r.block_score >= 0.5) == bool(r.bad) for r in scored) > 0.95 * len(scored)
    assert urlsplit(rows[0][1]).netloc == next(r.host for r in block_scores(urls.limit(1), F.lit(1)).collect())


@pytest.mark.parametrize("label", [None, 1])
def test_without_two_kinds_of_labels(spark, label):
    urls = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert [r.block_score for r in block_scores(urls, F.lit(label)).collect()] == [label or 0]
    assert filter_urls(urls.limit(0)).count() == 0
