import random

from tezgah.operators import components
from tezgah.operators.components import connected_components


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    whole = components._round_stored
    monkeypatch.setattr(components, "_round_stored", lambda edges: rounds.append(1) or whole(edges))
    order = list(range(1000))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(2000, 2001), (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1000)} | {2000: 2000, 2001: 2000}
    assert len(rounds) <= 20


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
