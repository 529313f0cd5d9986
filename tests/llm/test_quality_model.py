import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, odd_documents, prose
from tezgah.llm.quality_model import STATISTICS, Discriminant, fit, with_scores, with_statistics


def made_up_texts(n, seed):
    """Ordinary prose (1), and shouting, stuttering or tabular text (0)."""
    rng = random.Random(seed)
    for i in range(n):
        text, label = prose(rng, rng.randint(5, 300)), int(rng.random() < 0.7)
        if not label:
            text = [text.upper().replace(" ", "!! "), " ".join(w + " " + w for w in text.split()), text.replace(" ", " | ")][i % 3]
        yield i, text, label


def test_held_out_texts_are_told_apart(spark):
    rows = list(made_up_texts(600, 1))
    measured = with_statistics(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    model = fit(measured.where("doc_id < 400"))
    found = with_scores(measured.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.label) for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_scores_equal_normal_densities():
    rng = np.random.default_rng(0)
    d = len(STATISTICS)
    groups = [rng.normal(0, 1, (50, d)), rng.normal(1, 2, (80, d))]
    model = Discriminant([50, 80], [g.sum(axis=0) for g in groups], [g.T @ g for g in groups], shrinkage=0.0)
    x = rng.normal(0, 2, (20, d))
    logs = []
    for g in groups:
        spread = np.cov(g.T, bias=True)
        away = x - g.mean(axis=0)
        logs.append(np.log(len(g)) - 0.5 * (np.linalg.slogdet(spread)[1] + np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread), away)))
    assert np.allclose(model.scores(x), 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500))), atol=1e-9)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA).withColumn("score", F.lit("x"))
    measured = with_statistics(docs)
    one_class = fit(measured.withColumn("label", F.lit(1)))
    none = fit(measured.limit(0).withColumn("label", F.lit(1)))
    assert {r.score > 0.9 for r in with_scores(measured, one_class).collect()} == {True}
    assert {r.score for r in with_scores(measured, none).collect()} == {0.5}
    assert with_scores(measured, none).count() == len(odd_documents())
