"""A quality score for texts from regularised quadratic discriminant analysis.

Each class of labelled documents is described by the mean and the covariance of transformed
text statistics.  Covariances are shrunk towards the pooled variances, and their Cholesky
factors are computed once.  The score compares the two classes' log densities.
"""

from __future__ import annotations

import math
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tezgah.llm.tables import read, with_text_results
from tezgah.session import stored

#: Share of the pooled variances in each class covariance.
SHRINKAGE = 0.1
PASS_SCORE = 0.7

STATISTICS = [
    "log words", "mean word bytes", "upper-case share", "digit share", "symbol share", "other punctuation share",
    "beyond ASCII share", "distinct words", "words equal to the one before", "repeated lines",
]
RESULTS = T.StructType([T.StructField("statistics", T.ArrayType(T.DoubleType()))])

_UPPER, _DIGITS = slice(65, 91), slice(48, 58)
_SYMBOLS = np.frombuffer(b"#$%&*+<=>@[\\]^_`{|}~", np.uint8)
_POINTS = np.frombuffer(b"!\"'(),-./:;?", np.uint8)


def statistics(text: str) -> list[float]:
    """Transformed statistics of a whole text; those of an empty text are zeros."""
    raw = text.encode()
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = sum(map(len, words))
    lines = [line for line in raw.split(b"\n") if line]
    # Roots spread small shares, where most texts lie.
    share = lambda part, whole: math.sqrt(max(0.0, float(part)) / whole)
    return [
        math.log1p(len(words)),
        math.log(size / len(words)),
        share(counts[_UPPER].sum(), size),
        share(counts[_DIGITS].sum(), size),
        share(counts[_SYMBOLS].sum(), size),
        share(counts[_POINTS].sum(), size),
        share(counts[128:].sum(), size),
        math.log1p(len(set(words))) / math.log1p(len(words)),
        share(sum(map(eq, words, words[1:])), len(words)),
        share(len(lines) - len(set(lines)), max(1, len(lines))),
    ]


def with_statistics(docs: DataFrame, drop_text: bool = False) -> DataFrame:
    return with_text_results(docs, RESULTS, lambda: lambda texts: [[statistics(t) for t in texts]], drop_text=drop_text)


class Discriminant:
    """Means, cached inverse Cholesky factors and log weights of class 0 and class 1."""

    def __init__(self, counts, sums, products, shrinkage: float = SHRINKAGE):
        self.share = (counts[1] + 1) / (sum(counts) + 2)
        self.classes = []
        if min(counts) < 2:  # nothing to tell the classes apart by: every score is the share
            return
        means = [s / n for s, n in zip(sums, counts)]
        spreads = [p / n - np.outer(m, m) for p, n, m in zip(products, counts, means)]
        pooled = np.diag(sum(n * np.diag(s) for n, s in zip(counts, spreads)) / sum(counts) + 1e-6)
        for n, mean, spread in zip(counts, means, spreads):
            factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * pooled)
            weight = math.log(n / sum(counts)) - np.log(np.diag(factor)).sum()
            self.classes.append((mean, np.linalg.inv(factor), weight))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        if not self.classes:
            return np.full(len(x), self.share)
        low, high = (w - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(axis=1) for mean, inverse, w in self.classes)
        return 1 / (1 + np.exp(np.clip(low - high, -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit to all rows of labelled (columns statistics, label 0 or 1) with one aggregation."""
    d = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = {
        r["label"]: r
        for r in labelled.where(F.col("label").isin(0, 1)).groupBy("label").agg(
            F.count("*").alias("n"),
            F.array(*[F.sum(v) for v in x]).alias("sums"),
            F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products"),
        ).collect()
    }
    counts, sums, products = [], [], []
    for label in (0, 1):
        row = rows.get(label)
        counts.append(row["n"] if row else 0)
        sums.append(np.array(row["sums"] if row else [0.0] * d))
        square = np.zeros((d, d))
        for (i, j), value in zip(pairs, row["products"] if row else []):
            square[i, j] = square[j, i] = value
        products.append(square)
    return Discriminant(counts, sums, products, shrinkage)


def with_scores(measured: DataFrame, model: Discriminant) -> DataFrame:
    """Add ``score`` (0 to 1, higher: class 1 likelier) to rows with statistics."""
    schema = T.StructType([*measured.drop("score").schema, T.StructField("score", T.DoubleType())])

    def run(batches):
        for batch in batches:
            x = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(x))], names=schema.names)

    return measured.drop("score").mapInArrow(run, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document after learning from the labelled ones that aren't held out.

    A quarter of the doc_ids, by their checksum, is held out.  Documents without an id are
    scored but never learnt from, and so are those whose label is neither 0 nor 1.
    """
    held_out = lambda doc_id: F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
    measured = stored(with_statistics(read(spark, folder, "documents", "doc_id", "text"), drop_text=True), "statistics")
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit(measured.join(labels.where(~held_out(F.col("doc_id"))), "doc_id"))
    return with_scores(measured, model).select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= PASS_SCORE).cast("int").alias("predicted"),
    )
