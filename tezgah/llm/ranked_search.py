"""Rank all documents for each query of a set, with a positional-free index owned by terms.

The index lists, for every term and every shard of about 4 MB of text, the documents that
hold the term.  Queries travel in bundles through successive stages, each of which owns the
terms of one range of weights, the rarest first.  A bundle brings the scores that its
documents have so far, the stage adds what its own terms contribute, and the bundle goes on.
Documents leave a bundle once the terms still to come can't bring them among the best.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tezgah.llm.columns import lower_ascii
from tezgah.llm.tables import by_bytes, read
from tezgah.session import stored

#: Documents listed for each query.
TOP = 10
#: Bytes of text in a shard of the index, and queries in a bundle.
SHARD_BYTES = 4 << 20
BUNDLE_QUERIES = 256
#: Each stage owns the terms of at least this weight that no earlier one owns.
STAGES = (3000, 1000, 0)
#: No occurrence of a term adds more than its weight times this.
MOST_IMPACT = 1_000_000

_TERM_BYTES = {*b"0123456789", *ascii_lowercase.encode(), *range(128, 256)}
#: A-Z become lower case, and all ASCII characters that terms can't hold become spaces.
_PLAIN = bytes(
    b if b in _TERM_BYTES else b + 32 if chr(b) in ascii_uppercase else 32 for b in range(256)
)
TERMS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

INDEX = "shard long, term string, docs array<int>, counts array<int>, sizes array<int>, ids array<long>"


def index_shard(shard: int, ids: list[int | None], texts: list[str | None]) -> pa.RecordBatch:
    """One row for each term, and one with an empty term that lists the documents."""
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i]))
    ids = [ids[i] for i in order]
    tokens: list[bytes] = []
    ends = [0]
    for i in order:
        tokens += (texts[i] or "").encode().translate(_PLAIN).split()
        ends.append(len(tokens))
    sizes = np.diff(ends).astype(np.int32)
    coded = pa.array(tokens, pa.binary()).dictionary_encode()
    table = pa.table({"term": coded.indices, "doc": np.repeat(np.arange(len(ids), dtype=np.int32), sizes)})
    table = table.group_by(["term", "doc"], use_threads=False).aggregate([([], "count_all")])
    table = table.sort_by([("term", "ascending"), ("doc", "ascending")])
    term, doc = table["term"].to_numpy(), table["doc"].to_numpy()
    begins = np.flatnonzero(np.diff(term, prepend=-1))
    full = np.flatnonzero(sizes).astype(np.int32)
    offsets = pa.array(np.concatenate([[0], len(full) + begins, [len(full) + len(term)]]).astype(np.int32))
    listed = lambda first, rest: pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([first, rest]).astype(np.int32)))
    n = len(begins)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(n + 1, shard)),
            pa.concat_arrays([pa.array([""]), coded.dictionary.take(pa.array(term[begins])).cast(pa.string())]),
            listed(full, doc),
            listed(sizes[full], table["count_all"].to_numpy()),
            listed(sizes[full], sizes[doc]),
            pa.array([ids] + [None] * n, pa.list_(pa.int64())),
        ],
        names=["shard", "term", "docs", "counts", "sizes", "ids"],
    )


def build_index(docs: DataFrame) -> DataFrame:
    """A stored index of documents (columns doc_id, text).

    For each shard and term: the places of its documents in the shard (``docs``), how often
    each holds the term (``counts``), and how many terms each has (``sizes``).  The row with
    an empty term lists all documents that have terms, and in ``ids`` all doc_ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for n, part in enumerate(by_bytes(batches, "text", SHARD_BYTES)):
            yield index_shard(first + n, part["doc_id"].to_pylist(), part["text"].to_pylist())

    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, INDEX), "term-index")


def _keep_best(scores: np.ndarray, top: int, left: int) -> np.ndarray:
    """Places of the scores that can still be among the best once ``left`` is added at most."""
    places = np.flatnonzero(scores)
    if len(places) <= top:
        return places
    found = scores[places]
    least = np.partition(found, len(found) - top)[-top]
    if left:
        return places[found + left >= least]
    # Places follow the doc_ids, which settles ties.
    return np.sort(places[np.lexsort((places, -found))[:top]])


def search(index: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The best documents for each query (columns item_id, text): item_id, rank, doc_id, score.

    A term's weight falls with the share of documents that hold it, and a document gains by
    each query term according to how often it holds it, measured against its length.  Equal
    scores go to the smaller doc_id, and documents without any weighty query term are left out.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z in lower case.
    Null texts have none.  Rows of queries that share an item_id are one query; repeated
    documents are ranked one by one, and those without an id come after all others.
    """
    whole = index.where("term = ''").select(F.explode("sizes").alias("size")).agg(F.count("*"), F.sum("size")).first()
    n_docs, n_terms = whole[0], whole[1] or 1
    asked = stored(
        queries.select("item_id", F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(TERMS), F.lit(0))).alias("term")).distinct(),
        "query-terms",
    )
    held_by = index.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    stage = F.lit(len(STAGES) - 1)
    for s in reversed(range(len(STAGES) - 1)):
        stage = F.when(F.col("weight") >= STAGES[s], s).otherwise(stage)
    bundles = 1 + asked.select("item_id").distinct().count() // BUNDLE_QUERIES
    # What an item can still gain in later stages.
    later = F.coalesce(F.sum(F.col("weight") * MOST_IMPACT).over(
        Window.partitionBy("item_id").orderBy("stage").rangeBetween(1, Window.unboundedFollowing)
    ), F.lit(0))
    weighed = stored(
        asked.join(held_by, "term").withColumn("weight", weight).withColumn("stage", stage)
        .select("*", later.alias("later"), F.pmod(F.xxhash64("item_id"), F.lit(bundles)).alias("bundle")),
        "weighed-terms",
    )

    item = queries.schema["item_id"].dataType
    carried = T.StructType([
        T.StructField("bundle", T.LongType()), T.StructField("shard", T.LongType()), T.StructField("item_id", item),
        T.StructField("docs", T.ArrayType(T.IntegerType())), T.StructField("scores", T.ArrayType(T.LongType())),
    ])

    def add(key: tuple, before: pa.Table, owned: pa.Table) -> pa.Table:
        """Add what the terms of a stage contribute to the scores that a bundle brings."""
        places: dict = {}
        left: dict[int, int] = {}
        brought = [(places.setdefault(r["item_id"], len(places)), r["docs"], r["scores"]) for r in before.to_pylist()]
        terms = []
        for row, (items, weight) in enumerate(zip(owned["items"].to_pylist(), owned["weight"].to_pylist())):
            at = [places.setdefault(i["item_id"], len(places)) for i in items]
            left.update(zip(at, (i["later"] for i in items)))
            terms.append((np.array(at), weight, *(owned[c][row].values.to_numpy() for c in ("docs", "counts", "sizes"))))
        n = 1 + max([0, *(max(docs) for _, docs, _ in brought if docs), *(t[2].max() for t in terms)])
        scores = np.zeros((len(places), n), np.int64)
        for at, docs, found in brought:
            scores[at, docs] = found
        for at, weight, docs, counts, sizes in terms:
            counts, sizes = counts.astype(np.int64), sizes.astype(np.int64)
            length = 10 + 90 * sizes * n_docs // n_terms
            scores[at[:, None], docs] += weight * (1_000_000_000 * counts // (1000 * counts + 8 * length))
        best = [_keep_best(scores[at], top, left.get(at, 1 << 62)) for at in places.values()]
        bundle, shard = (k.as_py() for k in key)
        return pa.table(
            [
                pa.array([bundle] * len(places), pa.int64()), pa.array([shard] * len(places), pa.int64()),
                pa.array(places.keys(), owned.schema.field("items").type.value_type.field("item_id").type),
                pa.array(best, pa.list_(pa.int32())),
                pa.array([scores[at, docs] for at, docs in enumerate(best)], pa.list_(pa.int64())),
            ],
            names=carried.fieldNames(),
        )

    bundled = index.sparkSession.createDataFrame([], carried)
    for s in range(len(STAGES)):
        wanted = weighed.where(F.col("stage") == s).groupBy("bundle", "term", "weight").agg(
            F.collect_list(F.struct("item_id", "later")).alias("items")
        )
        owned = index.drop("ids").join(wanted, "term")
        bundled = bundled.groupBy("bundle", "shard").cogroup(owned.groupBy("bundle", "shard")).applyInArrow(add, carried)
    best = bundled.select("shard", "item_id", F.explode(F.arrays_zip("docs", "scores")).alias("found"))
    named = best.join(index.where("term = ''").select("shard", "ids"), "shard").select(
        "item_id", F.get("ids", F.col("found.docs")).alias("doc_id"), F.col("found.scores").alias("score")
    )
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are closest to each benchmark item by the terms they share."""
    index = build_index(read(spark, folder, "documents", "doc_id", "text"))
    return search(index, read(spark, folder, "benchmark", "item_id", "text"))
