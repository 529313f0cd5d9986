"""Score texts with a language model that predicts each byte by partial matching.

The model is a trie of byte contexts: for every context of up to four bytes, how often each
byte followed it in the texts to learn from.  A byte is predicted from the longest context
that is known.  Where it never followed there, the model escapes to the next shorter context
and leaves out the bytes that the longer one already offered; the chance to escape is the
share of distinct bytes among all that was seen.

The trie stays distributed.  Documents are scored in blocks: a block asks for its distinct
strings of five bytes, the owner of their context prices each string once, whichever
blocks ask for it, and the prices go back to the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tezgah.llm.tables import by_bytes, read
from tezgah.session import stored

#: Bytes of the longest contexts.
ORDER = 4
#: Bytes of text that are scored together, and bytes of it that are taken apart at a time: a
#: number for each byte takes eight times the memory of the text.
BLOCK_BYTES = 12 << 20
SLICE_BYTES = 2 << 20
#: Stands before and after each text; UTF-8 never uses this byte.
EDGE = b"\xff"
#: What the word model adds to each count.
SMOOTHING = 0.1

RESULTS = T.StructType([
    T.StructField("n_tokens", T.LongType()),
    T.StructField("n_known", T.LongType()),
    T.StructField("train_tokens", T.LongType()),
    T.StructField("base_score", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])


def byte_strings(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for each byte and the ``order`` bytes before it, and where each text begins.

    Every text is followed by one edge byte, which counts as its last byte.
    """
    edge = EDGE * order
    data = np.frombuffer(edge + edge.join(texts) + edge, np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    found = np.zeros(len(data) - order, np.int64)
    for back in range(order, -1, -1):
        found <<= 8
        found |= data[order - back : len(data) - back]
    # Of the edge bytes between two texts only the first one is predicted.
    wanted = np.ones(len(found), bool)
    ends = np.cumsum(sizes + order) - order
    for more in range(1, order):
        wanted[ends + more] = False
    begins = np.cumsum(sizes + 1) - (sizes + 1)
    return found[wanted], begins


def words(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts with A-Z in lower case, and where each text begins.

    An empty word ends each text.
    """
    found: list[bytes] = []
    begins = []
    for text in texts:
        begins.append(len(found))
        found += text.lower().split()
        found.append(b"")
    return pa.array(found, pa.binary()).dictionary_encode(), np.array(begins)


def texts_of(part: pa.RecordBatch) -> list[bytes]:
    return [t.encode() for t in part["text"].to_pylist()]


class Level:
    """What followed the contexts of one length: counts, totals, and numbers of distinct bytes."""

    def __init__(self, strings: np.ndarray, counts: np.ndarray):
        self.strings, self.counts = strings, counts
        contexts = strings >> 8
        begins = np.flatnonzero(np.diff(contexts, prepend=-1))
        self.begins, self.contexts = begins, contexts[begins]
        self.totals = np.add.reduceat(counts, begins) if len(begins) else counts
        self.distinct = np.diff(np.append(begins, len(strings)))

    def shorter(self, order: int) -> Level:
        """The level of contexts with one byte less, ``order`` bytes."""
        return Level(*summed(self.strings & ((1 << 8 * (order + 1)) - 1), self.counts))

    def offered_below(self, below: Level, order: int) -> np.ndarray:
        """For each context, how often its bytes followed the next shorter context."""
        at = np.searchsorted(below.strings, self.strings & ((1 << 8 * order) - 1))
        return np.add.reduceat(below.counts[at], self.begins) if len(self.begins) else self.totals


def summed(strings: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct strings in order, with their counts added up."""
    order = np.argsort(strings, kind="stable")
    strings, counts = strings[order], counts[order]
    begins = np.flatnonzero(np.diff(strings, prepend=-1))
    return strings[begins], np.add.reduceat(counts, begins) if len(begins) else counts


def find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of wanted values, and which of them are there at all."""
    at = np.searchsorted(sorted_values, wanted)
    at[at == len(sorted_values)] = 0
    return at, (sorted_values[at] == wanted if len(sorted_values) else np.zeros(len(wanted), bool))


def prices(strings: np.ndarray, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, order: int) -> np.ndarray:
    """log10 of the chance of the last byte of each string after the bytes before it.

    ``strings`` has all strings that share their last two context bytes, with their counts in
    the texts to learn from (0 if there are none).  ``pairs`` are all pairs of bytes.
    """
    levels = {order: Level(*summed(strings[counts > 0], counts[counts > 0]))}
    for k in range(order - 1, 1, -1):
        levels[k] = levels[k + 1].shorter(k)
    levels[1] = Level(*summed(pairs, pair_counts))
    levels[0] = levels[1].shorter(0)
    found = np.zeros(len(strings))
    left = np.arange(len(strings))
    offered, distinct = np.zeros(len(strings), np.int64), np.zeros(len(strings), np.int64)
    for k in range(order, -1, -1):
        level = levels[k]
        here = strings[left] & ((1 << 8 * (k + 1)) - 1)
        context, known = find(level.contexts, here >> 8)
        at, seen = find(level.strings, here)
        if known.any():
            kinds = np.where(known, level.distinct[context] - distinct, 0)
            whole = np.where(known, level.totals[context] - offered, 0) + kinds
            chance = np.where(seen, level.counts[at] if len(level.counts) else 0, kinds)
            # Nothing new after a context means a certain escape.
            sure = whole == 0
            found[left] += np.where(sure, 0.0, np.log10(np.where(sure, 1, chance) / np.where(sure, 1, whole)))
            if k:
                below = level.offered_below(levels[k - 1], k)
                offered = np.where(known, below[context], offered)
            distinct = np.where(known, level.distinct[context], distinct)
        left, offered, distinct = left[~seen], offered[~seen], distinct[~seen]
    found[left] -= np.log10(256 - distinct)
    return found


def contents(table: pa.Table, order: int) -> pa.Table:
    """The distinct byte strings and words of a block, and how often each is in the texts to learn from."""
    strings, counts, known = [], [], []
    for part in by_bytes(table.to_batches(), "text", SLICE_BYTES):
        texts, learnt = texts_of(part), pc.fill_null(part["_learn"], False).to_numpy(zero_copy_only=False)
        found, begins = byte_strings(texts, order)
        found <<= 1
        found |= np.repeat(learnt, np.diff([*begins, len(found)]))
        found.sort()
        first = np.append(0, 1 + np.flatnonzero((found[1:] ^ found[:-1]) > 1))
        counts.append(np.add.reduceat(found & 1, first))
        strings.append(found[first] >> 1)
        coded, begins = words(texts)
        found = coded.indices.to_numpy()
        times = np.bincount(found, np.repeat(learnt, np.diff([*begins, len(found)]))).astype(np.int64)
        known.append(pa.table({"word": coded.dictionary, "n": times}))
    held, times = summed(np.concatenate(strings), np.concatenate(counts))
    named = pa.concat_tables(known).group_by("word", use_threads=False).aggregate([("n", "sum")]).combine_chunks()
    pa.default_memory_pool().release_unused()
    return pa.table({
        "_block": np.full(len(held) + len(named), table["_block"][0].as_py()),
        "string": pa.concat_arrays([pa.array(held), pa.nulls(len(named), pa.int64())]),
        "word": pa.chunked_array([pa.nulls(len(held), pa.binary()), *named["word"].chunks]),
        "n": np.concatenate([times, named["n_sum"].to_numpy()]),
    })


def scores(table: pa.Table, answered: pa.Table, order: int, learnt: int, distinct: int) -> list[np.ndarray]:
    """The columns of :data:`RESULTS` for the texts of a block, from the values of its strings and words."""
    of = {}
    for kind in ("string", "word"):
        asked = answered[kind].is_valid()
        of[kind] = answered[kind].filter(asked).combine_chunks(), answered["value"].filter(asked).to_numpy()
    found = []
    for part in by_bytes(table.to_batches(), "text", SLICE_BYTES):
        texts = texts_of(part)
        strings, begins = byte_strings(texts, order)
        keys, values = of["string"]
        score = np.add.reduceat(values[pc.index_in(pa.array(strings), keys).to_numpy()], begins)
        coded, begins = words(texts)
        keys, values = of["word"]
        counts = values[pc.index_in(coded.dictionary, keys).to_numpy()][coded.indices.to_numpy()]
        base = np.log10((counts + SMOOTHING) / (learnt + SMOOTHING * (distinct + 1)))
        known = np.add.reduceat((counts > 0).astype(np.int64), begins)
        sizes = np.diff([*begins, len(counts)])
        found.append((sizes, known, np.full(len(texts), learnt), np.add.reduceat(base, begins), score))
    pa.default_memory_pool().release_unused()
    return [np.concatenate(column) for column in zip(*found)]


def score_texts(docs: DataFrame, learn: str, order: int = ORDER) -> DataFrame:
    """Replace ``text`` by what two language models say about it.

    Both learn from the rows whose boolean column ``learn`` is true.  ``score`` is the log10
    probability of the whole text, its end included, by partial matching of bytes.
    ``base_score`` is that of its words, each by its own frequency, with A-Z in lower case
    and an end after the last one.  ``n_tokens`` counts words and end, ``n_known`` those
    that were learnt, and ``train_tokens`` all that were learnt from.

    Takes columns doc_id, text and ``learn``, and keeps all others.  A null text is empty,
    and an empty text still has its end.  Repeated rows are learnt and scored each time.
    Without rows to learn from, all bytes are equally likely.
    """
    if order < 2:
        raise ValueError("contexts need two bytes at least")
    kept = [c for c in docs.columns if c != "text" and c not in RESULTS.fieldNames()]
    text = F.coalesce("text", F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + total // BLOCK_BYTES)).alias("_block")
    blocks = docs.select(block, text.alias("text"), *kept)

    asked = stored(
        blocks.select("_block", "text", F.col(learn).alias("_learn")).groupBy("_block")
        .applyInArrow(lambda table: contents(table, order), "_block long, string long, word binary, n long"),
        "asked",
    )
    strings = asked.where("string is not null").groupBy("string").agg(F.sum("n").alias("n"))
    strings = stored(strings, "byte-strings")
    known = stored(asked.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "known-words")
    # At most 65,536 pairs of bytes, however long the texts.
    pair = F.col("string").bitwiseAND(F.lit(0xFFFF)).alias("pair")
    pairs = strings.where("n > 0").groupBy(pair).agg(F.sum("n").alias("n")).toArrow()
    pair, pair_n = (pairs[c].to_numpy() for c in ("pair", "n"))
    learnt, distinct = known.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            table = pa.Table.from_batches(held)
            found = prices(table["string"].to_numpy(), table["n"].to_numpy(), pair, pair_n, order)
            for batch in pa.table({"string": table["string"], "value": found}).combine_chunks().to_batches():
                yield batch

    context = F.shiftright("string", 8).bitwiseAND(F.lit(0xFFFF))
    priced = strings.repartition(context).mapInArrow(price, "string long, value double")
    answers = asked.join(priced, "string").select("_block", "string", "word", "value").unionByName(
        asked.drop("n").join(known, "word").select("_block", "string", "word", F.col("n").cast("double").alias("value"))
    )
    schema = T.StructType([f for f in blocks.schema if f.name in kept] + list(RESULTS))

    def score(table: pa.Table, answered: pa.Table) -> pa.Table:
        results = scores(table, answered, order, learnt, distinct)
        return pa.table(
            [table[c] for c in kept] + [pa.array(x) for x in results], names=[f.name for f in schema]
        )

    return blocks.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(score, schema)


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under models learnt from nine tenths of all documents."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = score_texts(docs.withColumns({"held_out": held_out, "learn": ~held_out}), "learn")
    return found.select("doc_id", "held_out", *RESULTS.fieldNames())
