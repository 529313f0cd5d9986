"""Cut byte strings that a corpus holds more than once, down to a least length.

A suffix array of the whole corpus would copy it many times over, so only places that can
repeat are sorted.  The anchor of a string of 200 bytes is its gram of 32 bytes with the
smallest hash; equal strings have equal anchors, so strings whose anchor occurs once drop
out.  Neighbouring strings with one anchor make up its context:

- equal contexts are repeats as a whole, and counting their hashes finds them;
- contexts that differ meet the others with their gram in a suffix array, whose adjacent
  common prefixes show which of their 200-byte strings repeat.

The suffix array is sorted in two stages: only suffixes smaller than their successor are
compared, and one scan over the buckets of first bytes puts the rest in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tezgah.llm.phrase_index import expand
from tezgah.llm.tables import read, with_text_results
from tezgah.session import stored

#: Repeated strings of so many bytes are cut.
LENGTH = 200
GRAM = 32
#: Grams in a string of LENGTH bytes.
GRAMS = LENGTH - GRAM + 1
#: Bytes of a text hashed at a time.
CHUNK = 1 << 20
#: Bytes that the suffix sort compares at a time.
STEP = 80
#: Different contexts of one gram that a suffix array takes; beyond that their strings are
#: counted one by one, which any number of tasks can share.
CONTEXTS = 20_000
#: Bytes of contexts in one suffix array, unless one gram has more.
BLOCK = 1 << 20

_random = np.random.default_rng(20)
_LETTERS = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = int(_random.integers(2**40, 2**62)) | 5
_UNBASE = pow(_BASE, -1, 2**64)

ANCHOR = T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("gram", T.LongType()), T.StructField("context", T.LongType()),
])
SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP, _DOWN = (_powers(b, CHUNK + LENGTH) for b in (_BASE, _UNBASE))


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running ones over blocks of that width."""
    blocks = np.concatenate([x, np.repeat(x[-1:], -len(x) % width)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, gram hash and hash of the context of each anchor of a text's bytes."""
    found = [(np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2]
    for first in range(0, len(raw) - LENGTH + 1, CHUNK):
        part = raw[first : first + CHUNK + LENGTH - 1]
        n = len(part)
        # Hashes of any stretch follow from sums of letters times powers of the base.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[part] * _UP[:n])])
        grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * _DOWN[: n - GRAM + 1])
        anchor = _smallest(grams, GRAMS)
        # The next string has another anchor if the hash changes or the gram stays behind.
        start = np.append(0, np.flatnonzero((anchor[1:] != anchor[:-1]) | (grams[: n - LENGTH] == anchor[:-1])) + 1)
        end = np.append(start[1:], len(anchor)) + LENGTH - 1
        found.append((start + first, end + first, anchor[start], _mixed((sums[end] - sums[start]) * _DOWN[start])))
    return tuple(np.concatenate(x) for x in zip(*found))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def suffix_order(text: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """All suffixes of text (uint8, ending in 0) in the order of their first LENGTH bytes.

    ``ranks`` orders the strings of STEP bytes that start at each place.
    """
    n = len(text)
    # A suffix is smaller than its successor if the next byte that differs is larger.
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    following = change[np.searchsorted(change, np.arange(n))]
    small = np.where(following + 1 < n, text[np.minimum(following + 1, n - 1)] > text, True)

    # First stage: compare these suffixes, STEP bytes at a time while any are equal.
    direct = np.flatnonzero(small)
    direct = direct[np.argsort(ranks[direct])]
    new = np.append(True, ranks[direct[1:]] != ranks[direct[:-1]])
    for seen in range(STEP, LENGTH, STEP):
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        suffix = direct[tied]
        keys = np.cumsum(new)[tied] * (n + 1) + ranks[np.minimum(suffix + seen, n - 1)]
        order = np.argsort(keys)
        direct[tied], keys = suffix[order], keys[order]
        new[tied[1:]] |= keys[1:] != keys[:-1]

    # Second stage: scan the buckets; each sorted suffix places the larger one before it.
    sizes = np.bincount(text, minlength=256)
    heads = np.cumsum(sizes) - sizes
    out = np.empty(n, np.int64)
    fill = heads.copy()
    first = text[direct]
    bounds = np.searchsorted(first, np.arange(257))

    def place(sorted_suffixes: np.ndarray) -> None:
        before = sorted_suffixes[sorted_suffixes > 0] - 1
        before = before[~small[before]]
        letters = text[before]
        by_letter = np.argsort(letters, kind="stable")
        before, letters = before[by_letter], letters[by_letter]
        count = np.bincount(letters, minlength=256)
        out[expand(fill[count > 0], count[count > 0])] = before
        fill[:] += count

    for byte in np.flatnonzero(sizes):
        done = heads[byte]
        while done < fill[byte]:  # suffixes of a run of this byte follow one another
            upto = fill[byte]
            place(out[done:upto])
            done = upto
        own = direct[bounds[byte] : bounds[byte + 1]]
        out[done : done + len(own)] = own
        place(own)
    return out


def string_ranks(text: np.ndarray) -> np.ndarray:
    """Numbers that order the strings of STEP bytes at every place, from those half as long."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(5, np.uint8)]).astype(np.uint64)
    words = np.zeros(n, np.uint64)
    for i in range(5):
        words = (words << np.uint64(8)) | padded[i : i + n]
    ranks, size = _dense(words, 40), 5
    while size < STEP:
        after = np.concatenate([ranks[size:] + np.uint64(1), np.zeros(min(size, n), np.uint64)])
        bits = int(ranks.max() + np.uint64(1)).bit_length()
        ranks = _dense((ranks << np.uint64(bits)) | after, 2 * bits)
        size *= 2
    return ranks.astype(np.int64)


def _dense(keys: np.ndarray, bits: int) -> np.ndarray:
    """The rank of each key among the different ones; keys have so many bits."""
    place = np.uint64(len(keys).bit_length())
    if bits + int(place) > 64:
        return np.unique(keys, return_inverse=True)[1].astype(np.uint64)
    # Sorting numbers that hold key and place is much faster than sorting places by key.
    order = np.sort((keys << place) | np.arange(len(keys), dtype=np.uint64))
    sorted_keys = order >> place
    ranks = np.empty(len(keys), np.uint64)
    ranks[order & ((np.uint64(1) << place) - np.uint64(1))] = np.cumsum(np.append(False, sorted_keys[1:] != sorted_keys[:-1]))
    return ranks


def repeats(contexts: list[bytes], places: np.ndarray) -> np.ndarray:
    """Marks the bytes of joined contexts where a string of LENGTH bytes starts that repeats.

    ``places`` tells for each context where in the corpus it begins; a string that two
    contexts hold at the same place is no repeat.
    """
    sizes = np.array([len(c) for c in contexts])
    text = np.frombuffer(b"".join(c + b"\0" for c in contexts), np.uint8)
    begins = np.cumsum(sizes + 1) - sizes - 1
    inside = np.zeros(len(text), bool)
    inside[expand(begins, np.maximum(sizes - LENGTH + 1, 0))] = True
    ranks = string_ranks(text)
    order = suffix_order(text, ranks)
    order = order[inside[order]]
    # Common prefixes of neighbours reach LENGTH if strings that cover it are equal.
    equal = np.arange(1, len(order))
    for seen in (*range(0, LENGTH - STEP, STEP), LENGTH - STEP):
        equal = equal[ranks[order[equal] + seen] == ranks[order[equal - 1] + seen]]
    new = np.ones(len(order), bool)
    new[equal] = False
    starts = np.flatnonzero(new)
    own = np.searchsorted(begins, order, side="right") - 1
    place = places[own] + order - begins[own]
    marks = np.zeros(len(text), bool)
    if len(order):
        several = np.minimum.reduceat(place, starts) != np.maximum.reduceat(place, starts)
        marks[order] = np.repeat(several, np.diff(np.append(starts, len(order))))
    return marks


def _row(docs: DataFrame) -> DataFrame:
    """Name each row by doc_id and a hash of its text; equal rows share their outcome."""
    return docs.withColumn("_row", F.xxhash64("text"))


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["_id"]) & (left["_row"] == right["_of"])


def _all_anchors(docs: DataFrame) -> DataFrame:
    def prepare():
        def compute(texts):
            found = [anchors(np.frombuffer(t.encode(), np.uint8)) for t in texts]
            ends = np.cumsum([0, *[len(x[0]) for x in found]]).astype(np.int32)
            start, end, grams, contexts = (np.concatenate(x) for x in zip(*found))
            flat = pa.StructArray.from_arrays(
                [pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(grams.view(np.int64)), pa.array(contexts.view(np.int64))],
                names=ANCHOR.names,
            )
            return [pa.ListArray.from_arrays(pa.array(ends), flat)]

        return compute

    results = T.StructType([T.StructField("anchors", T.ArrayType(ANCHOR))])
    return with_text_results(docs, results, prepare, drop_text=True).select("doc_id", "_row", F.inline("anchors"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (start, end in bytes) covered by repeated strings: columns _id, _of, start, end."""
    docs = _row(docs.select("doc_id", "text"))
    found = _all_anchors(docs)
    # Both sides of each join come straight from a table, so that Spark can split a hot gram.
    several = stored(found.groupBy("gram").count().where(F.col("count") > 1).select("gram"), "repeated-grams")
    likely = stored(found.join(several, "gram", "left_semi"), "anchors")

    kinds = stored(likely.groupBy("gram", "context").agg(
        F.count("*").alias("copies"), F.min_by(F.struct("doc_id", "_row", "start", "end"), F.struct("_row", "start")).alias("one")
    ), "contexts")
    differing = stored(kinds.groupBy("gram").agg(
        F.count("*").alias("contexts"), F.count_if(F.col("copies") == 1).alias("single")
    ).where("contexts > 1 and single > 0").select("gram", "contexts"), "differing-grams")

    whole = likely.join(kinds.where("copies > 1").select("gram", "context"), ["gram", "context"], "left_semi")
    whole = whole.select(F.col("doc_id").alias("_id"), F.col("_row").alias("_of"), "start", "end")
    texts = stored(_context_texts(docs, kinds.join(differing, "gram")), "context-texts")
    sorted_ = texts.where(F.col("contexts") <= CONTEXTS)
    counted = texts.where(F.col("contexts") > CONTEXTS)
    return whole.union(_by_suffix_arrays(sorted_)).union(_by_counting(counted))


def _context_texts(docs: DataFrame, kinds: DataFrame) -> DataFrame:
    """The bytes of one copy of each context, fetched document by document."""
    wanted = kinds.select("gram", "contexts", "copies", "one.*").groupBy(
        F.col("doc_id").alias("_id"), F.col("_row").alias("_of")
    ).agg(F.collect_list(F.struct("gram", "contexts", "copies", "start", "end")).alias("wanted"))
    # Rows that are equal all match; one of them is enough.
    joined = docs.join(wanted, _same_row(docs, wanted)).select("_id", "_of", "wanted", F.col("text").cast("binary").alias("raw"))
    return joined.select("_id", "_of", "raw", F.inline("wanted")).select(
        "_id", "_of", "gram", "contexts", "copies", "start",
        F.substring(F.col("raw"), F.col("start") + 1, F.col("end") - F.col("start")).alias("bytes"),
    )


def _by_suffix_arrays(texts: DataFrame) -> DataFrame:
    """Repeats among the contexts of each gram; many grams share one suffix array."""
    id_type = texts.schema["_id"].dataType
    schema = T.StructType([T.StructField("_id", id_type), T.StructField("_of", T.LongType()), *SPAN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_grams(batches):
            contexts, start = table["bytes"].to_pylist(), table["start"].to_numpy()
            rows = table["_of"].to_numpy()
            # Rows take places far apart, so that a place names the row too.
            _, row = np.unique(rows, return_inverse=True)
            marks = repeats(contexts, row.astype(np.int64) * 2**32 + start)
            begins = np.cumsum([0, *[len(c) + 1 for c in contexts]])
            at = np.flatnonzero(marks)
            own = np.searchsorted(begins, at, side="right") - 1
            single = table["copies"].to_numpy()[own] == 1
            at, own = at[single], own[single]
            # Neighbouring starts make one span.
            new = np.append(True, (at[1:] != at[:-1] + 1) | (own[1:] != own[:-1])) if len(at) else np.empty(0, bool)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at)) - 1 if len(at) else first
            place = (at - begins[own] + start[own]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    table["_id"].combine_chunks().take(pa.array(own[first])), pa.array(rows[own[first]]),
                    pa.array(place[first]), pa.array(place[last] + np.int32(LENGTH)),
                ],
                names=schema.names,
            )

    return texts.repartition("gram").sortWithinPartitions("gram").mapInArrow(run, schema)


def _whole_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """A sorted partition in parts of about BLOCK bytes that never cut through a gram."""
    held, size = [], 0
    for batch in batches:
        grams = batch["gram"].to_numpy()
        for rows in np.split(np.arange(len(grams)), np.flatnonzero(grams[1:] != grams[:-1]) + 1):
            if not len(rows):
                continue
            gram = grams[rows[0]]
            if held and size > BLOCK and gram != held[-1]["gram"][-1].as_py():
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
            held.append(batch.slice(rows[0], len(rows)))
            size += len(rows) * (LENGTH + GRAMS // 2)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _by_counting(texts: DataFrame) -> DataFrame:
    """Repeats of grams with very many contexts: count every string of LENGTH bytes."""
    strings = texts.select("_id", "_of", "copies", "start", "bytes", F.explode(
        F.when(F.length("bytes") >= LENGTH, F.sequence(F.lit(0), F.length("bytes") - LENGTH))
    ).alias("skip")).select(
        "_id", "_of", "copies", (F.col("start") + F.col("skip")).alias("start"),
        F.unhex(F.md5(F.substring(F.col("bytes"), F.col("skip") + 1, F.lit(LENGTH)))).alias("string"),
    )
    several = strings.groupBy("string").agg(
        F.min(F.struct("_of", "start")).alias("least"), F.max(F.struct("_of", "start")).alias("most")
    ).where(F.col("least") != F.col("most"))
    return strings.where("copies = 1").join(several, "string", "left_semi").select(
        "_id", "_of", "start", (F.col("start") + LENGTH).alias("end")
    )


RESULTS = T.StructType([
    T.StructField("n_bytes", T.LongType()), T.StructField("removed", T.ArrayType(SPAN)), T.StructField("kept", T.BinaryType()),
])


def cut_repeats(docs: DataFrame, drop_text: bool = False) -> DataFrame:
    """Add ``n_bytes``, ``removed`` (maximal runs of bytes, end exclusive) and ``kept`` (bytes).

    Every byte goes that lies in a string of LENGTH bytes found at another place too, in
    any text or the same one, as the input stands.  A null text is empty.  Equal rows
    repeat each other.  ``kept`` is binary, since a cut can fall inside a character.
    """
    spans = stored(repeated_spans(docs), "repeats").groupBy("_id", "_of").agg(
        F.collect_set(F.struct("start", "end")).alias("_spans")
    )
    marked = _row(docs)
    joined = marked.join(spans, _same_row(marked, spans), "left").select(*docs.columns, "_spans")

    def prepare():
        def compute(texts, spans):
            out = ([], [], [])
            for text, own in zip(texts, spans):
                raw = text.encode()
                removed: list[list[int]] = []
                for start, end in sorted((max(0, s["start"]), min(len(raw), s["end"])) for s in own or []):
                    if removed and start <= removed[-1][1]:
                        removed[-1][1] = max(end, removed[-1][1])
                    else:
                        removed.append([start, end])
                edges = [0, *[x for span in removed for x in span], len(raw)]
                out[0].append(len(raw))
                out[1].append([{"start": a, "end": b} for a, b in removed])
                out[2].append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            return list(out)

        return compute

    return with_text_results(joined, RESULTS, prepare, drop_text=drop_text, using=("_spans",))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, removed bytes and runs of each document, and the digest of what is left."""
    found = cut_repeats(read(spark, folder, "documents", "doc_id", "text"), drop_text=True)
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
