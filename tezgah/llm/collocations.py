"""Mine phrases whose words go together more often than apart.

Every word starts a suffix: up to four words of its piece of text.  Suffixes are routed by
their leading words, so that all suffixes of a phrase meet in one task, where a multikey
three-way quicksort sorts pointers to them word by word.  The sizes of its equal partitions
are the phrase counts, and partitions that are too small for a frequent phrase are abandoned
unsorted.  A route that holds too many suffixes for one task is split; the parts then keep
small partitions too, and their counts are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tezgah.llm.tables import by_bytes, read
from tezgah.session import stored

#: Words of the longest phrases, and how often a phrase must occur.
MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase goes if a longer one that contains it has at least this share of its occurrences.
COVER_PERCENT = 80
#: Phrases listed for each language.
TOP = 2000
UNKNOWN_LANGUAGE = "und"

#: Bytes of text whose suffixes are packed together, and bytes of text for each route.
SLICE_BYTES = 6 << 20
ROUTE_BYTES = 8 << 20
#: Words that are held as Python objects at a time; these take ten times the memory of the text.
LISTED_WORDS = 50_000
#: Suffixes that one task sorts at most, and how many it sorts at a time.
TASK_SUFFIXES = 4_000_000
SORT_SUFFIXES = 100_000

#: Ends of pieces become full stops, tabs become spaces, and A-Z lower case.
_MARKS = b",;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(ascii_uppercase.encode() + _MARKS + b"\t", ascii_lowercase.encode() + b"." * len(_MARKS) + b" ")

PACKS = "route int, lang string, length int, suffixes long, words binary, codes binary"
COUNTS = "lang string, phrase string, size int, n long"


def suffixes(texts: list[str], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted words of some texts, and a column of places in words for each suffix.

    A place of -1 stands behind the end of a piece.
    """
    held: list[pa.Array] = []
    tokens: list[bytes] = []
    for text in texts:
        tokens += text.encode().translate(_PLAIN).replace(b".", b" . ").split()
        tokens.append(b".")
        if len(tokens) > LISTED_WORDS:
            held.append(pa.array(tokens, pa.binary()))
            tokens = []
    coded = pa.concat_arrays([*held, pa.array(tokens, pa.binary())]).dictionary_encode()
    del held, tokens
    order = pc.sort_indices(coded.dictionary).to_numpy()
    places = np.empty(len(order), np.int32)
    places[order] = np.arange(len(order))
    places[coded.dictionary.index(pa.scalar(b".", pa.binary())).as_py()] = -1
    codes = places[coded.indices.to_numpy()]
    columns, end = [codes], np.int32(-1)
    for _ in range(longest - 1):
        columns.append(np.where(codes < 0, end, np.append(columns[-1][1:], end)))
    return coded.dictionary.to_numpy(zero_copy_only=False)[order], np.stack(columns)


def distinct(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes and how often each occurs."""
    names = [str(i) for i in range(len(columns))]
    found = pa.table(list(columns), names=names).group_by(names, use_threads=False).aggregate([([], "count_all")])
    # Arrow keeps the memory of its hash tables otherwise, beside all that follows.
    pa.default_memory_pool().release_unused()
    return np.stack([found[n].to_numpy() for n in names]), found["count_all"].to_numpy()


def by_byte(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all their first bytes in front, then the second ones: this packs better."""
    return numbers.view(np.uint8).reshape(-1, 4).T.tobytes()


def from_bytes(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(4, -1).T.copy().view(np.int32)


def packs_of(lang: str, texts: list[str], longest: int, routes: int) -> Iterator[pa.RecordBatch]:
    """Packed suffixes of texts in one language: single words by themselves, then the longer ones."""
    words, columns = suffixes(texts, longest)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    for length, wanted in ((1, np.compress(columns[0] >= 0, columns[:1], axis=1)), (longest, np.compress(columns[1] >= 0, columns, axis=1))):
        if not wanted.shape[1]:
            continue
        found, counts = distinct(wanted)
        mixed = hashes[found[0]]
        if length > 1:
            mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[found[1]]
        route = (mixed % np.uint64(routes)).astype(np.int64)
        order = np.lexsort((found[min(1, length - 1)], route * len(words) + found[0]))
        route, rows = route[order], np.take(np.vstack([found, counts.astype(np.int32)]), order, axis=1)
        begins = np.flatnonzero(np.diff(route, prepend=-1))
        ends = np.append(begins[1:], len(route))
        places = np.full(len(words) + 1, -1, np.int32)
        packed: list[tuple[bytes, bytes]] = []
        for begin, end in zip(begins, ends):
            named = np.sort(rows[:length, begin:end], axis=None)
            own = named[np.diff(named, prepend=-1) > 0]
            places[own] = np.arange(len(own))
            numbered = np.vstack([np.take(places, rows[:length, begin:end]), rows[length:, begin:end]])
            listed = b"\n".join(words[own])
            packed.append((zstandard.compress(listed, 3), zstandard.compress(by_byte(numbered), 3)))
        n = len(begins)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(route[begins].astype(np.int32)), pa.array([lang] * n, pa.string()),
                pa.array(np.full(n, length, np.int32)), pa.array(ends - begins),
                *(pa.array(x, pa.binary()) for x in zip(*packed)),
            ],
            names=["route", "lang", "length", "suffixes", "words", "codes"],
        )


def unpack(table: pa.Table, length: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All suffixes of some packs, numbered by one list of words, and their counts."""
    words, parts = [], []
    for listed, codes in zip(table["words"], table["codes"]):
        words.append(pa.array(zstandard.decompress(listed.as_buffer()).split(b"\n"), pa.binary()))
        parts.append(from_bytes(zstandard.decompress(codes.as_buffer())).reshape(length + 1, -1))
    coded = pa.concat_arrays(words).dictionary_encode()
    pa.default_memory_pool().release_unused()
    starts = np.cumsum([0, *map(len, words)])
    for start, end, part in zip(starts, starts[1:], parts):
        numbers = np.append(coded.indices[start:end].to_numpy(), np.int32(-1))
        np.take(numbers, part[:length], out=part[:length], mode="wrap")
    rows = np.concatenate(parts, axis=1)
    return coded.dictionary, rows[:length], rows[length]


def sorted_apart(columns: np.ndarray, counts: np.ndarray, least: np.ndarray) -> Iterator[tuple]:
    """:func:`equal_partitions` of parts small enough for the processor's cache, dealt by first word."""
    parts = 1 + len(counts) // SORT_SUFFIXES
    part = columns[0] % parts
    for i in range(parts):
        own = np.flatnonzero(part == i)
        for depth, pointers, sizes in equal_partitions(np.take(columns, own, axis=1), counts[own], least):
            yield depth, own[pointers], sizes


def equal_partitions(columns: np.ndarray, counts: np.ndarray, least: np.ndarray) -> Iterator[tuple]:
    """Multikey three-way quicksort of pointers to suffixes, all partitions side by side.

    Yields (depth, pointers, sizes): one suffix of each equal partition that is complete up to
    that depth, and how many suffixes it holds.  ``least`` has the smallest size of interest
    for each depth; smaller partitions are abandoned.
    """
    pointers = np.arange(columns.shape[1], dtype=np.int32)
    lengths, depths = np.array([len(pointers)]), np.array([0])
    while len(pointers):
        starts = np.cumsum(lengths) - lengths
        pivots = columns[depths, pointers[starts + lengths // 2]]
        partition = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        words = columns[depths[partition], pointers]
        low, equal = words < pivots[partition], words == pivots[partition]
        below = []
        for side, chosen in (("low", low), ("equal", equal), ("high", ~(low | equal))):
            owner, held = partition[chosen], pointers[chosen]
            length = np.bincount(owner, minlength=len(lengths))
            size = np.bincount(owner, counts[held], minlength=len(lengths)).astype(np.int64)
            wanted = (length > 0) & (size >= least[depths])
            depth = depths
            if side == "equal":
                wanted &= pivots >= 0
                if wanted.any():
                    first = held[(np.cumsum(length) - length)[wanted]]
                    for d in np.unique(depths[wanted]).tolist():
                        here = depths[wanted] == d
                        yield d, first[here], size[wanted][here]
                wanted &= depths + 1 < len(columns)
                depth = depths + 1
            below.append((held[wanted[owner]], length[wanted], depth[wanted]))
        pointers, lengths, depths = (np.concatenate(x) for x in zip(*below))


def phrase_counts(docs: DataFrame, longest: int = MAX_WORDS, least: int = MIN_COUNT) -> DataFrame:
    """Occurrences n of each phrase of up to ``longest`` words: lang, phrase, size, n.

    Takes columns text and lang.  Single words are all listed, longer phrases only if they
    occur ``least`` times in their language.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    routes = 1 + total // ROUTE_BYTES

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, "text", SLICE_BYTES):
            by_lang: dict[str, list[str]] = {}
            for text, lang in zip(part["text"].to_pylist(), part["lang"].to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                yield from packs_of(lang, texts, longest, routes)

    whole = docs.select(
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    )
    packed = stored(whole.mapInArrow(packs, PACKS), "suffixes")
    # Parts of a route are decided by what a pack holds, so that a repeated task deals alike.
    load = packed.groupBy("route").agg(F.ceil(F.sum("suffixes") / TASK_SUFFIXES).alias("parts"))
    dealt = packed.join(load, "route").withColumn("part", F.pmod(F.xxhash64("codes"), F.col("parts")))

    def count(key: tuple, table: pa.Table) -> pa.Table:
        # A split route has parts of phrases only, so none is too small to matter.
        limit = least if table["parts"][0].as_py() == 1 else 1
        tables = []
        for lang in pc.unique(table["lang"]).to_pylist():
            for length in (1, longest):
                packs = table.filter((pc.field("lang") == lang) & (pc.field("length") == length))
                if packs.num_rows:
                    words, columns, counts = unpack(packs, length)
                    limits = np.full(length, 1 if length == 1 else limit)
                    for depth, pointers, sizes in sorted_apart(columns, counts, limits):
                        if depth or length == 1:
                            phrase = [words.take(pa.array(c[pointers])) for c in columns[: depth + 1]]
                            n = len(sizes)
                            tables.append(pa.table({
                                "lang": pa.array([lang] * n, pa.string()),
                                "phrase": pc.binary_join_element_wise(*phrase, b" ").cast(pa.string()),
                                "size": pa.array(np.full(n, depth + 1, np.int32)),
                                "n": pa.array(sizes),
                            }))
        empty = {"lang": pa.string(), "phrase": pa.string(), "size": pa.int32(), "n": pa.int64()}
        return pa.concat_tables(tables).combine_chunks() if tables else pa.schema(list(empty.items())).empty_table()

    counted = dealt.groupBy("route", "part").applyInArrow(count, COUNTS)
    summed = counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return summed.where((F.col("size") == 1) | (F.col("n") >= least))


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    """The first rows of each language; most drop out before a language's rows meet."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    spread = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = scored.withColumn("rank", F.row_number().over(spread)).where(F.col("rank") <= top)
    last = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return last.where(F.col("rank") <= top)


def collocations(
    docs: DataFrame, longest: int = MAX_WORDS, least: int = MIN_COUNT, cover_percent: int = COVER_PERCENT, top: int = TOP
) -> DataFrame:
    """The phrases of two or more words that hold together best, for each language.

    A phrase is cut in two where its parts are the most frequent for its own count ``a``; with
    ``l`` and ``r`` occurrences of the parts, its score is 2,000,000 a / (l + r).  ``n`` counts
    all words of the language.  Phrases end at punctuation and line ends, and A-Z count as
    lower case.  Phrases go that mostly occur inside one longer phrase.

    Takes columns text and lang.  Null and empty texts have no words, texts without a
    language count as ``und``, and repeated rows count as often as they occur.  Ties go to
    the more frequent phrase, then to the first in byte order.
    """
    counts = stored(phrase_counts(docs, longest, least), "phrase-counts")
    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = stored(counts.where(F.col("n") >= least), "frequent-phrases")
    phrases = frequent.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def inner(words):
        """All shorter phrases of two or more words inside a phrase."""
        spans = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda k: F.transform(
            F.sequence(F.lit(1), F.size(words) - k + 1), lambda i: F.array_join(F.slice(words, i, k), " ")
        )))
        return F.array_distinct(spans)

    covered = (
        phrases.where("size > 2").select("lang", "a", F.explode(inner(F.col("words"))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    alone = phrases.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < cover_percent * F.col("a"))
    )
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = alone.select("lang", "phrase", "size", "a", "words", cut).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest")
    )
    held = lambda name, n: frequent.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    both = cuts.join(held("first", "l"), ["lang", "first"]).join(held("rest", "r"), ["lang", "rest"])
    # Decimals, as the product of large counts passes 64 bits.
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    scored = both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    ranked = _ranked(scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations(read(spark, folder, "documents", "text", "lang"))
