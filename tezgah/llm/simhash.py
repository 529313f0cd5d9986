"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Distinct fingerprints are joined with themselves in a binary trie: pairs of nodes go down
together, add up the bits in which their paths differ, and stop as soon as there are too
many.  Fingerprints of 64 bits that differ in at most three agree in one of four blocks of
16 bits, so four tries, each starting with another block, find every pair below nodes whose
first 16 bits are equal.  Those nodes are the units of work that Spark deals out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tezgah.llm.phrase_index import expand
from tezgah.llm.tables import read, with_text_results
from tezgah.operators.components import connected_components
from tezgah.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints below one node that a unit of work takes; larger nodes are split.
NODE_SPLIT = 50_000
#: Node pairs or fingerprint pairs handled at a time.
FRONTIER = 1 << 19

FINGERPRINT = T.StructType([T.StructField("fingerprint", T.LongType())])
LINKS = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], 42) for a, b in zip(starts.tolist(), (ends[size - 1 :] - 1).tolist())], np.uint64
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, drop_text: bool = False) -> DataFrame:
    """Add ``fingerprint``; null and empty texts get 0."""
    return with_text_results(
        docs, FINGERPRINT, lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]], drop_text=drop_text
    )


class Groups:
    """Which of n values are linked so far: each points at the smallest one of its group."""

    def __init__(self, n: int):
        self.top = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.top[a], self.top[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.top, np.maximum(x, y), np.minimum(x, y))
            above = self.top[self.top]
            while (above != self.top).any():
                self.top, above = above, above[above]


def near_groups(values: np.ndarray, unit: np.ndarray, most: int, skip: int = 16) -> np.ndarray:
    """Trie self-join of sorted distinct 64-bit values, unit by unit.

    Values of a unit share their first ``skip`` bits.  Returns for each value the index of a
    value that it is linked to directly or by others of its unit (its own index if none).
    """
    groups = Groups(len(values))
    begins = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]]))
    ends = np.append(begins[1:], len(values))
    ones_before: dict[int, np.ndarray] = {}

    def middle(bit: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the values of each node that have this bit begin."""
        if bit not in ones_before:
            ones = (values >> np.uint64(bit)) & np.uint64(1)
            ones_before[bit] = np.concatenate([[0], np.cumsum(ones.astype(np.int64))])
        before = ones_before[bit]
        return high - (before[high] - before[low])

    # Pairs of nodes: two ranges of values, and the bits in which the paths differ so far.
    stack = [(63 - skip, np.stack([begins, ends, begins, ends, np.zeros_like(begins)]))]
    while stack:
        bit, pairs = stack.pop()
        low, high, low2, high2, differ = pairs
        small = (high - low) * (high2 - low2) <= 64
        if small.any():
            _compare(values, groups, pairs[:, small], most)
        pairs = pairs[:, ~small]
        if not pairs.shape[1] or bit < 0:
            continue
        low, high, low2, high2, differ = pairs
        mid, mid2 = middle(bit, low, high), middle(bit, low2, high2)
        same = low == low2
        below = np.concatenate([
            np.stack([low, mid, low2, mid2, differ]),
            np.stack([mid, high, mid2, high2, differ]),
            np.stack([low, mid, mid2, high2, differ + 1]),
            np.stack([mid, high, low2, mid2, differ + 1])[:, ~same],
        ], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= most)]
        stack += [(bit - 1, below[:, at : at + FRONTIER]) for at in range(0, below.shape[1], FRONTIER)]
    return groups.top


def _compare(values: np.ndarray, groups: Groups, pairs: np.ndarray, most: int) -> None:
    """Link the values below small nodes that differ in few enough bits."""
    for at in range(0, pairs.shape[1], FRONTIER // 64):
        low, high, low2, high2, _ = pairs[:, at : at + FRONTIER // 64]
        wide = high2 - low2
        count = (high - low) * wide
        place = expand(np.zeros_like(count), count)
        a = np.repeat(low, count) + place // np.repeat(wide, count)
        b = np.repeat(low2, count) + place % np.repeat(wide, count)
        near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= most)
        groups.link(a[near], b[near])


def _whole_units(batches: Iterator[pa.RecordBatch], least: int = 100_000) -> Iterator[tuple]:
    """Columns of a sorted partition in parts that never cut through a unit."""
    held: list[tuple] = []
    rows = 0
    for batch in batches:
        held.append(tuple(batch[name].to_numpy() for name in ("node", "part", "turned")))
        rows += batch.num_rows
        if rows >= least:
            node, part, turned = (np.concatenate(x) for x in zip(*held))
            last = np.flatnonzero((node != node[-1]) | (part != part[-1]))
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield node[:cut], part[:cut], turned[:cut]
            held, rows = [(node[cut:], part[cut:], turned[cut:])], len(node) - cut
    if rows:
        yield tuple(np.concatenate(x) for x in zip(*held))


def near_links(fingerprints: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``most`` (up to 3) bits apart.

    Takes distinct values in a column ``fingerprint``.  Within a unit of work only enough
    links are kept to connect what is linked, so large groups do not multiply.
    """
    if not 0 <= most <= 3:
        raise ValueError("four blocks cover at most three differing bits")
    turned = [
        F.col("fingerprint") if not r else F.shiftleft("fingerprint", 16 * r).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - 16 * r))
        for r in range(4)
    ]
    below = fingerprints.select(F.posexplode(F.array(*turned)).alias("turn", "turned")).select(
        (F.col("turn") * 65536 + F.shiftrightunsigned("turned", 48)).alias("node"), "turned"
    )
    # A node with many values is split; each two of its parts meet in a unit of their own.
    large = below.groupBy("node").count().where(F.col("count") > NODE_SPLIT).select(
        "node", F.ceil(F.col("count") / NODE_SPLIT).alias("parts")
    )
    own = F.pmod(F.xxhash64("turned"), F.coalesce("parts", F.lit(1)))
    units = (
        below.join(large, "node", "left")
        .select("node", "turned", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("other"))
        .select("node", "turned", (F.least("own", "other") * (1 << 31) + F.greatest("own", "other")).alias("part"))
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, part, value in _whole_units(batches):
            unit = np.cumsum(np.concatenate([[True], (node[1:] != node[:-1]) | (part[1:] != part[:-1])]))
            value = value.view(np.uint64)
            top = near_groups(value, unit, most)
            linked = np.flatnonzero(top != np.arange(len(top)))
            back = (16 * (node[linked] >> 16)).astype(np.uint64)
            ends = []
            for x in (value[linked], value[top[linked]]):
                ends.append(np.where(back == 0, x, (x >> back) | (x << ((np.uint64(64) - back) % np.uint64(64)))))
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in ends], names=["a", "b"])

    return (
        units.repartition("node", "part").sortWithinPartitions("node", "part", "turned").mapInArrow(join, LINKS)
    )


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, most: int = MAX_BITS, drop_text: bool = False) -> DataFrame:
    """Add ``fingerprint``, ``group`` and ``component_id`` to docs (columns doc_id, text).

    Documents whose fingerprints differ in at most ``most`` bits are linked, and a group is
    all that links reach.  ``group`` is one fingerprint of the group; ``component_id`` is
    its smallest doc_id, null only if no document of the group has an id.  Texts without
    words have fingerprint 0 and are linked like others; repeated rows share a group.
    """
    marked = stored(with_fingerprints(docs.drop("group", "component_id"), shingle, drop_text), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    linked = connected_components(near_links(distinct.select("fingerprint"), most))
    member = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("group")
    )
    first = member.groupBy("group").agg(F.min("first_doc").alias("component_id"))
    return marked.join(member.select("fingerprint", "group").join(first, "group"), "fingerprint", "left").select(
        *marked.columns, "group", "component_id"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id of its group of near copies."""
    found = near_duplicate_groups(read(spark, folder, "documents", "doc_id", "text"), drop_text=True)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
