"""Find passages of a benchmark in a corpus with a distributed positional inverted index.

The index is partitioned by document, as search clusters do it: each task indexes the
documents it reads, so no posting is ever shuffled.  A segment holds the postings (word to
positions) of the words that the benchmark uses.  Every benchmark window is a phrase query:
the postings of its rarest words, each moved back by the word's offset in the window, give
the places where the window can start; the other words then have to stand at their offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tezgah.llm.tables import read, with_text_results

WINDOW = 10
#: Benchmark text held by one pass over the documents; a larger benchmark takes more passes.
BLOCK_BYTES = 16 << 20
#: Places that are compared at a time.
PLACES = 1 << 20

#: Runs of digits, letters and characters beyond ASCII, in lower-cased UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
RESULTS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(SPAN)),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
    T.StructField("near_item_ids", T.ArrayType(T.StringType())),
])


def words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode().lower())


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0]+1, ... for counts[0] values, then the same for the next start."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class Phrases:
    """The windows of a block of benchmark items, as word numbers.

    A near match differs by at most one replaced, missing or inserted word in five, so one of
    a window's rarest words (one more than may be missing) is always there: looking those up
    finds every exact and every near match.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.items: list[str | None] = []
        by_length: dict[int, dict[tuple, list[int]]] = {}
        for item_id, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers)) for w in words(text)]
            item = len(self.items)
            self.items.append(item_id)
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                owners = by_length.setdefault(size, {}).setdefault(tuple(ids[i : i + size]), [])
                if not owners or owners[-1] != item:
                    owners.append(item)
        self.windows = [(np.array(list(found), np.int32), list(found.values())) for found in by_length.values()]
        self.longest = max(by_length, default=1)

    def search(self, texts: list[str]) -> Iterator[tuple[int, list[tuple[int, int]], set, set]]:
        """For each text: its number of words, hit spans, and the items found exactly and nearly."""
        # Gaps around each text are wider than any match that reaches into them.
        gap, get = [-1] * (self.longest + self.longest // 5), self.numbers.get
        column = [*gap]
        begins, sizes = [], []
        for text in texts:
            found = words(text)
            begins.append(len(column))
            sizes.append(len(found))
            column += [get(w, -1) for w in found]
            column += gap
        at = np.array(column, np.int32)
        starts = np.array(begins)
        known = np.flatnonzero(at >= 0)
        postings = known[np.argsort(at[known], kind="stable")]
        lengths = np.bincount(at[known], minlength=len(self.numbers))
        first = np.cumsum(lengths) - lengths
        covered = np.zeros(len(at) + 1, np.int32)
        exact: list[set] = [set() for _ in texts]
        near: list[set] = [set() for _ in texts]
        for windows, owners in self.windows:
            for window, start, whole in self._places(windows, at, postings, first, lengths):
                # A match can start in the gap before its text, but its middle can't lie there.
                docs = np.searchsorted(starts, start + windows.shape[1] // 2, side="right") - 1
                np.add.at(covered, start[whole], 1)
                np.add.at(covered, start[whole] + windows.shape[1], -1)
                for doc, w, right in zip(docs.tolist(), window.tolist(), whole.tolist()):
                    (exact if right else near)[doc].update(owners[w])
        edges = np.diff(np.concatenate([[0], np.cumsum(covered) > 0, [0]]).astype(np.int8))
        opens, closes = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        low, high = np.searchsorted(opens, starts), np.searchsorted(opens, starts + sizes)
        for doc, begin in enumerate(begins):
            spans = [(int(a) - begin, int(b) - begin) for a, b in zip(opens[low[doc] : high[doc]], closes[low[doc] : high[doc]])]
            yield sizes[doc], spans, exact[doc], near[doc]

    def _places(self, windows, at, postings, first, lengths):
        """Blocks of (window, start, whether exact) of all exact and near matches."""
        size = windows.shape[1]
        may_miss = size // 5
        rarest = np.argsort(lengths[windows], axis=1, kind="stable")[:, : may_miss + 1]
        terms = np.take_along_axis(windows, rarest, axis=1)
        counts = lengths[terms].ravel()
        row = np.repeat(np.arange(len(windows)), may_miss + 1)
        offsets, lists = rarest.ravel(), first[terms].ravel()
        # Lists are looked up in blocks of about PLACES postings; a window's lists stay together.
        block = (np.cumsum(counts) // PLACES)[(row + 1) * (may_miss + 1) - 1]
        for part in np.split(np.arange(len(row)), np.flatnonzero(np.diff(block)) + 1):
            if not (n := counts[part]).sum():
                continue
            start = postings[expand(lists[part], n)] - np.repeat(offsets[part], n)
            window = np.repeat(row[part], n)
            places = np.unique(window * len(at) + start)
            window, start = places // len(at), places % len(at)
            # Edit distances to the text up to each of the nearest shifts; any of them can begin.
            edits = np.zeros((2 * may_miss + 1, len(places)), np.int8)
            for k in range(size):
                word = windows[window, k]
                missing = edits[1:] + 1
                for shift in range(len(edits)):
                    edits[shift] += at[start + (k + shift - may_miss)] != word
                np.minimum(edits[:-1], missing, out=edits[:-1])
                for shift in range(1, len(edits)):
                    np.minimum(edits[shift], edits[shift - 1] + 1, out=edits[shift])
                if k >= may_miss:
                    left = edits.min(axis=0) <= may_miss
                    window, start, edits = window[left], start[left], edits[:, left]
            yield window, start, edits[may_miss] == 0


def _blocks(benchmark: DataFrame, most: int) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark in blocks of bounded size, streamed through the driver."""
    block, held = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if text:
            block.append((item_id, text))
            held += len(text.encode())
        if held > most:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_phrases(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add what each document shares with the benchmark (columns item_id, text).

    ``n_words``: words of the text.  ``hits``: maximal runs of words (start, end exclusive)
    inside an occurrence of a window of ``window`` consecutive item words; a shorter item is
    one window.  ``item_ids``: items with such a window.  ``near_item_ids``: further items
    with a window that the text holds but for one replaced, missing or inserted word in five.

    Null and empty texts have no words, and an empty benchmark hits nothing.  Items without
    an id hit words but are not listed; repeated items count once.  Rows of docs are judged
    one by one, so repeated rows give repeated results.
    """
    blocks = 0
    for items in _blocks(benchmark, block_bytes):
        docs = _one_block(docs, items, window, blocks > 0)
        blocks += 1
    return docs if blocks else _one_block(docs, [], window, False)


def _one_block(docs: DataFrame, items: list, window: int, more: bool) -> DataFrame:
    def prepare():
        phrases = Phrases(items, window)

        def compute(texts):
            rows = list(phrases.search(texts))
            named = lambda found: sorted({phrases.items[i] for i in found} - {None})
            return [
                [r[0] for r in rows],
                [[{"start": a, "end": b} for a, b in r[1]] for r in rows],
                [named(r[2]) for r in rows],
                [named(r[3] - r[2]) for r in rows],
            ]

        return compute

    if not more:
        return with_text_results(docs, RESULTS, prepare)
    earlier = docs.withColumnsRenamed({f: f"_earlier_{f}" for f in ("hits", "item_ids", "near_item_ids")})
    both = with_text_results(earlier, RESULTS, prepare)
    items_now = F.array_union("_earlier_item_ids", "item_ids")
    return both.select(
        *[c for c in both.columns if not c.startswith("_earlier_") and c not in ("hits", "item_ids", "near_item_ids")],
        merge_spans(F.concat("_earlier_hits", "hits")).alias("hits"),
        items_now.alias("item_ids"),
        F.array_except(F.array_union("_earlier_near_item_ids", "near_item_ids"), items_now).alias("near_item_ids"),
    )


def merge_spans(spans):
    """Join overlapping and touching spans of an array column."""
    return F.aggregate(
        F.sort_array(spans),
        F.slice(spans, 1, 0),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["start"] <= F.try_element_at(done, F.lit(-1))["end"]),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(F.struct(
                    F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                    F.greatest(s["end"], F.try_element_at(done, F.lit(-1))["end"]).alias("end"),
                )),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )


def benchmark_overlap(spark, folder: str) -> DataFrame:
    """Per document: words inside benchmark passages, and the items they come from."""
    found = find_phrases(read(spark, folder, "documents", "doc_id", "text"), read(spark, folder, "benchmark", "item_id", "text"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )
