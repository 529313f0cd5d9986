"""Byte-level BPE encoding and decoding of whole texts.

Encoding never replays merges.  An Aho-Corasick automaton gives the longest token at a
position, and a table of compatible pairs says whether two tokens may stand side by side:
an encoding is the one that merging gives exactly when all its neighbours are compatible.
Where they are not, the encoder steps back to a shorter token.  Decoding copies each
token's bytes from one array by an offset table.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tezgah.llm.phrase_index import expand
from tezgah.llm.tables import read, with_text_results

#: How byte-level BPE vocabularies of this kind cut a text into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces and pairs that a worker remembers at most; beyond that it starts afresh.
REMEMBERED = 600_000

RESULTS = T.StructType([
    T.StructField("token_ids", T.ArrayType(T.IntegerType())),
    T.StructField("decoded", T.StringType()),
])


def _byte_letters() -> dict[str, int]:
    """The letters by which vocabulary files write bytes: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encoder and decoder of one vocabulary file (JSON with model.vocab and model.merges)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters = _byte_letters()
        # Tokens are kept as strings of one character a byte, which the automaton needs.
        plain = lambda token: "".join(chr(letters[c]) for c in token)
        self.ids = {plain(t): i for t, i in spec["model"]["vocab"].items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {(plain(a), plain(b)): rank for rank, (a, b) in enumerate(merges)}
        #: For each token that merging forms: the merge's rank and its two parts.
        self.made = {a + b: (rank, a, b) for (a, b), rank in self.ranks.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.pieces = regex.compile(PIECES)
        # Tokens that merging never forms can't be part of an encoding.
        self.reached = self.made.keys() | {t for t in self.ids if len(t) == 1}
        self.longest = ahocorasick.Automaton()
        for token in self.reached:
            self.longest.add_word(token, token)
        self.longest.make_automaton()
        self.most_bytes = max(map(len, self.reached))
        self.compatible: dict[tuple[str, str], bool] = {}
        self.prefixes: dict[str, str | None] = {}
        self.known: dict[str, bytes] = {}

        size = max([*self.ids.values(), *self.special.values()]) + 1
        raw = [b""] * size
        for token, i in self.ids.items():
            raw[i] = token.encode("latin-1")
        for token, i in self.special.items():
            raw[i] = token.encode()
        self.lengths = np.array([len(x) for x in raw])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)

    def fits(self, left: str, right: str) -> bool:
        """Whether merging keeps these two tokens apart when they stand side by side."""
        pair = (left, right)
        if (known := self.compatible.get(pair)) is None:
            if len(self.compatible) >= REMEMBERED:
                self.compatible.clear()
            known = self.compatible[pair] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        # Undo the merges next to the border, the latest first.  A merge across the border
        # would have come before the one just undone if its rank is lower, or equal and
        # further left.
        before = len(self.ranks)
        while True:
            if self.ranks.get((left, right), len(self.ranks)) < before:
                return False
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_left is None and made_right is None:
                return True
            if made_right is None or made_left is not None and made_left[0] > made_right[0]:
                before, _, left = made_left
            else:
                before, right = made_right[0] + 1, made_right[1]

    def shorter(self, token: str) -> str | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self.prefixes:
            cut = (token[:n] for n in range(len(token) - 1, 0, -1))
            self.prefixes[token] = next((t for t in cut if t in self.reached), None)
        return self.prefixes[token]

    def tokens(self, piece: str) -> list[str]:
        """The tokens of one piece, given as one character a byte."""
        matches = [token for _, token in self.longest.iter_long(piece)]
        for n, pair in enumerate(zip(matches, matches[1:]), 1):
            if not (self.compatible.get(pair) or self.fits(*pair)):
                break
        else:
            return matches
        # The search gets no more than one token's length: it reads its whole argument each time.
        longest_at = lambda at: next(self.longest.iter_long(piece[at : at + self.most_bytes]))[1]
        # What comes before the first pair that doesn't fit can stay for now.
        done, token = matches[:n], matches[n]
        at = sum(map(len, done))
        dead: set[int] = set()  # ends that no valid encoding of a prefix goes on from
        while True:
            end = at + len(token)
            if end not in dead and (not done or self.fits(done[-1], token)):
                done.append(token)
                if end == len(piece):
                    return done
                at, token = end, longest_at(end)
            elif (prefix := self.shorter(token)) is not None:
                token = prefix
            else:
                dead.add(at)
                token = done.pop()
                at -= len(token)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special tokens written in it become their own ids."""
        if not self.cut_special or not any(s in text for s in self.special):
            return self._encode_plain(text)
        found, at = [], 0
        for match in self.cut_special.finditer(text):
            found += [self._encode_plain(text[at : match.start()]), [self.special[match[0]]]]
            at = match.end()
        return np.concatenate([*found, self._encode_plain(text[at:])]).astype(np.int32)

    def _encode_plain(self, text: str) -> np.ndarray:
        known = self.known
        if len(known) >= REMEMBERED:
            known.clear()
        pieces = self.pieces.findall(text)
        parts = list(map(known.get, pieces))
        if None in parts:
            for i, piece in enumerate(pieces):
                if parts[i] is None and (ids := known.get(piece)) is None:
                    tokens = self.tokens(piece.encode().decode("latin-1"))
                    ids = array("i", [self.ids[t] for t in tokens]).tobytes()
                    if len(piece) < 64:
                        known[piece] = ids
                if parts[i] is None:
                    parts[i] = ids
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        found = self.bytes[expand(self.offsets[ids], self.lengths[ids])]
        return found.tobytes().decode("utf-8", "replace")


_codecs: dict[str, Codec] = {}


def shared_text_file(spark: SparkSession, path: str) -> Callable[[], str]:
    """A function that gives the file's content in every task; Spark ships the file once."""
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)
    return lambda: SparkFiles.get(name)


def encode_texts(docs: DataFrame, vocabulary: str, column: str = "text", drop_text: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the text that the ids decode to.

    ``vocabulary`` is the path of a byte-level BPE file that the driver can read.  A null or
    empty text has no tokens and decodes to the empty text.  Equal rows get equal results.
    """
    find = shared_text_file(docs.sparkSession, vocabulary)

    def prepare():
        path = find()
        if path not in _codecs:
            with open(path, encoding="utf-8") as file:
                _codecs[path] = Codec(file.read())
        codec = _codecs[path]

        def compute(texts):
            ids = [codec.encode(t) for t in texts]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = pa.array(np.concatenate([np.empty(0, np.int32), *ids]))
            return [pa.ListArray.from_arrays(pa.array(ends), flat), [codec.decode(x) for x in ids]]

        return compute

    return with_text_results(docs, RESULTS, prepare, column, drop_text)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = encode_texts(read(spark, folder, "documents", "doc_id", "text"), path, drop_text=True)
    return found.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
