"""Token counts of whole texts under a SentencePiece model, without shipping tokens."""

from __future__ import annotations

import os
import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tezgah.llm.bpe import shared_text_file
from tezgah.llm.tables import read, with_text_results

#: A single space between two characters that aren't spaces; the model writes a space as this block.
BOUNDARY = re.compile("(?<=[^ \u2581]) (?=[^ \u2581])")
#: Parts whose lengths a worker remembers at most, and the longest of them.
REMEMBERED, REMEMBERED_CHARS = 1_000_000, 48
CONTEXT_TOKENS = 4096

RESULTS = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

_models: dict[str, Counter] = {}


def safe_parts(text: str) -> list[str]:
    """Split a text where no token can reach across.

    Pieces hold the mark for a space only in front, so no token joins a character to the
    space after it.  A single space between two words is such a boundary; it is left out,
    because encoding starts every part with that mark.
    """
    if "  " in text or "\u2581" in text or text[:1] == " " or text[-1:] == " ":
        return BOUNDARY.split(text)
    return text.split(" ")


class Counter:
    """Counts tokens part by part; only parts not met before are encoded, in one batch."""

    def __init__(self, path: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.lengths: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        if len(self.lengths) > REMEMBERED:
            self.lengths.clear()
        known = self.lengths
        parts = [safe_parts(t) for t in texts]
        new = list({p for own in parts for p in own} - known.keys())
        lengths = [len(ids) for ids in self.processor.encode(new, num_threads=1)]
        found = dict(zip(new, lengths))
        known.update((p, n) for p, n in found.items() if len(p) <= REMEMBERED_CHARS)
        long = {p: n for p, n in found.items() if len(p) > REMEMBERED_CHARS}
        get = known.get
        return [sum([get(p) or long.get(p, 0) for p in own]) for own in parts]


def count_tokens(docs: DataFrame, model: str, column: str = "text", drop_text: bool = False) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    ``model`` is the path of a SentencePiece BPE model that the driver can read.  Begin and
    end tokens are not counted.  Null and empty texts count zero; repeated rows count alike.
    """
    find = shared_text_file(docs.sparkSession, model)

    def prepare():
        path = find()
        if path not in _models:
            _models[path] = Counter(path)
        counter = _models[path]

        def compute(texts):
            return [
                pa.array([len(t.encode()) for t in texts], pa.int64()),
                pa.array(counter.count(texts), pa.int64()),
            ]

        return compute

    return with_text_results(docs, RESULTS, prepare, column, drop_text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(read(spark, folder, "documents", "doc_id", "text"), path, drop_text=True)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
