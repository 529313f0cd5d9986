"""Prepare a document table for training: filter, deduplicate, decontaminate and encode.

Every stage reads what the one before it wrote.  All but the last return the columns of the
documents; the last returns the token ids of each document that is left.  Documents need the
columns doc_id, text, lang and source.  Further columns pass through all stages but the last
unchanged, whatever their names; only ``n_chars`` follows the text.

A null text counts as empty, and neither passes the quality rules.  Other stages keep such
rows, except that all empty texts are copies of each other.  Repeated rows are copies too.
An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.llm.bpe import encode_texts
from tezgah.llm.line_runs import drop_common_lines
from tezgah.llm.phrase_index import find_phrases
from tezgah.llm.quality_rules import judge_texts
from tezgah.llm.simhash import near_duplicate_groups
from tezgah.llm.tables import read
from tezgah.session import stored


USED = ("doc_id", "text", "lang", "source")


def set_aside(docs: DataFrame) -> DataFrame:
    """The columns that stages use, with all others in one column that no operator names."""
    rest = [F.col(c) for c in docs.columns if c not in USED]
    return docs.select(*USED, F.struct(F.lit(0).alias("_"), *rest).alias("_rest"))


def restored(found: DataFrame, docs: DataFrame) -> list[Column]:
    """The columns of docs again, from a result over :func:`set_aside`."""
    return [(found[c] if c in USED else found["_rest"][c]).alias(c) for c in docs.columns]


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep; null and empty texts go."""
    found = judge_texts(set_aside(docs)).where("kept")
    return found.select(*restored(found, docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that at least three of them hold.

    The document with the largest doc_id keeps the line.  ``n_chars`` follows the new text.
    """
    found = drop_common_lines(set_aside(docs))
    columns = restored(found, docs)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("_rest.n_chars"))
        columns[docs.columns.index("n_chars")] = n_chars.cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return found.select(*columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near copies.

    Of rows that share both doc_id and text, one stays.
    """
    # Groups are found without carrying texts along; a key names each row, whatever its id.
    key = F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "text").cast("binary"))
    keyed = set_aside(docs).withColumn("_key", key)
    groups = near_duplicate_groups(keyed.select("doc_id", "text", "_key"), drop_text=True)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["group"])
    found = keyed.join(first.select("_key"), "_key", "left_semi").dropDuplicates(["_key"])
    return found.select(*restored(found, docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark table of the folder."""
    found = find_phrases(set_aside(docs), read(spark, folder, "benchmark", "item_id", "text")).where(F.size("hits") == 0)
    return found.select(*restored(found, docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text; null has no tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = encode_texts(docs.select(*USED), vocabulary)
    whole = F.col("decoded") == F.coalesce("text", F.lit(""))
    return found.select("doc_id", "lang", "source", "token_ids", whole.alias("decodes_to_text"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the document table of a folder, storing each one's result."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
