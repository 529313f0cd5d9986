"""Drop lines that recur across documents, with levelled sorted runs of line hashes.

Every batch of documents adds one run: its line hashes, sorted, each with the number of
documents that hold the line and the largest of their ids.  Runs of one level are compacted
into one run of the next level as soon as there are enough of them, so a line's history is
spread over few runs however many batches came before.  A document's lines are then
merge-anti-joined with the runs, which leaves the lines to keep.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.llm.columns import SPACES, let, lower_ascii, split_lines
from tezgah.llm.tables import read
from tezgah.session import stored, work_folder

#: Shorter lines are never dropped.
MIN_CHARS = 20
#: Lines found in at least so many documents stay in one of them only.
MIN_DOCS = 3
#: Parts of the documents that are added one after another.
BATCHES = 4
#: Runs of a level that are compacted into one.
FAN_IN = 4


class LineRuns:
    """The runs of one index, below a new folder in the session's shared work folder."""

    def __init__(self, spark: SparkSession, fan_in: int = FAN_IN):
        self.spark, self.fan_in = spark, fan_in
        self.folder = work_folder(spark, "line-runs")
        self.levels: list[list[DataFrame]] = [[]]
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (line, doc_id); a document belongs to one batch only."""
        held = lines.select("line", "doc_id").distinct()
        run = held.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        self._place(run, 0)

    def _place(self, run: DataFrame, level: int) -> None:
        path = os.path.join(self.folder, f"level-{level}-run-{self.written}")
        self.written += 1
        run.sortWithinPartitions("line").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self.spark.read.schema(run.schema).parquet(path))
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._place(_merged(full), level + 1)

    def lines(self) -> DataFrame:
        """All lines added so far: line, n_docs, last_doc."""
        return _merged([run for level in self.levels for run in level])


def _merged(runs: list[DataFrame]) -> DataFrame:
    if len(runs) == 1:
        return runs[0]
    return reduce(DataFrame.union, runs).groupBy("line").agg(
        F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")
    )


def drop_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """Drop from ``text`` the lines that at least ``min_docs`` documents hold.

    Lines are compared without white space at both ends and with A-Z in lower case; those of
    fewer than ``min_chars`` characters always stay.  The document with the largest doc_id
    keeps its copies.  Adds ``n_lines`` (before dropping) and ``n_dropped``.

    A null or empty text is one empty line and stays as it is.  Rows that share a doc_id
    count as one document, and so do all rows without an id, which rank below every id.
    """
    docs = docs.drop("n_lines", "n_dropped")
    row = [F.col("doc_id"), F.xxhash64("text").alias("_row")]
    key = lambda line: let(
        F.btrim(line, F.lit(SPACES)),
        lambda t: F.when(F.length(t) >= min_chars, F.unhex(F.md5(lower_ascii(t).cast("binary")))),
    )
    lines = stored(
        docs.select(*row, F.posexplode(F.transform(split_lines(F.col("text")), key)).alias("position", "line"))
        .where(F.col("line").isNotNull())
        .withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))),
        "lines",
    )
    runs = LineRuns(docs.sparkSession)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))

    common = runs.lines().where(F.col("n_docs") >= min_docs)
    elsewhere = (lines["line"] == common["line"]) & ~lines["doc_id"].eqNullSafe(common["last_doc"])
    stay = lines.join(common, elsewhere, "left_anti").groupBy(
        F.col("doc_id").alias("_doc_id"), F.col("_row").alias("_stay_row")
    ).agg(F.collect_set("position").alias("_stay"))

    def rebuilt(parts):
        every = F.sequence(F.lit(0), F.size(parts) - 1)
        long = F.filter(
            F.transform(parts, lambda line, i: F.when(F.length(F.btrim(line, F.lit(SPACES))) >= min_chars, i)),
            lambda i: i.isNotNull(),
        )
        dropped = F.array_except(long, F.coalesce("_stay", F.array().cast("array<int>")))
        return let(dropped, lambda gone: F.struct(
            F.size(parts).cast("long").alias("n_lines"),
            F.size(gone).cast("long").alias("n_dropped"),
            F.when(F.size(gone) == 0, F.col("text")).otherwise(
                F.array_join(F.transform(F.array_except(every, gone), lambda i: F.get(parts, i)), "\n")
            ).alias("text"),
        ))

    joined = docs.withColumn("_row", row[1]).join(
        stay, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_row") == F.col("_stay_row")), "left"
    )
    done = joined.withColumn("_new", let(split_lines(F.col("text")), rebuilt))
    return done.select(
        *[F.col("_new.text").alias("text") if c == "text" else F.col(c) for c in docs.columns],
        "_new.n_lines",
        "_new.n_dropped",
    )


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of each document, and the digest of the text that stays."""
    found = drop_common_lines(read(spark, folder, "documents", "doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return found.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
