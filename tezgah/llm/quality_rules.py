"""Quality rules whose thresholds follow each language and source.

Spark measures every text with its own functions.  Mergeable quantile sketches per language
and source then tell what is usual there, and a document goes if it lies far outside.

A sketch counts the texts in buckets of equal relative width.  Counts add up exactly in any
order, so the same documents always get the same verdicts, however they are partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tezgah.llm.columns import SPACE_CLASS, SPACES, let, split_lines
from tezgah.llm.tables import read
from tezgah.session import stored

#: Documents with fewer words fail, and those with more than this share of repeated ones.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

#: A document is far outside if it exceeds the third quartile of its language and source by
#: this many times the distance from the median, taken as at least the least distance.
FENCE = 6.0
#: Each bucket of a sketch ends this much above the one before it, so quantiles are up to 1% high.
BUCKET_STEP = 1.01
#: Measure and least distance: what ordinary texts differ by even where most are alike.
RATES = {"symbol_rate": 0.01, "duplicate_line_rate": 0.1, "mean_word_chars": 0.5}


def text_measures(text: Column) -> Column:
    """Counts of one text as a struct: words and their characters, symbols, repetition."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"{SPACE_CLASS}+"), lambda w: w != "")
    no_space = text
    for space in SPACES:
        no_space = F.replace(no_space, F.lit(space), F.lit(""))
    with_word = F.filter(split_lines(text), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return F.struct(
        let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")
        )).alias("words"),
        F.length(no_space).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(with_word, lambda x: F.struct(
            F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup")
        )).alias("lines"),
    )


def repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that the text holds more than once."""
    windows = F.when(
        F.size(words) > REPEAT_WINDOW,
        F.transform(
            F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1)),
            lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW)),
        ),
    )

    def covered(found: Column) -> Column:
        """Equal windows are neighbours once sorted; their places then tell the words."""
        same = lambda pair, i: F.coalesce(F.get(found, i)["hash"] == pair["hash"], F.lit(False))
        places = F.sort_array(F.transform(
            F.filter(found, lambda pair, i: same(pair, i - 1) | same(pair, i + 1)), lambda pair: pair["place"]
        ))
        start = F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            places,
            start,
            lambda seen, place: F.struct(
                place.alias("last"), (seen["n"] + F.least(F.lit(REPEAT_WINDOW), place - seen["last"])).alias("n")
            ),
            lambda seen: seen["n"],
        )

    return F.coalesce(
        let(windows, lambda w: F.when(
            F.size(F.array_distinct(w)) < F.size(w),
            let(F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))), covered),
        )),
        F.lit(0).cast("long"),
    )


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the measures, the rates and ``base_failed`` to docs (column text)."""
    part = lambda up, down: F.when(down > 0, up / down).otherwise(0.0)
    m = F.col("_m")
    found = docs.drop(*MEASURES, *RATES).withColumn("_m", text_measures(F.col("text")))
    counted = found.select(
        *[c for c in found.columns if c != "_m"],
        m["words"]["n_words"].alias("n_words"),
        m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"),
        m["lines"]["n_dup"].alias("n_dup_lines"),
        m["words"]["n_repeat_words"].alias("n_repeat_words"),
        part(m["lines"]["n_dup"], m["lines"]["n"]).alias("duplicate_line_rate"),
    )
    n = F.col("n_words")
    return counted.withColumns({
        "symbol_rate": part(F.col("n_symbols"), F.col("word_chars")),
        "mean_word_chars": part(F.col("word_chars"), n),
        "base_failed": (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n),
    })


def rate_sketches(measured: DataFrame) -> DataFrame:
    """Texts per language, source, rate and bucket; rates of zero have the null bucket."""
    bucket = lambda rate: F.when(
        F.col(rate) > 0, F.ceil(F.log(F.col(rate)) / F.lit(math.log(BUCKET_STEP))).cast("int")
    )
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rate"), bucket(r).alias("bucket")) for r in RATES]))
    return measured.select("lang", "source", each.alias("_r")).groupBy(
        "lang", "source", F.col("_r.rate").alias("rate"), F.col("_r.bucket").alias("bucket")
    ).agg(F.count("*").alias("n"))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """The highest ordinary rate of each language and source, from quantile sketches."""
    group = Window.partitionBy("lang", "source", "rate")
    upto = group.orderBy(F.col("bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = rate_sketches(measured.where(~F.col("base_failed"))).select(
        "lang", "source", "rate",
        F.coalesce(F.pow(F.lit(BUCKET_STEP), "bucket"), F.lit(0.0)).alias("value"),
        (F.sum("n").over(upto) / F.sum("n").over(group)).alias("share"),
    )
    at = lambda rate, share: F.min(F.when((F.col("rate") == rate) & (F.col("share") >= share), F.col("value")))
    return ranked.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(*[
        (at(r, 0.75) + FENCE * F.greatest(at(r, 0.75) - at(r, 0.5), F.lit(least))).alias(f"_most_{r}")
        for r, least in RATES.items()
    ])


def judge(measured: DataFrame) -> DataFrame:
    """Add ``kept`` to measured documents (columns lang, source).

    A document is kept unless ``base_failed`` or one of its rates lies far above what is
    usual in its language and source.  Documents without either form groups of their own,
    and a group of one keeps its document.  Null texts have no words and so fail.
    """
    joined = measured.drop("kept").join(
        adaptive_limits(measured),
        F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
        "left",
    )
    usual = F.lit(True)
    for rate in RATES:
        usual = usual & (F.col(rate) <= F.col(f"_most_{rate}"))
    kept = ~F.col("base_failed") & F.coalesce(usual, F.lit(True))
    return joined.withColumn("kept", kept).select(*measured.drop("kept").columns, "kept")


def judge_texts(docs: DataFrame) -> DataFrame:
    """Measure docs (text, lang, source) once, store the outcome, and add ``kept``."""
    return judge(stored(with_measures(docs), "text-measures"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of each document and whether the quality rules keep it."""
    docs = read(spark, folder, "documents", "doc_id", "lang", "source", "text")
    return judge(stored(with_measures(docs).drop("text"), "text-measures")).select("doc_id", *MEASURES, "kept")
