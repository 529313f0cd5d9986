"""Judge URLs by host and path rules, and by boosted trees where no rule speaks.

The trees see only the URL's form: lengths, depth, digits, entropy, parameters, and how
common its host's ending is.  They learn from URLs that are already labelled.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.llm.columns import let, lower_ascii
from tezgah.llm.tables import read
from tezgah.session import stored

#: Labelled URLs that the trees are fitted to at most: a sample by hash beyond that.
MAX_LABELLED = 200_000
TREES, DEPTH = 10, 4

#: Verdict and rule: a host with its subdomains, and the start of the path.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host, and the path up to a query or fragment; empty without ``://``."""
    after = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    return lower_ascii(F.regexp_extract(after, "^[^/?#]*", 0)), F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (verdict, rule); null if none does."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    length = F.length(url)
    share = lambda part: part / F.greatest(length, F.lit(1))

    def entropy(letters: Column) -> Column:
        """Bits a character, from the run lengths of the sorted characters."""
        n = F.size(letters)
        ends = F.filter(F.transform(letters, lambda c, i: F.when(
            (i + 1 == n) | (c != F.coalesce(F.get(letters, i + 1), F.lit(""))), i + 1
        )), lambda i: i.isNotNull())
        start = F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("bits"))
        return F.aggregate(ends, start, lambda seen, end: F.struct(
            end.alias("before"),
            (seen["bits"] - (end - seen["before"]) / n * F.log2((end - seen["before"]) / n)).alias("bits"),
        ), lambda seen: seen["bits"])

    return {
        "url_length": length,
        "host_length": F.length(host),
        "host_parts": F.size(F.split(host, r"\.")),
        "path_depth": F.regexp_count(path, F.lit("/[^/]")),
        "digit_share": share(F.regexp_count(url, F.lit("[0-9]"))),
        "hyphen_share": share(F.regexp_count(url, F.lit("-"))),
        "parameters": F.regexp_count(url, F.lit(r"[?&][^=&#]+=")),
        "entropy": let(F.array_sort(F.split(host, "")), entropy),
    }


def with_features(urls: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add host, path and the features to urls (column url)."""
    text = F.coalesce("url", F.lit(""))
    host, path = host_and_path(text)
    base = urls.drop("host", "path", "ending", "ending_urls", "ending_hosts")
    parsed = base.withColumns({"host": host, "path": path})
    features = lexical_features(text, F.col("host"), F.col("path"))
    # Three labels tell hosting sites apart; fewer would only name the top-level domain.
    parsed = parsed.withColumn("ending", F.substring_index("host", ".", -3))
    endings = parsed.groupBy("ending", "host").count().groupBy("ending").agg(
        F.log1p(F.sum("count")).alias("ending_urls"), F.log1p(F.count("*")).alias("ending_hosts")
    )
    known = parsed.withColumns({n: c.cast("double") for n, c in features.items()}).join(endings, "ending")
    return known.drop("ending"), [*features, "ending_urls", "ending_hosts"]


def block_scores(urls: DataFrame, labelled: Column, trees: int = TREES, depth: int = DEPTH) -> DataFrame:
    """Add ``block_score`` (0 to 1) to urls; ``labelled`` is 1 to block, 0 to allow, or null.

    With fewer than two kinds of labels there is nothing to learn: every URL then scores
    the only label, or 0 without labels.  Null URLs are judged as empty ones.
    """
    featured, names = with_features(urls)
    featured = stored(featured.withColumn("_label", labelled.cast("double")), "url-features")
    counts = {r["_label"]: r["count"] for r in featured.groupBy("_label").count().collect() if r["_label"] is not None}
    if len(counts) < 2:
        return featured.withColumn("block_score", F.lit(next(iter(counts), 0.0))).drop("_label", *names)
    share = min(1.0, MAX_LABELLED / sum(counts.values()))
    drawn = F.pmod(F.xxhash64("url", F.lit("drawn")), F.lit(1_000_000)) < int(share * 1_000_000)
    assembler = VectorAssembler(inputCols=names, outputCol="_features")
    vectors = assembler.transform(featured)
    learner = GBTClassifier(
        labelCol="_label", featuresCol="_features", predictionCol="_predicted", maxIter=trees, maxDepth=depth, seed=1
    )
    model = learner.setRawPredictionCol("_raw").setProbabilityCol("_probability").fit(vectors.where(F.col("_label").isNotNull() & drawn).select("_label", "_features"))
    scored = model.transform(vectors).withColumn("block_score", vector_to_array("_probability")[1])
    return scored.drop("_label", "_features", "_predicted", "_raw", "_probability", *names)


def filter_urls(urls: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Add host, path, ``rule`` (the longest that fits, or null), ``block_score`` and ``verdict``.

    URLs that a rule decides are the labelled ones from which the trees learn to judge the
    rest.  Repeated URLs get equal verdicts.
    """
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    decided = matching_rule(host, path, rules)
    label = F.when(decided.isNotNull(), (decided["verdict"] == "block").cast("int"))
    scored = block_scores(urls.drop("rule", "verdict", "block_score"), label)
    found = scored.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    learnt = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return found.withColumns({
        "rule": F.col("_rule.rule"), "verdict": F.coalesce(F.col("_rule.verdict"), learnt),
    }).drop("_rule")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return filter_urls(read(spark, folder, "pages", "page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )
