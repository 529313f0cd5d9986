"""Secrets in texts: known forms, and strings that a battery of tests finds random.

A long string of letters and digits is read in the smallest alphabet that holds it, from
hex to base 64.  Three tests then ask whether its symbols look drawn at random: their
frequencies (chi-squared), their runs above and below the middle of the alphabet, and the
correlation of neighbours.  Words and identifiers mostly fail.  How well a string must pass to
be reported is settled per length class over the whole corpus, since longer strings give the
tests more to see: the share of false alarms among the reported ones is estimated and bounded.
"""

from __future__ import annotations

import math
import re
import string

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tezgah.llm.tables import read, with_text_results
from tezgah.session import stored

#: Known forms in the order in which spans with one start are listed.
FORMS = {
    "assign": re.compile(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
RANDOM = "random"
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
MIN_ASSIGNED = 6

#: Strings worth testing: shorter ones tell the tests too little.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{24,}")
#: Share of strings that aren't random among those reported, at most.
FALSE_DISCOVERIES = 0.05
#: Letters from the commonest in texts to the rarest: random keys use all alike, whereas words
#: crowd into the first part of an alphabet in this order.
LOWER = "etaoinshrdlcumwfgypbvkjxqz"
UPPER = LOWER.upper()
#: Alphabets from the smallest to the largest.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base 32": UPPER + "234567",
    "lower base 32": LOWER + "234567",
    "lower": LOWER + string.digits,
    "upper": UPPER + string.digits,
    "letters": LOWER + UPPER,
    "letters and digits": LOWER + UPPER + string.digits,
    "base 64": LOWER + UPPER + string.digits + "+/",
}
_CODES = {name: {c: i for i, c in enumerate(letters)} for name, letters in ALPHABETS.items()}
# Both kinds of base 64 share their last two codes.
_CODES["base 64"] |= {"-": 62, "_": 63}

#: Steps of -log10(p) in which the corpus is counted, and the last of them.
STEPS_PER_POWER, LAST_STEP = 10, 400
#: Steps of large p-values (above one half), which few strings reach unless they are random.
LARGE_P_STEPS = 3

SPAN = T.StructType([
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType()),
])
CANDIDATES = T.StructType([*SPAN, T.StructField("length_class", T.IntegerType()), T.StructField("step", T.IntegerType())])
RESULTS = T.StructType([
    T.StructField("known", T.ArrayType(SPAN)), T.StructField("candidates", T.ArrayType(CANDIDATES)),
])


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of known forms, sorted by start and then in the order of the forms."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in FORMS["assign"].finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    for kind in ("access", "hex"):
        found += [(*m.span(), kind) for m in FORMS[kind].finditer(text)]
    order = list(FORMS)
    return sorted(found, key=lambda s: (s[0], order.index(s[2])))


def randomness(text: str) -> float:
    """How likely symbols drawn at random look at least as uneven as this string, 0 to 1."""
    name = next(n for n, codes in _CODES.items() if all(c in codes for c in text))
    size = len(ALPHABETS[name])
    x = np.array([_CODES[name][c] for c in text])
    n = len(x)
    # Uniformity over cells of about equal size, with about five symbols expected in each.
    cells = next(c for c in (size, 32, 16, 8, 4, 2) if c <= size and (n >= 5 * c or c == 2))
    expected = np.bincount(np.arange(size) * cells // size) * (n / size)
    chi2 = float((((np.bincount(x * cells // size, minlength=cells) - expected) ** 2) / expected).sum())
    free = cells - 1
    z = ((chi2 / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    uneven = 0.5 * math.erfc(z / math.sqrt(2))
    # Runs above and below the middle: n-1 changes, each as likely as not.
    high = x >= size // 2
    changes = int((high[1:] != high[:-1]).sum())
    runs = math.erfc(abs(changes - (n - 1) / 2) / math.sqrt((n - 1) / 2))
    # Correlation of each symbol with the next, about normal with variance 1/n.
    y = x - x.mean()
    spread = float((y * y).sum())
    serial = math.erfc(abs(float((y[1:] * y[:-1]).sum())) / spread * math.sqrt(n / 2)) if spread else 0.0
    # Fisher's combination: twice the sum of -ln p is chi-squared with six degrees.
    total = -sum(math.log(max(p, 1e-300)) for p in (uneven, runs, serial))
    return min(1.0, math.exp(-total) * (1 + total + total * total / 2))


def candidate_spans(text: str, known: list[tuple[int, int, str]]) -> list[dict]:
    """Long strings outside known spans, which are sorted by start, with the outcome of the tests."""
    out = []
    passed, reach = 0, -1  # known spans that start before the string's end, and where they reach to
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while passed < len(known) and known[passed][0] < end:
            reach = max(reach, known[passed][1])
            passed += 1
        if start < reach:
            continue
        p = randomness(m[0])
        step = LAST_STEP if p <= 0 else min(LAST_STEP, int(-math.log10(p) * STEPS_PER_POWER))
        out.append({"start": start, "end": end, "kind": RANDOM, "length_class": (end - start).bit_length(), "step": step})
    return out


def dismissed_from(candidates: DataFrame) -> list[tuple[int, int]]:
    """Per length class, the step from which strings are dismissed as not random.

    What reaches the driver is at most 400 counts for each of a few dozen length classes,
    however large the corpus is.
    """
    counts: dict[int, dict[int, int]] = {}
    for row in candidates.groupBy("length_class", "step").count().collect():
        counts.setdefault(row["length_class"], {})[row["step"]] = row["count"]
    return [(length_class, first_dismissed(by_step)) for length_class, by_step in counts.items()]


def first_dismissed(by_step: dict[int, int]) -> int:
    """The step from which one length class is dismissed, given the strings at each step.

    Random strings have evenly spread p-values, while others crowd at the small ones.  So the
    strings with large p-values tell how many are random, and thereby how many random ones any
    limit lets through; the rest of what it lets through are false alarms.
    """
    large = sum(n for step, n in by_step.items() if step < LARGE_P_STEPS)
    random = (large + 1) / (1 - 10 ** (-LARGE_P_STEPS / STEPS_PER_POWER))
    reported, limit = 0, 0
    for step in range(LAST_STEP + 1):
        reported += by_step.get(step, 0)
        expected = random * (1 - 10 ** (-(step + 1) / STEPS_PER_POWER))
        if reported - expected <= FALSE_DISCOVERIES * reported:
            limit = step + 1
    return limit


def find_secrets(docs: DataFrame, drop_text: bool = False) -> DataFrame:
    """Add ``known`` (spans of known forms) and ``secrets`` (these and random strings).

    Spans are start, end (exclusive, in characters) and kind, by start.  Null and empty
    texts have none.  Rows are scanned one by one, so repeated rows give repeated results.
    """

    def prepare():
        def compute(texts):
            known = [known_spans(t) for t in texts]
            named = [[{"start": a, "end": b, "kind": k} for a, b, k in own] for own in known]
            return [named, [candidate_spans(t, own) for t, own in zip(texts, known)]]

        return compute

    scanned = stored(with_text_results(docs.drop("secrets"), RESULTS, prepare, drop_text=drop_text), "secrets")
    limits = dismissed_from(scanned.select(F.inline("candidates")))
    random = F.filter("candidates", lambda c: _below(c, limits))
    plain = F.transform(random, lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), c["kind"].alias("kind")))
    # Random strings never overlap known spans, so sorting keeps the order of the known.
    order = lambda s: F.array_position(F.array(*map(F.lit, [*FORMS, RANDOM])), s["kind"])
    ranked = F.sort_array(F.transform(F.concat("known", plain), lambda s: F.struct(s["start"].alias("start"), order(s).alias("rank"), s.alias("span"))))
    return scanned.withColumn("secrets", F.transform(ranked, lambda r: r["span"])).drop("candidates")


def _below(candidate: Column, limits: list[tuple[int, int]]) -> Column:
    kept = F.lit(False)
    for length_class, limit in limits:
        kept = kept | ((candidate["length_class"] == length_class) & (candidate["step"] < limit))
    return kept


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in each document, with counts of the known forms."""
    found = find_secrets(read(spark, folder, "documents", "doc_id", "text"), drop_text=True)
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[number(kind) for kind in FORMS],
        F.sha2(written("known").cast("binary"), 256).alias("base_sha256"),
        written("secrets").alias("spans"),
    )
