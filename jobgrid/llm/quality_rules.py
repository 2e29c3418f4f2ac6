"""Quality of documents by weak supervision: rules vote, and the corpus tells how far to trust each.

A rule looks at one measure of a text and votes for good, for bad, or not
at all.  Several rules watch each kind of fault.  Nobody labels documents:
for each kind, expectation-maximisation finds the accuracies that explain
best how its rules agree, and from them the probability that a document is
free of the fault.  So a document does not go because one rule fails it
while more reliable ones speak for it.

Rules vote in at most 3 ** (number of rules) ways, so the estimation runs on
a table of ways to vote with their counts, bounded for any corpus.  Texts
are read once.  Only DataFrame operations are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgrid.operators.common import stored

#: Characters between words: space and 0x09 to 0x0D.
SPACES = " \t\n\x0b\x0c\r"
#: Words in a window whose repetition counts.
WINDOW = 5

#: For each kind of fault its rules: when one votes for good, and when for bad.
RULES = {
    "noise": {
        "symbols": ("100 * n_symbols <= n_words", "10 * n_symbols > n_words"),
        "signs": ("100 * n_signs <= 7 * word_chars", "8 * n_signs > word_chars"),
        "capitals": ("10 * n_capitals <= word_chars", "4 * n_capitals > word_chars"),
        "word_length": ("word_chars BETWEEN 3 * n_words AND 9 * n_words", "word_chars NOT BETWEEN 2 * n_words AND 14 * n_words"),
    },
    "repetition": {
        "repeats": ("50 * n_repeat_words <= n_words", "5 * n_repeat_words > n_words"),
        "lines": ("n_dup_lines = 0", "4 * n_dup_lines > n_lines"),
        "vocabulary": ("3 * n_distinct_words >= n_words", "6 * n_distinct_words < n_words AND n_distinct_words < 100"),
    },
}


def _after(array: str, n: int) -> Column:
    """The array without its first ``n`` elements."""
    return F.slice(array, n + 1, F.greatest(F.size(array) - n, F.lit(0)))


def _joined(left: Column | str, right: Column | str) -> Column:
    """A hash for each pair of elements at the same place."""
    return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))


def _with_windows(words: DataFrame) -> DataFrame:
    """Adds ``windows``, the 64-bit hash of every stretch of five words, built up from stretches of one, two and four."""
    return (
        words.withColumn("ones", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("twos", _joined("ones", _after("ones", 1)))
        .withColumn("fours", _joined("twos", _after("twos", 2)))
        .withColumn("windows", F.slice(_joined("fours", _after("ones", 4)), 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))))
        .drop("ones", "twos", "fours")
    )


def _with_repeat_words(texts: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: the words within windows that the text holds twice or more.

    Sorted by hash, equal windows are neighbours; the places of these, in
    order, tell how many words they cover together.
    """
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ranked = F.sort_array(F.arrays_zip(F.col("windows").alias("hash"), F.sequence(F.lit(1), F.size("windows")).alias("place")))
    twins = F.zip_with("ranked", _after("ranked", 1), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"])))
    covered = F.zip_with("places", _after("places", 1), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    return (
        texts.withColumn("ranked", F.when(repeats, ranked))
        .withColumn("places", F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda pair: pair.isNotNull())))))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long"))
        .drop("ranked", "places", "windows")
    )


def text_measures(documents: DataFrame) -> DataFrame:
    """What the rules look at, one row per input row.

    doc_id and, all long: n_words, n_distinct_words, word_chars (code points
    in words), n_signs (ASCII characters in words other than letters and digits),
    n_symbols (characters of ``#*$%&|<>``), n_capitals (A-Z), n_lines (lines
    with a word), n_dup_lines (those equal to an earlier one) and
    n_repeat_words.  A text without words, or NULL, has zeros.  Windows are
    compared within one text by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim("body", F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split("body", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = documents.select("doc_id", text.alias("body")).select(
        "doc_id",
        words.alias("words"),
        lines.alias("lines"),
        F.regexp_replace("body", r"[^!-/:-@\[-`{-~]+", "").alias("signs"),
        F.length(F.regexp_replace("body", "[^A-Z]+", "")).alias("n_capitals"),
    )
    counted = counted.select(
        "doc_id",
        "words",
        F.size("words").alias("n_words"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.length("signs").alias("n_signs"),
        F.length(F.regexp_replace("signs", "[^#*$%&|<>]+", "")).alias("n_symbols"),
        "n_capitals",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
    )
    measured = _with_repeat_words(_with_windows(counted).drop("words"))
    return measured.select("doc_id", *(F.col(c).cast("long") for c in measured.columns if c != "doc_id"))


def votes(rules: dict[str, dict[str, tuple[str, str]]] = RULES) -> list[Column]:
    """A column per rule: 1 for good, -1 for bad, 0 where the rule abstains."""
    named = {name: conditions for kind in rules.values() for name, conditions in kind.items()}
    return [F.when(F.expr(good), 1).when(F.expr(bad), -1).otherwise(0).alias(name) for name, (good, bad) in named.items()]


def probability_free(model: dict, kind: str, rules: dict[str, dict[str, tuple[str, str]]] = RULES) -> Column:
    """The probability that a document is free of a kind of fault, given the votes on it."""
    odds = F.lit(math.log(model[kind] / (1 - model[kind])))
    for name in rules[kind]:
        on_good, on_bad = model[name]
        odds += F.when(F.col(name) == 1, math.log(on_good / (1 - on_bad))).when(F.col(name) == -1, math.log((1 - on_good) / on_bad)).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def learn_accuracies(
    voted: DataFrame,
    rules: dict[str, dict[str, tuple[str, str]]] = RULES,
    assumed: float = 0.8,
    weight: float = 20.0,
    tolerance: float = 1e-3,
) -> dict:
    """For each kind the share of documents free of it, and for each rule how often it votes right on free and on faulty ones.

    ``voted`` has a column per rule.  Every estimate starts at ``assumed`` and
    counts as ``weight`` documents observed before, so a handful of documents
    does not overturn the rules.  Ends when no estimate moves by more than
    ``tolerance``.
    """
    names = [name for kind in rules.values() for name in kind]
    ways = stored(voted.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1))
    sums = [F.sum("n").alias("all")]
    for kind in rules:
        free, faulty = F.col("n") * F.col(f"p_{kind}"), F.col("n") * (1 - F.col(f"p_{kind}"))
        sums.append(F.sum(free).alias(kind))
        for name in rules[kind]:
            sums += [
                F.sum(F.when(F.col(name) == 1, free)).alias(f"{name}_free_right"),
                F.sum(F.when(F.col(name) != 0, free)).alias(f"{name}_free"),
                F.sum(F.when(F.col(name) == -1, faulty)).alias(f"{name}_faulty_right"),
                F.sum(F.when(F.col(name) != 0, faulty)).alias(f"{name}_faulty"),
            ]
    model = {kind: assumed for kind in rules} | {name: (assumed, assumed) for name in names}
    moved = 1.0
    while moved > tolerance:
        found = ways.select("*", *(probability_free(model, kind, rules).alias(f"p_{kind}") for kind in rules)).agg(*sums).first()

        def share(part: str, whole: str) -> float:
            return ((found[part] or 0.0) + weight * assumed) / ((found[whole] or 0.0) + weight)

        before = model
        model = {kind: share(kind, "all") for kind in rules}
        model |= {name: tuple(share(f"{name}_{side}_right", f"{name}_{side}") for side in ("free", "faulty")) for name in names}
        moved = max(
            *(abs(model[kind] - before[kind]) for kind in rules), *(abs(a - b) for name in names for a, b in zip(model[name], before[name]))
        )
    return model


def score_documents(documents: DataFrame, rules: dict[str, dict[str, tuple[str, str]]] = RULES) -> DataFrame:
    """The measures of ``text_measures``, each rule's vote, and ``quality``, the probability that the document has no kind of fault.

    One row per input row, repeated rows and NULL IDs included; other columns
    are ignored.  An empty table gives an empty result.
    """
    voted = stored(text_measures(documents).select("*", *votes(rules)))
    model = learn_accuracies(voted, rules)
    quality = F.lit(1.0)
    for kind in rules:
        quality *= probability_free(model, kind, rules)
    return voted.withColumn("quality", quality)


def rated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's measures, and whether it stays.

    It needs ten words, at most a fifth of them in repeated windows, and to
    be more likely good than not.
    """
    scored = score_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select(
        "doc_id", *measures, failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality"
    )
