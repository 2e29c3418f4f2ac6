"""Ranked text search from a stored index of words.

The index is a folder of three tables.  ``postings`` of words tell which
documents hold a word and how often; they are sorted by word, so a search
reads only the row groups of its own words, however large the corpus.
``documents`` keeps what results show.  ``corpus`` is one row with the
number of documents and their words.

Documents are numbered in the order that decides ties, so ranking compares
scores and numbers and never the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobgrid.functions import words

#: BM25's saturation of repeated words, and how far longer documents count for less.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _counted(documents: DataFrame) -> DataFrame:
    """``documents`` with ``counts``, each of its ``words`` once with its ``times``, instead of these.

    Equal words stand side by side once sorted, so a document is counted by itself and no word is moved for it.
    """
    in_order = documents.withColumn("words", F.sort_array("words")).withColumn("length", F.size("words").cast("long"))
    places = F.when(F.col("length") > 0, F.sequence(F.lit(0), F.size("words") - 1)).otherwise(F.array().cast("array<int>"))
    new = F.filter(places, lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1)))
    runs = in_order.withColumn("starts", new).withColumn("ends", F.concat(F.slice("starts", 2, F.size("words") + 1), F.array(F.size("words"))))
    counts = F.transform(
        F.arrays_zip("starts", "ends"),
        lambda run: F.struct(F.get("words", run["starts"]).alias("word"), (run["ends"] - run["starts"]).cast("long").alias("times")),
    )
    return runs.withColumn("counts", F.when(F.col("length") > 0, counts)).drop("words", "starts", "ends")


def build_index(documents: DataFrame, keys: list[str], texts: list[str], folder: str) -> None:
    """Index the words of the distinct rows of ``documents`` in ``folder``, which must be new.

    ``keys`` are kept for results; with ``texts``, the columns searched, they
    tell documents apart and give their order: ascending, NULL first.
    """
    spark = documents.sparkSession
    columns = list(dict.fromkeys([*keys, *texts]))
    distinct = documents.select(columns).distinct().repartitionByRange(*columns).sortWithinPartitions(*columns)
    found = F.concat(*(F.coalesce(words(text), F.array().cast("array<string>")) for text in texts))
    numbered = distinct.select(F.monotonically_increasing_id().alias("document"), *keys, found.alias("words"))
    _counted(numbered).write.parquet(f"{folder}/documents")

    stored = spark.read.parquet(f"{folder}/documents")
    held = stored.select("document", "length", F.inline("counts")).select("word", "document", "length", "times")
    held.repartitionByRange("word", "document").sortWithinPartitions("word", "document").write.parquet(f"{folder}/postings")
    stored.agg(F.count("*").alias("documents"), F.sum("length").alias("words")).write.parquet(f"{folder}/corpus")


def search(spark: SparkSession, folder: str, searches: list[str], k: int) -> DataFrame:
    """The ``k`` best documents for each search: search, rank, score and the indexed keys.

    Scores are BM25 sums over a search's distinct words, rounded to six
    decimals.  Documents without any of the words are left out, so a search
    may have fewer results, or none.
    """
    asked = spark.createDataFrame([(text,) for text in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words("search"))).alias("word"))
    # As many words as the searches have; the reader needs them to skip row groups.
    wanted = [row["word"] for row in asked.select("word").distinct().collect()]
    corpus = spark.read.parquet(f"{folder}/corpus").first()
    hits = spark.read.parquet(f"{folder}/postings").where(F.col("word").isin(wanted))

    n, total = F.col("holding"), corpus["documents"]
    rarity = F.log(1 + (total - n + 0.5) / (n + 0.5))
    rarities = hits.groupBy("word").agg(F.count("*").alias("holding")).select("word", rarity.alias("rarity"))
    mean = (corpus["words"] or 0) / max(total, 1)
    damping = SATURATION * ((1 - LENGTH_WEIGHT) + LENGTH_WEIGHT * F.col("length") / F.lit(mean or 1.0))
    worth = F.col("rarity") * F.col("times") * (SATURATION + 1) / (F.col("times") + damping)

    scored = (
        hits.join(rarities, "word")
        .join(asked, "word")
        .groupBy("search", "document")
        .agg(F.round(F.sum(worth), 6).alias("score"))
    )
    best = Window.partitionBy("search").orderBy(F.desc("score"), "document")
    top = scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k)
    return top.join(spark.read.parquet(f"{folder}/documents").drop("counts", "length"), "document").drop("document")
