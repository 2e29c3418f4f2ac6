"""Cluster cleaned job titles into role families.

Each title is described by its words, minus seniority words that say
nothing about the role, and by the skills its postings request.  Both are
hashed into one normalised vector and grouped with Spark ML's distributed
k-means.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer, StopWordsRemover, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobgrid.functions import ANNUAL_FACTORS, annual_salary
from jobgrid.models.features import title_skill_rows
from jobgrid.operators.common import materialize, top_k_per_group
from jobgrid.plans.tables import SourceTables


# Words that say nothing about the role, dropped so that e.g. a senior and a
# junior nurse, or a remote and an on-site one, fall into the same family:
# seniority and grade words, then work-arrangement words left by title tags.
SENIORITY_WORDS = ["senior", "sr", "junior", "jr", "lead", "principal", "staff", "entry", "level", "i", "ii", "iii", "iv"]
ARRANGEMENT_WORDS = ["remote", "hybrid", "onsite", "temporary", "contract", "bilingual", "spanish", "night", "nights",
                     "shift", "weekend", "weekends", "days", "hr"]


# Weight of the skill profile against the title words (each of unit length).
SKILL_WEIGHT = 0.5


# Clusters are split further while their titles lie further from the centre than this, in mean squared distance; words count 1.
MAX_SPREAD = 0.55
# Titles that a cluster holds at least, on average.
MIN_TITLES = 5


def title_features() -> Pipeline:
    return Pipeline(
        stages=[
            StopWordsRemover(inputCol="title_words", outputCol="role_words", stopWords=SENIORITY_WORDS + ARRANGEMENT_WORDS),
            HashingTF(inputCol="role_words", outputCol="word_vec", numFeatures=1 << 12, binary=True),
            HashingTF(inputCol="skill_list", outputCol="skill_vec", numFeatures=1 << 8, binary=True),
            Normalizer(inputCol="word_vec", outputCol="word_unit", p=2.0),
            Normalizer(inputCol="skill_vec", outputCol="skill_unit", p=2.0),
            ElementwiseProduct(inputCol="skill_unit", outputCol="skill_part", scalingVec=Vectors.dense([SKILL_WEIGHT] * (1 << 8))),
            VectorAssembler(inputCols=["word_unit", "skill_part"], outputCol="features"),
        ]
    )


def fit_title_clusters(rows: DataFrame, max_spread: float = MAX_SPREAD, seed: int = 7) -> PipelineModel:
    """Clusters of titles, as many as it takes for the titles of one to resemble each other.

    Their number doubles until they are narrow enough, or would hold too few
    titles.  So it follows the variety of roles, not the number of titles.
    """
    features = title_features().fit(rows)
    points = materialize(features.transform(rows).select("features"))
    titles, k = points.count(), 2
    while True:
        model = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30).fit(points)
        if model.summary.trainingCost <= max_spread * titles or 2 * k * MIN_TITLES > titles:
            return PipelineModel([*features.stages, model])
        k *= 2


def _names(assigned: DataFrame, longest: int = 4) -> DataFrame:
    """``(cluster, family)``: each cluster's most posted role words, as many as no other cluster begins with.

    Where ``longest`` words do not tell clusters apart, their numbers do.
    """
    weights = (
        assigned.select("cluster", "postings", F.explode("role_words").alias("word"))
        .groupBy("cluster", "word")
        .agg(F.sum("postings").alias("weight"))
    )
    top = top_k_per_group(weights, ["cluster"], [F.desc("weight"), F.asc("word")], longest)
    words = top.groupBy("cluster").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "word"))), lambda w: F.upper(w["word"])).alias("words"))
    words = assigned.select("cluster").distinct().join(words, "cluster", "left").withColumn("words", F.coalesce("words", F.array(F.lit("OTHER"))))
    tried = words.select("cluster", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("n"), "words")
    tried = tried.select("cluster", "n", F.array_join(F.slice("words", F.lit(1), F.col("n")), " ").alias("name"))
    alone = tried.withColumn("sharing", F.count("*").over(Window.partitionBy("name")))
    named = alone.groupBy("cluster").agg(F.min_by("name", F.when(F.col("sharing") == 1, F.col("n"))).alias("name"), F.max_by("name", "n").alias("full"))
    return named.select("cluster", F.coalesce("name", F.concat_ws(" ", "full", F.col("cluster") + 1)).alias("family"))


def clustered_titles(postings: DataFrame, skills: DataFrame, max_spread: float = MAX_SPREAD, seed: int = 7) -> DataFrame:
    """``(title, cluster, family, postings, cluster_titles)`` for every cleaned title; ``family`` is the cluster's own name."""
    rows = materialize(title_skill_rows(postings, skills))
    model = fit_title_clusters(rows, max_spread, seed)
    assigned = materialize(model.transform(rows).select("title", F.col("cluster").cast("int").alias("cluster"), "postings", "role_words"))
    sizes = assigned.groupBy("cluster").agg(F.count("*").alias("cluster_titles"))
    return assigned.join(sizes, "cluster").join(_names(assigned), "cluster").select("title", "cluster", "family", "postings", "cluster_titles")


def title_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Role families among the cleaned titles of all postings."""
    t = SourceTables(spark, source_dir)
    return clustered_titles(t.postings(), t.skills())


def title_cluster_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread of yearly-equivalent USD maximum salaries within each cluster of partner titles.

    Equal salaries of a cluster are counted first, so the exact quantiles
    hold its distinct salaries and not its postings.
    """
    t = SourceTables(spark, source_dir, postings="partner_postings", skills="partner_skills")
    paid = t.postings().where(
        F.col("title").isNotNull()
        & F.col("max_salary").isNotNull()
        & (F.col("currency") == "USD")
        & F.col("pay_period").isin(*ANNUAL_FACTORS)
    )
    clusters = clustered_titles(t.postings(), t.skills()).select("title", F.col("family").alias("cluster"))
    counted = paid.groupBy("title", annual_salary("max_salary", "pay_period").cast("long").alias("annual")).agg(F.count("*").alias("n"))
    amounts = counted.join(clusters, "title")
    spread = amounts.groupBy("cluster", "annual").agg(F.sum("n").alias("n")).groupBy("cluster")
    quantiles = {"q25_annual": 0.25, "median_annual": 0.5, "q75_annual": 0.75}
    found = spread.agg(
        F.sum("n").alias("postings"),
        F.min("annual").alias("min_annual"),
        *(F.percentile("annual", q, F.col("n")).alias(name) for name, q in quantiles.items()),
        F.max("annual").alias("max_annual"),
    )
    titles = amounts.select("cluster", "title").distinct().groupBy("cluster").agg(F.sort_array(F.collect_list("title")).alias("titles"))
    return titles.join(found, "cluster").select("cluster", "titles", "postings", "min_annual", *quantiles, "max_annual")
