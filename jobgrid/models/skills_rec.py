"""Recommend skills a posting is likely missing.

Item-to-item association: from all postings, the confidence of a rule
"a posting asking for skill a also asks for skill b" is the share of
postings with ``a`` that also have ``b``, smoothed towards the overall
share of postings with ``b`` so that rules seen on few postings do not
dominate.  A posting is recommended the skills it lacks with the highest
confidence from any skill it has, where that is likelier than not and
likelier than for any posting.  Rule counts come from pairs formed inside
each posting's own skill set, and scoring joins each posting's skills to
the rules of those skills, so the work per posting is bounded by the skill
vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgrid.operators.common import materialize, top_k_per_group
from jobgrid.plans.skills import job_industry_pairs, job_skill_pairs
from jobgrid.plans.tables import SourceTables


def skill_rules(job_skills: DataFrame, postings: DataFrame | None = None, prior_weight: float = 50.0, popular: int = 20) -> DataFrame:
    """``(antecedent, consequent, confidence, share, jobs)`` from distinct ``(job_id, skill)`` rows.

    ``confidence = (jobs(a, b) + w * share(b)) / (jobs(a) + w)`` with
    ``w = prior_weight`` and ``share(b)`` the share of all ``postings``
    asking for ``b``; by default, of those with skills.  Every skill also
    has rules for the ``popular`` most requested skills, seen with it or not.
    """
    total = (job_skills if postings is None else postings).select(F.countDistinct("job_id")).scalar()
    stats = job_skills.groupBy("skill").agg(F.count("*").alias("skill_jobs")).withColumn(
        "share", F.col("skill_jobs").cast("double") / total.cast("double")
    )
    a = job_skills.select("job_id", F.col("skill").alias("antecedent"))
    b = job_skills.select("job_id", F.col("skill").alias("consequent"))
    pairs = (
        a.join(b, "job_id")
        .where(F.col("antecedent") != F.col("consequent"))
        .groupBy("antecedent", "consequent")
        .agg(F.count("*").alias("jobs"))
    )
    top = stats.orderBy(F.desc("skill_jobs"), "skill").limit(popular).agg(F.collect_list("skill")).scalar()
    always = (
        stats.select(F.col("skill").alias("antecedent"), top.alias("top"))
        .select("antecedent", F.explode("top").alias("consequent"), F.lit(0).cast("long").alias("jobs"))
        .where(F.col("antecedent") != F.col("consequent"))
    )
    ruled = pairs.unionByName(always).groupBy("antecedent", "consequent").agg(F.max("jobs").alias("jobs"))
    w = F.lit(prior_weight)
    return (
        ruled.join(stats.select(F.col("skill").alias("antecedent"), "skill_jobs"), "antecedent")
        .join(stats.select(F.col("skill").alias("consequent"), "share"), "consequent")
        .withColumn("confidence", (F.col("jobs") + w * F.col("share")) / (F.col("skill_jobs") + w))
        .select("antecedent", "consequent", "confidence", "share", "jobs")
    )


def recommend_skills(job_skills: DataFrame, rules: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` missing skills per posting, by the best rule for each: ``(job_id, rank, skill, score)``."""
    scored = (
        job_skills.withColumnRenamed("skill", "antecedent")
        .join(rules, "antecedent")
        .groupBy("job_id", F.col("consequent").alias("skill"))
        .agg(F.max("confidence").alias("score"))
    )
    missing = scored.join(job_skills, ["job_id", "skill"], "left_anti")
    ranked = top_k_per_group(missing, ["job_id"], [F.desc("score"), F.asc("skill")], k)
    return ranked.select("job_id", "rank", "skill", "score")


def likely_gaps(job_skills: DataFrame, postings: DataFrame, k: int = 3, min_confidence: float = 0.5) -> DataFrame:
    """Recommendations by rules that hold for ``min_confidence`` of postings and more often than without the rule."""
    rules = skill_rules(job_skills, postings)
    return recommend_skills(job_skills, rules.where((F.col("confidence") >= min_confidence) & (F.col("confidence") > F.col("share"))), k)


def _known_skills(t: SourceTables) -> tuple[DataFrame, DataFrame]:
    """Distinct posting IDs, and the distinct ``(job_id, skill)`` rows of these."""
    known = t.postings().select("job_id").where(F.col("job_id").isNotNull()).distinct()
    return known, materialize(job_skill_pairs(t.skills()).join(known, "job_id", "left_semi"))


def skill_recommendation(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Skills that postings likely miss; postings without a likely gap have no row."""
    postings, job_skills = _known_skills(SourceTables(spark, source_dir))
    return likely_gaps(job_skills, postings, k)


def industry_skill_gaps(job_skills: DataFrame, gaps: DataFrame, job_industries: DataFrame) -> DataFrame:
    """Skills recommended to more postings of an industry than list them.

    ``(industry, skill, jobs, listed, recommended, gap_share)`` from distinct
    ``(job_id, skill)`` rows of both kinds and distinct ``(job_id, industry)``
    rows.
    """
    marked = job_skills.select("job_id", "skill", F.lit(1).alias("lists")).unionByName(
        gaps.select("job_id", "skill", F.lit(0).alias("lists"))
    )
    counted = marked.join(job_industries, "job_id").groupBy("industry", "skill").agg(
        F.sum("lists").alias("listed"), F.sum(1 - F.col("lists")).alias("recommended")
    )
    jobs = job_industries.groupBy("industry").agg(F.count("*").alias("jobs"))
    return (
        counted.where("recommended > listed")
        .join(jobs, "industry")
        .select("industry", "skill", "jobs", "listed", "recommended", (F.col("recommended") / F.col("jobs")).alias("gap_share"))
    )


def posting_skill_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company industry, skills that partner postings often miss and rarely list."""
    t = SourceTables(spark, source_dir, postings="partner_postings", skills="partner_skills")
    postings, job_skills = _known_skills(t)
    industries = job_industry_pairs(t.postings(), t.company_industries())
    return industry_skill_gaps(job_skills, likely_gaps(job_skills, postings), industries)
