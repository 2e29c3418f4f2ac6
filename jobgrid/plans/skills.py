"""Skill, benefit and industry-code analyses over postings.

Posting IDs are compared as text between postings, skills and benefits,
and as numbers against the JSON-born job industries.  Every count of
postings here is a count of distinct posting IDs, built from distinct
(job, attribute) pairs so that repeated rows never count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgrid.functions import label_key, month_start, to_integer
from jobgrid.operators.common import company_sizes, industry_labels, top_k_per_group
from jobgrid.plans.tables import SourceTables


def job_skill_pairs(skills: DataFrame) -> DataFrame:
    """Distinct ``(job_id, skill)`` with skills trimmed and upper-cased."""
    return (
        skills.select("job_id", label_key("skill_abr").alias("skill"))
        .where(F.col("job_id").isNotNull() & F.col("skill").isNotNull())
        .distinct()
    )


def job_industry_pairs(postings: DataFrame, company_industries: DataFrame) -> DataFrame:
    """Distinct ``(job_id, industry)``: a job's normalised company industry labels."""
    job_company = (
        postings.select("job_id", "company_id")
        .where(F.col("job_id").isNotNull() & F.col("company_id").isNotNull())
        .distinct()
    )
    labels = industry_labels(company_industries, normalise=True).distinct()
    return job_company.join(labels, "company_id").select("job_id", "industry").distinct()


def skill_demand_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct postings asking for each skill within each company industry."""
    t = SourceTables(spark, source_dir)
    jobs = job_industry_pairs(t.postings(), t.company_industries())
    return (
        job_skill_pairs(t.skills())
        .join(jobs, "job_id")
        .groupBy("industry", "skill")
        .agg(F.count("*").alias("jobs"))
    )


def top_skills_per_industry(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most demanded skills of each company industry."""
    demand = skill_demand_by_industry(spark, source_dir)
    ranked = top_k_per_group(demand, ["industry"], [F.desc("jobs"), F.asc("skill")], k)
    return ranked.select("industry", "rank", "skill", "jobs")


def skill_pairs(skills: DataFrame) -> DataFrame:
    """Distinct postings per unordered skill pair (``skill_a < skill_b``).

    Pairs are formed inside each posting's own skill set, so the work per
    posting is bounded by that posting's skills.
    """
    js = job_skill_pairs(skills)
    a = js.select("job_id", F.col("skill").alias("skill_a"))
    b = js.select("job_id", F.col("skill").alias("skill_b"))
    return (
        a.join(b, "job_id")
        .where(F.col("skill_a") < F.col("skill_b"))
        .groupBy("skill_a", "skill_b")
        .agg(F.count("*").alias("jobs"))
    )


def skill_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many postings request both skills of a pair, and that as a share of postings."""
    skills = SourceTables(spark, source_dir).skills()
    total = skills.where(F.col("job_id").isNotNull()).select(F.countDistinct("job_id")).scalar()
    return skill_pairs(skills).withColumn(
        "support", F.try_divide(F.col("jobs").cast("double"), total.cast("double"))
    )


def benefit_share_by_company_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of a size class's postings that offer each benefit type."""
    t = SourceTables(spark, source_dir)
    job_size = (
        t.postings()
        .select("job_id", "company_id")
        .where(F.col("job_id").isNotNull() & F.col("company_id").isNotNull())
        .distinct()
        .join(company_sizes(t.bronze("companies")).distinct(), "company_id")
        .select("job_id", "company_size")
        .distinct()
    )
    totals = job_size.groupBy("company_size").agg(F.count("*").alias("jobs_total"))
    job_benefit = t.benefits().select("job_id", "type").where(F.col("type").isNotNull()).distinct()
    with_benefit = (
        job_size.join(job_benefit, "job_id")
        .groupBy("company_size", "type")
        .agg(F.count("*").alias("jobs_with_benefit"))
    )
    return (
        with_benefit.join(totals, "company_size")
        .withColumn("share", F.col("jobs_with_benefit").cast("double") / F.col("jobs_total"))
        .select("company_size", "type", "jobs_with_benefit", "jobs_total", "share")
    )


def benefits_per_posting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of distinct benefit types per posting, postings without any included."""
    t = SourceTables(spark, source_dir)
    jobs = t.postings().select("job_id").where(F.col("job_id").isNotNull()).distinct()
    b = t.bronze("benefits")
    explicit = F.col("inferred").try_cast("boolean") == F.lit(False)
    per_job = b.groupBy("job_id").agg(
        F.countDistinct("type").alias("n_benefits"),
        F.max(F.coalesce(explicit, F.lit(False))).alias("explicit"),
    )
    joined = jobs.join(per_job, "job_id", "left").select(
        F.coalesce("n_benefits", F.lit(0)).cast("long").alias("n_benefits"),
        F.coalesce("explicit", F.lit(False)).alias("explicit"),
    )
    return (
        joined.groupBy("n_benefits")
        .agg(F.count("*").alias("jobs"), F.count(F.when(F.col("explicit"), 1)).alias("explicit_jobs"))
        .orderBy("n_benefits")
    )


def postings_by_job_industry_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct known postings per posting-level industry code, and their share."""
    t = SourceTables(spark, source_dir)
    postings = t.postings().select("job_id").where(F.col("job_id").isNotNull())
    total = postings.select(F.countDistinct("job_id")).scalar()
    known = postings.select(to_integer("job_id").alias("job_num")).distinct()
    codes = t.job_industries().select(
        to_integer("job_id").alias("job_num"), to_integer("industry_id").alias("industry_id")
    )
    return (
        codes.join(known, "job_num", "left_semi")
        .groupBy("industry_id")
        .agg(F.countDistinct("job_num").alias("jobs"))
        .withColumn("share", F.try_divide(F.col("jobs").cast("double"), total.cast("double")))
    )


def top_specialities_per_industry(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` specialities shared by most companies of each industry."""
    t = SourceTables(spark, source_dir)
    industries = industry_labels(t.company_industries(), normalise=True).distinct()
    specialities = (
        t.company_specialities()
        .select(to_integer("company_id").alias("company_id"), label_key("speciality").alias("speciality"))
        .where(F.col("speciality").isNotNull())
        .distinct()
    )
    counts = (
        industries.join(specialities, "company_id")
        .groupBy("industry", "speciality")
        .agg(F.count("*").alias("companies"))
    )
    ranked = top_k_per_group(counts, ["industry"], [F.desc("companies"), F.asc("speciality")], k)
    return ranked.select("industry", "rank", "speciality", "companies")


def benefit_share_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of a company industry's postings that offer each benefit type.

    Industries are normalised labels; a posting counts once per industry
    and benefit type, however many rows repeat it.
    """
    t = SourceTables(spark, source_dir)
    jobs = job_industry_pairs(t.postings(), t.company_industries())
    totals = jobs.groupBy("industry").agg(F.count("*").alias("jobs_total"))
    offered = t.benefits().select("job_id", "type").where(F.col("type").isNotNull()).distinct()
    with_benefit = jobs.join(offered, "job_id").groupBy("industry", "type").agg(F.count("*").alias("jobs_with_benefit"))
    return (
        with_benefit.join(totals, "industry")
        .withColumn("share", F.col("jobs_with_benefit").cast("double") / F.col("jobs_total"))
        .select("industry", "type", "jobs_with_benefit", "jobs_total", "share")
    )


def monthly_skill_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct postings requesting each skill per UTC listing month."""
    t = SourceTables(spark, source_dir)
    months = (
        t.postings()
        .where(F.col("job_id").isNotNull() & F.col("listed_time").isNotNull())
        .select("job_id", month_start("listed_time").alias("month"))
        .distinct()
    )
    return (
        job_skill_pairs(t.skills())
        .join(months, "job_id")
        .groupBy("month", "skill")
        .agg(F.countDistinct("job_id").alias("jobs"))
    )
