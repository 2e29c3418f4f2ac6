"""Per-posting feature rows shared by the learning jobs.

Models train on current postings (one row per posting ID, its latest
version), so a repost does not weigh twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobgrid.functions import ANNUAL_FACTORS, annual_salary, label_key, words
from jobgrid.operators.common import industry_labels, latest_per_key
from jobgrid.operators.current import version_order
from jobgrid.plans.postings import US_STATE


def current_postings(postings: DataFrame) -> DataFrame:
    """Latest version of every posting with all cleaned columns."""
    rows = postings.where(F.col("job_id").isNotNull())
    return latest_per_key(rows, ["job_id"], version_order())


def state_of(location: str = "location"):
    """Two-letter state after the last comma of a location, else NULL."""
    tail = F.trim(F.regexp_extract(location, r",([^,]*)$", 1))
    return F.when(tail.rlike(US_STATE), tail)


def company_industry_sets(company_industries: DataFrame) -> DataFrame:
    """``(company_id, industries)``: each company's normalised industry labels."""
    labels = industry_labels(company_industries, normalise=True)
    return labels.groupBy("company_id").agg(F.array_sort(F.collect_set("industry")).alias("industries"))


def salary_rows(postings: DataFrame, company_industries: DataFrame) -> DataFrame:
    """Current postings with model inputs and, where known, the yearly USD salary label."""
    return salary_features(current_postings(postings), company_industries)


def salary_features(postings: DataFrame, company_industries: DataFrame) -> DataFrame:
    """Every given posting with model inputs and, where known, the yearly USD salary label."""
    known = (
        F.col("max_salary").isNotNull()
        & (F.col("currency") == "USD")
        & F.col("pay_period").isin(*ANNUAL_FACTORS)
    )
    rows = postings.select(
        "job_id",
        "company_id",
        "listed_time",
        "title",
        F.coalesce(words("title"), F.array().cast("array<string>")).alias("title_words"),
        F.coalesce("formated_experience_level", F.lit("UNKNOWN")).alias("experience"),
        F.coalesce("work_type", F.lit("UNKNOWN")).alias("work_type"),
        F.coalesce(state_of(), F.lit("UNKNOWN")).alias("state"),
        F.when(known, annual_salary("max_salary", "pay_period").cast("double")).alias("annual_max"),
        F.col("max_salary").isNull().alias("salary_missing"),
    )
    with_ind = rows.join(company_industry_sets(company_industries), "company_id", "left")
    return with_ind.withColumn(
        "industries", F.coalesce("industries", F.array().cast("array<string>"))
    )


def title_skill_rows(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Per cleaned title: its words, the skills its postings request, and its posting count."""
    jobs = postings.where(F.col("job_id").isNotNull() & F.col("title").isNotNull()).select("job_id", "title").distinct()
    job_skills = skills.select("job_id", label_key("skill_abr").alias("skill")).where(F.col("skill").isNotNull()).distinct()
    per_title_skills = (
        jobs.join(job_skills, "job_id")
        .groupBy("title", "skill")
        .agg(F.count("*").alias("n"))
        .groupBy("title")
        .agg(F.collect_list(F.struct("skill", "n")).alias("skills"))
    )
    counts = jobs.groupBy("title").agg(F.count("*").alias("postings"))
    return (
        counts.join(per_title_skills, "title", "left")
        .select(
            "title",
            "postings",
            F.filter(
                F.coalesce(words("title"), F.array().cast("array<string>")), lambda w: ~w.rlike(r"\A[0-9]+\z")
            ).alias("title_words"),
            F.coalesce(F.transform("skills", lambda s: s["skill"]), F.array().cast("array<string>")).alias("skill_list"),
        )
    )
