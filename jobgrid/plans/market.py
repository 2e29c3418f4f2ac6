"""The monthly market report: what each company industry posts, pays and asks for.

The report is stored by month.  A month is built from its own postings only,
found by a filter on the typed listing time, and replaces nothing but itself.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgrid.functions import ANNUAL_FACTORS, annual_salary, month_start
from jobgrid.operators.common import industry_labels, top_k_per_group
from jobgrid.plans.layers import Layout
from jobgrid.plans.skills import job_skill_pairs
from jobgrid.plans.tables import SourceTables

REPORT = (
    "industry string, jobs long, employers long, remote_jobs long, median_annual double, top_skills array<string>, month date"
)


def monthly_market(spark: SparkSession, source: str | Layout, month: date | None = None, skills: int = 3) -> DataFrame:
    """One row per listing month and company industry, or those of one ``month`` (its first day).

    Postings and employers are counted once however many rows they have; the
    median counts each yearly-equivalent salary of a posting once.
    """
    t = SourceTables(spark, source)
    rows = t.postings().where("listed_time IS NOT NULL")
    if month:
        start = F.lit(month).cast("timestamp_ntz")
        following = F.lit(date(month.year + month.month // 12, month.month % 12 + 1, 1)).cast("timestamp_ntz")
        rows = rows.where((F.col("listed_time") >= start) & (F.col("listed_time") < following))
    paid = (F.col("currency") == "USD") & F.col("pay_period").isin(*ANNUAL_FACTORS)
    rows = rows.select(
        month_start("listed_time").alias("month"),
        "company_id",
        "job_id",
        F.coalesce("remote_allowed", F.lit(False)).alias("remote"),
        F.when(paid, annual_salary("max_salary", "pay_period")).alias("annual"),
    ).distinct()
    listed = rows.join(industry_labels(t.company_industries(), normalise=True).distinct(), "company_id")

    counts = listed.groupBy("month", "industry").agg(
        F.count_distinct("job_id").alias("jobs"),
        F.count_distinct("company_id").alias("employers"),
        F.count_distinct(F.when(F.col("remote"), F.col("job_id"))).alias("remote_jobs"),
    )
    amounts = listed.where("annual IS NOT NULL").select("month", "industry", "job_id", "annual").distinct()
    medians = amounts.groupBy("month", "industry").agg(F.median("annual").alias("median_annual"))
    asked = listed.select("month", "industry", "job_id").distinct().join(job_skill_pairs(t.skills()), "job_id")
    demand = asked.groupBy("month", "industry", "skill").agg(F.count("*").alias("n"))
    top = top_k_per_group(demand, ["month", "industry"], [F.desc("n"), F.asc("skill")], skills)
    named = top.groupBy("month", "industry").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "skill"))), lambda s: s["skill"]).alias("top_skills"))
    return (
        counts.join(medians, ["month", "industry"], "left")
        .join(named, ["month", "industry"], "left")
        .withColumn("top_skills", F.coalesce("top_skills", F.array().cast("array<string>")))
        .select("month", "industry", "jobs", "employers", "remote_jobs", "median_annual", "top_skills")
    )


def store_market_report(spark: SparkSession, source: str | Layout, path: str, month: date | None = None) -> DataFrame:
    """Build the report, or one month of it, into the table at ``path``; other months stay.  Returns the stored report."""
    built = monthly_market(spark, source, month)
    built.write.partitionBy("month").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return spark.read.schema(REPORT).parquet(path).select("month", "industry", "jobs", "employers", "remote_jobs", "median_annual", "top_skills")
