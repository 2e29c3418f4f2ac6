"""Company analyses: headcount history, profiles, labels and locations.

Headcount snapshots are read with ``time_recorded`` in Unix seconds, the
unit the source records (see :meth:`SourceTables.snapshots`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobgrid.functions import label_key, month_start, to_integer
from jobgrid.operators.asof import asof_latest
from jobgrid.operators.headcount import latest_snapshots
from jobgrid.plans.tables import SourceTables


def latest_employee_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_snapshots(SourceTables(spark, source_dir).snapshots())


def employee_growth_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount growth from each company's first to its last snapshot."""
    s = SourceTables(spark, source_dir).snapshots().where(F.col("employee_count").isNotNull())
    per_company = s.groupBy("company_id").agg(
        F.countDistinct("time_recorded").alias("times"),
        F.min(F.struct("time_recorded", "employee_count")).alias("first"),
        F.max(F.struct("time_recorded", "employee_count")).alias("last"),
    )
    return per_company.where(F.col("times") >= 2).select(
        "company_id",
        F.col("first.time_recorded").alias("first_time"),
        F.col("last.time_recorded").alias("last_time"),
        F.col("first.employee_count").alias("first_count"),
        F.col("last.employee_count").alias("last_count"),
        (F.try_divide(F.col("last.employee_count").cast("double"), F.col("first.employee_count").cast("double")) - 1).alias("growth"),
    )


def follower_monthly_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follower count at each month's last snapshot and its change from the previous month."""
    s = SourceTables(spark, source_dir).snapshots().where(F.col("follower_count").isNotNull())
    monthly = s.groupBy("company_id", month_start("time_recorded").alias("month")).agg(
        F.max(F.struct("time_recorded", "follower_count")).alias("last")
    ).select("company_id", "month", F.col("last.follower_count").alias("follower_count"))
    prev = F.lag("follower_count").over(Window.partitionBy("company_id").orderBy("month"))
    return monthly.withColumn("change", F.col("follower_count") - prev)


def postings_with_headcount_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each posting with its company's latest headcount known when it was listed.

    An as-of join (:func:`jobgrid.operators.asof.asof_latest`) bucketed by
    company and day, so a company holding a large share of postings or
    snapshots never becomes one oversized window partition.
    """
    t = SourceTables(spark, source_dir)
    postings = t.postings().select("job_id", "company_id", "listed_time").where(
        F.col("company_id").isNotNull() & F.col("listed_time").isNotNull()
    )
    snapshots = t.snapshots().where(F.col("employee_count").isNotNull())
    joined = asof_latest(postings, snapshots, "company_id", "listed_time", "time_recorded", "employee_count")
    return joined.select(
        "job_id",
        "company_id",
        "listed_time",
        F.col("asof_time").alias("snapshot_time"),
        F.col("asof_value").alias("employee_count"),
    )


def company_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One consolidated row per company ID of the company profiles."""
    t = SourceTables(spark, source_dir)
    companies = (
        t.bronze("companies")
        .select(
            to_integer("company_id").alias("company_id"),
            F.upper(F.trim("name")).alias("name"),
            "company_size",
        )
        .groupBy("company_id")
        .agg(F.max("name").alias("name"), F.max("company_size").alias("company_size"))
    )
    industries = (
        t.company_industries()
        .select(to_integer("company_id").alias("company_id"), label_key("industry").alias("industry"))
        .where(F.col("industry").isNotNull())
        .groupBy("company_id")
        .agg(F.array_sort(F.collect_set("industry")).alias("industries"))
    )
    specialities = (
        t.company_specialities()
        .select(to_integer("company_id").alias("company_id"), label_key("speciality").alias("speciality"))
        .groupBy("company_id")
        .agg(F.countDistinct("speciality").alias("n_specialities"))
    )
    headcount = latest_snapshots(t.snapshots()).select(
        "company_id", F.col("employee_count").alias("latest_employee_count")
    )
    postings = (
        t.postings()
        .where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.countDistinct("job_id").alias("distinct_postings"))
    )
    return (
        companies.join(industries, "company_id", "left")
        .join(specialities, "company_id", "left")
        .join(headcount, "company_id", "left")
        .join(postings, "company_id", "left")
        .select(
            "company_id",
            "name",
            "company_size",
            F.coalesce("industries", F.array().cast("array<string>")).alias("industries"),
            F.coalesce("n_specialities", F.lit(0)).cast("long").alias("n_specialities"),
            "latest_employee_count",
            F.coalesce("distinct_postings", F.lit(0)).cast("long").alias("distinct_postings"),
        )
    )


def companies_with_multiple_industries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies listed under two or more distinct normalised industry labels."""
    ci = SourceTables(spark, source_dir).bronze("company_industries")
    label = label_key("industry")
    per_company = ci.groupBy(to_integer("company_id").alias("company_id")).agg(
        F.countDistinct(label).alias("n_industries"),
        F.array_sort(F.collect_set(label)).alias("industries"),
        F.count("*").alias("raw_rows"),
    )
    return per_company.where(F.col("n_industries") >= 2)


def industry_label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised industry labels that stem from two or more raw spellings."""
    ci = SourceTables(spark, source_dir).bronze("company_industries").where(F.col("industry").isNotNull())
    per_label = ci.groupBy(label_key("industry").alias("normalized")).agg(
        F.array_sort(F.collect_set("industry")).alias("variants"),
        F.count("*").alias("rows"),
    )
    return per_label.where(F.size("variants") >= 2)


def company_count_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct companies per headquarters country and state."""
    c = SourceTables(spark, source_dir).companies()
    return c.groupBy("country", "state").agg(F.countDistinct("company_id").alias("companies"))
