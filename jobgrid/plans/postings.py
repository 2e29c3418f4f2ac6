"""Posting analyses: volumes over time, salaries, engagement and lifecycles.

All jobs take ``(spark, source_dir)`` and read cleaned postings.  Joins to
company tables pre-aggregate postings per company first (see
:mod:`jobgrid.operators.gold`), so a dominant employer is one row in the
join rather than a skewed key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgrid.functions import ANNUAL_FACTORS, annual_salary, days_between, month_start
from jobgrid.operators.common import company_sizes, count_if, industry_labels, top_k_per_group
from jobgrid.operators.current import current_versions
from jobgrid.plans.tables import SourceTables

US_STATE = r"\A[A-Z]{2}\z"


def _annualised(postings: DataFrame) -> DataFrame:
    """USD postings with a known pay period and a maximum salary, with ``annual_max``."""
    return postings.where(
        F.col("max_salary").isNotNull()
        & (F.col("currency") == "USD")
        & F.col("pay_period").isin(*ANNUAL_FACTORS)
    ).withColumn("annual_max", annual_salary("max_salary", "pay_period"))


def top_companies_by_postings(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` companies with the most postings, with their upper-cased names."""
    t = SourceTables(spark, source_dir)
    counts = (
        t.postings()
        .where(F.col("company_id").isNotNull() & F.col("job_id").isNotNull())
        .groupBy("company_id")
        .agg(F.count("*").alias("job_count"))
        .orderBy(F.desc("job_count"), F.asc("company_id"))
        .limit(k)
    )
    names = (
        t.companies()
        .select(F.col("company_id").cast("decimal(38,0)").cast("long").alias("company_id"), "name")
        .groupBy("company_id")
        .agg(F.max("name").alias("name"))
    )
    return (
        counts.join(names, "company_id", "left")
        .select("company_id", "name", "job_count")
        .orderBy(F.desc("job_count"), F.asc("company_id"))
    )


def postings_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings and distinct posting IDs per UTC listing month."""
    p = SourceTables(spark, source_dir).postings()
    return (
        p.groupBy(month_start("listed_time").alias("month"))
        .agg(F.count("job_id").alias("postings"), F.countDistinct("job_id").alias("distinct_jobs"))
        .orderBy(F.asc_nulls_last("month"))
    )


def daily_postings_rolling_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily postings over the whole listing range with a trailing 7-day sum.

    The trailing sum spreads each day's count onto itself and the next six
    days and adds them up by day, a plain aggregation with no global
    window.
    """
    p = SourceTables(spark, source_dir).postings().where(F.col("listed_time").isNotNull())
    daily = p.groupBy(F.to_date("listed_time").alias("day")).agg(F.count("job_id").alias("postings"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    spread = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add("day", 6))).alias("day"), "postings"
    )
    rolling = spread.groupBy("day").agg(F.sum("postings").alias("rolling_7d"))
    return (
        days.join(daily, "day", "left")
        .join(rolling, "day", "left")
        .select(
            "day",
            F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
            F.coalesce("rolling_7d", F.lit(0)).cast("long").alias("rolling_7d"),
        )
        .orderBy("day")
    )


def salary_stats_by_pay_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salary spread per pay period and currency."""
    p = SourceTables(spark, source_dir).postings()
    return p.groupBy("pay_period", "currency").agg(
        F.count("job_id").alias("postings"),
        F.count("max_salary").alias("with_max"),
        F.min("min_salary").alias("lowest_min"),
        F.max("max_salary").alias("highest_max"),
        F.avg("max_salary").alias("avg_max"),
        F.avg("med_salart").alias("avg_med"),
    )


def annualized_salary_by_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly-equivalent maximum salary per cleaned title (USD, known pay period)."""
    p = _annualised(SourceTables(spark, source_dir).postings())
    return p.groupBy("title").agg(
        F.count("*").alias("postings"),
        F.avg("annual_max").alias("avg_annual_max"),
        F.max("annual_max").alias("peak_annual_max"),
    )


def salary_median_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median of ``max_salary`` per company industry (left join, fan-out kept).

    Postings are first counted per company and salary value, so the
    median works on weighted distinct values: its state per industry is
    bounded by the number of distinct salaries, not by postings.
    """
    t = SourceTables(spark, source_dir)
    weights = (
        t.postings()
        .groupBy("company_id", "max_salary")
        .agg(F.count("*").alias("w"))
    )
    joined = weights.join(industry_labels(t.company_industries()), "company_id", "left")
    per_value = joined.groupBy("industry", "max_salary").agg(F.sum("w").alias("w"))
    known = F.col("max_salary").isNotNull()
    return per_value.groupBy("industry").agg(
        F.coalesce(F.sum(F.when(known, F.col("w"))), F.lit(0)).cast("long").alias("n"),
        F.expr("percentile(max_salary, 0.5, w)").alias("median_max_salary"),
    )


def postings_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per US state, parsed from the text after the location's last comma."""
    p = SourceTables(spark, source_dir).postings()
    tail = F.trim(F.regexp_extract("location", r",([^,]*)$", 1))
    state = F.when(F.col("location").contains(",") & tail.rlike(US_STATE), tail)
    return p.groupBy(state.alias("state")).agg(
        F.count("job_id").alias("postings"), F.countDistinct("job_id").alias("distinct_jobs")
    )


def engagement_by_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views, applications and apply rate per cleaned title over current postings."""
    cur = current_versions(SourceTables(spark, source_dir).postings())
    both = F.col("views").isNotNull() & F.col("applies").isNotNull()
    return cur.groupBy("title").agg(
        F.count("*").alias("postings"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("total_views"),
        F.coalesce(F.sum("applies"), F.lit(0)).cast("long").alias("total_applies"),
        F.try_divide(
            F.sum(F.when(both, F.col("applies"))).cast("double"),
            F.sum(F.when(both, F.col("views"))).cast("double"),
        ).alias("apply_rate"),
    )


def application_type_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per application type (a bronze-only column) and their salary coverage."""
    b = SourceTables(spark, source_dir).bronze("job_postings")
    has_id = F.col("job_id").isNotNull()
    with_salary = has_id & (F.col("max_salary").isNotNull() | F.col("med_salart").isNotNull())
    return (
        b.groupBy("application_type")
        .agg(F.count("job_id").alias("postings"), count_if(with_salary).alias("with_salary"))
        .withColumn("salary_share", F.try_divide(F.col("with_salary").cast("double"), F.col("postings")))
    )


def salary_band_histogram(spark: SparkSession, source_dir: str, width: int = 10_000) -> DataFrame:
    """Yearly-equivalent maximum salaries counted in ``width``-wide bands."""
    p = _annualised(SourceTables(spark, source_dir).postings())
    band = (F.floor(F.col("annual_max") / F.lit(width)) * F.lit(width)).cast("long")
    return (
        p.groupBy(band.alias("band_start"))
        .agg(F.count("*").alias("postings"), F.countDistinct("job_id").alias("distinct_jobs"))
        .orderBy("band_start")
    )


def salary_outliers_by_title(spark: SparkSession, source_dir: str, min_rows: int = 10, z: float = 3.0) -> DataFrame:
    """Postings whose yearly-equivalent salary exceeds mean + z * std of their title."""
    p = _annualised(SourceTables(spark, source_dir).postings()).where(F.col("title").isNotNull())
    stats = (
        p.groupBy("title")
        .agg(
            F.count("*").alias("n"),
            F.avg("annual_max").alias("title_mean"),
            F.stddev_pop("annual_max").alias("title_std"),
        )
        .where(F.col("n") >= min_rows)
    )
    return (
        p.select("job_id", "title", "annual_max")
        .join(stats, "title")
        .where(F.col("annual_max") > F.col("title_mean") + F.lit(z) * F.col("title_std"))
        .select("job_id", "title", "annual_max", "title_mean", "title_std")
    )


def posting_time_to_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from listing to close (or expiry) per work type, over current postings."""
    cur = current_versions(SourceTables(spark, source_dir).postings())
    end = F.coalesce("close_time", "expiry")
    rows = cur.where(F.col("listed_time").isNotNull() & end.isNotNull()).withColumn(
        "days", days_between(end, "listed_time")
    )
    return rows.groupBy("formatted_work_type").agg(
        F.count("*").alias("postings"),
        F.count("close_time").alias("closed"),
        F.avg("days").alias("avg_days"),
        F.max("days").alias("max_days"),
    )


def repost_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings listed at two or more distinct times, with the mean gap between listings."""
    p = SourceTables(spark, source_dir).postings().where(
        F.col("job_id").isNotNull() & F.col("listed_time").isNotNull()
    )
    per_job = p.groupBy("job_id").agg(
        F.countDistinct("listed_time").alias("versions"),
        F.min("listed_time").alias("first_listed"),
        F.max("listed_time").alias("last_listed"),
    )
    return per_job.where(F.col("versions") >= 2).withColumn(
        "avg_gap_days",
        days_between("last_listed", "first_listed") / (F.col("versions") - 1).cast("double"),
    )


def listing_lag_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between original and current listing time per company industry (inner join)."""
    t = SourceTables(spark, source_dir)
    p = t.postings().where(
        F.col("company_id").isNotNull()
        & F.col("original_listed_time").isNotNull()
        & F.col("listed_time").isNotNull()
    ).withColumn("lag", days_between("listed_time", "original_listed_time"))
    per_company = p.groupBy("company_id").agg(
        F.count("*").alias("rows"),
        count_if(F.col("lag") > 0).alias("relisted"),
        F.sum("lag").alias("lag_sum"),
        F.max("lag").alias("lag_max"),
    )
    return (
        per_company.join(industry_labels(t.company_industries()), "company_id")
        .groupBy("industry")
        .agg(
            F.sum("rows").cast("long").alias("rows"),
            F.sum("relisted").cast("long").alias("relisted"),
            (F.sum("lag_sum") / F.sum("rows")).alias("avg_lag_days"),
            F.max("lag_max").alias("max_lag_days"),
        )
    )


def open_postings_as_of(spark: SparkSession, source_dir: str, as_of: dt.datetime = dt.datetime(2024, 6, 30)) -> DataFrame:
    """Current postings open at ``as_of`` (UTC wall-clock), per company."""
    cur = current_versions(SourceTables(spark, source_dir).postings())
    moment = F.expr(f"TIMESTAMP_NTZ '{as_of.strftime('%Y-%m-%d %H:%M:%S')}'")
    end = F.coalesce("close_time", "expiry")
    is_open = (F.col("listed_time") <= moment) & (end > moment)
    return cur.where(is_open).groupBy("company_id").agg(F.count("*").alias("open_postings"))


def company_monthly_rank(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Employers densely ranked by postings within each listing month, ranks up to ``k``."""
    p = SourceTables(spark, source_dir).postings().where(
        F.col("job_id").isNotNull() & F.col("company_id").isNotNull() & F.col("listed_time").isNotNull()
    )
    monthly = p.groupBy(month_start("listed_time").alias("month"), "company_id").agg(
        F.count("*").alias("postings")
    )
    return top_k_per_group(monthly, ["month"], [F.desc("postings")], k, dense=True)


def remote_share_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of postings allowing remote work per company industry (inner join, fan-out)."""
    t = SourceTables(spark, source_dir)
    p = t.postings().where(F.col("company_id").isNotNull())
    per_company = p.groupBy("company_id").agg(
        F.count("job_id").alias("postings"),
        count_if(F.col("job_id").isNotNull() & F.col("remote_allowed")).alias("remote"),
    )
    return (
        per_company.join(industry_labels(t.company_industries()), "company_id")
        .groupBy("industry")
        .agg(F.sum("postings").cast("long").alias("postings"), F.sum("remote").cast("long").alias("remote"))
        .withColumn("share", F.try_divide(F.col("remote").cast("double"), F.col("postings")))
    )


# Experience levels of the cross-tab: output column and silver value.
EXPERIENCE_LEVELS = (
    ("entry", "ENTRY LEVEL"),
    ("associate", "ASSOCIATE"),
    ("mid_senior", "MID-SENIOR LEVEL"),
    ("director", "DIRECTOR"),
    ("executive", "EXECUTIVE"),
    ("internship", "INTERNSHIP"),
)

# Work types of the cross-tab: output column and work_type value.
WORK_TYPES = (
    ("full_time", "FULL_TIME"),
    ("contract", "CONTRACT"),
    ("part_time", "PART_TIME"),
    ("temporary", "TEMPORARY"),
    ("internship", "INTERNSHIP"),
)


def _pivot_counts(column: str, levels) -> list:
    has_id = F.col("job_id").isNotNull()
    known = [value for _, value in levels]
    aggs = [count_if(has_id & (F.col(column) == value)).alias(name) for name, value in levels]
    other = has_id & (F.col(column).isNull() | ~F.col(column).isin(*known))
    aggs.append(count_if(other).alias("other"))
    return aggs


def experience_level_by_industry_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per company industry and experience level (inner join, fan-out)."""
    t = SourceTables(spark, source_dir)
    p = t.postings().where(F.col("company_id").isNotNull())
    per_company = p.groupBy("company_id").agg(*_pivot_counts("formated_experience_level", EXPERIENCE_LEVELS))
    names = [n for n, _ in EXPERIENCE_LEVELS] + ["other"]
    return (
        per_company.join(industry_labels(t.company_industries()), "company_id")
        .groupBy("industry")
        .agg(*[F.sum(n).cast("long").alias(n) for n in names])
    )


def work_type_by_company_size_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per company size class and work type (inner join, known sizes)."""
    t = SourceTables(spark, source_dir)
    p = t.postings().where(F.col("company_id").isNotNull())
    per_company = p.groupBy("company_id").agg(*_pivot_counts("work_type", WORK_TYPES))
    names = [n for n, _ in WORK_TYPES] + ["other"]
    return (
        per_company.join(company_sizes(t.bronze("companies")), "company_id")
        .groupBy("company_size")
        .agg(*[F.sum(n).cast("long").alias(n) for n in names])
        .orderBy("company_size")
    )


def industry_size_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings by industry and size class, with industry subtotals and a grand total."""
    t = SourceTables(spark, source_dir)
    per_company = (
        t.postings()
        .where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.count("job_id").alias("n_jobs"))
    )
    joined = per_company.join(industry_labels(t.company_industries()), "company_id").join(
        company_sizes(t.bronze("companies")), "company_id"
    )
    rolled = joined.rollup("industry", "company_size").agg(
        F.sum("n_jobs").cast("long").alias("postings"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "industry", "company_size", "postings")


def orphan_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings whose company ID matches no company profile, per that ID."""
    t = SourceTables(spark, source_dir)
    per_job = (
        t.postings()
        .where(F.col("company_id").isNotNull())
        .groupBy("company_id", "job_id")
        .agg(F.count("job_id").alias("n"))
    )
    known = t.companies().select(F.col("company_id").cast("decimal(38,0)").cast("long").alias("company_id"))
    return (
        per_job.join(known, "company_id", "left_anti")
        .groupBy("company_id")
        .agg(F.sum("n").cast("long").alias("postings"), F.count("job_id").alias("distinct_jobs"))
    )


def salary_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly-equivalent USD maximum salary per US state of the posting's location.

    ``median_annual_max`` is exact: rows are first counted per (state,
    salary) so the median's state per group is bounded by distinct salaries.
    """
    p = _annualised(SourceTables(spark, source_dir).postings())
    tail = F.trim(F.regexp_extract("location", r",([^,]*)$", 1))
    state = F.when(F.col("location").contains(",") & tail.rlike(US_STATE), tail)
    per_value = p.groupBy(state.alias("state"), "annual_max").agg(F.count("*").alias("w"))
    return per_value.groupBy("state").agg(
        F.sum("w").cast("long").alias("postings"),
        (F.sum(F.col("annual_max") * F.col("w")) / F.sum("w")).alias("avg_annual_max"),
        F.expr("percentile(annual_max, 0.5, w)").alias("median_annual_max"),
    )
