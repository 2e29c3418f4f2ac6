"""Dashboard reports read from the gold facts.

Each returns a lazy DataFrame; the caller decides when to collect.  The
single-industry reports filter with a literal, so the chosen value needs
no quoting; the all-industry reports rank every industry in one job with
a window limited to the top rows, which Spark turns into a per-partition
group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DETAIL_COLUMNS = ("title", "total_postings", "peak_salary", "avg_max_salary")


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``group`` under ``order``, numbered from 1."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def share_of_total(df: DataFrame, metric: str, share_col: str = "share") -> DataFrame:
    """Each row's share of the metric's total, NULL when the total is 0.

    The total is a scalar subquery (a partial then final sum), so the rows
    themselves stay partitioned as they are; nothing gathers them in one task.
    """
    total = df.select(F.sum(metric)).scalar()
    return df.withColumn(share_col, F.try_divide(F.col(metric).cast("double"), total.cast("double")))


def report_company_sizes(fact_by_size: DataFrame) -> DataFrame:
    return fact_by_size.select("company_size", "job_count").orderBy("company_size")


def report_top_industries(fact_by_industry: DataFrame, k: int = 20) -> DataFrame:
    return (
        fact_by_industry.select("industry", "total_offers")
        .orderBy(F.desc("total_offers"), F.asc_nulls_last("industry"))
        .limit(k)
    )


def report_work_types(fact_by_work_type: DataFrame) -> DataFrame:
    return fact_by_work_type.select("formatted_work_type", "job_count").orderBy(
        F.desc("job_count"), F.asc("formatted_work_type")
    )


def report_industry_list(fact_analysis: DataFrame) -> DataFrame:
    return (
        fact_analysis.select("industry")
        .where(F.col("industry").isNotNull())
        .distinct()
        .orderBy("industry")
    )


def report_industry_detail(fact_analysis: DataFrame, industry: str | None) -> DataFrame:
    """Every title of one industry; an empty or missing choice gives no rows."""
    if not industry:
        return fact_analysis.select(*DETAIL_COLUMNS).limit(0)
    return fact_analysis.where(F.col("industry") == F.lit(industry)).select(*DETAIL_COLUMNS)


def report_top_titles(fact_analysis: DataFrame, industry: str | None, k: int = 10) -> DataFrame:
    return (
        report_industry_detail(fact_analysis, industry)
        .orderBy(F.desc("total_postings"), F.asc_nulls_last("title"))
        .limit(k)
    )


def report_top_salaries(fact_analysis: DataFrame, industry: str | None, k: int = 10) -> DataFrame:
    return (
        report_industry_detail(fact_analysis, industry)
        .where(F.col("peak_salary").isNotNull())
        .orderBy(F.desc("peak_salary"), F.asc_nulls_last("title"))
        .limit(k)
    )


def report_top_titles_all(fact_analysis: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(
        fact_analysis.where(F.col("industry").isNotNull()),
        "industry",
        [F.desc("total_postings"), F.asc_nulls_last("title")],
        k,
    )
    return ranked.select("industry", "rank", *DETAIL_COLUMNS)


def report_top_salaries_all(fact_analysis: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(
        fact_analysis.where(F.col("industry").isNotNull() & F.col("peak_salary").isNotNull()),
        "industry",
        [F.desc("peak_salary"), F.asc_nulls_last("title")],
        k,
    )
    return ranked.select("industry", "rank", *DETAIL_COLUMNS)


def report_work_type_share(fact_by_work_type: DataFrame) -> DataFrame:
    return share_of_total(fact_by_work_type.select("formatted_work_type", "job_count"), "job_count")
