"""Gold layer: the four fact tables behind the dashboard.

Postings carry a bigint ``company_id`` while the company tables keep the
ID as text; the text side is read as a number before joining so that
"1586" and "1586.0" meet the same company.

Every fact first aggregates postings per company (and title) and only
then joins the company side.  That pre-aggregation shrinks the join input
from one row per posting to one row per company and title, and turns a
company holding a large share of all postings from a skewed join key into
a single row, so the join shuffles little and no task is overloaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobgrid.functions import to_integer


def company_keyed(df: DataFrame, *cols: str) -> DataFrame:
    """Company-side rows with the text ``company_id`` read as a bigint."""
    return df.select(to_integer("company_id").alias("company_id"), *cols)


def postings_per_company(postings: DataFrame, *keys: str) -> DataFrame:
    """Posting counts per company (and ``keys``) with salary partials.

    ``n_jobs`` counts non-NULL ``job_id`` values, repeats included;
    ``salary_sum``/``salary_n``/``salary_max`` let a later aggregate
    recover the mean and maximum of ``max_salary`` exactly.
    """
    return postings.groupBy("company_id", *keys).agg(
        F.count("job_id").alias("n_jobs"),
        F.max("max_salary").alias("salary_max"),
        F.sum("max_salary").alias("salary_sum"),
        F.count("max_salary").alias("salary_n"),
    )


def fact_job_analysis_by_industry(postings: DataFrame, company_industries: DataFrame) -> DataFrame:
    """Count, highest and mean ``max_salary`` per cleaned title and industry.

    Left join: postings of unknown companies get a NULL industry.  A
    company listed under n industries counts each of its postings n times.
    Salaries are combined whatever their pay period and currency.
    """
    per_company = postings_per_company(postings, "title")
    industries = company_keyed(company_industries, "industry")
    return (
        per_company.join(industries, "company_id", "left")
        .groupBy("title", "industry")
        .agg(
            F.sum("n_jobs").cast("long").alias("total_postings"),
            F.max("salary_max").alias("peak_salary"),
            F.try_divide(F.sum("salary_sum").cast("double"), F.sum("salary_n")).alias("avg_max_salary"),
        )
    )


def fact_postings_by_company_size(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Postings per known company size class, size ascending.

    Inner join, so postings of unknown companies drop out; a company
    profile present twice doubles its postings.
    """
    per_company = postings_per_company(postings.where(F.col("company_id").isNotNull()))
    sizes = company_keyed(companies, "company_size").where(F.col("company_size").isNotNull())
    return (
        per_company.join(sizes, "company_id")
        .groupBy("company_size")
        .agg(F.sum("n_jobs").cast("long").alias("job_count"))
        .orderBy("company_size")
    )


def fact_postings_by_industry(postings: DataFrame, company_industries: DataFrame) -> DataFrame:
    """Postings per company industry label, most postings first.

    Inner join with fan-out: a company with n industry rows counts each
    posting n times, and a matched NULL label is a group of its own.
    """
    per_company = postings_per_company(postings.where(F.col("company_id").isNotNull()))
    industries = company_keyed(company_industries, "industry")
    return (
        per_company.join(industries, "company_id")
        .groupBy("industry")
        .agg(F.sum("n_jobs").cast("long").alias("total_offers"))
        .orderBy(F.desc("total_offers"), F.asc_nulls_last("industry"))
    )


def fact_postings_by_work_type(postings: DataFrame) -> DataFrame:
    """Postings per formatted work type (exact text), most postings first."""
    return (
        postings.where(F.col("formatted_work_type").isNotNull())
        .groupBy("formatted_work_type")
        .agg(F.count("job_id").alias("job_count"))
        .orderBy(F.desc("job_count"), F.asc("formatted_work_type"))
    )
