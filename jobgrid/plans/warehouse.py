"""Silver, gold and report jobs computed straight from a raw data set.

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame.
They compose the same operators the layered pipeline stores, so a report
computed here equals the one read from the stored gold tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobgrid.operators import gold, reports
from jobgrid.operators import silver as sv
from jobgrid.plans.tables import SourceTables

# Industry shown by the drill-down reports when the caller picks none:
# the largest company industry of the job-market data.
DEFAULT_INDUSTRY = "HOSPITALS AND HEALTH CARE"


# --- silver ---------------------------------------------------------------

def silver_job_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).postings()


def silver_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).companies()


def silver_benefits(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).benefits()


def silver_company_industries(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).company_industries()


def silver_company_specialities(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).company_specialities()


def silver_employee_counts(spark: SparkSession, source_dir: str, time_unit: str = "MILLISECOND") -> DataFrame:
    return sv.silver_employee_counts(SourceTables(spark, source_dir).bronze("employee_counts"), time_unit)


def silver_job_industries(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).job_industries()


def silver_skills(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).skills()


# --- gold -----------------------------------------------------------------

def fact_job_analysis_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return gold.fact_job_analysis_by_industry(t.postings(), t.company_industries())


def fact_postings_by_company_size(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return gold.fact_postings_by_company_size(t.postings(), t.bronze("companies"))


def fact_postings_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return gold.fact_postings_by_industry(t.postings(), t.company_industries())


def fact_postings_by_work_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.fact_postings_by_work_type(SourceTables(spark, source_dir).postings())


# --- reports --------------------------------------------------------------

def report_company_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_company_sizes(fact_postings_by_company_size(spark, source_dir))


def report_top_industries(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return reports.report_top_industries(fact_postings_by_industry(spark, source_dir), k)


def report_work_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_work_types(fact_postings_by_work_type(spark, source_dir))


def report_industry_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_industry_list(fact_job_analysis_by_industry(spark, source_dir))


def report_industry_detail(spark: SparkSession, source_dir: str, industry: str | None = DEFAULT_INDUSTRY) -> DataFrame:
    return reports.report_industry_detail(fact_job_analysis_by_industry(spark, source_dir), industry)


def report_top_titles(spark: SparkSession, source_dir: str, industry: str | None = DEFAULT_INDUSTRY, k: int = 10) -> DataFrame:
    return reports.report_top_titles(fact_job_analysis_by_industry(spark, source_dir), industry, k)


def report_top_salaries(spark: SparkSession, source_dir: str, industry: str | None = DEFAULT_INDUSTRY, k: int = 10) -> DataFrame:
    return reports.report_top_salaries(fact_job_analysis_by_industry(spark, source_dir), industry, k)


def report_top_titles_all(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return reports.report_top_titles_all(fact_job_analysis_by_industry(spark, source_dir), k)


def report_top_salaries_all(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return reports.report_top_salaries_all(fact_job_analysis_by_industry(spark, source_dir), k)


def report_work_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_work_type_share(fact_postings_by_work_type(spark, source_dir))
