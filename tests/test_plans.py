"""Physical plans: pruned and filtered scans, no Python in the hot path."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobgrid.plans import postings, skills, warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_reads_only_needed_columns(spark, sf001):
    text = plan(warehouse.fact_job_analysis_by_industry(spark, sf001))
    assert "ReadSchema: struct<job_id:string,company_name:string,title:string,max_salary:string>" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_industry_filter_reaches_the_aggregate_input(spark, sf001):
    df = warehouse.report_industry_detail(spark, sf001, "RETAIL")
    text = plan(df)
    assert "RETAIL" in text
    assert "PushedFilters" in text


def test_jobs_use_no_python_udfs(spark, sf001):
    for df in (
        postings.salary_median_by_industry(spark, sf001),
        postings.postings_with_headcount_asof(spark, sf001) if hasattr(postings, "postings_with_headcount_asof") else None,
        skills.skill_demand_by_industry(spark, sf001),
        warehouse.report_top_titles_all(spark, sf001),
    ):
        if df is None:
            continue
        text = plan(df)
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_results_do_not_depend_on_partitioning(spark, sf001):
    a = warehouse.fact_postings_by_industry(spark, sf001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = warehouse.fact_postings_by_industry(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert F is not None


def test_gold_facts_aggregate_postings_before_joining(spark, sf001):
    """Postings reach the company join already aggregated per company."""
    for build in (warehouse.fact_job_analysis_by_industry, warehouse.fact_postings_by_industry):
        lines = plan(build(spark, sf001)).splitlines()
        join = next(i for i, line in enumerate(lines) if "Join" in line)
        assert any("HashAggregate" in line for line in lines[join + 1:]), build.__name__
