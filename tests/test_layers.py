"""The layered pipeline on made-up source files: create, rerun, refresh."""

from __future__ import annotations

import json
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from jobgrid.plans.layers import Layout, refresh_all_layers, write_tables
from tests.sources import FIRST, SECOND, write_sources


def counts(df) -> dict:
    return {(r["layer"], r["table_name"]): r["row_count"] for r in df.collect()}


def test_build_rerun_and_full_refresh(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    write_sources(landing, FIRST)
    first = counts(refresh_all_layers(spark, landing, f"{scratch_dir}/wh", prefix="t1"))
    assert len(first) == 20
    assert first[("bronze", "job_postings")] == 3 and first[("silver", "job_postings")] == 3
    assert first[("bronze", "companies")] == 3 and first[("silver", "skills")] == 2
    assert first[("gold", "fact_postings_by_work_type")] == 2
    assert first[("gold", "fact_postings_by_company_size")] == 2
    # Postings by industry: job 1 -> SOFTWARE and RETAIL; job 2 -> NULL label.
    by_industry = {r["industry"]: r["total_offers"] for r in spark.table("t1_gold.fact_postings_by_industry").collect()}
    assert by_industry == {"SOFTWARE": 1, "RETAIL ": 1, None: 1}

    # Rerun with nothing new changes nothing.
    assert counts(refresh_all_layers(spark, landing, f"{scratch_dir}/wh", prefix="t1")) == first

    # A new postings file reaches bronze; create-once silver keeps its rows.
    write_sources(landing, SECOND, tag="b")
    second = counts(refresh_all_layers(spark, landing, f"{scratch_dir}/wh", prefix="t1"))
    assert second[("bronze", "job_postings")] == 4
    assert second[("silver", "job_postings")] == 3
    assert second[("gold", "fact_postings_by_work_type")] == 2

    # A full refresh rebuilds every layer from all files.
    full = counts(refresh_all_layers(spark, landing, f"{scratch_dir}/wh", prefix="t1", full_refresh=True))
    assert full[("bronze", "job_postings")] == 4 and full[("silver", "job_postings")] == 4
    assert full[("gold", "fact_postings_by_work_type")] == 3


def test_reports_read_cached_gold_tables(spark, scratch_dir):
    from jobgrid.plans.layers import gold_reports

    landing = f"{scratch_dir}/landing"
    write_sources(landing, FIRST)
    refresh_all_layers(spark, landing, f"{scratch_dir}/wh", prefix="t2")
    reports = gold_reports(spark, f"{scratch_dir}/wh", prefix="t2", industry="SOFTWARE")
    assert spark.catalog.isCached("t2_gold.fact_job_analysis_by_industry")
    assert [tuple(r) for r in reports["report_work_types"].collect()] == [("Full-time", 1), ("Part-time", 1)]
    assert [r[0] for r in reports["report_top_titles"].collect()] == ["DATA ENGINEER "]
    assert [r[0] for r in reports["report_industry_list"].collect()] == ["RETAIL ", "SOFTWARE"]


def test_a_failed_layer_stops_the_later_ones(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    # A made-up posting whose salary is not a number.
    write_sources(landing, FIRST + [{"job_id": "9", "max_salary": "lots"}])
    with pytest.raises(Exception):
        refresh_all_layers(spark, landing, f"{scratch_dir}/wh", prefix="t3")
    assert not spark.catalog.tableExists("t3_silver.job_postings")
    assert not spark.catalog.tableExists("t3_gold.fact_job_analysis_by_industry")


def test_a_failed_replace_keeps_the_old_rows(spark, scratch_dir):
    layout = Layout("t4", f"{scratch_dir}/wh")
    spark.sql(f"CREATE SCHEMA t4_gold LOCATION '{scratch_dir}/wh/t4_gold'")
    write_tables(spark, layout, "gold", [("numbers", spark.range(3), True)])
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        write_tables(spark, layout, "gold", [("numbers", broken, True)])
    assert spark.table("t4_gold.numbers").count() == 3
    write_tables(spark, layout, "gold", [("numbers", spark.range(7), True)])
    assert spark.table("t4_gold.numbers").count() == 7


IN_A_NEW_SESSION = """
import json, sys
from pyspark.sql import SparkSession
from jobgrid.plans.layers import refresh_all_layers
landing, location = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC").config("spark.sql.shuffle.partitions", "2")
         .config("spark.sql.warehouse.dir", location + "-other").getOrCreate())
for full in (False, True):
    rows = refresh_all_layers(spark, landing, location, prefix="t5", full_refresh=full).collect()
    print(json.dumps([[r.layer, r.table_name, r.row_count] for r in rows]))
"""


def test_a_new_session_goes_on_with_the_stored_tables(spark, scratch_dir):
    landing, location = f"{scratch_dir}/landing", f"{scratch_dir}/wh"
    write_sources(landing, FIRST)
    first = counts(refresh_all_layers(spark, landing, location, prefix="t5"))
    write_sources(landing, SECOND, tag="b")
    ran = subprocess.run([sys.executable, "-c", IN_A_NEW_SESSION, landing, location], capture_output=True, text=True)
    assert ran.returncode == 0, ran.stderr[-2000:]
    again, full = ({(layer, name): n for layer, name, n in json.loads(line)} for line in ran.stdout.splitlines()[-2:])
    # Only the new file was loaded, and tables created once keep their rows.
    assert again[("bronze", "job_postings")] == 4 and again[("bronze", "companies")] == first[("bronze", "companies")]
    assert again[("silver", "job_postings")] == 3
    assert full[("bronze", "job_postings")] == 4 and full[("silver", "job_postings")] == 4
