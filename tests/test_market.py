"""Analyses on stored layers, and the monthly report against a plain count."""

from __future__ import annotations

import csv
import io
import json
from collections import Counter, defaultdict
from datetime import date
from statistics import median

import pytest

from jobgrid.plans import companies, postings, skills, warehouse
from jobgrid.plans.incremental_layers import append_silver
from jobgrid.plans.layers import Layout, create_layers, load_bronze_layer
from jobgrid.plans.market import monthly_market, store_market_report
from jobgrid.plans.tables import SourceTables
from jobgrid.sources.files import read_raw_table
from jobgrid.sources.specs import SOURCES
from tests.sources import write


@pytest.fixture(scope="module")
def layers(spark, sf0001, tmp_path_factory):
    """The smallest tables written as source files and loaded into bronze and silver."""
    root = str(tmp_path_factory.mktemp("stored"))
    for spec in SOURCES:
        rows = [row.asDict() for row in read_raw_table(spark, sf0001, spec.name).select(*spec.columns).collect()]
        if spec.fmt == "csv":
            text = io.StringIO()
            table = csv.writer(text, lineterminator="\n")
            table.writerows([spec.columns, *([row[c] for c in spec.columns] for row in rows)])
            write(f"{root}/in/{spec.name}", "all.csv", text.getvalue())
        else:
            write(f"{root}/in/{spec.name}", "all.json", json.dumps(rows))
    layout = Layout("market", f"{root}/wh")
    create_layers(spark, layout)
    load_bronze_layer(spark, layout, f"{root}/in")
    append_silver(spark, layout)
    return layout


def rows_of(df):
    return sorted(str(tuple(row)) for row in df.collect())


@pytest.mark.parametrize(
    "analysis",
    [
        postings.postings_per_month,
        postings.salary_median_by_industry,
        postings.work_type_by_company_size_pivot,
        skills.skill_demand_by_industry,
        companies.latest_employee_count,
        companies.company_profile,
        warehouse.fact_job_analysis_by_industry,
    ],
)
def test_stored_layers_give_the_same_answers_as_raw_tables(spark, sf0001, layers, analysis):
    assert rows_of(analysis(spark, layers)) == rows_of(analysis(spark, sf0001))


def test_report_equals_a_plain_count(spark, layers):
    t = SourceTables(spark, layers)
    labels, asked = defaultdict(set), defaultdict(set)
    for company, industry in t.company_industries().collect():
        if industry is not None and industry.strip(" "):
            labels[int(company)].add(industry.strip(" ").upper())
    for job_id, skill in t.skills().collect():
        asked[job_id].add(skill.strip(" ").upper())
    factor = {"YEARLY": 1, "MONTHLY": 12, "BIWEEKLY": 26, "WEEKLY": 52, "HOURLY": 2080}
    groups = defaultdict(list)
    for r in t.postings().where("listed_time IS NOT NULL").collect():
        for industry in labels.get(r["company_id"], ()):
            groups[r["listed_time"].date().replace(day=1), industry].append(r)
    expected = {}
    for key, own in groups.items():
        jobs = {r["job_id"] for r in own}
        paid = {
            (r["job_id"], r["max_salary"] * factor[r["pay_period"]])
            for r in own
            if r["max_salary"] is not None and r["currency"] == "USD" and r["pay_period"] in factor
        }
        wanted = Counter(skill for job in jobs for skill in asked.get(job, ()))
        expected[key] = (
            len(jobs),
            len({r["company_id"] for r in own}),
            len({r["job_id"] for r in own if r["remote_allowed"]}),
            median(a for _, a in paid) if paid else None,
            sorted(wanted, key=lambda skill: (-wanted[skill], skill))[:3],
        )
    found = monthly_market(spark, layers).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


def test_a_month_is_rebuilt_alone_from_a_filtered_scan(spark, layers, scratch_dir):
    full = rows_of(store_market_report(spark, layers, f"{scratch_dir}/report"))
    month = max(r["month"] for r in monthly_market(spark, layers).collect())
    assert isinstance(month, date)
    assert rows_of(store_market_report(spark, layers, f"{scratch_dir}/report", month)) == full
    only = monthly_market(spark, layers, month)
    plan = only._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    scans = [line for line in plan.splitlines() if "PushedFilters" in line and "listed_time" in line]
    assert scans and all("GreaterThanOrEqual(listed_time," in line and "LessThan(listed_time," in line for line in scans)
