"""Hand-computed example: raw rows through silver to the four facts and reports."""

from __future__ import annotations

from jobgrid.operators import gold, reports
from jobgrid.operators.bronze import to_bronze
from jobgrid.operators.silver import silver_company_industries, silver_job_postings
from jobgrid.sources.specs import COMPANIES, COMPANY_INDUSTRIES, JOB_POSTINGS
from tests.compare import assert_same_rows

# Made-up postings: (job_id, company_name, title, max_salary, formatted_work_type)
POSTINGS = [
    ("1", "10", "Data Engineer (Remote)", "100000", "Full-time"),
    ("2", "10.0", "data engineer [Paris]", "120001", "Full-time"),
    ("3", "10", "Data Engineer", None, "Contract"),
    ("4", "20", "Nurse{nights}", "22.5", "Part-time"),
    ("5", "20", "nurse", "60000", "Full-time"),
    ("6", "30", "Nurse", "50000", None),
    ("7", None, "Nurse", None, "Contract"),
    ("8", "99", "(tbd)", "1000", "Full-time"),
    (None, "20", "Nurse", "70000", "Full-time"),
]
COMPANY_ROWS = [(10, 7.0), (20, 0.0), (30, None), (40, 3.0)]
INDUSTRY_ROWS = [(10, "Software"), (10, "Retail"), (20, "Children's Health"), (30, None), (40, "Mining")]


def frames(spark):
    cols = JOB_POSTINGS.columns
    rows = []
    for job_id, company, title, salary, work_type in POSTINGS:
        r = dict.fromkeys(cols)
        r.update(job_id=job_id, company_name=company, title=title, max_salary=salary, formatted_work_type=work_type)
        rows.append(tuple(r[c] for c in cols))
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    postings = silver_job_postings(to_bronze(raw, JOB_POSTINGS))
    companies = to_bronze(
        spark.createDataFrame([(c, s) for c, s in COMPANY_ROWS], "company_id bigint, company_size double")
        .selectExpr("company_id", "cast(null as string) name", "cast(null as string) description", "company_size",
                    "cast(null as string) state", "cast(null as string) country", "cast(null as string) city",
                    "cast(null as string) zip_code", "cast(null as string) address", "cast(null as string) url"),
        COMPANIES,
    )
    industries = silver_company_industries(
        to_bronze(spark.createDataFrame(INDUSTRY_ROWS, "company_id bigint, industry string"), COMPANY_INDUSTRIES)
    )
    return postings, companies, industries


def test_fact_job_analysis_by_industry(spark):
    postings, _, industries = frames(spark)
    got = gold.fact_job_analysis_by_industry(postings, industries).collect()
    assert_same_rows(got, [
        ("DATA ENGINEER ", "SOFTWARE", 2, 120001, 110000.5),
        ("DATA ENGINEER ", "RETAIL", 2, 120001, 110000.5),
        ("DATA ENGINEER", "SOFTWARE", 1, None, None),
        ("DATA ENGINEER", "RETAIL", 1, None, None),
        ("NURSE", "CHILDREN'S HEALTH", 2, 70000, 43341.0),
        ("NURSE", None, 2, 50000, 50000.0),
        ("", None, 1, 1000, 1000.0),
    ], "analysis fact")


def test_fact_postings_by_company_size(spark):
    postings, companies, _ = frames(spark)
    got = [tuple(r) for r in gold.fact_postings_by_company_size(postings, companies).collect()]
    assert got == [(0, 2), (7, 3)]


def test_fact_postings_by_industry(spark):
    postings, _, industries = frames(spark)
    got = [tuple(r) for r in gold.fact_postings_by_industry(postings, industries).collect()]
    assert got == [("RETAIL", 3), ("SOFTWARE", 3), ("CHILDREN'S HEALTH", 2), (None, 1)]


def test_fact_postings_by_work_type_and_share(spark):
    postings, _, _ = frames(spark)
    fact = gold.fact_postings_by_work_type(postings)
    assert [tuple(r) for r in fact.collect()] == [("Full-time", 4), ("Contract", 2), ("Part-time", 1)]
    shares = {r[0]: r[2] for r in reports.report_work_type_share(fact).collect()}
    assert abs(sum(shares.values()) - 1.0) < 1e-12 and abs(shares["Full-time"] - 4 / 7) < 1e-12


def test_drilldown_reports(spark):
    postings, _, industries = frames(spark)
    fact = gold.fact_job_analysis_by_industry(postings, industries)
    assert [r[0] for r in reports.report_industry_list(fact).collect()] == ["CHILDREN'S HEALTH", "RETAIL", "SOFTWARE"]
    top = [tuple(r) for r in reports.report_top_titles(fact, "SOFTWARE").collect()]
    assert top == [("DATA ENGINEER ", 2, 120001, 110000.5), ("DATA ENGINEER", 1, None, None)]
    paid = [tuple(r) for r in reports.report_top_salaries(fact, "SOFTWARE").collect()]
    assert paid == [("DATA ENGINEER ", 2, 120001, 110000.5)]
    assert reports.report_industry_detail(fact, "").count() == 0
    assert reports.report_industry_detail(fact, None).count() == 0
    assert reports.report_industry_detail(fact, "CHILDREN'S HEALTH").count() == 1
    everything = reports.report_top_titles_all(fact).where("industry = 'SOFTWARE'").drop("industry", "rank").collect()
    assert [tuple(r) for r in everything] == top
