"""Typing rules, quarantine, profiles and duplicate reports on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobgrid.operators.bronze import load_postings_with_quarantine
from jobgrid.operators.validation import posting_violations
from jobgrid.sources.specs import JOB_POSTINGS
from tests.sources import posting_csv, write


def raw(spark, rows):
    full = [tuple(r.get(c) for c in JOB_POSTINGS.columns) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in JOB_POSTINGS.columns))


# Made-up broken postings, one rule each, plus one clean row.
BAD = [
    {"job_id": "12a"},
    {"job_id": None},
    {"job_id": "2", "company_name": "Acme"},
    {"job_id": "3", "max_salary": "85k"},
    {"job_id": "4", "listed_time": "yesterday"},
    {"job_id": "5", "sponsored": "on"},
    {"job_id": "6", "remote_allowed": "yes"},
    {"job_id": "7", "min_salary": "90000", "max_salary": "8.5E4"},
    {"job_id": "8", "company_name": "1586.0", "max_salary": "1.5e3", "sponsored": "T", "listed_time": "1.7E+12"},
]


def test_every_rule_fires_once(spark):
    got = sorted(((r["job_id"], r["rule"], r["column"], r["bad_value"]) for r in posting_violations(raw(spark, BAD)).collect()), key=repr)
    assert got == sorted([
        ("12a", "job_id", "job_id", "12a"),
        (None, "job_id", "job_id", None),
        ("2", "company_id", "company_name", "Acme"),
        ("3", "number", "max_salary", "85k"),
        ("4", "time", "listed_time", "yesterday"),
        ("5", "flag", "sponsored", "on"),
        ("6", "flag", "remote_allowed", "yes"),
        ("7", "salary_range", "min_salary", "90000"),
    ], key=repr)


def test_quarantine_keeps_bad_rows_aside(spark, scratch_dir):
    write(f"{scratch_dir}/in", "p.csv", posting_csv(BAD))
    good = load_postings_with_quarantine(spark, f"{scratch_dir}/in", f"{scratch_dir}/quarantine")
    assert [r["job_id"] for r in good.collect()] == ["8"]
    assert good.first()["max_salary"] == 1500
    q = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert q.count() == 8
    assert q.where(F.array_contains("_broken", "salary_range:min_salary")).count() == 1
