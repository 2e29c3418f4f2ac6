"""The CSV and JSON source readers on real files written by the tests."""

from __future__ import annotations

import json
import os

import pytest

from jobgrid.operators.bronze import load_bronze, to_bronze
from jobgrid.sources.specs import BENEFITS, COMPANIES, COMPANY_INDUSTRIES, JOB_SKILLS


def write(path: str, name: str, text: str) -> None:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_quoting_newlines_and_nulls(spark, scratch_dir):
    # Made-up benefit rows: a quoted comma, doubled quotes, an embedded newline,
    # a quoted empty field, an unquoted empty field and \N.
    write(
        scratch_dir,
        "benefits.csv",
        'job_id,inferred,type\n'
        '1,0,"401(k), matched"\n'
        '2,1,"say ""hi""\nthen leave"\n'
        '3,,""\n'
        '4,\\N,  padded  \n'
        '5,1,"C:\\\\dir\\\\file"\n',
    )
    rows = {r["job_id"]: r for r in load_bronze(spark, scratch_dir, BENEFITS).collect()}
    assert rows["1"]["type"] == "401(k), matched"
    assert rows["2"]["type"] == 'say "hi"\nthen leave'
    assert rows["3"]["inferred"] is None and rows["3"]["type"] == ""
    assert rows["4"]["inferred"] is None and rows["4"]["type"] == "  padded  "
    assert rows["5"]["type"] == "C:\\\\dir\\\\file"


def test_csv_header_is_skipped_not_matched(spark, scratch_dir):
    write(scratch_dir, "skills.csv", "x,y\n10,IT\n11,sale\n")
    rows = sorted(tuple(r) for r in load_bronze(spark, scratch_dir, JOB_SKILLS).collect())
    assert rows == [("10", "IT"), ("11", "sale")]


def test_csv_short_row_fails(spark, scratch_dir):
    write(scratch_dir, "benefits.csv", "job_id,inferred,type\n1,0\n")
    with pytest.raises(Exception):
        load_bronze(spark, scratch_dir, BENEFITS).collect()


def test_json_array_keys_nulls_and_rendering(spark, scratch_dir):
    elements = [
        {"company_id": 10, "name": "Acme", "company_size": 7.0, "state": "0", "zip_code": "01234", "extra": 1},
        {"company_id": 20, "name": None, "company_size": 2.5},
        {"company_id": 30, "Name": "other case", "company_size": None},
    ]
    write(scratch_dir, "companies.json", json.dumps(elements, indent=1))
    rows = {r["company_id"]: r for r in load_bronze(spark, scratch_dir, COMPANIES).collect()}
    assert set(rows) == {"10", "20", "30"}
    assert rows["10"]["company_size"] == 7 and rows["10"]["state"] == "0" and rows["10"]["zip_code"] == "01234"
    assert rows["20"]["company_size"] == 3 and rows["20"]["name"] is None
    assert rows["30"]["name"] is None and rows["30"]["company_size"] is None


def test_json_scalars_render_as_text(spark, scratch_dir):
    write(scratch_dir, "ci.json", json.dumps([{"company_id": 0, "industry": "01"}, {"company_id": 77.0, "industry": "x"}]))
    rows = sorted(tuple(r) for r in load_bronze(spark, scratch_dir, COMPANY_INDUSTRIES).collect())
    assert rows == [("0", "01"), ("77", "x")]


def test_whole_numbers_in_exponent_form_are_plain_digits(spark, scratch_dir):
    write(scratch_dir, "ci.json", '[{"company_id": 1.586e3, "industry": 2.5e0}, {"company_id": "1e3", "industry": 1e20}]')
    rows = load_bronze(spark, scratch_dir, COMPANY_INDUSTRIES).collect()
    assert {tuple(r) for r in rows} == {("1586", "2.5"), ("1e3", "1" + "0" * 20)}


def test_truncated_json_fails(spark, scratch_dir):
    write(scratch_dir, "ci.json", '[{"company_id": 1, "industry": "x"}, {"company_id": 2')
    with pytest.raises(Exception):
        load_bronze(spark, scratch_dir, COMPANY_INDUSTRIES).collect()


def test_session_that_would_hide_malformed_values_is_refused(spark):
    lenient = spark.newSession()
    lenient.conf.set("spark.sql.ansi.enabled", "false")
    rows = lenient.createDataFrame([("1", "X")], "job_id string, skill_abr string")
    with pytest.raises(ValueError, match="ansi"):
        to_bronze(rows, JOB_SKILLS)
