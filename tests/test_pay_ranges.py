"""Pay ranges read from descriptions, against made-up texts and a plain search of whole tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
import regex

from jobgrid.plans.pay_ranges import salaries_from_descriptions, stated_ranges
from jobgrid.plans.tables import SourceTables
from jobgrid.sources.specs import BY_NAME

# Made-up descriptions with the ranges that they state.
TEXTS = {
    "We pay $52,000 - $60.5K per year.": [("YEARLY", 52_000.0, 60_500.0)],
    "$20to$25.50/hour, or $2.01k –\n$3K AN Year!": [("HOURLY", 20.0, 25.5), ("YEARLY", 2_010.0, 3_000.0)],
    "from $1 - $2 - $3 a year": [("YEARLY", 2.0, 3.0)],
    "$10 - $20 per hours; $10 - $20 per houré": [],
    "$30 per hour": [],
    "$1000,000 - $2000 per year; $5,00 - $600 per year; $7.123 - $8 per year": [],
    "$9 - $8.5 per hour_": [("HOURLY", 9.0, 8.5)],
    "$10 - 20 per hour; 10 - $20 per hour; $10K K - $20K per year": [],
    "": [],
}


def test_made_up_texts(spark):
    texts = [*TEXTS, None]
    df = spark.createDataFrame([(str(i), text) for i, text in enumerate(texts)], "job_id string, description string")
    found = defaultdict(list)
    for job_id, *stated in stated_ranges(df).collect():
        found[texts[int(job_id)]].append(tuple(stated))
    assert found == {text: stated for text, stated in TEXTS.items() if stated}


def plain_salaries(rows):
    """Splits texts at dollar signs and looks at neighbouring amounts."""
    paid = {r["job_id"] for r in rows if any(r[c] is not None for c in ("max_salary", "med_salart", "min_salary"))}
    ranges = defaultdict(set)
    for r in rows:
        pieces = (r["description"] or "").split("$")[1:] if r["job_id"] not in paid else []
        parsed = [regex.match(r"(\d{1,3}(?:,\d{3})+(?![\d,])|\d+(?![\d,]))(\.\d\d?(?!\d))?([kK]?)(.*)", p, regex.DOTALL | regex.ASCII) for p in pieces]
        for one, other in zip(parsed, parsed[1:]):
            if one and other and one[4].strip().lower() in ("-", "–", "to"):
                unit = regex.match(r"\s*(?:per|an|a|/)\s*(year|hour)(?!\p{L})", other[4], regex.IGNORECASE)
                if unit:
                    values = tuple(float(m[1].replace(",", "") + (m[2] or "") + ("e3" if m[3] else "")) for m in (one, other))
                    ranges[r["job_id"], "YEARLY" if unit[1].lower() == "year" else "HOURLY"].add(values)
    return {
        key: (min(map(min, own)), max(map(max, own)), max(map(max, own)) * (2080 if key[1] == "HOURLY" else 1), len(own))
        for key, own in ranges.items()
    }


@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
def test_whole_tables(spark, request, folder):
    source = request.getfixturevalue(folder)
    columns = ("job_id", "description", "max_salary", "med_salart", "min_salary")
    expected = plain_salaries(SourceTables(spark, source).postings().where("job_id IS NOT NULL").select(*columns).collect())
    found = salaries_from_descriptions(spark, source).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected
    assert len(found) == len(expected)
    assert expected or folder == "odd_dir"


def test_a_salary_on_any_row_counts(spark, tmp_path):
    # Made-up postings: the second one has a salary on its other row.
    text = "$20 - $30 per hour and $25 - $28 per hour"
    rows = [("1", text, None), ("1", text, None), ("2", text, None), ("2", None, "50"), (None, text, None)]
    df = spark.createDataFrame(rows, "job_id string, description string, max_salary string")
    missing = [c for c in BY_NAME["job_postings"].columns if c not in df.columns]
    df.selectExpr("*", *(f"CAST(NULL AS STRING) AS {c}" for c in missing)).write.parquet(f"{tmp_path}/job_postings.parquet")
    assert [tuple(r) for r in salaries_from_descriptions(spark, str(tmp_path)).collect()] == [("1", "HOURLY", 20.0, 30.0, 62_400.0, 2)]
