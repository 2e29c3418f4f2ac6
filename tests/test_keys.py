"""Key checks against a plain count of every column."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from jobgrid.plans.quality import SOURCE_KEYS, check_table_keys
from jobgrid.sources.files import read_raw_table

OWNERS = {c.names: c for c in SOURCE_KEYS if c.owner}


def plain_key(value, numeric):
    """The key and whether it can be matched."""
    if value is None or not numeric:
        return None if value is None else str(value), True
    try:
        return str(int(Decimal(str(value)).to_integral_value(ROUND_HALF_UP))), True
    except InvalidOperation:
        return value, False


def plain_check(tables):
    keys = {(c.table, c.column): [plain_key(v, c.numeric) for v in tables[c.table][c.column]] for c in SOURCE_KEYS}
    expected, unmatched = {}, Counter()
    for c in SOURCE_KEYS:
        own = keys[c.table, c.column]
        counts = Counter(key for key, _ in own if key is not None)
        figures = [len(own), sum(key is None for key, _ in own), len(counts), sum(n > 1 for n in counts.values())]
        if c.owner:
            figures += [None, None]
        else:
            owner = OWNERS[c.names]
            known = {key for key, usable in keys[owner.table, owner.column] if usable}
            lost = [key for key, usable in own if key is not None and not (usable and key in known)]
            figures += [len(lost), len(set(lost))]
            unmatched.update((c.table, c.column, key) for key in lost)
        expected[c.table, c.column] = tuple(figures)
    return expected, unmatched


def check(spark, folder, unmatched_path):
    tables = {}
    for c in SOURCE_KEYS:
        rows = read_raw_table(spark, folder, c.table).select(c.column).collect()
        tables.setdefault(c.table, {})[c.column] = [r[0] for r in rows]
    found = {(r[0], r[1]): tuple(r)[2:] for r in check_table_keys(spark, folder, unmatched_path).collect()}
    listed = {tuple(r)[:3]: r["n_rows"] for r in spark.read.parquet(unmatched_path).collect()}
    expected, unmatched = plain_check(tables)
    assert found == expected and len(found) == 9
    assert listed == dict(unmatched)
    return found


def test_odd_tables(spark, odd_dir, scratch_dir):
    assert check(spark, odd_dir, f"{scratch_dir}/unmatched")["job_postings", "company_name"][4] > 0


@pytest.mark.parametrize("empty", [False, True])
def test_made_up_keys(spark, scratch_dir, empty):
    values = {
        ("companies", "company_id"): ("long", [1, 2, 2, 3]),
        ("company_industries", "company_id"): ("long", [1, 9, 9, None]),
        ("company_specialities", "company_id"): ("long", []),
        ("employee_counts", "company_id"): ("string", ["1", "2.0", "3E0", "x", "x", " 3", ""]),
        ("benefits", "job_id"): ("string", ["10", "10.0", "010"]),
        ("job_industries", "job_id"): ("long", [10, 11]),
        ("job_skills", "job_id"): ("string", [None, None]),
    }
    for (table, column), (kind, rows) in values.items():
        df = spark.createDataFrame([(v,) for v in rows if not empty], f"{column} {kind}")
        df.write.parquet(f"{scratch_dir}/in/{table}.parquet")
    postings = [("10", "1.0"), ("11", "99"), ("11", None), ("12", "unknown"), (None, "3")]
    spark.createDataFrame([] if empty else postings, "job_id string, company_name string").write.parquet(f"{scratch_dir}/in/job_postings.parquet")
    check(spark, f"{scratch_dir}/in", f"{scratch_dir}/unmatched")
