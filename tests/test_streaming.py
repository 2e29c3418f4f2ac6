"""Streaming jobs end equal to their batch counterparts, late rows included."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from jobgrid.operators import gold
from jobgrid.operators.bronze import to_bronze
from jobgrid.operators.current import CURRENT_COLUMNS, current_versions
from jobgrid.operators.silver import silver_company_industries, silver_job_postings
from jobgrid.operators.headcount import latest_snapshots
from jobgrid.sources.specs import COMPANY_INDUSTRIES, EMPLOYEE_COUNTS, JOB_POSTINGS
from jobgrid.streaming import jobs
from tests.compare import assert_same_rows

HOUR = 3_600_000
T0 = 1_700_000_000_000


def posting(job_id, company, listed, views=None, title="Nurse"):
    r = dict.fromkeys(JOB_POSTINGS.columns)
    r.update(job_id=job_id, company_name=company, listed_time=None if listed is None else str(listed),
             views=None if views is None else str(views), title=title)
    return r


# Made-up arrivals: the third batch holds rows far behind the newest time seen
# and an older version of posting 1 arriving after its repost.
BATCHES = [
    [posting("1", "10", T0 + 5 * HOUR, 3), posting("2", "10.0", T0 + 5 * HOUR + 1), posting("3", "20", T0 + 9 * HOUR)],
    [posting("1", "10", T0 + 30 * HOUR, 9), posting("4", None, None), posting("5", "99", T0 + 31 * HOUR)],
    [posting("1", "10", T0 + 2 * HOUR, 50), posting("6", "20", T0), posting("6", "20", T0), posting("7", "10", T0 + HOUR, title="X")],
]


def land(batches, path, columns):
    for k, rows in enumerate(batches):
        table = pa.table({c: pa.array([r[c] for r in rows], pa.string()) for c in columns})
        pq.write_table(table, f"{path}/part-{k:03d}.parquet")


def all_rows(spark, batches, spec):
    rows = [tuple(r[c] for c in spec.columns) for b in batches for r in b]
    return to_bronze(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in spec.columns)), spec)


def test_stream_counts_and_upsert_match_batch(spark, scratch_dir):
    import os

    landing = f"{scratch_dir}/postings"
    os.makedirs(landing)
    land(BATCHES, landing, JOB_POSTINGS.columns)
    industries = silver_company_industries(
        to_bronze(spark.createDataFrame([(10, "Software"), (10, "Retail"), (20, None)], "company_id bigint, industry string"),
                  COMPANY_INDUSTRIES)
    )
    postings = silver_job_postings(all_rows(spark, BATCHES, JOB_POSTINGS))

    by_industry = jobs.stream_postings_by_industry(spark, landing, industries, f"{scratch_dir}/s1", f"{scratch_dir}/c1")
    assert_same_rows(by_industry.collect(), gold.fact_postings_by_industry(postings, industries).collect(), "industry")

    hourly = {r[0]: r[1] for r in jobs.stream_hourly_posting_counts(spark, landing, f"{scratch_dir}/s2", f"{scratch_dir}/c2").collect()}
    expected_hours: dict = {}
    for b in BATCHES:
        for r in b:
            if r["listed_time"] is not None:
                hour = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(r["listed_time"]) // HOUR * HOUR)
                expected_hours[hour] = expected_hours.get(hour, 0) + 1
    assert hourly == expected_hours

    current = jobs.stream_upsert_current_postings(spark, landing, f"{scratch_dir}/s3", f"{scratch_dir}/c3")
    expected = current_versions(postings).select(*CURRENT_COLUMNS)
    assert_same_rows(current.collect(), expected.collect(), "upsert")
    views = {r["job_id"]: r["views"] for r in current.collect()}
    assert views["1"] == 9

    # A rerun with nothing new changes nothing.
    again = jobs.stream_upsert_current_postings(spark, landing, f"{scratch_dir}/s3", f"{scratch_dir}/c3")
    assert_same_rows(again.collect(), current.collect(), "rerun")


def test_stream_latest_headcount_matches_batch(spark, scratch_dir):
    import os

    # Made-up snapshots: (company_id, employee_count, follower_count, time_recorded seconds)
    snaps = [
        [("10", "5", "1", "1700000000"), ("20", "7", None, "1700000500")],
        [("10", "9", "2", "1700009000"), ("10", "8", "9", "1700009000"), ("20", None, "3", "1800000000")],
        [("10", "1", "1", "1600000000")],
    ]
    landing = f"{scratch_dir}/ec"
    os.makedirs(landing)
    batches = [[dict(zip(EMPLOYEE_COUNTS.columns, r)) for r in b] for b in snaps]
    land(batches, landing, EMPLOYEE_COUNTS.columns)
    got = jobs.stream_latest_headcount(spark, landing, f"{scratch_dir}/s", f"{scratch_dir}/c").collect()
    rows = [tuple(r) for b in snaps for r in b]
    df = spark.createDataFrame(rows, "company_id string, employee_count string, follower_count string, time_recorded string")
    from jobgrid.functions import epoch_to_timestamp, to_integer
    batch = latest_snapshots(df.select(
        to_integer("company_id").alias("company_id"), epoch_to_timestamp("time_recorded", "SECOND").alias("time_recorded"),
        to_integer("employee_count").alias("employee_count"), to_integer("follower_count").alias("follower_count")))
    assert_same_rows(got, batch.collect(), "headcount")
    assert {r["company_id"]: r["employee_count"] for r in got} == {10: 9, 20: 7}


def test_stream_restart_neither_loses_nor_repeats(spark, scratch_dir):
    """Files landing after a run are picked up by the next run from the checkpoint."""
    import os

    landing = f"{scratch_dir}/postings"
    os.makedirs(landing)
    land(BATCHES[:2], landing, JOB_POSTINGS.columns)
    args = (landing, f"{scratch_dir}/sink", f"{scratch_dir}/ckpt")
    first = {r[0]: r[1] for r in jobs.stream_hourly_posting_counts(spark, *args).collect()}
    assert sum(first.values()) == 5
    table = pa.table({c: pa.array([r[c] for r in BATCHES[2]], pa.string()) for c in JOB_POSTINGS.columns})
    pq.write_table(table, f"{landing}/part-late.parquet")
    second = {r[0]: r[1] for r in jobs.stream_hourly_posting_counts(spark, *args).collect()}
    assert sum(second.values()) == 9
    again = {r[0]: r[1] for r in jobs.stream_hourly_posting_counts(spark, *args).collect()}
    assert again == second
