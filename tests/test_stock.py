"""The stock of open postings against a look at every posting on every day."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from jobgrid.plans.skills import job_industry_pairs
from jobgrid.plans.stock import open_days, open_postings_over_time
from jobgrid.plans.tables import SourceTables


def plain_stock(rows, industries):
    """``rows`` are (job_id, listed, closed, expiry)."""
    spans = defaultdict(list)
    for job_id, listed, closed, expiry in rows:
        end = closed or expiry
        if job_id is not None and listed and end and end > listed:
            spans[job_id].append((listed, end))
    day = min(s for own in spans.values() for s, _ in own).replace(hour=0, minute=0, second=0, microsecond=0)
    final = max(e for own in spans.values() for _, e in own)
    open_on, days = defaultdict(dict), []
    while day <= final:
        now = {j for j, own in spans.items() if any(s <= day < e for s, e in own)}
        for industry in (None, *{i for own in industries.values() for i in own}):
            open_on[industry][day] = {j for j in now if industry is None or industry in industries.get(j, ())}
        days.append(day)
        day += timedelta(days=1)
    found = {}
    for industry, held in open_on.items():
        busy = [d for d in days if held[d]]
        for d in days:
            if busy and busy[0] <= d <= busy[-1]:
                before = held.get(d - timedelta(days=1), set())
                found[industry, d.date()] = (len(held[d]), len(held[d] - before), len(before - held[d]))
    return found


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_every_day_of_the_tables(spark, request, folder):
    source = request.getfixturevalue(folder)
    t = SourceTables(spark, source)
    industries = defaultdict(set)
    for job_id, industry in job_industry_pairs(t.postings(), t.company_industries()).collect():
        industries[job_id].add(industry)
    rows = t.postings().select("job_id", "listed_time", "close_time", "expiry").collect()
    found = open_postings_over_time(spark, source).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == plain_stock(rows, industries)
    assert len(found) == len({(r[0], r[1]) for r in found})


def test_runs_of_days_are_joined(spark):
    def at(day, hour=0):
        return datetime(2024, 1, day, hour)

    rows = [
        ("touching", at(1), None, at(3)), ("touching", at(2, 5), None, at(5, 1)),
        ("within", at(1), None, at(9)), ("within", at(2), at(3), None), ("within", at(8), None, at(10)),
        ("apart", at(1), None, at(2)), ("apart", at(3), None, at(4)),
        ("same day", at(1, 1), None, at(1, 23)), ("backwards", at(5), at(4), at(9)), ("endless", at(1), None, None), (None, at(1), None, at(5)),
    ]
    df = spark.createDataFrame(rows, "job_id string, listed_time timestamp_ntz, close_time timestamp_ntz, expiry timestamp_ntz")
    found = sorted((r[0], r[1].day, r[2].day) for r in open_days(df).collect())
    assert found == [("apart", 1, 2), ("apart", 3, 4), ("touching", 1, 6), ("within", 1, 10)]
