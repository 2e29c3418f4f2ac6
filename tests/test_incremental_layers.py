"""Layers that follow their sources, against a full rebuild from all files."""

from __future__ import annotations

import json
import os
import random

import pytest

from jobgrid.operators import gold
from jobgrid.operators.bronze import load_bronze
from jobgrid.operators.silver import SILVER_JOBS
from jobgrid.plans import incremental_layers
from jobgrid.plans.incremental_layers import (
    GOLD_TABLES,
    append_silver,
    gold_rows,
    quarantined_postings,
    refresh_layers_incrementally,
)
from jobgrid.plans.layers import Layout, create_layers, current_version, load_bronze_layer
from jobgrid.sources.specs import BY_NAME
from tests.sources import FIRST, posting_csv, write, write_sources


def made_up_postings(rng, first, n):
    """Few titles, companies and salaries, some missing, so that groups are shared by many arrivals."""
    return [
        {
            "job_id": str(i) if rng.random() > 0.1 else None,
            "company_name": rng.choice([None, "1.0", "2", "3", "4", "5"]),
            "title": rng.choice([None, "Nurse", "Nurse (Nights)", "Cook"]),
            "max_salary": rng.choice([None, "10", "20", "30", "40.0"]),
            "formatted_work_type": rng.choice([None, "Full-time", "Contract"]),
        }
        for i in range(first, first + n)
    ]


def rebuilt(spark, landing):
    silver = {name: SILVER_JOBS[name](load_bronze(spark, f"{landing}/{name}", BY_NAME[name])) for name in ("job_postings", "companies", "company_industries")}
    postings, industries = silver["job_postings"], silver["company_industries"]
    rows = [("fact_job_analysis_by_industry", *r) for r in gold.fact_job_analysis_by_industry(postings, industries).collect()]
    for name, fact in (
        ("fact_postings_by_company_size", gold.fact_postings_by_company_size(postings, silver["companies"])),
        ("fact_postings_by_industry", gold.fact_postings_by_industry(postings, industries)),
        ("fact_postings_by_work_type", gold.fact_postings_by_work_type(postings)),
    ):
        rows += [(name, None, None if label is None else str(label), count, None, None) for label, count in fact.collect()]
    return sorted(map(str, rows))


def collected(df):
    return sorted(str(tuple(row)) for row in df.collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_gold_follows_every_arrival(spark, scratch_dir, seed):
    rng = random.Random(seed)
    landing, location, prefix = f"{scratch_dir}/landing", f"{scratch_dir}/wh", f"follow{seed}"
    write_sources(landing, FIRST)

    def arrive(k, industries, companies):
        write(f"{landing}/job_postings", f"more-{k}.csv", posting_csv(made_up_postings(rng, 100 * k, 30)))
        write(f"{landing}/company_industries", f"more-{k}.json", json.dumps([{"company_id": c, "industry": i} for c, i in industries]))
        write(f"{landing}/companies", f"more-{k}.json", json.dumps([{"company_id": c, "company_size": s} for c, s in companies]))
        # Files older than all that have been loaded count as well.
        os.utime(f"{landing}/job_postings/more-{k}.csv", (1_600_000_000 - k * 10_000_000,) * 2)

    arrive(1, [(1, "Care")], [])
    assert collected(refresh_layers_incrementally(spark, landing, location, prefix)) == rebuilt(spark, landing)
    # Companies get industries and sizes after their postings; a repeated row counts twice; a label may be missing.
    arrive(2, [(2, "Care"), (2, "Care"), (3, None), (1, "Food")], [(1, 3.0), (2, 3.0), (2, 3.0)])
    assert collected(refresh_layers_incrementally(spark, landing, location, prefix)) == rebuilt(spark, landing)
    arrive(3, [(4, "Food")], [(3, None), (4, 0.0)])
    assert collected(refresh_layers_incrementally(spark, landing, location, prefix)) == rebuilt(spark, landing)

    layout = Layout(prefix, location)
    versions = [current_version(spark, layout.folder("gold", name)) for name in GOLD_TABLES]
    assert collected(refresh_layers_incrementally(spark, landing, location, prefix)) == rebuilt(spark, landing)
    assert versions == [current_version(spark, layout.folder("gold", name)) for name in GOLD_TABLES]


def test_run_stopped_between_layers_or_within_gold_is_resumed(spark, scratch_dir, monkeypatch):
    landing, location = f"{scratch_dir}/landing", f"{scratch_dir}/wh"
    layout = Layout("stopped", location)
    write_sources(landing, FIRST)
    first = collected(refresh_layers_incrementally(spark, landing, location, "stopped"))

    write(f"{landing}/job_postings", "b.csv", posting_csv(made_up_postings(random.Random(5), 100, 30)))
    create_layers(spark, layout)
    load_bronze_layer(spark, layout, landing)
    append_silver(spark, layout)
    # Gold stays as it was, and readable, until its own step has run.
    assert collected(gold_rows(spark, layout)) == first

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental_layers, "mark_complete", stop)
        with pytest.raises(Exception, match="stopped"):
            incremental_layers.follow_gold(spark, layout)
    assert collected(gold_rows(spark, layout)) == first
    write(f"{landing}/company_industries", "b.json", json.dumps([{"company_id": 3, "industry": "Late"}]))
    assert collected(refresh_layers_incrementally(spark, landing, location, "stopped")) == rebuilt(spark, landing)
    assert spark.table("stopped_silver.job_postings").count() == len(FIRST) + 30


def test_postings_with_typing_errors_wait_until_corrected(spark, scratch_dir):
    landing, location = f"{scratch_dir}/landing", f"{scratch_dir}/wh"
    layout = Layout("aside", location)
    write_sources(landing, FIRST)
    # Made up: one row breaks two rules, one repeats; a minimum above the maximum is no typing error.
    bad = {"job_id": "50", "title": "Cook", "formatted_work_type": "Contract", "listed_time": "unknown", "views": "many"}
    odd = {"job_id": "51", "title": "Cook", "formatted_work_type": "Contract", "min_salary": "9", "max_salary": "1"}
    write(f"{landing}/job_postings", "bad.csv", posting_csv([bad, bad, odd]))
    for _ in range(2):
        refresh_layers_incrementally(spark, landing, location, "aside", quarantine=True)
        held = quarantined_postings(spark, layout).collect()
        assert [(r["job_id"], sorted(r["broken_rules"]), r["source_file"]) for r in held] == [("50", ["number:views", "time:listed_time"], "bad.csv")] * 2
    write(f"{landing}/job_postings", "corrected.csv", posting_csv([bad | {"listed_time": "1700000000000", "views": "3"}]))
    found = collected(refresh_layers_incrementally(spark, landing, location, "aside", quarantine=True))
    assert quarantined_postings(spark, layout).count() == 2
    os.remove(f"{landing}/job_postings/bad.csv")
    write(f"{landing}/job_postings", "odd.csv", posting_csv([odd]))
    assert found == rebuilt(spark, landing)
