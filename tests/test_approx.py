"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from jobgrid.functions import label_key
from jobgrid.operators.common import industry_labels
from jobgrid.plans import approx
from jobgrid.plans.tables import SourceTables


def joined_rows(spark, d):
    t = SourceTables(spark, d)
    return t.postings().join(industry_labels(t.company_industries()), "company_id", "left")


def test_distinct_titles_within_bounds(spark, sf001):
    exact = {r[0]: r[1] for r in joined_rows(spark, sf001).groupBy("industry").agg(F.countDistinct("title")).collect()}
    est = {r[0]: r[1] for r in approx.approx_distinct_titles_by_industry(spark, sf001).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= (2 if n < 40 else 0.05 * n), (k, n, est[k])


def test_quantiles_are_group_values_within_rank_error(spark, sf001):
    rows = joined_rows(spark, sf001).where(F.col("max_salary").isNotNull())
    values: dict = {}
    for r in rows.select("industry", "max_salary").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_salary_quantiles_by_industry(spark, sf001).collect():
        vs = sorted(values[r["industry"]])
        n = len(vs)
        assert r["n"] == n
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert v in vs
            lo, hi = vs.index(v), n - 1 - vs[::-1].index(v)
            target = q * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


def test_postings_are_sketched_before_the_join(spark, sf0001):
    for job in (approx.approx_distinct_titles_by_industry, approx.approx_salary_quantiles_by_industry):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        below_join = plan[plan.index("Join LeftOuter") :]
        assert "sketch_agg" in below_join.lower().replace("sketchagg", "sketch_agg")


def test_top_skills_within_bounds(spark, sf001):
    skills = SourceTables(spark, sf001).skills().select(label_key("skill_abr").alias("skill"))
    total = skills.count()
    exact = {r[0]: r[1] for r in skills.groupBy("skill").count().collect()}
    est = {r[0]: r[1] for r in approx.approx_top_skills(spark, sf001).collect()}
    assert 0 < len(est) <= 10
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    for k, v in est.items():
        assert abs(v - exact[k]) <= 0.005 * total
        assert exact[k] >= tenth - 0.01 * total
    for k, n in exact.items():
        if n > tenth + 0.01 * total:
            assert k in est


def test_sampled_mean_is_seeded_and_close(spark, sf001):
    a = {r[0]: (r[1], r[2]) for r in approx.sampled_salary_mean_by_industry(spark, sf001, seed=7).collect()}
    b = {r[0]: (r[1], r[2]) for r in approx.sampled_salary_mean_by_industry(spark, sf001, seed=7).collect()}
    assert a == b
    stats = joined_rows(spark, sf001).where(F.col("max_salary").isNotNull()).groupBy("industry").agg(
        F.count("*").alias("n"), F.avg("max_salary").alias("mean"), F.stddev_pop("max_salary").alias("sd"))
    total_sampled = sum(v[0] for v in a.values())
    total = sum(r["n"] for r in stats.collect())
    assert 0.05 * total < total_sampled < 0.15 * total
    for r in stats.collect():
        if r["industry"] in a and a[r["industry"]][0] >= 30:
            sampled, mean = a[r["industry"]]
            assert abs(mean - r["mean"]) <= 4 * r["sd"] / math.sqrt(sampled) + 1e-9


def test_sample_does_not_depend_on_partitioning(spark, sf0001):
    def run(partitions, threshold):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        return sorted((str(r[0]), r[1]) for r in approx.sampled_salary_mean_by_industry(spark, sf0001, fraction=0.4).collect())

    kept = [spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")]
    try:
        assert run("3", "-1") == run("11", "10m")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept[0])
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept[1])
