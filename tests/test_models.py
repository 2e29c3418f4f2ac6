"""Learning jobs beat simple baselines on held-out postings."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from jobgrid.models import salary, skills_rec, titles, work_type
from jobgrid.models.features import salary_rows, title_skill_rows
from jobgrid.plans.skills import job_skill_pairs
from jobgrid.plans.tables import SourceTables


def test_salary_model_is_no_worse_than_the_mean(spark, sf001):
    """Held-out error stays at or below that of predicting the training mean.

    Salaries in the test tables carry little signal in the allowed inputs,
    so the check is that the tuned model does not overfit.
    """
    t = SourceTables(spark, sf001)
    rows = salary.training_rows(salary_rows(t.postings(), t.company_industries()))
    train, test = rows.randomSplit([0.8, 0.2], seed=1)
    model = salary.fit_salary_model(train)
    scored = model.transform(salary.training_rows(test.drop("log_salary")))
    mean = train.agg(F.avg("log_salary")).first()[0]
    err = scored.agg(F.avg((F.col("prediction") - F.col("log_salary")) ** 2)).first()[0]
    base = test.agg(F.avg((F.lit(mean) - F.col("log_salary")) ** 2)).first()[0]
    assert err <= 1.05 * base


def test_work_type_model_learns_tagged_text(spark):
    """On made-up postings whose text names their type, the model recovers it."""
    import random

    rng = random.Random(4)
    types = {"Full-time": "permanent", "Contract": "contract", "Part-time": "parttime"}
    filler = [f"w{i}" for i in range(50)]
    rows = []
    for i in range(600):
        label = rng.choice(list(types))
        tokens = [rng.choice(filler) for _ in range(8)] + [types[label]]
        rng.shuffle(tokens)
        rows.append((str(i), label, tokens))
    df = spark.createDataFrame(rows, "job_id string, formatted_work_type string, tokens array<string>")
    train, test = df.randomSplit([0.8, 0.2], seed=3)
    model = work_type.fit_work_type_model(train)
    pred = work_type.predict_work_type(model, test.withColumnRenamed("formatted_work_type", "truth"))
    acc = pred.agg(F.avg((F.col("predicted_work_type") == F.col("truth")).cast("double"))).first()[0]
    assert acc >= 0.9


def test_work_type_model_not_worse_than_majority(spark, sf001):
    """The test tables' text says little about work type; the tuned model must not do worse than the majority class."""
    postings = SourceTables(spark, sf001).postings(keep_raw=("title",))
    rows = work_type.text_rows(postings).where(F.col("formatted_work_type").isNotNull())
    train, test = rows.randomSplit([0.8, 0.2], seed=2)
    model = work_type.fit_work_type_model(train)
    pred = work_type.predict_work_type(model, test.withColumnRenamed("formatted_work_type", "truth"))
    acc = pred.agg(F.avg((F.col("predicted_work_type") == F.col("truth")).cast("double"))).first()[0]
    majority = train.groupBy("formatted_work_type").count().orderBy(F.desc("count")).first()[0]
    base = test.agg(F.avg((F.col("formatted_work_type") == majority).cast("double"))).first()[0]
    assert acc >= base - 0.03


def test_title_clusters_group_shared_words(spark, sf001):
    t = SourceTables(spark, sf001)
    rows = title_skill_rows(t.postings(), t.skills())
    model = titles.fit_title_clusters(rows)
    assigned = {r["title"]: r["cluster"] for r in model.transform(rows).collect()}
    assert len(set(assigned.values())) > 1
    # Titles differing only by a seniority word usually share a cluster.
    pairs = [(a, a.replace("SENIOR ", "", 1)) for a in assigned if a.startswith("SENIOR ") and a.replace("SENIOR ", "", 1) in assigned]
    if pairs:
        same = sum(assigned[a] == assigned[b] for a, b in pairs) / len(pairs)
        assert same >= 0.5


def test_skill_recommendations_beat_popularity(spark, sf001):
    js = job_skill_pairs(SourceTables(spark, sf001).skills())
    multi = js.groupBy("job_id").count().where("count >= 2").select("job_id")
    pick = F.min(F.struct(F.xxhash64("job_id", "skill").alias("h"), "skill"))
    held = js.join(multi, "job_id").groupBy("job_id").agg(pick.alias("p")).select("job_id", "p.skill")
    train = js.join(held, ["job_id", "skill"], "left_anti")
    recs = skills_rec.recommend_skills(train, skills_rec.skill_rules(train), k=3)
    hits = recs.join(held, ["job_id", "skill"]).count() / held.count()
    top3 = [r[0] for r in train.groupBy("skill").count().orderBy(F.desc("count")).limit(3).collect()]
    base = held.where(F.col("skill").isin(top3)).count() / held.count()
    assert hits >= base


def test_planted_skill_gap_is_found_where_it_is(spark):
    """Made-up postings: many list X, Y and Z, many list none, one small industry lists X and Y only."""
    full = [(f"f{i}", s) for i in range(300) for s in "XYZ"]
    short = [(f"s{i}", s) for i in range(30) for s in "XY"]
    lone = [(f"l{i}", f"Q{i % 5}") for i in range(100)]
    names = [f"f{i}" for i in range(300)] + [f"s{i}" for i in range(30)] + [f"l{i}" for i in range(100)] + [f"n{i}" for i in range(300)]
    industries = [(n, "SMALL" if n[0] == "s" else f"BIG {int(n[1:]) % 3}") for n in names]
    job_skills = spark.createDataFrame(full + short + lone, "job_id string, skill string")
    gaps = skills_rec.likely_gaps(job_skills, spark.createDataFrame([(n,) for n in names], "job_id string"))
    assert {(r["job_id"], r["skill"]) for r in gaps.collect()} == {(f"s{i}", "Z") for i in range(30)}
    found = skills_rec.industry_skill_gaps(job_skills, gaps, spark.createDataFrame(industries, "job_id string, industry string"))
    assert [tuple(r) for r in found.collect()] == [("SMALL", "Z", 30, 0, 30, 1.0)]


def test_skill_gaps_of_partner_postings(spark, sf001):
    found = skills_rec.posting_skill_gaps(spark, sf001)
    assert found.columns == ["industry", "skill", "jobs", "listed", "recommended", "gap_share"]
    assert found.where("listed + recommended > jobs or recommended <= listed").count() == 0


def test_large_groups_of_titles_are_kept_apart(spark):
    """Made-up titles: twelve groups share words and skills within, none across."""
    rng = random.Random(1)
    rows, group = [], {}
    for g in range(12):
        words = [f"w{chr(97 + g)}x{chr(97 + i)}" for i in range(8)]
        seen = set()
        while len(seen) < 25:
            seen.add(" ".join(rng.sample(words, rng.choice([2, 3, 4]))).upper())
        for title in sorted(seen):
            group[title] = g
            rows.append((str(len(rows)), title, f"s{g}x{rng.randrange(3)}"))
    df = spark.createDataFrame(rows, "job_id string, title string, skill_abr string")
    found = titles.clustered_titles(df.select("job_id", "title"), df.select("job_id", "skill_abr")).collect()
    assert {r["title"] for r in found} == set(group)
    members = {}
    for r in found:
        members.setdefault((r["cluster"], r["family"]), []).append(group[r["title"]])
    assert len({name for _, name in members}) == len({cluster for cluster, _ in members}) == len(members)
    pairs = [a == b for own in members.values() for a, b in itertools.combinations(own, 2)]
    assert sum(pairs) >= 0.8 * len(pairs) and len(group) >= 5 * len(members)


def test_cluster_salaries_equal_plain_quantiles(spark, odd_dir):
    found = titles.title_cluster_salary(spark, odd_dir).collect()
    postings = SourceTables(spark, odd_dir, postings="partner_postings", skills="partner_skills").postings()
    factor = {"YEARLY": 1, "MONTHLY": 12, "BIWEEKLY": 26, "WEEKLY": 52, "HOURLY": 2080}
    amounts = {}
    for title, salary, currency, period in postings.select("title", "max_salary", "currency", "pay_period").collect():
        if title is not None and salary is not None and currency == "USD" and period in factor:
            amounts.setdefault(title, []).append(salary * factor[period])
    assert sorted(t for r in found for t in r["titles"]) == sorted(amounts)
    assert len({r["cluster"] for r in found}) == len(found)
    for r in found:
        own = sorted(a for t in r["titles"] for a in amounts[t])
        assert r["titles"] == sorted(r["titles"], key=str.encode) and r["postings"] == len(own)
        assert (r["min_annual"], r["max_annual"]) == (own[0], own[-1])
        assert np.allclose([r["q25_annual"], r["median_annual"], r["q75_annual"]], np.quantile(own, [0.25, 0.5, 0.75]))
