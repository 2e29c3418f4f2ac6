"""Connected components against a union-find over the same edges."""

from __future__ import annotations

import random

from jobgrid.operators.graph import connected_components, with_component_size
from jobgrid.plans.graphs import shared_subset_edges


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = list(range(200))
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(150, 190)]
    v = spark.createDataFrame([(n,) for n in nodes], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == union_find(nodes, edges)
    sizes = with_component_size(connected_components(v, e)).collect()
    assert sum(1 for r in sizes if r["id"] == r["component"]) == len(set(got.values()))


def test_shared_subset_edges_connect_like_pairs(spark):
    rng = random.Random(11)
    items = {c: {f"s{rng.randrange(8)}" for _ in range(rng.randrange(1, 6))} for c in range(60)}
    rows = [(c, s) for c, ss in items.items() for s in ss]
    df = spark.createDataFrame(rows, "o bigint, s string")
    star = [(r["src"], r["dst"]) for r in shared_subset_edges(df, "o", "s", 3).collect()]
    pairs = [(a, b) for a in items for b in items if a < b and len(items[a] & items[b]) >= 3]
    assert union_find(list(items), star) == union_find(list(items), pairs)


def test_cluster_jobs_match_union_find_on_test_tables(spark, sf001):
    import itertools

    import pyarrow.parquet as pq

    from jobgrid.plans.graphs import company_speciality_components, skill_cooccurrence_components

    specs = pq.read_table(f"{sf001}/company_specialities.parquet").to_pylist()
    items: dict = {}
    for r in specs:
        if r["speciality"] is not None:
            items.setdefault(int(r["company_id"]), set()).add(r["speciality"].strip(" ").upper())
    pairs = [(a, b) for a, b in itertools.combinations(sorted(items), 2) if len(items[a] & items[b]) >= 3]
    expected = union_find(list(items), pairs)
    got = company_speciality_components(spark, sf001).collect()
    assert {r["company_id"]: r["component"] for r in got} == expected
    sizes = {}
    for c in expected.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(r["component_size"] == sizes[r["component"]] for r in got)

    skills = pq.read_table(f"{sf001}/job_skills.parquet").to_pylist()
    per_job: dict = {}
    for r in skills:
        per_job.setdefault(r["job_id"], set()).add(r["skill_abr"].strip(" ").upper())
    counts: dict = {}
    for s in per_job.values():
        for a, b in itertools.combinations(sorted(s), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    nodes = sorted({s for v in per_job.values() for s in v})
    expected = union_find(nodes, [p for p, n in counts.items() if n >= 20])
    got = {r["skill"]: r["component"] for r in skill_cooccurrence_components(spark, sf001).collect()}
    assert got == expected


def test_long_path_is_one_component(spark):
    n = 700
    path = spark.createDataFrame([(i * 37 % n, (i + 1) * 37 % n) for i in range(n - 1)], "src long, dst long")
    labels = connected_components(spark.createDataFrame([(i,) for i in range(n)], "id long"), path)
    assert labels.select("component").distinct().count() == 1
