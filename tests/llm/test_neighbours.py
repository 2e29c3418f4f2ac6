from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from jobgrid.llm.neighbours import nearest_neighbours

VECTORS = "vec_id long, embedding array<float>, bucket string"


def test_recall_order_and_odd_vectors(spark):
    random = np.random.default_rng(3)
    matrix = random.normal(size=(3000, 24)).astype(np.float32)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[100:400] = matrix[100]
    rows = [(i, [float(x) for x in v], "") for i, v in enumerate(matrix)]
    odd = [None, [0.0] * 24, [None, *[1.0] * 23], [float("nan")] * 24, [float("inf")] * 24]
    rows += [(10_000 + 10 * i, v, "") for i, v in enumerate(odd)]
    found = nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, k=5).collect()
    exact = matrix.astype(np.float64)
    hits = 0
    for query in range(0, 3000, 10):
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert all(np.isclose(r["score"], exact[query] @ exact[r["vec_id"]], atol=1e-12) for r in own)
        score = (exact[query] * exact).sum(axis=1)
        score[query] = -9
        best = np.lexsort((np.arange(3000), -score))[:5]
        hits += len(set(best) & {r["vec_id"] for r in own})
        if 100 <= query < 400:
            assert [r["vec_id"] for r in own] == best.tolist()
    assert hits / 1500 >= 0.9 and max(r["query_id"] for r in found) < 10_000


def test_few_or_no_candidates(spark):
    some = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 0.1], "")], VECTORS)
    assert [(r["query_id"], r["vec_id"]) for r in nearest_neighbours(some, F.lit(True)).orderBy("query_id").collect()] == [(0, 1), (1, 0)]
    assert nearest_neighbours(some.where("false"), F.lit(True)).count() == 0


def test_small_tables_give_every_neighbour_there_is(spark):
    matrix = np.random.default_rng(5).normal(size=(10, 64))
    rows = [(i, [float(x) for x in v], "") for i, v in enumerate(matrix.astype(np.float32))]
    found = nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.lit(True)).collect()
    scores = matrix.astype(np.float32).astype(np.float64) @ matrix.astype(np.float32).astype(np.float64).T
    for query in range(10):
        own = [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])]
        assert own == [i for i in np.argsort(-scores[query]).tolist() if i != query]
