"""As-of join against a brute-force scan of every observation."""

from __future__ import annotations

import datetime as dt
import random

from jobgrid.operators.asof import asof_latest


def test_asof_matches_brute_force(spark):
    rng = random.Random(9)
    base = dt.datetime(2024, 1, 1)
    # Made-up observations and events over a few keys and days, with equal times.
    obs = [(rng.choice([1, 2, 3]), base + dt.timedelta(hours=rng.randrange(0, 120)), rng.randrange(50)) for _ in range(60)]
    obs += [(1, base + dt.timedelta(hours=5), 7), (1, base + dt.timedelta(hours=5), 9)]
    events = [(i, rng.choice([1, 2, 3, 4]), base + dt.timedelta(hours=rng.randrange(0, 130))) for i in range(200)]
    events += [(900, 1, base + dt.timedelta(hours=5)), (900, 1, base + dt.timedelta(hours=5))]
    o = spark.createDataFrame(obs, "k bigint, t timestamp_ntz, v bigint")
    e = spark.createDataFrame(events, "id bigint, k bigint, at timestamp_ntz")
    got = [(r["id"], r["asof_time"], r["asof_value"]) for r in asof_latest(e, o, "k", "at", "t", "v").collect()]
    expected = []
    for i, k, at in events:
        cands = [(t, v) for kk, t, v in obs if kk == k and t <= at]
        best = max(cands) if cands else (None, None)
        expected.append((i, best[0], best[1]))
    assert sorted(got, key=repr) == sorted(expected, key=repr)
