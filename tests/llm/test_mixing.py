from __future__ import annotations

import random
import re

import pytest

from jobgrid.llm.mixing import mix


def filled(sizes, weights=(5, 2, 1), most=3):
    """Targets by giving out the total again and again until no source is above its most."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        share = {s: most * sizes[s] if s in full else left * weight[s] / sum(weight[o] for o in names if o not in full) for s in names}
        above = {s for s in names if share[s] > most * sizes[s]}
        if not above:
            return share
        full |= above


def test_sources_meet_their_targets(spark, documents):
    draw = random.Random(1)
    sources = ["b", "a", None, "é", "Z", "small"]
    rows = [(i, " ".join(["w"] * draw.randint(0, 60)), draw.choices(sources, [50, 9, 9, 5, 5, 1])[0]) for i in range(3000)]
    rows += [(3000, None, "a"), (3001, " x\ty", "none"), (5, rows[5][1], rows[5][2])]
    found = mix(documents(rows)).collect()
    assert len(found) == len(rows)
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    sizes, taken = {}, {}
    for i, t, s in rows:
        sizes[s] = sizes.get(s, 0) + words[i]
    source = {i: s for i, _, s in rows}
    targets = filled(sizes)
    for r in found:
        s = source[r["doc_id"]]
        assert r["size"] == words[r["doc_id"]] and r["source_size"] == sizes[s]
        assert r["target"] == pytest.approx(targets[s]) and r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        taken[s] = taken.get(s, 0) + r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    again = mix(documents(rows).repartition(7)).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))


def test_tables_without_words(spark, documents):
    assert mix(documents([])).count() == 0
    assert [r["taken"] for r in mix(documents([(1, None, None), (2, " ", "a")])).collect()] == [0, 0]
