"""Ranked search against scores computed document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from jobgrid.operators.search import _counted, build_index, search

WORD = re.compile(r"[^\W_]+")


def words(text):
    return [w.lower() for w in WORD.findall(text or "")]


def plain_search(rows, searches, k):
    """Rows are (job_id, title, description)."""
    docs = sorted(set(rows), key=lambda r: [(x is not None, (x or "").encode()) for x in r])
    held = [Counter(words(title) + words(description)) for _, title, description in docs]
    mean = sum(sum(h.values()) for h in held) / max(1, len(docs))
    found = []
    for text in searches:
        scored = []
        for i, h in enumerate(held):
            own = [w for w in sorted(set(words(text))) if h[w]]
            score = 0.0
            for w in own:
                n = sum(w in other for other in held)
                damping = 1.2 * (0.25 + 0.75 * sum(h.values()) / mean)
                score += math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * h[w] * 2.2 / (h[w] + damping)
            if own:
                scored.append((-round(score, 6), i))
        found += [(text, rank, *docs[i][:2], -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return found


def close(found, expected):
    """Equal but for the last decimal of a score."""
    assert len(found) == len(expected)
    for a, b in zip(sorted(found, key=lambda r: r[:2]), sorted(expected, key=lambda r: r[:2])):
        assert tuple(a[:4]) == tuple(b[:4]) and abs(a[4] - b[4]) < 2e-6


def test_scores_ties_and_odd_rows(spark, scratch_dir):
    rng = random.Random(3)
    vocabulary = ["Data", "data", "ÉCOLE", "école", "nurse", "x1", "42", "the"]
    rows = [(str(rng.randrange(30)), " ".join(rng.choices(vocabulary, k=2)), " - ".join(rng.choices(vocabulary, k=rng.randrange(8)))) for _ in range(80)]
    rows += rows[:20] + [(None, "nurse", None), ("7", None, "nurse"), ("7", None, None), ("8", "", "..."), ("9", "nurse", "the " * 9000)]
    # Equal scores for many postings: their order follows ID, title and description.
    rows += [(str(i), "same title", f"same text {'ab'[i % 2]}") for i in range(40)]
    df = spark.createDataFrame(rows, "job_id string, title string, description string")
    build_index(df, ["job_id", "title"], ["title", "description"], f"{scratch_dir}/index")
    searches = ["data École", "NURSE nurse", "same", "absent", "?!", "the 42 x1"]
    found = search(spark, f"{scratch_dir}/index", searches, 12).select("search", "rank", "job_id", "title", "score").collect()
    close(found, plain_search(rows, searches, 12))


def test_a_search_reads_only_its_words(spark, scratch_dir):
    df = spark.createDataFrame([("1", "nurse"), ("2", "cook")], "job_id string, title string")
    build_index(df, ["job_id"], ["title"], f"{scratch_dir}/index")
    found = search(spark, f"{scratch_dir}/index", ["cook"], 5)
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,cook)]" in found._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert [r["job_id"] for r in found.collect()] == ["2"]


def test_words_are_counted_where_their_document_is(spark):
    rows = [(1, ["b", "a", "b", "é", "b"]), (2, []), (3, ["a"]), (4, ["the"] * 9000)]
    counted = _counted(spark.createDataFrame(rows, "document long, words array<string>"))
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()
    found = {r["document"]: (r["length"], {c["word"]: c["times"] for c in r["counts"] or []}) for r in counted.collect()}
    assert found == {i: (len(held), dict(Counter(held))) for i, held in rows}


def test_empty_table(spark, scratch_dir):
    df = spark.createDataFrame([], "job_id string, title string").where(F.lit(True))
    build_index(df, ["job_id"], ["title"], f"{scratch_dir}/index")
    assert search(spark, f"{scratch_dir}/index", ["cook"], 5).count() == 0
