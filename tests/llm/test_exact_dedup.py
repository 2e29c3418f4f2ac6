from __future__ import annotations

import hashlib
from collections import defaultdict

from jobgrid.llm.exact_dedup import build_index, mark_duplicates

TEXTS = ["Abc", "aBC", "abc ", "", None, "ÄB", "äb", "Äb", "x" * 50_000, "X" * 50_000, "Abc"]


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_groups_equal_texts_and_keeps_the_largest_id(spark, documents):
    rows = [(i, t, None) for i, t in enumerate(TEXTS)]
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[lowered(t)].append(i)
    expected = {
        (i, max(g), len(g), i == max(g), hashlib.sha256(text.encode()).hexdigest()) for text, g in groups.items() for i in g
    }
    # One entry per bucket makes the directory double often.
    for bucket_entries in (1, 1_000_000):
        found = mark_duplicates(documents(rows), bucket_entries).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(rows)


def test_buckets_hold_no_more_than_allowed_and_own_separate_ranges(spark, documents):
    index = build_index(documents([(i, f"text {i}", None) for i in range(300)]), 10).collect()
    buckets = defaultdict(list)
    for row in index:
        buckets[row["bucket"]].append(row["key"] % (1 << 64))
    assert len(index) == 300 and max(map(len, buckets.values())) <= 10
    ranges = sorted((min(k), max(k)) for k in buckets.values())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_empty_table(spark, documents):
    assert mark_duplicates(documents([])).count() == 0


def test_rows_without_an_id_go_before_others(spark, documents):
    rows = [(None, "a", None), (3, "A", None), (None, "b", None), (None, "B", None)]
    found = [(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in mark_duplicates(documents(rows)).collect()]
    assert sorted(found, key=str) == sorted([(None, 3, 2, False), (3, 3, 2, True), (None, None, 2, True), (None, None, 2, True)], key=str)
