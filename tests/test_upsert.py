"""Merging postings into the current table: repeat- and order-independent."""

from __future__ import annotations

from jobgrid.operators.bronze import to_bronze
from jobgrid.operators.current import CURRENT_COLUMNS, current_versions, upsert_current
from jobgrid.operators.silver import silver_job_postings
from jobgrid.sources.specs import JOB_POSTINGS
from tests.compare import assert_same_rows


def postings(spark, rows):
    full = []
    for job_id, listed, views, applies in rows:
        r = dict.fromkeys(JOB_POSTINGS.columns)
        r.update(job_id=job_id, listed_time=listed, views=views, applies=applies, title="t")
        full.append(tuple(r[c] for c in JOB_POSTINGS.columns))
    raw = spark.createDataFrame(full, ", ".join(f"{c} string" for c in JOB_POSTINGS.columns))
    return silver_job_postings(to_bronze(raw, JOB_POSTINGS))


# Made-up versions: reposts, a tie on time broken by views (NULL lowest), a NULL id.
A = [("1", "1000", "5", None), ("2", "1000", None, "1"), (None, "9", "1", "1")]
B = [("1", "2000", "1", None), ("2", "1000", "3", None), ("3", None, None, None)]
C = [("1", "1500", "99", "9"), ("3", "10", None, None)]


def test_batches_in_any_order_and_repeated(spark, scratch_dir):
    everything = postings(spark, A + B + C)
    expected = current_versions(everything).select(*CURRENT_COLUMNS).collect()
    for k, order in enumerate([(A, B, C), (C, B, A), (B, A, C, C, A)]):
        path = f"{scratch_dir}/current{k}"
        for batch in order:
            result = upsert_current(spark, path, postings(spark, batch))
        assert_same_rows(result.collect(), expected, f"order {k}")
    views = {r["job_id"]: (r["views"], str(r["listed_time"])) for r in expected}
    assert set(views) == {"1", "2", "3"}
    assert views["2"][0] == 3


def test_keyed_table_compaction_and_replay(spark, scratch_dir):
    from jobgrid.streaming.snapshots import KeyedTable, latest_batch_per_key

    table = KeyedTable(f"{scratch_dir}/counts", latest_batch_per_key(["k"]), compact_every=2)
    batches = [[("a", 1), (None, 1)], [("a", 2), ("b", 1)], [("c", 5)], [("b", 7), (None, 3)], [("a", 9)]]
    for i, rows in enumerate(batches):
        table.write_batch(spark.createDataFrame(rows, "k string, n bigint"), i)
    table.write_batch(spark.createDataFrame(batches[3], "k string, n bigint"), 3)  # a replayed batch
    got = {r["k"]: r["n"] for r in table.read(spark).collect()}
    assert got == {"a": 9, "b": 7, "c": 5, None: 3}
    import os

    assert sorted(os.listdir(f"{scratch_dir}/counts/delta")) == ["b=2", "b=3", "b=4"]
    assert sorted(os.listdir(f"{scratch_dir}/counts/base")) == ["v=1", "v=3"]


def test_batch_numbers_continue_after_folding(spark, scratch_dir):
    from jobgrid.streaming.snapshots import KeyedTable, latest_batch_per_key

    table = KeyedTable(f"{scratch_dir}/t", latest_batch_per_key(["k"]), compact_every=2)
    for n in range(5):
        table.write_batch(spark.createDataFrame([("k", n)], "k string, n bigint"), table.next_batch_id(spark))
    assert table.next_batch_id(spark) == 5
    assert [tuple(r) for r in table.read(spark).select("k", "n").collect()] == [("k", 4)]


def test_a_reader_opened_before_a_compaction_finishes(spark, scratch_dir):
    from jobgrid.streaming.snapshots import KeyedTable, latest_batch_per_key

    table = KeyedTable(f"{scratch_dir}/counts", latest_batch_per_key(["k"]), compact_every=2)
    for i in range(3):
        table.write_batch(spark.createDataFrame([("a", i)], "k string, n bigint"), i)
    opened = table.read(spark)
    table.write_batch(spark.createDataFrame([("a", 3)], "k string, n bigint"), 3)
    assert [r["n"] for r in opened.collect()] == [2]
