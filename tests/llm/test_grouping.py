from __future__ import annotations

from jobgrid.llm.grouping import _apart


def test_only_items_in_other_groups_are_compared_again(spark):
    members = spark.createDataFrame([(s, i) for s in (1, 2) for i in (1, 2, 3, 4)] + [(3, 3), (3, 4)], "signature long, id long")
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 1)], "id long, component long")
    assert sorted(tuple(r) for r in _apart(members, groups).collect()) == [(1, 3), (3, 4)]
