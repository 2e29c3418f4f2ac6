from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from jobgrid.llm.prefix_trie import conversation_turns, left_ends, prefix_trie, range_minima, right_ends

CONVERSATION = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(sequences):
    """Every beginning of every conversation, one at a time."""
    members, nodes = defaultdict(list), {}
    for conv_id, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = sorted(i for i in ids if sequences[i] == node)
        nodes[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(ids),
            sum(len(other) == len(node) + 1 for other in below),
            sum(not any(o[:-1] == other for o in members if o) for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return nodes


def found_trie(sequences):
    rows = prefix_trie(sequences).collect()
    found = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def made_up_sequences(count, random):
    """Conversations of few different short turns, a third of them equal, some without turns."""
    texts = ["hi", "yes", "né", ""]
    sequences = {}
    for conv_id in random.permutation(count).tolist():
        length = 4 if conv_id % 3 == 0 else int(random.integers(0, 7))
        choice = [0, 1, 2, 0] if conv_id % 3 == 0 else random.integers(0, 4, length)
        sequences[conv_id] = tuple((("user", "assistant")[k % 2], texts[i]) for k, i in enumerate(choice))
    return sequences


def as_frame(spark, sequences):
    """With a digest of each turn, as ``conversation_turns`` makes it."""
    rows = [
        (i, [(k, hashlib.sha256(repr(turn).encode()).digest(), len(turn[1].encode())) for k, turn in enumerate(turns)])
        for i, turns in sequences.items()
    ]
    return spark.createDataFrame(rows, "conv_id long, turns array<struct<number int, said binary, bytes int>>")


def test_nodes_equal_those_of_a_plain_trie_however_rows_are_split(spark):
    sequences = made_up_sequences(150, np.random.default_rng(4))
    expected = plain_trie(sequences)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for partitions in ("1", "7", "60"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert found_trie(as_frame(spark, sequences)) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_turns_are_read_in_order_with_odd_rows(spark):
    rows = [
        (1, 1, "assistant", "yes", "x"),
        (1, 0, "user", "hi", "x"),
        (2, None, "user", "hi", "x"),
        (2, 5, "assistant", "yes", "x"),
        (2, 5, "assistant", "yes", "x"),
        (3, 0, None, None, "x"),
        (4, 0, "", "", "x"),
        (5, 1, "b", "2", "x"),
        (5, 1, "b", "1", "x"),
        (5, 1, "a", "3", "x"),
        (None, 0, "user", "hi", "x"),
        (6, 0, "user", "long " * 100_000, "x"),
    ]
    user, yes = ("user", "hi"), ("assistant", "yes")
    sequences = {
        1: (user, yes),
        2: (user, yes, yes),
        3: (("", ""),),
        4: (("", ""),),
        5: (("a", "3"), ("b", "1"), ("b", "2")),
        6: (("user", "long " * 100_000),),
    }
    assert found_trie(conversation_turns(spark.createDataFrame(rows, CONVERSATION))) == plain_trie(sequences)


def test_empty_table(spark):
    assert prefix_trie(conversation_turns(spark.createDataFrame([], CONVERSATION))).count() == 0
    turnless = spark.createDataFrame([(7, [])], as_frame(spark, {}).schema)
    assert found_trie(turnless) == plain_trie({7: ()})


def test_searches_equal_a_walk_along_the_rows():
    random = np.random.default_rng(1)
    for n in (1, 2, 7, 64, 65):
        shared = random.integers(0, 5, n)
        minima = range_minima(shared)
        rows, depths = random.integers(0, n, 50), random.integers(0, 6, 50)
        for row, depth, left, right in zip(rows, depths, left_ends(minima, rows, depths), right_ends(minima, rows, depths)):
            low = high = row
            while low > 0 and shared[low] >= depth:
                low -= 1
            while high + 1 < n and shared[high + 1] >= depth:
                high += 1
            assert (low, high) == (left, right)
