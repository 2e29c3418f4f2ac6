"""The trie of all beginnings that conversations share, with what sharing them saves.

Conversations are sorted by their turns, so the members of every node, the
conversations that begin alike, stand next to each other.  Each row knows how
many turns it shares with the row before.  A node of depth d then reaches as
far, to either side, as these numbers stay at d or more; a table of minima
over runs of 1, 2, 4, ... rows lets every node search both ends on its own,
all at once and without a stack.  All figures of a node are sums over its
rows.

Each Spark partition of the sorted rows is searched by itself.  A node may go
on in the next partitions, where a very common beginning fills many of them.
Such a node is named by the first partition border that it crosses, and the
sums of its pieces are added up; all other nodes are finished where they are.
Only three numbers a partition pass through the Spark driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobgrid.operators.common import materialize, stored

NO_CONVERSATIONS = hashlib.sha256(b"").hexdigest()
#: A node or a piece of one.  ``border`` and ``parent_border`` name nodes that cross a border, with their depth.
PIECE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends string, border long, parent_border long, block long"
)
PIECE_NAMES = [field.split()[0] for field in PIECE.split(", ")]


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: each conversation's turns in order, as a digest of role and text with the text's UTF-8 bytes.

    Turns are ordered by ``turn``, NULL first, then role and text; repeated
    rows are turns of their own; NULL roles and texts are empty.  Rows without
    a ``conv_id`` belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    numbered = conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    numbered = numbered.withColumn("number", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))
    said = F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    turn = F.struct("number", said.alias("said"), F.octet_length("text").alias("bytes"))
    return numbered.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def shared_turns(a: Column, b: Column) -> Column:
    """How many elements two arrays have in common from the start."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differ > 0, differ - 1).otherwise(F.size(a))


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """For each k the minima of all runs of 2 ** k values, by where the run starts."""
    table = [values]
    while 2 ** len(table) <= len(values):
        last, half = table[-1], 2 ** (len(table) - 1)
        table.append(np.minimum(last[:-half], last[half:]))
    return table


def _minimum_at(level: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The run's minimum, and less than any depth where the run would leave the table."""
    inside = (at >= 0) & (at < len(level))
    return np.where(inside, level[np.where(inside, at, 0)], -2)


def left_ends(minima: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """The first row that ``rows`` share ``depths`` turns with; value i of the table is what rows i - 1 and i share."""
    ends = rows.copy()
    for k in reversed(range(len(minima))):
        ends -= np.where((ends >= 2**k) & (_minimum_at(minima[k], ends - 2**k + 1) >= depths), 2**k, 0)
    return ends


def right_ends(minima: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """The last row that ``rows`` share ``depths`` turns with."""
    ends = rows.copy()
    for k in reversed(range(len(minima))):
        ends += np.where(_minimum_at(minima[k], ends + 1) >= depths, 2**k, 0)
    return ends


def _lowest(minima: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The minimum from ``first`` to ``last``: of the two longest runs that begin or end there."""
    level = np.frexp((last - first + 1).astype(float))[1] - 1
    found = np.empty(len(first), minima[0].dtype)
    for k in np.unique(level):
        own = level == k
        found[own] = np.minimum(minima[k][first[own]], minima[k][last[own] - 2**k + 1])
    return found


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _block_nodes(ids: np.ndarray, lengths: np.ndarray, said: np.ndarray, sizes: np.ndarray, block: int, borders: np.ndarray) -> pa.RecordBatch:
    """The nodes of one partition's sorted rows.

    ``said`` and ``sizes`` hold all turns one after another.  Row b of
    ``borders`` tells what block b shares with the last row before it, and
    what all of its rows share.
    """
    n, begins = len(ids), _sums(lengths)
    before = borders[block, 0]
    after = borders[block + 1, 0] if block + 1 < len(borders) else -1

    # What each row shares with the one before it: up to the first turn that differs.
    common = np.minimum(lengths[1:], lengths[:-1])
    starts = _sums(common)
    step = np.arange(starts[-1]) - np.repeat(starts[:-1], common)
    differ = (said[np.repeat(begins[1:n], common) + step] != said[np.repeat(begins[: n - 1], common) + step]).any(1)
    places = np.append(np.where(differ, step, np.iinfo(np.int64).max), np.iinfo(np.int64).max)
    shared = np.append(before, np.minimum(common, np.minimum.reduceat(places, starts[:-1])))
    minima = range_minima(shared)

    # Nodes that a row begins: all deeper than what it shares.  The first row also stands for those begun in earlier blocks.
    lowest_new = np.append(0, shared[1:] + 1)
    new = lengths + 1 - lowest_new
    firsts = _sums(new)
    rows = np.repeat(np.arange(n), new)
    depths = np.arange(firsts[-1]) - np.repeat(firsts[:-1], new) + np.repeat(lowest_new, new)
    last = right_ends(minima, rows, depths)
    from_before, goes_on = (rows == 0) & (depths <= before), (last == n - 1) & (depths <= after)

    upper = left_ends(minima, rows, depths - 1)
    parents = np.where(depths > 0, firsts[upper] + depths - 1 - lowest_new[upper], -1)
    children = np.bincount(parents[(depths > 0) & ~from_before], minlength=len(rows))

    bytes_until = _sums(sizes)
    shared_bytes = bytes_until[begins[:-1] + np.maximum(shared, 0)] - bytes_until[begins[:-1]]
    above = bytes_until[begins[rows] + np.maximum(depths - 1, 0)] - bytes_until[begins[rows]]
    total = _sums(shared_bytes)
    saved = total[last + 1] - total[rows + 1] - (last - rows) * above + np.where(from_before, shared_bytes[rows] - above, 0)

    leaves = _sums(np.append(shared[1:], after) < lengths)
    smallest = _lowest(range_minima(ids), rows, last)

    # A node crossing borders is named by the first: borders are searched like rows.
    links = np.append(-1, borders[:-1].min(1))
    name = left_ends(range_minima(links), np.full(len(rows), block), depths)
    border = np.where(from_before, name, np.where(goes_on, block + 1, -1))

    repeats = np.append(False, (shared[1:] == lengths[1:]) & (lengths[1:] == lengths[:-1]))
    run_ends = np.append(np.flatnonzero(~repeats)[1:], n)
    run_end = dict(zip(np.flatnonzero(~repeats).tolist(), run_ends.tolist()))
    ends = []
    for row, own, crosses in zip(rows.tolist(), (depths == lengths[rows]).tolist(), (border >= 0).tolist()):
        members = ",".join(map(str, ids[row : run_end[row]].tolist())) if own else ""
        ends.append(members if crosses else hashlib.sha256(members.encode()).hexdigest() if own else NO_CONVERSATIONS)

    has_parent, parent_border = depths > 0, border[parents]
    columns = [
        pa.array(smallest),
        pa.array(depths),
        pa.array(smallest[parents], mask=~has_parent | (parent_border >= 0)),
        pa.array(last - rows + 1),
        pa.array(children),
        pa.array(leaves[last + 1] - leaves[rows]),
        pa.array(saved),
        pa.array(ends, pa.string()),
        pa.array(border, mask=border < 0),
        pa.array(parent_border, mask=~has_parent | (parent_border < 0)),
        pa.array(np.full(len(rows), block)),
    ]
    return pa.RecordBatch.from_arrays([c if pa.types.is_string(c.type) else c.cast(pa.int64()) for c in columns], names=PIECE_NAMES)


def _digest_members(pieces: DataFrame) -> DataFrame:
    """``(border, depth, ends_sha256)`` of the member IDs that pieces list, in order, read as a stream."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"border": node[0], "depth": node[1], "ends_sha256": state.hexdigest()}])

        for batch in batches:
            for border, depth, ends in zip(*(batch[c].to_pylist() for c in ("border", "depth", "ends"))):
                if node == (border, depth):
                    state.update(b",")
                else:
                    if node:
                        yield done()
                    node, state = (border, depth), hashlib.sha256()
                state.update(ends.encode())
        if node:
            yield done()

    listed = pieces.where("ends != ''").select("border", "depth", "block", "ends")
    ordered = listed.repartition("border", "depth").sortWithinPartitions("border", "depth", "block")
    return ordered.select("border", "depth", "ends").mapInArrow(digest, "border long, depth long, ends_sha256 string")


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """A row for every distinct beginning of the conversations ``(conv_id, turns)``, as from ``conversation_turns``.

    conv_id is the smallest member and names the node together with depth;
    parent_conv_id names its parent at depth - 1.  n_convs counts members,
    n_children the nodes one turn deeper, n_leaves those below without
    children; saved_tokens are the UTF-8 bytes of text that need not be
    processed again if every turn is processed once a node; ends_sha256 is
    the digest of the members that end here, in ascending order.  IDs are
    distinct.  A conversation may have no turns.  An empty table gives an
    empty result.
    """
    keys = sequences.select("conv_id", F.col("turns.said").alias("said"), F.col("turns.bytes").alias("bytes"))
    ordered = keys.repartitionByRange("said", "conv_id").sortWithinPartitions("said", "conv_id")
    ordered = materialize(ordered.withColumn("part", F.spark_partition_id()))

    # One row a partition: what its first row shares with the last of the partition before, and with its own last row.
    edges = ordered.groupBy("part").agg(F.min(F.struct("said", "conv_id")).alias("first"), F.max(F.struct("said", "conv_id")).alias("last"))
    previous = F.lag("last.said").over(Window.orderBy("part"))
    found = edges.select(
        "part",
        F.when(previous.isNull(), -1).otherwise(shared_turns(previous, F.col("first.said"))).alias("before"),
        shared_turns(F.col("first.said"), F.col("last.said")).alias("within"),
    ).collect()
    blocks = {row["part"]: i for i, row in enumerate(sorted(found))}
    borders = np.array([(row["before"], row["within"]) for row in sorted(found)], np.int64)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        said, sizes = (rows[c].combine_chunks() for c in ("said", "bytes"))
        digests = np.frombuffer(b"".join(said.flatten().to_pylist()), np.uint64).reshape(-1, 4)
        lengths = np.diff(np.asarray(said.offsets)).astype(np.int64)
        ids = rows["conv_id"].to_numpy()
        yield _block_nodes(ids, lengths, digests, sizes.flatten().to_numpy(), blocks[rows["part"][0].as_py()], borders)

    pieces = stored(ordered.mapInArrow(nodes, PIECE))
    crossing = pieces.where("border IS NOT NULL")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    added_up = crossing.groupBy("border", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_border").alias("parent_border"), *(F.sum(c).alias(c) for c in sums)
    )
    added_up = stored(added_up.join(_digest_members(crossing), ["border", "depth"], "left").fillna(NO_CONVERSATIONS, "ends_sha256"))

    finished = pieces.where("border IS NULL").withColumnRenamed("ends", "ends_sha256").drop("border", "block")
    every = finished.unionByName(added_up.drop("border"), allowMissingColumns=True)
    # At most the longest conversation's turns for each partition border.
    upper = added_up.select(F.col("border").alias("parent_border"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    return every.join(upper, ["parent_border", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *sums, "ends_sha256"
    )
