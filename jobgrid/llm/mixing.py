"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a share of all words.  A document's expected number of
copies is its source's target over the source's size: a whole part, and a
fraction that must become one more copy or none.  Fractions are rounded
in pairs: words move at random from one document to the other until one
of the two fractions is 0 or 1, which keeps every expectation and the
source's total.  Each slice of a source leaves one open fraction; these
meet in ever fewer slices, a reduction tree, so the mix misses a target
by less than one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobgrid.operators.common import stored

_ROWS_PER_SLICE = 50_000
_SLICES_MERGED = 64
_RANDOM_BITS = 53


def word_count(text: str) -> Column:
    """Words of a text: runs of characters other than space and 0x09 to 0x0D; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _numbered(df: DataFrame, order: Column) -> DataFrame:
    """Adds ``position``, counted from 0 over all rows in order, with no task reading more than its part."""
    ordered = stored(df.orderBy(order).withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33)
    # One row per partition.
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", before.alias("before"))
    return (
        ordered.withColumn("part", part)
        .join(parts, "part")
        .withColumn("position", F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1))
        .drop("part", "before", "row")
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """``(source, source_size, target)`` from rows with ``source`` and ``size``.

    Sources in code-point order, NULL last, take the weights in turn and
    share the total size by weight.  No target exceeds ``max_repeats`` times
    its source's size; what is cut off is shared again by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("position") % len(weights) + 1).cast("int"))
    sources = stored(
        _numbered(totals, F.asc_nulls_last("source")).select(
            "source", "source_size", weight.alias("weight"), (F.col("source_size") * max_repeats).alias("most")
        )
    )
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level, full = 0.0, -1
    while True:
        # Words per unit of weight, once the sources that are full at the last level take their most.
        is_full = F.col("most") <= F.col("weight") * level
        given, open_weight, now_full = sources.agg(
            F.coalesce(F.sum(F.when(is_full, F.col("most"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(is_full, 1)),
        ).first()
        if now_full == full or not open_weight:
            break
        level, full = (total - given) / open_weight, now_full
    target = F.least(F.col("most").cast("double"), F.col("weight") * level)
    return sources.select("source", "source_size", target.alias("target"))


def _round_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rounds fractions within each run of equal source and slice; the last one of a run stays open.

    Rows: number, source_no, slice, size, fraction, draw.
    """
    names = ("number", "size", "fraction")
    held: list | None = None
    run = None
    for batch in batches:
        done = []
        for number, source_no, piece, size, fraction, draw in zip(*(c.to_pylist() for c in batch.columns)):
            if held is None or run != (source_no, piece) or held[2] in (0.0, 1.0):
                if held:
                    done.append(tuple(held))
                held, run = [number, size, fraction], (source_no, piece)
                continue
            other_number, other_size, other_fraction = held
            up = min((1 - other_fraction) * other_size, fraction * size)
            down = min(other_fraction * other_size, (1 - fraction) * size)
            moved = up if draw * (up + down) < down else -down
            raised, lowered = other_fraction + moved / other_size, fraction - moved / size
            # The one that reached its end is set to it exactly.
            first_ends = (1 - other_fraction) * other_size <= fraction * size if moved > 0 else other_fraction * other_size <= (1 - fraction) * size
            if first_ends:
                done.append((other_number, other_size, 1.0 if moved > 0 else 0.0))
                held = [number, size, min(1.0, max(0.0, lowered))]
            else:
                done.append((number, size, 0.0 if moved > 0 else 1.0))
                held = [other_number, other_size, min(1.0, max(0.0, raised))]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in held], names)


def _draw(seed: int, step: int) -> Column:
    """A number in [0, 1) that depends on the row, the seed and the step only."""
    return F.shiftrightunsigned(F.xxhash64("key", F.lit(seed), F.lit(step)), 64 - _RANDOM_BITS) / float(1 << _RANDOM_BITS)


def mix(
    documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, seed: int = 0
) -> DataFrame:
    """How often each document enters the mix.

    One row per input row: doc_id, size (words), source_size, target (both of
    its source), copies, taken (copies times size).  A document has at most
    ``max_repeats`` copies.  Documents without words are never taken.  The
    same rows and seed give the same mix, whatever the partitioning; of rows
    equal in doc_id, source and size it does not matter which is taken.
    Other columns are ignored.
    """
    sizes = stored(documents.select("doc_id", "source", word_count("text").alias("size")))
    targets = source_targets(sizes, weights, max_repeats)
    expected = F.when(F.col("size") > 0, F.least(F.lit(float(max_repeats)), F.col("target") / F.col("source_size")))
    planned = stored(
        sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("expected", F.coalesce(expected, F.lit(0.0)))
        .select(
            F.monotonically_increasing_id().alias("number"),
            F.xxhash64("doc_id", "source", "size").alias("key"),
            F.xxhash64("source").alias("source_no"),
            *("doc_id", "size", "source_size", "target", "expected"),
        )
    )
    fraction = F.col("expected") - F.floor("expected")
    opened = planned.where(fraction > 0).select("number", "key", "source_no", "size", fraction.alias("fraction"))
    slices = max(1, planned.count() // _ROWS_PER_SLICE)
    rounded = None
    step = 0
    while True:
        level = stored(
            opened.select(
                "number", "source_no", F.pmod("key", F.lit(slices)).alias("slice"), "size", "fraction",
                _draw(seed, step).alias("draw"), "key",
            )
            .repartition("source_no", "slice")
            .sortWithinPartitions("source_no", "slice", "key")
            .drop("key")
            .mapInArrow(_round_pairs, "number long, size long, fraction double")
        )
        whole = F.col("fraction").isin(0.0, 1.0)
        finished = level.where(whole).select("number", F.col("fraction").cast("long").alias("extra"))
        rounded = finished if rounded is None else rounded.unionByName(finished)
        left = planned.select("number", "key", "source_no").join(level.where(~whole), "number")
        step += 1
        if slices == 1:
            last = left.select("number", (_draw(seed, step) < F.col("fraction")).cast("long").alias("extra"))
            rounded = rounded.unionByName(last)
            break
        opened, slices = left, max(1, slices // _SLICES_MERGED)
    copies = (F.floor("expected") + F.coalesce("extra", F.lit(0))).cast("long")
    return (
        planned.join(rounded, "number", "left")
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with the words that the mix takes of each."""
    return mix(spark.read.parquet(f"{source_dir}/documents.parquet"))
