"""Repeated passages of raw bytes across a corpus, by prefix-free parsing.

Rolling-hash triggers cut every text into phrases, the same way wherever a
passage stands.  Phrases with equal content are one entry of a dictionary:
what they hold occurs more than once, however often that is.  Only where
different phrases share a trigger are their suffixes brought into order, so
that equal ones become neighbours.  A suffix is known by a fingerprint of
as many bytes as a repeat must have, so its order is that of fingerprints;
equality is all that is asked of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobgrid.llm.textbytes import SLICE_BYTES, rolling_hashes, text_slices
from jobgrid.operators.common import stored

_TRIGGER_BYTES = 40


class Phrases(NamedTuple):
    """Phrases of some texts: their text, first and number of start positions, trigger, content, whether the trigger recurs inside."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    trigger: np.ndarray
    content: np.ndarray
    recurs: np.ndarray


def _pieces(column: pa.Array, reach: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts in slices; a long text in parts that overlap by ``reach - 1`` bytes, each with its place in the text."""
    for first, bounds, data in text_slices(column):
        if len(data) <= 2 * SLICE_BYTES:
            yield first, 0, bounds, data
        else:
            for start in range(0, len(data) - reach + 1, SLICE_BYTES):
                part = data[start : start + SLICE_BYTES + reach - 1]
                yield first, start, np.array([0, len(part)]), part


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in every stretch of ``width``."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def phrases(column: pa.Array, reach: int) -> Iterator[Phrases]:
    """Cuts the start positions of all ``reach``-byte strings into phrases.

    The trigger of a string is the least rolling hash of its
    ``_TRIGGER_BYTES``-byte pieces, so equal strings have equal triggers
    wherever they stand.  A phrase is a run of neighbouring strings with the
    same trigger; every string belongs to exactly one.
    """
    width = reach - _TRIGGER_BYTES + 1
    for first, place, bounds, data in _pieces(column, reach):
        if len(data) < reach:
            continue
        short, whole = rolling_hashes(data, _TRIGGER_BYTES, reach)
        trigger = _least(short, width)
        inside = np.zeros(len(trigger) + 1, np.int8)
        long = bounds[1:] - bounds[:-1] >= reach
        np.add.at(inside, bounds[:-1][long], 1)
        np.add.at(inside, bounds[1:][long] - reach + 1, -1)
        inside = np.cumsum(inside[:-1]).astype(bool)
        new = np.append(True, trigger[1:] != trigger[:-1])
        new[bounds[:-1][long]] = True
        new |= inside & ~np.append(False, inside[:-1])
        starts = np.flatnonzero(new & inside)
        if not len(starts):
            continue
        # A run ends where the next begins or where its text has no more strings.
        position = np.flatnonzero(inside)
        at = np.searchsorted(position, starts)
        length = np.diff(np.append(at, len(position)))
        content = np.add.reduceat(whole[position], at)
        reached = np.arange(width)
        left = short[starts[:, None] + reached].argmin(axis=1) + starts
        ends = starts + length - 1
        right = ends + width - 1 - short[ends[:, None] + reached[::-1]].argmin(axis=1)
        text = np.searchsorted(bounds, starts, "right") - 1
        yield Phrases(first + text, starts - bounds[text] + place, length, trigger[starts], content, left != right)


def _parsed(texts: DataFrame, reach: int) -> DataFrame:
    """The phrases of all texts: doc_id, start, length, trigger, content, recurs."""
    names = ["doc_id", "start", "length", "trigger", "content", "recurs"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in phrases(batch.column(1), reach):
                numbers = [pa.array(a.astype(np.int32)) for a in (p.start, p.length)]
                hashes = [pa.array(a.view(np.int64)) for a in (p.trigger, p.content)]
                found = [batch.column(0).take(pa.array(p.text)), *numbers, *hashes, pa.array(p.recurs)]
                yield pa.RecordBatch.from_arrays(found, names)

    return texts.mapInArrow(parse, "doc_id long, start int, length int, trigger long, content long, recurs boolean")


def _suffixes(texts: DataFrame, reach: int) -> DataFrame:
    """Fingerprints of the first ``reach`` bytes of every suffix that starts in the asked phrases."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, asked in zip(*batch.columns[:3]):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                for phrase in asked.as_py():
                    # Neighbouring phrases overlap in what they read, so each is hashed by itself.
                    start, length = phrase["start"], phrase["length"]
                    (hashes,) = rolling_hashes(data[start : start + length + reach - 1], reach)
                    rows.append((phrase["trigger"], doc_id.as_py(), start, hashes.view(np.int64)))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()))
            columns = zip(*rows) if rows else ([],) * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["trigger", "doc_id", "start", "suffixes"])

    return texts.mapInArrow(write, "trigger long, doc_id long, start int, suffixes array<long>")


def _cut(texts: DataFrame, reach: int) -> DataFrame:
    """Takes the repeated strings out: doc_id, n_bytes, n_removed, n_spans, kept."""
    schema = pa.schema([("doc_id", pa.int64())] + [(n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")] + [("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*batch.columns):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                for phrase in found.as_py() or ():
                    starts = phrase["start"] + np.array(phrase["offsets"] or [0])
                    last = starts + (phrase["length"] if phrase["offsets"] is None else 1) - 1
                    np.add.at(change, starts, 1)
                    np.add.at(change, last + reach, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(np.count_nonzero(gone & ~np.append(False, gone[:-1])))
                rows.append((doc_id.as_py(), len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return texts.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats(documents: DataFrame, reach: int = 200) -> DataFrame:
    """Removes every byte covered by a ``reach``-byte string that also starts elsewhere.

    One row per input row: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs), kept (the remaining bytes; a character may be cut).
    Strings lie within one text, are compared as UTF-8 bytes, and count as
    they are in the input; every occurrence goes, the first one too.  NULL
    counts as empty.  Rows that share a ``doc_id`` should share their text,
    and repeat each other; rows without one may differ.  Other columns are
    ignored.
    """
    # The ID to join on is never NULL: without one, the text names the row.
    text = F.coalesce("text", F.lit(""))
    unnamed = F.xxhash64(text).bitwiseOR(F.lit(-(1 << 63)))
    named = documents.select(F.coalesce("doc_id", unnamed).alias("doc_id"), text.alias("text"), F.col("doc_id").alias("own_id"))
    entry, trigger = Window.partitionBy("trigger", "content"), Window.partitionBy("trigger")
    known = (
        _parsed(named, reach)
        .withColumn("copies", F.count("*").over(entry))
        .withColumn("example", F.row_number().over(entry.orderBy("doc_id", "start")) == 1)
        .withColumn("open", F.max((F.col("copies") == 1) | F.col("recurs")).over(trigger))
        .withColumn("sharing", F.count("*").over(trigger))
        .where((F.col("sharing") > 1) | F.col("recurs"))
    )
    shared = stored(known.select("doc_id", "start", "length", "trigger", F.expr("copies > 1").alias("whole"), F.expr("example AND open").alias("asked")))

    # Both uses read the same columns, so that Spark shuffles the texts once.
    texts = named.repartition("doc_id")
    asked = shared.where("asked").groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "trigger")).alias("asked"))
    equal = Window.partitionBy("trigger", "suffix")
    partly = (
        _suffixes(texts.join(asked, "doc_id").select("doc_id", "text", "asked", "own_id"), reach)
        .repartition("trigger")
        .select("trigger", "doc_id", "start", F.posexplode("suffixes").alias("offset", "suffix"))
        .withColumn("n", F.count("*").over(equal))
        .where("n > 1")
        .groupBy("trigger", "doc_id", "start")
        .agg(F.collect_list("offset").alias("offsets"))
        .select("doc_id", F.struct("start", F.lit(0).alias("length"), "offsets").alias("found"))
    )
    wholly = shared.where("whole").select("doc_id", F.struct("start", "length", F.lit(None).cast("array<int>").alias("offsets")).alias("found"))
    found = wholly.unionByName(partly).groupBy("doc_id").agg(F.collect_list("found").alias("found"))
    return _cut(texts.join(found, "doc_id", "left").select("own_id", "text", "found"), reach)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return without_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
