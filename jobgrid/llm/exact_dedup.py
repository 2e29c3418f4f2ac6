"""Exact duplicates of whole texts through an extendible-hash index on shared files.

Every distinct text has one entry in the index, placed by a 64-bit key.
The directory maps key prefixes to buckets: it doubles until no bucket
holds more entries than allowed, and neighbouring prefixes that fit into
one bucket share it.  The tasks that write the index each own a range of
buckets; texts whose keys collide are chained there side by side.

Copies are compared byte by byte where they are grouped.  Spark combines
them before they are shuffled, so a text held by a third of all documents
costs each task one row.  Only DataFrame operations are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgrid.operators.common import stored


def _body(text: str) -> Column:
    """The text with A-Z in lower case and every other character as it is; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _cell(depth: int) -> Column:
    """The first ``depth`` bits of the key."""
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


def _directory(entries: DataFrame, bucket_entries: int) -> tuple[DataFrame, int]:
    """``(cell, bucket)`` for every prefix in use, and the directory's depth in bits.

    A bucket is named by its lowest prefix.  Entries of one key cannot be
    split, so a bucket of a single key may exceed ``bucket_entries``.
    """
    depth = max(0, (entries.count() // bucket_entries).bit_length())
    while True:
        cells = entries.groupBy(_cell(depth).alias("cell")).agg(
            F.count("*").alias("n"), (F.min("key") < F.max("key")).alias("divisible")
        )
        overfull = cells.where((F.col("n") > bucket_entries) & F.col("divisible")).limit(1).count()
        if not overfull or depth == 63:
            break
        depth += 1
    levels = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level")).withColumn(
        "low", F.expr(f"shiftleft(shiftrightunsigned(cell, {depth} - level), {depth} - level)")
    )
    fitting = levels.groupBy("level", "low").agg(F.sum("n").alias("held"))
    buckets = (
        levels.join(fitting, ["level", "low"])
        .where((F.col("held") <= bucket_entries) | (F.col("level") == depth))
        .groupBy("cell")
        .agg(F.min_by("low", "level").alias("bucket"))
    )
    return buckets, depth


def build_index(documents: DataFrame, bucket_entries: int = 1_000_000) -> DataFrame:
    """The index of all distinct texts: bucket, key, text_sha256, keep_id, group_size.

    ``keep_id`` is the largest ``doc_id`` holding the text.  The result is
    a table in the checkpoint folder, sorted by bucket and key.
    """
    texts = documents.select("doc_id", _body("text").alias("body"))
    entries = stored(
        texts.groupBy(F.xxhash64("body").alias("key"), "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    buckets, depth = _directory(entries, bucket_entries)
    return stored(
        entries.withColumn("cell", _cell(depth))
        .join(buckets, "cell")
        .drop("cell")
        .repartitionByRange("bucket", "key")
        .sortWithinPartitions("bucket", "key", "text_sha256")
    )


def mark_duplicates(documents: DataFrame, bucket_entries: int = 1_000_000) -> DataFrame:
    """Looks every document up in the index of its texts.

    One row per input row: doc_id, keep_id (the document that stays),
    group_size, kept, text_sha256 (of the lower-cased text).  NULL and empty
    texts are copies of each other.  A repeated ``doc_id`` with the same text
    counts as often as it occurs, and each of its rows may be kept.  A row
    without a ``doc_id`` is kept only if no copy has one.  Other columns are
    ignored; an empty table gives an empty result.
    """
    index = build_index(documents, bucket_entries)
    found = documents.select("doc_id", _body("text").alias("body")).select(
        "doc_id", F.xxhash64("body").alias("key"), F.sha2("body", 256).alias("text_sha256")
    )
    return found.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which copy stays."""
    return mark_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
