"""Data-quality jobs over the raw postings: rule checks, profiles, duplicates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgrid.functions import clean_title
from jobgrid.operators.common import checkpoint_folder, stored
from jobgrid.operators.keys import KeyColumn, key_counts, summarize_keys
from jobgrid.operators.validation import posting_violations
from jobgrid.sources.files import read_raw_table
from jobgrid.sources.specs import JOB_POSTINGS

# A text that is empty or holds only white space (spaces, tabs, line breaks).
BLANK = r"^\s*$"

def validate_job_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every typing rule broken by the raw postings."""
    return posting_violations(read_raw_table(spark, source_dir, "job_postings"))


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, blank texts and distinct values for every raw posting column.

    The table is unpivoted to ``(column_name, value)`` and counted per
    distinct value first, so each column's distinct count is a plain
    distributed aggregation.
    """
    raw = read_raw_table(spark, source_dir, "job_postings").select(*JOB_POSTINGS.columns)
    long = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), _value_key(c).alias("value")) for c in JOB_POSTINGS.columns])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    per_value = long.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    blank = F.col("value").startswith("=") & F.expr("substring(value, 2)").rlike(BLANK)
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("long").alias("empties"),
        F.count("value").alias("distinct_values"),
    )
    return profile


def _value_key(c: str):
    """A value as a grouping key: short texts as they are, long ones by digest.

    A blank text stays itself so it can still be recognised; the prefixes
    keep a digest from ever equalling a literal value.
    """
    v = F.col(c).cast("string")
    digest = (F.length(v) > 64) & ~v.rlike(BLANK)
    return F.when(digest, F.concat(F.lit("#"), F.sha2(v, 256))).otherwise(F.concat(F.lit("="), v))


def duplicate_postings_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posting IDs on several rows, telling exact repeats from reposted versions."""
    raw = read_raw_table(spark, source_dir, "job_postings").select(*JOB_POSTINGS.columns)
    per_job = raw.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.count("*").alias("rows"),
        F.countDistinct(row_fingerprint(JOB_POSTINGS.columns)).alias("distinct_rows"),
        F.countDistinct("listed_time").alias("distinct_listed_times"),
    )
    return per_job.where(F.col("rows") > 1).withColumn("reposted", F.col("distinct_rows") > 1)


def row_fingerprint(columns) -> "F.Column":
    """SHA-256 of a row's JSON rendering: equal rows (NULL equal to NULL) share it.

    Counting distinct fingerprints instead of distinct rows moves 32 bytes
    per row through the shuffle rather than every long description.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def title_normalization_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw title with its cleaned form and how many rows use it."""
    raw = read_raw_table(spark, source_dir, "job_postings")
    return (
        raw.groupBy(F.col("title").alias("raw_title"))
        .agg(F.count("*").alias("rows"))
        .select("raw_title", clean_title("raw_title").alias("cleaned"), "rows")
    )


# The documented keys between the sources.  A posting's company_name holds the company ID.
SOURCE_KEYS = [
    KeyColumn("companies", "company_id", "company", owner=True, numeric=True),
    KeyColumn("job_postings", "company_name", "company", numeric=True),
    KeyColumn("company_industries", "company_id", "company", numeric=True),
    KeyColumn("company_specialities", "company_id", "company", numeric=True),
    KeyColumn("employee_counts", "company_id", "company", numeric=True),
    KeyColumn("job_postings", "job_id", "posting", owner=True),
    KeyColumn("benefits", "job_id", "posting"),
    KeyColumn("job_industries", "job_id", "posting"),
    KeyColumn("job_skills", "job_id", "posting"),
]


def check_table_keys(spark: SparkSession, source_dir: str, unmatched_path: str | None = None) -> DataFrame:
    """Rows, missing, repeated and unmatched keys of every column that links the eight sources.

    The unmatched keys themselves go to a table at ``unmatched_path``, with
    the number of rows holding each; by default to a new folder below the
    session's checkpoint folder.
    """
    tables = {name: read_raw_table(spark, source_dir, name) for name in {c.table for c in SOURCE_KEYS}}
    counts = stored(key_counts(tables, SOURCE_KEYS))
    unmatched = counts.where("referring AND NOT matched AND key IS NOT NULL").select("table_name", "column_name", "key", "n_rows")
    unmatched.write.parquet(unmatched_path or f"{checkpoint_folder(spark)}/unmatched-keys-{uuid.uuid4()}")
    return summarize_keys(spark, counts, SOURCE_KEYS)
