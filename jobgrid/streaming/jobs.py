"""Streaming jobs over postings and headcount snapshots arriving as files.

Every job reads its landing folder as a file stream in arrival order
(``max_files_per_trigger`` bounds each micro-batch; one task reads each file, so many
small files spread over the cluster), keeps its progress in a
checkpoint, and maintains a merge-on-read keyed result table
(:class:`~jobgrid.streaming.snapshots.KeyedTable`).  By default a job
processes everything that has arrived and stops (``availableNow``), which
is also how a scheduled run catches up after a stop.

* Counting jobs keep running counts in Spark's state store (one row per
  key, no watermark, so late rows still count) and emit changed keys
  each micro-batch (``update`` mode); the table keeps each key's row
  from the newest batch.
* Latest-version jobs need no streaming state: each micro-batch is
  reduced and merged by the same maximum that defines the latest version,
  which is order-independent and idempotent.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from jobgrid.functions import epoch_to_timestamp, to_integer
from jobgrid.operators.bronze import to_bronze
from jobgrid.operators.common import industry_labels
from jobgrid.operators.current import CURRENT_COLUMNS, current_versions
from jobgrid.operators.headcount import latest_snapshots
from jobgrid.operators.silver import silver_job_postings
from jobgrid.sources.files import csv_reader
from jobgrid.sources.specs import EMPLOYEE_COUNTS, JOB_POSTINGS, SourceSpec
from jobgrid.streaming.snapshots import KeyedTable, latest_batch_per_key


def source_stream(spark: SparkSession, spec: SourceSpec, landing_dir: str, fmt: str = "parquet", max_files_per_trigger: int = 1) -> DataFrame:
    """Bronze rows of ``spec`` arriving as files (``parquet`` or ``csv``) in ``landing_dir``."""
    if fmt == "csv":
        reader = csv_reader(spark, spec, stream=True)
    else:
        reader = spark.readStream.schema(spec.text_schema()).format(fmt)
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return to_bronze(reader.load(landing_dir), spec)


def _run(stream: DataFrame, name: str, checkpoint_dir: str, write_batch, mode: str) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"{name}_{int(time.time() * 1000)}")
        .trigger(availableNow=True)
        .foreachBatch(write_batch)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _result(spark: SparkSession, table: KeyedTable, schema: StructType) -> DataFrame:
    current = table.read(spark)
    if current is None:
        return spark.createDataFrame([], schema)
    return current.select(*schema.fieldNames())


def stream_postings_by_industry(
    spark: SparkSession,
    landing_dir: str,
    company_industries: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Per-industry posting counts kept current as postings arrive.

    ``company_industries`` is the static silver table; each arriving
    posting is joined to it by numeric company ID (inner, fan-out kept).
    """
    postings = silver_job_postings(source_stream(spark, JOB_POSTINGS, landing_dir, fmt, max_files_per_trigger), ("job_id", "company_id"))
    labels = industry_labels(company_industries)
    counts = (
        postings.where(F.col("company_id").isNotNull())
        .join(labels, "company_id")
        .groupBy("industry")
        .agg(F.count("job_id").alias("total_offers"))
    )
    table = KeyedTable(sink_dir, latest_batch_per_key(["industry"]))
    _run(counts, "postings_by_industry", checkpoint_dir, table.as_batch_writer(), "update")
    schema = StructType([StructField("industry", StringType()), StructField("total_offers", LongType())])
    return _result(spark, table, schema)


def stream_hourly_posting_counts(
    spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str, fmt: str = "parquet", max_files_per_trigger: int = 1
) -> DataFrame:
    """Postings per tumbling UTC listing hour; late rows update their hour.

    No watermark is set, so no row is ever dropped for arriving late; the
    state holds one count per hour that has been seen.
    """
    postings = silver_job_postings(source_stream(spark, JOB_POSTINGS, landing_dir, fmt, max_files_per_trigger), ("job_id", "listed_time"))
    counts = (
        postings.where(F.col("listed_time").isNotNull())
        .groupBy(F.window("listed_time", "1 hour").alias("w"))
        .agg(F.count("job_id").alias("postings"))
        .select(F.col("w.start").alias("window_start"), "postings")
    )
    table = KeyedTable(sink_dir, latest_batch_per_key(["window_start"]))
    _run(counts, "hourly_postings", checkpoint_dir, table.as_batch_writer(), "update")
    schema = StructType([StructField("window_start", TimestampNTZType()), StructField("postings", LongType())])
    return _result(spark, table, schema)


def stream_upsert_current_postings(
    spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str, fmt: str = "parquet", max_files_per_trigger: int = 1
) -> DataFrame:
    """Current version of every posting, merged micro-batch by micro-batch."""
    postings = silver_job_postings(
        source_stream(spark, JOB_POSTINGS, landing_dir, fmt, max_files_per_trigger), tuple(CURRENT_COLUMNS) + ("close_time",)
    )
    table = KeyedTable(sink_dir, current_versions)
    _run(postings, "upsert_postings", checkpoint_dir, table.as_batch_writer(), "append")
    return _result(spark, table, silver_job_postings_schema())


def silver_job_postings_schema() -> StructType:
    return StructType(
        [
            StructField("job_id", StringType()),
            StructField("company_id", LongType()),
            StructField("title", StringType()),
            StructField("max_salary", LongType()),
            StructField("formatted_work_type", StringType()),
            StructField("views", LongType()),
            StructField("applies", LongType()),
            StructField("listed_time", TimestampNTZType()),
            StructField("expiry", TimestampNTZType()),
        ]
    )


def stream_latest_headcount(
    spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str, fmt: str = "parquet", max_files_per_trigger: int = 1
) -> DataFrame:
    """Each company's latest headcount, kept current as snapshots arrive.

    ``time_recorded`` is read as Unix epoch seconds.
    """
    raw = source_stream(spark, EMPLOYEE_COUNTS, landing_dir, fmt, max_files_per_trigger)
    snapshots = raw.select(
        to_integer("company_id").alias("company_id"),
        epoch_to_timestamp("time_recorded", "SECOND").alias("time_recorded"),
        "employee_count",
        "follower_count",
    )
    table = KeyedTable(sink_dir, latest_snapshots)
    _run(snapshots, "latest_headcount", checkpoint_dir, table.as_batch_writer(), "append")
    schema = StructType(
        [
            StructField("company_id", LongType()),
            StructField("time_recorded", TimestampNTZType()),
            StructField("employee_count", LongType()),
            StructField("follower_count", LongType()),
        ]
    )
    return _result(spark, table, schema)
