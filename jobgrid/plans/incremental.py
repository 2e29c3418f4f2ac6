"""Load source files into bronze exactly once each.

Each source has a landing folder.  A file stream over that folder (with
the source's name pattern) remembers in its checkpoint which files it has
already taken; the Parquet file sink records every committed batch in its
own log.  Together they give exactly-once loading across reruns, crashes
and restarts: a rerun with nothing new writes nothing, a restart resumes
at the first uncommitted batch, and a file rewritten under a name already
loaded is not loaded again.

Readers of a table written this way must read it by path
(:func:`read_loaded`), which consults the sink's log and ignores files of
batches that never committed.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobgrid.operators.bronze import to_bronze
from jobgrid.sources.files import csv_reader, json_reader
from jobgrid.sources.specs import SOURCES, SourceSpec

#: Files count however much older than the newest one they are; by default Spark skips those a week older.
ANY_AGE = "36500d"


def raw_stream(spark: SparkSession, spec: SourceSpec, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Untyped rows of the files arriving in ``landing_dir``, as a stream."""
    reader = csv_reader(spark, spec, stream=True) if spec.fmt == "csv" else json_reader(spark, spec, stream=True)
    reader = reader.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def start_load(
    spark: SparkSession,
    spec: SourceSpec,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
    accept: Column | None = None,
) -> StreamingQuery:
    """Start loading new files of ``spec`` into the Parquet table at ``table_path``.

    By default the query takes everything that has arrived and stops
    (``availableNow``); with ``continuous`` it keeps watching the folder.
    Rows that do not meet ``accept``, a condition on the raw text, are left out.
    """
    raw = raw_stream(spark, spec, landing_dir, max_files_per_trigger)
    stream = to_bronze(raw if accept is None else raw.where(accept), spec)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .queryName(f"load_{spec.name}_{int(time.time() * 1000)}")
    )
    writer = writer.trigger(processingTime="1 second") if continuous else writer.trigger(availableNow=True)
    return writer.start()


def load_new_files(
    spark: SparkSession,
    spec: SourceSpec,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Load every file that arrived since the last run, then return."""
    query = start_load(spark, spec, landing_dir, table_path, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_loaded(spark: SparkSession, spec: SourceSpec, table_path: str) -> DataFrame:
    """Committed rows of a table written by :func:`load_new_files`."""
    return spark.read.schema(spec.bronze_schema()).parquet(table_path)


def load_many(spark: SparkSession, loads: list[tuple[SourceSpec, str, str, str]], accept: dict[str, Column] | None = None) -> None:
    """Run several ``(spec, landing_dir, table_path, checkpoint_dir)`` loads concurrently.

    ``accept`` names conditions for the rows of some sources, see :func:`start_load`.

    The loads are independent streams, so they share the cluster instead
    of waiting for each other; the first failure is raised once all have
    stopped.
    """
    queries = [start_load(spark, *load, accept=(accept or {}).get(load[0].name)) for load in loads]
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def load_all_sources(spark: SparkSession, landing_root: str, table_root: str, checkpoint_root: str) -> DataFrame:
    """Load new files of all eight sources; return each table's row count.

    ``landing_root/<source>`` holds the arriving files of each source;
    tables go to ``table_root/<source>`` and progress to
    ``checkpoint_root/<source>``.
    """
    load_many(
        spark,
        [
            (spec, f"{landing_root}/{spec.name}", f"{table_root}/{spec.name}", f"{checkpoint_root}/{spec.name}")
            for spec in SOURCES
        ],
    )
    counts = []
    for spec in SOURCES:
        table_path = f"{table_root}/{spec.name}"
        counts.append(
            read_loaded(spark, spec, table_path).agg(F.count("*").alias("row_count")).select(
                F.lit(spec.name).alias("table_name"), "row_count"
            )
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
