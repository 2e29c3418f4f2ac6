"""Readers for the source files and for Parquet copies of the raw tables.

CSV and JSON readers fail the whole job on malformed input (``FAILFAST``)
rather than dropping or padding rows.  A multi-line CSV or an outer JSON
array cannot be split inside a file, so a large source should arrive as
many files; each file becomes at least one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobgrid.sources.specs import SourceSpec

# CSV conventions of the sources: one header line (skipped, not matched),
# double quotes around fields that hold commas, quotes or newlines, a
# doubled quote inside a quoted field, an unquoted empty field or \N for
# NULL, and a quoted empty field for the empty string.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\\N",
    "mode": "FAILFAST",
}

# JSON sources hold one outer array per file; each element becomes a row.
JSON_OPTIONS = {"multiLine": "true", "mode": "FAILFAST"}


def csv_reader(spark: SparkSession, spec: SourceSpec, *, stream: bool = False):
    """A (stream) reader for ``spec``'s CSV files with every field as text."""
    reader = spark.readStream if stream else spark.read
    return (
        reader.schema(spec.text_schema())
        .options(**CSV_OPTIONS)
        .option("pathGlobFilter", spec.file_glob)
        .format("csv")
    )


def json_reader(spark: SparkSession, spec: SourceSpec, *, stream: bool = False):
    """A (stream) reader for ``spec``'s JSON-array files, each key as a variant."""
    reader = spark.readStream if stream else spark.read
    return (
        reader.schema(spec.variant_schema())
        .options(**JSON_OPTIONS)
        .option("pathGlobFilter", spec.file_glob)
        .format("json")
    )


def read_source_files(spark: SparkSession, path: str, spec: SourceSpec) -> DataFrame:
    """Untyped rows of every file of ``spec`` under ``path``.

    CSV gives text columns; JSON gives variant columns.  Pass the result
    to :func:`jobgrid.operators.bronze.to_bronze` for the typed table.
    """
    reader = csv_reader(spark, spec) if spec.fmt == "csv" else json_reader(spark, spec)
    return reader.load(path)


def read_raw_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A raw source table kept as Parquet (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
