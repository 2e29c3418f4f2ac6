"""Bronze layer: source rows typed as loaded, one row per input row.

Nothing is filtered or deduplicated.  Integer columns are read as decimal
numbers and rounded half away from zero; every other column keeps its
text exactly.  JSON values are rendered as text the way a JSON scalar
prints (``1586`` and ``1.586e3`` give ``"1586"``, ``7.0`` gives ``"7"``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from jobgrid.functions import to_integer
from jobgrid.sources.files import read_raw_table, read_source_files
from jobgrid.operators.validation import split_postings
from jobgrid.sources.specs import BY_NAME, JOB_POSTINGS, SourceSpec


def to_bronze(rows: DataFrame, spec: SourceSpec) -> DataFrame:
    """Type untyped source rows (text, variant or Parquet scalars) for bronze.

    Values that do not parse must fail the job.  Without ANSI mode Spark
    would turn them into NULL, so such a session is refused.
    """
    if str(rows.sparkSession.conf.get("spark.sql.ansi.enabled")).lower() != "true":
        raise ValueError("set spark.sql.ansi.enabled to true: without it, malformed values would become NULL")
    fields = {f.name: f.dataType for f in rows.schema.fields}
    return rows.select([_typed(F.col(c), fields[c], c in spec.integer_columns).alias(c) for c in spec.columns])


def _typed(c: Column, dtype, integer: bool) -> Column:
    if isinstance(dtype, VariantType):
        if integer:
            return F.variant_get(c, "$", "decimal(38,0)").cast("long")
        # A number in exponent form is a double, whose text would end in ".0".
        number = F.try_variant_get(c, "$", "double")
        digits = number.try_cast("decimal(38,0)")
        whole = (F.schema_of_variant(c) == "DOUBLE") & (digits.cast("double") == number)
        return F.when(whole, digits.cast("string")).otherwise(F.variant_get(c, "$", "string"))
    if integer:
        return to_integer(c)
    if isinstance(dtype, StringType):
        return c
    return c.cast("string")


def load_bronze(spark: SparkSession, path: str, spec: SourceSpec) -> DataFrame:
    """Read and type every file of one source found under ``path``."""
    return to_bronze(read_source_files(spark, path, spec), spec)


def bronze_from_raw(spark: SparkSession, raw_dir: str, name: str, table: str | None = None) -> DataFrame:
    """Bronze rows of a source whose raw rows are kept as Parquet, under its own name or that of ``table``."""
    return to_bronze(read_raw_table(spark, raw_dir, table or name), BY_NAME[name])


def load_postings_with_quarantine(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Typed bronze postings from the CSV files under ``path``, bad rows set aside.

    Rows breaking a typing rule (see :mod:`jobgrid.operators.validation`) are
    appended whole to ``quarantine_path`` with the rules they break; only
    the other rows are typed, so one bad value no longer fails the load.
    """
    good = split_postings(read_source_files(spark, path, JOB_POSTINGS), quarantine_path)
    return to_bronze(good, JOB_POSTINGS)
