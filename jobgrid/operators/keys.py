"""Checks of the keys that link tables, all of them in one pass.

Every checked column contributes its keys, counted.  Counts of one key then
meet, whatever tables they come from, so a key held by a third of all rows is
one row per column, and each table is read once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyColumn:
    """A column to check.  ``names`` says what its keys stand for; the column that owns these is what others refer to."""

    table: str
    column: str
    names: str
    owner: bool = False
    numeric: bool = False


def _key(column: KeyColumn) -> tuple[Column, Column]:
    """The key as text, and whether it can be matched.

    Numeric keys are compared as whole numbers, so "1586.0" is 1586.  Text
    that is no number stays as it is and matches nothing.
    """
    text = F.col(column.column).cast("string")
    if not column.numeric:
        return text, F.lit(True)
    number = text.try_cast("decimal(38,0)").try_cast("long").cast("string")
    return F.coalesce(number, text), number.isNotNull()


def key_counts(tables: dict[str, DataFrame], columns: list[KeyColumn]) -> DataFrame:
    """One row per checked column and key: table_name, column_name, key, n_rows, referring, matched.

    ``referring`` tells whether the column refers to another one, and
    ``matched`` whether that has the key.  NULL is a key that matches nothing.
    """
    parts = []
    for c in columns:
        key, usable = _key(c)
        rows = tables[c.table].select(key.alias("key"), usable.alias("usable")).groupBy("key", "usable").agg(F.count("*").alias("n_rows"))
        described = {"table_name": c.table, "column_name": c.column, "names": c.names, "referring": not c.owner}
        parts.append(rows.withColumns({name: F.lit(value) for name, value in described.items()}))
    owned = F.max(~F.col("referring") & F.col("usable")).over(Window.partitionBy("names", "key"))
    counts = reduce(DataFrame.unionByName, parts).withColumn("matched", owned & F.col("usable") & F.col("key").isNotNull())
    return counts.select("table_name", "column_name", "key", "n_rows", "referring", "matched")


def summarize_keys(spark: SparkSession, counts: DataFrame, columns: list[KeyColumn]) -> DataFrame:
    """One row per checked column, also for empty tables; unmatched figures are NULL where nothing is referred to."""

    def rows(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("n_rows"))), F.lit(0))

    broken = "key IS NOT NULL AND NOT matched"
    found = counts.groupBy("table_name", "column_name").agg(
        F.sum("n_rows").alias("row_count"),
        rows("key IS NULL").alias("null_keys"),
        F.count("key").alias("distinct_keys"),
        F.count_if(F.expr("key IS NOT NULL AND n_rows > 1")).alias("repeated_keys"),
        rows(broken).alias("unmatched_rows"),
        F.count_if(F.expr(broken)).alias("unmatched_keys"),
    )
    checked = spark.createDataFrame([(c.table, c.column, not c.owner) for c in columns], "table_name string, column_name string, referring boolean")
    figures = ["row_count", "null_keys", "distinct_keys", "repeated_keys", "unmatched_rows", "unmatched_keys"]
    return (
        checked.join(found, ["table_name", "column_name"], "left")
        .fillna(0, figures)
        .select(
            "table_name",
            "column_name",
            *figures[:4],
            *(F.when(F.col("referring"), F.col(c)).alias(c) for c in figures[4:]),
        )
    )
