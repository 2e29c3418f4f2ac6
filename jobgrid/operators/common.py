"""Reusable relational building blocks used by several jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobgrid.functions import label_key, to_integer


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (give descending orders).

    A ``row_number() == 1`` filter lets Spark run a per-partition group
    limit before the shuffle, so only each partition's best candidates
    move.  Pass enough ordering columns to make ties deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def industry_labels(company_industries: DataFrame, normalise: bool = False) -> DataFrame:
    """``(company_id bigint, industry)`` from company-side rows.

    With ``normalise`` labels are trimmed and upper-cased and NULL labels
    dropped (for analyses that merge label variants); otherwise the
    silver label is kept as is.
    """
    ci = company_industries.select(to_integer("company_id").alias("company_id"), "industry")
    if normalise:
        ci = ci.select("company_id", label_key("industry").alias("industry")).where(
            F.col("industry").isNotNull()
        )
    return ci


def company_sizes(companies: DataFrame) -> DataFrame:
    """``(company_id bigint, company_size)`` for companies with a known size."""
    return companies.select(to_integer("company_id").alias("company_id"), "company_size").where(
        F.col("company_size").isNotNull()
    )


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true."""
    return F.count(F.when(cond, F.lit(1)))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank", dense: bool = False) -> DataFrame:
    """Rows ranked within each group, keeping ranks up to ``k``."""
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.dense_rank() if dense else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= k)


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, which all executors share.

    Where none is set (``spark.checkpoint.dir``), one is placed in the
    warehouse, which is shared as well.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers, in the checkpoint folder.

    The lineage is cut, and the rows survive a lost executor.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like ``materialize``, as a Parquet table, so that readers scan only the columns they use."""
    spark = df.sparkSession
    path = f"{checkpoint_folder(spark)}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
