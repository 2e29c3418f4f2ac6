"""Clusters of skills and of companies found as graph components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgrid.functions import label_key, to_integer
from jobgrid.operators.graph import connected_components, with_component_size
from jobgrid.plans.skills import job_skill_pairs, skill_pairs
from jobgrid.plans.tables import SourceTables


def skill_cooccurrence_components(spark: SparkSession, source_dir: str, min_jobs: int = 20) -> DataFrame:
    """Skills linked when at least ``min_jobs`` postings request both, grouped into components."""
    skills = SourceTables(spark, source_dir).skills()
    nodes = job_skill_pairs(skills).select(F.col("skill").alias("id")).distinct()
    edges = skill_pairs(skills).where(F.col("jobs") >= min_jobs).select(
        F.col("skill_a").alias("src"), F.col("skill_b").alias("dst")
    )
    labels = with_component_size(connected_components(nodes, edges))
    return labels.select(F.col("id").alias("skill"), "component", "component_size")


def shared_subset_edges(items: DataFrame, owner: str, item: str, k: int) -> DataFrame:
    """Edges linking owners that share at least ``k`` distinct items.

    Two owners share ``k`` items exactly when they share some ``k``-item
    subset.  Each owner lists its ``k``-subsets (self-joins on the owner,
    so the work is bounded by each owner's own item count); every owner
    of a subset is then linked to that subset's smallest owner.  That star
    connects the same owners as the full clique would, without ever
    forming all pairs of a popular subset.
    """
    base = items.select(F.col(owner).alias("o"), F.col(item).alias("i0")).distinct()
    subsets = base
    for j in range(1, k):
        nxt = base.select("o", F.col("i0").alias(f"i{j}"))
        subsets = subsets.join(nxt, "o").where(F.col(f"i{j}") > F.col(f"i{j - 1}"))
    key = F.sha2(F.concat_ws("\u0001", *[F.col(f"i{j}") for j in range(k)]), 256)
    keyed = subsets.select("o", key.alias("subset"))
    hub = keyed.groupBy("subset").agg(F.min("o").alias("hub"))
    return (
        keyed.join(hub, "subset")
        .where(F.col("o") != F.col("hub"))
        .select(F.col("o").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )


def company_speciality_components(spark: SparkSession, source_dir: str, min_shared: int = 3) -> DataFrame:
    """Companies linked when they share ``min_shared`` specialities, grouped into components."""
    cs = SourceTables(spark, source_dir).company_specialities()
    items = (
        cs.select(to_integer("company_id").alias("company_id"), label_key("speciality").alias("speciality"))
        .where(F.col("speciality").isNotNull())
        .distinct()
    )
    nodes = items.select(F.col("company_id").alias("id")).distinct()
    edges = shared_subset_edges(items, "company_id", "speciality", min_shared)
    labels = with_component_size(connected_components(nodes, edges))
    return labels.select(F.col("id").alias("company_id"), "component", "component_size")
