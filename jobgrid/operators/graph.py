"""Connected components of an undirected graph held as DataFrames.

Every vertex starts labelled with the smallest ID among itself and its
neighbours.  It repeatedly takes the smallest label among these, then what
that label leads to (pointer jumping), until no label changes.  The labels
are checkpointed to the session's reliable checkpoint folder each round, so
the lineage stays one round long and a lost executor only recomputes that
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobgrid.operators.common import materialize


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` with ``component`` the smallest ID of the vertex's component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` of
    the same type.  Edges to unknown vertices are ignored.
    """
    ids = vertices.select("id").distinct()
    links = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    )
    links = materialize(links)
    nearest = links.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("component"))
    labels = ids.join(nearest, "id", "left").select("id", F.least("id", "component").alias("component"))
    changed = 1
    while changed:
        offers = links.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "component", F.lit(None).cast(labels.schema["component"].dataType).alias("before")
        )
        nxt = (
            labels.withColumn("before", F.col("component"))
            .unionByName(offers)
            .groupBy("id")
            .agg(F.min("component").alias("component"), F.max("before").alias("before"))
        )
        # A label leads on to its own vertex's label, and to the smallest one
        # that any vertex under it has met, so whole groups move at once.
        onward = nxt.select(F.col("id").alias("component"), F.col("component").alias("via"))
        met = nxt.select(F.col("before").alias("component"), F.col("component").alias("via"))
        jump = onward.unionByName(met).groupBy("component").agg(F.min("via").alias("via"))
        nxt = materialize(
            nxt.join(jump, "component", "left").select(
                "id", F.least("component", F.coalesce("via", "component")).alias("component"), "before"
            )
        )
        changed = nxt.where("component < before").limit(1).count()
        labels = nxt.select("id", "component")
    return labels


def with_component_size(labels: DataFrame) -> DataFrame:
    """Adds ``component_size``, the number of vertices sharing the component."""
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component")
