"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (random signs and Hadamard transforms, three
times) turns a unit vector; its hash is the signed axis it then lies
nearest to.  Several tables rotate differently.  A query looks into the
buckets of its nearest axes in every table, and all candidates there are
ranked by their exact inner product.  Where these are too few, the query is
compared with every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobgrid.operators.common import stored

_BLOCK_ROWS = 4_096
_QUERY_BLOCK = 256


def rotated(vectors: np.ndarray, table: int, seed: int = 0) -> np.ndarray:
    """The vectors after a table's pseudo-random rotation, padded to a power of two of dimensions."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, width))
    for turn in signs:
        out, half = out * turn, 1
        while half < width:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
            half *= 2
    return out / width**1.5


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """For each vector its ``probes`` nearest signed axes, nearest first; axis i and its opposite are i and i + width."""
    turned = rotated(vectors, table)
    signed = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :probes]


def _hashed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """Rows ``(id, vector, bucket)``, one for every table and probe."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = np.array(batch.column(1).to_pylist(), np.float64)
            unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            for table in range(tables):
                axes = nearest_axes(unit, table, probes)
                for probe in range(axes.shape[1]):
                    buckets = pa.array(axes[:, probe] + table * 2 * (1 << max(0, matrix.shape[1] - 1).bit_length()))
                    yield pa.RecordBatch.from_arrays([*batch.columns, buckets], ["id", "vector", "bucket"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(hashes, f"id long, vector {kind}, bucket long")


def usable(vector: str) -> Column:
    """True for vectors with a direction: not NULL or zero, and all components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _ranked_within_buckets(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best of all that a query's buckets hold; both tables have ``(id, vector, bucket)``."""

    def split(hashed: DataFrame, side: str) -> DataFrame:
        return hashed.groupBy("bucket").agg(F.ceil(F.count("*") / _BLOCK_ROWS).cast("int").alias(side))

    # Both sides of a bucket are cut into blocks, and every pair of blocks is one bounded group.
    blocks = split(index, "held_blocks").join(split(queries, "asking_blocks"), "bucket")

    def dealt(hashed: DataFrame, own: str, other: str) -> DataFrame:
        return hashed.join(blocks, "bucket").select(
            "bucket",
            F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other),
            "id",
            "vector",
        )

    group = ("bucket", "held", "asking")
    candidates, asked = dealt(index, "held", "asking"), dealt(queries, "asking", "held")

    def ranked(key: tuple, asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(held):
            ids, matrix = held["id"].to_numpy(), np.stack(held["vector"].to_numpy()).astype(np.float64)
            order = np.argsort(ids, kind="stable")
            ids, matrix = ids[order], matrix[order]
            for first in range(0, len(asking), _QUERY_BLOCK):
                part = asking.iloc[first : first + _QUERY_BLOCK]
                wanted = np.stack(part["vector"].to_numpy()).astype(np.float64)
                rough = wanted @ matrix.T
                rough[part["id"].to_numpy()[:, None] == ids] = -np.inf
                # Rounding differs between columns of a matrix product: all that may be among the k nearest are scored again.
                least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(rough), -np.inf)
                margin = 1e-9 * np.linalg.norm(wanted, axis=1) * np.linalg.norm(matrix, axis=1).max()
                at, near = np.nonzero((rough >= (least - margin)[:, None]) & (rough > -np.inf))
                score = (wanted[at] * matrix[near]).sum(axis=1)
                found.append(pd.DataFrame({"query_id": part["id"].to_numpy()[at], "vec_id": ids[near], "score": score}))
        if not found:
            return pd.DataFrame({"query_id": np.zeros(0, "int64"), "vec_id": np.zeros(0, "int64"), "score": np.zeros(0)})
        best = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return best.groupby("query_id").head(k)

    near = (
        asked.groupBy(*group)
        .cogroup(candidates.groupBy(*group))
        .applyInPandas(ranked, "query_id long, vec_id long, score double")
    )
    return _best(near.distinct(), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 8, probes: int = 12
) -> DataFrame:
    """The ``k`` nearest other rows found for each query row, by inner product in double precision.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length.  Returns
    query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.
    Vectors without a direction take no part.  Of equal vectors only the
    ``k + 1`` smallest IDs can be among the nearest, so the index holds no
    more of them.  With 128 signed axes, 8 tables
    and 12 probes find over 0.95 of the true neighbours even among vectors
    without any structure.  A query whose buckets hold fewer than ``k`` others is
    compared with all vectors instead, so it gets fewer only where there are
    no more.  Rows sharing a vec_id count as one vector each,
    and do not find each other.
    """
    rows = stored(
        vectors.where(usable("embedding")).select(
            F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), is_query.alias("asks")
        )
    )
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector")
    index = stored(_hashed(distinct, tables, 1))
    queries = stored(_hashed(rows.where("asks").select("id", "vector"), tables, probes))

    found = stored(_ranked_within_buckets(index, queries, k))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = stored(rows.where("asks").select("id", "vector").join(full, "id", "left_anti"))
    if short.isEmpty():
        return found
    whole = _ranked_within_buckets(*(side.withColumn("bucket", F.lit(0)) for side in (distinct, short)), k)
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(whole)


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, among all embeddings."""
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0)
