"""From raw documents to training sequences, in five stages.

Toxic documents go; lines that repeat elsewhere are taken out; of each
group of similar documents one stays; sources are mixed to their target
weights; what is left is packed into sequences.  Every stage reads what
the one before kept, from a table in the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgrid.llm.line_dedup import without_repeated_lines
from jobgrid.llm.mixing import mix
from jobgrid.llm.ngram_join import similar_groups
from jobgrid.llm.packing import pack_documents
from jobgrid.llm.toxicity import clean_documents, train_outside_held_out
from jobgrid.operators.common import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels in ``sf_dir``, does not call toxic."""
    return clean_documents(docs, train_outside_held_out(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that occur in an earlier place, up to a few edits."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80% of their five-word shingles, the one with the smallest ID; those without an ID all stay."""
    first = similar_groups(docs.where("doc_id IS NOT NULL")).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").unionByName(docs.where("doc_id IS NULL"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; rows that share an ID, or have none, are taken equally often."""
    copies = mix(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0")
    copies = copies.withColumnRenamed("doc_id", "_id")
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 4096 tokens, with their token IDs."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
