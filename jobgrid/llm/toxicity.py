"""Toxicity scores from confirmed toxic examples and unlabelled text.

Unlabelled text holds toxic texts too, so it cannot stand in for clean
text.  Non-negative positive-unlabelled learning estimates the risk on
clean text as the risk on all text minus the toxic share of it, and never
lets that estimate fall below zero.  The classifier is a logistic model,
trained in numpy, over words and beginnings of words that are much more
frequent in toxic examples than in text at large.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgrid.llm.textbytes import PUNCTUATION_AND_SPACES, span_hashes, text_slices, word_spans

#: Lengths in bytes of the word beginnings that count as features beside whole words.
_PREFIXES = (4, 5, 6)


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its words and their beginnings."""
    for _, bounds, data in text_slices(column):
        low, starts, ends = word_spans(data, bounds, PUNCTUATION_AND_SPACES)
        hashes = np.stack(span_hashes(low, starts, ends, *(np.minimum(starts + n, ends) for n in _PREFIXES)), axis=1)
        first = np.searchsorted(starts, bounds)
        for begin, end in zip(first[:-1], first[1:]):
            yield np.unique(hashes[begin:end])


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes in order, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the model's features among a text's hashes."""
        at = np.searchsorted(self.features, hashes)
        at[at == len(self.features)] = 0
        return at[self.features[at] == hashes] if len(self.features) else at[:0]

    def score(self, hashes: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[self.known(hashes)].sum(), -30, 30))))


def fit_weights(rows: list[np.ndarray], positive: np.ndarray, n_features: int, prior: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk.

    ``rows`` holds each text's feature positions; ``positive`` marks the
    confirmed toxic ones, the others are unlabelled; ``prior`` is the toxic
    share of unlabelled text.  Logistic loss, Adam steps over all rows.
    """
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    n_positive, n_unlabelled = max(1, positive.sum()), max(1, (~positive).sum())
    params, mean, spread = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        margin = np.clip(params[-1] + np.bincount(row, params[column], len(rows)), -30, 30)
        chance = 1 / (1 + np.exp(-margin))
        as_clean = np.logaddexp(0, margin)
        clean_risk = as_clean[~positive].sum() / n_unlabelled - prior * as_clean[positive].sum() / n_positive
        # Slopes of the two parts of the risk in each text's margin.
        toxic_slope = np.where(positive, prior * (chance - 1) / n_positive, 0)
        clean_slope = np.where(positive, -prior * chance / n_positive, chance / n_unlabelled)
        slope = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
        gradient = np.append(np.bincount(column, slope[row], n_features), slope.sum())
        gradient[:-1] += 1e-5 * params[:-1]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        params -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return params[:-1], float(params[-1])


def _sampled(bound: int, rows: int) -> Column:
    """True for about ``bound`` of ``rows`` rows, chosen by a hash of ``doc_id``."""
    return F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < int((1 << 20) * min(1.0, bound / max(1, rows)))


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic: int = 10_000,
    max_unlabelled: int = 20_000,
    max_features: int = 4_000,
    class_prior: float | None = None,
) -> ToxicityModel:
    """Learns from toxic examples in ``labels`` and from text of ``documents`` taken as unlabelled.

    The examples are a sample of about ``max_toxic`` toxic and
    ``max_unlabelled`` other texts at most, so training takes the same time
    for any corpus.  ``class_prior`` is the toxic share of all text; by
    default it is the share among the labels.  Without toxic examples the
    model calls every text clean.
    """
    marks = labels.select("doc_id", "toxic").where(F.col("toxic").isNotNull()).dropDuplicates(["doc_id"])
    n_toxic, n_labelled = marks.agg(F.count(F.when(F.col("toxic") == 1, 1)), F.count("*")).first()
    if not n_toxic:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    prior = class_prior if class_prior is not None else min(0.9, n_toxic / n_labelled)
    toxic = marks.where((F.col("toxic") == 1) & _sampled(max_toxic, n_toxic)).select("doc_id", F.lit(True).alias("positive"))
    unlabelled = documents.select("doc_id").where(_sampled(max_unlabelled, documents.count())).withColumn("positive", F.lit(False))
    chosen = toxic.unionByName(unlabelled)

    def spread_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, positive, hashes in zip(batch.column(0), batch.column(1), text_features(batch.column(2))):
                found = pa.array(hashes.view(np.int64))
                repeated = [pa.array([v.as_py()] * len(found), t) for v, t in ((number, pa.int64()), (positive, pa.bool_()))]
                yield pa.RecordBatch.from_arrays([*repeated, found], ["doc_id", "positive", "feature"])

    # The chosen IDs are bounded by the sample sizes, so no text is shuffled.
    examples = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "positive", "text")
    seen = examples.mapInArrow(spread_out, "doc_id long, positive boolean, feature long")
    n_positive, n_other = examples.agg(F.count(F.when(F.col("positive"), 1)), F.count(F.when(~F.col("positive"), 1))).first()
    toxic_share = F.count(F.when(F.col("positive"), 1)) / max(1, n_positive)
    # Ten more than counted, so that a feature must be frequent to tell anything.
    other_share = (F.count(F.when(~F.col("positive"), 1)) + 10) / (n_other + 10)
    telling = (
        seen.groupBy("feature")
        .agg(toxic_share.alias("toxic"), other_share.alias("other"))
        # A feature of toxic texts alone is 1 / prior times as frequent there as in text at large; most of that excess is asked for.
        .where(F.col("toxic") > F.col("other") * (1 + 0.7 * (1 / prior - 1)))
        .orderBy(F.desc("toxic"), "feature")
        .limit(max_features)
        .select("feature")
    )
    features = np.sort(np.array([r[0] for r in telling.collect()], np.int64).view(np.uint64))
    model = ToxicityModel(features, np.zeros(len(features)), 0.0)

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.known(hashes) for hashes in text_features(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.int64()))], ["positive", "found"])

    sample = examples.mapInArrow(positions, "positive boolean, found array<long>").toArrow()
    positive = np.array(sample.column("positive").to_pylist(), bool)
    rows = [np.array(found, np.int64) for found in sample.column("found").to_pylist()]
    return ToxicityModel(features, *fit_weights(rows, positive, len(features), prior))


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row, from its whole text; NULL and empty texts get the model's base score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(hashes) for hashes in text_features(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def clean_documents(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    at = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(h) < threshold for h in text_features(batch.column(at))], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train_outside_held_out(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model that has seen neither labels nor texts of the held-out fifth."""
    return train(documents.where(~held_out()), labels.where(~held_out()))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labels outside the held-out fifth."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = train_outside_held_out(documents, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score_documents(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
