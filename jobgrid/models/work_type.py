"""Predict a posting's formatted work type from its title and description.

Words of the raw title (bracketed tags such as "[Contract]" included), the
title as a whole, and words of the description are hashed into term frequencies, weighted by inverse
document frequency, and fed to a multinomial logistic regression whose
regularisation is chosen on a held-out split; every stage is a
distributed Spark ML estimator.  ``work_type_classifier`` labels postings
whose work type is missing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgrid.functions import words
from jobgrid.models.features import current_postings
from jobgrid.operators.common import materialize
from jobgrid.plans.tables import SourceTables


def text_rows(postings: DataFrame) -> DataFrame:
    """Current postings with the words of raw title and description.

    ``postings`` are cleaned postings carrying ``raw_title``.
    """
    return text_features(current_postings(postings))


def text_features(postings: DataFrame) -> DataFrame:
    """Every given posting with its tokens; those of the title are marked, so that the description cannot drown them."""
    named = words(F.coalesce("raw_title", F.lit("")))
    whole = F.array(F.concat(F.lit("title="), F.array_join(named, " ")))
    tokens = F.concat(F.transform(named, lambda w: F.concat(F.lit("title:"), w)), whole, words(F.coalesce("description", F.lit(""))))
    return postings.select("job_id", "listed_time", "title", "formatted_work_type", tokens.alias("tokens"))


REG_GRID = (0.01, 0.1, 1.0)


def work_type_pipeline(num_features: int = 1 << 12, reg_param: float = 0.01) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="formatted_work_type", outputCol="label", handleInvalid="skip"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", regParam=reg_param, maxIter=20),
        ]
    )


def fit_work_type_model(rows: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit on labelled rows, choosing the regularisation on a 75/25 split.

    Term weights are fitted once and the weighted vectors stored, so the
    parameter search only repeats the regression.
    """
    stages = work_type_pipeline().getStages()
    featurize = Pipeline(stages=stages[:-1]).fit(rows.where(F.col("formatted_work_type").isNotNull()))
    vectors = materialize(
        featurize.transform(rows.where(F.col("formatted_work_type").isNotNull())).select("label", "features")
    )
    lr = stages[-1]
    search = TrainValidationSplit(
        estimator=lr,
        estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, list(REG_GRID)).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy"),
        trainRatio=0.75,
        seed=seed,
        parallelism=len(REG_GRID),
    )
    return PipelineModel(stages=featurize.stages + [search.fit(vectors).bestModel])


def predict_work_type(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_work_type`` and its ``confidence``."""
    labels = model.stages[0].labels
    scored = model.transform(rows.withColumn("formatted_work_type", F.lit(labels[0])))
    decode = IndexToString(inputCol="prediction", outputCol="predicted_work_type", labels=labels)
    return decode.transform(scored).withColumn("confidence", F.array_max(vector_to_array("probability")))


def work_type_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn work types from labelled postings; label the postings that lack one."""
    rows = materialize(text_rows(SourceTables(spark, source_dir).postings(keep_raw=("title",))))
    model = fit_work_type_model(rows)
    unlabeled = rows.where(F.col("formatted_work_type").isNull()).drop("formatted_work_type")
    return predict_work_type(model, unlabeled).select("job_id", "title", "predicted_work_type", "confidence")
