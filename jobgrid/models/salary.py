"""Predict a posting's yearly-equivalent maximum salary.

A ridge regression on the logarithm of the yearly USD salary, fed with
hashed title words, the company's industries, and one-hot experience
level, work type and state.  The feature space is kept near a thousand
columns so Spark ML solves the normal equations from one distributed pass
over the rows; the ridge strength is chosen on a held-out split
(``TrainValidationSplit``).  What the regression misses for a title on
average is then added, the more of it the more postings the title has.
``salary_prediction_model`` fills in salaries for postings that publish none.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgrid.models.features import salary_rows
from jobgrid.operators.common import materialize
from jobgrid.plans.tables import SourceTables

CATEGORIES = ("experience", "work_type", "state")


REG_GRID = (0.01, 0.1, 1.0, 10.0)


def salary_pipeline(reg_param: float = 0.1, title_features: int = 1 << 10) -> Pipeline:
    stages = [
        HashingTF(inputCol="title_words", outputCol="title_vec", numFeatures=title_features, binary=True),
        HashingTF(inputCol="industries", outputCol="industry_vec", numFeatures=1 << 7, binary=True),
    ]
    for c in CATEGORIES:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
    stages.append(
        VectorAssembler(
            inputCols=["title_vec", "industry_vec"] + [f"{c}_vec" for c in CATEGORIES],
            outputCol="features",
        )
    )
    stages.append(
        LinearRegression(
            featuresCol="features", labelCol="log_salary", regParam=reg_param, elasticNetParam=0.0, solver="normal"
        )
    )
    return Pipeline(stages=stages)


def training_rows(rows: DataFrame) -> DataFrame:
    """Rows with a positive salary label, labelled with its logarithm."""
    return rows.where(F.col("annual_max") > 0).withColumn("log_salary", F.log("annual_max"))


def fit_salary_model(rows: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit the pipeline, choosing the ridge strength on a 75/25 split of ``rows``.

    Features are built once and stored, so the search only repeats the
    regression.
    """
    train = training_rows(rows)
    stages = salary_pipeline().getStages()
    featurize = Pipeline(stages=stages[:-1]).fit(train)
    vectors = materialize(featurize.transform(train).select("log_salary", "features"))
    lr = stages[-1]
    search = TrainValidationSplit(
        estimator=lr,
        estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, list(REG_GRID)).build(),
        evaluator=RegressionEvaluator(labelCol="log_salary", metricName="rmse"),
        trainRatio=0.75,
        seed=seed,
        parallelism=len(REG_GRID),
    )
    return PipelineModel(stages=featurize.stages + [search.fit(vectors).bestModel])


def title_corrections(model: PipelineModel, rows: DataFrame, weight: float = 10.0) -> DataFrame:
    """``(title, correction)``: the regression's mean error in log salary on a title's rows.

    It counts in full for a title with many rows, and half for one with ``weight`` rows.
    """
    missed = model.transform(training_rows(rows)).where("title IS NOT NULL").select("title", (F.col("log_salary") - F.col("prediction")).alias("missed"))
    return materialize(missed.groupBy("title").agg((F.sum("missed") / (F.count("*") + weight)).alias("correction")))


def predict_salary(model: PipelineModel, rows: DataFrame, corrections: DataFrame | None = None) -> DataFrame:
    """Rows with ``predicted_annual_max`` (yearly USD)."""
    predicted = model.transform(rows)
    if corrections is None:
        return predicted.withColumn("predicted_annual_max", F.exp("prediction"))
    full = F.col("prediction") + F.coalesce("correction", F.lit(0.0))
    return predicted.join(corrections, "title", "left").withColumn("predicted_annual_max", F.exp(full))


def salary_prediction_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit on postings with a yearly-equivalent USD salary; predict those without a salary."""
    t = SourceTables(spark, source_dir)
    rows = materialize(salary_rows(t.postings(), t.company_industries()))
    model = fit_salary_model(rows)
    missing = rows.where(F.col("salary_missing"))
    return predict_salary(model, missing, title_corrections(model, rows)).select(
        "job_id", "title", "experience", "work_type", "state", "industries", "predicted_annual_max"
    )
