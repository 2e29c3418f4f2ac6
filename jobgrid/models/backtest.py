"""How well the posting models would have done: they learn from earlier postings and are asked about later ones.

A posting listed again after the cutoff has been seen in training, so it is
left out of the test.  Each model is held against a constant guess that also
knows only the training rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgrid.models.features import salary_features
from jobgrid.models.salary import fit_salary_model, predict_salary, title_corrections
from jobgrid.models.work_type import fit_work_type_model, predict_work_type, text_features
from jobgrid.operators.common import materialize
from jobgrid.plans.tables import SourceTables

RESULT = "model string, training_rows long, test_rows long, baseline_error double, model_error double"


def split_by_time(rows: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Rows listed before ``cutoff``, and later ones of postings that have no earlier row; those without a time are in neither."""
    at = F.lit(cutoff).cast("timestamp_ntz")
    before = rows.where(F.col("listed_time") < at)
    return before, rows.where(F.col("listed_time") >= at).join(before.select("job_id"), "job_id", "left_anti")


def _mean(rows: DataFrame, error: Column) -> float | None:
    return rows.agg(F.avg(error.cast("double"))).first()[0]


def backtest_salary(rows: DataFrame, cutoff: datetime) -> tuple:
    """Mean absolute error in yearly USD; ``rows`` as from ``salary_features``.  The constant guess is the median."""
    train, test = (materialize(part) for part in split_by_time(rows.where("annual_max IS NOT NULL"), cutoff))
    sizes = train.count(), test.count()
    if not all(sizes):
        return "salary", *sizes, None, None
    median = train.agg(F.median("annual_max")).first()[0]
    model = fit_salary_model(train)
    predicted = predict_salary(model, test, title_corrections(model, train))
    return (
        "salary",
        *sizes,
        _mean(test, F.abs(F.col("annual_max") - median)),
        _mean(predicted, F.abs(F.col("annual_max") - F.col("predicted_annual_max"))),
    )


def backtest_work_type(rows: DataFrame, cutoff: datetime) -> tuple:
    """Share of wrong work types; ``rows`` as from ``text_features``.  The constant guess is the most frequent type."""
    train, test = (materialize(part) for part in split_by_time(rows.where("formatted_work_type IS NOT NULL"), cutoff))
    sizes = train.count(), test.count()
    if not all(sizes):
        return "work_type", *sizes, None, None
    usual = train.groupBy("formatted_work_type").count().orderBy(F.desc("count"), "formatted_work_type").first()[0]
    # The model never sees the answers of the test rows: they are carried under another name.
    asked = test.withColumnRenamed("formatted_work_type", "answer")
    predicted = predict_work_type(fit_work_type_model(train), asked)
    return (
        "work_type",
        *sizes,
        _mean(test, F.col("formatted_work_type") != usual),
        _mean(predicted, F.col("answer") != F.col("predicted_work_type")),
    )


def backtest_posting_models(spark: SparkSession, source_dir: str, cutoff: datetime = datetime(2024, 7, 1)) -> DataFrame:
    """One row per model: rows learned from and asked about, the constant guess's error and the model's.

    ``cutoff`` is in UTC.  Errors are NULL where there is nothing to learn
    from or nothing to ask about.
    """
    t = SourceTables(spark, source_dir, postings="partner_postings")
    results = [
        backtest_salary(salary_features(t.postings(), t.company_industries()), cutoff),
        backtest_work_type(text_features(t.postings(keep_raw=("title",))), cutoff),
    ]
    return spark.createDataFrame(results, RESULT)
