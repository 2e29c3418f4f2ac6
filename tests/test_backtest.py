"""Backtests on made-up postings whose title decides salary and work type."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from jobgrid.models.backtest import backtest_salary, backtest_work_type, split_by_time
from jobgrid.models.features import salary_features
from jobgrid.models.work_type import text_features

CUTOFF = datetime(2024, 7, 1)
POSTING = (
    "job_id string, company_id long, title string, raw_title string, description string, listed_time timestamp_ntz, max_salary long, "
    "currency string, pay_period string, formated_experience_level string, work_type string, location string, formatted_work_type string"
)
PAY = dict(zip(["A B", "A C", "D B", "D C", "A D", "E F", "E A", "F B"], [30_000, 150_000, 140_000, 35_000, 80_000, 60_000, 200_000, 90_000]))
TYPES = ["Full-time", "Contract", "Part-time"]


def posting(job_id, title, days, salary=None, kind=None, rng=random.Random(0)):
    text = " ".join(rng.choice(["we", "offer", "a", "good", "place", "b", "c"]) for _ in range(30))
    time = None if days is None else CUTOFF + timedelta(days=days)
    return (job_id, 1, title, title, text, time, salary, "USD", "YEARLY", None, None, "Austin, TX", kind)


@pytest.fixture(scope="module")
def made_up(spark):
    rng = random.Random(6)
    rows = []
    for i in range(800):
        title = rng.choice(list(PAY))
        rows.append(posting(str(i), title, rng.randrange(-300, 100), PAY[title], TYPES[list(PAY).index(title) % 3]))
    # Seen before the cutoff, so not asked about; without a time, so in neither part.
    earlier = next(r for r in rows if r[5] < CUTOFF)
    rows += [posting(earlier[0], earlier[2], 5, 1, "Other"), posting("x", "A B", None, 1, "Other")]
    return rows, spark.createDataFrame(rows, POSTING)


def industries(spark):
    return spark.createDataFrame([("1", "Care")], "company_id string, industry string")


def test_models_learn_what_titles_decide(spark, made_up):
    rows, postings = made_up
    train = [r for r in rows if r[5] and r[5] < CUTOFF]
    seen = {r[0] for r in train}
    test = [r for r in rows if r[5] and r[5] >= CUTOFF and r[0] not in seen]

    name, n_train, n_test, constant, error = backtest_salary(salary_features(postings, industries(spark)), CUTOFF)
    usual = median(r[6] for r in train)
    assert (name, n_train, n_test) == ("salary", len(train), len(test))
    assert constant == pytest.approx(sum(abs(r[6] - usual) for r in test) / len(test))
    assert error <= constant / 2

    name, n_train, n_test, constant, error = backtest_work_type(text_features(postings), CUTOFF)
    kinds = [r[12] for r in train]
    usual = min(set(kinds), key=lambda k: (-kinds.count(k), k))
    assert (name, n_train, n_test) == ("work_type", len(train), len(test))
    assert constant == pytest.approx(sum(r[12] != usual for r in test) / len(test))
    assert error <= constant / 2


def test_answers_of_later_rows_change_only_the_errors(spark, made_up):
    """With every later salary moved up by a million, all predictions fall short by a million more."""
    _, postings = made_up
    moved = F.when(F.col("listed_time") >= CUTOFF, F.col("max_salary") + 1_000_000).otherwise(F.col("max_salary"))
    *_, error = backtest_salary(salary_features(postings, industries(spark)).where("annual_max > 1"), CUTOFF)
    _, _, _, _, shifted = backtest_salary(salary_features(postings.withColumn("max_salary", moved), industries(spark)).where("annual_max > 1"), CUTOFF)
    assert abs(shifted - 1_000_000) <= error + 1


def test_nothing_to_learn_from_or_to_ask_about(spark, made_up):
    _, postings = made_up
    before, after = split_by_time(postings, CUTOFF)
    assert backtest_work_type(text_features(after), CUTOFF)[3:] == (None, None)
    found = backtest_salary(salary_features(before, industries(spark)), CUTOFF)
    assert found[1] == before.count() and found[2:] == (0, None, None)
