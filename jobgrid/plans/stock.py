"""The stock of open postings over time.

A posting counts on the days at whose start, 00:00 UTC, it is open.  Its rows
give intervals of such days; joined, they tell on which days it opens and
ends.  The stock is the running sum of these changes, so the work follows the
number of postings and not how long they stay open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobgrid.plans.skills import job_industry_pairs
from jobgrid.plans.tables import SourceTables


def _first_start(time: str) -> Column:
    """The first day that starts at ``time`` or later."""
    day = F.to_date(time)
    return F.date_add(day, F.when(F.col(time) > day.cast("timestamp_ntz"), 1).otherwise(0))


def open_days(postings: DataFrame) -> DataFrame:
    """``(job_id, first_day, end_day)``: runs of days that start with the posting open, ``end_day`` excluded.

    ``postings`` are cleaned ones.  A row is open from its listing until its
    closing time or, without one, its expiry.  Runs of one posting neither
    overlap nor touch.
    """
    rows = postings.select("job_id", "listed_time", F.coalesce("close_time", "expiry").alias("ends"))
    days = rows.select("job_id", _first_start("listed_time").alias("first_day"), _first_start("ends").alias("end_day"))
    days = days.where("job_id IS NOT NULL AND first_day < end_day").distinct()
    earlier = Window.partitionBy("job_id").orderBy("first_day", "end_day").rowsBetween(Window.unboundedPreceding, -1)
    until_here = Window.partitionBy("job_id").orderBy("first_day", "end_day")
    apart = F.coalesce(F.col("first_day") > F.max("end_day").over(earlier), F.lit(True))
    runs = days.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(until_here))
    return runs.groupBy("job_id", "run").agg(F.min("first_day").alias("first_day"), F.max("end_day").alias("end_day")).drop("run")


def stock_by_day(runs: DataFrame) -> DataFrame:
    """``(industry, day, open_postings, opened, ended)`` of ``(industry, first_day, end_day)`` runs, without gaps between an industry's days."""
    changes = F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("ended")),
        F.struct(F.col("end_day").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("ended")),
    )
    changed = runs.select("industry", F.inline(changes)).groupBy("industry", "day").agg(F.sum("opened").alias("opened"), F.sum("ended").alias("ended"))
    # The day of an industry's last change is the first one without open postings.
    spans = changed.groupBy("industry").agg(F.sequence(F.min("day"), F.date_sub(F.max("day"), 1)).alias("days"))
    every = spans.select("industry", F.explode("days").alias("day"), F.lit(0).alias("opened"), F.lit(0).alias("ended"))
    filled = changed.unionByName(every).groupBy("industry", "day").agg(F.sum("opened").alias("opened"), F.sum("ended").alias("ended"))
    stock = F.sum(F.col("opened") - F.col("ended")).over(Window.partitionBy("industry").orderBy("day"))
    last = F.max("day").over(Window.partitionBy("industry"))
    return filled.withColumns({"open_postings": stock, "last": last}).where("day < last").select("industry", "day", "open_postings", "opened", "ended")


def open_postings_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open, newly opened and ended postings for every day: of each company industry, and of the whole market under a NULL industry."""
    t = SourceTables(spark, source_dir)
    runs = open_days(t.postings())
    market = runs.withColumn("industry", F.lit(None).cast("string"))
    by_industry = runs.join(job_industry_pairs(t.postings(), t.company_industries()), "job_id")
    return stock_by_day(market.unionByName(by_industry).drop("job_id"))
