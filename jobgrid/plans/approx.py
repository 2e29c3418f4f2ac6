"""Approximate and sampled answers for questions where exact ones cost too much.

Sketches (HyperLogLog, quantile summaries, frequent-item counters) are
mergeable, so each task summarises its rows and only small summaries
cross the shuffle, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgrid.functions import label_key
from jobgrid.operators.common import industry_labels
from jobgrid.plans.tables import SourceTables


def approx_distinct_titles_by_industry(spark: SparkSession, source_dir: str, lg_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct cleaned titles per company industry (left join).

    Each company's titles are one sketch of up to ``2 ** lg_buckets`` buckets
    before the join.
    """
    t = SourceTables(spark, source_dir)
    # Hashed first, since sketches leave out empty text.
    title = F.when(F.col("title").isNotNull(), F.xxhash64("title"))
    companies = t.postings().groupBy("company_id").agg(F.hll_sketch_agg(title, lg_buckets).alias("titles"))
    joined = companies.join(industry_labels(t.company_industries()), "company_id", "left")
    return joined.groupBy("industry").agg(
        F.hll_sketch_estimate(F.hll_union_agg("titles")).cast("double").alias("titles_est")
    )


def approx_salary_quantiles_by_industry(spark: SparkSession, source_dir: str, k: int = 2_000) -> DataFrame:
    """Approximate 25th, 50th and 90th percentiles of ``max_salary`` per industry.

    Each company's salaries are one KLL sketch before the join; ``k`` is the
    sketch's size, and ranks are off by about 2 in ``k``.
    """
    t = SourceTables(spark, source_dir)
    salaries = t.postings().where(F.col("max_salary").isNotNull()).groupBy("company_id").agg(
        F.kll_sketch_agg_bigint("max_salary", k).alias("salaries")
    )
    joined = salaries.join(industry_labels(t.company_industries()), "company_id", "left")
    merged = joined.groupBy("industry").agg(F.kll_merge_agg_bigint("salaries", k).alias("salaries"))
    return merged.select(
        "industry",
        F.kll_sketch_get_n_bigint("salaries").alias("n"),
        *(F.kll_sketch_get_quantile_bigint("salaries", F.lit(q / 100)).alias(f"p{q}") for q in (25, 50, 90)),
    )


def approx_top_skills(spark: SparkSession, source_dir: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent skills from a mergeable frequent-items sketch."""
    skills = SourceTables(spark, source_dir).skills().select(label_key("skill_abr").alias("skill"))
    top = skills.agg(F.expr(f"approx_top_k(skill, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("skill"), F.col("t.count").cast("double").alias("rows_est")
    )


def sampled_salary_mean_by_industry(spark: SparkSession, source_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Mean ``max_salary`` per industry estimated from a Bernoulli sample of joined rows.

    A row's content, its number among equal rows and the seed decide whether
    it is drawn, so the sample does not depend on how the rows are stored or
    joined.
    """
    t = SourceTables(spark, source_dir)
    salaries = t.postings().select("job_id", "company_id", "max_salary").where(F.col("max_salary").isNotNull())
    joined = salaries.join(industry_labels(t.company_industries()), "company_id", "left")
    row = ["job_id", "company_id", "max_salary", "industry"]
    counted = joined.groupBy(*row).agg(F.count("*").alias("n"))
    each = counted.select(*row, F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("number"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), *row, "number"), F.lit(1 << 30)) < int(fraction * (1 << 30))
    kept = each.where(drawn)
    return kept.groupBy("industry").agg(
        F.count("max_salary").alias("sampled"), F.avg("max_salary").alias("avg_est")
    )
