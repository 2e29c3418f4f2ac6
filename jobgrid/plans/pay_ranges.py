"""Pay ranges that postings state in their descriptions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgrid.functions.columns import annual_factor
from jobgrid.plans.tables import SourceTables

_SPACE = r"\p{IsWhite_Space}*"
_AMOUNT = r"\$((?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]{1,2})?K?)"
# Such as "$52,000 - $60.5K per year" or "$20 to $25.50/hour".
PAY_RANGE = "(?i)" + _SPACE.join([_AMOUNT, "(?:-|–|to)", _AMOUNT, "(?:per|an?|/)", r"(year|hour)(?!\p{L})"])


def _amount(text: Column) -> Column:
    """The value of an amount such as ``52,000`` or ``60.5K``."""
    # As an exponent, thousands are exact: 2.01K is 2010.
    return F.regexp_replace(F.replace(text, F.lit(","), F.lit("")), "[Kk]$", "E3").cast("double")


def stated_ranges(postings: DataFrame) -> DataFrame:
    """``(job_id, period, first, second)``: every pay range in ``description``, with its period as in ``pay_period``."""
    found = postings.select("job_id", F.explode(F.regexp_extract_all("description", F.lit(PAY_RANGE), F.lit(0))).alias("range"))
    part = [F.regexp_extract("range", PAY_RANGE, i) for i in (1, 2, 3)]
    period = F.when(F.lower(part[2]) == "hour", "HOURLY").otherwise("YEARLY")
    return found.select("job_id", period.alias("period"), _amount(part[0]).alias("first"), _amount(part[1]).alias("second"))


def salaries_from_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowest and highest stated pay per posting and period, for postings whose salary fields are all empty.

    A posting with a salary on any of its rows is left out.  Only ranges
    count, not single amounts.  ``annual_max`` is the highest pay for a year.
    """
    postings = SourceTables(spark, source_dir).postings().where("job_id IS NOT NULL")
    unpaid = F.coalesce("max_salary", "med_salart", "min_salary").isNull()
    # Texts are searched where they are read, so that only ranges are shuffled.
    ranges = stated_ranges(postings.where(unpaid)).distinct()
    return (
        ranges.join(postings.where(~unpaid).select("job_id"), "job_id", "left_anti")
        .groupBy("job_id", "period")
        .agg(F.min(F.least("first", "second")).alias("low"), F.max(F.greatest("first", "second")).alias("high"), F.count("*").alias("ranges"))
        .select("job_id", "period", "low", "high", (F.col("high") * annual_factor("period")).alias("annual_max"), "ranges")
    )
