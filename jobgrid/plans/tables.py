"""Access to the source tables of one data set, raw or stored in layers.

A data set is either a folder holding one Parquet file per raw source (the
rows exactly as the CSV and JSON sources deliver them), typed on the way in,
or a :class:`~jobgrid.plans.layers.Layout`, whose stored bronze and silver
tables are read as they are.  ``SourceTables`` hands out the same views of
both, so every analysis runs on either.  Nothing is materialised: Catalyst
prunes every scan to the columns a job uses and pushes filters into the
Parquet reader; on stored silver these are filters on typed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgrid.functions import epoch_to_timestamp, to_integer
from jobgrid.operators import silver as sv
from jobgrid.operators.bronze import bronze_from_raw
from jobgrid.plans.incremental import read_loaded
from jobgrid.plans.layers import Layout, current_version, silver_frame
from jobgrid.sources.specs import BY_NAME


class SourceTables:
    """Bronze and silver views over the tables of ``source``.

    ``postings`` and ``skills`` name the raw tables read as such, for
    deliveries of the same form under another name.
    """

    def __init__(self, spark: SparkSession, source: str | Layout, postings: str = "job_postings", skills: str = "job_skills"):
        self.spark = spark
        self.source = source
        self.stored_as = {"job_postings": postings, "job_skills": skills}

    def bronze(self, name: str) -> DataFrame:
        if isinstance(self.source, Layout):
            return read_loaded(self.spark, BY_NAME[name], current_version(self.spark, self.source.folder("bronze", name)))
        return bronze_from_raw(self.spark, self.source, name, self.stored_as.get(name, name))

    def _silver(self, name: str) -> DataFrame:
        if isinstance(self.source, Layout):
            return silver_frame(self.spark, self.source, name)
        return sv.SILVER_JOBS[name](self.bronze(name))

    def postings(self, keep_raw: tuple[str, ...] = ()) -> DataFrame:
        """Cleaned postings (as the silver table holds them), plus ``raw_<name>`` columns."""
        if keep_raw:
            return sv.silver_job_postings(self.bronze("job_postings"), keep_raw=keep_raw)
        return self._silver("job_postings")

    def companies(self) -> DataFrame:
        return self._silver("companies")

    def company_industries(self) -> DataFrame:
        return self._silver("company_industries")

    def company_specialities(self) -> DataFrame:
        return self._silver("company_specialities")

    def benefits(self) -> DataFrame:
        return self._silver("benefits")

    def job_industries(self) -> DataFrame:
        return self._silver("job_industries")

    def skills(self) -> DataFrame:
        return self._silver("job_skills")

    def snapshots(self) -> DataFrame:
        """Headcount snapshots for analysis: numeric company ID, time in epoch seconds.

        The source records ``time_recorded`` in Unix seconds, so this view
        reads it as such (the layered silver table keeps the historical
        millisecond reading).
        """
        b = self.bronze("employee_counts")
        return b.select(
            to_integer("company_id").alias("company_id"),
            epoch_to_timestamp("time_recorded", "SECOND").alias("time_recorded"),
            F.col("employee_count"),
            F.col("follower_count"),
        )
