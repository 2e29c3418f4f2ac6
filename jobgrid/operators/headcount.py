"""Company headcount snapshots: the latest one per company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobgrid.operators.common import latest_per_key


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each company's latest snapshot with a known headcount.

    Ties at the same time go to the greater headcount, then the greater
    follower count (NULL lowest).  The pick is a maximum under a fixed
    order, so it can be applied to partial results and merged again.
    """
    rows = snapshots.where(F.col("employee_count").isNotNull())
    return latest_per_key(
        rows,
        ["company_id"],
        [F.desc("time_recorded"), F.desc("employee_count"), F.desc_nulls_last("follower_count")],
    ).select("company_id", "time_recorded", "employee_count", "follower_count")
