"""The current version of each posting.

A posting ID can be listed again (a repost) with a later ``listed_time``
and higher counters.  The current version is the one with the latest
``listed_time``; ties go to more views, then more applications (NULL
lowest).  The choice is a maximum under a fixed order, so merging the
same rows twice or in another order gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobgrid.operators.common import latest_per_key

# Columns of the current-postings table.
CURRENT_COLUMNS = (
    "job_id",
    "company_id",
    "title",
    "max_salary",
    "formatted_work_type",
    "views",
    "applies",
    "listed_time",
    "expiry",
)

def version_order() -> list:
    """Newest version first, then the more viewed and applied one.

    The remaining columns only make the pick deterministic among equal rows.
    """
    return [
        F.desc_nulls_last("listed_time"),
        F.desc_nulls_last("views"),
        F.desc_nulls_last("applies"),
        F.desc_nulls_last("expiry"),
        F.desc_nulls_last("close_time"),
        F.asc_nulls_last("company_id"),
        F.asc_nulls_last("title"),
        F.desc_nulls_last("max_salary"),
        F.asc_nulls_last("formatted_work_type"),
    ]


def current_versions(postings: DataFrame, extra: tuple[str, ...] = ("close_time",)) -> DataFrame:
    """Latest version per non-NULL ``job_id`` of cleaned postings.

    Keeps ``CURRENT_COLUMNS`` plus ``extra`` (``close_time`` by default).
    """
    cols = list(dict.fromkeys(CURRENT_COLUMNS + tuple(extra) + ("close_time",)))
    rows = postings.where(F.col("job_id").isNotNull()).select(*cols)
    latest = latest_per_key(rows, ["job_id"], version_order())
    keep = list(dict.fromkeys(CURRENT_COLUMNS + tuple(extra)))
    return latest.select(*keep)


def upsert_current(spark, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of cleaned postings into the stored current-postings table.

    The table is merge-on-read (:class:`jobgrid.streaming.snapshots.KeyedTable`):
    the batch is reduced and stored as the next delta, so a merge costs the
    batch's size.  Merging the same batch again leaves the table's rows
    unchanged.  Returns the table's current rows.
    """
    from jobgrid.streaming.snapshots import KeyedTable

    table = KeyedTable(table_path, current_versions)
    table.write_batch(batch.select(*CURRENT_COLUMNS, "close_time"), table.next_batch_id(spark))
    return table.read(spark).select(*CURRENT_COLUMNS)
