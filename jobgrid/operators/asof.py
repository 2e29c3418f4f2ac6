"""As-of join: attach to each event the latest observation at or before it.

Spark has no as-of join operator, so this one is composed from windows
that never span one key's whole history:

1. Events and observations are cut into day buckets per key.  Inside a
   (key, day) bucket the two are sorted together and each event takes the
   last observation seen so far.  A key holding a large share of all rows
   is thereby spread over many buckets.
2. For events whose own day has no earlier observation, the latest
   observation of any earlier day is carried forward along the key's
   days.  That window runs over at most one row per key and calendar day,
   so its size is bounded by the calendar, not by the data.

Ties at the same time go to the largest observation value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(
    events: DataFrame,
    observations: DataFrame,
    key: str,
    event_time: str,
    obs_time: str,
    obs_value: str,
) -> DataFrame:
    """``events`` plus ``asof_time`` and ``asof_value`` of the latest observation.

    ``observations`` has ``key``, ``obs_time`` and ``obs_value``; both
    columns of the result are NULL when the key has no observation at or
    before the event.  Event rows are kept one for one, repeats included.
    """
    row_type = events.select(F.struct(*events.columns).alias("r")).schema["r"].dataType
    obs = observations.select(
        F.col(key).alias("_k"), F.col(obs_time).alias("_t"), F.col(obs_value).alias("_v")
    )
    ev = events.select(
        F.col(key).alias("_k"), F.col(event_time).alias("_t"), F.struct(*events.columns).alias("_row")
    )

    # 1. Within (key, day): observations sort before events at the same time,
    #    and by value, so the running last observation is the as-of pick.
    both = ev.select(
        "_k", "_t", F.lit(1).alias("_kind"), F.lit(None).cast(obs.schema["_v"].dataType).alias("_v"), "_row"
    ).unionByName(
        obs.select("_k", "_t", F.lit(0).alias("_kind"), "_v", F.lit(None).cast(row_type).alias("_row"))
    ).withColumn("_day", F.to_date("_t"))
    snap = F.when(F.col("_kind") == 0, F.struct(F.col("_t").alias("t"), F.col("_v").alias("v")))
    within = Window.partitionBy("_k", "_day").orderBy("_t", "_kind", F.asc_nulls_first("_v")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same_day = both.withColumn("_pick", F.last(snap, ignorenulls=True).over(within)).where(F.col("_kind") == 1)

    # 2. Latest observation of each earlier day, carried along the key's days.
    obs_days = obs.groupBy("_k", F.to_date("_t").alias("_day")).agg(
        F.max(F.struct(F.col("_t").alias("t"), F.col("_v").alias("v"))).alias("_best")
    )
    ev_days = ev.select("_k", F.to_date("_t").alias("_day")).distinct()
    days = ev_days.select(
        "_k", "_day", F.lit(0).alias("_kind"), F.lit(None).cast(obs_days.schema["_best"].dataType).alias("_best")
    ).unionByName(obs_days.select("_k", "_day", F.lit(1).alias("_kind"), "_best"))
    along = Window.partitionBy("_k").orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = (
        days.withColumn("_prior", F.last("_best", ignorenulls=True).over(along))
        .where(F.col("_kind") == 0)
        .select("_k", "_day", "_prior")
    )

    asof = F.coalesce("_pick", "_prior")
    return same_day.join(carried, ["_k", "_day"], "left").select(
        *[F.col(f"_row.{c}").alias(c) for c in events.columns],
        asof["t"].alias("asof_time"),
        asof["v"].alias("asof_value"),
    )
