"""Reports on viewers over time: how many stay, and how many watch at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.text import blank_to_null

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def viewer_retention(watch: DataFrame) -> DataFrame:
    """Viewers of each starting month that watch again in later months.

    Sessions are folded to one row per viewer and month before anything else, so a very
    active viewer is a few rows. Sessions without viewer or day are left out.
    """
    months = watch.where("user_id IS NOT NULL AND watch_date IS NOT NULL").select(
        "user_id", F.trunc("watch_date", "month").alias("month")).distinct()
    placed = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    counts = placed.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later")).agg(
        F.count("*").alias("viewers"))
    all_viewers = F.max("viewers").over(Window.partitionBy("cohort_month"))  # all of them watch in the first month
    return counts.withColumn("cohort_size", all_viewers).withColumn("retention", F.col("viewers") / F.col("cohort_size"))


def _floor(instant: str, unit: int) -> Column:
    return F.col(instant) - F.pmod(F.col(instant), F.lit(unit))


def peak_concurrency(watch: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Sessions started per UTC hour, and the most that ran at any one instant of it.

    A session of ``watch`` runs from the earliest ``event_time`` among its ``deliveries``, for its minutes; its
    end is no part of it. Sessions without a start or a positive length are left out.

    Starts and ends are summed per instant, then counted up minute by minute. Only the net change of each minute, one row
    per minute of the calendar, is added up in a single sequence; so neither a busy hour nor a
    session of many days is a burden.
    """
    starts = deliveries.groupBy(blank_to_null(F.col("session_id")).alias("_id")).agg(F.min(F.unix_micros("event_time")).alias("start"))
    runs = watch.where("watch_duration_minutes > 0").join(starts, watch["session_id"].eqNullSafe(starts["_id"])).where(
        "start IS NOT NULL").select("start", (F.col("start") + F.col("watch_duration_minutes").cast("long") * MINUTE).alias("end"))
    # The count at the full hour matters too, even if nothing starts or ends then.
    changes = runs.select(F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
        F.struct(_floor("start", HOUR).alias("at"), F.lit(0).alias("change"), F.lit(0).alias("started")))).alias("c")).select("c.*")
    instants = changes.groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started")).withColumn(
        "minute", _floor("at", MINUTE))
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = instants.groupBy("minute").agg(F.sum("change").alias("net")).select(
        "minute", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    return instants.withColumn("so_far", so_far).join(minutes, "minute").groupBy(_floor("minute", HOUR).alias("hour")).agg(
        F.sum("started").alias("sessions_started"), F.max(F.col("carried") + F.col("so_far")).alias("peak_sessions")).where(
        "sessions_started > 0").withColumn("hour", F.timestamp_micros("hour"))
