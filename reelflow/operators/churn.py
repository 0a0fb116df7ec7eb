"""How likely viewers are to stay away, learned from an earlier period of the same length."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HABITS = ["rate", "away", "lately"]
UNKNOWN_RISK = 0.5


def _habits(sessions: Column, lately: Column, last: Column, first_day: dt.date | None, day: dt.date, period: int) -> list[Column]:
    """A viewer's habits on a day, in periods: sessions per period, periods since the last one, sessions in the latest period."""
    known = max((day - first_day).days, 1) / period if first_day else 1
    return [F.log1p(sessions / known).alias("rate"), (F.date_diff(F.lit(day), last) / period).alias("away"), F.log1p(lately).alias("lately")]


def churn_risk(watch: DataFrame, day: dt.date, period: int = 28) -> DataFrame:
    """Per viewer with a session before ``day``: sessions and latest day until then, and the risk of none in the ``period`` days from it.

    The model is a logistic regression on how the viewers known one period earlier went on. Viewers with the same habits are counted
    together first, so that the rows it learns from don't grow with the number of viewers. Sessions from ``day`` on are never read, nor
    are those without a viewer or date. If nobody was known one period earlier, every risk is 0.5.
    """
    earlier = day - dt.timedelta(days=period)
    date, then = F.col("watch_date"), F.col("watch_date") < F.lit(earlier)
    seen = watch.where(F.col("user_id").isNotNull() & (date < F.lit(day)))
    before_earlier = then & (date >= F.lit(earlier - dt.timedelta(days=period)))
    viewers = seen.groupBy("user_id").agg(
        F.count("*").alias("sessions"), F.max("watch_date").alias("last_watch_date"), F.count_if(~then).alias("lately"),
        F.count_if(then).alias("sessions_then"), F.max(F.when(then, date)).alias("last_then"), F.count_if(before_earlier).alias("lately_then"),
    )
    first_day = seen.agg(F.min("watch_date")).first()[0]
    known = viewers.where("sessions_then > 0").select(
        *_habits(F.col("sessions_then"), F.col("lately_then"), F.col("last_then"), first_day, earlier, period),
        (F.col("lately") == 0).cast("double").alias("label"))
    counted = known.groupBy(*HABITS, "label").agg(F.count("*").cast("double").alias("viewers"))
    result = ["user_id", "sessions", "last_watch_date"]
    assembler = VectorAssembler(inputCols=HABITS, outputCol="habits")
    learned = assembler.transform(counted).persist()
    try:
        if learned.isEmpty():
            return viewers.select(*result, F.lit(UNKNOWN_RISK).alias("risk"))
        model = LogisticRegression(featuresCol="habits", weightCol="viewers", regParam=1e-4).fit(learned)
    finally:
        learned.unpersist()
    now = viewers.select(*result, *_habits(F.col("sessions"), F.col("lately"), F.col("last_watch_date"), first_day, day, period))
    return model.transform(assembler.transform(now)).select(*result, vector_to_array("probability")[1].alias("risk"))
