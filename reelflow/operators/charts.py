"""What titles are worth: weekly charts per country, and each title's share of what its viewers pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weekly_charts(watch: DataFrame, movies: DataFrame, places: int = 10) -> DataFrame:
    """The most watched titles of each country and week (from Monday), with their place in the week before.

    Sessions without day, known title or country don't count, nor do titles with only NULL minutes. Sessions are summed per week,
    country and title before anything is ranked or joined.
    """
    titles = movies.where("movie_id IS NOT NULL").select("movie_id", "title")
    minutes = watch.where("watch_date IS NOT NULL AND location_country <> ''").groupBy(
        F.trunc("watch_date", "week").alias("week_start"), F.col("location_country").alias("country"), "movie_id").agg(
        F.sum("watch_duration_minutes").cast("long").alias("total_watch_minutes")).where("total_watch_minutes IS NOT NULL")
    best = Window.partitionBy("week_start", "country").orderBy(F.desc("total_watch_minutes"), "movie_id")
    charts = minutes.join(titles, "movie_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= places)
    weeks = Window.partitionBy("country", "movie_id").orderBy("week_start")
    week_before = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    return charts.select(
        "week_start", "country", "rank", "movie_id", "title", "total_watch_minutes",
        F.when(week_before, F.lag("rank").over(weeks)).alias("previous_rank"), F.row_number().over(weeks).alias("weeks_in_chart"))


def title_revenue(watch: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per month, each user's monthly spend divided among the titles they watched, in proportion to the minutes.

    Only sessions with a day, more than 0 minutes, a known title and a paying user count. They are summed per month, user and
    title first, so that neither a popular title nor a very active viewer is more than one row per month and pair.
    """
    titles = movies.where("movie_id IS NOT NULL").select("movie_id", "title")
    payers = users.where("monthly_spend > 0").select("user_id", F.col("monthly_spend").cast("double").alias("spend"))
    watched = watch.where("watch_date IS NOT NULL AND watch_duration_minutes > 0").groupBy(
        F.trunc("watch_date", "month").alias("month"), "user_id", "movie_id").agg(F.sum("watch_duration_minutes").alias("minutes"))
    of_user = F.sum("minutes").over(Window.partitionBy("month", "user_id"))
    shares = watched.join(titles, "movie_id").join(payers, "user_id").withColumn("paid", F.col("spend") * F.col("minutes") / of_user)
    return shares.groupBy("month", "movie_id", "title").agg(
        F.count("*").alias("paying_viewers"), F.sum("minutes").cast("long").alias("total_watch_minutes"), F.sum("paid").alias("revenue"))
