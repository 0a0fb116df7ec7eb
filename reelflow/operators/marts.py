"""The eight gold marts and the reports built beside them.

Each mart is a pure function of silver DataFrames. Title marts aggregate the
sessions by ``movie_id`` *before* joining the catalogue: the partial
aggregation folds a title that holds a large share of all sessions into one
row per map task, and the join then pairs two tables of at most one row per
title, which adaptive execution can broadcast when it is small. This is exact
because silver movies hold one row per ``movie_id``.

Instead of sessions, marts also take the session totals of
:mod:`reelflow.operators.mart_totals`, whose rows each stand for several sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTES = "watch_duration_minutes"


def _sessions(watch: DataFrame) -> Column:
    return F.sum("sessions") if "sessions" in watch.columns else F.count(F.lit(1))


def _mean(watch: DataFrame, column: str) -> Column:
    known = f"with_{column}"
    return F.try_divide(F.sum(column), F.sum(known)) if known in watch.columns else F.avg(column)


def _per_title(watch: DataFrame) -> DataFrame:
    return watch.groupBy("movie_id").agg(
        _sessions(watch).alias("views"),
        F.sum(MINUTES).alias("minutes"),
    )


def user_engagement(watch: DataFrame) -> DataFrame:
    """Sessions, total and mean minutes and latest viewing day per user."""
    return watch.groupBy("user_id").agg(
        _sessions(watch).alias("sessions"),
        F.sum(MINUTES).alias("total_watch_minutes"),
        _mean(watch, MINUTES).alias("avg_session_minutes"),
        F.max("watch_date").alias("last_watch_date"),
    )


def top_movies(watch: DataFrame, movies: DataFrame) -> DataFrame:
    """Watched titles ranked by total minutes; unmatched sessions drop out."""
    return (
        _per_title(watch)
        .join(movies.select("movie_id", "title"), "movie_id", "inner")
        .select(
            "movie_id",
            "title",
            F.col("minutes").alias("total_watch_minutes"),
            F.col("views").alias("total_views"),
        )
        .orderBy(F.desc_nulls_last("total_watch_minutes"), F.asc("movie_id"))
    )


def genre_popularity(watch: DataFrame, movies: DataFrame) -> DataFrame:
    """Primary genres of watched titles ranked by total minutes."""
    return (
        _per_title(watch)
        .join(movies.select("movie_id", "genre_primary"), "movie_id", "inner")
        .groupBy(F.col("genre_primary").alias("genre"))
        .agg(F.sum("views").alias("views"), F.sum("minutes").alias("total_watch_minutes"))
        .orderBy(F.desc_nulls_last("total_watch_minutes"), F.asc_nulls_first("genre"))
    )


def daily_active_users(watch: DataFrame) -> DataFrame:
    """Exact distinct viewers and minutes per viewing day, earliest first."""
    return (
        watch.groupBy("watch_date")
        .agg(F.count_distinct("user_id").alias("dau"), F.sum(MINUTES).alias("total_watch_minutes"))
        .orderBy(F.asc_nulls_first("watch_date"))
    )


def daily_active_users_approx(watch: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewers per day, exact minutes.

    Each task keeps one fixed-size sketch per day, so memory does not grow
    with the number of viewers; ``rsd`` is the relative standard deviation.
    """
    return (
        watch.groupBy("watch_date")
        .agg(
            F.approx_count_distinct("user_id", rsd).alias("dau_estimate"),
            F.sum(MINUTES).alias("total_watch_minutes"),
        )
        .orderBy(F.asc_nulls_first("watch_date"))
    )


def peak_hours(watch: DataFrame) -> DataFrame:
    """Sessions and minutes per viewing day (silver keeps no hour)."""
    return (
        watch.groupBy("watch_date")
        .agg(_sessions(watch).alias("sessions"), F.sum(MINUTES).alias("total_watch_minutes"))
        .orderBy(F.asc_nulls_first("watch_date"))
    )


def country_insights(watch: DataFrame) -> DataFrame:
    """Sessions and minutes per session country, ranked by minutes."""
    return (
        watch.groupBy(F.col("location_country").alias("country"))
        .agg(_sessions(watch).alias("sessions"), F.sum(MINUTES).alias("total_watch_minutes"))
        .orderBy(F.desc_nulls_last("total_watch_minutes"), F.asc_nulls_first("country"))
    )


def ratings_vs_popularity(movies: DataFrame, watch: DataFrame, unwatched_views: int = 1) -> DataFrame:
    """Every catalogue title with its rating and audience.

    ``unwatched_views`` is what a title without sessions reports: 1 counts the
    lone row a left join leaves, 0 counts sessions.
    """
    return (
        movies.select("movie_id", "title", "imdb_rating")
        .join(_per_title(watch), "movie_id", "left")
        .select(
            "movie_id",
            "title",
            "imdb_rating",
            F.coalesce(F.col("views"), F.lit(unwatched_views).cast("long")).alias("total_views"),
            F.col("minutes").alias("total_watch_minutes"),
        )
        .orderBy(F.desc("total_views"), F.asc_nulls_first("movie_id"))
    )


def completion_rate(watch: DataFrame) -> DataFrame:
    """Mean progress per session movie id; unknown ids keep their rows."""
    return watch.groupBy("movie_id").agg(
        _mean(watch, "progress_percentage").alias("avg_completion_rate")
    )


def orphan_sessions(watch: DataFrame, movies: DataFrame) -> DataFrame:
    """Sessions that title marts drop: movie id NULL or not in the catalogue.

    The orphan ids are found among the distinct movie ids first, so that sessions
    of known titles, a hot one included, are dropped before anything is grouped.
    """
    lost = watch.select("movie_id").distinct().join(movies.select("movie_id"), "movie_id", "left_anti").select(
        F.col("movie_id").alias("_lost"))
    orphans = watch.join(lost, watch["movie_id"].eqNullSafe(lost["_lost"]), "left_semi").groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(MINUTES).alias("m")
    )
    return orphans.groupBy("movie_id").agg(
        F.sum("n").alias("sessions"),
        F.sum("m").alias("total_watch_minutes"),
        F.count("user_id").alias("users"),
    )


def unwatched_movies(watch: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalogue titles that no session watched."""
    watched = watch.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()
    return movies.select("movie_id", "title").join(watched, "movie_id", "left_anti")


def user_country_insights(watch: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions, viewers and minutes per viewer's home country, ranked by minutes.

    Sessions are folded to one row per user first, so a very active user is a
    single row by the time the users dimension is joined; sessions of users
    missing from the dimension (or with a NULL id) count under a NULL country.
    """
    per_user = watch.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(MINUTES).alias("m")
    )
    homes = users.select("user_id", "country")
    return (
        per_user.join(homes, "user_id", "left")
        .groupBy("country")
        .agg(
            F.sum("n").alias("sessions"),
            F.count("user_id").alias("viewers"),
            F.sum("m").alias("total_watch_minutes"),
        )
        .orderBy(F.desc_nulls_last("total_watch_minutes"), F.asc_nulls_first("country"))
    )


def ranking(mart: str) -> list:
    """Sort order a mart is published in (empty for unsorted marts)."""
    orders = {
        "top_movies": [F.desc_nulls_last("total_watch_minutes"), F.asc("movie_id")],
        "genre_popularity": [F.desc_nulls_last("total_watch_minutes"), F.asc_nulls_first("genre")],
        "daily_active_users": [F.asc_nulls_first("watch_date")],
        "daily_active_users_approx": [F.asc_nulls_first("watch_date")],
        "peak_hours": [F.asc_nulls_first("watch_date")],
        "country_insights": [F.desc_nulls_last("total_watch_minutes"), F.asc_nulls_first("country")],
        "ratings_vs_popularity": [F.desc("total_views"), F.asc_nulls_first("movie_id")],
    }
    return orders.get(mart, [])


MARTS = (
    "user_engagement",
    "top_movies",
    "genre_popularity",
    "daily_active_users",
    "peak_hours",
    "country_insights",
    "ratings_vs_popularity",
    "completion_rate",
)


def all_marts(watch: DataFrame, movies: DataFrame) -> dict[str, DataFrame]:
    """The eight gold marts by name, in publishing order."""
    return {
        "user_engagement": user_engagement(watch),
        "top_movies": top_movies(watch, movies),
        "genre_popularity": genre_popularity(watch, movies),
        "daily_active_users": daily_active_users(watch),
        "peak_hours": peak_hours(watch),
        "country_insights": country_insights(watch),
        "ratings_vs_popularity": ratings_vs_popularity(movies, watch),
        "completion_rate": completion_rate(watch),
    }


TITLE_MARTS = ("top_movies", "genre_popularity", "ratings_vs_popularity")


def freshness(watch: DataFrame, movies: DataFrame) -> DataFrame:
    """Per mart, the latest day of viewing it covers and the latest cleaning run its rows come from.

    Title marts cover only sessions of titles in the catalogue.
    """
    per_title = watch.groupBy("movie_id").agg(F.max("watch_date").alias("day"), F.max("ingestion_date").alias("run"))
    known = movies.select(F.col("movie_id").alias("_title"), F.col("ingestion_date").alias("_run"))
    both = per_title.join(known, per_title["movie_id"] == known["_title"], "full").agg(
        F.max("day").alias("day"), F.max(F.when(F.col("_title").isNotNull(), F.col("day"))).alias("title_day"),
        F.max("run").alias("run"), F.greatest(F.max("run"), F.max("_run")).alias("title_run"))
    return both.select(F.explode(F.array(*[F.struct(
        F.lit(name).alias("mart"), F.col("title_day" if name in TITLE_MARTS else "day").alias("latest_watch_date"),
        F.col("title_run" if name in TITLE_MARTS else "run").alias("silver_run_date")) for name in MARTS])).alias("m")).select("m.*")


def totals_reconcile(watch: DataFrame) -> DataFrame:
    """One row comparing silver's sessions and minutes with three marts' totals.

    The four one-row totals are stacked and folded by label with conditional
    aggregation, so no cross join is needed.
    """
    def totals(df: DataFrame, label: str, sessions: str, minutes: str) -> DataFrame:
        return df.agg(
            F.sum(sessions).cast("long").alias("sessions"),
            F.coalesce(F.sum(minutes), F.lit(0)).cast("long").alias("minutes"),
        ).withColumn("label", F.lit(label))

    silver = watch.select(F.lit(1).alias("s"), F.col(MINUTES).alias("m"))
    parts = [
        totals(silver, "silver", "s", "m"),
        totals(user_engagement(watch), "engagement", "sessions", "total_watch_minutes"),
        totals(peak_hours(watch), "peak", "sessions", "total_watch_minutes"),
        totals(country_insights(watch), "country", "sessions", "total_watch_minutes"),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)

    def pick(label: str, col: str):
        return F.max(F.when(F.col("label") == label, F.col(col)))

    labels = ("silver", "engagement", "peak", "country")
    out = stacked.agg(
        *[F.coalesce(pick(lb, "sessions"), F.lit(0)).cast("long").alias(f"{lb}_sessions") for lb in labels],
        *[F.coalesce(pick(lb, "minutes"), F.lit(0)).cast("long").alias(f"{lb}_minutes") for lb in labels],
    )
    same_sessions = (
        (F.col("silver_sessions") == F.col("engagement_sessions"))
        & (F.col("silver_sessions") == F.col("peak_sessions"))
        & (F.col("silver_sessions") == F.col("country_sessions"))
    )
    same_minutes = (
        (F.col("silver_minutes") == F.col("engagement_minutes"))
        & (F.col("silver_minutes") == F.col("peak_minutes"))
        & (F.col("silver_minutes") == F.col("country_minutes"))
    )
    return out.select(
        "silver_sessions", "engagement_sessions", "peak_sessions", "country_sessions",
        "silver_minutes", "engagement_minutes", "peak_minutes", "country_minutes",
        (same_sessions & same_minutes).alias("consistent"),
    )
