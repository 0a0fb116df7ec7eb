"""Session totals from which the gold marts follow changes of silver without reading all sessions again.

One row stands for the sessions that one user, title or country has on one day. Totals of different parts of silver
may simply be stacked: every mart adds them up. Nothing is ever subtracted, so latest days, distinct viewers and
means stay exact when sessions go.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from reelflow.operators import marts
from reelflow.operators.cleaning import with_matches, without_matches

LEVELS = ("user_id", "movie_id", "location_country")
MEASURES = {
    "sessions": LongType(),
    "watch_duration_minutes": LongType(),
    "with_watch_duration_minutes": LongType(),
    "progress_percentage": DoubleType(),
    "with_progress_percentage": LongType(),
}
TOTALS_SCHEMA = StructType([StructField(name, kind) for name, kind in (
    {"level": StringType(), "key": StringType(), "watch_date": DateType()} | MEASURES | {"ingestion_date": DateType()}).items()])

# Key of each mart, and the level and column of the totals that it groups by. Title marts also depend on the catalogue.
KEYS = {
    "user_engagement": ("user_id", "user_id", "user_id"),
    "top_movies": ("movie_id", "movie_id", None),
    "genre_popularity": ("genre", "movie_id", None),
    "daily_active_users": ("watch_date", "user_id", "watch_date"),
    "peak_hours": ("watch_date", "user_id", "watch_date"),
    "country_insights": ("country", "location_country", "location_country"),
    "ratings_vs_popularity": ("movie_id", "movie_id", None),
    "completion_rate": ("movie_id", "movie_id", "movie_id"),
}
MEANS = ("avg_session_minutes", "avg_completion_rate")


def session_totals(watch: DataFrame) -> DataFrame:
    """Totals of silver sessions per day and user, title and country, in one pass over them."""
    level = F.coalesce(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in LEVELS])
    key = F.coalesce(*[F.when(F.grouping(c) == 0, F.col(c)) for c in LEVELS])
    totals = watch.groupingSets([["watch_date", c] for c in LEVELS], "watch_date", *LEVELS).agg(
        level.alias("level"), key.alias("key"), F.count(F.lit(1)).alias("sessions"),
        *[f(c).alias(name) for c in ("watch_duration_minutes", "progress_percentage") for f, name in ((F.sum, c), (F.count, f"with_{c}"))],
        F.max("ingestion_date").alias("ingestion_date"))
    return totals.select(*TOTALS_SCHEMA.fieldNames())


def at_level(totals: DataFrame, level: str) -> DataFrame:
    """The totals of one level, with its key under the name that sessions have for it."""
    return totals.where(F.col("level") == level).withColumnRenamed("key", level)


def marts_of(totals: DataFrame, movies: DataFrame) -> dict[str, DataFrame]:
    """The eight marts, equal to those of the sessions that the totals sum up."""
    users, titles, countries = (at_level(totals, level) for level in LEVELS)
    return {
        "user_engagement": marts.user_engagement(users),
        "top_movies": marts.top_movies(titles, movies),
        "genre_popularity": marts.genre_popularity(titles, movies),
        "daily_active_users": marts.daily_active_users(users),
        "peak_hours": marts.peak_hours(users),
        "country_insights": marts.country_insights(countries),
        "ratings_vs_popularity": marts.ratings_vs_popularity(movies, titles),
        "completion_rate": marts.completion_rate(titles),
    }


def changed_keys(gone: DataFrame, new: DataFrame) -> DataFrame:
    """(level, key, watch_date) whose sums differ between totals that were replaced and those that came."""
    keys = ["level", "key", "watch_date"]
    gone, new = (df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in MEASURES]) for df in (gone, new))
    return without_matches(gone, new, keys + [*MEASURES]).unionByName(without_matches(new, gone, keys + [*MEASURES])).select(*keys).distinct()


def updated_marts(before: dict[str, DataFrame], changed: DataFrame, totals: DataFrame, days: set[dt.date | None],
                  movies: DataFrame) -> dict[str, DataFrame]:
    """Marts after a change of silver: rows of changed keys are computed from the totals, all others are taken from ``before``.

    All changes lie on the given ``days``, so that marts per day read only their totals. Marts of catalogue titles are
    computed whole from the totals per title, as the catalogue may have changed as well.
    """
    day = F.col("watch_date")
    of_days = totals.where(day.isin([d for d in days if d is not None]) | (day.isNull() if None in days else F.lit(False)))
    out = marts_of(totals, movies)
    for name, (key, level, column) in KEYS.items():
        if column is not None:
            touched = at_level(changed, level).select(column).distinct()
            source = of_days if column == "watch_date" else totals
            rows = with_matches(at_level(source, level), touched, [column])
            kept = without_matches(before[name], touched.withColumnRenamed(column, key), [key])
            out[name] = kept.unionByName(getattr(marts, name)(rows))
    return out


def mart_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per mart, how many of its keys came, went, changed in another column, or stayed as they were.

    NULL is a key like any other. Means count as changed beyond a relative 1e-12, which the order of additions can't cause.
    """
    def changed(column: str):
        a, b = F.col(f"a.{column}"), F.col(f"b.{column}")
        close = F.abs(a - b) <= 1e-12 * F.greatest(F.abs(a), F.abs(b)) if column in MEANS else F.lit(False)
        return ~(a.eqNullSafe(b) | F.coalesce(close, F.lit(False)))

    frames = []
    for name, (key, _, _) in KEYS.items():
        values = [c for c in after[name].columns if c != key]
        row, none = F.struct(*values), F.lit(None)
        sides = before[name].select(key, row.alias("b"), none.alias("a")).unionByName(after[name].select(key, none.alias("b"), row.alias("a")))
        pairs = sides.groupBy(key).agg(F.first("b", ignorenulls=True).alias("b"), F.first("a", ignorenulls=True).alias("a"))
        kind = F.when(F.col("b").isNull(), "added").when(F.col("a").isNull(), "removed").when(
            reduce(lambda x, y: x | y, [changed(c) for c in values]), "changed").otherwise("unchanged")
        frames.append(pairs.select(kind.alias("kind")).agg(
            *[F.count_if(F.col("kind") == k).alias(f"rows_{k}") for k in ("added", "removed", "changed", "unchanged")]).select(F.lit(name).alias("mart"), "*"))
    return reduce(DataFrame.unionByName, frames)
