"""Titles recommended to each viewer by what is popular and which genres they prefer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVERY_GENRE = "all"


def recommend_titles(watch: DataFrame, movies: DataFrame, count: int = 10, caution: float = 100.0) -> DataFrame:
    """The ``count`` titles that each viewer is likeliest to watch next: (user_id, rank, movie_id, title, score).

    A title scores its distinct viewers, raised where the viewer has watched more of its genre than others do; ``caution`` is
    the number of watched titles at which their own taste weighs as much as everybody's. Only titles that somebody watched and this
    viewer didn't are recommended, all of them if there are fewer. Ties go to more viewers, then to the smaller id. Sessions without a
    viewer or a catalogue title don't count; titles without a genre form one.

    Nobody's list is ranked against the whole catalogue. With n titles of a genre watched, the best new ones are among its
    first n + ``count``; genres never watched are raised by nothing, so theirs are among the first of all titles. Only the
    catalogue itself, whose size doesn't depend on the sessions, is put in order as a whole.
    """
    genre = F.concat(F.lit("genre "), F.coalesce(F.concat(F.lit(":"), "genre_primary"), F.lit("")))
    catalogue = movies.where(F.col("movie_id").isNotNull()).select("movie_id", "title", genre.alias("genre"))
    watched = watch.where(F.col("user_id").isNotNull()).select("user_id", "movie_id").distinct().join(catalogue.drop("title"), "movie_id")

    viewers = catalogue.join(watched.groupBy("movie_id").agg(F.count("*").alias("viewers")), "movie_id")
    share = F.sum("viewers").over(Window.partitionBy("genre")) / F.sum("viewers").over(Window.partitionBy(F.lit(1)))
    first = [F.desc("viewers"), F.asc("movie_id")]
    titles = viewers.withColumn("share", share)
    lists = titles.withColumn("list", F.col("genre")).unionByName(titles.withColumn("list", F.lit(EVERY_GENRE)))
    charts = lists.withColumn("place", F.row_number().over(Window.partitionBy("list").orderBy(*first)))

    # One row per viewer with the lists they draw on: each genre they watched, without the titles ``seen``, and all titles, without
    # the genres seen. No viewer reaches further down than the titles they watched and ``count`` more, so the charts end there and go
    # to the viewers; a viewer's rows stay where they are.
    genres = watched.groupBy("user_id", F.col("genre").alias("list")).agg(F.count("*").alias("n"), F.collect_list("movie_id").alias("seen"))
    tastes = genres.groupBy("user_id").agg(F.collect_list(F.struct("list", "n", "seen")).alias("lists"), F.sum("n").alias("total"))
    everything = F.struct(F.lit(EVERY_GENRE).alias("list"), F.col("total").alias("n"), F.col("lists.list").alias("seen"))
    places = tastes.select("user_id", "total", F.inline(F.concat("lists", F.array(everything)))).select(
        "*", F.explode(F.sequence(F.lit(1), (F.col("n") + count).cast("int"))).alias("place"))
    reach = watched.groupBy("user_id").count().agg((F.max("count") + count).alias("reach"))
    charts = charts.join(F.broadcast(reach), F.col("place") <= F.col("reach")).drop("reach")
    general = F.col("list") == EVERY_GENRE
    new = places.join(F.broadcast(charts), ["list", "place"]).where(
        ~F.array_contains("seen", F.when(general, F.col("genre")).otherwise(F.col("movie_id"))))
    own = F.when(general, 0).otherwise(F.col("n"))
    scored = new.withColumn("score", F.col("viewers") * (1 + own / (caution * F.col("share"))) * (caution / (F.col("total") + caution)))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), *first)
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("user_id", "rank", "movie_id", "title", "score")
