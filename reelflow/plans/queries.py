"""Runnable jobs over a folder of source tables.

Every function takes a SparkSession and ``data_dir``, a folder holding the
source tables as ``<name>.parquet`` (``users``, ``movies``, ``watch_history``,
``watch_stream``, ``watch_arrivals``), and returns a DataFrame. Jobs that
write do so in a fresh folder under the shared checkpoint root and return
what they read back, so the result shows what storage really holds.

In these jobs the batch landing is the ``watch_history`` table and the stream
landing is ``watch_stream``; the source relations of the load jobs are the
``users``, ``movies`` and ``watch_history`` tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.contracts import MOVIES, RAW_WATCH_SCHEMA, USERS, WATCH_HISTORY
from reelflow.operators import activity, audits, charts, churn, recommendations
from reelflow.operators import marts as mart_ops
from reelflow.operators.cleaning import apply_contract, clean_table, stamp
from reelflow.plans import stages
from reelflow.plans.layout import Layout
from reelflow.sources import storage
from reelflow.sources.paged import PagedIngest

# -- inputs ----------------------------------------------------------------


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return storage.read_table(spark, data_dir, name)


def _landings(spark: SparkSession, data_dir: str) -> dict[str, DataFrame | None]:
    return stages.read_landings(
        spark,
        storage.table_path(data_dir, "watch_history"),
        storage.table_path(data_dir, "watch_stream"),
    )


def source_layout(spark: SparkSession, data_dir: str, name: str, with_batch: bool = True) -> Layout:
    """A fresh warehouse whose bronze zone is the given source tables."""
    paths = {
        "bronze_users": storage.table_path(data_dir, "users"),
        "bronze_movies": storage.table_path(data_dir, "movies"),
        "stream_landing": storage.table_path(data_dir, "watch_stream"),
    }
    if with_batch:
        paths["batch_landing"] = storage.table_path(data_dir, "watch_history")
    return Layout(storage.work_dir(spark, name), paths)


def silver_sessions(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Silver sessions as session cleaning produces them on empty silver (not written)."""
    run_date = run_date or stages.today(spark)
    present = [df for df in _landings(spark, data_dir).values() if df is not None]
    return stamp(stages.merge_landings(present), run_date)


def silver_movies(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    run_date = run_date or stages.today(spark)
    return clean_table(_table(spark, data_dir, "movies"), MOVIES, run_date)


def silver_users(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    run_date = run_date or stages.today(spark)
    return clean_table(_table(spark, data_dir, "users"), USERS, run_date)


# -- cleaning --------------------------------------------------------------


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver movies written from the movies table, read back."""
    layout = source_layout(spark, data_dir, "clean_movies")
    stages.clean_dimension(spark, layout.bronze_movies, layout.silver("movies"), MOVIES, stages.today(spark))
    return spark.read.parquet(layout.silver("movies"))


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver users written from the users table, read back."""
    layout = source_layout(spark, data_dir, "clean_users")
    stages.clean_dimension(spark, layout.bronze_users, layout.silver("users"), USERS, stages.today(spark))
    return spark.read.parquet(layout.silver("users"))


def _clean_watch_runs(spark: SparkSession, data_dir: str, name: str, runs: int, mode: str) -> DataFrame:
    layout = source_layout(spark, data_dir, name)
    run_date = stages.today(spark)
    for _ in range(runs):
        stages.clean_watch_history(spark, _landings(spark, data_dir), layout.silver("watch_history"),
                                   run_date, mode)
    out = stages.read_silver_watch(spark, layout.silver("watch_history"))
    return out if out is not None else stages.empty_silver_watch(spark)


def clean_watch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-partitioned silver sessions after one cleaning run on empty silver, read back."""
    return _clean_watch_runs(spark, data_dir, "clean_watch_history", 1, stages.APPEND_NEW)


def clean_watch_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sessions after two cleaning runs on unchanged landings: no session added twice."""
    return _clean_watch_runs(spark, data_dir, "clean_watch_rerun", 2, stages.APPEND_NEW)


APPEND_ALL_RUNS = 2


def clean_watch_append_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sessions after ``APPEND_ALL_RUNS`` runs in the append-everything parity mode."""
    return _clean_watch_runs(spark, data_dir, "clean_watch_append_all", APPEND_ALL_RUNS, stages.APPEND_ALL)


def merge_watch_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both landings typed and merged into one row per session, without writing."""
    present = [df for df in _landings(spark, data_dir).values() if df is not None]
    return stages.merge_landings(present)


def landing_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing: presence, rows and the contract columns it lacks or adds."""
    return audits.landing_check(spark, _landings(spark, data_dir), WATCH_HISTORY)


def silver_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stage on empty silver; rows and distinct keys of each silver table."""
    layout = source_layout(spark, data_dir, "silver_cleaning")
    stages.silver_cleaning(spark, layout)
    tables = {
        "movies": (spark.read.parquet(layout.silver("movies")), MOVIES.key),
        "users": (spark.read.parquet(layout.silver("users")), USERS.key),
        "watch_history": (stages.read_silver_watch(spark, layout.silver("watch_history")), WATCH_HISTORY.key),
    }
    frames = []
    for name, (df, key) in tables.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        frames.append(per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_keys"))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


# -- loads -----------------------------------------------------------------


def load_users_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze users after a snapshot of the users relation, read back."""
    layout = Layout(storage.work_dir(spark, "load_users_snapshot"))
    stages.load_snapshot(_table(spark, data_dir, "users"), layout.bronze_users)
    return spark.read.parquet(layout.bronze_users)


def load_movies_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze movies after copying the movies relation through the raw zone, read back."""
    layout = Layout(storage.work_dir(spark, "load_movies_staged"))
    stages.load_staged(spark, _table(spark, data_dir, "movies"), layout.raw_movies, layout.bronze_movies)
    return spark.read.parquet(layout.bronze_movies)


def _row_counts(named: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    frames = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(n).alias(label), "rows")
              for n, df in named.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full mode load; row count of each table written."""
    layout = Layout(storage.work_dir(spark, "full_load"))
    stages.full_load(spark, _table(spark, data_dir, "users"), _table(spark, data_dir, "movies"), layout)
    return _row_counts({
        "bronze_users": spark.read.parquet(layout.bronze_users),
        "raw_movies": spark.read.parquet(layout.raw_movies),
        "bronze_movies": spark.read.parquet(layout.bronze_movies),
    })


# -- paged ingest ----------------------------------------------------------


def _sessions_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "watch_history").select(*RAW_WATCH_SCHEMA.fieldNames())


def _bronze_readback(ingest: PagedIngest) -> DataFrame:
    out = ingest.committed()
    return out if out is not None else ingest.spark.createDataFrame([], RAW_WATCH_SCHEMA)


def ingest_watch_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first page (cursor 0) of the source sessions, as written to bronze."""
    ingest = PagedIngest(spark, Layout(storage.work_dir(spark, "ingest_watch_page")).batch_landing)
    ingest.run(_sessions_source(spark, data_dir))
    return _bronze_readback(ingest)


def ingest_watch_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after paging the whole source in, one page per run, from an empty cursor."""
    ingest = PagedIngest(spark, Layout(storage.work_dir(spark, "ingest_watch_drain")).batch_landing)
    ingest.drain(_sessions_source(spark, data_dir))
    return _bronze_readback(ingest)


def day_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions written by day with overwrite, then appended again, read back by name."""
    path = storage.work_dir(spark, "day_partitioned_write")
    rows = _sessions_source(spark, data_dir)
    storage.write_by_day(rows, path, "overwrite")
    storage.write_by_day(rows, path, "append")
    return storage.read_by_day(spark, path, RAW_WATCH_SCHEMA)


# -- marts -----------------------------------------------------------------


def _publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    gold = Layout(storage.work_dir(spark, f"gold_{name}")).gold(name)
    return storage.publish_table(spark, df, name, gold)


def _mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    watch = silver_sessions(spark, data_dir)
    movies = silver_movies(spark, data_dir)
    df = mart_ops.all_marts(watch, movies)[name]
    out = _publish(spark, name, df)
    order = mart_ops.ranking(name)
    return out.orderBy(*order) if order else out


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, minutes and latest day per user, published as gold user_engagement."""
    return _mart(spark, data_dir, "user_engagement")


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched titles ranked by minutes, published as gold top_movies."""
    return _mart(spark, data_dir, "top_movies")


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary genres ranked by minutes, published as gold genre_popularity."""
    return _mart(spark, data_dir, "genre_popularity")


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers and minutes per day, published as gold daily_active_users."""
    return _mart(spark, data_dir, "daily_active_users")


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and minutes per day, published as gold peak_hours."""
    return _mart(spark, data_dir, "peak_hours")


def country_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and minutes per session country, published as gold country_insights."""
    return _mart(spark, data_dir, "country_insights")


def ratings_vs_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title with rating and audience, published as gold ratings_vs_popularity."""
    return _mart(spark, data_dir, "ratings_vs_popularity")


def completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean progress per session movie id, published as gold completion_rate."""
    return _mart(spark, data_dir, "completion_rate")


def ratings_vs_popularity_zero_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title with rating and audience, unwatched titles reporting 0 views."""
    watch = silver_sessions(spark, data_dir)
    return mart_ops.ratings_vs_popularity(silver_movies(spark, data_dir), watch, unwatched_views=0)


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers per day (HyperLogLog++), exact minutes."""
    return mart_ops.daily_active_users_approx(silver_sessions(spark, data_dir))


def mart_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the per-user, per-day and per-country marts account for all of silver?"""
    return mart_ops.totals_reconcile(silver_sessions(spark, data_dir))


def user_country_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, viewers and minutes per viewer home country (from silver users)."""
    run_date = stages.today(spark)
    return mart_ops.user_country_insights(silver_sessions(spark, data_dir, run_date),
                                          silver_users(spark, data_dir, run_date))


def orphan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose movie id is NULL or not in the catalogue, per movie id."""
    return mart_ops.orphan_sessions(silver_sessions(spark, data_dir), silver_movies(spark, data_dir))


def unwatched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue titles without any session."""
    return mart_ops.unwatched_movies(silver_sessions(spark, data_dir), silver_movies(spark, data_dir))


def viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per starting month, how many of its viewers watch in each later month."""
    return activity.viewer_retention(silver_sessions(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the streamed sessions that start and the most that run at once."""
    stream = _table(spark, data_dir, "watch_stream")
    return activity.peak_concurrency(stages.merge_landings([stream]), stream)


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each viewer is to have no session in the four weeks from June 2024 on."""
    return churn.churn_risk(silver_sessions(spark, data_dir), dt.date(2024, 6, 1))


def recommend_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten titles new to each viewer, learned from the sessions before June 2024."""
    earlier = silver_sessions(spark, data_dir).where(F.col("watch_date") < F.lit(dt.date(2024, 6, 1)))
    return recommendations.recommend_titles(earlier, silver_movies(spark, data_dir))


def weekly_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's ten most watched titles per week, with their move since the week before."""
    return charts.weekly_charts(silver_sessions(spark, data_dir), silver_movies(spark, data_dir))


def title_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What subscribers pay, divided among the titles they watch, per month."""
    return charts.title_revenue(silver_sessions(spark, data_dir), silver_users(spark, data_dir), silver_movies(spark, data_dir))


# -- audits ----------------------------------------------------------------


def silver_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key uniqueness of the three cleaned tables."""
    run_date = stages.today(spark)
    parts = [
        audits.key_audit(silver_movies(spark, data_dir, run_date), "movies", MOVIES.key),
        audits.key_audit(silver_users(spark, data_dir, run_date), "users", USERS.key),
        audits.key_audit(silver_sessions(spark, data_dir, run_date), "watch_history", WATCH_HISTORY.key),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


WATCH_TYPED = ["watch_date", "watch_duration_minutes", "progress_percentage", "is_download", "user_rating"]


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed column, present raw values and those that cleaning turned into NULL."""
    landings = [df for df in _landings(spark, data_dir).values() if df is not None]
    parts = [
        audits.cast_failures(_table(spark, data_dir, "movies"), MOVIES),
        audits.cast_failures(_table(spark, data_dir, "users"), USERS),
        audits.cast_failures_many([(df, WATCH_HISTORY, WATCH_TYPED) for df in landings], "watch_history"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose raw rows still disagree after cleaning, with their number of versions."""
    landings = [df for df in _landings(spark, data_dir).values() if df is not None]
    typed = [apply_contract(df, WATCH_HISTORY) for df in landings]
    sessions = typed[0]
    for t in typed[1:]:
        sessions = sessions.unionByName(t)
    parts = [
        audits.key_conflicts(_table(spark, data_dir, "movies"), MOVIES),
        audits.key_conflicts(_table(spark, data_dir, "users"), USERS),
        audits.key_conflicts_of_cleaned(sessions.distinct(), WATCH_HISTORY.key, "watch_history"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- stages end to end -------------------------------------------------------


def _mart_counts(spark: SparkSession, published: dict[str, DataFrame]) -> DataFrame:
    return stages.mart_row_counts(spark, published)


def gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the source tables into silver, then publish the eight marts; rows per mart."""
    layout = source_layout(spark, data_dir, "gold_marts")
    stages.silver_cleaning(spark, layout)
    return _mart_counts(spark, stages.gold_marts(spark, layout))


def mart_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which days of viewing and which cleaning run the published marts cover."""
    layout = source_layout(spark, data_dir, "mart_freshness")
    stages.silver_cleaning(spark, layout)
    stages.gold_marts(spark, layout)
    return spark.read.parquet(layout.gold("mart_freshness"))


def _warehouse(spark: SparkSession, data_dir: str, name: str) -> Layout:
    """Empty storage except the stream landing, which is the watch_stream table."""
    return Layout(storage.work_dir(spark, name), {"stream_landing": storage.table_path(data_dir, "watch_stream")})


def _full_load_from(spark: SparkSession, data_dir: str, layout: Layout) -> None:
    stages.full_load(spark, _table(spark, data_dir, "users"), _table(spark, data_dir, "movies"), layout)


def refresh_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full mode end to end: snapshot dimensions, clean, rebuild gold; rows per mart."""
    layout = _warehouse(spark, data_dir, "refresh_full")
    published = stages.refresh(
        spark, layout, stages.FULL,
        users_source=lambda: _table(spark, data_dir, "users"),
        movies_source=lambda: _table(spark, data_dir, "movies"),
    )
    return _mart_counts(spark, published)


def refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental mode after a full load: one session page, clean, rebuild gold; rows per mart."""
    layout = _warehouse(spark, data_dir, "refresh_incremental")
    _full_load_from(spark, data_dir, layout)
    published = stages.refresh(spark, layout, stages.INCREMENTAL,
                               sessions_source=lambda: _sessions_source(spark, data_dir))
    return _mart_counts(spark, published)


def refresh_stream_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream mode after a full load: no source reads, clean the landings, rebuild gold."""
    layout = _warehouse(spark, data_dir, "refresh_stream_mode")
    _full_load_from(spark, data_dir, layout)
    return _mart_counts(spark, stages.refresh(spark, layout, stages.STREAM))


def refresh_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two stream-mode refreshes on unchanged bronze: silver and gold counts and content compared."""
    layout = _warehouse(spark, data_dir, "refresh_rerun")
    _full_load_from(spark, data_dir, layout)
    run_date = stages.today(spark)

    def current() -> dict[str, DataFrame]:
        silver = {
            "movies": spark.read.parquet(layout.silver("movies")),
            "users": spark.read.parquet(layout.silver("users")),
            "watch_history": stages.read_silver_watch(spark, layout.silver("watch_history")),
        }
        return {**silver, **{m: spark.read.parquet(layout.gold(m)) for m in mart_ops.MARTS}}

    stages.refresh(spark, layout, stages.STREAM, run_date=run_date)
    snapshot_root = layout.state("first_run")
    first = {}
    for name, df in current().items():
        storage.write_snapshot(df, f"{snapshot_root}/{name}")
        first[name] = spark.read.parquet(f"{snapshot_root}/{name}")
    stages.refresh(spark, layout, stages.STREAM, run_date=run_date)
    second = current()
    return storage.compare_tables(spark, first, second)


def refresh_plain_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and minutes of each mart after a refresh whose batch landing another team wrote as plain Parquet."""
    layout = Layout(storage.work_dir(spark, "refresh_plain_landing"))
    stages.full_load(spark, storage.read_table(spark, data_dir, "users"), storage.read_table(spark, data_dir, "movies"), layout)
    storage.write_snapshot(storage.read_table(spark, data_dir, "watch_history"), layout.batch_landing)
    storage.write_snapshot(storage.read_table(spark, data_dir, "watch_stream"), layout.stream_landing)
    return stages.mart_totals(stages.refresh(spark, layout, stages.STREAM))


def stream_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late sessions reach the stream landing, per UTC day of viewing."""
    return audits.landing_lag(storage.read_table(spark, data_dir, "watch_stream"))
