"""The load, cleaning and gold stages of the warehouse, and the end-to-end refresh.

Every stage reads its inputs from storage, writes its outputs to storage and
returns small summaries; the caller owns the SparkSession. One run date is
chosen per stage run and stamped on every silver table it writes.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.contracts import MOVIES, USERS, WATCH_HISTORY
from reelflow.functions.text import blank_to_null
from reelflow.operators import marts as mart_ops
from reelflow.operators.cleaning import (
    apply_contract,
    clean_table,
    keep_smallest_per_key,
    stamp,
    union_landings,
)
from reelflow.plans.layout import Layout
from reelflow.sources import storage
from reelflow.sources.paged import PagedIngest, read_bronze_watch
from reelflow.sources.versions import DayVersions
from reelflow.streaming import sessions

log = logging.getLogger(__name__)

SILVER_WATCH_SCHEMA = WATCH_HISTORY.schema(with_audit=True)
APPEND_NEW = "append_new"
APPEND_ALL = "append_all"


def today(spark: SparkSession) -> dt.date:
    """The session's current date, evaluated once so that one run shares one date."""
    return spark.range(1).select(F.current_date().alias("d")).first()["d"]


# -- load stage ------------------------------------------------------------

def load_snapshot(source: DataFrame, bronze_path: str) -> None:
    """Replace a bronze table with the source relation, unchanged."""
    storage.write_snapshot(source, bronze_path)


def load_staged(spark: SparkSession, source: DataFrame, raw_path: str, bronze_path: str) -> None:
    """Copy the source into the raw zone, then the raw copy into bronze; both replaced."""
    storage.write_snapshot(source, raw_path)
    storage.write_snapshot(spark.read.parquet(raw_path), bronze_path)


def full_load(spark: SparkSession, users_source: DataFrame, movies_source: DataFrame,
              layout: Layout) -> None:
    """Full mode: snapshot users into bronze, then movies through the raw zone."""
    load_snapshot(users_source, layout.bronze_users)
    load_staged(spark, movies_source, layout.raw_movies, layout.bronze_movies)


def ingest_page(spark: SparkSession, source: DataFrame, layout: Layout, page_size: int | None = None):
    """Incremental mode: copy the next page of the source sessions into the batch landing."""
    ingest = PagedIngest(spark, layout.batch_landing, **({"page_size": page_size} if page_size else {}))
    return ingest.run(source)


# -- cleaning stage --------------------------------------------------------

def clean_dimension(spark: SparkSession, bronze_path: str, silver_path: str, contract,
                    run_date: dt.date) -> None:
    """Clean one dimension and replace its silver table, written as few files."""
    storage.write_dimension(clean_table(spark.read.parquet(bronze_path), contract, run_date), silver_path)


def merge_landings(landings: list[DataFrame]) -> DataFrame:
    """Type each landing by the session contract, combine them and keep one row per session.

    Each landing is reduced by name to the contract's columns (extras dropped,
    a missing one raises), typed by its own column types, then the landings are
    stacked with repeats kept and the smallest cleaned row per session survives.
    """
    typed = union_landings([apply_contract(df, WATCH_HISTORY) for df in landings])
    return keep_smallest_per_key(typed, WATCH_HISTORY.key)


def read_landings(spark: SparkSession, batch_path: str | None, stream_path: str | None,
                  ) -> dict[str, DataFrame | None]:
    """The batch and stream landings that exist; an absent one maps to None."""
    batch = read_bronze_watch(spark, batch_path) if batch_path is not None else None
    stream = storage.read_optional(spark, stream_path) if stream_path is not None else None
    return {"batch": batch, "stream": stream}


def silver_versions(spark: SparkSession, silver_path: str) -> DayVersions:
    """The versions of silver sessions that batch runs keep."""
    return DayVersions(spark, silver_path, SILVER_WATCH_SCHEMA)


def read_silver_watch(spark: SparkSession, silver_path: str) -> DataFrame | None:
    """Silver sessions, or None when there are none; a table that a stream maintains gives one row per session."""
    if sessions.epochs(spark, silver_path):
        return sessions.read_silver(spark, silver_path)
    return silver_versions(spark, silver_path).read()


def only_new_sessions(rows: DataFrame, silver: DataFrame) -> DataFrame:
    """Raw or cleaned sessions whose id occurs in no silver partition; ids compare exactly, NULL and '' as equal.

    A left anti-join on the id alone: only the id column of silver is read,
    and the join is planned on hashed ids, so it scales with the two key sets.
    """
    known = silver.select(F.col("session_id").alias("__known"))
    return rows.join(known, blank_to_null(rows["session_id"]).eqNullSafe(known["__known"]), "left_anti")


def clean_watch_history(spark: SparkSession, landings: dict[str, DataFrame | None], silver_path: str,
                        run_date: dt.date, mode: str = APPEND_NEW) -> bool:
    """Add the cleaned sessions of the present landings to day-partitioned silver.

    ``append_new`` (the default) adds only sessions whose id is not yet in any
    silver partition, comparing ids exactly and NULL with NULL, so reruns on
    unchanged landings add nothing. ``append_all`` appends every deduplicated
    landing session on every run. Both leave a new version of silver, and fail without
    writing anything if a stored file is lost or unreadable. With no landing present, or
    nothing new in them, nothing is written and False is returned.
    """
    present = [df for df in landings.values() if df is not None]
    if not present:
        log.info("no session landing present; silver sessions left as they are")
        return False
    if mode not in (APPEND_NEW, APPEND_ALL):
        raise ValueError(f"unknown mode {mode!r}")
    streamed, table = sessions.epochs(spark, silver_path), silver_versions(spark, silver_path)
    if streamed:
        storage.require_readable(sessions.read_versions(spark, silver_path))
    else:
        table.require_sound()
    silver = read_silver_watch(spark, silver_path)
    if mode == APPEND_NEW and silver is not None:
        # Known sessions go before the costly typing and deduplication of the rest.
        present = [only_new_sessions(df, silver) if WATCH_HISTORY.key in df.columns else df for df in present]
    new = merge_landings(present)
    if all(df.isEmpty() for df in present):
        log.info("no new session in the landings; silver sessions left as they are")
        return False
    if streamed:
        sessions.write_epoch(new, silver_path, min([sessions.SEED_EPOCH, *streamed]) - 1, run_date)
    else:
        table.commit(stamp(new, run_date), mode)
    return True


def silver_cleaning(spark: SparkSession, layout: Layout, run_date: dt.date | None = None,
                    mode: str = APPEND_NEW) -> dt.date:
    """Cleaning stage: movies, users, then sessions, all with one run date."""
    run_date = run_date or today(spark)
    clean_dimension(spark, layout.bronze_movies, layout.silver("movies"), MOVIES, run_date)
    clean_dimension(spark, layout.bronze_users, layout.silver("users"), USERS, run_date)
    landings = read_landings(spark, layout.batch_landing, layout.stream_landing)
    clean_watch_history(spark, landings, layout.silver("watch_history"), run_date, mode)
    return run_date


# -- gold stage ------------------------------------------------------------

def empty_silver_watch(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SILVER_WATCH_SCHEMA)


def register_silver(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """Expose silver movies, users and watch_history to SQL under those names.

    A missing silver sessions table is exposed as an empty one.
    """
    watch = read_silver_watch(spark, layout.silver("watch_history"))
    tables = {
        "movies": spark.read.parquet(layout.silver("movies")),
        "users": spark.read.parquet(layout.silver("users")),
        "watch_history": watch if watch is not None else empty_silver_watch(spark),
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return {name: spark.table(name) for name in tables}


def gold_marts(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """Gold stage: compute the eight marts from silver and publish each as a catalogued table.

    The table ``mart_freshness`` beside them tells which days and cleaning run they cover.
    """
    silver = register_silver(spark, layout)
    out = {}
    for name, df in mart_ops.all_marts(silver["watch_history"], silver["movies"]).items():
        out[name] = storage.publish_table(spark, df, name, layout.gold(name))
    storage.publish_table(spark, mart_ops.freshness(silver["watch_history"], silver["movies"]), "mart_freshness",
                          layout.gold("mart_freshness"))
    return out


def mart_row_counts(spark: SparkSession, published: dict[str, DataFrame]) -> DataFrame:
    """(mart, rows) for published marts, each counted through the catalog, as one union."""
    frames = [
        df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("mart"), "rows")
        for name, df in published.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def mart_totals(published: dict[str, DataFrame]) -> DataFrame:
    """(mart, rows, total_watch_minutes) of published marts; no minutes for a mart without that column."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows"), (
        F.sum("total_watch_minutes") if "total_watch_minutes" in df.columns else F.lit(None)).cast("long").alias("total_watch_minutes"))
        .select(F.lit(name).alias("mart"), "rows", "total_watch_minutes") for name, df in published.items()]
    return reduce(DataFrame.unionByName, frames)


# -- end-to-end refresh ----------------------------------------------------

FULL = "FULL"
INCREMENTAL = "INCREMENTAL"
STREAM = "KAFKA_STREAM"


def refresh(spark: SparkSession, layout: Layout, mode: str,
            users_source: Callable[[], DataFrame] | None = None,
            movies_source: Callable[[], DataFrame] | None = None,
            sessions_source: Callable[[], DataFrame] | None = None,
            run_date: dt.date | None = None) -> dict[str, DataFrame]:
    """One refresh in one session: load by mode, clean into silver, rebuild gold.

    ``FULL`` snapshots users and movies, ``INCREMENTAL`` copies the next page
    of source sessions and ``KAFKA_STREAM`` loads nothing; all three then run
    the cleaning and gold stages.
    """
    if mode == FULL:
        full_load(spark, users_source(), movies_source(), layout)
    elif mode == INCREMENTAL:
        ingest_page(spark, sessions_source(), layout)
    elif mode != STREAM:
        raise ValueError(f"unknown mode {mode!r}")
    silver_cleaning(spark, layout, run_date)
    return gold_marts(spark, layout)
