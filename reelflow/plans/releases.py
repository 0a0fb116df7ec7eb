"""Releases of the gold marts: all are published together or not at all, and they follow silver by its changes.

Layout::

    <gold>/releases/release=<n>/<mart>    the marts of release n
    <gold>/releases/_log/                 one row per release
    <state>/mart_totals/                  session totals per day, in versions that follow those of silver

A release is written whole before its one-row entry joins the log; then the catalog's tables are pointed at it. A stop at any moment
leaves the old or the new release as the newest, and running again ends in the same state. Earlier releases stay readable.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelflow.contracts import MOVIES, USERS, WATCH_HISTORY
from reelflow.operators import mart_totals, marts
from reelflow.plans import stages
from reelflow.plans.layout import Layout
from reelflow.sources import storage
from reelflow.sources.versions import DayVersions
from reelflow.streaming import sessions

LOG_SCHEMA = "number int, totals int, silver_rows map<string, bigint>"
SILVER_KEYS = {"movies": MOVIES.key, "users": USERS.key, "watch_history": WATCH_HISTORY.key}


@dataclass(frozen=True)
class Release:
    """``totals`` is the version of the session totals it was made from; ``silver_rows`` the size of each silver table then."""

    number: int
    totals: int
    silver_rows: dict[str, int]


class MartReleases:
    """The releases of one warehouse's marts. Silver sessions must be kept by batch runs."""

    def __init__(self, spark: SparkSession, layout: Layout):
        self.spark, self.layout, self.path = spark, layout, layout.gold("releases")
        self.totals = DayVersions(spark, layout.state("mart_totals"), mart_totals.TOTALS_SCHEMA)

    def newest(self) -> Release | None:
        log = storage.read_optional(self.spark, f"{self.path}/_log", StructType.fromDDL(LOG_SCHEMA))
        row = None if log is None else log.orderBy(F.desc("number")).first()
        return None if row is None else Release(**row.asDict())

    def read(self, number: int) -> dict[str, DataFrame]:
        """The marts of a release."""
        return {name: self.spark.read.parquet(f"{self.path}/release={number}/{name}") for name in marts.MARTS}

    def _follow_silver(self) -> None:
        """Bring the session totals up to the newest version of silver, reading only what that version brought.

        Days that lost a part are summed again; days that only gained one get the totals of the new part beside the old.
        """
        path = self.layout.silver("watch_history")
        if sessions.epochs(self.spark, path):
            raise ValueError(f"{path} is maintained by a stream, which refreshes marts itself")
        silver = stages.silver_versions(self.spark, path)
        new, last = silver.version(), self.totals.version()
        if new is None or (last and new.number and last.label == str(new.number)):
            return
        if last and int(last.label) in silver.versions():
            old = silver.version(int(last.label)).parts
            summed_again = {silver.day_of(p) for p in old if p not in new.parts}
            replaced = self.totals.parts_on(summed_again)
        else:  # nothing to start from
            old, summed_again, replaced = {}, set(), self.totals.parts()
        parts = [p for p in new.parts if p not in old or silver.day_of(p) in summed_again]
        self.totals.commit(mart_totals.session_totals(silver.read_parts(parts)), str(new.number), replaced)

    def publish(self) -> Release:
        """Release marts that equal those of silver as it is now. Only rows whose sessions changed since the last release are computed."""
        self._follow_silver()
        last, version = self.newest(), self.totals.version()
        movies, users = (self.spark.read.parquet(self.layout.silver(name)) for name in ("movies", "users"))
        parts = version.parts if version else {}
        totals = self.totals.read_parts(parts)
        changed = None
        if last is None:
            out = mart_totals.marts_of(totals, movies)
        else:
            old = self.totals.version(last.totals).parts if last.totals else {}
            gone, new = set(old) - set(parts), set(parts) - set(old)
            changed = mart_totals.changed_keys(self.totals.read_parts(gone), self.totals.read_parts(new)).persist()
            days = {self.totals.day_of(p) for p in gone | new}
            out = mart_totals.updated_marts(self.read(last.number), changed, totals, days, movies)
        rows = {"movies": movies.count(), "users": users.count(),
                "watch_history": mart_totals.at_level(totals, "movie_id").agg(F.sum("sessions")).first()[0] or 0}
        release = Release(last.number + 1 if last else 1, version.number if version else 0, rows)
        out["mart_freshness"] = marts.freshness(mart_totals.at_level(totals, "movie_id"), movies)
        for name, df in out.items():
            order = marts.ranking(name)
            storage.write_snapshot(df.orderBy(*order) if order else df, f"{self.path}/release={release.number}/{name}")
        if changed is not None:
            changed.unpersist()
        entry = self.spark.createDataFrame([(release.number, release.totals, release.silver_rows)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/_log")
        self.show()
        return release

    def show(self) -> dict[str, DataFrame]:
        """Point the catalog's tables at the newest release; also puts them right after a stop on the way."""
        number = self.newest().number
        return {name: storage.show_table(self.spark, name, f"{self.path}/release={number}/{name}") for name in (*marts.MARTS, "mart_freshness")}

    # -- checks before a release ----------------------------------------
    def measure(self) -> dict[str, float]:
        """What a release is judged by: repeated keys and unknown titles in silver, and the rows it lost since the last release."""
        silver, last = stages.register_silver(self.spark, self.layout), self.newest()
        rows, repeated = {}, 0
        for name, df in silver.items():
            counts = df.groupBy(SILVER_KEYS[name]).agg(F.count(F.lit(1)).alias("n")).agg(F.sum("n"), F.sum(F.col("n") - 1)).first()
            rows[name] = counts[0] or 0
            repeated += counts[1] or 0
        unknown = marts.orphan_sessions(silver["watch_history"], silver["movies"]).agg(F.sum("sessions")).first()[0] or 0
        before = last.silver_rows if last else {}
        return {
            "repeated_keys": float(repeated),
            "unknown_titles": unknown / rows["watch_history"] if unknown else 0.0,
            "lost_rows": max([0.0, *[(n - rows[name]) / n for name, n in before.items() if n]]),
        }


# Most that each check lets pass.
ALLOWED = {"repeated_keys": 0.0, "unknown_titles": 0.05, "lost_rows": 0.1}
CHECKS_SCHEMA = "check_name string, measured double, allowed double, passed boolean, published boolean"


def gated_refresh(spark: SparkSession, layout: Layout, run_date: dt.date | None = None, allowed: dict[str, float] | None = None) -> DataFrame:
    """Clean the landings into silver and release the marts if silver passes every check; readers keep the old marts otherwise.

    Returns one row per check. ``allowed`` changes the limits of :data:`ALLOWED`.
    """
    allowed, releases = ALLOWED | (allowed or {}), MartReleases(spark, layout)
    stages.silver_cleaning(spark, layout, run_date)
    measured = releases.measure()
    passed = {name: value <= allowed[name] for name, value in measured.items()}
    published = all(passed.values())
    if published:
        releases.publish()
    return spark.createDataFrame([(n, v, float(allowed[n]), passed[n], published) for n, v in measured.items()], CHECKS_SCHEMA)
