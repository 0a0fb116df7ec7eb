"""Day-partitioned tables that change in one step and keep their earlier versions.

Layout::

    <table>/run=<n>/watch_date=<day>/part-*.parquet   the rows that version n brought, by day
    <table>/_versions/                                one row per version: the parts it is made of

A run writes its rows first and then appends its version to the log, as one small file. Readers take the parts of the
newest version, so a stop at any moment leaves the old or the new table, never a mixture, and a repeated run writes
the same folder again. No part is ever changed or removed: earlier versions stay readable. Days that earlier
jobs wrote directly below the table count as its version 0. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelflow.sources import storage

LOG_SCHEMA = "version int, label string, parts map<string, bigint>"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """``parts`` maps each folder of the version to its number of data files."""

    number: int
    label: str | None = None
    parts: dict[str, int] = field(default_factory=dict)


class DayVersions:
    """A table partitioned by ``day_column``, a date, in versions."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, day_column: str = "watch_date"):
        self.spark, self.path, self.schema, self.day = spark, path.rstrip("/"), schema, day_column

    # -- reading -------------------------------------------------------
    def versions(self) -> list[int]:
        """Numbers of all committed versions."""
        log = storage.read_optional(self.spark, f"{self.path}/_versions", StructType.fromDDL(LOG_SCHEMA))
        return [] if log is None else sorted(r["version"] for r in log.select("version").collect())

    def version(self, number: int | None = None) -> Version | None:
        """A version, by default the newest; None for a table that doesn't exist yet."""
        known = self.versions()
        if not known:
            days = [d for d in storage.list_dirs(self.spark, self.path) if d.startswith(f"{self.day}=")]
            return Version(0, None, self._files_of(days)) if days else None
        number = known[-1] if number is None else number
        row = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/_versions").where(F.col("version") == number).first()
        if row is None:
            raise ValueError(f"{self.path} has no version {number}")
        return Version(row["version"], row["label"], row["parts"])

    def read(self, number: int | None = None) -> DataFrame | None:
        """The rows of a version, by default the newest; None for a table that doesn't exist yet."""
        version = self.version(number)
        return None if version is None else self.read_parts(version.parts)

    def read_parts(self, parts: Iterable[str]) -> DataFrame:
        frames = [f.select(*self.schema.fieldNames()) for f in self._frames(parts)]
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], self.schema)

    def _frames(self, parts: Iterable[str], **options: str) -> list[DataFrame]:
        """One scan of the parts that runs wrote, and one of those directly below the table."""
        parts = sorted(parts)
        groups = [p for p in parts if p.startswith("run=")], [p for p in parts if not p.startswith("run=")]
        reader = self.spark.read.schema(self.schema).options(basePath=self.path, **options)
        return [reader.parquet(*[f"{self.path}/{p}" for p in group]) for group in groups if group]

    # -- checking ------------------------------------------------------
    def _files_of(self, parts: Iterable[str]) -> dict[str, int]:
        """Number of data files in each of the given folders; 0 for a folder that is gone."""
        return {p: storage.count_files(self.spark, f"{self.path}/{p}") for p in parts}

    def damage(self) -> dict[str, str]:
        """Parts of the newest version that are ``missing`` or ``unreadable``. The footer of every file is read, no column."""
        version = self.version()
        if version is None:
            return {}
        found = self._files_of(version.parts)
        sound: dict[str, int] = {}
        for frame in self._frames([p for p, n in found.items() if n], ignoreCorruptFiles="true"):
            folder = F.regexp_extract(F.url_decode("_metadata.file_path"), f"/((?:run=\\d+/)?{self.day}=[^/]*)/[^/]*$", 1)
            files = frame.select(folder.alias("part"), F.col("_metadata.file_name").alias("file")).distinct()
            sound |= {r["part"]: r["count"] for r in files.groupBy("part").count().collect()}
        return {p: "unreadable" if found[p] else "missing" for p, n in version.parts.items() if not found[p] or sound.get(p, 0) < n}

    def require_sound(self) -> None:
        damage = self.damage()
        if damage:
            raise storage.UnreadableTable(f"{self.path}: {len(damage)} damaged parts, such as {min(damage)}")

    def parts(self) -> dict[str, int]:
        """The newest version's parts; none for a table that doesn't exist yet."""
        version = self.version()
        return version.parts if version else {}

    def parts_on(self, days: Iterable[dt.date | None]) -> dict[str, int]:
        """The newest version's parts on the given days."""
        days = set(days)
        return {p: n for p, n in self.parts().items() if self.day_of(p) in days}

    @staticmethod
    def day_of(part: str) -> dt.date | None:
        """The day whose rows a part holds; None for rows without a day."""
        day = part.rpartition("=")[2]
        return None if day == NO_DAY else dt.date.fromisoformat(day)

    # -- changing ------------------------------------------------------
    def commit(self, rows: DataFrame, label: str, replaced: Iterable[str] = ()) -> Version:
        """Add ``rows`` and leave out the ``replaced`` parts, as the next version."""
        version = self.version() or Version(0)
        run = f"run={version.number + 1}"
        storage.write_by_day(rows, f"{self.path}/{run}", "overwrite", self.day)
        written = self._files_of(f"{run}/{d}" for d in storage.list_dirs(self.spark, f"{self.path}/{run}"))
        kept = {p: n for p, n in version.parts.items() if p not in set(replaced)}
        return self._log(Version(version.number + 1, label, kept | written))

    def restore(self, number: int, label: str) -> Version:
        """Make an earlier version's rows current again, as the next version."""
        return self._log(Version(self.version().number + 1, label, self.version(number).parts))

    def _log(self, version: Version) -> Version:
        entry = self.spark.createDataFrame([(version.number, version.label, version.parts)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/_versions")
        return version
