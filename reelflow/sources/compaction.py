"""Fewer, larger files for day-partitioned session tables. What to write is decided here; each kind of table switches to it in its own way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_FILE = 2_000_000


def files_per_day(rows: DataFrame, day: str = "watch_date") -> DataFrame:
    """(day, rows, files) of a scan with its ``file`` names."""
    return rows.groupBy(day).agg(F.count("*").alias("rows"), F.count_distinct("file").alias("files"))


def fewer_files(rows: DataFrame, rows_per_file: int, day: str = "watch_date") -> dict:
    """The number of files that each day needs; empty if no day has more than that. One row per day reaches the driver."""
    found = [(r[day], r["files"], -(-r["rows"] // rows_per_file)) for r in files_per_day(rows, day).collect()]
    return {d: min(n, enough) for d, n, enough in found} if any(n > enough for _, n, enough in found) else {}


def deal(rows: DataFrame, files: dict, day: str = "watch_date") -> DataFrame:
    """Rows dealt to tasks so that each day is written by as many as it needs files, by a hash of the whole row."""
    large = [x for d, n in files.items() if d is not None and n > 1 for x in (F.lit(d), F.lit(n))]
    sizes = F.create_map(*large)[F.col(day)] if large else F.lit(None)
    if files.get(None, 1) > 1:
        sizes = F.when(F.col(day).isNull(), files[None]).otherwise(sizes)
    return rows.repartition(F.col(day), F.pmod(F.xxhash64(*rows.columns), F.coalesce(sizes, F.lit(1))))


def report(table: str, rows: DataFrame, before: DataFrame, after: DataFrame, day: str = "watch_date") -> DataFrame:
    """(table_name, watch_date, rows, files_before, files_after) for each day that has ``rows``; the other two are of :func:`files_per_day`."""
    days = rows.groupBy(F.col(day).alias("d")).agg(F.count("*").alias("rows"))
    for name, files in (("files_before", before), ("files_after", after)):
        files = files.select(F.col(day).alias("__d"), F.col("files").alias(name))
        days = days.join(files, F.col("d").eqNullSafe(F.col("__d")), "left").drop("__d")
    return days.select(F.lit(table).alias("table_name"), F.col("d").cast("string").alias("watch_date"), "rows", "files_before", "files_after")
