"""Relational sources read over JDBC.

Two reads are offered: a whole relation, cut into parallel slices on a key,
and one ordered page that the database itself evaluates, so that only the
page crosses the connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote(identifier: str) -> str:
    """A double-quoted SQL identifier (case kept)."""
    return '"' + identifier.replace('"', '""') + '"'


def _literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def slice_predicates(key: str, boundaries: list[str]) -> list[str]:
    """WHERE clauses that give every row of a relation exactly one slice.

    One CASE expression numbers the slices, so whatever order the database gives
    text, and for NULL keys too, no row falls in two slices or in none.
    """
    cuts = sorted(set(boundaries))
    if not cuts:
        return ["1 = 1"]
    cases = " ".join(f"WHEN {quote(key)} < {_literal(cut)} THEN {n}" for n, cut in enumerate(cuts))
    return [f"CASE {cases} ELSE {len(cuts)} END = {n}" for n in range(len(cuts) + 1)]


def read_relation(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                  key: str | None = None, boundaries: list[str] | None = None,
                  numeric_bounds: tuple[int, int, int] | None = None) -> DataFrame:
    """Read a whole relation, in parallel when slicing is given.

    ``key`` with ``boundaries`` slices on a text key (one task per range);
    ``key`` with ``numeric_bounds=(lower, upper, partitions)`` uses Spark's
    numeric partitioning, whose outer slices are open-ended. Without either
    the relation is read by one task.
    """
    if key and numeric_bounds:
        lower, upper, parts = numeric_bounds
        return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                               numPartitions=parts, properties=properties)
    if key and boundaries:
        return spark.read.jdbc(url, table, predicates=slice_predicates(key, boundaries), properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def page_sql(table: str, columns: list[str], offset: int, size: int,
             date_column: str = "watch_date", key: str = "session_id",
             date_sql: str | None = None, collation: str | None = None) -> str:
    """One ordered page: the date ascending with NULLs last, the key, then every other column.

    ``OFFSET .. ROWS FETCH NEXT .. ROWS ONLY`` is standard SQL, accepted by
    PostgreSQL and by embedded databases alike. ``date_sql`` replaces the plain cast where
    the column may hold text that is no date, and ``collation`` names the database's binary order of text.
    """
    by = f" COLLATE {collation}" if collation else ""
    order = [f"{date_sql or f'CAST({quote(date_column)} AS DATE)'} ASC NULLS LAST"]
    order += [f"{quote(c)}{by} ASC NULLS LAST" for c in [key, *(c for c in columns if c != key)]]
    cols = ", ".join(quote(c) for c in columns)
    return (f"SELECT {cols} FROM {table} ORDER BY {', '.join(order)} "
            f"OFFSET {int(offset)} ROWS FETCH NEXT {int(size)} ROWS ONLY")


def read_page(spark: SparkSession, url: str, table: str, columns: list[str], offset: int, size: int,
              properties: dict[str, str]) -> DataFrame:
    """The rows at positions offset+1 .. offset+size of the page order, evaluated by the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", page_sql(table, columns, offset, size))
    for k, v in properties.items():
        reader = reader.option(k, v)
    return reader.load()
