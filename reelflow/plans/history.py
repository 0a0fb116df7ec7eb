"""Keeps every version of a dimension's rows across full loads, which otherwise overwrite it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from reelflow.contracts import TableContract
from reelflow.operators.cleaning import without_matches
from reelflow.sources.versions import DayVersions

FROM, TO = "valid_from", "valid_to"


def history_table(spark: SparkSession, path: str, contract: TableContract) -> DayVersions:
    """The history below ``path``, partitioned by the day on which a row's version ended; current rows have none."""
    schema = StructType(contract.schema(with_audit=False).fields).add(FROM, DateType()).add(TO, DateType())
    return DayVersions(spark, path, schema, TO)


def load_history(table: DayVersions, snapshot: DataFrame, day: dt.date) -> bool:
    """Compare a snapshot of ``day`` with the current rows, and keep what changed; False if nothing did.

    A row that the snapshot lacks or holds otherwise ends on that day, and one it brings begins. Rows are the same if all columns
    are, NULL equalling NULL. Only current rows are written again: versions that ended stay where they are. Snapshots must come in
    the order of their days. One loaded on the day of the last change corrects that day: versions that began on it leave no trace.
    """
    columns = [c for c in table.schema.fieldNames() if c not in (FROM, TO)]
    snapshot = snapshot.select(*columns).persist()
    try:
        return _load(table, snapshot, day, columns)
    finally:
        snapshot.unpersist()


def _load(table: DayVersions, snapshot: DataFrame, day: dt.date, columns: list[str]) -> bool:
    open_parts = table.parts_on([None])
    current = table.read_parts(open_parts)
    last = table.read_parts(table.parts()).agg(F.greatest(F.max(FROM), F.max(TO))).first()[0]
    if last is not None and day < last:
        raise ValueError(f"the history already has changes of {last}")
    begun, ended = without_matches(snapshot, current, columns), without_matches(current, snapshot, columns)
    if begun.isEmpty() and ended.isEmpty():
        return False
    kept = without_matches(current, ended, columns[:1])  # the key comes first
    rows = kept.unionByName(ended.where(F.col(FROM) < F.lit(day)).withColumn(TO, F.lit(day))).unionByName(
        begun.withColumns({FROM: F.lit(day), TO: F.lit(None).cast("date")}))
    table.commit(rows, f"snapshot of {day}", open_parts)
    return True
