"""Parquet sources and sinks, catalog publishing and the shared work area.

Paths may use any Hadoop file system scheme; existence checks go through the
Hadoop FileSystem API, never through the local disk of the Spark driver.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

# Catalog database of the published marts.
GOLD_DATABASE = "reelflow_gold"

# Error classes that mean "nothing is there yet" when reading a path.
ABSENT_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


# First letter of text days in directory names.
DAY_MARK = "d"


class UnreadableTable(RuntimeError):
    """Stored data of a table is lost or can't be read."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it does not exist)."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def count_files(spark: SparkSession, path: str) -> int:
    """Number of data files directly in ``path``; 0 when it does not exist."""
    p, fs = _fs_path(spark, path)
    return sum(s.isFile() and not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p)) if fs.exists(p) else 0


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Only a local session that names none gets a private folder, registered as
    its checkpoint directory; on a cluster the setting is required, because a
    folder on one machine is not shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for job state and outputs")
        root = tempfile.mkdtemp(prefix="reelflow-")
        spark.sparkContext.setCheckpointDir(root)
        log.warning("spark.checkpoint.dir is unset; using %s", root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/reelflow/{name}-{uuid.uuid4().hex[:12]}"


def read_optional(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Read a Parquet table, or return None when the path is missing or holds no data.

    Any other failure (corrupt files, permissions) is raised, so a broken
    table is never mistaken for an absent one.
    """
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        if schema is not None and not path_exists(spark, path):
            return None
        return reader.parquet(path)
    except AnalysisException as e:
        if any(code in str(e.getCondition() or "") or code in str(e) for code in ABSENT_ERRORS):
            return None
        raise


def require_readable(df: DataFrame) -> None:
    """Raise :class:`UnreadableTable` unless every file of a Parquet table can be opened; only footers are read."""
    try:
        df.count()
    except Exception as e:
        raise UnreadableTable("a stored file can't be read") from e


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_dimension(df: DataFrame, path: str) -> None:
    """Replace a dimension as few, evenly sized files.

    The rebalance hint lets adaptive execution merge small shuffle partitions
    up to the advisory size, so a small table lands as one file and a large
    one as files of similar size, without funnelling it through one task.
    """
    df.hint("rebalance").write.mode("overwrite").parquet(path)


def encode_day(df: DataFrame, day_column: str = "watch_date") -> DataFrame:
    """Mark text days with a first letter, as a directory name cannot tell an empty text from NULL."""
    return df.withColumn(day_column, F.concat(F.lit(DAY_MARK), day_column)) if dict(df.dtypes)[day_column] == "string" else df


def decode_day(df: DataFrame, day_column: str = "watch_date") -> DataFrame:
    """Undo :func:`encode_day`; filters on the result still prune directories."""
    return df.withColumn(day_column, F.substring(day_column, 2, 2**31 - 1)) if dict(df.dtypes)[day_column] == "string" else df


def write_by_day(df: DataFrame, path: str, mode: str, day_column: str = "watch_date") -> None:
    """Write partitioned by day; rows of one day are rebalanced into few files.

    Rebalancing by the day column groups each day's rows, and adaptive
    execution splits a day that holds a large share of the rows across tasks.
    """
    writer = encode_day(df, day_column).hint("rebalance", day_column).write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static")
    writer.partitionBy(day_column).parquet(path)


def read_by_day(spark: SparkSession, path: str, schema: StructType, day_column: str = "watch_date") -> DataFrame | None:
    """Read a day-partitioned table with its declared schema, columns in schema order.

    Declaring the schema types the partition column from the directory names
    (NULL days come back as NULL) instead of inferring it.
    """
    df = read_optional(spark, path, schema)
    return None if df is None else decode_day(df, day_column).select(*[F.col(f"`{f.name}`") for f in schema.fields])


def publish_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace the files at ``path`` and show them in the catalog; returns the table read back through the catalog."""
    write_snapshot(df, path)
    return show_table(spark, name, path)


def show_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Show the files at ``path`` in the catalog as ``name`` of the gold database.

    The database holds published marts only, and no table is ever dropped: one that
    exists is pointed at the new files.
    """
    table = f"{GOLD_DATABASE}.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {GOLD_DATABASE}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    else:
        spark.catalog.createTable(table, path=path, source="parquet")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def table_path(data_dir: str, name: str) -> str:
    """Location of a source table inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality of two tables with the same columns, decided on the cluster."""
    cols = [F.col(f"`{c}`") for c in a.columns]
    b = b.select(*cols)
    return a.select(*cols).exceptAll(b).isEmpty() and b.exceptAll(a.select(*cols)).isEmpty()


def compare_tables(spark: SparkSession, first: dict[str, DataFrame], second: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_first, rows_second, same_content) for tables present in both maps."""
    rows = []
    for name, a in first.items():
        b = second[name]
        rows.append((name, a.count(), b.count(), same_rows(a, b)))
    return spark.createDataFrame(
        rows, "table_name string, rows_first bigint, rows_second bigint, same_content boolean"
    )
