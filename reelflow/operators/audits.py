"""Data-quality reports over raw and silver tables.

Each report is a single aggregation pass per table (conditional sums), with
the per-column results unpivoted by ``stack``; no report collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from reelflow.contracts import TableContract
from reelflow.operators.cleaning import apply_contract, cleaned_column, extra_columns, missing_columns

TYPED_RULES = ("int", "float", "bool", "date", "timestamp")


def key_audit(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """rows, distinct non-NULL keys, NULL-key rows and keys held by several rows."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count(key).cast("long").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_key_rows"),
        F.count(F.when(F.col("n") > 1, F.lit(1))).cast("long").alias("duplicate_keys"),
    )


def cast_failures(raw: DataFrame, contract: TableContract, table_name: str | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """Per typed column: raw values present (not NULL, not '') and those cleaning made NULL."""
    columns = columns or [c for c, r in contract.rules if r in TYPED_RULES]
    table_name = table_name or contract.name
    aggs = []
    for c in columns:
        raw_c = F.col(f"`{c}`")
        if isinstance(raw.schema[c].dataType, StringType):
            present = raw_c.isNotNull() & (raw_c != "")
        else:
            present = raw_c.isNotNull()
        cleaned = cleaned_column(raw, c, contract.rule(c))
        aggs.append(F.count(F.when(present, F.lit(1))).alias(f"p_{c}"))
        aggs.append(F.count(F.when(present & cleaned.isNull(), F.lit(1))).alias(f"f_{c}"))
    counts = raw.agg(*aggs)
    pairs = ", ".join(f"'{c}', `p_{c}`, `f_{c}`" for c in columns)
    return counts.selectExpr(
        f"stack({len(columns)}, {pairs}) AS (column_name, raw_present, failed)"
    ).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("raw_present").cast("long"),
        F.col("failed").cast("long"),
    )


def cast_failures_many(parts: list[tuple[DataFrame, TableContract, list[str] | None]],
                       table_name: str) -> DataFrame:
    """Cast failures over several raw inputs that feed one table, summed per column."""
    frames = [cast_failures(df, contract, table_name, cols) for df, contract, cols in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("table_name", "column_name").agg(
        F.sum("raw_present").cast("long").alias("raw_present"),
        F.sum("failed").cast("long").alias("failed"),
    )


def key_conflicts(raw: DataFrame, contract: TableContract, table_name: str | None = None) -> DataFrame:
    """Keys whose raw rows still differ after cleaning, with the number of distinct versions."""
    cleaned = apply_contract(raw, contract).distinct()
    return key_conflicts_of_cleaned(cleaned, contract.key, table_name or contract.name)


def key_conflicts_of_cleaned(cleaned_distinct: DataFrame, key: str, table_name: str) -> DataFrame:
    return (
        cleaned_distinct.groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            F.col("versions").cast("long"),
        )
    )


LANDING_CHECK_SCHEMA = StructType([
    StructField("landing", StringType(), False),
    StructField("present", BooleanType(), False),
    StructField("rows", LongType(), True),
    StructField("missing_columns", ArrayType(StringType()), True),
    StructField("extra_columns", ArrayType(StringType()), True),
])


def landing_check(spark: SparkSession, landings: dict[str, DataFrame | None],
                  contract: TableContract) -> DataFrame:
    """One row per landing: presence, row count, missing and extra contract columns.

    Column lists come from the schemas alone; each present landing's rows are
    counted by one aggregation job, and the report rows are stacked as a union.
    """
    frames = []
    for name, df in landings.items():
        if df is None:
            frames.append(spark.createDataFrame([(name, False, 0, [], [])], LANDING_CHECK_SCHEMA))
            continue
        missing, extra = missing_columns(df, contract), extra_columns(df, contract)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("landing"),
                F.lit(True).alias("present"),
                F.col("rows").cast("long"),
                F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
                F.array(*[F.lit(c) for c in extra]).cast("array<string>").alias("extra_columns"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def landing_lag(stream: DataFrame) -> DataFrame:
    """Deliveries per UTC day of ``event_time`` with percentiles of their lag in seconds.

    A percentile is the smallest lag that at least that share of the day's rows do not exceed. Rows are ranked
    within each second of lag, above the number of rows in earlier seconds, so no task sorts a whole day.
    """
    seen, got = F.unix_micros("event_time"), F.unix_micros("received_at")
    lags = stream.select(F.date_from_unix_date(F.floor(seen / 86_400_000_000).cast("int")).alias("event_day"), (got - seen).alias("lag"))
    counts = lags.groupBy("event_day", "lag").agg(F.count("*").alias("n")).withColumn("second", F.floor(F.col("lag") / 1_000_000))
    days = Window.partitionBy("event_day")
    seconds = counts.groupBy("event_day", "second").agg(F.sum("n").alias("of_second")).select(
        "event_day", "second", F.sum("of_second").over(days).alias("deliveries"),
        (F.sum("of_second").over(days.orderBy("second")) - F.col("of_second")).alias("before"))
    ranked = counts.join(seconds, ["event_day", "second"]).withColumn(
        "upto", F.col("before") + F.sum("n").over(Window.partitionBy("event_day", "second").orderBy("lag")))
    return ranked.groupBy("event_day").agg(
        F.max("deliveries").alias("deliveries"),
        *[(F.min(F.when(F.col("upto") * 100 >= F.col("deliveries") * p, F.col("lag"))) / 1e6).alias(f"p{p}_seconds") for p in (50, 95, 99)],
        (F.max("lag") / 1e6).alias("max_seconds"))
