"""Contract-driven cleaning: blanks, typing, normalisation, deduplication, audit stamp.

Everything is one ``select`` per table followed by one keyed window, so
Catalyst collapses the projections and the only shuffle is the one on the key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelflow.contracts import AUDIT_COLUMNS, RULE_TYPES, SOURCE_SYSTEM, TableContract
from reelflow.functions import casts, text


# Log2 of the number of words in which repeated keys are marked: 64 million marks take up to some 50 MB.
WORD_BITS = 20


class ContractViolation(ValueError):
    """A landing lacks a column its contract requires."""


def _rule_expr(c: Column, rule: str, dtype) -> Column:
    if rule in ("key", "text"):
        return casts.to_text(c, dtype)
    if rule == "keep":
        return c
    if rule == "trim":
        return text.trim_spaces(casts.to_text(c, dtype))
    if rule == "email":
        return text.normalise_email(casts.to_text(c, dtype))
    if rule == "title":
        return text.title_label(casts.to_text(c, dtype))
    if rule == "int":
        return casts.to_int(c, dtype)
    if rule == "float":
        return casts.to_float(c, dtype)
    if rule == "bool":
        return casts.to_bool(c, dtype)
    if rule == "date":
        return casts.to_date(c, dtype)
    if rule == "timestamp":
        return casts.to_timestamp_utc(c, dtype)
    raise ValueError(f"unknown rule {rule!r}")


def cleaned_column(df: DataFrame, name: str, rule: str | None) -> Column:
    """The cleaned expression of one column: '' to NULL first, then its rule."""
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, StringType):
        c = text.blank_to_null(c)
    if rule is None:
        return c.alias(name)
    out = _rule_expr(c, rule, dtype)
    return out.cast(RULE_TYPES[rule]).alias(name) if rule != "keep" else out.alias(name)


def missing_columns(df: DataFrame, contract: TableContract) -> list[str]:
    present = set(df.columns)
    return sorted(c for c in contract.columns if c not in present)


def extra_columns(df: DataFrame, contract: TableContract) -> list[str]:
    wanted = set(contract.columns)
    return sorted(c for c in df.columns if c not in wanted)


def apply_contract(df: DataFrame, contract: TableContract) -> DataFrame:
    """Type and normalise every column by its rule.

    A closed contract keeps exactly its columns, in its order, and raises
    :class:`ContractViolation` naming any that the input lacks. An open one
    keeps the input's columns in input order and passes unnamed ones through.
    """
    if contract.closed:
        missing = missing_columns(df, contract)
        if missing:
            raise ContractViolation(
                f"{contract.name}: input lacks contract column(s) {', '.join(missing)}"
            )
        names = contract.columns
    else:
        names = df.columns
    return df.select(*[cleaned_column(df, n, contract.rule(n)) for n in names])


def keep_smallest_per_key(df: DataFrame, key: str, order: list[str] | None = None) -> DataFrame:
    """One row per key: the row smallest by ``order`` (default: every column), NULLs last.

    All NULL keys form one group. Spark plans ``row_number() == 1`` with a partial
    WindowGroupLimit before the shuffle, so a hot key is cut down to one row per
    map task before it is exchanged and never lands whole in one task.
    """
    order = [c for c in (order or df.columns) if c != key] or [key]
    w = Window.partitionBy(F.col(f"`{key}`")).orderBy(*[F.col(f"`{c}`").asc_nulls_last() for c in order])
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def _place(key: Column) -> tuple[Column, Column]:
    """Where a key is marked: the number of a 64-bit word, and its bit there."""
    digest = F.xxhash64(key)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), digest.bitwiseAND(63).cast("int"))
    return F.shiftrightunsigned(digest, 64 - WORD_BITS), bit


def mark_repeated(keys: DataFrame) -> DataFrame:
    """Marks for the keys, a single column, that occur more than once; at most ``2 ** WORD_BITS`` rows, however many keys there are.

    Only digests of the keys are moved. Other keys may share a mark.
    """
    key = F.col(f"`{keys.columns[0]}`")
    repeated = keys.groupBy(F.xxhash64(key).alias("digest"), *[c.alias(n) for c, n in zip(_place(key), ("word", "bit"))]).agg(
        F.count(F.lit(1)).alias("n")).where("n > 1")
    return repeated.groupBy(F.col("word").alias("__word")).agg(F.bit_or("bit").alias("__marks"))


def split_by_marks(df: DataFrame, key: Column, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose key has no mark, rows whose key has one). The marks are few enough for every task to hold them."""
    word, bit = _place(key)
    marked = df.join(F.broadcast(marks), word == F.col("__word"), "left")
    hit = F.coalesce(F.col("__marks"), F.lit(0)).bitwiseAND(bit) != 0
    return tuple(marked.where(c).drop("__word", "__marks") for c in (~hit, hit))


def stamp(df: DataFrame, run_date: dt.date) -> DataFrame:
    """Add the audit columns: the run date and the source system label."""
    (date_col, _), (system_col, _) = AUDIT_COLUMNS
    return df.withColumns({date_col: F.lit(run_date), system_col: F.lit(SOURCE_SYSTEM)})


def clean_table(df: DataFrame, contract: TableContract, run_date: dt.date | None) -> DataFrame:
    """Clean, deduplicate and (when ``run_date`` is given) stamp one table."""
    out = keep_smallest_per_key(apply_contract(df, contract), contract.key)
    return stamp(out, run_date) if run_date is not None else out


def union_landings(frames: list[DataFrame]) -> DataFrame:
    """Combine typed landings by column name, repeats kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def _match(rows: DataFrame, others: DataFrame, columns: list[str], how: str) -> DataFrame:
    others = others.select(*[F.col(c).alias(f"__{c}") for c in columns])
    same = [rows[c].eqNullSafe(others[f"__{c}"]) for c in columns]
    return rows.join(others, same, how)


def with_matches(rows: DataFrame, others: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that agree with one of the others in the given columns, NULL equalling NULL."""
    return _match(rows, others, columns, "left_semi")


def without_matches(rows: DataFrame, others: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that agree with none of the others in the given columns, NULL equalling NULL."""
    return _match(rows, others, columns, "left_anti")
