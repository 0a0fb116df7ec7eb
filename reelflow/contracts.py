"""Declarative contracts for the three silver tables.

A contract names the key, the rule that types or normalises each column and
whether the table is open (unnamed columns pass through in source order) or
closed (exactly the listed columns, in the listed order). One generic cleaner
(:mod:`reelflow.operators.cleaning`) applies any contract, so a new table only
needs a new contract.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Rule names and the Spark type each one produces.
RULE_TYPES: dict[str, DataType] = {
    "key": StringType(),
    "text": StringType(),
    "keep": StringType(),
    "trim": StringType(),
    "email": StringType(),
    "title": StringType(),
    "int": IntegerType(),
    "float": FloatType(),
    "bool": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}

AUDIT_COLUMNS = (("ingestion_date", DateType()), ("source_system", StringType()))
SOURCE_SYSTEM = "bronze"


@dataclass(frozen=True)
class TableContract:
    name: str
    key: str
    rules: tuple[tuple[str, str], ...]
    closed: bool = False

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.rules]

    def rule(self, column: str) -> str | None:
        for c, r in self.rules:
            if c == column:
                return r
        return None

    def typed_columns(self, rule: str) -> list[str]:
        return [c for c, r in self.rules if r == rule]

    def schema(self, with_audit: bool = True) -> StructType:
        """Silver schema of a closed contract (open tables depend on their source)."""
        fields = [StructField(c, RULE_TYPES[r], True) for c, r in self.rules]
        if with_audit:
            fields += [StructField(c, t, True) for c, t in AUDIT_COLUMNS]
        return StructType(fields)


MOVIES = TableContract(
    name="movies",
    key="movie_id",
    rules=(
        ("movie_id", "key"),
        ("title", "trim"),
        ("content_type", "trim"),
        ("genre_primary", "trim"),
        ("genre_secondary", "trim"),
        ("language", "trim"),
        ("country_of_origin", "trim"),
        ("rating", "trim"),
        ("release_year", "int"),
        ("duration_minutes", "int"),
        ("number_of_seasons", "int"),
        ("number_of_episodes", "int"),
        ("imdb_rating", "float"),
        ("production_budget", "float"),
        ("box_office_revenue", "float"),
        ("is_netflix_original", "bool"),
        ("content_warning", "bool"),
        ("added_to_platform", "date"),
        ("synopsis", "keep"),
    ),
)

USERS = TableContract(
    name="users",
    key="user_id",
    rules=(
        ("user_id", "key"),
        ("name", "keep"),
        ("email", "email"),
        ("age", "int"),
        ("monthly_spend", "float"),
        ("is_active", "bool"),
        ("subscription_start_date", "date"),
        ("created_at", "timestamp"),
        ("country", "title"),
        ("state_province", "title"),
        ("city", "title"),
    ),
)

WATCH_HISTORY = TableContract(
    name="watch_history",
    key="session_id",
    rules=(
        ("session_id", "key"),
        ("user_id", "text"),
        ("movie_id", "text"),
        ("watch_date", "date"),
        ("device_type", "title"),
        ("watch_duration_minutes", "int"),
        ("progress_percentage", "float"),
        ("action", "title"),
        ("quality", "title"),
        ("location_country", "title"),
        ("is_download", "bool"),
        ("user_rating", "int"),
    ),
    closed=True,
)

CONTRACTS = {c.name: c for c in (MOVIES, USERS, WATCH_HISTORY)}

# Raw session columns as the source database holds them: all text.
RAW_WATCH_SCHEMA = StructType([StructField(c, StringType(), True) for c in WATCH_HISTORY.columns])
