"""Resumable, replay-safe paged ingestion of the source session relation.

Each run copies the next page of at most ``page_size`` source rows into the
bronze batch landing. The page order is: ``watch_date`` read as a date
ascending with NULLs last, then ``session_id``, then the other columns in
table order, all ascending.

Layout of the bronze table::

    <bronze>/batch_id=<n>/watch_date=<day>/part-*.parquet   page n, by day
    <bronze>/_commits/                                      one row per committed page

A page is written into its own ``batch_id`` directory, replacing only that
directory, and then committed by appending ``(batch_id, cursor, rows)`` to the
commit log. A stop between the two steps leaves an uncommitted directory that
readers ignore and that the next run rewrites in the same place. A drain writes many
pages in one job and commits them together. Page 0
replaces the whole table, log included. Compaction writes all rows as one more batch and
commits that it ``replaces`` the earlier ones. The cursor is the number of source
rows loaded so far.

Which rows a page holds is decided by content, not by position: the page is
the first ``page_size`` rows, in page order, of the source minus every
committed bronze row (a multiset difference, so repeated rows are loaded as
often as the source holds them). For a source that only grows at the end this
is exactly positions ``cursor+1 .. cursor+page_size``; rows inserted back-dated
into the middle of the order are picked up too instead of being skipped. The
source is assumed to be insert-only, with one writer per bronze table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from reelflow.contracts import RAW_WATCH_SCHEMA
from reelflow.sources import compaction, storage

PAGE_SIZE = 10_000
# A drain writes and commits up to this many pages together.
PAGES_PER_WRITE = 500
BATCH_COLUMN = "batch_id"
COMMIT_SCHEMA = StructType([
    StructField(BATCH_COLUMN, IntegerType(), False),
    StructField("cursor", LongType(), False),
    StructField("rows", LongType(), False),
    StructField("replaces", BooleanType(), True),
])


def _day():
    return F.expr("try_cast(watch_date AS DATE)")


def _on(days: set) -> Column:
    """Whether a row lies on one of the days; None stands for rows without a readable day."""
    dated = [d for d in days if d is not None]
    on_days = _day().isin(dated) if dated else F.lit(False)
    return on_days | _day().isNull() if None in days else on_days


def page_order(columns: list[str], day: Column | None = None):
    """Sort expressions of the page order over the source's columns; ``day`` may name a column that holds the day already.

    A sort works its expressions out anew in every comparison, so large sorts should read the text of the day only once.
    """
    first = [(_day() if day is None else day).asc_nulls_last(), F.col("session_id").asc_nulls_last()]
    rest = [F.col(f"`{c}`").asc_nulls_last() for c in columns if c != "session_id"]
    return first + rest


@dataclass
class PageResult:
    batch_id: int
    cursor_before: int
    rows: int

    @property
    def cursor_after(self) -> int:
        return self.cursor_before + self.rows


class PagedIngest:
    """Copy the source relation into bronze one ordered page per run."""

    def __init__(self, spark: SparkSession, bronze_path: str, page_size: int = PAGE_SIZE,
                 schema: StructType = RAW_WATCH_SCHEMA):
        self.spark = spark
        self.bronze_path = bronze_path.rstrip("/")
        self.page_size = page_size
        self.schema = schema
        self.commit_path = f"{self.bronze_path}/_commits"

    # -- state ---------------------------------------------------------
    def last_commit(self) -> tuple[int, int]:
        """(last committed batch id, cursor); (-1, 0) when nothing is committed."""
        log = storage.read_optional(self.spark, self.commit_path, COMMIT_SCHEMA)
        if log is None:
            return -1, 0
        row = log.agg(F.max(BATCH_COLUMN).alias("b"), F.max("cursor").alias("c")).first()
        if row is None or row["b"] is None:
            return -1, 0
        return int(row["b"]), int(row["c"])

    def cursor(self) -> int:
        return self.last_commit()[1]

    def stored(self) -> DataFrame | None:
        """The scan of all batches that count: the committed ones, from the last that replaced others on."""
        last, _ = self.last_commit()
        if last < 0:
            return None
        log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_path)
        first = log.where("replaces").agg(F.coalesce(F.max(BATCH_COLUMN), F.lit(0))).first()[0]
        full = StructType([StructField(BATCH_COLUMN, IntegerType(), True), *self.schema.fields])
        df = storage.read_optional(self.spark, self.bronze_path, full)
        return None if df is None else df.where(F.col(BATCH_COLUMN).between(first, last))

    def committed(self) -> DataFrame | None:
        """Bronze rows of committed pages only, the source columns in source order."""
        df = self.stored()
        return None if df is None else storage.decode_day(df).select(*[f"`{c}`" for c in self.schema.fieldNames()])

    def compact(self, rows_per_file: int = compaction.ROWS_PER_FILE) -> bool:
        """Merge small files, leaving rows and cursor as they are; False if no day would have fewer files."""
        df = self.stored()
        files = {} if df is None else compaction.fewer_files(storage.decode_day(df.withColumn("file", F.col("_metadata.file_path"))), rows_per_file)
        if not files:
            return False
        last, cursor = self.last_commit()
        rows = storage.encode_day(self.committed())
        compaction.deal(rows, {storage.DAY_MARK + d if d is not None else None: n for d, n in files.items()}).write.mode("overwrite").partitionBy(
            "watch_date").parquet(f"{self.bronze_path}/{BATCH_COLUMN}={last + 1}")
        self._commit(last + 1, cursor, 0, replaces=True)
        return True

    # -- one run -------------------------------------------------------
    def pending_days(self, source: DataFrame, loaded: DataFrame) -> list[tuple[object, int]]:
        """(day, rows not yet loaded) for every day with such rows, in page order.

        Two per-day counts joined on the day: the result has one row per
        calendar day, however many rows the tables hold.
        """
        src = source.groupBy(_day().alias("d")).agg(F.count(F.lit(1)).alias("n"))
        got = loaded.groupBy(_day().alias("d")).agg(F.count(F.lit(1)).alias("m"))
        diff = (src.join(got, src["d"].eqNullSafe(got["d"]), "left")
                .select(src["d"].alias("d"), (src["n"] - F.coalesce(got["m"], F.lit(0))).alias("n"))
                .where(F.col("n") > 0))
        return sorted(((r["d"], int(r["n"])) for r in diff.collect()), key=lambda t: (t[0] is None, t[0]))

    def _typed(self, source: DataFrame) -> DataFrame:
        return source.select(*[F.col(f"`{c}`").cast(self.schema[c].dataType) for c in self.schema.fieldNames()])

    def next_page(self, source: DataFrame, loaded: DataFrame | None = None,
                  days: list[tuple[object, int]] | None = None) -> DataFrame:
        """The first ``page_size`` rows, in page order, of the source rows not yet loaded.

        Only the earliest days that hold unloaded rows, up to a page's worth,
        take part in the multiset difference; on bronze that filter prunes
        the day partitions.
        """
        source = self._typed(source)
        loaded = self.committed() if loaded is None else loaded
        if loaded is None:
            return self._first_page(source)
        days = self.pending_days(source, loaded) if days is None else days
        chosen, total = [], 0
        for day, n in days:
            chosen.append(day)
            total += n
            if total >= self.page_size:
                break
        if not chosen:
            return source.limit(0)
        on_days = _on(set(chosen))
        return self._first_page(source.where(on_days).exceptAll(loaded.where(on_days)))

    def _first_page(self, pending: DataFrame) -> DataFrame:
        order = page_order(self.schema.fieldNames(), F.col("__day"))
        return pending.withColumn("__day", _day()).orderBy(*order).limit(self.page_size).drop("__day")

    def _pending(self, source: DataFrame, loaded: DataFrame | None) -> DataFrame:
        """All source rows not yet loaded.

        Only days that are loaded in part take part in the multiset difference: a day without loaded rows is pending as a
        whole, and one with as many rows in bronze as in the source is done.
        """
        if loaded is None:
            return source
        days = {day for day, _ in self.pending_days(source, loaded)}
        begun = days & {r["d"] for r in loaded.select(_day().alias("d")).distinct().collect()}
        untouched = source.where(_on(days - begun))
        return untouched.unionByName(source.where(_on(begun)).exceptAll(loaded.where(_on(begun)))) if begun else untouched

    def run(self, source: DataFrame) -> PageResult:
        """Load one page; an empty page writes nothing and leaves the cursor as it is."""
        last, cursor = self.last_commit()
        batch_id = last + 1
        loaded = self.committed()
        days = None
        if loaded is not None:
            days = self.pending_days(self._typed(source), loaded)
            if not days:
                return PageResult(batch_id, cursor, 0)
        page = self.next_page(source, loaded, days).persist()
        try:
            rows = page.count()
            return self._load(page, batch_id, cursor, rows) if rows else PageResult(batch_id, cursor, 0)
        finally:
            page.unpersist()

    def _load(self, page: DataFrame, batch_id: int, cursor: int, rows: int) -> PageResult:
        """Write a page into its own directory, then commit it."""
        if batch_id == 0:
            self._replace_table(page.withColumn(BATCH_COLUMN, F.lit(batch_id)).hint("rebalance", "watch_date"))
        else:
            storage.write_by_day(page, f"{self.bronze_path}/{BATCH_COLUMN}={batch_id}", "overwrite")
        self._commit(batch_id, cursor + rows, rows)
        return PageResult(batch_id, cursor, rows)

    def _replace_table(self, pages: DataFrame) -> None:
        (storage.encode_day(pages).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(BATCH_COLUMN, "watch_date").parquet(self.bronze_path))

    def _commit(self, batch_id: int, cursor: int, rows: int, replaces: bool = False) -> None:
        self._log([(batch_id, cursor, rows, replaces)])

    def _log(self, entries: list[tuple[int, int, int, bool]]) -> None:
        self.spark.createDataFrame(entries, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commit_path)

    def drain(self, source: DataFrame, max_runs: int | None = None) -> list[PageResult]:
        """Load page after page until nothing is left, or ``max_runs`` pages; returns the pages.

        The pages are those of as many single runs, but the source is read only once: all rows not yet loaded are sorted into a
        backlog, and each page is a range of it. Pages are written many at a time; one whose folder a stopped run left behind is
        written on its own, replacing it. After a stop, the next run or drain goes on behind the last committed page.
        """
        last, cursor = self.last_commit()
        backlog, starts = self._backlog(source)
        folders = storage.list_dirs(self.spark, self.bronze_path) if last >= 0 else []
        left = {int(f.split("=")[1]) for f in folders if f.startswith(f"{BATCH_COLUMN}=")}
        pages = []
        for _, _, rows in starts[:max_runs]:
            pages.append(PageResult(last + 1 + len(pages), cursor, rows))
            cursor += rows
        at = 0
        while at < len(pages):
            end = at + 1
            if pages[at].batch_id not in left:
                while end < min(len(pages), at + PAGES_PER_WRITE) and pages[end].batch_id not in left:
                    end += 1
            rows = backlog.where((F.col("place") >= starts[at][0]) & (F.col("place") < starts[end - 1][1]))
            if end == at + 1:
                self._load(rows.drop("place", "page"), pages[at].batch_id, pages[at].cursor_before, pages[at].rows)
            else:
                self._load_many(rows.withColumn(BATCH_COLUMN, (F.col("page") + last + 1).cast("int")).drop("place", "page"), pages[at:end])
            at = end
        return pages

    def _load_many(self, rows: DataFrame, pages: list[PageResult]) -> None:
        """Write rows, which have their page's ``batch_id``, into the directories of new pages, then commit all of them."""
        if pages[0].batch_id == 0:
            self._replace_table(rows)
        else:
            storage.encode_day(rows).write.mode("append").partitionBy(BATCH_COLUMN, "watch_date").parquet(self.bronze_path)
        self._log([(page.batch_id, page.cursor_after, page.rows, False) for page in pages])

    def _backlog(self, source: DataFrame) -> tuple[DataFrame, list[tuple[int, int, int]]]:
        """Rows not yet loaded, written in page order with a rising ``place``, their ``page`` from 0, and (first place, end, rows) of each page.

        Places have gaps between the sorted parts; the size of each part is all that the pages are worked out from.
        """
        pending, order = self._pending(self._typed(source), self.committed()), page_order(self.schema.fieldNames(), F.col("__day"))
        path = storage.work_dir(self.spark, "backlog")
        pending.withColumn("__day", _day()).repartitionByRange(*order).sortWithinPartitions(*order).drop("__day").withColumn(
            "place", F.monotonically_increasing_id()).write.parquet(path)
        backlog = self.spark.read.schema(StructType([*self.schema.fields, StructField("place", LongType())])).parquet(path)
        part = F.shiftright("place", 33)
        sizes = sorted(map(tuple, backlog.groupBy(part.alias("part")).count().collect()))
        firsts, parts, before, total = [], [], 0, sum(n for _, n in sizes)
        for number, n in sizes:
            parts.append((number, before - (number << 33)))
            begun = -(-before // self.page_size) * self.page_size
            firsts += [(number << 33) + at - before for at in range(begun, before + n, self.page_size)]
            before += n
        ends = [*firsts[1:], 1 << 62]
        shifts = F.broadcast(self.spark.createDataFrame(parts, "part bigint, shift bigint"))
        backlog = backlog.join(shifts, part == F.col("part")).withColumn("page", F.floor((F.col("place") + F.col("shift")) / self.page_size)).drop(
            "part", "shift")
        return backlog, [(first, end, min(self.page_size, total - i * self.page_size)) for i, (first, end) in enumerate(zip(firsts, ends))]


def read_bronze_watch(spark: SparkSession, bronze_path: str) -> DataFrame | None:
    """The session rows of a bronze landing, or None when it holds none.

    Of a table that the paged ingest writes, only committed pages count. Any other Parquet
    table, as another team may write it, is read whole with its own schema.
    """
    folders = storage.list_dirs(spark, bronze_path)
    if any(f == "_commits" or f.startswith(f"{BATCH_COLUMN}=") for f in folders):
        return PagedIngest(spark, bronze_path).committed()
    return storage.read_optional(spark, bronze_path)
