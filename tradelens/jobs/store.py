"""Dated Parquet snapshots of the platform's tables, reports and quarantine.

Layout under one root folder:

    tables/<table>/load_date=<D>/     day partitions (orders, leads, weblogs) or
                                      full versions (companies, customers, products)
    quarantine/<source>/file_date=<D>/
    reports/<report>/load_date=<D>/   CSV with a header
    state/                            sums of each day for its reports (see report_state)
    parsed/<source>/rejected=<flag>/  all lines of a table, good and rejected ones apart
    audit/                            append-only load events

A day partition holds the rows loaded that day, so the state as of D is every
partition up to D. A dimension partition is a whole version, so its state as
of D is the latest version up to D. Each write replaces exactly the
partitions it owns and never the one being read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens import schemas
from tradelens.sources.feeds import Parsed
from tradelens.sources.files import csv_rows, files_kept_open, partition_values, read_report_csv, write_report_csv

DAY_TABLES = {
    "orders": T.StructType(schemas.ORDER_FIELDS),
    "leads": schemas.LEADS,
    "weblogs": schemas.WEBLOGS,
}
VERSIONED_TABLES = {
    "companies": schemas.COMPANIES,
    "customers": schemas.CUSTOMERS,
    "products": schemas.PRODUCTS,
}
TABLE_SCHEMAS = {**DAY_TABLES, **VERSIONED_TABLES}
PARTITION = "load_date"


def _day(value) -> str:
    return value.isoformat() if isinstance(value, dt.date) else str(value)


class SnapshotStore:
    """Reads and writes the dated tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # paths
    def table_dir(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def partition_dir(self, table: str, day) -> str:
        return f"{self.table_dir(table)}/{PARTITION}={_day(day)}"

    def report_dir(self, report: str, day) -> str:
        return f"{self.root}/reports/{report}/{PARTITION}={_day(day)}"

    def quarantine_dir(self, source: str) -> str:
        return f"{self.root}/quarantine/{source}"

    # writes
    def _stored_columns(self, table: str, df: DataFrame) -> DataFrame:
        schema = TABLE_SCHEMAS[table]
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in schema.fields if f.name != PARTITION])

    def write_partition(self, df: DataFrame, table: str, day) -> int:
        """Replace one date's partition of a table; returns the rows written.

        The partition folder is written directly, so an empty day still gets
        a typed, empty partition that replaces an earlier one.
        """
        self._stored_columns(table, df).write.mode("overwrite").parquet(
            self.partition_dir(table, day), compression="zstd")
        return self.spark.read.parquet(self.partition_dir(table, day)).count()

    def write_days(self, df: DataFrame, table: str, days: Iterable[dt.date],
                   date_col: str) -> None:
        """Replace the partitions of `days` from a DataFrame holding several days.

        One distributed write with dynamic partition overwrite replaces the
        days that have rows; each day without rows gets an empty partition,
        which replaces whatever an earlier load left there. Only days that are
        stored already are looked up in `df` for it: any other day has rows if
        the write made its partition.
        """
        days = sorted(set(days))
        before = set(days).intersection(self.versions(table))
        stored = df.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[table].fields],
            F.col(date_col).cast("date").alias(PARTITION))
        in_range = stored.where(F.col(PARTITION).isin(days))
        reloaded = stored.where(F.col(PARTITION).isin(sorted(before))).select(PARTITION).distinct()
        with_rows = {r[0] for r in reloaded.collect()} if before else set()
        # Rebalancing on the day gives about one file per day, while adaptive
        # execution still splits an oversized day over several tasks.
        (in_range.hint("rebalance", PARTITION).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION)
         .parquet(self.table_dir(table), compression="zstd"))
        with_rows |= set(self.versions(table)) - before
        empty = self.spark.createDataFrame([], TABLE_SCHEMAS[table])
        for day in days:
            if day not in with_rows:
                self.write_partition(empty, table, day)

    def write_quarantine(self, bad: DataFrame, days: Iterable[dt.date] | None = None,
                         sources: Iterable[str] = ()) -> None:
        """Replace the quarantined lines of the given source file dates.

        Lines stored earlier for `sources` on `days` are cleared first, so a
        corrected file leaves none of its old errors behind.
        """
        nothing = self.spark.createDataFrame([], "line_no bigint, line string, reason string")
        for source in sources:
            stored = set(self._dates(f"{self.root}/quarantine/source={source}", "file_date"))
            for day in sorted(stored.intersection(days or ())):
                nothing.write.mode("overwrite").parquet(
                    f"{self.root}/quarantine/source={source}/file_date={_day(day)}")
        out = bad.select("source", "file_date", "line_no", "line", "reason")
        if days is not None:
            out = out.where(F.col("file_date").isin(sorted(set(days))))
        (out.hint("rebalance", "source", "file_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("source", "file_date")
         .parquet(f"{self.root}/quarantine"))

    def quarantined_rows(self, sources: Iterable[str], day: dt.date) -> int:
        """How many lines of one file date the quarantine holds for `sources`."""
        folders = [f"{self.root}/quarantine/source={s}" for s in sources]
        stored = [f"{f}/file_date={_day(day)}" for f in folders if day in self._dates(f, "file_date")]
        return self.spark.read.parquet(*stored).count() if stored else 0

    def write_report(self, df: DataFrame, report: str, day) -> int:
        """Write a report for a date as CSV with a header, replacing it."""
        write_report_csv(df, self.report_dir(report, day))
        return self.spark.read.option("header", True).csv(self.report_dir(report, day)).count()

    def write_reports_by_day(self, df: DataFrame, report: str, days: Iterable[dt.date],
                             order: list | None = None, dealt_out: bool = False) -> dict[dt.date, int]:
        """Replace a report's files for several days from one DataFrame with a load_date.

        Each day's rows go to CSV files with a header, each in `order`; only a
        large day takes more than one. Days without rows get a header-only
        file. Rows that are `dealt_out` already, with few days in a task, are
        not moved again. Returns the rows written per day.
        """
        days = sorted(set(days))
        rows = df.where(F.col(PARTITION).isin(days))
        folder = f"{self.root}/reports/{report}"
        if not dealt_out:
            rows = rows.hint("rebalance", PARTITION)
        if order:
            rows = rows.sortWithinPartitions(PARTITION, *order)
        with files_kept_open(self.spark):
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .option("header", True).partitionBy(PARTITION).csv(folder))
        counts = {day: n for day, n in csv_rows(self.spark, folder, PARTITION, days).items() if n}
        empty = df.drop(PARTITION).limit(0)
        for day in days:
            if day not in counts:
                self.write_report(empty, report, day)
        return {day: counts.get(day, 0) for day in days}

    def keep_table(self, df: DataFrame, name: str, partition: str | None = None) -> DataFrame:
        """Write a whole table, in folders by `partition` if given, and return what was stored."""
        path = f"{self.root}/current/{name}"
        if partition:
            df.hint("rebalance", partition).write.partitionBy(partition).parquet(path, compression="zstd")
        else:
            df.write.parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def keep_parsed(self, parsed: Parsed, source: str) -> Parsed:
        """Parse lines once: write good rows and rejected lines to a folder each, and return what was stored."""
        path, lines = f"{self.root}/parsed/{source}", parsed.lines
        lines.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(path)
        schema = T.StructType([*lines.schema.fields, T.StructField("rejected", T.BooleanType())])
        stored = self.spark.read.schema(schema).parquet(path)
        return Parsed(stored.where("not rejected").select(parsed.good.columns),
                      stored.where("rejected").select(parsed.bad.columns), stored.drop("rejected"))

    def keep_quarantine(self, bad: DataFrame) -> DataFrame:
        """Write rejected lines per source and date and return what was stored."""
        self.write_quarantine(bad)
        return self.spark.read.schema(bad.schema).parquet(f"{self.root}/quarantine").select(bad.columns)

    # reads
    def read(self, table: str) -> DataFrame:
        """Every stored partition of a table, with its load_date."""
        schema = T.StructType(TABLE_SCHEMAS[table].fields
                              + [T.StructField(PARTITION, T.DateType())])
        return (self.spark.read.schema(schema).option("basePath", self.table_dir(table))
                .parquet(self.table_dir(table)))

    def day_rows(self, table: str, as_of) -> DataFrame:
        """A day table as it stood on `as_of`: every partition up to that date."""
        return self.read(table).where(F.col(PARTITION) <= F.lit(_day(as_of)).cast("date"))

    def read_report(self, report: str, schema: T.StructType) -> DataFrame:
        """Every stored day of a report, with its load_date."""
        days = T.StructType([*schema.fields, T.StructField(PARTITION, T.DateType())])
        return read_report_csv(self.spark, f"{self.root}/reports/{report}", days)

    def versions(self, table: str) -> list[dt.date]:
        """Dates of the stored versions, from the folder listing (no data is read)."""
        return self._dates(self.table_dir(table), PARTITION)

    def _dates(self, folder: str, column: str) -> list[dt.date]:
        """Dates of the partitions of `folder` by `column`."""
        return [dt.date.fromisoformat(v) for v in partition_values(self.spark, folder, column)]

    def version(self, table: str, as_of) -> DataFrame:
        """A versioned table as it stood on `as_of`: its latest version up to then."""
        as_of = dt.date.fromisoformat(_day(as_of))
        usable = [d for d in self.versions(table) if d <= as_of]
        if not usable:
            raise FileNotFoundError(f"no version of {table} on or before {as_of}")
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            self.partition_dir(table, usable[-1]))

    def valid_versions(self, table: str, first: dt.date, last: dt.date) -> DataFrame:
        """The versions of a table that are valid on some day of [first, last].

        `valid_from` and `valid_to` are the days of the range on which a row's version is the latest.
        """
        dates = self.versions(table)
        used = sorted({max((d for d in dates if d <= first), default=first), *(d for d in dates if first < d <= last)})
        if used[0] not in dates:
            raise FileNotFoundError(f"no version of {table} on or before {first}")
        ends = [d - dt.timedelta(days=1) for d in used[1:]] + [last]
        rows = self.spark.read.schema(T.StructType([*TABLE_SCHEMAS[table].fields, T.StructField(PARTITION, T.DateType())])).option(
            "basePath", self.table_dir(table)).parquet(*[self.partition_dir(table, d) for d in used])
        until = F.create_map(*[F.lit(x) for pair in zip(used, ends, strict=True) for x in pair])
        return rows.withColumn("valid_from", F.greatest(F.col(PARTITION), F.lit(first))).withColumn(
            "valid_to", until[F.col(PARTITION)]).drop(PARTITION)
