"""Text files: raw daily files and headerless seed CSVs in, report CSVs out and back."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What an unquoted empty field is read as before it becomes NULL; a control
# character, so that quoted empty text stays text.
NO_VALUE = "\x01"

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_FILES = 16


def read_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headerless, positional CSV read with a fixed schema.

    Permissive: a value that does not fit its type becomes NULL and the row
    is kept. Times are ISO-8601 with an offset, such as 2024-02-01T10:00:00Z.
    Quoted values can hold line breaks and doubled quotes, so each file is read
    by one task; a large table comes as a folder of files. A line feed ends a
    row, and carriage returns belong to their value. An empty field is
    NULL, and a quoted empty one is empty text.
    """
    return (spark.read.schema(schema).option("header", False).option("mode", "PERMISSIVE")
            .option("multiLine", True).option("lineSep", "\n").option("escape", '"').option("nullValue", NO_VALUE)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX").csv(path))


def read_dated_lines(spark: SparkSession, root: str, file_name: str, date_column: str) -> DataFrame:
    """Lines of every file `<root>/<date>/<file_name>`: the date, a line number and the line.

    The line number rises in file order, with gaps: its high part is the place
    of the split in the file, its low part counts lines within the task. Spark's
    splits are far larger than the 64 KB that the high part tells apart.
    """
    split = F.shiftleft(F.shiftright(F.col("_metadata.file_block_start"), 16), 33)
    return (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", file_name).text(root)
            .select(F.regexp_extract("_metadata.file_path", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$", 1)
                    .cast("date").alias(date_column),
                    (split + F.monotonically_increasing_id().bitwiseAND(2**33 - 1)).alias("line_no"),
                    F.col("value").alias("line")))


def write_report_csv(df: DataFrame, path: str) -> None:
    """A report as CSV files with a header, replacing what `path` held."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_single_csv(df: DataFrame, path: str, order: Sequence[Column] = ()) -> None:
    """A report as one CSV file with a header, its rows in `order`.

    The rows are computed in parallel; only the finished ones go to the writer.
    """
    write_report_csv(df.repartition(1).sortWithinPartitions(*order) if order else df.repartition(1), path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A report CSV with its header skipped, typed by `schema`; malformed rows fail the read."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


@contextmanager
def files_kept_open(spark: SparkSession) -> Iterator[None]:
    """Let each task write to several partition folders at once, so that its rows need no sort by folder.

    With more folders than `MOST_OPEN_FILES` Spark sorts the rest. A number that the session sets stays.
    """
    before = spark.conf.get(OPEN_FILES, None)
    if before not in (None, "0"):
        yield
        return
    spark.conf.set(OPEN_FILES, MOST_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES)


def csv_rows(spark: SparkSession, folder: str, partition: str, values: Sequence) -> dict:
    """Rows in the partitions `values` of a folder of CSV files with headers: their lines, which needn't be parsed, but one a file."""
    lines = spark.read.text(folder).where(F.col(partition).isin(values)).groupBy(partition, F.col("_metadata.file_path").alias("_file")).count()
    return {r[0]: r[1] for r in lines.groupBy(partition).agg(F.sum(F.col("count") - 1)).collect()}


def partition_values(spark: SparkSession, folder: str, column: str,
                     finished: bool = False) -> list[str]:
    """Values of the folders `<column>=<value>` in `folder`; with `finished`, of complete writes only."""
    return [name.split("=", 1)[1] for name in folder_names(spark, folder, finished)
            if name.startswith(f"{column}=")]


def folder_names(spark: SparkSession, folder: str, finished: bool = False) -> list[str]:
    """Names of the folders in `folder`; with `finished`, of those whose write has ended."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and (
                not finished or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            found.append(name)
    return sorted(found)
