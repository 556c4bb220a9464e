"""Take over an order history that was kept as one full copy of all orders a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.jobs.store import PARTITION, SnapshotStore
from tradelens.schemas import MONEY, ORDER_COLUMNS, ORDERS
from tradelens.sources.files import folder_names

# Copies hold prices as floating-point numbers.
COPIED_ORDERS = T.StructType([
    T.StructField(f.name, T.DoubleType() if f.dataType == MONEY else f.dataType) for f in ORDERS.fields])
REPEATS_A_STEP = 10_000


def read_daily_copies(store: SnapshotStore, folder: str) -> DataFrame:
    """Every row of the Parquet copies `<folder>/<date>/`, with its copy's date and the declared types."""
    copies = store.spark.read.schema(COPIED_ORDERS).option("recursiveFileLookup", True).parquet(folder)
    date = F.regexp_extract("_metadata.file_path", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$", 1)
    return copies.select(date.cast("date").alias(PARTITION),
                         *[F.col(f.name).cast(f.dataType).alias(f.name) for f in ORDERS.fields])


def first_arrivals(copies: DataFrame, last_copy) -> DataFrame:
    """Each row of the last copy once, dated by the copy in which it first appears.

    Equal rows (NULL equals NULL) can only be told apart by their number: the
    third of them arrived with the first copy that holds three. They are
    counted per copy first, so a window sees at most one row for each copy, and
    a row repeated very often is written out again in small steps. Equal rows of
    all copies are brought together once, which serves the counts and the window.
    """
    row = Window.partitionBy(*ORDER_COLUMNS)
    earlier = row.orderBy(PARTITION).rowsBetween(Window.unboundedPreceding, -1)
    kept = F.coalesce(F.max(F.when(F.col(PARTITION) == F.lit(last_copy), F.col("held"))).over(row), F.lit(0))
    before = F.coalesce(F.max("held").over(earlier), F.lit(0))
    new = (copies.repartition(*ORDER_COLUMNS).groupBy(PARTITION, *ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("held"))
           .withColumn("new", F.least("held", kept) - F.least(before, kept)).where(F.col("new") > 0))
    steps = new.withColumn("step", F.explode(F.sequence(F.lit(0), F.floor((F.col("new") - 1) / REPEATS_A_STEP))))
    size = F.least(F.lit(REPEATS_A_STEP), F.col("new") - F.col("step") * REPEATS_A_STEP)
    return steps.select(PARTITION, *ORDER_COLUMNS, F.explode(F.sequence(F.lit(1), size.cast("int"))).alias("_n")).drop("_n")


def import_daily_copies(store: SnapshotStore, folder: str) -> DataFrame:
    """Store the orders of all copies in `folder` once, by day of arrival, and return what was stored.

    Importing the same copies again writes the same days again. Without any
    copy, nothing is stored.
    """
    dates = folder_names(store.spark, folder)
    if not dates:
        return store.spark.createDataFrame([], T.StructType([T.StructField(PARTITION, T.DateType()), *ORDERS.fields]))
    arrived = first_arrivals(read_daily_copies(store, folder), max(dates))
    (arrived.hint("rebalance", PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy(PARTITION).parquet(store.table_dir("orders")))
    return store.read("orders").select(PARTITION, *ORDER_COLUMNS)
