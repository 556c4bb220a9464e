"""The load audit: when each load of each table started, broke or finished.

Events are appended, never rewritten: a `running` event when a load starts
and a `finished` or `failed` event when it ends. The audit view pairs the
events of each attempt and keeps the latest attempt per date and table, which
is what a restart reads to find unfinished days.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.operators.latest import latest_per_key

EVENTS = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("attempt_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("event_at", T.TimestampType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("error", T.StringType()),
])
AUDIT_COLUMNS = ["load_date", "table_name", "status", "started_at", "ended_at",
                 "rows_written", "error"]


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class LoadAudit:
    """Append-only audit events under `<root>/audit`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/audit"

    def _append(self, rows: list[tuple]) -> None:
        if rows:
            # Each append gets its own folder, so concurrent loads never share
            # an output commit.
            (self.spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("errorifexists")
             .parquet(f"{self.path}/events-{uuid.uuid4().hex}"))

    def start(self, loads: Iterable[tuple[dt.date, str]]) -> dict[tuple[dt.date, str], str]:
        """Record that loads begin; returns their attempt ids."""
        at = now()
        attempts = {load: uuid.uuid4().hex for load in loads}
        self._append([(d, t, a, "running", at, None, None) for (d, t), a in attempts.items()])
        return attempts

    def finish(self, attempts: dict, rows: dict[tuple[dt.date, str], int]) -> None:
        at = now()
        self._append([(d, t, a, "finished", at, int(rows.get((d, t), 0)), None)
                      for (d, t), a in attempts.items()])

    def fail(self, attempts: dict, error: BaseException) -> None:
        at = now()
        text = f"{type(error).__name__}: {error}"
        self._append([(d, t, a, "failed", at, None, text) for (d, t), a in attempts.items()])

    def events(self) -> DataFrame:
        return self.spark.read.schema(EVENTS).parquet(f"{self.path}/events-*")

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def latest(self) -> DataFrame:
        """One row per load date and table: its latest attempt."""
        if not self.exists():
            return self.spark.createDataFrame([], EVENTS).select(
                "load_date", "table_name", "status", F.col("event_at").alias("started_at"),
                F.col("event_at").alias("ended_at"), "rows_written", "error")
        ended = F.col("status") != "running"
        attempts = self.events().groupBy("load_date", "table_name", "attempt_id").agg(
            F.min(F.when(~ended, F.col("event_at"))).alias("started_at"),
            F.max(F.when(ended, F.col("event_at"))).alias("ended_at"),
            F.max_by(F.when(ended, F.col("status")), F.when(ended, F.col("event_at"))).alias("_end"),
            F.max(F.when(ended, F.col("rows_written"))).alias("rows_written"),
            F.max(F.when(ended, F.col("error"))).alias("error"))
        attempts = attempts.withColumn("status", F.coalesce("_end", F.lit("running")))
        return latest_per_key(attempts, ["load_date", "table_name"],
                              ["started_at", "attempt_id"], AUDIT_COLUMNS)
