"""Streaming jobs over landing folders of feed and log lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradelens.operators.orders import combine_order_feeds, converted_lead_orders, lead_latest_state
from tradelens.operators.weblogs import classify_devices, enrich_access_log
from tradelens.plans import sales, traffic
from tradelens.sources.access_log import parse_access_log
from tradelens.sources.feeds import parse_direct_feed, parse_lead_feed
from tradelens.sources.files import partition_values

FEED_LINES = T.StructType([
    T.StructField("feed_date", T.DateType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType())])
LOG_LINES = T.StructType([
    T.StructField("log_date", T.DateType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType())])
# After so many batches their results are merged into one.
FOLD_EVERY = 50


@dataclass
class StreamFolders:
    """Where a streaming job keeps its output and its checkpoints."""

    root: str

    def output(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"


def line_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """Lines from Parquet files landing under `path` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _append(df: DataFrame, folders: StreamFolders, name: str, partition: list[str],
            available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", folders.checkpoint(name)).partitionBy(*partition))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(folders.output(name))


def _batch_results(df: DataFrame, folders: StreamFolders, name: str,
                   summarize: Callable[[DataFrame], DataFrame],
                   merge: Callable[[DataFrame], DataFrame], available_now: bool,
                   fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Keep each batch's own result in a folder of its number; readers merge them.

    A batch is summarized by itself, so the stream holds no state and a line
    counts however late it comes. Every `fold_every` batches all results so
    far are merged into one, which readers take instead of the older folders.
    A replayed batch replaces its own folder.
    """
    path = folders.output(name)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        result, kind = summarize(batch), "batch"
        if (batch_id + 1) % fold_every == 0:
            earlier = _results_before(batch.sparkSession, path, batch_id)
            if earlier:
                result = merge(batch.sparkSession.read.parquet(*earlier).unionByName(result))
            kind = "folded"
        result.write.mode("overwrite").parquet(f"{path}/{kind}={batch_id}")

    writer = df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", folders.checkpoint(name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _results_before(spark: SparkSession, path: str, batch_id: int | None = None) -> list[str]:
    """Folders that together hold every batch before `batch_id` (all, if None) once."""
    def complete(kind: str) -> list[int]:
        found = [int(v) for v in partition_values(spark, path, kind, finished=True)]
        return sorted(n for n in found if batch_id is None or n < batch_id)

    folded = complete("folded")[-1:]
    since = folded[0] if folded else -1
    return [f"{path}/folded={n}" for n in folded] + [
        f"{path}/batch={n}" for n in complete("batch") if n > since]


def read_results(spark: SparkSession, folders: StreamFolders, name: str,
                 merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The merged result of every batch that a stream has finished."""
    return merge(spark.read.parquet(*_results_before(spark, folders.output(name))))


def _sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Merges results by adding up every column beside `keys`, in its own type."""
    def merge(results: DataFrame) -> DataFrame:
        return results.groupBy(*keys).agg(*[
            F.sum(f.name).cast(f.dataType).alias(f.name)
            for f in results.schema.fields if f.name not in keys])
    return merge


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def enrich_access_log_stream(spark: SparkSession, log_path: str, ip_ranges: DataFrame,
                             folders: StreamFolders, available_now: bool = True,
                             files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Keep the weblogs table current from landing log files; quarantine bad lines."""
    parsed = parse_access_log(line_stream(spark, log_path, LOG_LINES, files_per_trigger))
    weblogs = enrich_access_log(parsed.good, ip_ranges)
    return [_append(weblogs, folders, "weblogs", ["log_date"], available_now),
            _append(parsed.bad, folders, "quarantine", ["source", "file_date"], available_now)]


def order_feed_stream(spark: SparkSession, direct_path: str, lead_path: str,
                      folders: StreamFolders, available_now: bool = True,
                      files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Append each day's new orders from both landing feeds; quarantine bad lines."""
    direct = parse_direct_feed(line_stream(spark, direct_path, FEED_LINES, files_per_trigger))
    leads = parse_lead_feed(line_stream(spark, lead_path, FEED_LINES, files_per_trigger))
    orders = combine_order_feeds(direct.good, converted_lead_orders(leads.good))
    return [_append(orders, folders, "orders", ["feed_date"], available_now),
            _append(direct.bad.unionByName(leads.bad), folders, "quarantine",
                    ["source", "file_date"], available_now)]


def device_counts_stream(spark: SparkSession, log_path: str, folders: StreamFolders,
                         available_now: bool = True,
                         files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Request counts per device label."""
    parsed = parse_access_log(line_stream(spark, log_path, LOG_LINES, files_per_trigger))
    return [_batch_results(classify_devices(parsed.good.select("user_agent")), folders,
                           "device_counts", traffic.hits_by_device, _sum_by("device"),
                           available_now)]


def read_device_counts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_results(spark, folders, "device_counts", _sum_by("device"))


HOURLY_USER = ("window_start", "country", "user_name")


def _requests_per_user(weblogs: DataFrame) -> DataFrame:
    return (weblogs.where(F.col("created_date").isNotNull())
            .groupBy(F.date_trunc("hour", "created_date").alias("window_start"),
                     "country", "user_name")
            .agg(F.count(F.lit(1)).alias("requests")))


def hourly_country_traffic_stream(spark: SparkSession, log_path: str, ip_ranges: DataFrame,
                                  folders: StreamFolders, available_now: bool = True,
                                  files_per_trigger: int | None = None,
                                  fold_every: int = FOLD_EVERY) -> list[StreamingQuery]:
    """Requests per (hour of request time, country, login), late lines in their own hour.

    Results are kept per login so that distinct users stay exact.
    """
    parsed = parse_access_log(line_stream(spark, log_path, LOG_LINES, files_per_trigger))
    return [_batch_results(enrich_access_log(parsed.good, ip_ranges), folders, "hourly_users",
                           _requests_per_user, _sum_by(*HOURLY_USER), available_now, fold_every)]


def read_hourly_country_traffic(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    per_user = read_results(spark, folders, "hourly_users", _sum_by(*HOURLY_USER))
    return per_user.groupBy("window_start", "country").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.count_distinct("user_name").alias("distinct_users"))


SALES_GROUP = ("company_id", "prod_id", "sale_month", "sale_year")


def monthly_sales_stream(spark: SparkSession, direct_path: str, lead_path: str,
                         folders: StreamFolders, available_now: bool = True,
                         files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Sales and units per (company, product, month) of the streamed feed orders."""
    direct = parse_direct_feed(line_stream(spark, direct_path, FEED_LINES, files_per_trigger))
    leads = parse_lead_feed(line_stream(spark, lead_path, FEED_LINES, files_per_trigger))
    orders = combine_order_feeds(direct.good, converted_lead_orders(leads.good))
    return [_batch_results(orders, folders, "sales_groups", sales.sales_by_company_product_month,
                           _sum_by(*SALES_GROUP), available_now)]


def read_monthly_sales(spark: SparkSession, folders: StreamFolders, platform_orders: DataFrame,
                       products: DataFrame) -> DataFrame:
    """The monthly report from the static platform orders plus the streamed groups."""
    platform = sales.sales_by_company_product_month(platform_orders)
    groups = read_results(spark, folders, "sales_groups",
                          lambda streamed: _sum_by(*SALES_GROUP)(platform.unionByName(streamed)))
    return sales.monthly_from_costed(sales.sales_with_cost(groups, products))


def lead_state_stream(spark: SparkSession, lead_path: str, folders: StreamFolders,
                      available_now: bool = True,
                      files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """One current row per CRM lead; the latest (feed_date, line_no) wins in any arrival order."""
    leads = parse_lead_feed(line_stream(spark, lead_path, FEED_LINES, files_per_trigger)).good
    return [_batch_results(leads, folders, "lead_state", lead_latest_state, lead_latest_state,
                           available_now)]


def read_lead_state(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_results(spark, folders, "lead_state", lead_latest_state)
