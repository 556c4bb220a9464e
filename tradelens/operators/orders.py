"""Order rows: the day's new orders from both feeds, the order history, upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.latest import latest_per_key
from tradelens.schemas import LEADS, ORDER_COLUMNS

# The order history before the daily loads is stored under this load date.
PLATFORM_LOAD_DATE = dt.date(2024, 6, 30)

FEED_ORDER_COLUMNS = ["feed_date", "line_no"] + ORDER_COLUMNS


def converted_lead_orders(leads: DataFrame) -> DataFrame:
    """Leads that became a sale and carry an order id, as order rows.

    A NULL flag drops the row; repeats and colliding order ids stay.
    """
    return (leads.where(F.col("is_lead_sale") & F.col("order_id").isNotNull())
            .select(*FEED_ORDER_COLUMNS))


def combine_order_feeds(direct_orders: DataFrame, lead_orders: DataFrame) -> DataFrame:
    """The new orders of each feed day: direct orders plus converted leads (UNION ALL)."""
    return (direct_orders.select(F.lit("direct").alias("source"), *FEED_ORDER_COLUMNS)
            .unionByName(lead_orders.select(F.lit("lead").alias("source"), *FEED_ORDER_COLUMNS)))


def accumulate_orders(platform_orders: DataFrame, new_orders: DataFrame,
                      platform_load_date: dt.date = PLATFORM_LOAD_DATE) -> DataFrame:
    """The order history: platform orders, then every feed day's new orders.

    Nothing is de-duplicated. Each row carries the date it was loaded on.
    """
    platform = platform_orders.select(F.lit(platform_load_date).alias("load_date"), *ORDER_COLUMNS)
    feeds = new_orders.select(F.col("feed_date").alias("load_date"), *ORDER_COLUMNS)
    return platform.unionByName(feeds)


def orders_as_of(history: DataFrame, as_of) -> DataFrame:
    """The history as it stood on `as_of`: rows loaded on or before that date."""
    return history.where(F.col("load_date") <= F.lit(as_of).cast("date"))


def order_upsert(platform_orders: DataFrame, new_orders: DataFrame,
                 platform_load_date: dt.date = PLATFORM_LOAD_DATE) -> DataFrame:
    """One current row per order id, later deliveries replacing earlier ones.

    Delivery order: platform rows first (latest created_date wins among them),
    then feed rows by feed date, direct before lead, then line number.
    Rows without an order id are left out.
    """
    platform = platform_orders.select(
        F.lit(0).alias("_phase"), F.lit(platform_load_date).alias("load_date"),
        F.lit(0).alias("_source_rank"), F.lit(None).cast("bigint").alias("_line_no"),
        *ORDER_COLUMNS)
    feeds = new_orders.select(
        F.lit(1).alias("_phase"), F.col("feed_date").alias("load_date"),
        F.when(F.col("source") == "direct", 0).otherwise(1).alias("_source_rank"),
        F.col("line_no").alias("_line_no"), *ORDER_COLUMNS)
    deliveries = platform.unionByName(feeds).where(F.col("order_id").isNotNull())
    return latest_per_key(
        deliveries, ["order_id"],
        ["_phase", "load_date", "_source_rank", "_line_no", "created_date"],
        ["load_date"] + ORDER_COLUMNS)


def order_id_conflicts(platform_orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Order ids with at least two different rows, and how many rows each source has of them.

    Equal rows are counted first, so that an id delivered very often is small
    before its rows meet. NULL equals NULL.
    """
    rows = platform_orders.select(F.lit("platform").alias("source"), *ORDER_COLUMNS).unionByName(
        new_orders.select("source", *ORDER_COLUMNS)).where(F.col("order_id").isNotNull())
    sources = ["platform", "direct", "lead"]
    different = rows.groupBy(*ORDER_COLUMNS).agg(
        *[F.count_if(F.col("source") == s).alias(f"{s}_rows") for s in sources])
    return (different.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        *[F.sum(f"{s}_rows").alias(f"{s}_rows") for s in sources])
        .where(F.col("versions") > 1))


def lead_latest_state(leads: DataFrame) -> DataFrame:
    """One current row per CRM lead: the row of the latest extract (feed date, line)."""
    return latest_per_key(leads.where(F.col("crm_lead_id").isNotNull()), ["crm_lead_id"],
                          ["feed_date", "line_no"], LEADS.fieldNames())
