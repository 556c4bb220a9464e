"""What the daily reports build on: each day's orders and visits, summed up once.

Loading a day stores its sums here. Reports of that day and of later ones merge
the sums of all days and never read older orders or logs again:

    state/<part>/batch=<B>/     the sums of the days loaded together in batch B
    state/days/                 which batch holds a day: the last one written

A batch counts once its days are listed, after all its parts are complete. So a
load that breaks leaves the earlier sums in force, and one that runs again
replaces a day's sums as a whole.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.jobs.store import PARTITION, SnapshotStore

PARTS = {
    "sales": "company_id bigint, prod_id bigint, sale_month int, sale_year int, sales decimal(25,4), units bigint",
    "leads": "customer_id bigint, leads bigint",
    "devices": "device string, requests bigint",
    "visitors": "country string, user_name string",
    "buyers": "customer_id bigint, prod_id bigint",
}
LISTED = f"{PARTITION} date, batch string, written_at timestamp"


SALES_KEYS = ["company_id", "prod_id", "sale_month", "sale_year", PARTITION]
BUYER_KEYS = ["customer_id", "prod_id", PARTITION]


def summed(orders: DataFrame, weblogs: DataFrame) -> dict[str, DataFrame]:
    """The sums of each day of `orders` and `weblogs`, by their load_date.

    Few orders share a company or customer, product and day. Summed up as they are read, they
    would all stay in memory, so they are dealt out by these keys first.
    """
    sold = orders.where(F.col("company_id").isNotNull()).select(
        "company_id", "prod_id", F.month("created_date").alias("sale_month"), F.year("created_date").alias("sale_year"), PARTITION,
        "prod_quote_price")
    return {
        "sales": sold.repartition(*SALES_KEYS).groupBy(*SALES_KEYS)
        .agg(F.sum("prod_quote_price").cast("decimal(25,4)").alias("sales"), F.count(F.lit(1)).alias("units")),
        "leads": orders.where(F.col("is_lead_sale") & (F.col("crm_lead_id") != -1)).groupBy("customer_id", PARTITION)
        .agg(F.count(F.lit(1)).alias("leads")),
        "devices": weblogs.groupBy("device", PARTITION).agg(F.count(F.lit(1)).alias("requests")),
        "visitors": weblogs.where(F.col("country").isNotNull() & F.col("user_name").isNotNull())
        .select("country", "user_name", PARTITION).distinct(),
        "buyers": orders.where(F.col("customer_id").isNotNull()).select(*BUYER_KEYS).repartition(*BUYER_KEYS).distinct(),
    }


def keep_state(store: SnapshotStore, days: Iterable[dt.date]) -> None:
    """Sum up the stored orders and weblogs of `days`, in place of what was kept for them."""
    days, spark = sorted(set(days)), store.spark
    batch = uuid.uuid4().hex
    orders, weblogs = (store.read(t).where(F.col(PARTITION).isin(days)) for t in ("orders", "weblogs"))
    for part, rows in summed(orders, weblogs).items():
        rows.write.parquet(f"{store.root}/state/{part}/batch={batch}", compression="zstd")
    listed = spark.createDataFrame([(d, batch, dt.datetime.now(dt.timezone.utc)) for d in days], LISTED)
    listed.coalesce(1).write.mode("append").parquet(f"{store.root}/state/days")


def read_state(store: SnapshotStore, part: str, as_of: dt.date) -> DataFrame:
    """The sums of every day up to `as_of`, with their load_date."""
    listed = store.spark.read.schema(LISTED).parquet(f"{store.root}/state/days").where(F.col(PARTITION) <= F.lit(as_of))
    current = listed.groupBy(PARTITION).agg(F.max_by("batch", "written_at").alias("batch"))
    stored = store.spark.read.schema(f"{PARTS[part]}, {PARTITION} date, batch string").parquet(f"{store.root}/state/{part}")
    return stored.where(F.col(PARTITION) <= F.lit(as_of)).join(current, [PARTITION, "batch"], "left_semi").drop("batch")
