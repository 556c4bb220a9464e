"""The platform's input tables, read from one folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens import schemas
from tradelens.session import use_small_tasks, use_utc

LINES = {
    "direct_feed_lines": ("feed_date",),
    "lead_feed_lines": ("feed_date",),
    "access_log_lines": ("log_date",),
}


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns with their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class InputTables:
    """Lazy access to the input tables under `root` (one `<name>.parquet` each).

    Reading fixes the session time zone to UTC, since every time in the data
    is UTC, and the size of tasks. Each property is a plain DataFrame; nothing is read until an action.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        use_utc(spark)
        use_small_tasks(spark)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @cached_property
    def companies(self) -> DataFrame:
        return _typed(self.read("companies"), schemas.COMPANIES)

    @cached_property
    def customers(self) -> DataFrame:
        return _typed(self.read("customers"), schemas.CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return _typed(self.read("products"), schemas.PRODUCTS)

    @cached_property
    def platform_orders(self) -> DataFrame:
        return _typed(self.read("platform_orders"), schemas.ORDERS)

    @cached_property
    def direct_feed_lines(self) -> DataFrame:
        return self.read("direct_feed_lines").select("feed_date", "line_no", "line")

    @cached_property
    def lead_feed_lines(self) -> DataFrame:
        return self.read("lead_feed_lines").select("feed_date", "line_no", "line")

    @cached_property
    def access_log_lines(self) -> DataFrame:
        return self.read("access_log_lines").select("log_date", "line_no", "line")

    @cached_property
    def company_changes(self) -> DataFrame:
        return self.read("company_changes").select("change_date", "change_kind", "line_no", "line")

    @cached_property
    def country_codes(self) -> DataFrame:
        return self.read("country_codes").select("alpha_2", "alpha_3")

    @cached_property
    def ip_ranges(self) -> DataFrame:
        return _typed(self.read("ip_ranges"), schemas.IP_RANGES)
