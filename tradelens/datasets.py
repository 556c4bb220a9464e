"""The derived tables every report reads, defined once over the input tables.

`Datasets` turns the raw inputs into the parsed feeds, the order history, the
leads and the weblogs. Each is a lazy DataFrame, so a report that reads only
the weblogs never plans the order feeds.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from tradelens import schemas
from tradelens.operators.orders import accumulate_orders, combine_order_feeds, converted_lead_orders
from tradelens.operators.weblogs import classify_devices, enrich_access_log, parse_log_times
from tradelens.sources.access_log import parse_access_log
from tradelens.sources.feeds import Parsed, parse_company_changes, parse_direct_feed, parse_lead_feed
from tradelens.sources.files import read_dated_lines, read_seed_csv
from tradelens.sources.tables import InputTables


class Datasets(InputTables):
    """Input tables plus the tables derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)

    @cached_property
    def direct_feed(self) -> Parsed:
        return parse_direct_feed(self.direct_feed_lines)

    @cached_property
    def lead_feed(self) -> Parsed:
        return parse_lead_feed(self.lead_feed_lines)

    @cached_property
    def access_log(self) -> Parsed:
        return parse_access_log(self.access_log_lines)

    @cached_property
    def changes(self) -> Parsed:
        return parse_company_changes(self.company_changes)

    @property
    def direct_orders(self) -> DataFrame:
        return self.direct_feed.good

    @property
    def leads(self) -> DataFrame:
        return self.lead_feed.good

    @cached_property
    def lead_orders(self) -> DataFrame:
        return converted_lead_orders(self.leads)

    @cached_property
    def new_orders(self) -> DataFrame:
        return combine_order_feeds(self.direct_orders, self.lead_orders)

    @cached_property
    def orders(self) -> DataFrame:
        """The order history: platform orders plus every feed day's new orders."""
        return accumulate_orders(self.platform_orders, self.new_orders)

    @cached_property
    def weblogs(self) -> DataFrame:
        return enrich_access_log(self.access_log.good, self.ip_ranges)

    @cached_property
    def visits(self) -> DataFrame:
        """Log rows with device and UTC time, without looking up their countries."""
        return parse_log_times(classify_devices(self.access_log.good))

    @cached_property
    def quarantine(self) -> DataFrame:
        """Every rejected feed, log and change-file line, with its source and reason."""
        return reduce(DataFrame.unionByName, [
            self.direct_feed.bad, self.lead_feed.bad, self.access_log.bad, self.changes.bad])


class RawFiles(Datasets):
    """Daily files as delivered, in one folder per date under `root`.

    A day without one of the files has no lines of it.
    """

    DIRECT, LEADS, LOG = "companycsv.csv", "leadcsv.csv", "weblogs.log"

    def __init__(self, spark: SparkSession, root: str, ip_ranges: DataFrame):
        super().__init__(spark, root)
        self.ip_ranges = ip_ranges

    @cached_property
    def direct_feed_lines(self) -> DataFrame:
        return read_dated_lines(self.spark, self.root, self.DIRECT, "feed_date")

    @cached_property
    def lead_feed_lines(self) -> DataFrame:
        return read_dated_lines(self.spark, self.root, self.LEADS, "feed_date")

    @cached_property
    def access_log_lines(self) -> DataFrame:
        return read_dated_lines(self.spark, self.root, self.LOG, "log_date")


class SeedFiles(Datasets):
    """The platform tables as headerless CSV files or folders `<root>/<table>.csv`."""

    def _seed(self, table: str, schema) -> DataFrame:
        return read_seed_csv(self.spark, f"{self.root}/{table}.csv", schema)

    @cached_property
    def companies(self) -> DataFrame:
        return self._seed("companies", schemas.COMPANIES)

    @cached_property
    def customers(self) -> DataFrame:
        return self._seed("customers", schemas.CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return self._seed("products", schemas.PRODUCTS)

    @cached_property
    def platform_orders(self) -> DataFrame:
        return self._seed("orders", schemas.ORDERS)
