"""The four reports for every day of a range, computed in one pass each.

Reports are built from the sums kept for each day, not from orders and logs: a
running total per key (a window over at most one row per day), turned into
intervals of days during which the value holds, and expanded over the days of
the range. The work grows with the kept sums once plus the size of the reports,
not with history times days.

Products and customers come as versions with the days on which each is valid
(`valid_from`, `valid_to`), so a range may span several of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.jobs.report_state import read_state
from tradelens.jobs.store import SnapshotStore

DAY = "load_date"
VALID = ["valid_from", "valid_to"]

# Days of a large report that are written together.
DAYS_TOGETHER = 8


def _held_days(df: DataFrame, keys: list[str], first: Column, last: Column, large: bool = False) -> DataFrame:
    """Expand rows valid from their load_date until the key's next row over the days from `first` to `last`.

    A `large` result comes dealt out by runs of days, so that it can be written as it is:
    a row is moved once for each run and becomes one row a day only after that.
    """
    nxt = F.lead(DAY).over(Window.partitionBy(*keys).orderBy(DAY))
    until = F.coalesce(F.date_sub(nxt, 1), last)
    ranged = df.withColumn("_from", F.greatest(F.col(DAY), first)).withColumn("_to", F.least(until, last)).where(
        F.col("_from") <= F.col("_to"))
    if large:
        run = [F.floor(F.unix_date(c) / DAYS_TOGETHER).cast("int") for c in ("_from", "_to")]
        start = F.col("_run") * DAYS_TOGETHER
        ranged = (ranged.withColumn("_run", F.explode(F.sequence(*run))).hint("rebalance", "_run")
                  .withColumn("_from", F.greatest("_from", F.date_from_unix_date(start)))
                  .withColumn("_to", F.least("_to", F.date_from_unix_date(start + (DAYS_TOGETHER - 1)))).drop("_run"))
    return ranged.withColumn(DAY, F.explode(F.sequence("_from", "_to"))).drop("_from", "_to")


def _running(df: DataFrame, keys: list[str], values: dict[str, Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    return df.select(*keys, DAY, *[F.sum(v).over(w).alias(k) for k, v in values.items()])


def most_used_devices_by_day(devices: DataFrame, first: dt.date, last: dt.date, k: int = 5) -> DataFrame:
    totals = _held_days(_running(devices, ["device"], {"total_devices": F.col("requests")}), ["device"], F.lit(first), F.lit(last))
    rank = F.row_number().over(Window.partitionBy(DAY).orderBy(F.desc("total_devices"), "device"))
    return (totals.withColumn("_rank", rank).where(F.col("_rank") <= k)
            .select(DAY, "device", F.col("total_devices").cast("bigint").alias("total_devices")))


def total_leads_by_day(leads: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    totals = _held_days(_running(leads, ["customer_id"], {"total_leads": F.col("leads")}), ["customer_id"], F.lit(first), F.lit(last), large=True)
    return totals.select(DAY, "customer_id", F.col("total_leads").cast("bigint").alias("total_leads"))


def monthly_sales_by_day(groups: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales and profit as of each day on which a version of `products` is valid.

    A (company, product, month) group's contribution changes only on days it
    gains orders. Group sales are NULL while all its prices are NULL, so counts
    of non-NULL contributions are carried to tell a NULL total from a zero one.
    A group's profit is its sales less its units at the product's price, so its
    changes are found once, whatever the number of versions, and only then meet
    the prices. They are summed per month and day, accumulated per month, and held
    until the month's next change. Each version values the whole order history at
    its own prices.
    """
    prices = products.groupBy("prod_id", "prod_unit_price", *VALID).agg(F.count(F.lit(1)).alias("mult"))
    group = Window.partitionBy("company_id", "prod_id", "sale_month", "sale_year").orderBy(DAY)
    seen = groups.select(
        "prod_id", "sale_month", "sale_year", DAY, "sales", "units",
        F.sum("units").over(group.rowsBetween(Window.unboundedPreceding, 0)).alias("units_so_far"),
        (F.count("sales").over(group.rowsBetween(Window.unboundedPreceding, -1)) > 0).alias("known_before"),
        F.row_number().over(group).alias("nth"))
    first_known = ~F.col("known_before") & F.col("sales").isNotNull()
    changes = seen.select(
        "prod_id", "sale_month", "sale_year", DAY, F.coalesce("sales", F.lit(0)).alias("sales"),
        F.when(F.col("known_before"), F.col("units")).when(first_known, F.col("units_so_far")).otherwise(0).alias("units"),
        first_known.cast("int").alias("n_known"), (F.col("nth") == 1).cast("int").alias("n_groups"))
    month = ["sale_month", "sale_year", *VALID]
    profit = F.col("sales") - F.col("prod_unit_price") * F.col("units").cast("decimal(20,0)")
    per_day = changes.join(prices, "prod_id").groupBy(*month, DAY).agg(
        F.sum(F.col("sales") * F.col("mult")).alias("d_sales"),
        F.sum(F.coalesce(profit, F.lit(0)) * F.col("mult")).alias("d_profit"),
        F.sum(F.col("n_known") * F.col("mult")).alias("d_n_sales"),
        F.sum(F.when(F.col("prod_unit_price").isNotNull(), F.col("n_known")).otherwise(0) * F.col("mult")).alias("d_n_profit"),
        F.sum(F.col("n_groups") * F.col("mult")).alias("d_groups"))
    totals = _held_days(_running(per_day, month, {
        "sales": F.col("d_sales"), "profit": F.col("d_profit"), "n_sales": F.col("d_n_sales"),
        "n_profit": F.col("d_n_profit"), "n_groups": F.col("d_groups")}), month, F.col("valid_from"), F.col("valid_to"))
    return totals.where(F.col("n_groups") > 0).select(
        DAY, "sale_month", "sale_year",
        F.when(F.col("n_sales") > 0, F.round("sales", 2)).cast("decimal(18,2)").alias("monthly_sales"),
        F.when(F.col("n_profit") > 0, F.round("profit", 2)).cast("decimal(18,2)").alias("monthly_profit"))


def _first_visits(visitors: DataFrame) -> DataFrame:
    return visitors.groupBy("country", "user_name").agg(F.min(DAY).alias("visited"))


def top_country_by_day(visitors: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per day, the country with the most distinct users so far, and their number."""
    new_users = _first_visits(visitors).groupBy("country", F.col("visited").alias(DAY)).agg(F.count(F.lit(1)).alias("n"))
    users = _held_days(_running(new_users, ["country"], {"users": F.col("n")}), ["country"], F.lit(first), F.lit(last))
    return users.groupBy(DAY).agg(F.min_by(
        F.struct("country", "users"), F.struct((-F.col("users")).alias("u"), F.col("country"))).alias("top")).select(
        DAY, "top.country", F.col("top.users").cast("bigint").alias("users"))


def _first_orders_from(buyers: DataFrame, customers: DataFrame, visitors: DataFrame, top: DataFrame) -> DataFrame:
    """For each country in `top`, product and version of `customers`, the first day on which a login had visited and ordered.

    Only visitors of countries that lead on some day count, and orders meet them by
    customer, so that no other customer's purchases are put together.
    """
    leading = F.broadcast(top.select("country").distinct())
    seen = _first_visits(visitors.join(leading, "country", "left_semi"))
    visiting = customers.where(F.col("user_name").isNotNull()).select("customer_id", "user_name", *VALID).join(seen, "user_name")
    return (buyers.join(visiting.select("customer_id", "country", "visited", *VALID), "customer_id")
            .groupBy("country", "prod_id", *VALID).agg(F.min(F.greatest("visited", DAY)).alias("since")))


def _held_on(day: Column) -> Column:
    return (F.col("since") <= day) & day.between(F.col("valid_from"), F.col("valid_to"))


def most_popular_products_by_day(buyers: DataFrame, customers: DataFrame, visitors: DataFrame,
                                 first: dt.date, last: dt.date) -> DataFrame:
    """Per day, the products ordered by visitors of that day's top country."""
    top = top_country_by_day(visitors, first, last)
    return (_first_orders_from(buyers, customers, visitors, top).join(top, "country").where(_held_on(F.col(DAY)))
            .select(DAY, "prod_id", "country"))


def reports_by_day(store: SnapshotStore, first: dt.date, last: dt.date) -> dict[str, DataFrame]:
    """The four reports for every day of [first, last], each with a load_date column."""
    sales, leads, devices, visitors, buyers = (
        read_state(store, part, last) for part in ("sales", "leads", "devices", "visitors", "buyers"))
    return {
        "monthly_sales": monthly_sales_by_day(sales, store.valid_versions("products", first, last)),
        "total_leads": total_leads_by_day(leads, first, last),
        "most_used_devices": most_used_devices_by_day(devices, first, last),
        "most_popular_products": most_popular_products_by_day(
            buyers, store.valid_versions("customers", first, last), visitors, first, last),
    }


def key_figures(store: SnapshotStore, first: dt.date, last: dt.date) -> DataFrame:
    """The main figures of the four reports for every day of [first, last], from the kept sums alone.

    Adding a day to a dashboard is `key_figures(store, day, day)` after loading it.
    """
    sales, leads, devices, visitors, buyers = (
        read_state(store, part, last) for part in ("sales", "leads", "devices", "visitors", "buyers"))
    days = store.spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias(DAY))
    money = monthly_sales_by_day(sales, store.valid_versions("products", first, last)).groupBy(DAY).agg(
        F.sum("monthly_sales").cast("decimal(28,2)").alias("total_sales"),
        F.sum("monthly_profit").cast("decimal(28,2)").alias("total_profit"))
    given = leads.groupBy(DAY).agg(F.sum("leads").alias("n")).withColumn("_all", F.lit(1))
    converted = _held_days(_running(given, ["_all"], {"converted_leads": F.col("n")}), ["_all"], F.lit(first), F.lit(last)).drop("_all")
    top = top_country_by_day(visitors, first, last)
    started = _first_orders_from(buyers, store.valid_versions("customers", first, last), visitors, top).groupBy(
        "country", "since", *VALID).agg(F.count(F.lit(1)).alias("n"))
    popular = started.join(top, "country").where(_held_on(F.col(DAY))).groupBy(DAY).agg(F.sum("n").alias("popular_products"))
    device = most_used_devices_by_day(devices, first, last, k=1)
    found = days
    for figures in (money, converted, top.withColumnRenamed("country", "top_country"), device, popular):
        found = found.join(figures, DAY, "left")
    return found.select(
        F.col(DAY).alias("report_date"), "total_sales", "total_profit", F.coalesce("converted_leads", F.lit(0)).cast("bigint").alias("converted_leads"),
        "top_country", F.col("users").alias("top_country_users"), F.col("device").alias("top_device"),
        F.coalesce("popular_products", F.lit(0)).cast("bigint").alias("popular_products"))


# Reports whose rows come dealt out by runs of days.
DEALT_OUT = {"total_leads"}


def report_order(report: str) -> list[Column]:
    """Row order of a report; empty where it has none."""
    if report == "monthly_sales":
        return [F.desc_nulls_last("monthly_profit"), F.asc("sale_year"), F.asc("sale_month")]
    return [F.desc("total_devices"), F.asc("device")] if report == "most_used_devices" else []
