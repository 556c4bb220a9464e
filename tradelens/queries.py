"""Named queries: each takes a Spark session and the folder of input tables.

These are the entry points a scheduler or a notebook calls. Each one reads
the input tables under `tables_dir`, applies the library's operators and
returns a DataFrame. Most are lazy. Parsing queries first store the lines that
they reject, and the standard reports and current tables are written and read
back; all such files go to a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.datasets import Datasets
from tradelens.operators import changes, orders, weblogs
from tradelens.plans import demand, leads, products, retention, sales, traffic, visits

# Dates and ids the standard queries are asked for.
AS_OF = dt.date(2024, 8, 15)
SALES_AS_OF = dt.date(2024, 9, 30)
CHOSEN_CUSTOMER = 42


# Parsing -------------------------------------------------------------------

def _kept_lines(store, parsed, source: str):
    """Lines parsed once and stored, with the rejected ones in the quarantine too."""
    kept = store.keep_parsed(parsed, source)
    store.write_quarantine(kept.bad)
    return kept


def parse_direct_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct-order file lines, checked and typed as order rows; bad lines are stored apart."""
    return _kept_lines(_store(spark, "direct_feed"), Datasets(spark, tables_dir).direct_feed, "direct_feed").good


def parse_lead_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored leads table: every good CRM lead line; bad lines are stored apart."""
    store = _store(spark, "lead_feed")
    return store.keep_table(_kept_lines(store, Datasets(spark, tables_dir).lead_feed, "leads").good, "leads", "feed_date")


def parse_company_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company insert and update file lines, checked and typed; bad lines are stored apart."""
    return _kept_lines(_store(spark, "change_files"), Datasets(spark, tables_dir).changes, "company_changes").good


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log lines split into their nine fields; bad lines are stored apart."""
    return _kept_lines(_store(spark, "access_log"), Datasets(spark, tables_dir).access_log, "access_log").good


def parse_log_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bracketed log times as UTC instants."""
    parsed = Datasets(spark, tables_dir).access_log.good
    return weblogs.parse_log_times(parsed).select("log_date", "line_no", "log_time", "created_date")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected feed, log and change-file line, stored per source and date."""
    return _store(spark, "quarantine").keep_quarantine(Datasets(spark, tables_dir).quarantine)


# Orders --------------------------------------------------------------------

def converted_lead_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads that became a sale, as order rows."""
    return Datasets(spark, tables_dir).lead_orders


def combine_order_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed day's new orders: direct orders and converted leads."""
    return Datasets(spark, tables_dir).new_orders


def accumulate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole order history, stored by the date each row was loaded."""
    return _store(spark, "orders").keep_table(Datasets(spark, tables_dir).orders, "orders", "load_date")


def orders_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The order history as it stood on `as_of`."""
    return orders.orders_as_of(Datasets(spark, tables_dir).orders, as_of)


def order_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored current orders: one row per order id, later deliveries winning."""
    ds = Datasets(spark, tables_dir)
    return _store(spark, "current_orders").keep_table(
        orders.order_upsert(ds.platform_orders, ds.new_orders), "orders")


def order_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids delivered with different contents."""
    ds = Datasets(spark, tables_dir)
    return orders.order_id_conflicts(ds.platform_orders, ds.new_orders)


def lead_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored current leads: one row per CRM lead, the latest extract winning."""
    return _store(spark, "current_leads").keep_table(
        orders.lead_latest_state(Datasets(spark, tables_dir).leads), "leads")


# Sales ---------------------------------------------------------------------

def sales_by_company_product_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and units per company, product and month."""
    return sales.sales_by_company_product_month(Datasets(spark, tables_dir).orders)


def company_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's price list."""
    ds = Datasets(spark, tables_dir)
    return sales.company_catalog(ds.orders, ds.products)


def sales_with_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company, product and month sales with unit price and profit."""
    ds = Datasets(spark, tables_dir)
    return sales.sales_with_cost(sales.sales_by_company_product_month(ds.orders),
                                 ds.products).drop("supplier_id")


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and profit per calendar month, most profitable first."""
    ds = Datasets(spark, tables_dir)
    return _reported(spark, "monthly_sales", sales.monthly_sales(ds.orders, ds.products))


def monthly_sales_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and profit per selling company and month."""
    ds = Datasets(spark, tables_dir)
    return sales.monthly_sales_by_company(ds.orders, ds.products)


def supplier_sales_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and profit per supplier and month."""
    ds = Datasets(spark, tables_dir)
    return sales.supplier_sales_monthly(ds.orders, ds.products)


def monthly_sales_last_year(spark: SparkSession, tables_dir: str,
                            as_of: dt.date = SALES_AS_OF) -> DataFrame:
    """Sales and profit for the twelve months ending with the as-of month."""
    ds = Datasets(spark, tables_dir)
    return sales.monthly_sales_last_year(ds.orders, ds.products, as_of)


# Leads ---------------------------------------------------------------------

def total_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converted leads per customer."""
    return _reported(spark, "total_leads", leads.total_leads(Datasets(spark, tables_dir).orders))


def leads_for_customer(spark: SparkSession, tables_dir: str,
                       customer_id: int = CHOSEN_CUSTOMER) -> DataFrame:
    """Leads given to one customer and how many became orders."""
    return leads.leads_for_customer(Datasets(spark, tables_dir).leads, customer_id)


def lead_funnel_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads given and converted per customer."""
    return leads.lead_funnel_by_customer(Datasets(spark, tables_dir).leads)


# Weblogs -------------------------------------------------------------------

def geolocate_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country of each log row's client address."""
    ds = Datasets(spark, tables_dir)
    return weblogs.geolocate_ips(
        ds.access_log.good.select("log_date", "line_no", "client_ip"), ds.ip_ranges)


def classify_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device label of each log row."""
    parsed = Datasets(spark, tables_dir).access_log.good
    return weblogs.classify_devices(parsed.select("log_date", "line_no", "user_agent"))


def enrich_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored weblogs: login, country, device and UTC time per good log line; bad lines are stored apart."""
    ds, store = Datasets(spark, tables_dir), _store(spark, "weblogs")
    parsed = store.keep_parsed(ds.access_log, "access_log")
    return store.keep_table(weblogs.enrich_access_log(parsed.good, ds.ip_ranges), "weblogs", "log_date")


def weblogs_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Weblogs from log files dated on or before `as_of`."""
    return weblogs.weblogs_as_of(Datasets(spark, tables_dir).weblogs, as_of)


def users_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.users_by_country(Datasets(spark, tables_dir).weblogs)


def hits_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hits_by_device(Datasets(spark, tables_dir).visits)


def most_used_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reported(spark, "most_used_devices",
                     traffic.most_used_devices(Datasets(spark, tables_dir).visits))


def top_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_country(Datasets(spark, tables_dir).weblogs)


def country_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = Datasets(spark, tables_dir).weblogs
    return traffic.country_visitors(logs, traffic.top_country(logs))


def device_mix_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.device_mix_by_country(Datasets(spark, tables_dir).weblogs)


def daily_active_users_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_active_users_by_country(Datasets(spark, tables_dir).weblogs)


def approx_users_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_users_by_country(Datasets(spark, tables_dir).weblogs)


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_daily_active_users(Datasets(spark, tables_dir).weblogs)


def top_country_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_country_by_month(Datasets(spark, tables_dir).weblogs)


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each login's visits to the site, separated by pauses of over 30 minutes."""
    return visits.visitor_sessions(Datasets(spark, tables_dir).visits)


def sales_by_last_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and sales by device and country of the customer's last visit before each order."""
    ds = Datasets(spark, tables_dir)
    return visits.sales_by_last_visit(ds.orders, ds.customers, ds.weblogs)


def weblogs_by_customer_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per pair of the customer's own country and the one visited from."""
    ds = Datasets(spark, tables_dir)
    return visits.weblogs_by_customer_country(ds.weblogs, ds.customers, ds.country_codes)


def library_device_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-level device names of each log row, beside the standard label."""
    from tradelens.functions.devices import detailed_device_label
    parsed = Datasets(spark, tables_dir).access_log.good
    return weblogs.classify_devices(parsed.select("log_date", "line_no", "user_agent")).withColumn(
        "device_name", detailed_device_label(F.col("user_agent")))


# Products ------------------------------------------------------------------

def product_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = Datasets(spark, tables_dir)
    return products.product_buyers(ds.orders, ds.customers)


def products_by_visitor_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = Datasets(spark, tables_dir)
    return products.products_by_visitor_country(ds.orders, ds.customers, ds.weblogs)


def most_popular_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = Datasets(spark, tables_dir)
    return _reported(spark, "most_popular_products",
                     products.most_popular_products(ds.orders, ds.customers, ds.weblogs))


def popular_products_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = Datasets(spark, tables_dir)
    return products.popular_products_ranked(ds.orders, ds.customers, ds.weblogs)


def top_products_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = Datasets(spark, tables_dir)
    return products.top_products_per_country(ds.orders, ds.customers, ds.weblogs)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the five most often bought with it on one day."""
    ds = Datasets(spark, tables_dir)
    return products.products_bought_together(ds.orders, ds.customers, ds.products)


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's expected orders over the two weeks from the forecast date on."""
    return demand.product_demand_forecast(Datasets(spark, tables_dir).new_orders)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers who first ordered in a month order again in each later month."""
    ds = Datasets(spark, tables_dir)
    return retention.customer_retention(ds.orders, ds.customers)


# Table changes -------------------------------------------------------------

def _staged(ds: Datasets, kind: str | None = None) -> DataFrame:
    staged = ds.changes.good
    return staged if kind is None else staged.where(F.col("change_kind") == kind)


def insert_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies with every staged insert row appended."""
    ds = Datasets(spark, tables_dir)
    return changes.insert_staged(ds.companies, _staged(ds, "insert"))


def update_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies with the names of staged update ids replaced."""
    ds = Datasets(spark, tables_dir)
    return changes.update_staged(ds.companies, _staged(ds, "update"), ["company_id"],
                                 ["change_date", "line_no"])


def upsert_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies with all staged changes upserted."""
    ds = Datasets(spark, tables_dir)
    stage = _staged(ds)
    return changes.upsert_staged(ds.companies, stage, ["company_id"], changes.stage_order(stage))


def company_change_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies after every change file, applied in date order, one version per date."""
    from tradelens.jobs.changes import load_company_changes
    ds, store = Datasets(spark, tables_dir), _store(spark, "company_changes")
    store.write_partition(ds.companies, "companies", orders.PLATFORM_LOAD_DATE)
    return load_company_changes(store, ds.changes)


def companies_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Companies after the change files delivered on or before `as_of`."""
    ds = Datasets(spark, tables_dir)
    return changes.companies_as_of(ds.companies, ds.changes.good, as_of)


def company_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name each company has had, with the dates between which it held."""
    ds = Datasets(spark, tables_dir)
    return changes.company_name_history(ds.companies, ds.changes.good)


def merge_duplicate_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies of the same name merged into one, with their products and orders."""
    from tradelens.jobs.duplicates import merge_duplicate_companies as merge
    ds = Datasets(spark, tables_dir)
    return merge(_store(spark, "merged_companies"), company_change_load(spark, tables_dir), ds.products, ds.orders)


# Quality -------------------------------------------------------------------


# Load jobs -----------------------------------------------------------------
# Each job writes into a new folder under the session's checkpoint folder and
# returns what it reads back from there.

FIRST_DAY = dt.date(2024, 7, 1)
LAST_DAY = dt.date(2024, 9, 30)


def _store(spark: SparkSession, name: str):
    from tradelens.jobs.store import SnapshotStore
    from tradelens.session import new_workspace
    return SnapshotStore(spark, new_workspace(spark, name))


def _reported(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """The report as its CSV files hold it, in its order."""
    from tradelens.jobs.day_reports import report_order
    from tradelens.jobs.warehouse import REPORT_SCHEMAS
    from tradelens.session import new_workspace
    from tradelens.sources.files import read_report_csv, write_report_csv
    path = f"{new_workspace(spark, 'report')}/{name}"
    write_report_csv(report, path)
    stored = read_report_csv(spark, path, REPORT_SCHEMAS[name])
    order = report_order(name)
    return stored.orderBy(*order) if order else stored


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First snapshot of the platform tables, with empty typed leads and weblogs."""
    from tradelens.jobs import loads
    return loads.initial_load(Datasets(spark, tables_dir), _store(spark, "initial_load"))


def daily_refresh(spark: SparkSession, tables_dir: str, day: dt.date = AS_OF) -> DataFrame:
    """One day's load and reports on top of the state as of the day before."""
    from tradelens.jobs import loads
    ds, store = Datasets(spark, tables_dir), _store(spark, "daily_refresh")
    loads.initial_load(ds, store)
    before = [FIRST_DAY + dt.timedelta(days=i) for i in range((day - FIRST_DAY).days)]
    if before:
        from tradelens.jobs.audit import LoadAudit
        loads.load_days(ds, store, LoadAudit(spark, store.root), before)
    return loads.daily_refresh(ds, store, day)


def backfill_days(spark: SparkSession, tables_dir: str, start: dt.date = FIRST_DAY,
                  end: dt.date = LAST_DAY) -> DataFrame:
    """Every day of the range loaded, with its reports; rows per day and table."""
    from tradelens.jobs import loads
    ds, store = Datasets(spark, tables_dir), _store(spark, "backfill")
    loads.initial_load(ds, store)
    return loads.backfill(ds, store, start, end)


def daily_key_figures(spark: SparkSession, tables_dir: str, start: dt.date = FIRST_DAY,
                      end: dt.date = LAST_DAY) -> DataFrame:
    """Each day's main figures of the four reports, from the sums kept as the days are loaded."""
    from tradelens.jobs import loads
    from tradelens.jobs.audit import LoadAudit
    from tradelens.jobs.day_reports import key_figures
    ds, store = Datasets(spark, tables_dir), _store(spark, "key_figures")
    loads.initial_load(ds, store)
    loads.load_days(ds, store, LoadAudit(spark, store.root), loads.days_between(start, end))
    return key_figures(store, start, end)


def load_audit(spark: SparkSession, tables_dir: str, start: dt.date = FIRST_DAY,
               end: dt.date = LAST_DAY) -> DataFrame:
    """The latest load attempt of each day and table after a backfill."""
    from tradelens.jobs import loads
    from tradelens.jobs.audit import LoadAudit
    ds, store = Datasets(spark, tables_dir), _store(spark, "audited_backfill")
    loads.initial_load(ds, store)
    loads.backfill(ds, store, start, end)
    return LoadAudit(spark, store.root).latest().where(
        F.col("load_date").between(F.lit(start), F.lit(end)))


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four reports over all tables, published to warehouse tables."""
    from tradelens.jobs.warehouse import ensure_database, publish_reports as publish
    ds, store = Datasets(spark, tables_dir), _store(spark, "publish")
    database = "tradelens_" + store.root.rsplit("-", 1)[-1]
    ensure_database(spark, database, f"{store.root}/warehouse")
    reports = {
        "monthly_sales": sales.monthly_sales(ds.orders, ds.products),
        "total_leads": leads.total_leads(ds.orders),
        "most_used_devices": traffic.most_used_devices(ds.weblogs),
        "most_popular_products": products.most_popular_products(ds.orders, ds.customers, ds.weblogs),
    }
    return publish(spark, reports, f"{store.root}/published", database)


def _load_warehouse(ds: Datasets, root: str) -> tuple[str, DataFrame]:
    """Bulk-load the base tables into a new database; its name, and the loaded and rejected rows."""
    from tradelens.jobs.warehouse import ensure_database, load_base_tables
    database = "tradelens_" + root.rsplit("-", 1)[-1]
    ensure_database(ds.spark, database, f"{root}/warehouse")
    return database, load_base_tables(ds.spark, {
        "companies": ds.companies, "customers": ds.customers, "products": ds.products,
        "orders": ds.platform_orders}, database)


def warehouse_base_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four base tables recreated and bulk-loaded; loaded and rejected rows."""
    return _load_warehouse(Datasets(spark, tables_dir), _store(spark, "warehouse").root)[1]


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded companies and orders brought up to date with all later deliveries; one row per change."""
    from tradelens.jobs.warehouse import refresh_base_table
    ds, root = Datasets(spark, tables_dir), _store(spark, "warehouse_refresh").root
    database, _ = _load_warehouse(ds, root)
    companies = changes.apply_company_changes(ds.companies, ds.changes.good)
    current_orders = orders.order_upsert(ds.platform_orders, ds.new_orders)
    return refresh_base_table(spark, database, "companies", "company_id", companies, f"{root}/changed_companies").unionByName(
        refresh_base_table(spark, database, "orders", "order_id", current_orders, f"{root}/changed_orders"))


# Streaming -----------------------------------------------------------------
# Each stream reads the line tables as landing files, runs until every
# available file is processed, and returns what its sinks hold.

def _stream_folders(spark: SparkSession, name: str):
    from tradelens.session import new_workspace
    from tradelens.streaming.jobs import StreamFolders
    return StreamFolders(new_workspace(spark, name))


def _landing(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet*"


def stream_enrich_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weblogs table kept current from the log stream."""
    from tradelens.schemas import WEBLOGS
    from tradelens.streaming import jobs
    ds, folders = Datasets(spark, tables_dir), _stream_folders(spark, "stream_weblogs")
    jobs._await(jobs.enrich_access_log_stream(
        spark, _landing(tables_dir, "access_log_lines"), ds.ip_ranges, folders))
    return spark.read.schema(WEBLOGS).parquet(folders.output("weblogs"))


def stream_order_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's new orders appended from both feed streams."""
    from tradelens.schemas import FEED_ORDERS
    from tradelens.streaming import jobs
    folders = _stream_folders(spark, "stream_orders")
    jobs._await(jobs.order_feed_stream(spark, _landing(tables_dir, "direct_feed_lines"),
                                       _landing(tables_dir, "lead_feed_lines"), folders))
    return spark.read.schema(T.StructType([T.StructField("source", T.StringType()), *FEED_ORDERS.fields])).parquet(folders.output("orders"))


def stream_device_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running request counts per device label from the log stream."""
    from tradelens.streaming import jobs
    folders = _stream_folders(spark, "stream_devices")
    jobs._await(jobs.device_counts_stream(spark, _landing(tables_dir, "access_log_lines"), folders))
    return jobs.read_device_counts(spark, folders)


def stream_hourly_country_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct users per country and hour of request time."""
    from tradelens.streaming import jobs
    ds, folders = Datasets(spark, tables_dir), _stream_folders(spark, "stream_hourly")
    jobs._await(jobs.hourly_country_traffic_stream(
        spark, _landing(tables_dir, "access_log_lines"), ds.ip_ranges, folders))
    return jobs.read_hourly_country_traffic(spark, folders)


def stream_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly sales report kept current while feed orders stream in."""
    from tradelens.streaming import jobs
    ds, folders = Datasets(spark, tables_dir), _stream_folders(spark, "stream_sales")
    jobs._await(jobs.monthly_sales_stream(spark, _landing(tables_dir, "direct_feed_lines"),
                                          _landing(tables_dir, "lead_feed_lines"), folders))
    return jobs.read_monthly_sales(spark, folders, ds.platform_orders, ds.products)


def stream_lead_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per CRM lead from the lead stream."""
    from tradelens.streaming import jobs
    folders = _stream_folders(spark, "stream_leads")
    jobs._await(jobs.lead_state_stream(spark, _landing(tables_dir, "lead_feed_lines"), folders))
    return jobs.read_lead_state(spark, folders)


def lead_conversion_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion probability of the leads of the latest extracts, from a model of earlier ones."""
    from tradelens.plans.lead_model import lead_conversion_model as model
    return model(Datasets(spark, tables_dir).leads)
