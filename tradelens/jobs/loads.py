"""Initial load, daily refresh, backfill and resume of the dated snapshots.

The daily tables (orders, leads, weblogs) gain one partition per day: the
day's new orders from both feeds, the day's good lead rows and the day's
enriched log lines. Dimensions are versions. Each day's sums are kept, and
from those of all days so far every day gets its four reports, so older orders
and logs are not read again. A backfill parses all its days in one
distributed pass and replaces their partitions; reloading a day therefore
changes nothing, and a restart reloads only the days the audit does not mark
finished.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.datasets import Datasets, RawFiles
from tradelens.functions.logs import is_combined_line
from tradelens.jobs.audit import LoadAudit
from tradelens.jobs.day_reports import DEALT_OUT, report_order, reports_by_day
from tradelens.jobs.report_state import keep_state
from tradelens.jobs.store import DAY_TABLES, SnapshotStore
from tradelens.operators.orders import PLATFORM_LOAD_DATE, combine_order_feeds, converted_lead_orders
from tradelens.operators.weblogs import enrich_access_log
from tradelens.plans import leads as lead_reports
from tradelens.plans import products, sales, traffic
from tradelens.schemas import DIRECT_FEED_FIELDS, LEAD_FEED_FIELDS
from tradelens.sources.access_log import parse_access_log
from tradelens.sources.feeds import is_feed_line, parse_direct_feed, parse_lead_feed
from tradelens.sources.files import folder_names

DAY_TABLE_NAMES = ["orders", "leads", "weblogs"]
REPORTS = ["monthly_sales", "total_leads", "most_used_devices", "most_popular_products"]


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def _summary(spark, rows: list[tuple], names: tuple[str, str]) -> DataFrame:
    return spark.createDataFrame(rows, f"{names[0]} string, {names[1]} bigint")


def initial_load(inputs: Datasets, store: SnapshotStore,
                 load_date: dt.date = PLATFORM_LOAD_DATE) -> DataFrame:
    """Write the platform tables as the first version, with empty typed leads and weblogs.

    Every input row is written as it is. Running it again for the same date
    replaces that version. No reports are made.
    """
    spark = inputs.spark
    written = {
        "companies": store.write_partition(inputs.companies, "companies", load_date),
        "customers": store.write_partition(inputs.customers, "customers", load_date),
        "products": store.write_partition(inputs.products, "products", load_date),
        "orders": store.write_partition(inputs.platform_orders, "orders", load_date),
    }
    for table in ("leads", "weblogs"):
        written[table] = store.write_partition(
            spark.createDataFrame([], DAY_TABLES[table]), table, load_date)
    keep_state(store, [load_date])
    counts = [store.read(t).where(F.col("load_date") == F.lit(load_date)).agg(
        F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for t in written]
    return reduce(DataFrame.unionByName, counts)


# Sources of quarantined lines that a day's load replaces.
FEED_SOURCES = ["direct_feed_lines", "lead_feed_lines", "access_log_lines"]


def _day_inputs(inputs: Datasets, days: list[dt.date]):
    """Direct orders, leads, weblogs and rejected lines of the given file dates."""
    lo, hi = min(days), max(days)

    def window(df: DataFrame, col: str) -> DataFrame:
        return df.where(F.col(col).between(F.lit(lo), F.lit(hi)) & F.col(col).isin(days))

    direct = parse_direct_feed(window(inputs.direct_feed_lines, "feed_date"))
    leads = parse_lead_feed(window(inputs.lead_feed_lines, "feed_date"))
    logs = parse_access_log(window(inputs.access_log_lines, "log_date"))
    weblogs = enrich_access_log(logs.good, inputs.ip_ranges)
    bad = direct.bad.unionByName(leads.bad).unionByName(logs.bad)
    return direct.good, leads.good, weblogs, bad


def load_raw_files(files: RawFiles, store: SnapshotStore) -> DataFrame:
    """Load every dated folder of raw files; returns each line and whether it was accepted."""
    if names := folder_names(files.spark, files.root):
        load_days(files, store, LoadAudit(files.spark, store.root), [dt.date.fromisoformat(n) for n in names])
    sources = [
        ("direct", files.direct_feed_lines, "feed_date", is_feed_line(F.col("line"), DIRECT_FEED_FIELDS)),
        ("lead", files.lead_feed_lines, "feed_date", is_feed_line(F.col("line"), LEAD_FEED_FIELDS)),
        ("log", files.access_log_lines, "log_date", is_combined_line(F.col("line"))),
    ]
    return reduce(DataFrame.unionByName, [
        lines.select(F.lit(source).alias("source"), F.col(date).alias("file_date"), "line_no", "line",
                     good.alias("accepted")) for source, lines, date, good in sources])


def reports_as_of(store: SnapshotStore, day: dt.date) -> dict[str, DataFrame]:
    """The four reports over the state as of `day`, from the stored tables themselves.

    They equal the stored reports, which are made from each day's sums.
    """
    orders = store.day_rows("orders", day)
    weblogs = store.day_rows("weblogs", day)
    products_v = store.version("products", day)
    customers = store.version("customers", day)
    return {
        "monthly_sales": sales.monthly_sales(orders, products_v),
        "total_leads": lead_reports.total_leads(orders),
        "most_used_devices": traffic.most_used_devices(weblogs),
        "most_popular_products": products.most_popular_products(orders, customers, weblogs),
    }


def load_days(inputs: Datasets, store: SnapshotStore, audit: LoadAudit,
               days: list[dt.date]) -> dict[tuple[dt.date, str], int]:
    """Replace the day partitions and quarantine of `days`; returns rows per day and table."""
    attempts = audit.start([(d, t) for d in days for t in DAY_TABLE_NAMES])
    try:
        direct, leads, weblogs, bad = _day_inputs(inputs, days)
        store.write_days(leads, "leads", days, "feed_date")
        # The leads just stored are read back, so that their lines aren't parsed again for the orders.
        stored_leads = store.read("leads").where(F.col("load_date").isin(days))
        store.write_days(combine_order_feeds(direct, converted_lead_orders(stored_leads)), "orders", days, "feed_date")
        store.write_days(weblogs, "weblogs", days, "log_date")
        store.write_quarantine(bad, days, FEED_SOURCES)
        keep_state(store, days)
        rows = {}
        for table in DAY_TABLE_NAMES:
            counts = (store.read(table).where(F.col("load_date").isin(days))
                      .groupBy("load_date").count().collect())
            rows.update({(r["load_date"], table): r["count"] for r in counts})
    except Exception as error:
        audit.fail(attempts, error)
        raise
    audit.finish(attempts, rows)
    return rows


def daily_refresh(inputs: Datasets, store: SnapshotStore, day: dt.date) -> DataFrame:
    """Load one day on top of the state as of the day before, then write its reports.

    Dimensions carry forward unchanged. A rerun of the day replaces its
    partitions, quarantine and reports. Returns one row per output with its
    row count.
    """
    previous = day - dt.timedelta(days=1)
    for table in ("companies", "customers", "products"):
        store.version(table, previous)
    audit = LoadAudit(inputs.spark, store.root)
    rows = load_days(inputs, store, audit, [day])
    quarantined = store.quarantined_rows(FEED_SOURCES, day)
    reports = write_reports_for_days(store, audit, [day])
    summary = [("orders_added", rows.get((day, "orders"), 0)),
               ("leads_added", rows.get((day, "leads"), 0)),
               ("weblogs_added", rows.get((day, "weblogs"), 0)),
               ("quarantined", quarantined)]
    summary += [(name, reports[(day, name)]) for name in REPORTS]
    return _summary(inputs.spark, summary, ("output_name", "row_count"))


def backfill(inputs: Datasets, store: SnapshotStore, start: dt.date, end: dt.date,
             days: list[dt.date] | None = None) -> DataFrame:
    """Load or reload every day of [start, end] (or only `days`), then their reports.

    The day tables of all days are parsed and written in one distributed
    pass, and so are the reports of all days, each with the products and
    customers valid that day. Reports that later days already have are made
    again, since their state has changed.
    Returns the row count each day's partition holds afterwards.
    """
    days = sorted(days) if days is not None else days_between(start, end)
    audit = LoadAudit(inputs.spark, store.root)
    if days:
        load_days(inputs, store, audit, days)
        days = sorted({*days, *_reported_after(audit, min(days))})
        write_reports_for_days(store, audit, days)
    return partition_rows(store, start, end)


def _reported_after(audit: LoadAudit, day: dt.date) -> list[dt.date]:
    """Days after `day` whose reports have been written."""
    reported = audit.latest().where(F.col("table_name").isin(REPORTS) & (F.col("status") == "finished")
                                    & (F.col("load_date") > F.lit(day)))
    return [r[0] for r in reported.select("load_date").distinct().collect()]


def write_reports_for_days(store: SnapshotStore, audit: LoadAudit, days: list[dt.date]) -> dict[tuple[dt.date, str], int]:
    """Write the four reports of every day in `days`, each report in one distributed pass; returns their rows."""
    attempts = audit.start([(d, r) for d in days for r in REPORTS])
    try:
        written = {}
        for name, df in reports_by_day(store, min(days), max(days)).items():
            counts = store.write_reports_by_day(df, name, days, report_order(name), dealt_out=name in DEALT_OUT)
            written.update({(d, name): n for d, n in counts.items()})
    except Exception as error:
        audit.fail(attempts, error)
        raise
    audit.finish(attempts, written)
    return written


def partition_rows(store: SnapshotStore, start: dt.date, end: dt.date) -> DataFrame:
    """Rows held by each day's orders, leads and weblogs partition over [start, end]."""
    spark = store.spark
    grid = spark.sql(
        f"SELECT load_date, table_name FROM (SELECT explode(sequence(DATE'{start}', DATE'{end}')) "
        f"AS load_date) LATERAL VIEW explode(array('orders', 'leads', 'weblogs')) t AS table_name")
    counts = reduce(DataFrame.unionByName, [
        store.read(t).where(F.col("load_date").between(F.lit(start), F.lit(end)))
        .groupBy("load_date").agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("table_name", F.lit(t)) for t in DAY_TABLE_NAMES])
    return (grid.join(counts, ["load_date", "table_name"], "left")
            .select("load_date", "table_name",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def unfinished_days(store: SnapshotStore, start: dt.date, end: dt.date) -> list[dt.date]:
    """Days of [start, end] with a table or report whose latest load is not finished."""
    expected = DAY_TABLE_NAMES + REPORTS
    latest = LoadAudit(store.spark, store.root).latest()
    done = (latest.where((F.col("status") == "finished")
                         & F.col("load_date").between(F.lit(start), F.lit(end))
                         & F.col("table_name").isin(expected))
            .groupBy("load_date").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") == len(expected)))
    finished = {r["load_date"] for r in done.collect()}
    return [d for d in days_between(start, end) if d not in finished]


def resume(inputs: Datasets, store: SnapshotStore, start: dt.date, end: dt.date) -> DataFrame:
    """Finish an interrupted backfill: reload the unfinished days, leave the rest untouched."""
    return backfill(inputs, store, start, end, days=unfinished_days(store, start, end))
