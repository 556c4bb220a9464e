"""Reports from each day's kept sums: several price lists, key figures, days loaded again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import normalize
from tests.conftest import tables_dir
from tradelens.datasets import Datasets
from tradelens.jobs import loads
from tradelens.jobs.day_reports import key_figures, reports_by_day
from tradelens.jobs.report_state import summed
from tradelens.jobs.store import TABLE_SCHEMAS, SnapshotStore
from tradelens.jobs.warehouse import REPORT_SCHEMAS

DAYS = [dt.date(2024, 7, d) for d in (1, 2, 3)]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    inputs, store = Datasets(spark, tables_dir("sf0.001")), SnapshotStore(spark, str(tmp_path_factory.mktemp("state")))
    loads.initial_load(inputs, store)
    # Prices made up for the test; one product gets a second price from the second day on.
    dearer = inputs.products.withColumn("prod_unit_price", (F.col("prod_unit_price") * 2).cast("decimal(15,4)"))
    store.write_partition(dearer.unionByName(inputs.products.where("prod_id = 1")), "products", DAYS[1])
    # The first day is loaded again after the others.
    loads.backfill(inputs, store, DAYS[0], DAYS[2])
    loads.backfill(inputs, store, DAYS[0], DAYS[0])
    return store


def stored(store, name, day):
    return store.read_report(name, REPORT_SCHEMAS[name]).where(F.col("load_date") == F.lit(day)).drop("load_date")


@pytest.mark.parametrize("day", DAYS)
def test_reports_use_the_prices_of_their_day(store, day):
    for name, report in loads.reports_as_of(store, day).items():
        assert normalize(stored(store, name, day).collect()) == normalize(report.select(REPORT_SCHEMAS[name].fieldNames()).collect()), name


def test_key_figures_equal_those_of_the_stored_reports(store):
    rows = {r["report_date"]: r for r in key_figures(store, DAYS[0], DAYS[2]).collect()}
    assert sorted(rows) == DAYS
    for day, row in rows.items():
        money, leads, devices, popular = (stored(store, n, day).collect() for n in (
            "monthly_sales", "total_leads", "most_used_devices", "most_popular_products"))
        assert row["total_sales"] == sum(r["monthly_sales"] for r in money if r["monthly_sales"] is not None)
        assert row["total_profit"] == sum(r["monthly_profit"] for r in money if r["monthly_profit"] is not None)
        assert row["converted_leads"] == sum(r["total_leads"] for r in leads)
        assert row["top_device"] == min(devices, key=lambda r: (-r["total_devices"], r["device"]))["device"]
        assert row["popular_products"] == len(popular) and {r["country"] for r in popular} <= {row["top_country"]}


def test_reports_read_no_orders_or_logs(store):
    for name, report in reports_by_day(store, DAYS[2], DAYS[2]).items():
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "/state/" in plan and "tables/orders" not in plan and "tables/weblogs" not in plan, name


def test_orders_are_dealt_out_before_they_are_summed_up(store):
    """Reading tasks must not hold the sums of all orders they read."""
    found = summed(store.read("orders"), store.read("weblogs"))
    for part in ("sales", "buyers"):
        plan = found[part]._jdf.queryExecution().sparkPlan().toString()
        assert plan.rindex("HashAggregate") < plan.index("Exchange") < plan.index("FileScan"), part


def test_day_tables_are_stored_with_zstd(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    lead = spark.createDataFrame([(DAYS[1],)], "feed_date date")
    for field in TABLE_SCHEMAS["leads"].fields:
        if field.name != "feed_date":
            lead = lead.withColumn(field.name, F.lit(None).cast(field.dataType))
    store.write_partition(lead, "leads", DAYS[0])
    store.write_days(lead, "leads", [DAYS[1]], "feed_date")
    files = store.read("leads").inputFiles()
    assert {f.split("load_date=")[1][:10] for f in files} == {str(d) for d in DAYS[:2]}
    assert all(f.endswith(".zstd.parquet") for f in files)
