"""Load jobs: initial load, backfill, rerun and the per-day reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.compare import normalize
from tradelens.datasets import Datasets
from tradelens.jobs import loads
from tradelens.jobs.audit import LoadAudit
from tradelens.jobs.store import SnapshotStore

START, END = dt.date(2024, 7, 1), dt.date(2024, 7, 12)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    ds = Datasets(spark, tables_dir("sf0.001"))
    store = SnapshotStore(spark, str(tmp_path_factory.mktemp("store")))
    initial = {r["table_name"]: r["row_count"] for r in loads.initial_load(ds, store).collect()}
    rows = loads.backfill(ds, store, START, END)
    return ds, store, initial, {(r[0], r[1]): r[2] for r in rows.collect()}


def test_initial_load_writes_every_row(loaded):
    ds, _, initial, _ = loaded
    assert initial["companies"] == ds.companies.count()
    assert initial["orders"] == ds.platform_orders.count()
    assert initial["leads"] == 0 and initial["weblogs"] == 0


def test_backfill_partitions_hold_each_days_rows(loaded):
    ds, _, _, rows = loaded
    assert len(rows) == 3 * ((END - START).days + 1)
    expected = {(r[0], "orders"): r[1] for r in ds.new_orders.groupBy("feed_date").count().collect()}
    expected.update({(r[0], "weblogs"): r[1]
                     for r in ds.weblogs.groupBy("log_date").count().collect()})
    for (day, table), n in rows.items():
        if table in ("orders", "weblogs"):
            assert n == expected.get((day, table), 0), (day, table)


def _report(store, name, day):
    path = f"{store.root}/reports/{name}/load_date={day}"
    return store.spark.read.option("header", True).option("inferSchema", False).csv(path)


@pytest.mark.parametrize("day", [START, dt.date(2024, 7, 6), END])
def test_day_reports_equal_reports_over_that_days_state(loaded, day):
    _, store, _, _ = loaded
    for name, df in loads.reports_as_of(store, day).items():
        got = [tuple(None if v is None else str(v) for v in r) for r in _report(store, name, day).collect()]
        want = [tuple(None if v is None else str(v) for v in r) for r in df.collect()]
        assert normalize(got) == normalize(want), name
        if name in ("monthly_sales", "most_used_devices"):
            assert got == want, name


def test_rerun_changes_nothing(loaded, spark):
    ds, store, _, rows = loaded
    again = loads.backfill(ds, store, dt.date(2024, 7, 5), END)
    after = {(r[0], r[1]): r[2] for r in loads.partition_rows(store, START, END).collect()}
    assert after == rows
    assert {(r[0], r[1]): r[2] for r in again.collect()} == {
        k: v for k, v in rows.items() if k[0] >= dt.date(2024, 7, 5)}


def test_audit_marks_every_load_finished(loaded, spark):
    _, store, _, _ = loaded
    latest = LoadAudit(spark, store.root).latest().where(
        F.col("load_date").between(F.lit(START), F.lit(END)))
    statuses = {r["status"] for r in latest.collect()}
    assert statuses == {"finished"}
    assert latest.count() == 7 * ((END - START).days + 1)
    assert loads.unfinished_days(store, START, END) == []
