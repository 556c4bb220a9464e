"""Loads that run again: corrected files, days out of order, change files twice."""

import datetime as dt

from tests.compare import normalize
from tests.conftest import tables_dir
from tradelens.datasets import Datasets
from tradelens.functions.devices import detailed_device_label
from tradelens.jobs import loads
from tradelens.jobs.audit import LoadAudit
from tradelens.jobs.changes import load_company_changes
from tradelens.jobs.store import SnapshotStore

DAYS = [dt.date(2024, 7, d) for d in (1, 2, 3)]


def _store(spark, tmp_path):
    inputs = Datasets(spark, tables_dir("sf0.001"))
    store = SnapshotStore(spark, str(tmp_path / "store"))
    loads.initial_load(inputs, store)
    return inputs, store


def test_company_changes_twice_leave_the_same_versions(spark, tmp_path):
    inputs, store = _store(spark, tmp_path)

    def versions():
        load_company_changes(store, inputs.changes)
        return {d: normalize(store.version("companies", d).collect()) for d in store.versions("companies")}

    assert versions() == versions()


def test_ranges_out_of_order_end_like_one_range(spark, tmp_path):
    def reports(name, *ranges):
        inputs, store = _store(spark, tmp_path / name)
        for start, end in ranges:
            loads.backfill(inputs, store, start, end)
        read = spark.read.option("header", True)
        return {r: normalize(read.csv(f"{store.root}/reports/{r}").collect()) for r in loads.REPORTS}

    assert reports("a", (DAYS[1], DAYS[2]), (DAYS[0], DAYS[1])) == reports("b", (DAYS[0], DAYS[2]))


def test_corrected_file_clears_its_quarantine(spark, tmp_path):
    _, store = _store(spark, tmp_path)
    schema = "source string, file_date date, line_no bigint, line string, reason string"
    # Made-up rejected lines.
    bad = spark.createDataFrame([("direct_feed_lines", DAYS[0], 1, "x", "short"),
                                 ("direct_feed_lines", DAYS[1], 1, "y", "short")], schema)
    store.write_quarantine(bad, DAYS[:2], loads.FEED_SOURCES)
    store.write_quarantine(bad.limit(0), DAYS[:1], loads.FEED_SOURCES)
    left = spark.read.parquet(f"{store.root}/quarantine").collect()
    assert [r["line"] for r in left] == ["y"]


def test_failed_load_keeps_its_whole_message(spark, tmp_path):
    audit = LoadAudit(spark, str(tmp_path))
    audit.fail(audit.start([(DAYS[0], "orders")]), ValueError("x" * 5000))
    row = audit.latest().first()
    assert row["status"] == "failed" and row["error"] == "ValueError: " + "x" * 5000


def test_detailed_device_names(spark):
    agents = {
        "Mozilla/4.0 (compatible; MSIE 8.0; Windows NT 6.1)": "Windows Desktop",
        "Mozilla/5.0 (Linux; Android 9; SM-G960F Build/PPR1.180610.011) Mobile": "Samsung SM-G960F",
        "Mozilla/5.0 (Linux; Android 10; K) Chrome/120.0": "Android Device",
        "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_10_1)": "Apple Macintosh",
    }
    rows = spark.createDataFrame([(a,) for a in agents], "agent string")
    named = rows.select("agent", detailed_device_label(rows["agent"]).alias("name")).collect()
    assert {r["agent"]: r["name"] for r in named} == agents
