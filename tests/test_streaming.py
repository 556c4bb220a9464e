"""Streams end with the batch results, across batch boundaries and restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import normalize
from tests.conftest import tables_dir
from tradelens import queries
from tradelens.datasets import Datasets
from tradelens.streaming import jobs


def _land(df, folder, date_col, days):
    """Write the lines of the given days as one landing file."""
    df.where(F.col(date_col).isin(days)).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    ds = Datasets(spark, tables_dir("sf0.001"))
    root = tmp_path_factory.mktemp("landing")
    return ds, root


def _rounds(ds, table, date_col):
    df = getattr(ds, table)
    days = sorted(r[0] for r in df.select(date_col).distinct().collect())
    cut = len(days) // 2
    return df, days[:cut], days[cut:]


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def test_weblogs_stream_survives_restart(spark, landing, tmp_path):
    ds, _ = landing
    lines, first, second = _rounds(ds, "access_log_lines", "log_date")
    folder = str(tmp_path / "logs")
    folders = jobs.StreamFolders(str(tmp_path / "out"))
    _land(lines, folder, "log_date", first)
    jobs._await(jobs.enrich_access_log_stream(spark, folder, ds.ip_ranges, folders,
                                              files_per_trigger=1))
    _land(lines, folder, "log_date", second)
    # A restart over the same checkpoint picks up only the new file.
    jobs._await(jobs.enrich_access_log_stream(spark, folder, ds.ip_ranges, folders,
                                              files_per_trigger=1))
    jobs._await(jobs.enrich_access_log_stream(spark, folder, ds.ip_ranges, folders))
    got = spark.read.parquet(folders.output("weblogs")).select(ds.weblogs.columns)
    assert _rows(got) == _rows(ds.weblogs)
    bad = spark.read.parquet(folders.output("quarantine"))
    assert bad.count() == ds.access_log.bad.count()


def test_lead_state_stream_any_order(spark, landing, tmp_path):
    ds, _ = landing
    lines, first, second = _rounds(ds, "lead_feed_lines", "feed_date")
    folder = str(tmp_path / "leads")
    folders = jobs.StreamFolders(str(tmp_path / "out"))
    # Later extracts arrive first; the older extract must not win afterwards.
    _land(lines, folder, "feed_date", second)
    jobs._await(jobs.lead_state_stream(spark, folder, folders))
    _land(lines, folder, "feed_date", first)
    _land(lines, folder, "feed_date", first)
    jobs._await(jobs.lead_state_stream(spark, folder, folders))
    got = jobs.read_lead_state(spark, folders)
    assert _rows(got) == _rows(queries.lead_latest_state(spark, tables_dir("sf0.001")))


def test_monthly_sales_stream_equals_batch(spark, landing, tmp_path):
    ds, _ = landing
    d_lines, d1, d2 = _rounds(ds, "direct_feed_lines", "feed_date")
    l_lines, l1, l2 = _rounds(ds, "lead_feed_lines", "feed_date")
    folders = jobs.StreamFolders(str(tmp_path / "out"))
    dfolder, lfolder = str(tmp_path / "direct"), str(tmp_path / "lead")
    _land(d_lines, dfolder, "feed_date", d1)
    _land(l_lines, lfolder, "feed_date", l1)
    jobs._await(jobs.monthly_sales_stream(spark, dfolder, lfolder, folders))
    _land(d_lines, dfolder, "feed_date", d2)
    _land(l_lines, lfolder, "feed_date", l2)
    jobs._await(jobs.monthly_sales_stream(spark, dfolder, lfolder, folders))
    got = jobs.read_monthly_sales(spark, folders, ds.platform_orders, ds.products)
    assert _rows(got) == _rows(queries.monthly_sales(spark, tables_dir("sf0.001")))


def test_hourly_traffic_newest_first_over_a_restart(spark, landing, tmp_path):
    ds, _ = landing
    lines, first, second = _rounds(ds, "access_log_lines", "log_date")
    folder, folders = str(tmp_path / "logs"), jobs.StreamFolders(str(tmp_path / "out"))
    middle = len(first) // 2
    # Lines weeks late count as well, and merging old results changes nothing.
    for days in (second, first[middle:], first[:middle]):
        _land(lines, folder, "log_date", days)
        jobs._await(jobs.hourly_country_traffic_stream(spark, folder, ds.ip_ranges, folders, fold_every=2))
    assert sorted(p.name for p in (tmp_path / "out" / "hourly_users").iterdir()) == ["batch=0", "batch=2", "folded=1"]
    weblogs = ds.weblogs.where("created_date IS NOT NULL").groupBy(
        F.date_trunc("hour", "created_date"), "country").agg(F.count("*"), F.count_distinct("user_name"))
    assert _rows(jobs.read_hourly_country_traffic(spark, folders)) == _rows(weblogs)
