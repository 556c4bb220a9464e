"""CSV round trips, seed CSV typing, and the accuracy of the distinct-count sketches."""

import datetime as dt
from decimal import Decimal

from tests.conftest import tables_dir
from tradelens import queries, schemas
from tradelens.jobs.day_reports import report_order
from tradelens.jobs.warehouse import REPORT_SCHEMAS
from tradelens.sources.files import read_report_csv, read_seed_csv, write_single_csv


def test_seed_csv_keeps_bad_values_as_null(spark, tmp_path):
    path = tmp_path / "orders.csv"
    # Made-up rows for the test; the second has a malformed price.
    path.write_text("100,10,1,10.00,true,100,1,2023-12-31T23:59:59Z\n"
                    "101,10,2,oops,false,-1,1,2024-01-01T00:00:00Z\n")
    rows = read_seed_csv(spark, str(path), schemas.ORDERS).orderBy("order_id").collect()
    assert len(rows) == 2
    assert rows[0].prod_quote_price == Decimal("10.0000")
    assert rows[0].created_date.astimezone(dt.timezone.utc) == dt.datetime(
        2023, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
    assert rows[1].prod_quote_price is None and rows[1].order_id == 101


def test_report_csv_round_trip(spark, tmp_path):
    report = queries.monthly_sales(spark, tables_dir("sf0.001"))
    write_single_csv(report, str(tmp_path / "monthly_sales"), report_order("monthly_sales"))
    back = read_report_csv(spark, str(tmp_path / "monthly_sales"), REPORT_SCHEMAS["monthly_sales"])
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in report.collect()]
    assert len(list((tmp_path / "monthly_sales").glob("part-*.csv"))) == 1


def _within(exact: dict, approx: dict) -> bool:
    return exact.keys() == approx.keys() and all(
        abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())


def test_sketches_within_five_percent(spark):
    tables = tables_dir("sf0.01")
    exact = {r[0]: r[1] for r in queries.users_by_country(spark, tables).collect()}
    approx = {r[0]: r[1] for r in queries.approx_users_by_country(spark, tables).collect()}
    assert _within(exact, approx)
    daily = {(r[0], r[1]): r[2] for r in queries.daily_active_users_by_country(spark, tables).collect()}
    daily_approx = {(r[0], r[1]): r[2]
                    for r in queries.approx_daily_active_users(spark, tables).collect()}
    assert _within(daily, daily_approx)
