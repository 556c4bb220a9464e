"""A tiny two-day data set built by the test, with results worked out by hand.

The rows are made up for the test. They hold a year boundary, a half cent,
a lead flag with id -1, an unknown product, a loss, a NULL order id, a
malformed price, a colliding order id, a short lead row, both log time
forms, a time offset, '-' bytes, an unknown address and a junk line.
"""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from tradelens import queries, schemas
from tradelens.datasets import Datasets
from tradelens.jobs import loads
from tradelens.jobs.changes import load_company_changes
from tradelens.jobs.store import SnapshotStore
from tradelens.operators.changes import company_name_history
from tradelens.session import checkpoint_dir

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


FEED = "feed_date date, line_no bigint, line string"
DAY = dt.date(2024, 2, 2)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")

    save("companies", [(1, "Acme"), (2, "Borealis"), (3, "Cobalt")], schemas.COMPANIES)
    save("customers", [
        (1, "Ann Lee", ts("1980-01-02T00:00:00"), "ann", "ann@example.com", "Canberra", "aus"),
        (2, "Bo Ray", ts("1990-03-04T00:00:00"), "bo", "bo@example.com", "Canberra", "aus"),
        (3, "Cy Fox", ts("1975-05-06T00:00:00"), "cy", "cy@example.com", "Berlin", "deu"),
    ], schemas.CUSTOMERS)
    save("products", [(10, "Bolt", Decimal("4.00"), "USD", 3), (11, "Gear", Decimal("10.50"), "USD", 3),
                      (12, "Pump", Decimal("100.00"), "USD", 2)], schemas.PRODUCTS)
    save("platform_orders", [
        (100, 10, 1, Decimal("10.00"), True, 100, 1, ts("2023-12-31T23:59:59")),
        (101, 10, 2, Decimal("6.00"), False, -1, 1, ts("2024-01-01T00:00:00")),
        (102, 11, 3, Decimal("10.505"), True, -1, 2, ts("2024-01-15T12:00:00")),
        (103, 0, 3, Decimal("50.00"), True, 103, 2, ts("2024-01-20T12:00:00")),
    ], schemas.ORDERS)
    save("direct_feed_lines", [
        (DAY, 1, "12,80.00,160.00,200,1,1,2,2024-02-01T10:00:00Z"),
        (DAY, 2, "10,5.00,9.00,,2,2,3,2024-02-01T11:00:00Z"),
        (DAY, 3, "10,oops,9.00,202,2,2,3,2024-02-01T12:00:00Z"),
    ], FEED)
    save("lead_feed_lines", [
        (DAY, 1, "500,11,20.00,40.00,true,101,3,1,2024-02-01T13:00:00Z"),
        (DAY, 2, "501,11,21.00,42.00,false,,1,1,2024-02-01T14:00:00Z"),
        (DAY, 3, "502,11,22.00,44.00,true,,1,1,2024-02-01T15:00:00Z"),
        (DAY, 4, "503,11,23.00"),
    ], FEED)
    agent = '"-" "Mozilla/5.0 ({})"'
    save("access_log_lines", [(DAY, i + 1, line) for i, line in enumerate([
        '192.0.2.0 - ann [02/Feb/202408:00:00 +0000] "GET / HTTP/1.0" 200 10 ' + agent.format("Macintosh"),
        '192.0.2.255 - bo [02/Feb/2024:19:00:00 +1000] "GET / HTTP/1.0" 304 - ' + agent.format("iPhone"),
        '198.51.100.7 - cy [02/Feb/202410:00:00 +0000] "GET /a HTTP/1.0" 200 10 ' + agent.format("Windows NT 10.0"),
        '198.51.100.7 - cy [02/Feb/202410:00:01 +0000] "GET /b HTTP/1.0" 200 10 ' + agent.format("Windows NT 10.0"),
        '198.51.100.7 - cy [02/Feb/202410:00:02 +0000] "GET /c HTTP/1.0" 404 10 ' + agent.format("Windows NT 10.0"),
        '203.0.113.9 - ann [02/Feb/202411:00:00 +0000] "GET / HTTP/1.0" 200 10 ' + agent.format("Macintosh"),
        "not a log line",
    ])], "log_date date, line_no bigint, line string")
    save("company_changes", [
        (DAY, "insert", 1, "2,Boreal"), (DAY, "insert", 2, "4,Dune"),
        (DAY, "update", 1, "2,Boreal"), (DAY, "update", 2, "4,Dune"),
    ], "change_date date, change_kind string, line_no bigint, line string")
    save("ip_ranges", [(3221225984, 3221226239, "AU"), (3325256704, 3325256959, "DE")],
         schemas.IP_RANGES)
    save("country_codes", [(1, "AU", "AUS"), (2, "DE", "DEU")], "country_id bigint, alpha_2 string, alpha_3 string")
    return str(root)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_sales_in_order(spark, golden):
    assert rows(queries.monthly_sales(spark, golden)) == [
        (12, 2023, Decimal("10.00"), Decimal("6.00")),
        (1, 2024, Decimal("16.51"), Decimal("2.01")),
        (2, 2024, Decimal("105.00"), Decimal("-9.50")),
    ]


def test_table_sizes_and_quarantine(spark, golden):
    assert queries.accumulate_orders(spark, golden).count() == 7
    assert queries.parse_lead_feed(spark, golden).count() == 3
    assert queries.enrich_access_log(spark, golden).count() == 6
    bad = rows(queries.quarantine_bad_lines(spark, golden).select("source", "line_no"))
    assert sorted(bad) == [("access_log_lines", 7), ("direct_feed_lines", 3), ("lead_feed_lines", 4)]


def test_traffic_reports(spark, golden):
    assert rows(queries.top_country(spark, golden)) == [("AU", 2)]
    assert rows(queries.most_used_devices(spark, golden)) == [
        ("Windows Desktop", 3), ("Apple Macintosh", 2), ("Apple iPhone", 1)]
    assert sorted(rows(queries.most_popular_products(spark, golden))) == [(10, "AU"), (12, "AU")]
    assert rows(queries.popular_products_ranked(spark, golden)) == [(10, "AU", 3), (12, "AU", 1)]


def test_lead_reports(spark, golden):
    assert sorted(rows(queries.total_leads(spark, golden))) == [(1, 1), (3, 2)]
    assert rows(queries.leads_for_customer(spark, golden, customer_id=1)) == [(1, 2, 0)]
    assert rows(queries.leads_for_customer(spark, golden, customer_id=99)) == [(99, 0, 0)]


def test_log_times_take_the_offset(spark, golden):
    times = {r["line_no"]: r["created_date"] for r in queries.parse_log_times(spark, golden).collect()}
    assert times[2].astimezone(UTC) == ts("2024-02-02T09:00:00")
    assert times[1].astimezone(UTC) == ts("2024-02-02T08:00:00")


def test_last_year_window(spark, golden):
    got = rows(queries.monthly_sales_last_year(spark, golden, as_of=dt.date(2024, 12, 15)))
    assert [(m, y) for m, y, _, _ in got] == [(1, 2024), (2, 2024)]


def test_staged_company_changes(spark, golden):
    inserted = rows(queries.insert_staged(spark, golden))
    assert len(inserted) == 5 and [i for i, _ in inserted].count(2) == 2
    assert sorted(rows(queries.update_staged(spark, golden))) == [
        (1, "Acme"), (2, "Boreal"), (3, "Cobalt")]
    assert sorted(rows(queries.upsert_staged(spark, golden))) == [
        (1, "Acme"), (2, "Boreal"), (3, "Cobalt"), (4, "Dune")]


def test_queries_leave_their_files(spark, golden):
    for name in ("monthly_sales", "total_leads", "most_used_devices", "most_popular_products"):
        found = getattr(queries, name)(spark, golden).inputFiles()
        assert found and all(f.endswith(".csv") and f"/{name}/" in f for f in found)
    stored = {"accumulate_orders": "/orders/load_date=", "order_upsert": "/orders/part-", "lead_latest_state": "/leads/part-",
              "enrich_access_log": "/weblogs/log_date=", "parse_lead_feed": "/leads/feed_date=",
              "quarantine_bad_lines": "/quarantine/source="}
    for name, place in stored.items():
        found = getattr(queries, name)(spark, golden).inputFiles()
        assert found and all(place in f for f in found), name
    for name in ("parse_direct_feed", "parse_access_log", "parse_company_changes"):
        getattr(queries, name)(spark, golden)
    bad = Path(checkpoint_dir(spark).removeprefix("file:")) / "tradelens"
    for workspace, source in (("direct_feed", "direct_feed_lines"), ("access_log", "access_log_lines")):
        assert list(bad.glob(f"{workspace}-*/quarantine/source={source}/file_date={DAY}/part-*"))


def picked(df, *columns):
    """The rows as a set, money as plain numbers."""
    return {tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.selectExpr(*columns).collect()}


def test_company_versions_and_names(spark, golden, tmp_path):
    ds, store = Datasets(spark, golden), SnapshotStore(spark, str(tmp_path))
    store.write_partition(ds.companies, "companies", dt.date(2024, 1, 1))
    changed = {(1, "Acme"), (2, "Boreal"), (3, "Cobalt"), (4, "Dune")}
    assert picked(load_company_changes(store, ds.changes), "*") == changed
    assert picked(queries.companies_as_of(spark, golden, DAY), "*") == changed
    assert picked(queries.companies_as_of(spark, golden, dt.date(2024, 2, 1)), "*") == {
        (1, "Acme"), (2, "Borealis"), (3, "Cobalt")}
    assert picked(queries.company_name_history(spark, golden), "*") == {
        (1, "Acme", None, None), (2, "Borealis", None, DAY), (2, "Boreal", DAY, None),
        (3, "Cobalt", None, None), (4, "Dune", DAY, None)}


def test_a_name_that_returns_starts_a_new_period(spark):
    days = [dt.date(2024, 1, d) for d in (7, 14, 21, 28)]
    lines = [(days[0], "update", 1, 1, "B"), (days[0], "update", 2, 1, "A"), (days[1], "update", 1, 1, None),
             (days[2], "insert", 1, 1, None), (days[3], "update", 1, 1, "A"), (days[3], "update", 2, 9, "X")]
    companies = spark.createDataFrame([(1, "A")], schemas.COMPANIES)
    changes = spark.createDataFrame(
        lines, "change_date date, change_kind string, line_no bigint, company_id bigint, company_name string")
    assert picked(company_name_history(companies, changes), "*") == {
        (1, "A", None, days[1]), (1, None, days[1], days[3]), (1, "A", days[3], None)}


def test_sales_by_company_supplier_and_product(spark, golden):
    assert picked(queries.company_catalog(spark, golden), "prod_id", "company_id", "supplier_id", "prod_unit_price") == {
        (10, 1, 3, 4.0), (10, 2, 3, 4.0), (11, 1, 3, 10.5), (11, 2, 3, 10.5), (12, 1, 2, 100.0)}
    costed = picked(queries.sales_with_cost(spark, golden), "company_id", "prod_id", "sale_month", "total_sales",
                    "total_units_sold")
    assert costed == {(1, 10, 12, 10.0, 1), (1, 10, 1, 6.0, 1), (2, 11, 1, 10.505, 1), (1, 12, 2, 80.0, 1),
                      (2, 10, 2, 5.0, 1), (1, 11, 2, 20.0, 1)}
    money = ("sale_month", "monthly_sales", "monthly_profit")
    assert picked(queries.monthly_sales_by_company(spark, golden), "company_id", *money) == {
        (1, 12, 10.0, 6.0), (1, 1, 6.0, 2.0), (2, 1, 10.51, 0.01), (1, 2, 100.0, -10.5), (2, 2, 5.0, 1.0)}
    assert picked(queries.supplier_sales_monthly(spark, golden), "supplier_id", *money) == {
        (3, 12, 10.0, 6.0), (3, 1, 16.51, 2.01), (3, 2, 25.0, 10.5), (2, 2, 80.0, -20.0)}


def test_products_of_visitors(spark, golden):
    assert picked(queries.product_buyers(spark, golden), "customer_id", "prod_id", "user_name") == {
        (1, 10, "ann"), (1, 12, "ann"), (2, 10, "bo"), (3, 11, "cy"), (3, 0, "cy")}
    assert picked(queries.products_by_visitor_country(spark, golden), "prod_id", "country") == {
        (10, "AU"), (12, "AU"), (11, "DE"), (0, "DE")}
    assert picked(queries.top_products_per_country(spark, golden), "*") == {
        ("AU", 1, 10, 3), ("AU", 2, 12, 1), ("DE", 1, 11, 2), ("DE", 2, 0, 1)}


def test_traffic_by_hand(spark, golden):
    assert picked(queries.device_mix_by_country(spark, golden), "*") == {
        ("AU", "Apple Macintosh", 1, 1), ("AU", "Apple iPhone", 1, 1), ("DE", "Windows Desktop", 3, 1),
        (None, "Apple Macintosh", 1, 1)}
    assert picked(queries.top_country_by_month(spark, golden), "*") == {(2024, 2, "AU", 2)}
    assert queries.weblogs_as_of(spark, golden, DAY).count() == 6
    assert queries.weblogs_as_of(spark, golden, dt.date(2024, 2, 1)).count() == 0
    sessions = picked(queries.visitor_sessions(spark, golden), "user_name",
                      "date_format(session_start, 'HH:mm:ss')", "date_format(session_end, 'HH:mm:ss')", "requests")
    assert sessions == {("ann", "08:00:00", "08:00:00", 1), ("ann", "11:00:00", "11:00:00", 1),
                        ("bo", "09:00:00", "09:00:00", 1), ("cy", "10:00:00", "10:00:02", 3)}
    assert picked(queries.weblogs_by_customer_country(spark, golden), "*") == {
        ("AUS", "AU", 2, 2, True), ("AUS", None, 1, 1, None), ("DEU", "DE", 3, 1, True)}
    assert picked(queries.sales_by_last_visit(spark, golden), "*") == {(None, None, 7, 181.505)}


def test_jobs_by_hand(spark, golden, tmp_path):
    ds, store = Datasets(spark, golden), SnapshotStore(spark, str(tmp_path))
    loads.initial_load(ds, store, dt.date(2024, 2, 1))
    assert dict(rows(loads.daily_refresh(ds, store, DAY))) == {
        "orders_added": 3, "leads_added": 3, "weblogs_added": 6, "quarantined": 3, "monthly_sales": 3,
        "total_leads": 2, "most_used_devices": 3, "most_popular_products": 2}
    assert dict(rows(queries.publish_reports(spark, golden))) == {
        "monthly_sales": 3, "total_leads": 2, "most_used_devices": 3, "most_popular_products": 2}
    assert picked(queries.warehouse_base_load(spark, golden), "*") == {
        ("companies", 3, 0), ("customers", 3, 0), ("products", 3, 0), ("orders", 4, 0)}
