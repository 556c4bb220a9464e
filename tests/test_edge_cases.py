"""Odd rows: hosts that are not IPv4, impossible times, NULL prices, duplicates, ties."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tradelens.functions.logs import ipv4_number, log_time_to_utc
from tradelens.functions.parsing import parse_instant, parse_long, parse_money
from tradelens.operators.weblogs import geolocate_ips
from tradelens.plans import sales, traffic
from tradelens.schemas import ORDERS, PRODUCTS
from tradelens.sources.feeds import parse_company_changes


def test_ipv4_numbers(spark):
    hosts = ["10.0.0.1", "255.255.255.255", "256.1.1.1", "::1", "host.example.com", "1.2.3", ""]
    got = [r[0] for r in spark.createDataFrame([(h,) for h in hosts], "h string")
           .select(ipv4_number(F.col("h"))).collect()]
    assert got == [167772161, 4294967295, None, None, None, None, None]


def test_geolocation_keeps_every_row_once(spark):
    ranges = spark.createDataFrame([(167772160, 167837695, "XA"), (167837696, 167903231, None)],
                                   "ip_start bigint, ip_end bigint, country string")
    rows = spark.createDataFrame(
        [(1, "10.0.0.1"), (2, "10.1.0.5"), (3, "10.2.0.0"), (4, "::1"), (5, "10.0.255.255")],
        "id int, client_ip string")
    got = dict(geolocate_ips(rows, ranges).select("id", "country").collect())
    assert got == {1: "XA", 2: None, 3: None, 4: None, 5: "XA"}


def test_log_times(spark):
    times = ["[31/Dec/2023:23:30:00 -0100]", "[29/Feb/2023:10:00:00 +0000]",
             "[02/Feb/2024 10:00:00 +0000]", "[02/Feb/202425:00:00 +0000]"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in times], "t string")
           .select(log_time_to_utc(F.col("t"))).collect()]
    assert got[0].astimezone(dt.timezone.utc) == dt.datetime(2024, 1, 1, 0, 30, tzinfo=dt.timezone.utc)
    assert got[1:] == [None, None, None]


def test_strict_fields(spark):
    texts = ["", "12", "-7", "+7", "1.5", "99999999999999999999", " 3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    longs = [tuple(r) for r in df.select(*parse_long(F.col("t"))).collect()]
    assert longs == [(None, True), (12, True), (-7, True), (None, False), (None, False),
                     (None, False), (None, False)]
    money = [tuple(r) for r in spark.createDataFrame(
        [("1.2345",), ("1.23456",), ("$12.00",), ("12345678901.1",), ("123456789012",)], "t string")
        .select(*parse_money(F.col("t"))).collect()]
    assert money == [(Decimal("1.2345"), True), (None, False), (None, False),
                     (Decimal("12345678901.1000"), True), (None, False)]
    instants = [r[1] for r in spark.createDataFrame(
        [("2024-02-30T00:00:00Z",), ("2024-02-01 00:00:00Z",), ("2024-02-01T00:00:00Z",)], "t string")
        .select(*parse_instant(F.col("t"))).collect()]
    assert instants == [False, False, True]


def test_company_change_lines(spark):
    lines = spark.createDataFrame(
        [(dt.date(2024, 7, 7), "insert", 1, "5,Alpha, Inc"), (dt.date(2024, 7, 7), "insert", 2, "6,"),
         (dt.date(2024, 7, 7), "insert", 3, ""), (dt.date(2024, 7, 7), "update", 1, "x,Beta"),
         (dt.date(2024, 7, 7), "update", 2, " 7 ,Gamma ")],
        "change_date date, change_kind string, line_no bigint, line string")
    parsed = parse_company_changes(lines)
    assert [tuple(r) for r in parsed.good.select("company_id", "company_name").collect()] == [(6, None)]
    assert parsed.bad.count() == 4
    assert parsed.good.count() + parsed.bad.count() == lines.count()


def _orders(spark, rows):
    t = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, p, 1, price, False, -1, c, t) for i, (p, price, c) in
                                  enumerate(rows)], ORDERS)


def test_null_prices_duplicate_products_and_null_company(spark):
    products = spark.createDataFrame([(1, "A", Decimal("2"), "USD", 9), (1, "A", Decimal("2"), "USD", 9),
                                      (2, "B", Decimal("3"), "USD", 9), (3, "C", None, "USD", 9)],
                                     PRODUCTS)
    orders = _orders(spark, [
        (1, Decimal("5"), 7),      # product listed twice: counted twice
        (2, None, 7),              # only NULL prices in its group: adds nothing
        (3, Decimal("4"), 8),      # NULL unit price: sales count, profit does not
        (1, Decimal("1"), None),   # NULL company: dropped
    ])
    [row] = sales.monthly_sales(orders, products).collect()
    assert (row.monthly_sales, row.monthly_profit) == (Decimal("14.00"), Decimal("6.00"))
    orders = _orders(spark, [(2, None, 7), (2, Decimal("10"), 7)])
    [row] = sales.monthly_sales(orders, products).collect()
    # A NULL price beside a priced order still costs one unit.
    assert (row.monthly_sales, row.monthly_profit) == (Decimal("10.00"), Decimal("4.00"))


def test_ties_go_to_the_smaller_key(spark):
    logs = spark.createDataFrame(
        [("u1", "BB", "Unknown"), ("u2", "AA", "Linux Desktop"), ("u3", None, "Unknown"),
         ("u4", None, "Linux Desktop")], "user_name string, country string, device string")
    assert [tuple(r) for r in traffic.top_country(logs).collect()] == [("AA", 1)]
    assert [tuple(r) for r in traffic.most_used_devices(logs, k=1).collect()] == [("Linux Desktop", 2)]
    empty = logs.where("false")
    assert traffic.top_country(empty).count() == 0
