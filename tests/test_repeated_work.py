"""Work done once: costly steps are not repeated for each use of their result."""

import datetime as dt

from pyspark.sql import functions as F

from tradelens.jobs import copies, day_reports
from tradelens.jobs.store import SnapshotStore
from tradelens.operators.weblogs import enrich_access_log
from tradelens.session import TASK_SIZE, use_small_tasks
from tradelens.sources.access_log import parse_access_log
from tradelens.sources.feeds import parse_direct_feed

DAY = dt.date(2024, 7, 1)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_feed_lines_are_split_once(spark):
    # Made-up order lines, the second one with a bad price.
    lines = spark.createDataFrame([(DAY, 1, "7,1.5,2.5,11,3,4,5,2024-06-30T10:00:00Z"), (DAY, 2, "7,x,2.5,11,3,4,5,2024-06-30T10:00:00Z")],
                                  "feed_date date, line_no bigint, line string")
    parsed = parse_direct_feed(lines)
    assert plan(parsed.good).count("split(") == 1
    assert [r["order_id"] for r in parsed.good.collect()] == [11]
    assert [r["line_no"] for r in parsed.bad.collect()] == [2]


def test_tasks_stay_small_unless_the_session_sets_their_size(spark):
    session = spark.newSession()
    use_small_tasks(session)
    assert session.conf.get(TASK_SIZE) == "8m"
    session.conf.set(TASK_SIZE, "32m")
    use_small_tasks(session)
    assert session.conf.get(TASK_SIZE) == "32m"


def test_log_fields_are_cut_out_once(spark):
    # A made-up log line whose host and time hold characters that end other fields.
    line = '1.2.3.4 a"b u"1 [01/Jul/2024:06:35:30 +0000] "GET / x" 200 - "" "Agent iPad"'
    odd = 'h"] - me [a "b" c] "GET" 404 7 "r" ""'
    lines = spark.createDataFrame([(DAY, 1, line), (DAY, 2, odd)], "log_date date, line_no bigint, line string")
    ranges = spark.createDataFrame([(16909056, 16909311, "XX")], "ip_start bigint, ip_end bigint, country string")
    parsed = parse_access_log(lines).good
    weblogs = enrich_access_log(parsed, ranges)
    assert "regexp_extract(" not in plan(weblogs) and "split" not in plan(weblogs)
    assert [tuple(r) for r in parsed.orderBy("line_no").select("client_ip", "client_identity", "user_name", "log_time", "user_agent").collect()] == [
        ("1.2.3.4", 'a"b', 'u"1', "[01/Jul/2024:06:35:30 +0000]", "Agent iPad"), ('h"]', "-", "me", '[a "b" c]', "")]
    assert [tuple(r) for r in weblogs.orderBy("line_no").select("user_name", "country", "device").collect()] == [
        ('u"1', "XX", "Apple iPad"), ("me", None, "Unknown")]


def test_only_orders_of_leading_countries_are_put_together(spark):
    buyers = spark.createDataFrame([(1, 10, DAY), (2, 20, DAY), (3, 30, DAY)], "customer_id bigint, prod_id bigint, load_date date")
    customers = spark.createDataFrame([(1, "a", DAY, DAY), (2, "b", DAY, DAY), (3, "c", DAY, DAY)],
                                      "customer_id bigint, user_name string, valid_from date, valid_to date")
    visitors = spark.createDataFrame([("AA", "a", DAY), ("AA", "b", DAY), ("BB", "c", DAY)], "country string, user_name string, load_date date")
    found = day_reports.most_popular_products_by_day(buyers, customers, visitors, DAY, DAY)
    assert sorted(tuple(r) for r in found.collect()) == [(DAY, 10, "AA"), (DAY, 20, "AA")]
    assert "Aggregate [customer_id" not in plan(found)


def test_lead_totals_are_moved_before_they_become_a_row_a_day(spark, tmp_path):
    days = [DAY + dt.timedelta(days=n) for n in range(20)]
    leads = spark.createDataFrame([(1, 2, DAY - dt.timedelta(days=1)), (1, 3, days[9]), (None, 1, days[18])],
                                  "customer_id bigint, leads bigint, load_date date")
    found = day_reports.total_leads_by_day(leads, days[0], days[-1])
    expected = sorted([(d, 1, 2 if d < days[9] else 5) for d in days] + [(d, None, 1) for d in days[18:]], key=str)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected
    optimized = plan(found)
    assert optimized.index("explode(sequence(_from") < optimized.index("RebalancePartitions [_run")

    store = SnapshotStore(spark, str(tmp_path))
    assert store.write_reports_by_day(found, "total_leads", days, dealt_out=True) == {d: 2 if d >= days[18] else 1 for d in days}
    stored = store.read_report("total_leads", found.drop("load_date").schema).select(found.columns)
    assert sorted((tuple(r) for r in stored.collect()), key=str) == expected


def test_price_lists_do_not_multiply_the_sorted_sales(spark):
    days = [DAY + dt.timedelta(days=n) for n in range(3)]
    # The first orders of the group have no price yet.
    groups = spark.createDataFrame([(1, 10, 7, 2024, None, 2, days[0]), (1, 10, 7, 2024, 100, 3, days[1]), (1, 10, 7, 2024, None, 1, days[2])],
                                   "company_id bigint, prod_id bigint, sale_month int, sale_year int, sales int, units bigint, load_date date")
    groups = groups.withColumn("sales", F.col("sales").cast("decimal(25,4)"))
    prices = spark.createDataFrame([(10, 4, days[0], days[1]), (10, 5, days[2], days[2])], "prod_id bigint, prod_unit_price int, valid_from date, valid_to date")
    found = day_reports.monthly_sales_by_day(groups, prices.withColumn("prod_unit_price", F.col("prod_unit_price").cast("decimal(15,4)")))
    assert sorted((r["load_date"], r["monthly_sales"], r["monthly_profit"]) for r in found.collect()) == [
        (days[0], None, None), (days[1], 100, 80), (days[2], 100, 70)]
    windows = [x for x in plan(found).splitlines() if "Window [" in x and "company_id" in x]
    assert windows and not any("valid_from" in x for x in windows)


def test_new_days_are_written_in_one_pass(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    def orders(days):
        rows = spark.sparkContext.parallelize([(d, 1) for d in days], 1).map(seen)
        found = spark.createDataFrame(rows, "feed_date date, order_id bigint")
        return found.select("feed_date", *[F.col("order_id") if c == "order_id" else F.lit(None).alias(c) for c in copies.ORDER_COLUMNS])

    store, later = SnapshotStore(spark, str(tmp_path)), DAY + dt.timedelta(days=1)
    store.write_days(orders([DAY]), "orders", [DAY, later], "feed_date")
    assert read.value == 1 and store.versions("orders") == [DAY, later]
    store.write_days(orders([later]), "orders", [DAY, later], "feed_date")
    assert [r["load_date"] for r in store.read("orders").collect()] == [later]


def test_copied_orders_are_shuffled_once(spark):
    rows = spark.range(3).select(F.lit(DAY).alias("load_date"), *[F.col("id").alias(c) for c in copies.ORDER_COLUMNS])
    arrived = copies.first_arrivals(rows.unionByName(rows), DAY)
    assert arrived._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert arrived.count() == 6
