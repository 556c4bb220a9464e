"""Physical plans: built-in expressions only, hash-joined lookups, pruned scans."""

from tests.conftest import tables_dir
from tradelens import queries
from tradelens.datasets import Datasets
from tradelens.operators import orders
from tradelens.plans import leads, products, traffic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_geolocation_is_a_hash_join(spark):
    plan = _plan(queries.geolocate_ips(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(leads.total_leads(Datasets(spark, tables_dir("sf0.001")).orders))
    platform_scan = [line for line in plan.splitlines() if "platform_orders" in line]
    assert platform_scan and all("prod_quote_price" not in line for line in platform_scan)


def test_device_reports_skip_the_address_lookup(spark):
    plan = _plan(traffic.most_used_devices(Datasets(spark, tables_dir("sf0.001")).visits))
    assert "Join" not in plan and "ip_ranges" not in plan


def test_popular_products_read_the_logs_once(spark):
    ds = Datasets(spark, tables_dir("sf0.001"))
    df = products.most_popular_products(ds.orders, ds.customers, ds.weblogs)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("access_log_lines") - final.count("ReusedExchange") <= 1


def test_orders_are_cut_down_to_visitors_before_they_are_aggregated(spark):
    ds = Datasets(spark, tables_dir("sf0.001"))
    for report in (products.most_popular_products, products.popular_products_ranked, products.top_products_per_country):
        plan = report(ds.orders, ds.customers, ds.weblogs)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        scan = next(k for k, line in enumerate(plan) if "order_id" in line and "Relation" in line)
        depth = plan[scan].index("Relation")
        above = [line for k, line in enumerate(plan[:scan]) if len(line) - len(line.lstrip(" :+-")) < depth]
        nodes = [line.lstrip(" :+-").split()[0] for line in above]
        assert nodes[::-1].index("Join") < nodes[::-1].index("Aggregate")


def test_parsing_reads_each_line_once(spark):
    tables = tables_dir("sf0.001")
    for query in (queries.parse_direct_feed, queries.parse_lead_feed, queries.parse_access_log, queries.enrich_access_log):
        assert "_lines.parquet" not in _plan(query(spark, tables))
