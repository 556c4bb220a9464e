"""Queries over tables without rows, and streams over files without a good line."""

import pyarrow.parquet as pq
import pytest

from tests.conftest import tables_dir
from tradelens import queries
from tradelens.datasets import RawFiles
from tradelens.jobs import loads
from tradelens.jobs.store import SnapshotStore

TABLES = ["companies", "customers", "products", "platform_orders", "direct_feed_lines", "lead_feed_lines",
          "access_log_lines", "company_changes", "ip_ranges", "country_codes"]


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        pq.write_table(pq.read_table(f"{tables_dir('sf0.001')}/{table}.parquet").slice(0, 0), folder / f"{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", ["stream_enrich_access_log", "stream_order_feed_ingest", "lead_conversion_model", "enrich_access_log",
                                   "parse_lead_feed", "most_popular_products", "top_products_per_country",
                                   "products_bought_together", "customer_retention", "product_demand_forecast",
                                   "merge_duplicate_companies", "warehouse_refresh"])
def test_no_rows_give_no_rows(spark, empty, query):
    assert getattr(queries, query)(spark, empty).collect() == []


def test_key_figures_without_rows(spark, empty):
    rows = queries.daily_key_figures(spark, empty, queries.FIRST_DAY, queries.FIRST_DAY).collect()
    assert [tuple(r) for r in rows] == [(queries.FIRST_DAY, None, None, 0, None, None, None, 0)]


def test_no_raw_files_load_nothing(spark, empty, tmp_path):
    (tmp_path / "files").mkdir()
    files = RawFiles(spark, str(tmp_path / "files"), spark.read.parquet(f"{empty}/ip_ranges.parquet"))
    assert loads.load_raw_files(files, SnapshotStore(spark, str(tmp_path / "store"))).collect() == []
