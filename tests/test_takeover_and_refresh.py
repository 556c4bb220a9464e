"""Daily full copies taken over once, the warehouse refreshed, duplicate companies merged."""

import datetime as dt
import uuid
from collections import Counter

from tests.conftest import tables_dir
from tradelens.datasets import Datasets
from tradelens.jobs import copies
from tradelens.jobs.duplicates import merge_duplicate_companies
from tradelens.jobs.store import SnapshotStore
from tradelens.jobs.warehouse import ensure_database, load_base_tables, refresh_base_table
from tradelens.schemas import ORDER_HISTORY

AT = dt.datetime(2024, 5, 1, 12)
COMPANY = "company_id long, company_name string"


def _order(order_id, price=1.25, company=5):
    return (order_id, 1, 2, price, True, -1, company, AT)


def test_repeated_rows_arrive_by_number(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(copies, "REPEATS_A_STEP", 2)
    unknown = (None,) * 8
    held = {  # made-up copies: order 1 is repeated, order 3 is gone from the last copy
        "2024-05-01": [_order(1)] * 2 + [_order(3), unknown],
        "2024-05-02": [_order(1)] * 7 + [_order(2, None), unknown],
        "2024-05-03": [_order(1)] * 6 + [_order(2, None), unknown, unknown],
    }
    for day, rows in held.items():
        spark.createDataFrame(rows, copies.COPIED_ORDERS).write.parquet(f"{tmp_path}/copies/{day}")
    store = SnapshotStore(spark, f"{tmp_path}/store")
    for _ in range(2):
        got = copies.import_daily_copies(store, f"{tmp_path}/copies")
        assert Counter((r.load_date.day, r.order_id) for r in got.collect()) == {
            (1, 1): 2, (2, 1): 4, (2, 2): 1, (1, None): 1, (3, None): 1}
        assert [f.dataType for f in got.schema] == [f.dataType for f in ORDER_HISTORY]


def test_no_copies_store_nothing(spark, tmp_path):
    assert copies.import_daily_copies(SnapshotStore(spark, f"{tmp_path}/store"), f"{tmp_path}/none").collect() == []


def test_refresh_applies_changes_once(spark, tmp_path):
    ds = Datasets(spark, tables_dir("sf0.001"))
    database = "refresh_" + uuid.uuid4().hex[:8]
    ensure_database(spark, database, f"{tmp_path}/warehouse")
    load_base_tables(spark, {
        "companies": spark.createDataFrame([(1, "old"), (2, "same"), (2, "same"), (3, "kept"), (4, "a"), (4, "b")], COMPANY),
        "customers": ds.customers, "products": ds.products, "orders": ds.platform_orders.limit(0)}, database)
    current = spark.createDataFrame([(1, "new"), (2, "same"), (3, None), (4, "b"), (5, "x" * 2049), (6, "more")], COMPANY)

    def refresh(run):
        return {tuple(r)[1:] for r in refresh_base_table(
            spark, database, "companies", "company_id", current, f"{tmp_path}/{run}").collect()}

    rejected = {(3, "rejected"), (5, "rejected")}
    assert refresh("first") == {(1, "updated"), (4, "updated"), (6, "inserted")} | rejected
    assert refresh("second") == rejected
    rows = Counter(tuple(r) for r in spark.table(f"{database}.companies").collect())
    assert rows == {(1, "new"): 1, (2, "same"): 2, (3, "kept"): 1, (4, "b"): 1, (6, "more"): 1}
    assert spark.table(f"{database}.rejected_rows").where("table_name = 'companies'").count() == 2


def test_merged_companies_are_named_nowhere(spark, tmp_path):
    companies = spark.createDataFrame(
        [(5, "Ärzte GmbH"), (3, "\tärzte gmbh \r\n"), (9, "ÄRZTE GMBH"), (4, "Arzte GmbH"), (6, " "), (7, " "), (8, None)], COMPANY)
    products = spark.createDataFrame([(1, 5), (1, 5), (2, 3), (3, None)], "prod_id long, supplier_id long")
    orders = spark.createDataFrame([(AT.date(), *_order(n, None, c)) for n, c in enumerate([9, 9, 4, None])], ORDER_HISTORY)
    store = SnapshotStore(spark, str(tmp_path))
    merged = merge_duplicate_companies(store, companies, products, orders)
    assert {tuple(r) for r in merged.collect()} == {(5, 3, 2, 0), (9, 3, 0, 2)}
    stored = {t: spark.read.parquet(f"{tmp_path}/current/{t}") for t in ("companies", "products", "orders")}
    assert {r.company_id for r in stored["companies"].collect()} == {3, 4, 6, 7, 8}
    assert Counter(r.supplier_id for r in stored["products"].collect()) == {3: 3, None: 1}
    assert Counter(r.company_id for r in stored["orders"].collect()) == {3: 2, 4: 1, None: 1}
    again = merge_duplicate_companies(SnapshotStore(spark, f"{tmp_path}/again"), stored["companies"], products, orders)
    assert again.collect() == []
