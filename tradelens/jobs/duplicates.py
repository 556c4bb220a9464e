"""Merge companies that were registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.jobs.store import SnapshotStore
from tradelens.operators.duplicates import duplicate_companies, move_rows


def merge_duplicate_companies(store: SnapshotStore, companies: DataFrame, products: DataFrame,
                              orders: DataFrame) -> DataFrame:
    """Store the three tables with each set of duplicates as one company.

    Products and orders keep all their rows; those of a merged company name
    the one that stays, and the old id in `merged_id`. Returns each merged
    company with the number of rows that it gave away.
    """
    merged = store.keep_table(duplicate_companies(companies), "merged_companies")
    store.keep_table(companies.join(merged, "company_id", "left_anti"), "companies")
    supplied = store.keep_table(move_rows(products, merged, "supplier_id"), "products")
    sold = store.keep_table(move_rows(orders, merged, "company_id"), "orders", "load_date")
    for moved, count in ((supplied, "products_moved"), (sold, "orders_moved")):
        counts = moved.where(F.col("merged_id").isNotNull()).groupBy(F.col("merged_id").alias("company_id")).agg(
            F.count(F.lit(1)).alias(count))
        merged = merged.join(counts, "company_id", "left")
    return merged.select("company_id", "surviving_id", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("products_moved", "orders_moved")])
