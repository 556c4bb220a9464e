"""tradelens: B2B commerce analytics on Spark.

The package loads a B2B platform's tables (companies, customers, products,
orders), parses the daily direct-order and CRM lead feeds and the web access
logs, keeps dated Parquet snapshots with restartable loads, upserts and
quarantine of bad lines, and builds the sales, lead, device and product
reports from them. Every step is a DataFrame transformation, so Catalyst
plans the work and it scales with the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
