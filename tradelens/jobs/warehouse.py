"""Warehouse tables in the Spark catalog: base-table loads and report publishing.

Tables live in a catalog database whose location the caller chooses. Base
tables are dropped and recreated from their declared schema, and rows that
break a NOT NULL or length rule go to a reject table instead. Reports are
published by loading each report's CSV file into a new table version and then
replacing the report's view in one catalog operation, so a reader sees either
the old or the new complete table, never an empty or partial one. A refresh
brings a loaded base table up to date with later deliveries.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens import schemas
from tradelens.jobs.day_reports import report_order
from tradelens.sources.files import read_report_csv, write_single_csv

# Declared column types of the four base tables, in column order.
BASE_TABLE_DDL = {
    "companies": [("company_id", "BIGINT"), ("company_name", "STRING")],
    "customers": [("customer_id", "BIGINT"), ("full_name", "STRING"), ("dob", "DATE"),
                  ("user_name", "STRING"), ("email", "STRING"), ("most_freq_city", "STRING"),
                  ("most_freq_cntry", "STRING")],
    "products": [("prod_id", "BIGINT"), ("prod_name", "STRING"),
                 ("prod_unit_price", "DECIMAL(15,4)"), ("prod_currency_code", "STRING"),
                 ("supplier_id", "BIGINT")],
    "orders": [("order_id", "BIGINT"), ("prod_id", "BIGINT"), ("customer_id", "BIGINT"),
               ("prod_quote_price", "DECIMAL(15,4)"), ("is_lead_sale", "BOOLEAN"),
               ("crm_lead_id", "BIGINT"), ("company_id", "BIGINT"), ("created_date", "TIMESTAMP")],
}
NULLABLE = {("products", "prod_name")}

# Column types of the four published reports.
REPORT_SCHEMAS = {
    "monthly_sales": T.StructType([
        T.StructField("sale_month", T.IntegerType()), T.StructField("sale_year", T.IntegerType()),
        T.StructField("monthly_sales", schemas.REPORT_MONEY),
        T.StructField("monthly_profit", schemas.REPORT_MONEY)]),
    "total_leads": T.StructType([
        T.StructField("customer_id", T.LongType()), T.StructField("total_leads", T.LongType())]),
    "most_used_devices": T.StructType([
        T.StructField("device", T.StringType()), T.StructField("total_devices", T.LongType())]),
    "most_popular_products": T.StructType([
        T.StructField("prod_id", T.LongType()), T.StructField("country", T.StringType())]),
}


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def _reject_reason(table: str) -> F.Column:
    reason = None
    for column, _ in BASE_TABLE_DDL[table]:
        if (table, column) in NULLABLE:
            continue
        cond = F.col(column).isNull()
        text = F.lit(f"NULL {column}")
        reason = F.when(cond, text) if reason is None else reason.when(cond, text)
    for column, limit in schemas.MAX_BYTES[table].items():
        cond = F.octet_length(F.col(column)) > limit
        text = F.lit(f"{column} longer than {limit} bytes")
        reason = reason.when(cond, text)
    return reason


def _create_base_table(spark: SparkSession, database: str, table: str, name: str) -> None:
    ddl = ", ".join(f"{c} {t}" + ("" if (table, c) in NULLABLE else " NOT NULL") for c, t in BASE_TABLE_DDL[table])
    spark.sql(f"CREATE TABLE {database}.{name} ({ddl}) USING parquet")


def _checked(df: DataFrame, table: str) -> DataFrame:
    """Rows in the table's declared types, with the reason to reject each, NULL for good ones."""
    return df.select([F.col(c).cast(t).alias(c) for c, t in BASE_TABLE_DDL[table]]).withColumn(
        "_reason", _reject_reason(table))


def _rejects(checked: DataFrame, table: str) -> DataFrame:
    return checked.where(F.col("_reason").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col("_reason").alias("reason"),
        F.to_json(F.struct(*[c for c, _ in BASE_TABLE_DDL[table]])).alias("row_json"))


def load_base_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str) -> DataFrame:
    """Drop, recreate and bulk-load the base tables; returns loaded and rejected rows.

    Keys are declared but not enforced, so repeated rows load. Rejected rows
    are kept, as JSON, in `<database>.rejected_rows` with their table and reason.
    """
    spark.sql(f"DROP TABLE IF EXISTS {database}.rejected_rows")
    spark.sql(f"CREATE TABLE {database}.rejected_rows "
              "(table_name STRING, reason STRING, row_json STRING) USING parquet")
    for table, df in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
        _create_base_table(spark, database, table, table)
        checked = _checked(df, table)
        checked.where(F.col("_reason").isNull()).drop("_reason").write.insertInto(
            f"{database}.{table}")
        _rejects(checked, table).write.insertInto(f"{database}.rejected_rows")
    rejected = spark.table(f"{database}.rejected_rows").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rejected_rows"))
    loaded = reduce(DataFrame.unionByName, [
        spark.table(f"{database}.{t}").agg(F.lit(t).alias("table_name"),
                                             F.count(F.lit(1)).alias("loaded_rows"))
        for t in tables])
    return loaded.join(rejected, "table_name", "left").select(
        "table_name", "loaded_rows", F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows"))


def refresh_base_table(spark: SparkSession, database: str, table: str, key: str, current: DataFrame,
                       folder: str) -> DataFrame:
    """Bring a loaded base table up to date with `current`, which has one row per key.

    Good rows with a new key are inserted; a good row that differs from any
    stored row of its key replaces them all. Rejected rows leave the table as
    it is and join the reject table, once however often they come. The changes
    are stored in `folder` first and returned from there: `table_name`,
    `row_id` and `action`, so a run that stopped early can simply start again.

    The table is rewritten beside the old one, which then keeps its rows under
    a name with the run's version, for readers that still use it. Without any
    change to apply, nothing is rewritten.
    """
    columns = [c for c, _ in BASE_TABLE_DDL[table]]
    row = F.struct(*columns)
    stored = spark.table(f"{database}.{table}")
    # All rows of a key are equal to the current row if the least and the greatest are.
    known = stored.groupBy(key).agg(F.min(row).alias("_least"), F.max(row).alias("_greatest"))
    action = (F.when(F.col("_reason").isNotNull(), "rejected").when(F.col("_least").isNull(), "inserted")
              .when((F.col("_least") != row) | (F.col("_greatest") != row), "updated"))
    (_checked(current, table).join(known, key, "left").withColumn("action", action)
     .where(F.col("action").isNotNull()).select(*columns, "_reason", "action").write.parquet(folder))
    changes = spark.read.parquet(folder)

    rejects = _rejects(changes, table)
    kept = spark.table(f"{database}.rejected_rows").where(F.col("table_name") == table)
    rejects.join(kept, ["table_name", "row_json"], "left_anti").select(rejects.columns).write.insertInto(
        f"{database}.rejected_rows")

    applied = changes.where(F.col("action") != "rejected").select(*columns)
    if not applied.isEmpty():
        version = uuid.uuid4().hex[:12]
        _create_base_table(spark, database, table, f"{table}__new{version}")
        stored.join(applied, key, "left_anti").select(*columns).unionByName(applied).write.insertInto(
            f"{database}.{table}__new{version}")
        spark.sql(f"ALTER TABLE {database}.{table} RENAME TO {database}.{table}__until{version}")
        spark.sql(f"ALTER TABLE {database}.{table}__new{version} RENAME TO {database}.{table}")
    return changes.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), "action")


def publish_reports(spark: SparkSession, reports: dict[str, DataFrame], csv_root: str,
                    database: str) -> DataFrame:
    """Write each report as one CSV file, load it into a new table and swap the view.

    Returns one row per report with the row count of the published table.
    """
    version = uuid.uuid4().hex[:12]
    for name, df in reports.items():
        folder = f"{csv_root.rstrip('/')}/{name}/{version}"
        write_single_csv(df, folder, report_order(name))
        loaded = read_report_csv(spark, folder, REPORT_SCHEMAS[name])
        table = f"{database}.{name}__v{version}"
        loaded.write.mode("overwrite").format("parquet").saveAsTable(table)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {table}")
    return reduce(DataFrame.unionByName, [
        spark.table(f"{database}.{name}").agg(F.lit(name).alias("report_name"),
                                                F.count(F.lit(1)).alias("row_count"))
        for name in reports])
