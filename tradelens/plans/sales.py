"""Sales and profit reports over the order history.

Orders are first aggregated to (company, product, month) groups, so the join
to products moves group rows rather than order rows. Money stays exact
decimal throughout and monthly sums are rounded once, half up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.times import utc_instant
from tradelens.schemas import REPORT_MONEY

GROUP_KEYS = ["company_id", "prod_id", "sale_month", "sale_year"]


def sales_by_company_product_month(orders: DataFrame) -> DataFrame:
    """Sales (exact sum of quote prices) and units (rows) per company, product and UTC month."""
    return (orders.groupBy(
        "company_id", "prod_id",
        F.month("created_date").alias("sale_month"), F.year("created_date").alias("sale_year"))
        .agg(F.sum("prod_quote_price").cast("decimal(25,4)").alias("total_sales"),
             F.count(F.lit(1)).alias("total_units_sold")))


def company_catalog(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each company's price list: products it ordered, with supplier and unit price."""
    pairs = orders.where(F.col("prod_id").isNotNull()).select("prod_id", "company_id").distinct()
    return pairs.join(products.select("prod_id", "supplier_id", "prod_unit_price"), "prod_id") \
        .select("prod_id", "company_id", "supplier_id", "prod_unit_price")


def sales_with_cost(groups: DataFrame, products: DataFrame) -> DataFrame:
    """Sales groups joined to every products row of their product, with group profit.

    Groups with a NULL company or an unknown product drop out; a product row
    present twice gives its groups twice.
    """
    priced = groups.where(F.col("company_id").isNotNull()).join(
        products.select("prod_id", "prod_unit_price", "supplier_id"), "prod_id")
    profit = (F.col("total_sales")
              - F.col("prod_unit_price") * F.col("total_units_sold").cast("decimal(20,0)"))
    return priced.select(*GROUP_KEYS, "total_sales", "total_units_sold", "prod_unit_price",
                         profit.cast("decimal(38,4)").alias("total_profit"), "supplier_id")


def _round_money(total) -> F.Column:
    return F.round(total, 2).cast(REPORT_MONEY)


def _monthly(costed: DataFrame, by: list[str]) -> DataFrame:
    return costed.groupBy(*by, "sale_month", "sale_year").agg(
        _round_money(F.sum("total_sales")).alias("monthly_sales"),
        _round_money(F.sum("total_profit")).alias("monthly_profit"))


def _costed(orders: DataFrame, products: DataFrame) -> DataFrame:
    return sales_with_cost(sales_by_company_product_month(orders), products)


def monthly_from_costed(costed: DataFrame) -> DataFrame:
    """Monthly totals of costed groups, most profitable month first."""
    return (_monthly(costed, [])
            .orderBy(F.desc_nulls_last("monthly_profit"), F.asc("sale_year"), F.asc("sale_month")))


def monthly_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales and profit per calendar month, most profitable month first."""
    return monthly_from_costed(_costed(orders, products))


def monthly_sales_by_company(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales and profit per selling company and month."""
    return _monthly(_costed(orders, products), ["company_id"]).select(
        "company_id", "sale_month", "sale_year", "monthly_sales", "monthly_profit")


def supplier_sales_monthly(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales and profit per supplier of the products sold and month."""
    return _monthly(_costed(orders, products), ["supplier_id"]).select(
        "supplier_id", "sale_month", "sale_year", "monthly_sales", "monthly_profit")


def last_twelve_months(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """[start, end) of the twelve calendar months ending with the month of `as_of`."""
    month_index = as_of.year * 12 + as_of.month - 1
    start_index, end_index = month_index - 11, month_index + 1
    start = dt.datetime(start_index // 12, start_index % 12 + 1, 1)
    end = dt.datetime(end_index // 12, end_index % 12 + 1, 1)
    return start, end


def monthly_sales_last_year(orders: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly sales and profit for the twelve months ending with the as-of month, in date order."""
    start, end = last_twelve_months(as_of)
    window = orders.where(
        (F.col("created_date") >= utc_instant(start)) & (F.col("created_date") < utc_instant(end)))
    return _monthly(_costed(window, products), []).orderBy("sale_year", "sale_month")
