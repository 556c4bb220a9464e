"""How many customers come back after the month of their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first orders and number of months later: the customers who ordered then, and their share.

    Each customer's orders are first reduced to the set of their UTC months,
    which Spark combines before the shuffle: a customer with very many orders
    weighs no more than one with an order a month. The last window sees only
    the counted months.
    """
    month = F.trunc("created_date", "month")
    active = (orders.where(F.col("created_date").isNotNull())
              .join(customers.select("customer_id"), "customer_id", "left_semi")
              .groupBy("customer_id").agg(F.min(month).alias("first_month"), F.collect_set(month).alias("months")))
    counted = (active.select("first_month", F.explode("months").alias("month"))
               .groupBy("first_month", F.months_between("month", "first_month").cast("int").alias("months_later"))
               .agg(F.count(F.lit(1)).alias("customers")))
    everyone = F.max("customers").over(Window.partitionBy("first_month"))
    return counted.withColumn("share", F.col("customers") / everyone)
