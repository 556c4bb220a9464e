"""How many orders each product will get in the coming days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORECAST_FROM = dt.date(2024, 9, 17)


def product_demand_forecast(new_orders: DataFrame, first_day: dt.date = FORECAST_FROM, days: int = 14) -> DataFrame:
    """Expected orders of each product from `first_day` on, for `days` days.

    One product has too few orders to show a trend of its own, so a straight
    line through the daily totals of all products gives the coming total, and
    each product gets its share of all orders so far. Days without any order
    count as zero. Only orders delivered before `first_day` are read, and only
    products among them get a row.

    The line needs sums over orders only, not over days: with t the days since
    the first delivery, n days in all and y orders a day, its slope is
    (sum(t*y) - mean(t) * sum(y)) / (n * (n*n - 1) / 12).
    """
    past = new_orders.where(F.col("prod_id").isNotNull() & (F.col("feed_date") < F.lit(first_day)))
    ago = F.datediff(F.lit(first_day), F.col("feed_date"))
    sold = past.groupBy("prod_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(ago).alias("ago"), F.max(ago).alias("oldest"))
    # Counted back from first_day, past days are 1..n and the coming ones 0..-(days - 1).
    total, n = F.sum("orders"), F.max("oldest")
    mean_ago = (n + 1) / 2
    slope = F.coalesce(F.try_divide(F.sum("ago") - mean_ago * total, n * (n * n - 1) / 12), F.lit(0.0))
    coming = days * (total / n + slope * (-(days - 1) / 2 - mean_ago))
    growth = sold.agg((F.greatest(coming, F.lit(0.0)) / total).alias("growth")).scalar()
    return sold.select("prod_id", (F.col("orders") * growth).alias("expected_orders"))
