"""The demand forecast beats repeating the last two weeks, and follows a trend exactly."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tradelens import queries
from tradelens.datasets import Datasets
from tradelens.plans.demand import FORECAST_FROM, product_demand_forecast


def test_held_out_weeks(spark):
    tables = tables_dir("sf0.1")
    weeks = dt.timedelta(days=14)
    day = F.col("feed_date")
    real = Datasets(spark, tables).new_orders.groupBy("prod_id").agg(
        F.count_if((day >= FORECAST_FROM) & (day < FORECAST_FROM + weeks)).alias("orders"),
        F.count_if((day < FORECAST_FROM) & (day >= FORECAST_FROM - weeks)).alias("repeated"))
    rows = queries.product_demand_forecast(spark, tables).join(real, "prod_id").collect()
    orders = sum(r.orders for r in rows)
    assert orders >= 5000
    assert sum(abs(r.expected_orders - r.orders) for r in rows) <= 0.95 * sum(abs(r.repeated - r.orders) for r in rows)
    assert abs(sum(r.expected_orders for r in rows) - orders) <= 0.1 * orders


def test_steady_growth_goes_on(spark):
    first = dt.date(2024, 3, 11)
    # Made up: one order on the first of ten days, two on the second and so on; a third of them for product 1.
    ordered = [(first - dt.timedelta(days=11 - n), 1 if k % 3 == 0 else 2) for n in range(1, 11) for k in range(n)]
    later = [(first, 3), (first - dt.timedelta(days=1), None)]
    orders = spark.createDataFrame(ordered + later, "feed_date date, prod_id long")
    got = dict(map(tuple, product_demand_forecast(orders, first, 2).collect()))
    assert set(got) == {1, 2}
    assert abs(sum(got.values()) - (11 + 12)) < 1e-9


def test_one_day_of_orders_is_repeated(spark):
    orders = spark.createDataFrame([(dt.date(2024, 3, 10), 7)] * 3, "feed_date date, prod_id long")
    assert [tuple(r) for r in product_demand_forecast(orders, dt.date(2024, 3, 11), 2).collect()] == [(7, 6.0)]
