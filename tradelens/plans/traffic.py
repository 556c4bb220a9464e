"""Traffic reports over the weblogs: users per country, devices, daily actives.

Distinct-user counts are grouped aggregations; Spark first de-duplicates
(group, user) pairs on the map side, so a login that sends a large share of
all requests costs one row per group, not one per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of the distinct-count sketches (HyperLogLog with 2**14 buckets). Small
# groups are counted from exact hash lists inside the sketch; large ones have
# a relative standard error near 0.8%, so a 5% error is six of them away.
SKETCH_LG_K = 14


def users_by_country(weblogs: DataFrame) -> DataFrame:
    """Exact distinct logins per country; the NULL country is its own row."""
    return weblogs.groupBy("country").agg(
        F.count_distinct("user_name").alias("total_distinct_users"))


def hits_by_device(weblogs: DataFrame) -> DataFrame:
    """Requests per device label (every request counts, not every user)."""
    return weblogs.groupBy("device").agg(F.count(F.lit(1)).alias("total_devices"))


def most_used_devices(weblogs: DataFrame, k: int = 5) -> DataFrame:
    """The k device labels with the most requests; ties go to the smaller label."""
    return hits_by_device(weblogs).orderBy(F.desc("total_devices"), F.asc("device")).limit(k)


def top_country(weblogs: DataFrame) -> DataFrame:
    """Zero or one row: the country with the most distinct users (ties: smallest code)."""
    return (users_by_country(weblogs).where(F.col("country").isNotNull())
            .orderBy(F.desc("total_distinct_users"), F.asc("country")).limit(1))


def country_visitors(weblogs: DataFrame, top: DataFrame) -> DataFrame:
    """The weblogs rows of the top country as (user_name, country); repeats kept.

    `top` has at most one row, so broadcasting it is always small.
    """
    return weblogs.join(F.broadcast(top.select("country")), "country").select(
        "user_name", "country")


def device_mix_by_country(weblogs: DataFrame) -> DataFrame:
    """Requests and exact distinct users per country and device."""
    return weblogs.groupBy("country", "device").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("user_name").alias("distinct_users"))


def _dated(weblogs: DataFrame) -> DataFrame:
    return weblogs.where(F.col("created_date").isNotNull()).withColumn(
        "activity_date", F.to_date("created_date"))


def daily_active_users_by_country(weblogs: DataFrame) -> DataFrame:
    """Exact distinct logins per UTC day and country."""
    return _dated(weblogs).groupBy("activity_date", "country").agg(
        F.count_distinct("user_name").alias("distinct_users"))


def _estimate(column: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_users_by_country(weblogs: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct logins per country estimated with a HyperLogLog sketch."""
    return weblogs.groupBy("country").agg(
        _estimate("user_name", lg_k).alias("approx_distinct_users"))


def approx_daily_active_users(weblogs: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct logins per UTC day and country estimated with a HyperLogLog sketch."""
    return _dated(weblogs).groupBy("activity_date", "country").agg(
        _estimate("user_name", lg_k).alias("approx_distinct_users"))


def top_country_by_month(weblogs: DataFrame) -> DataFrame:
    """Per UTC month of request time, the country with the most distinct users.

    The choice per month is an aggregation (`min_by` over the ranking key),
    so no month's rows are gathered into one task.
    """
    per_country = (weblogs.where(F.col("created_date").isNotNull() & F.col("country").isNotNull())
                   .groupBy(F.year("created_date").alias("activity_year"),
                            F.month("created_date").alias("activity_month"), "country")
                   .agg(F.count_distinct("user_name").alias("total_distinct_users")))
    best = per_country.groupBy("activity_year", "activity_month").agg(F.min_by(
        F.struct("country", "total_distinct_users"),
        F.struct((-F.col("total_distinct_users")).alias("n"), F.col("country"))).alias("b"))
    return best.select("activity_year", "activity_month", "b.country", "b.total_distinct_users")
