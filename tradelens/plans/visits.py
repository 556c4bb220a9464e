"""What customers do on the site, and the orders that follow.

A few logins send a large share of all requests. Their requests are therefore
combined within short spans of time before any window, and windows over a
login see at most one row per span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A longer pause between two requests of a login starts a new session.
PAUSE_SECONDS = 30 * 60


def visitor_sessions(weblogs: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """Sessions of each login: first and last request time and number of requests.

    Requests in one span of `pause` seconds always share a session, so each
    span is one row when sessions are told apart.
    """
    spans = (weblogs.where(F.col("created_date").isNotNull())
             .groupBy("user_name", F.floor(F.unix_micros("created_date") / (pause * 1_000_000)).alias("_span"))
             .agg(F.min("created_date").alias("_first"), F.max("created_date").alias("_last"),
                  F.count(F.lit(1)).alias("_requests")))
    in_time = Window.partitionBy("user_name").orderBy("_span")
    gap = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_time))
    starts = spans.withColumn("_starts", F.when(gap > pause * 1_000_000, 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_starts").over(in_time))
    return numbered.groupBy("user_name", "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_requests").alias("requests")).drop("_session")


def sales_by_last_visit(orders: DataFrame, customers: DataFrame, weblogs: DataFrame) -> DataFrame:
    """Orders and sales per device and country of the customer's last visit before the order.

    Orders without an earlier visit are the row with neither. An order finds
    its visit among those of the same login and hour, or else takes the last
    one of the login's earlier hours.
    """
    at_once = orders.groupBy("customer_id", "created_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("prod_quote_price").cast("decimal(25,4)").alias("sales"))
    placed = at_once.join(customers.select("customer_id", "user_name"), "customer_id", "left").select(
        "user_name", "created_date", "orders", "sales")
    known = F.col("user_name").isNotNull() & F.col("created_date").isNotNull()
    visit = F.struct("created_date", "log_date", "line_no", "device", "country")
    seen = weblogs.where(known).groupBy("user_name", "created_date").agg(F.max(visit).alias("_visit"))
    events = placed.where(known).unionByName(seen, allowMissingColumns=True).withColumn(
        "_hour", F.date_trunc("hour", "created_date"))
    hours = events.groupBy("user_name", "_hour").agg(F.max("_visit").alias("_latest"))
    earlier = Window.partitionBy("user_name").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("user_name", "_hour", F.max("_latest").over(earlier).alias("_carried"))
    within = Window.partitionBy("user_name", "_hour").orderBy("created_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = events.withColumn("_own", F.max("_visit").over(within)).where(F.col("orders").isNotNull()).join(
        carried, ["user_name", "_hour"]).withColumn("_last", F.coalesce("_own", "_carried"))
    found = matched.select("_last.device", "_last.country", "orders", "sales").unionByName(
        placed.where(~known).select(F.lit(None).cast("string").alias("device"),
                                    F.lit(None).cast("string").alias("country"), "orders", "sales"))
    return found.groupBy("device", "country").agg(
        F.sum("orders").alias("orders"), F.sum("sales").cast("decimal(25,4)").alias("sales"))


def weblogs_by_customer_country(weblogs: DataFrame, customers: DataFrame,
                                country_codes: DataFrame) -> DataFrame:
    """Visits and customers per pair of customer country (alpha-3) and visit country (alpha-2).

    `same_country` is NULL where either country or the visit country's
    alpha-3 code is unknown. A login held by two customers counts for both.
    """
    counted = weblogs.where(F.col("user_name").isNotNull()).groupBy("user_name", "country").agg(
        F.count(F.lit(1)).alias("_visits"))
    pairs = counted.join(customers.select("customer_id", "user_name", "most_freq_cntry"), "user_name").groupBy(
        F.upper("most_freq_cntry").alias("customer_country"), F.col("country").alias("visit_country")).agg(
        F.sum("_visits").alias("visits"), F.count_distinct("customer_id").alias("customers"))
    codes = country_codes.select(F.col("alpha_2").alias("visit_country"), "alpha_3")
    return pairs.join(codes, "visit_country", "left").select(
        "customer_country", "visit_country", "visits", "customers",
        (F.col("alpha_3") == F.col("customer_country")).alias("same_country"))
