"""Weblogs: access-log rows labelled with country, device and UTC time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.devices import device_label
from tradelens.functions.logs import ipv4_number, log_time_to_utc
from tradelens.functions.parsing import computed_once

# Addresses are matched to ranges inside buckets of 2**16 addresses, so the
# range join is an equi-join on the bucket plus a range check.
BUCKET_BITS = 16
MAX_ADDRESS = 4294967295


def bucketed_ranges(ip_ranges: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Well-formed ranges, one row per bucket each range touches."""
    valid = ip_ranges.where(
        (F.col("ip_start") <= F.col("ip_end")) & (F.col("ip_start") >= 0)
        & (F.col("ip_end") <= MAX_ADDRESS))
    return valid.select(
        F.explode(F.sequence(F.shiftright("ip_start", bucket_bits),
                             F.shiftright("ip_end", bucket_bits))).alias("_bucket"),
        F.col("ip_start").alias("_ip_start"), F.col("ip_end").alias("_ip_end"),
        F.col("country").alias("_range_country"))


def geolocate_ips(rows: DataFrame, ip_ranges: DataFrame, ip_col: str = "client_ip") -> DataFrame:
    """Add `country`: the country of the non-overlapping range holding the IPv4 address.

    Non-IPv4 hosts, addresses in no range and ranges without a country give
    NULL. Every input row comes out exactly once (ranges do not overlap).
    Ranges do not overlap, so the bucketed lookup has at most one row per range
    and bucket more than the ranges. Spark sends it to every task while its size
    is below the broadcast threshold, and shuffles on the bucket beyond that.
    """
    lookup = bucketed_ranges(ip_ranges)
    addressed = rows.select("*", computed_once(ipv4_number(F.col(ip_col)).alias("_ip"))).withColumn(
        "_ip_bucket", F.shiftright("_ip", BUCKET_BITS))
    cond = ((F.col("_ip_bucket") == F.col("_bucket"))
            & F.col("_ip").between(F.col("_ip_start"), F.col("_ip_end")))
    joined = addressed.join(lookup, cond, "left")
    return joined.select(*rows.columns, F.col("_range_country").alias("country"))


def classify_devices(rows: DataFrame, agent_col: str = "user_agent") -> DataFrame:
    """Add `device`, the label of the first device rule matching the agent."""
    return rows.withColumn("device", device_label(F.col(agent_col)))


def parse_log_times(rows: DataFrame) -> DataFrame:
    """Add `created_date`, the UTC instant of the bracketed log time (NULL if invalid)."""
    return rows.withColumn("created_date", log_time_to_utc(F.col("log_time")))


def enrich_access_log(parsed: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Parsed log rows to weblogs: login, country, device and UTC time per request."""
    fields = computed_once("client_ip", "user_name", "log_time", "user_agent")
    located = geolocate_ips(parsed.select("log_date", "line_no", fields), ip_ranges)
    return (located.transform(classify_devices).transform(parse_log_times)
            .select("log_date", "line_no", "user_name", "country", "device", "created_date"))


def weblogs_as_of(weblogs: DataFrame, as_of) -> DataFrame:
    """Weblogs from log files dated on or before `as_of`."""
    return weblogs.where(F.col("log_date") <= F.lit(as_of).cast("date"))
