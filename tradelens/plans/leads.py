"""Lead reports: converted leads per customer and the lead funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def total_leads(orders: DataFrame) -> DataFrame:
    """Order rows that came from a CRM lead, per customer (NULL customer is its own row)."""
    return (orders.where(F.col("is_lead_sale") & (F.col("crm_lead_id") != -1))
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_leads")))


def _converted() -> F.Column:
    return F.coalesce(F.col("is_lead_sale") & F.col("order_id").isNotNull(), F.lit(False))


def _per_lead(leads: DataFrame, by: list[str]) -> DataFrame:
    """One row per (by, lead id): was the lead converted in any of its rows?"""
    return (leads.where(F.col("crm_lead_id").isNotNull())
            .groupBy(*by, "crm_lead_id").agg(F.max(_converted()).alias("_converted")))


def leads_for_customer(leads: DataFrame, customer_id: int) -> DataFrame:
    """Exactly one row: leads given to the customer and how many became an order."""
    per_lead = _per_lead(leads.where(F.col("customer_id") == customer_id), [])
    return per_lead.agg(
        F.lit(customer_id).cast("bigint").alias("customer_id"),
        F.count(F.lit(1)).alias("leads_given"),
        F.count_if(F.col("_converted")).alias("leads_converted"))


def lead_funnel_by_customer(leads: DataFrame) -> DataFrame:
    """Leads given and converted per customer, with the conversion rate."""
    return (_per_lead(leads, ["customer_id"]).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("leads_given"),
        F.count_if(F.col("_converted")).alias("leads_converted"))
        .withColumn("conversion_rate",
                    F.col("leads_converted").cast("double") / F.col("leads_given")))
