"""Schemas of the platform tables, the parsed feeds and the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 4)
REPORT_MONEY = T.DecimalType(18, 2)

COMPANIES = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("company_name", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("dob", T.TimestampType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("most_freq_city", T.StringType()),
    T.StructField("most_freq_cntry", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("prod_id", T.LongType()),
    T.StructField("prod_name", T.StringType()),
    T.StructField("prod_unit_price", MONEY),
    T.StructField("prod_currency_code", T.StringType()),
    T.StructField("supplier_id", T.LongType()),
])

ORDER_FIELDS = [
    T.StructField("order_id", T.LongType()),
    T.StructField("prod_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("prod_quote_price", MONEY),
    T.StructField("is_lead_sale", T.BooleanType()),
    T.StructField("crm_lead_id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("created_date", T.TimestampType()),
]
ORDERS = T.StructType(ORDER_FIELDS)
ORDER_COLUMNS = [f.name for f in ORDER_FIELDS]

# The order history: one partition per load date.
ORDER_HISTORY = T.StructType([T.StructField("load_date", T.DateType())] + ORDER_FIELDS)

# Typed fields of one direct-order feed line, in file order.
DIRECT_FEED_FIELDS = [
    ("prod_id", "long"), ("prod_quote_price", "money"), ("quote_value", "money"),
    ("order_id", "long"), ("customer_id", "long"), ("company_id", "long"),
    ("supplier_id", "long"), ("created_date", "instant"),
]

# Typed fields of one CRM lead extract line, in file order.
LEAD_FEED_FIELDS = [
    ("crm_lead_id", "long"), ("prod_id", "long"), ("prod_quote_price", "money"),
    ("quote_value", "money"), ("is_lead_sale", "flag"), ("order_id", "long"),
    ("customer_id", "long"), ("company_id", "long"), ("created_date", "instant"),
]

FEED_ORDERS = T.StructType(
    [T.StructField("feed_date", T.DateType()), T.StructField("line_no", T.LongType())]
    + ORDER_FIELDS
)

LEADS = T.StructType([
    T.StructField("feed_date", T.DateType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("crm_lead_id", T.LongType()),
    T.StructField("prod_id", T.LongType()),
    T.StructField("prod_quote_price", MONEY),
    T.StructField("quote_value", MONEY),
    T.StructField("is_lead_sale", T.BooleanType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("created_date", T.TimestampType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("log_date", T.DateType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("client_identity", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("log_time", T.StringType()),
    T.StructField("request", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes_sent", T.LongType()),
    T.StructField("referer", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])

WEBLOGS = T.StructType([
    T.StructField("log_date", T.DateType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("created_date", T.TimestampType()),
])

QUARANTINE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file_date", T.DateType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

IP_RANGES = T.StructType([
    T.StructField("ip_start", T.LongType()),
    T.StructField("ip_end", T.LongType()),
    T.StructField("country", T.StringType()),
])

# Declared rules of the four warehouse base tables: NOT NULL columns and
# byte-length limits (UTF-8).
NOT_NULL = {
    "companies": ["company_id", "company_name"],
    "customers": ["customer_id", "full_name", "dob", "user_name", "email",
                  "most_freq_city", "most_freq_cntry"],
    "products": ["prod_id", "prod_unit_price", "prod_currency_code", "supplier_id"],
    "orders": ORDER_COLUMNS,
}
MAX_BYTES = {
    "companies": {"company_name": 2048},
    "customers": {"full_name": 2048, "user_name": 2048, "email": 2048,
                  "most_freq_city": 2048, "most_freq_cntry": 3},
    "products": {"prod_name": 4096, "prod_currency_code": 3},
    "orders": {},
}
PRIMARY_KEYS = {
    "companies": "company_id",
    "customers": "customer_id",
    "products": "prod_id",
    "orders": "order_id",
}
# (table, column, referenced table, referenced key)
FOREIGN_KEYS = [
    ("products", "supplier_id", "companies", "company_id"),
    ("orders", "prod_id", "products", "prod_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("orders", "company_id", "companies", "company_id"),
]
