"""Which products the visitors of a country buy, and which are bought together.

Logs reach customers only through the login name. Visitors are de-duplicated
per country and joined to customers first, so that only orders of customers who
count are aggregated, and a busy login doesn't multiply them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, prod_id, user_name) of orders with a known customer."""
    pairs = orders.where(F.col("customer_id").isNotNull()).select("customer_id", "prod_id").distinct()
    return pairs.join(customers.select("customer_id", "user_name"), "customer_id").select(
        "customer_id", "prod_id", "user_name").distinct()


def visitors(weblogs: DataFrame) -> DataFrame:
    """Distinct (country, user_name) of weblogs rows with both.

    Every use filters alike, so that Spark reads the logs once.
    """
    return weblogs.where(F.col("country").isNotNull() & F.col("user_name").isNotNull()).select(
        "country", "user_name").distinct()


def top_country_visitors(weblogs: DataFrame) -> DataFrame:
    """Distinct (country, user_name) of the top country's visitors; at most one country.

    The top country is counted from the same distinct visitor pairs, so the
    logs are read and de-duplicated once and the exchange is reused.
    """
    pairs = visitors(weblogs)
    top = (pairs.groupBy("country").agg(F.count(F.lit(1)).alias("_users"))
           .orderBy(F.desc("_users"), F.asc("country")).limit(1).select("country"))
    return pairs.join(F.broadcast(top), "country")


def products_by_visitor_country(orders: DataFrame, customers: DataFrame,
                                weblogs: DataFrame) -> DataFrame:
    """Per country, the products ordered by customers whose logins were seen there."""
    buyers = product_buyers(orders, customers).where(F.col("user_name").isNotNull())
    return buyers.join(visitors(weblogs), "user_name").select("prod_id", "country").distinct()


def visiting_customers(customers: DataFrame, seen: DataFrame) -> DataFrame:
    """The customers whose logins are among `seen` (country, user_name): `customer_id` and `country`."""
    return customers.where(F.col("user_name").isNotNull()).select("customer_id", "user_name").join(seen, "user_name").select(
        "customer_id", "country")


def most_popular_products(orders: DataFrame, customers: DataFrame,
                          weblogs: DataFrame) -> DataFrame:
    """The unranked set of products ordered by visitors of the top country."""
    buyers = visiting_customers(customers, top_country_visitors(weblogs))
    return orders.select("customer_id", "prod_id").join(buyers, "customer_id").select("prod_id", "country").distinct()


def _visitor_orders(orders: DataFrame, customers: DataFrame, seen: DataFrame) -> DataFrame:
    """How many orders of each product came from the visitors of each country in `seen`."""
    bought = orders.where(F.col("prod_id").isNotNull()).select("customer_id", "prod_id")
    return bought.join(visiting_customers(customers, seen), "customer_id").groupBy("country", "prod_id").agg(
        F.count(F.lit(1)).alias("total_orders"))


def popular_products_ranked(orders: DataFrame, customers: DataFrame, weblogs: DataFrame,
                            k: int = 10) -> DataFrame:
    """The k products with the most orders from the top country's visitors."""
    totals = _visitor_orders(orders, customers, top_country_visitors(weblogs))
    return totals.orderBy(F.desc("total_orders"), F.asc("prod_id")).limit(k).select(
        "prod_id", "country", "total_orders")


def top_products_per_country(orders: DataFrame, customers: DataFrame, weblogs: DataFrame,
                             k: int = 10) -> DataFrame:
    """Per country, the k products its visitors ordered most, ranked 1..k.

    The rank filter lets Spark cut each partition to its local top k before
    the window's shuffle.
    """
    totals = _visitor_orders(orders, customers, visitors(weblogs))
    rank = F.row_number().over(
        Window.partitionBy("country").orderBy(F.desc("total_orders"), F.asc("prod_id")))
    return (totals.withColumn("product_rank", rank).where(F.col("product_rank") <= k)
            .select("country", "product_rank", "prod_id", "total_orders"))


def products_bought_together(orders: DataFrame, customers: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Per product, the k others that share the most baskets with it, ranked 1..k.

    A basket is the set of different products that a known customer ordered on
    one UTC day. Each pair of its products is made once, counted before the
    shuffle where Spark can, and only then listed from both sides. So the work
    grows with the square of the different products in one basket, never with
    the units or repeated orders in it.
    """
    baskets = (orders.where(F.col("created_date").isNotNull())
               .select("customer_id", F.to_date("created_date").alias("day"), "prod_id")
               .join(products.select("prod_id"), "prod_id", "left_semi")
               .join(customers.select("customer_id"), "customer_id", "left_semi").distinct())
    pairs = (baskets.join(baskets.withColumnRenamed("prod_id", "companion_id"), ["customer_id", "day"])
             .where(F.col("prod_id") < F.col("companion_id"))
             .groupBy("prod_id", "companion_id").agg(F.count(F.lit(1)).alias("baskets")))
    both = pairs.select(F.inline(F.array(
        F.struct("prod_id", "companion_id", "baskets"),
        F.struct(F.col("companion_id").alias("prod_id"), F.col("prod_id").alias("companion_id"), "baskets"))))
    rank = F.row_number().over(Window.partitionBy("prod_id").orderBy(F.desc("baskets"), F.asc("companion_id")))
    return (both.withColumn("companion_rank", rank).where(F.col("companion_rank") <= k)
            .select("prod_id", "companion_rank", "companion_id", "baskets"))
