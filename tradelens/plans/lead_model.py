"""Lead conversion model: the chance that a CRM lead becomes a sale.

Each lead's current row (the latest extract) is labelled by its sale flag.
Features come only from the quote and the lead's time: how far the quoted
value sits above the price, the sizes of both, and hour and weekday.
A logistic regression is trained with Spark ML, so fitting is a distributed
aggregation over the training leads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.orders import lead_latest_state

TEST_FROM = dt.date(2024, 9, 17)
FEATURES = ["markup", "markup_missing", "log_price", "log_quote", "amount_missing",
            "hour_sin", "hour_cos", "weekend"]


def lead_features(leads: DataFrame) -> DataFrame:
    """Model inputs of each lead row; never uses the sale flag or the order id."""
    price = F.col("prod_quote_price").cast("double")
    quote = F.col("quote_value").cast("double")
    markup = F.when(price > 0, quote / price)
    hour = F.hour("created_date") + F.minute("created_date") / 60.0
    angle = F.coalesce(hour, F.lit(0.0)) * (2 * 3.141592653589793 / 24)
    return leads.select(
        "*",
        F.coalesce(markup, F.lit(0.0)).alias("markup"),
        markup.isNull().cast("double").alias("markup_missing"),
        F.coalesce(F.log1p(F.greatest(price, F.lit(0.0))), F.lit(0.0)).alias("log_price"),
        F.coalesce(F.log1p(F.greatest(quote, F.lit(0.0))), F.lit(0.0)).alias("log_quote"),
        (price.isNull() | quote.isNull()).cast("double").alias("amount_missing"),
        F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"),
        F.coalesce(F.dayofweek("created_date").isin(1, 7), F.lit(False)).cast("double")
        .alias("weekend"))


def lead_conversion_model(leads: DataFrame, test_from: dt.date = TEST_FROM) -> DataFrame:
    """Predicted conversion probability of each test lead.

    Labelled leads are the current lead rows with a known sale flag; those
    whose current row arrived before `test_from` train the model, the rest
    are scored. Without any to train on, every chance is one half.
    """
    labelled = lead_features(
        lead_latest_state(leads).where(F.col("is_lead_sale").isNotNull())
    ).withColumn("label", F.col("is_lead_sale").cast("double"))
    train = labelled.where(F.col("feed_date") < F.lit(test_from))
    test = labelled.where(F.col("feed_date") >= F.lit(test_from)).drop("label", "is_lead_sale",
                                                                         "order_id")
    if train.isEmpty():
        return test.select("crm_lead_id", F.lit(0.5).alias("probability"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select("crm_lead_id",
                         vector_to_array("probability")[1].cast("double").alias("probability"))
