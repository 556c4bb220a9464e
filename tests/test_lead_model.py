"""The lead conversion model scores every test lead and ranks sales above non-sales."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tradelens import queries
from tradelens.plans.lead_model import TEST_FROM


def test_held_out_auc(spark):
    tables = tables_dir("sf0.1")
    pred = queries.lead_conversion_model(spark, tables)
    latest = queries.lead_latest_state(spark, tables).where(F.col("is_lead_sale").isNotNull())
    test = latest.where(F.col("feed_date") >= F.lit(TEST_FROM))
    joined = pred.join(test.select("crm_lead_id",
                                   F.col("is_lead_sale").cast("double").alias("label")),
                       "crm_lead_id")
    assert pred.count() == test.count() == joined.count()
    assert joined.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability",
                                        labelCol="label").evaluate(joined)
    assert auc >= 0.65
