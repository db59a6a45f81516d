"""Estimates against exact answers, and models against held-out data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfscan import jobs
from shelfscan.plans import models, receipts
from shelfscan.sources import exports


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return exports.receipt_docs(spark, f"{data_root}/sf0.01")


def test_brand_model_beats_majority_on_held_out_lines(docs, spark, data_root):
    brand_docs = exports.brand_docs(spark, f"{data_root}/sf0.01")
    lines = models.brand_lines(docs)
    labelled = lines.filter(F.col("brandCode").isNotNull()).select("barcode", "description", "brandCode").distinct()
    held = F.abs(F.hash("barcode", "description")) % 5 == 0
    train = labelled.filter(~held).unionByName(models.brand_training_rows(lines.limit(0), brand_docs))
    test = labelled.filter(held)
    model = models.fit_brand_model(train)
    scored = models.apply_brand_model(model, test)
    acc = scored.select(F.avg((F.col("predicted_brandCode") == F.col("brandCode")).cast("double"))).first()[0]
    top = test.groupBy("brandCode").count().orderBy(F.desc("count")).first()["count"] / test.count()
    assert acc > max(0.5, 2 * top)


def test_rejection_model_ranks_held_out_receipts(docs):
    feats = models.receipt_features(docs).filter(F.col("rewardsReceiptStatus").isin(*models.SETTLED))
    held = F.abs(F.hash("receiptId")) % 4 == 0
    model = models.fit_rejection_model(feats.filter(~held))
    scored = models.score_rejection(model, feats.filter(held)).withColumn(
        "y", F.col("rewardsReceiptStatus").isin(*models.REJECTED).cast("int")
    )
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    auc = BinaryClassificationEvaluator(rawPredictionCol="rejection_probability", labelCol="y").evaluate(
        scored.withColumn("y", F.col("y").cast("double"))
    )
    assert auc > 0.6


def test_scoring_parses_no_export_again(spark, data_root):
    """What is returned reads stored lines and features, not the exports that they were taken from."""
    folder = f"{data_root}/sf0.001"
    for scored in (jobs.predict_receipt_rejection(spark, folder), jobs.predict_missing_brand(spark, folder)):
        assert not [f for f in scored.inputFiles() if "receipt_docs" in f]
        assert not scored.isEmpty()
