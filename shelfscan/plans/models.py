"""Two learned models on Spark ML pipelines.

* Brand proposals for receipt lines without a brand code: a multinomial
  naive Bayes classifier over hashed description words and barcode
  prefixes, trained on lines that carry a code plus brand names from the
  brand documents.  A barcode whose other lines carry exactly one code gets
  that code directly.
* Rejection risk for receipts still pending or submitted: logistic
  regression over header and line features, trained on settled receipts.

Both train and score as distributed Spark ML jobs; the fitted models hold a
fixed number of coefficients (hash width x classes, or the feature count),
whatever the data size.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.decimals import decimal_or_null, is_bad_decimal_text
from shelfscan.operators.joins import spread_left_join
from shelfscan.operators.nested import LINES, explode_lines
from shelfscan.operators.versions import current_documents
from shelfscan.plans.receipts import line_count, line_units
from shelfscan.session import scratch_path
from shelfscan.sources.storage import replace_table

# Width of the hashed word space for brand proposals.
BRAND_HASH_FEATURES = 1 << 12

SETTLED = ("FINISHED", "REJECTED", "FLAGGED")
REJECTED = ("REJECTED", "FLAGGED")
OPEN = ("PENDING", "SUBMITTED")


def _words(description: Column, barcode: Column) -> Column:
    """Hashed-feature tokens: description words, its leading one to three words, and barcode prefixes.

    Brand names usually open a product description, so the leading words
    are kept as tokens of their own.
    """
    text = F.lower(F.trim(F.coalesce(description, F.lit(""))))
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    lead = F.array(
        *[
            F.concat(F.lit(f"lead{k}:"), F.array_join(F.slice(words, 1, k), " "))
            for k in (1, 2, 3)
        ]
    )
    prefixes = F.array(
        F.concat(F.lit("bc5:"), F.substring(barcode, 1, 5)),
        F.concat(F.lit("bc7:"), F.substring(barcode, 1, 7)),
    )
    return F.concat(
        F.filter(words, lambda w: F.length(w) > 1),
        F.filter(lead, lambda t: ~t.endswith(":")),
        F.filter(prefixes, lambda p: p.isNotNull() & (F.length(p) > 4)),
    )


def brand_lines(docs: DataFrame) -> DataFrame:
    """Distinct (receiptId, partnerItemId, barcode, description, brandCode) of every receipt line."""
    return explode_lines(
        docs, {"receiptId": F.col("_id")}, ("partnerItemId", "barcode", "description", "brandCode")
    ).distinct()


def brand_training_rows(lines: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Labelled examples: lines with a brand code, plus each brand document's name under its code."""
    from_lines = lines.filter(F.col("brandCode").isNotNull()).select("barcode", "description", "brandCode").distinct()
    from_brands = (
        brand_docs.filter(F.col("brandCode").isNotNull())
        .select(F.lit(None).cast("string").alias("barcode"), F.col("name").alias("description"), "brandCode")
        .distinct()
    )
    return from_lines.unionByName(from_brands)


def fit_brand_model(training: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit the brand classifier on rows of (barcode, description, brandCode)."""
    feats = training.withColumn("words", _words(F.col("description"), F.col("barcode")))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="brandCode", outputCol="label", handleInvalid="skip"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=BRAND_HASH_FEATURES),
            NaiveBayes(smoothing=smoothing, modelType="multinomial"),
        ]
    )
    return pipeline.fit(feats)


def apply_brand_model(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``predicted_brandCode`` and its ``probability`` to rows of (barcode, description, ...)."""
    indexer, *scorers = model.stages
    scored = rows.withColumn("words", _words(F.col("description"), F.col("barcode")))
    for stage in scorers:
        # The label indexer is left out: rows to score have no label.
        scored = stage.transform(scored)
    labels = IndexToString(inputCol="prediction", outputCol="predicted_brandCode", labels=indexer.labels)
    out = labels.transform(scored)
    prob = F.array_max(vector_to_array(F.col("probability")))
    return out.withColumn("probability", prob).drop("words", "features", "rawPrediction", "prediction")


def predict_missing_brand(docs: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """A proposed brand code for each distinct receipt line without one.

    ``method`` is "barcode" when the line's barcode carries exactly one
    brand code on other lines, else "model" (the classifier's best class,
    with its probability).  Lines with neither a barcode nor an informative
    description get no proposal.
    """
    spark, scratch = docs.sparkSession, scratch_path(docs.sparkSession, "brands")
    # Both are read several times; stored, the exports are parsed once.
    lines = replace_table(spark, brand_lines(docs), scratch, "lines")
    training = replace_table(spark, brand_training_rows(lines, brand_docs), scratch, "training")
    model = fit_brand_model(training)
    single = (
        lines.filter(F.col("barcode").isNotNull() & F.col("brandCode").isNotNull())
        .groupBy("barcode")
        .agg(F.count_distinct("brandCode").alias("_k"), F.max("brandCode").alias("_code"))
        .filter(F.col("_k") == 1)
        .drop("_k")
    )
    informative = F.col("barcode").isNotNull() | (
        F.col("description").isNotNull() & (F.lower(F.trim("description")) != "item not found")
    )
    todo = spread_left_join(lines.filter(F.col("brandCode").isNull() & informative), single, "barcode")
    # Many lines say the same, and the model looks at nothing else.
    said = todo.filter(F.col("_code").isNull()).select("barcode", "description").distinct()
    scored = apply_brand_model(model, said).select(
        F.col("barcode").alias("_barcode"), F.col("description").alias("_description"), "predicted_brandCode", "probability"
    )
    same = F.col("barcode").eqNullSafe(F.col("_barcode")) & F.col("description").eqNullSafe(F.col("_description"))
    return todo.join(scored, same, "left").select(
        "receiptId",
        "partnerItemId",
        "barcode",
        "description",
        F.coalesce("_code", "predicted_brandCode").alias("proposed_brandCode"),
        F.when(F.col("_code").isNotNull(), F.lit("barcode")).otherwise(F.lit("model")).alias("method"),
        F.when(F.col("_code").isNotNull(), F.lit(1.0)).otherwise(F.col("probability")).alias("confidence"),
    )


REJECTION_FEATURES = (
    "log_spent",
    "bad_total",
    "item_count",
    "lines",
    "units",
    "count_gap",
    "no_barcode_share",
    "bad_prices",
    "points",
    "bonus",
    "no_user",
    "no_purchase_date",
    "purchase_lag_days",
)


def receipt_features(docs: DataFrame) -> DataFrame:
    """Current receipts with the numeric features of the rejection model (no settlement fields)."""
    prices = F.coalesce(F.transform(LINES, lambda x: F.get_json_object(x, "$.finalPrice")), F.array().cast("array<string>"))
    barcodes = F.coalesce(F.transform(LINES, lambda x: F.get_json_object(x, "$.barcode")), F.array().cast("array<string>"))
    # Only figures of the lines take part in choosing the current version.
    cur = current_documents(
        docs.select(
            *[c for c in docs.columns if c != LINES],
            line_count(F.col(LINES)).alias("_lines"),
            line_units(F.col(LINES)).alias("_units"),
            F.size(F.filter(barcodes, lambda b: b.isNull())).alias("_no_barcode"),
            F.size(F.filter(prices, is_bad_decimal_text)).alias("_bad_prices"),
        )
    )
    n, units, no_bc, bad_prices = (F.col(c).cast("double") for c in ("_lines", "_units", "_no_barcode", "_bad_prices"))
    spent = decimal_or_null(F.col("totalSpent")).cast("double")
    count = F.col("purchasedItemCount").cast("double")
    return cur.select(
        F.col("_id").alias("receiptId"),
        "userId",
        "rewardsReceiptStatus",
        F.log1p(F.greatest(F.coalesce(spent, F.lit(0.0)), F.lit(0.0))).alias("log_spent"),
        is_bad_decimal_text(F.col("totalSpent")).cast("double").alias("bad_total"),
        F.coalesce(count, F.lit(0.0)).alias("item_count"),
        n.alias("lines"),
        units.alias("units"),
        F.abs(F.coalesce(count, F.lit(0.0)) - units).alias("count_gap"),
        F.when(n > 0, no_bc / n).otherwise(F.lit(0.0)).alias("no_barcode_share"),
        bad_prices.alias("bad_prices"),
        F.coalesce(decimal_or_null(F.col("pointsEarned")).cast("double"), F.lit(0.0)).alias("points"),
        F.coalesce(F.col("bonusPointsEarned").cast("double"), F.lit(0.0)).alias("bonus"),
        F.col("userId").isNull().cast("double").alias("no_user"),
        F.col("purchaseDate").isNull().cast("double").alias("no_purchase_date"),
        F.coalesce((F.col("dateScanned") - F.col("purchaseDate")).cast("double") / F.lit(86_400_000.0), F.lit(0.0)).alias(
            "purchase_lag_days"
        ),
    )


def fit_rejection_model(features: DataFrame) -> PipelineModel:
    """Logistic regression of "ends REJECTED or FLAGGED" on settled receipts' features."""
    settled = features.filter(F.col("rewardsReceiptStatus").isin(*SETTLED)).withColumn(
        "label", F.col("rewardsReceiptStatus").isin(*REJECTED).cast("double")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(REJECTION_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(settled)


def score_rejection(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Adds ``rejection_probability`` to feature rows."""
    scored = model.transform(features)
    return scored.withColumn("rejection_probability", vector_to_array(F.col("probability"))[1])


def predict_receipt_rejection(docs: DataFrame) -> DataFrame:
    """Rejection probability of each current PENDING or SUBMITTED receipt, learned from settled ones."""
    spark = docs.sparkSession
    # Fitting reads the features several times; stored, the exports are parsed once.
    features = replace_table(spark, receipt_features(docs), scratch_path(spark, "rejection"), "features")
    model = fit_rejection_model(features)
    open_ = features.filter(F.col("rewardsReceiptStatus").isin(*OPEN))
    return score_rejection(model, open_).select("receiptId", "userId", "rewardsReceiptStatus", "rejection_probability")


__all__ = [
    "predict_missing_brand",
    "predict_receipt_rejection",
    "fit_brand_model",
    "apply_brand_model",
    "brand_lines",
    "brand_training_rows",
    "receipt_features",
    "fit_rejection_model",
    "score_rejection",
]
