"""Brands that a user hasn't bought yet, learned from what all users buy.

Alternating least squares factorises the matrix of users and brands, a cell's
weight growing with the user's receipts that hold the brand.  Brands that
people of similar baskets buy score high.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.operators.nested import LINES
from shelfscan.operators.versions import current_documents
from shelfscan.session import scratch_path
from shelfscan.sources.storage import replace_table

TOP_K = 5
# Factors of a user or brand, passes over the data, and how strongly a purchase outweighs none.
RANK, ITERATIONS, CONFIDENCE, REGULARIZATION = 16, 8, 2.0, 2.0
SEED = 17


def receipt_brands(docs: DataFrame) -> DataFrame:
    """``userId, receiptId, dateScanned, brandCode``: the distinct brands of each current receipt that names its user."""
    codes = F.array_distinct(F.transform(LINES, lambda x: F.get_json_object(x, "$.brandCode")))
    current = current_documents(docs.select("_id", "modifyDate", "exported_at", "dateScanned", "userId", codes.alias("codes")))
    rows = current.select("userId", F.col("_id").alias("receiptId"), "dateScanned", F.explode("codes").alias("brandCode"))
    return rows.filter("userId IS NOT NULL AND brandCode <> ''")


def ranked_ids(spark: SparkSession, values: DataFrame, column: str, scratch: str) -> DataFrame:
    """``column, <column>_at``: each distinct value with its place in sorted order, from 0.

    The values are sorted over all tasks; only the number in each partition is
    summed in one place.
    """
    sorted_values = values.select(column).distinct().sort(column)
    placed = replace_table(spark, sorted_values.withColumn("at", F.monotonically_increasing_id()), scratch, column)
    # The upper bits of such an id name the partition, the lower 33 the row in it.
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return (
        placed.withColumns({"part": part, "within": within})
        .join(starts, "part")
        .select(column, (F.col("start") + F.col("within")).cast("int").alias(f"{column}_at"))
    )


def learned_brands(spark: SparkSession, bought: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """``userId, rank, brandCode, score`` from rows of ``userId, brandCode``, one for each receipt with the brand."""
    scratch = scratch_path(spark, "recommend")
    counts = bought.groupBy("userId", "brandCode").agg(F.count(F.lit(1)).cast("float").alias("receipts"))
    counts = replace_table(spark, counts, scratch, "counts")
    users, brands = (replace_table(spark, ranked_ids(spark, counts, c, scratch), scratch, f"{c}-ids") for c in ("userId", "brandCode"))
    ratings = counts.join(users, "userId").join(brands, "brandCode").select("userId_at", "brandCode_at", "receipts")
    ratings = replace_table(spark, ratings.sort("userId_at", "brandCode_at"), scratch, "ratings")
    if ratings.isEmpty():
        return spark.createDataFrame([], "userId string, rank int, brandCode string, score double")
    model = ALS(
        userCol="userId_at",
        itemCol="brandCode_at",
        ratingCol="receipts",
        implicitPrefs=True,
        rank=RANK,
        maxIter=ITERATIONS,
        alpha=CONFIDENCE,
        regParam=REGULARIZATION,
        seed=seed,
    ).fit(ratings)
    # A user with n brands needs their k + n best ones, so that k others are left.  Users
    # are taken together up to each power of two, and few have many brands.
    owned = ratings.groupBy("userId_at").count().withColumn("power", F.ceil(F.log2("count")).cast("int"))
    owned = replace_table(spark, owned, scratch, "owned")
    powers = [r["power"] for r in owned.select("power").distinct().orderBy("power").collect()]
    best = [model.recommendForUserSubset(owned.filter(F.col("power") == p), k + 2**p) for p in powers]
    scored = reduce(DataFrame.unionAll, best).select("userId_at", F.inline("recommendations"))
    # Sums of floats may differ in their last digits from run to run.
    new = scored.withColumn("score", F.round(F.col("rating").cast("double"), 4)).join(ratings, ["userId_at", "brandCode_at"], "left_anti")
    order = Window.partitionBy("userId_at").orderBy(F.desc("score"), "brandCode_at")
    top = new.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return top.join(users, "userId_at").join(brands, "brandCode_at").select("userId", "rank", "brandCode", "score")


def recommend_brands(docs: DataFrame, k: int = TOP_K, seed: int = SEED) -> DataFrame:
    """``k`` brands for each user who bought any, none of them their own: ``userId, rank, brandCode, score``.

    A user gets fewer where fewer brands are left.  The score is a relative
    measure without a unit.
    """
    return learned_brands(docs.sparkSession, receipt_brands(docs), k, seed)


def recommendation_hits(docs: DataFrame, k: int = TOP_K, seed: int = SEED) -> DataFrame:
    """How often recommendations meet the new brands on each user's latest receipt, which is hidden from them.

    One row per ``method``: ``learned`` as in :func:`recommend_brands`,
    ``most_bought`` brands that the user lacks, and ``equal_chance``, the
    expected hits of brands drawn blindly.  ``users`` have a new brand on that
    receipt, ``hits`` counts the recommended ones among them, and ``hit_rate``
    is hits per recommended brand.
    """
    spark = docs.sparkSession
    scratch = scratch_path(spark, "recommendation-hits")
    rows = replace_table(spark, receipt_brands(docs), scratch, "receipt-brands")
    last = rows.groupBy("userId").agg(F.max(F.struct("dateScanned", "receiptId"))["receiptId"].alias("receiptId"))
    known = replace_table(spark, rows.join(last, ["userId", "receiptId"], "left_anti"), scratch, "known")
    own = known.select("userId", "brandCode").distinct()
    # Only brands that some other receipt holds can be recommended.
    popular = known.groupBy("brandCode").agg(F.count_distinct("userId").alias("users"))
    new = rows.join(last, ["userId", "receiptId"]).select("userId", "brandCode").join(own, ["userId", "brandCode"], "left_anti")
    new = replace_table(spark, new.join(popular, "brandCode", "left_semi").join(own, "userId", "left_semi"), scratch, "new")

    learned = learned_brands(spark, known, k, seed).select("userId", "brandCode")
    owned = own.groupBy("userId").agg(F.collect_set("brandCode").alias("owned"))
    owned = owned.join(new, "userId", "left_semi")
    total = popular.count()
    # A user with n brands finds k others among the k + n most bought.
    most = owned.agg(F.max(F.size("owned"))).first()[0] or 0
    listed = [r["brandCode"] for r in popular.orderBy(F.desc("users"), "brandCode").limit(k + most).collect()]
    others = F.slice(F.array_except(F.lit(listed or [""]), "owned"), 1, k)
    most_bought = owned.select("userId", F.explode(others).alias("brandCode"))

    def hits(method: str, recommended: DataFrame) -> DataFrame:
        asked = recommended.join(new, "userId", "left_semi")
        met = asked.join(new.withColumn("met", F.lit(1)), ["userId", "brandCode"], "left")
        return met.agg(
            F.lit(method).alias("method"),
            F.count_distinct("userId").alias("users"),
            F.count("met").cast("double").alias("hits"),
            F.count(F.lit(1)).alias("n"),
        )

    left = F.lit(total) - F.size("owned")
    chance = owned.join(new.groupBy("userId").count(), "userId").agg(
        F.lit("equal_chance").alias("method"),
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum(F.col("count") * F.least(F.lit(1.0), F.lit(k) / left)), F.lit(0.0)).alias("hits"),
        F.coalesce(F.sum(F.least(F.lit(k), left)), F.lit(0)).alias("n"),
    )
    out = hits("learned", learned).unionAll(hits("most_bought", most_bought)).unionAll(chance)
    return out.select("method", "users", "hits", F.try_divide("hits", "n").alias("hit_rate"))
