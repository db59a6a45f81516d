"""Groups of linked barcodes: by shared brand code, and by shared product description."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.functions.text import normalize_description
from shelfscan.operators.components import bipartite_components, right_components

# Normalised descriptions that say nothing about the product and link nothing.
UNINFORMATIVE_DESCRIPTIONS = ("", "item not found")


def barcode_brand_groups(spark: SparkSession, items: DataFrame) -> DataFrame:
    """Barcodes and brand codes linked, directly or through others, by sharing items rows.

    One row per linked barcode: ``group_id`` is the least barcode of its
    group, with the group's distinct barcodes and brand codes.
    """
    edges = items.select("barcode", "brandCode").filter(F.col("barcode").isNotNull() & F.col("brandCode").isNotNull())
    labels = bipartite_components(spark, edges, "barcode", "brandCode")
    codes = right_components(edges, labels, "barcode", "brandCode")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_barcodes"))
    code_counts = codes.groupBy("component").agg(F.count(F.lit(1)).alias("group_brand_codes"))
    return (
        labels.join(sizes, "component", "inner")
        .join(code_counts, "component", "inner")
        .select("barcode", F.col("component").alias("group_id"), "group_barcodes", "group_brand_codes")
    )


def product_variant_clusters(spark: SparkSession, items: DataFrame) -> DataFrame:
    """Barcodes clustered by sharing a normalised description, directly or through others.

    Descriptions are normalised (Unicode NFC, trimmed, white space collapsed,
    case-folded), so case, spacing and Unicode form do not matter.  Every
    non-NULL barcode appears; an unlinked one is a cluster of its own.
    ``cluster_id`` is the least barcode of the cluster.
    """
    with_barcode = items.filter(F.col("barcode").isNotNull())
    descs = with_barcode.select("barcode", "description").filter(F.col("description").isNotNull()).distinct()
    edges = descs.select("barcode", normalize_description(F.col("description")).alias("norm")).filter(
        ~F.col("norm").isin(*UNINFORMATIVE_DESCRIPTIONS)
    )
    labels = bipartite_components(spark, edges, "barcode", "norm", nodes=with_barcode.select("barcode"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component", "inner").select(
        "barcode", F.col("component").alias("cluster_id"), "cluster_size"
    )
