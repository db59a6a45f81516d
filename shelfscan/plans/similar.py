"""Products for receipt lines without a barcode, by the most similar description.

Descriptions are compared as sets of three-character substrings.  Two sets
that share most of their members also share one of the rarest members of
each, so only descriptions that meet on such a rare substring are compared in full.
No similar pair is missed, and common substrings bring no one together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.text import normalize_description
from shelfscan.plans.audits import recover_missing_barcodes
from shelfscan.plans.clusters import UNINFORMATIVE_DESCRIPTIONS
from shelfscan.session import scratch_path
from shelfscan.sources.storage import replace_table

MIN_SIMILARITY = 0.8
GRAM = 3


def grams(text: Column) -> Column:
    """Distinct substrings of three characters, each as one number; a shorter text is its own only one.

    21 bits hold any character's code point plus one, so different substrings have different numbers.
    """
    points = F.transform(F.split(text, ""), lambda c: F.ascii(c).cast("long") + 1)
    following = [F.slice(points, F.lit(i + 1), F.length(text)) for i in range(GRAM)]
    numbers = following[0]
    for later in following[1:]:
        numbers = F.zip_with(numbers, later, lambda n, c: F.shiftleft(n, 21) + F.coalesce(c, F.lit(0)))
    return F.array_distinct(F.slice(numbers, F.lit(1), F.greatest(F.length(text) - GRAM + 1, F.lit(1))))


def rare_grams(described: DataFrame, min_similarity: float) -> DataFrame:
    """``side, id, grams, at, gram``: of each text so many of its rarest substrings that a similar text has one of them, too.

    ``grams`` are all of the text's substrings, rarest first, and ``at`` is the place of ``gram`` among them, from 0.
    """
    each = described.select("side", "id", F.explode(grams(F.col("description"))).alias("gram"))
    counts = each.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    ordered = each.join(counts, "gram").groupBy("side", "id").agg(F.sort_array(F.collect_list(F.struct("n", "gram")))["gram"].alias("grams"))
    size = F.size("grams")
    # Similar texts share at least this part of the text; a little less guards against rounding.
    shared = F.ceil(size * F.lit(min_similarity) - 1e-9).cast("int")
    return ordered.select("side", "id", "grams", F.posexplode(F.slice("grams", 1, size - shared + 1)).alias("at", "gram"))


def most_similar(wanted: DataFrame, products: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """For each ``description`` in ``wanted`` the ``barcode`` of the most similar one in ``products``, and the ``similarity``.

    Descriptions without a product of at least ``min_similarity`` have no row;
    among equally similar products the least barcode counts.
    """
    spark = wanted.sparkSession
    sides = (
        wanted.select(F.lit("a").alias("side"), "description", F.lit(None).cast("string").alias("barcode")).distinct(),
        products.groupBy(F.lit("b").alias("side"), "description").agg(F.min("barcode").alias("barcode")),
    )
    # Stored, so that each text keeps its number; long texts then stay out of the shuffles.
    texts = replace_table(spark, sides[0].unionAll(sides[1]).withColumn("id", F.monotonically_increasing_id()), scratch_path(spark, "similar"), "texts")
    rare = rare_grams(texts.select("side", "id", "description"), min_similarity)
    # Few rows make many pairs here, so the number of tasks must not follow from the size of the rows.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        rare.filter(F.col("side") == s).select("gram", *[F.col(c).alias(f"{s}_{c}") for c in ("id", "grams", "at")]).repartition(tasks, "gram") for s in "ab"
    )
    # Of the first substring that two similar texts share, enough others must follow in both.
    sizes = F.size("a_grams") + F.size("b_grams")
    rest = F.least(F.size("a_grams") - F.col("a_at"), F.size("b_grams") - F.col("b_at"))
    close = rest >= sizes * (min_similarity / (1 + min_similarity)) - 1e-9
    pairs = left.join(right, "gram").filter(close)
    scored = pairs.select("a_id", "b_id", sizes.alias("sizes"), F.size(F.array_intersect("a_grams", "b_grams")).alias("both"))
    similar = scored.withColumn("similarity", F.col("both") / (F.col("sizes") - F.col("both"))).filter(F.col("similarity") >= min_similarity)
    carried = similar.join(texts.select(F.col("id").alias("b_id"), "barcode"), "b_id")
    best = carried.groupBy(F.col("a_id").alias("id")).agg(F.min(F.struct((-F.col("similarity")).alias("apart"), "barcode")).alias("best"))
    return best.join(texts.select("id", "description"), "id").select("description", F.col("best.barcode").alias("barcode"), (-F.col("best.apart")).alias("similarity"))


def _informative(table: DataFrame) -> DataFrame:
    """``table`` with normalized descriptions, without those that say nothing."""
    named = table.withColumn("description", normalize_description(F.col("description")))
    return named.filter(F.col("description").isNotNull() & ~F.col("description").isin(*UNINFORMATIVE_DESCRIPTIONS))


def match_similar_products(docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``description, lines, barcode, similarity`` for lines without a barcode whose description equals no product's.

    Lines of the same description, apart from case, spacing and Unicode form,
    are one row; ``lines`` counts them.
    """
    spark, scratch = docs.sparkSession, scratch_path(docs.sparkSession, "similar")
    # Both are read several times.
    items = replace_table(spark, items.filter("barcode <> ''").select("barcode", "description").distinct(), scratch, "products")
    open_lines = _informative(recover_missing_barcodes(docs, items).filter("candidates = 0").select("description"))
    wanted = replace_table(spark, open_lines.groupBy("description").agg(F.count(F.lit(1)).alias("lines")), scratch, "wanted")
    found = most_similar(wanted, _informative(items), min_similarity)
    return wanted.join(found, "description").select("description", "lines", "barcode", "similarity")


def similar_product_accuracy(items: DataFrame, min_similarity: float = MIN_SIMILARITY, hidden_share: float = 0.2) -> DataFrame:
    """How well similar descriptions find a barcode that is known but hidden: ``hidden, proposed, right, precision, recall``.

    A share of the products' descriptions, chosen by hash, is looked up among the
    others.  A proposal is right if the description does carry that barcode.
    """
    spark = items.sparkSession
    known = _informative(items.filter("barcode <> ''").select("barcode", "description")).distinct()
    known = replace_table(spark, known, scratch_path(spark, "similar"), "descriptions")
    hide = F.pmod(F.xxhash64("description"), F.lit(1000)) < int(1000 * hidden_share)
    hidden = known.filter(hide)
    found = most_similar(hidden, known.filter(~hide), min_similarity)
    right = found.join(hidden, ["description", "barcode"], "left_semi").select("description", F.lit(1).alias("right"))
    each = hidden.select("description").distinct().join(found, "description", "left").join(right, "description", "left")
    counts = each.agg(F.count(F.lit(1)).alias("hidden"), F.count("barcode").alias("proposed"), F.count("right").alias("right"))
    return counts.select("*", F.try_divide("right", "proposed").alias("precision"), F.try_divide("right", "hidden").alias("recall"))
