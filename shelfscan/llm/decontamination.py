"""Benchmark decontamination: documents that contain a passage of a benchmark item, word for word.

This is a set join with prefix filtering, for containment of the whole window.  An
item's windows are runs of ``WINDOW_WORDS`` words.  A document that holds a
window holds each of its words, so one word is a sufficient prefix: the one that is
rarest in the corpus.  Document words are matched with those rare words only.
Where one meets, the window's start follows from its position; the start and
length must fit the document, and the window is compared word by word.

Benchmark windows are broadcast in blocks of at most ``BLOCK_WINDOWS``, with one pass
over the documents for each, so no word of the corpus is ever shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.llm.tables import row_key, stored

WINDOW_WORDS = 10
# Windows joined in one pass; each takes about a hundred bytes of every executor's memory.
BLOCK_WINDOWS = 200_000
# Everything but digits, letters and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text in their own case; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), SEPARATORS), "")


def small_letters(text: Column) -> Column:
    """``text`` with A-Z, and nothing else, in lower case."""
    return F.translate(text, CAPITALS, SMALL)


def item_windows(items: DataFrame, window_words: int, item_id: str, text_col: str) -> DataFrame:
    """``item, words, length`` for every window; an item with fewer words is one window."""
    words = items.select(F.col(item_id).cast("string").alias("item"), words_of(small_letters(F.col(text_col))).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window_words + 1, F.lit(1)))
    return (
        words.filter(F.size("all") > 0)
        .select("item", "all", F.explode(starts).alias("at"))
        .select("item", F.slice("all", F.col("at"), window_words).alias("words"))
        .distinct()
        .withColumn("length", F.size("words"))
    )


def with_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each window's word that is rarest in ``docs`` (``text``) as ``rare``, and its place as ``offset``.

    Words are counted in full lower case, which can only join the counts of
    words that differ beyond A-Z; any word of the window would be sufficient.
    """
    places = windows.select("words", F.posexplode("words").alias("offset", "word")).withColumn("rare", F.lower("word"))
    wanted = places.select("rare").distinct()
    seen = (
        docs.select(F.explode(words_of(F.col("text"))).alias("word"))
        .select(F.lower("word").alias("rare"))
        .join(F.broadcast(wanted), "rare")
        .groupBy("rare")
        .count()
    )
    # A word that no document has comes first: its windows can't occur.
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "offset", "rare")).alias("best")
    chosen = places.join(seen, "rare", "left").groupBy("words").agg(rarest)
    return windows.join(chosen, "words").filter("best.n > 0").select("item", "words", "length", "best.offset", "best.rare")


def occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``key, start, length, item`` of every place in ``docs`` (``key, text``) where a window stands."""
    start = F.col("at") - F.col("offset")
    by_window = windows.groupBy("rare", "offset", "length", F.concat_ws(" ", "words").alias("window")).agg(F.collect_set(F.struct("item")).alias("items"))
    here = F.concat_ws(" ", F.slice("all", start + 1, F.col("length")))
    return (
        docs.select("key", words_of(F.col("text")).alias("all"))
        .select("key", "all", F.posexplode("all").alias("at", "word"))
        .join(F.broadcast(by_window), F.lower("word") == F.col("rare"))
        .filter((start >= 0) & (start + F.col("length") <= F.size("all")))
        .filter(F.when((start >= 0) & (start + F.col("length") <= F.size("all")), small_letters(here) == F.col("window")))
        .select("key", start.alias("start"), "length", F.explode("items").alias("of"))
        .select("key", "start", "length", "of.item")
    )


def benchmark_hits(rows: DataFrame, items: DataFrame, window_words: int, item_id: str, item_text: str) -> DataFrame:
    """``key, start, length, item`` for every occurrence of a window of ``items`` in ``rows`` (``key, text``)."""
    windows = stored(item_windows(items, window_words, item_id, item_text), "benchmark-windows")
    blocks = -(-windows.count() // BLOCK_WINDOWS) or 1
    found = []
    for block in range(blocks):
        part = windows.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)
        found.append(occurrences(rows, stored(with_rarest_word(part, rows), "rare-words")))
    return stored(reduce(DataFrame.unionAll, found), "benchmark-hits")


def contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``id_col, n_words, n_hit, items, contaminated`` for every row of ``docs``.

    A word is hit if it lies in any occurrence of a window of any item, with
    A-Z read as lower case; ``items`` lists the ids of those items, sorted as strings.
    Items without an id count too, but aren't listed.
    NULL and empty texts have no words, and such items no windows.  Repeated
    rows get equal results.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), row_key(id_col, text_col).alias("key"))
    hits = benchmark_hits(rows, items, window_words, item_id, item_text)
    # Words covered by overlapping windows count once: each adds what lies beyond the furthest end before it.
    places = hits.groupBy("key", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    before = F.max("end").over(Window.partitionBy("key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))))
    hit_words = places.withColumn("fresh", fresh).groupBy("key").agg(F.sum("fresh").alias("n_hit"))
    hit_items = hits.groupBy("key").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return (
        rows.select("key", "id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
        .join(hit_words.join(hit_items, "key"), "key", "left")
        .select(
            F.col("id").alias(id_col),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def uncontaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The rows of ``docs`` in which no window of any item occurs, with their columns unchanged."""
    key = "_benchmark_key"
    keyed = docs.withColumn(key, row_key(id_col, text_col))
    hits = benchmark_hits(keyed.select(F.col(key).alias("key"), F.col(text_col).alias("text")), items, window_words, item_id, item_text)
    return keyed.join(hits.select(F.col("key").alias(key)).distinct(), key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def documents_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words hit by benchmark passages, and the items they belong to, for every document under ``base_dir``."""
    docs, items = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
