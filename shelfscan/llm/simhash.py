"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

A document's 64-bit fingerprint has a bit set if it is set in over half of the
hashes of its word shingles.  Two fingerprints at distance ``d`` or less have a
common variant within ``d / 2`` of both.  So every distinct fingerprint emits
all its variants within half the distance, a shuffle brings equal variants
together, and the pairs that meet are verified and linked.  A variant has no
more fingerprints around it than there are flips, so no group grows with the
data; copies of a text share one fingerprint and are never paired.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.llm.tables import raw_texts, row_key, slices, stored
from shelfscan.operators.components import bipartite_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Shingles whose bits are counted at a time.
CHUNK = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, split at ASCII white space; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k)), strict=False))
    n = len(words) - k + 1
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        part = hashes[start : start + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id, fp`` for every row of ``docs``; ``fp`` is the fingerprint as a signed long."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def hashed(batches):
        for batch in slices(batches):
            fps = np.array([fingerprint(t, shingle_words) for t in raw_texts(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(fps.view(np.int64))], ["id", "fp"])

    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fp bigint")


def flips(bits: int) -> list[int]:
    """All masks with at most ``bits`` of 64 bits set, as signed longs."""
    masks = [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def linked_pairs(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a, b`` of fingerprints at most ``max_distance`` bits apart that connect all such pairs.

    All fingerprints around one variant are within ``max_distance`` of each
    other, so linking each to the next connects them without forming all pairs.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in flips(max_distance // 2)])
    variants = distinct.select("fp", F.explode(masks).alias("mask")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant")
    )
    previous = F.lag("fp").over(Window.partitionBy("variant").orderBy("fp"))
    return (
        variants.select(previous.alias("a"), F.col("fp").alias("b"))
        .filter(F.col("a").isNotNull() & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the least id
    reachable over links of at most ``max_distance`` bits (an even number).
    Texts that are NULL or without words have fingerprint 0 and are linked
    like any other.  A text with fewer words than a shingle is one shingle.
    Rows with a NULL id take part, but never name a component unless it has
    no other id.  Other columns of ``docs`` are ignored.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be an even number")
    spark = docs.sparkSession
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    least = stored(prints.groupBy("fp").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    pairs = linked_pairs(least.select("fp"), max_distance)
    # Each pair's first member is the hub that both belong to.
    edges = pairs.select(F.explode(F.array("a", "b")).alias("fp"), F.col("a").alias("hub"))
    labels = bipartite_components(spark, edges, "fp", "hub")
    grouped = labels.join(least, "fp")
    ids = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(ids, "component").select("fp", "component_id")
    of_print = least.join(named, "fp", "left").select("fp", F.coalesce("component_id", "least_id").alias("component_id"))
    return prints.join(of_print, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, with its columns unchanged; repeated rows count as one."""
    key = "_near_duplicate_key"
    keyed = docs.withColumn(key, row_key(id_col, text_col))
    first = near_duplicate_groups(keyed, shingle_words, max_distance, key, text_col).select("component_id").distinct()
    return keyed.join(first, F.col(key) == F.col("component_id"), "left_semi").dropDuplicates([key]).drop(key)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document under ``base_dir``."""
    return near_duplicate_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
