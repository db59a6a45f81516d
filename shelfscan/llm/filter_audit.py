"""How text filters interact: what each removes, repeats or alone catches, in every order.

Each document gets a mask with a bit for every filter that it fails.  The
counts of masks add up, and give every order's figures without running a
filter twice.

One filter drops documents whose text stands under a smaller id.  To find
those without moving all texts, a counting Bloom filter comes first: each task
counts its texts' cells, the sketches are merged, and a text with a cell that
was hit once is unique for certain.  Only the others are shuffled, grouped by
their full text, and compared.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise, permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.tables import raw_texts, slices, stored

FILTERS = "ABCDE"
FEW_WORDS, DISTINCT_PERCENT, CAPITALS_PERCENT, SYMBOLS = 200, 50, 3, b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# The bytes of a UTF-8 character after its first.
CONTINUATIONS = bytes(range(0x80, 0xC0))
COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
REPEATED = 1 << FILTERS.index("E")

# Cells of the Bloom filter for each text, and those that a text hits.
CELLS_PER_TEXT, HITS = 16, 2
# Cells are merged in chunks, and looked up in sections that fit in memory: 32 MB as bits.
CHUNK = 1 << 16
SECTION = 1 << 28


def own_failures(text: bytes | None) -> int:
    """Mask of the filters that look at one text only, A to D."""
    text = text or b""
    words = text.split()
    points = len(text.translate(None, CONTINUATIONS))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = (
        len(words) < FEW_WORDS,
        100 * len(set(words)) < DISTINCT_PERCENT * len(words),
        100 * capitals > CAPITALS_PERCENT * points,
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(f << i for i, f in enumerate(failed))


def cells(hashes: np.ndarray, total: int) -> np.ndarray:
    """The cells, one row for each hit, of 64-bit text hashes; ``total`` is a power of two.

    All cells of a text lie in one section, which its upper bits choose.
    """
    h = hashes.astype(np.int64).view(np.uint64)
    within = np.uint64(min(total, SECTION) - 1)
    section = (h >> np.uint64(36)) * np.uint64(SECTION) & np.uint64(total - 1)
    steps = (h >> np.uint64(31)) | np.uint64(1)
    return np.stack([section + ((h + np.uint64(i) * steps) & within) for i in range(HITS)]).astype(np.int64)


def repeated_cells(hashes: DataFrame, total: int) -> DataFrame:
    """``chunk, bits``: the cells hit by two texts or more, as a bit map of each chunk of cells.

    A task sends, for each chunk, the places of its cells hit once and hit
    more often; so its sketch is never larger than a few bytes for each text.
    """

    def count(batches):
        for batch in batches:
            hit = cells(np.asarray(batch["hash"]), total)
            # A text whose hits fall on one cell counts there once.
            hit = np.concatenate([hit[0], *[hit[i][(hit[:i] != hit[i]).all(axis=0)] for i in range(1, HITS)]])
            found, times = np.unique(hit, return_counts=True)
            found = np.repeat(found, np.minimum(times, 2))
            chunk, place = found // CHUNK, (found % CHUNK).astype("<u2")
            starts = np.flatnonzero(np.diff(chunk, prepend=-1))
            parts = [place[a:b].tobytes() for a, b in pairwise([*starts.tolist(), len(place)])]
            yield pa.RecordBatch.from_arrays([pa.array(chunk[starts]), pa.array(parts, pa.binary())], ["chunk", "places"])

    def merge(sketches: pa.Table) -> pa.Table:
        places = np.frombuffer(b"".join(sketches["places"].to_pylist()), "<u2")
        bits = np.packbits(np.bincount(places, minlength=CHUNK) > 1).tobytes()
        return pa.table({"chunk": sketches["chunk"][:1], "bits": pa.array([bits])})

    sketches = hashes.select("hash").mapInArrow(count, "chunk bigint, places binary")
    return sketches.groupBy("chunk").applyInArrow(merge, "chunk bigint, bits binary")


def may_repeat(spark: SparkSession, chunks: DataFrame, section: int, size: int):
    """A function of the hash column: False only for texts of this section that are unique for certain."""
    first = section * SECTION // CHUNK
    bits = np.zeros(max(size, CHUNK) // 8, np.uint8)
    for row in chunks.filter(F.col("chunk").between(first, first + len(bits) * 8 // CHUNK - 1)).collect():
        at = (row["chunk"] - first) * CHUNK // 8
        bits[at : at + CHUNK // 8] = np.frombuffer(row["bits"], np.uint8)
    sent = spark.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def look_up(hashes: pd.Series) -> pd.Series:
        at = cells(hashes.to_numpy(), size)
        return pd.Series(((sent.value[at // 8] >> (7 - at % 8).astype(np.uint8)) & 1).all(axis=0))

    return look_up


def failures(docs: DataFrame, part_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, part, mask`` for every row of ``docs``: a bit for each filter that its text fails, A the lowest.

    A NULL text counts as empty.  The last filter fails where the same text
    stands in a row with a smaller id; rows without an id never fail it.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), part.alias("part"), text.alias("text"), F.xxhash64(text).alias("hash"))

    def judge(batches):
        for batch in slices(batches):
            masks = pa.array([own_failures(t) for t in raw_texts(batch, "text")], pa.int32())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["part"], batch["hash"], masks], ["id", "part", "hash", "mask"])

    kind = rows.schema["id"].dataType.simpleString()
    judged = stored(rows.mapInArrow(judge, f"id {kind}, part string, hash bigint, mask int"), "judged-texts")
    total = max(CHUNK, 1 << (CELLS_PER_TEXT * judged.count()).bit_length())
    chunks = stored(repeated_cells(judged, total), "repeated-cells")
    parts = []
    for section in range(max(1, total // SECTION)):
        size = min(total, SECTION)
        mine = F.lit(True) if total <= SECTION else F.pmod(F.shiftrightunsigned("hash", 36), F.lit(total // SECTION)) == section
        look_up = may_repeat(spark, chunks, section, size)
        possible = rows.filter(mine).filter(look_up("hash"))
        firsts = possible.groupBy("hash", "text").agg(F.min("id").alias("id")).select("hash", "id", F.lit(True).alias("stays"))
        flagged = judged.filter(mine).withColumn("possible", look_up("hash")).join(firsts, ["hash", "id"], "left")
        repeated = F.col("possible") & F.col("stays").isNull() & F.col("id").isNotNull()
        parts.append(flagged.select("id", "part", (F.col("mask") + F.when(repeated, REPEATED).otherwise(0)).alias("mask")))
    return reduce(DataFrame.unionAll, parts)


def interactions(counts: pd.DataFrame) -> pd.DataFrame:
    """Figures of one part of the documents for every order of the filters, from its counts by mask."""
    masks = np.arange(1 << len(FILTERS))
    by_mask = counts.set_index("mask")[["documents", "good", "toxic"]].reindex(masks, fill_value=0).to_numpy(np.int64)
    documents, good, toxic = by_mask.T
    orders = factorial(len(FILTERS))
    # Of the filters that a document fails, each is the first in equally many orders.
    shares = documents * (orders // np.maximum(np.bitwise_count(masks), 1))
    rows = []
    for order in permutations(FILTERS):
        earlier = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            fails, there = masks & bit > 0, masks & earlier == 0
            removed = fails & there
            earlier |= bit
            figures = (
                documents[masks & earlier == 0],
                documents[removed],
                documents[fails & ~there],
                documents[masks == bit],
                good[removed],
                toxic[removed],
                shares[fails],
            )
            rows.append((counts["part"].iloc[0], "".join(order), step, *[int(f.sum()) for f in figures]))
    return pd.DataFrame(rows, columns=COLUMNS)


def filter_interactions(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What each of five filters does at each step of each of their 120 orders, for every value of ``part_col``.

    The filters drop texts of few words (A), of few distinct words (B), with
    many capitals (C), with symbols (D), and copies of a text with a smaller id
    (E).  ``kept`` counts the documents left after the step, ``removed`` those that it
    removes, ``redundant`` those that fail its filter but went before,
    ``unique_fails`` those that fail no other filter.  ``good_lost`` and
    ``toxic_lost`` count the removed ones so labelled, and ``shapley`` sums
    what its filter removes over all orders.

    NULL and empty parts are one.  Repeated rows all count; an id labelled
    several times has a label if one of its rows says so.  A table without
    rows gives none.  Other columns are ignored.
    """
    flags = [F.max((F.col(column) == 1).cast("int")).alias(name) for column, name in (("quality", "good"), ("toxic", "toxic"))]
    labelled = labels.groupBy(F.col(id_col).alias("id")).agg(*flags)
    counts = (
        failures(docs, part_col, id_col, text_col)
        .join(labelled, "id", "left")
        .groupBy("part", "mask")
        .agg(F.count(F.lit(1)).alias("documents"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])
    )
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in COLUMNS[3:])
    return counts.groupBy("part").applyInPandas(interactions, schema)


def document_filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interactions of the filters over the documents of each language under ``base_dir``."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "labels"))
    return filter_interactions(docs, labels)
