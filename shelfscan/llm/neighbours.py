"""Approximate nearest neighbours by largest inner product, with a permutation index.

Some vectors serve as pivots, and every vector is represented by the order in
which the pivots are near to it: vectors near each other see the pivots in a
similar order.  The inverted file of a pivot holds its place in the order of
every vector.  A query reads the files, ranks all vectors by Spearman's
footrule (the sum of the differences in place), and computes true inner
products in that order, ``patience`` at a time, until a whole run of them
brings no nearer neighbour.  So the work follows the data: where thousands of
near copies surround a query, more of them are compared.

The index is cut into parts and the queries into blocks, both of bounded size,
and a task searches one part for one block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.llm.tables import stored
from shelfscan.llm.vectors import matrix, usable_vectors

NEIGHBOURS = 20
# Pivots are drawn from the distinct vectors by hash; their places fit in a signed byte up to 128 pivots.
PIVOTS = 128
PATIENCE = 1000
PART_ROWS = 32_768
BLOCK_QUERIES = 1024
STRETCH = 4096


def levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one entry more, which makes all of them ``longest`` long.

    Inner products with a query, whose extra entry is 0, stay as they are, and
    now order the vectors like their distances do.
    """
    rest = np.maximum(longest**2 - (vectors**2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Place of each pivot (column) in each vector's order of pivots, the nearest first."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    found = np.empty(order.shape, np.int8)
    np.put_along_axis(found, order, np.arange(len(pivots), dtype=np.int8)[None, :], axis=1)
    return found


def footrule(files: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Footrule distance of a query's places to those of every vector in the inverted files."""
    total = np.empty(files.shape[1], np.uint16)
    half = (len(files) + 1) // 2
    # A stretch of the files at a time, which stays in the processor's cache.
    for start in range(0, files.shape[1], STRETCH):
        apart = np.subtract(files[:, start : start + STRETCH], seen[:, None])
        apart = np.abs(apart, out=apart).view(np.uint8)
        # Two differences still fit in a byte.
        np.add(apart[: len(apart) - half], apart[half:], out=apart[: len(apart) - half])
        total[start : start + STRETCH] = apart[:half].astype(np.uint16).sum(axis=0, dtype=np.uint16)
    return total


def search(vectors: np.ndarray, files: np.ndarray, query: np.ndarray, seen: np.ndarray, k: int, patience: int):
    """Positions and inner products of the ``k`` nearest vectors found; among equals the first ones."""
    ranked = np.argsort(footrule(files, seen), kind="stable")
    best, scores = np.empty(0, np.int64), np.empty(0)
    for start in range(0, len(ranked), patience):
        run = ranked[start : start + patience]
        values = np.einsum("ij,j->i", vectors[run], query)
        least = scores[-1] if len(best) == k else np.partition(values, -k)[-k] if len(run) > k else -np.inf
        near = values >= least
        found, values = np.concatenate([best, run[near]]), np.concatenate([scores, values[near]])
        top = np.lexsort((found, -values))[:k]
        unchanged = len(best) == k and np.array_equal(found[top], best)
        best, scores = found[top], values[top]
        if unchanged:
            break
    return best, scores


def numbers(n: int) -> Column:
    """An array of the longs from 0 to ``n - 1``."""
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def nearest_neighbours(
    rows: DataFrame,
    is_query: Column,
    k: int = NEIGHBOURS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    pivots: int = PIVOTS,
    patience: int = PATIENCE,
) -> DataFrame:
    """``query_id, rank, id_col, score``: the ``k`` rows with the largest inner product, for each query row.

    ``is_query`` is a condition on the id, named ``id``.  All rows but the
    query's own are candidates; equal scores are ranked by the smaller id, and
    a query has fewer rows if there are fewer candidates.  Rows take no part if
    their id is NULL or their vector is NULL, zero, of an unusual length, or
    holds NULL or non-finite entries.  Repeated rows count once.  An id with
    several vectors is searched for each of them.  Other columns are ignored.

    Equal vectors are one entry of the index, with the ``k + 1`` smallest ids:
    more can't be among a query's nearest.
    """
    if not 1 <= pivots <= 128:
        raise ValueError("pivots must be from 1 to 128")
    found, length = usable_vectors(rows, id_col, vector_col)
    nonzero = F.exists("vec", lambda x: x != 0)
    found = stored(found.select(F.col("id").cast("long").alias("id"), "vec").filter(F.col("id").isNotNull() & nonzero).distinct(), "vectors")
    by_id = Window.partitionBy("vec").orderBy("id")
    entries = found.withColumn("n", F.row_number().over(by_id)).filter(F.col("n") <= k + 1)
    entries = stored(entries.groupBy("vec").agg(F.sort_array(F.collect_list("id")).alias("ids")), "index-entries")
    queries = found.filter(is_query)

    squares = F.aggregate("vec", F.lit(0.0), lambda total, x: total + x * x)
    size = entries.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.max(squares)).alias("longest")).first()
    drawn = entries.orderBy(F.xxhash64("vec"), "vec").select("vec").limit(pivots).collect()
    longest = size["longest"] or 0.0
    pivot_rows = levelled(np.array([r["vec"] for r in drawn]).reshape(len(drawn), length), longest)
    parts = max(1, math.ceil(size["n"] / PART_ROWS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))

    def search_part(part: pa.Table, block: pa.Table) -> pa.Table:
        ids = part["ids"].to_pylist()
        order = sorted(range(len(ids)), key=lambda i: ids[i][0])
        ids, vectors = [ids[i] for i in order], matrix(part["vec"], length)[order]
        asked = matrix(block["vec"], length)
        files = np.ascontiguousarray(places(levelled(vectors, longest), pivot_rows).T)
        scale = longest / np.sqrt((asked**2).sum(axis=1))
        seen = places(np.column_stack([asked * scale[:, None], np.zeros(len(asked))]), pivot_rows)
        out = []
        for own, query, at in zip(block["id"].to_pylist(), asked, seen, strict=True):
            best, scores = search(vectors, files, query, at, k + 1, patience)
            pairs = [(-s, i) for b, s in zip(best.tolist(), scores.tolist(), strict=True) for i in ids[b] if i != own]
            out.append([{"score": -s, "id": i} for s, i in sorted(pairs)[:k]])
        return pa.Table.from_arrays([block["id"], block["vec_key"], pa.array(out, found_type)], ["query_id", "vec_key", "found"])

    found_type = pa.list_(pa.struct([("score", pa.float64()), ("id", pa.int64())]))
    cell = ["part", "block"]
    dealt = entries.select(
        "vec", "ids", F.pmod(F.xxhash64("vec"), F.lit(parts)).alias("part"), F.explode(numbers(blocks)).alias("block")
    )
    asked = queries.select(
        "id",
        "vec",
        F.xxhash64("vec").alias("vec_key"),
        F.explode(numbers(parts)).alias("part"),
        F.pmod(F.xxhash64("id", "vec"), F.lit(blocks)).alias("block"),
    )
    schema = "query_id bigint, vec_key bigint, found array<struct<score: double, id: bigint>>"
    near = dealt.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(search_part, schema)
    ranks = Window.partitionBy("query_id", "vec_key").orderBy(F.desc("score"), "id")
    return (
        near.select("query_id", "vec_key", F.inline("found"))
        .withColumn("rank", F.row_number().over(ranks))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_neighbours(rows, F.col("id") % 20 == 0)
