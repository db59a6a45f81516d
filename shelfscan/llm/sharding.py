"""Sharding of a corpus: indivisible groups of equal texts packed into shards by best-fit decreasing.

Groups are taken from the largest to the smallest, and each enters the shard
with the least room that still holds it.  The packing needs only how many groups there
are of each size, so that is all the driver receives.  Large groups, of which a shard holds at most
``LARGE_PER_SHARD``, keep their exact sizes; among the others, sizes above ``EXACT_SIZES`` are
rounded up by at most 1/``EXACT_SIZES``.  This bounds the number of different
sizes whatever the table holds.  Groups of one size are interchangeable; the plan gives
each shard a range of them, and Spark numbers them and looks up the ranges.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.tables import numbered, stored

EXACT_SIZES = 2048
LARGE_PER_SHARD = 64
# Balancing stops when the shard capacity is within this share of the least that works.
TOLERANCE = 1e-4


class Run(NamedTuple):
    """Groups ``first`` to ``last`` of one size class go to ``shard``."""

    size_class: int
    first: int
    last: int
    shard: int


class RoomTree:
    """Shards by remaining room in a treap: a search tree kept balanced by scattered priorities."""

    def __init__(self) -> None:
        self.root = None

    def _split(self, node, key):
        """Two trees: keys below ``key``, and the rest."""
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            return (*node[:3], low), high
        low, high = self._split(node[2], key)
        return low, (node[0], node[1], high, node[3])

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return (*low[:3], self._merge(low[3], high))
        return (high[0], high[1], self._merge(low, high[2]), high[3])

    def add(self, room: int, shard: int) -> None:
        key = (room, shard)
        low, high = self._split(self.root, key)
        priority = (shard * 0x9E3779B97F4A7C15 + room * 0xC2B2AE3D27D4EB4F) % (1 << 64)
        self.root = self._merge(self._merge(low, (key, priority, None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return ``(room, shard)`` with the least room of at least ``size``, if any."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        node = high
        while node[2] is not None:
            node = node[2]
        self.root = self._merge(low, self._split(high, (node[0][0], node[0][1] + 1))[1])
        return node[0]


def best_fit_decreasing(sizes: list[tuple[int, int]], capacity: int, first_shard: int = 0) -> tuple[list[Run], int]:
    """Pack ``(size, count)`` items into shards of ``capacity``; the runs and the number of shards used.

    An item larger than the capacity gets a shard of its own.
    """
    rooms, runs, shards = RoomTree(), [], 0
    for size, count in sorted(sizes, reverse=True):
        done = 0
        while done < count:
            room, shard = rooms.take_tightest(size) or (max(capacity, size), first_shard + shards)
            shards = max(shards, shard - first_shard + 1)
            n = min(room // size, count - done)
            runs.append(Run(size, done, done + n - 1, shard))
            rooms.add(room - n * size, shard)
            done += n
    return runs, shards


def balanced(sizes: list[tuple[int, int]], shards: int) -> list[Run]:
    """Pack items into at most ``shards`` shards of nearly equal size.

    The least capacity that suffices is found by bisection.  An item larger
    than an even share of what is left takes a shard of its own first, so that
    it doesn't set the capacity of the others.
    """
    left = dict(sizes)
    alone: list[Run] = []
    while left and len(alone) < shards - 1:
        largest = max(left)
        if largest * (shards - len(alone)) <= sum(s * n for s, n in left.items()):
            break
        at = sum(r.size_class == largest for r in alone)
        alone.append(Run(largest, at, at, len(alone)))
        left[largest] -= 1
        if not left[largest]:
            del left[largest]
    if not left:
        return alone
    bins = shards - len(alone)
    low = -(-sum(s * n for s, n in left.items()) // bins)
    high = low + max(left)  # always enough: a full shard has less room than the largest item
    runs, _ = best_fit_decreasing(list(left.items()), high, len(alone))
    while high - low > max(1, TOLERANCE * low):
        middle = (low + high) // 2
        tried, used = best_fit_decreasing(list(left.items()), middle, len(alone))
        if used <= bins:
            high, runs = middle, tried
        else:
            low = middle
    shift = {size: sum(r.size_class == size for r in alone) for size in {r.size_class for r in alone}}
    return alone + [r._replace(first=r.first + (d := shift.get(r.size_class, 0)), last=r.last + d) for r in runs]


def size_class(size: Column, large: int) -> Column:
    """``size`` itself up to ``EXACT_SIZES`` and from ``large`` on, else rounded up to that many steps per power of two."""
    step = F.greatest(F.lit(1), F.pow(F.lit(2), F.floor(F.log2(size / EXACT_SIZES)))).cast("long")
    return F.when(size >= large, size).otherwise(F.ceil(size / step) * step).cast("long")


def shard_documents(
    docs: DataFrame,
    shards: int | None = None,
    capacity: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col, size, text_crc32, shard, slot`` for every row of ``docs``.

    Give ``shards`` for that many shards of nearly equal bytes, or ``capacity``
    for as few shards as best-fit decreasing needs at that size in bytes.
    Rows with equal texts are one group and share a shard.  ``size`` is the
    text's UTF-8 bytes plus one; a NULL text counts as empty.  ``slot`` numbers
    a shard's rows from 0 without gaps.  Repeated rows and NULL ids are
    numbered like others.  Other columns of ``docs`` are ignored.
    """
    if (shards is None) == (capacity is None) or (shards or capacity) < 1:
        raise ValueError("give either shards or capacity, at least 1")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("crc"),
            F.unhex(F.md5(text)).alias("text_key"),
        ),
        "shard-rows",
    )
    shard_bytes = capacity or (rows.agg(F.sum("size")).first()[0] or 0) // shards
    groups = rows.groupBy("text_key").agg(size_class(F.sum("size"), shard_bytes // LARGE_PER_SHARD).alias("size_class"))
    ranked = stored(numbered(groups, ["size_class"], ["text_key"], "rank"), "shard-groups")
    sizes = [tuple(r) for r in ranked.groupBy("size_class").count().collect()]
    runs = balanced(sizes, shards) if shards else best_fit_decreasing(sizes, capacity)[0]
    plan = docs.sparkSession.createDataFrame(runs, "size_class long, first long, last long, shard int")
    of_group = ranked.join(plan, "size_class").filter(F.col("rank").between(F.col("first"), F.col("last")))
    placed = rows.join(of_group.select("text_key", "shard"), "text_key").drop("text_key")
    return numbered(placed, ["shard"], ["id", "crc"], "slot").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", "slot"
    )


def documents_in_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents under ``base_dir`` in eight shards of nearly equal bytes, equal texts together."""
    placed = shard_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
