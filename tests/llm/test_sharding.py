"""Packing against a plain best-fit search, and shards of made-up documents."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from shelfscan.llm.sharding import best_fit_decreasing, shard_documents
from tests.llm.conftest import ODD_ROWS


def plain_best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Sorted fill of the shards when each item searches all of them."""
    rooms: list[list[int]] = []
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in rooms if r[0] >= size]
        if fitting:
            shard = min(fitting, key=lambda r: r[0])
        else:
            rooms.append(shard := [max(capacity, size), 0])
        shard[0] -= size
        shard[1] += size
    return sorted(r[1] for r in rooms)


def test_packing_equals_plain_search():
    rng = random.Random(7)
    for _ in range(200):
        counts = {rng.randint(1, 60): rng.randint(1, 5) for _ in range(rng.randint(1, 15))}
        runs, shards = best_fit_decreasing(list(counts.items()), 50)
        fill = defaultdict(int)
        for run in runs:
            fill[run.shard] += run.size_class * (run.last - run.first + 1)
        assert sorted(fill.values()) == plain_best_fit([s for s, n in counts.items() for _ in range(n)], 50)
        assert len(fill) == shards


def test_equal_texts_share_balanced_shards(spark):
    rng = random.Random(8)
    rows = [(n, "é" * rng.randint(0, 400) + str(rng.randint(0, 9))) for n in range(3000)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=8).collect()
    texts, homes, slots, fill = dict(rows), defaultdict(set), defaultdict(list), defaultdict(int)
    for r in found:
        text = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        homes[text].add(r.shard)
        slots[r.shard].append(r.slot)
        fill[r.shard] += r["size"]
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(fill) == 8 and max(fill.values()) < 1.01 * min(fill.values())


def test_odd_rows(odd, empty):
    for plan in ({"shards": 3}, {"capacity": 100}):
        assert shard_documents(odd, **plan).count() == len(ODD_ROWS)
        assert shard_documents(empty, **plan).count() == 0
    with pytest.raises(ValueError, match="either"):
        shard_documents(odd)


def test_large_groups_keep_their_exact_size(spark):
    rows = [(1, "a" * 500_001 + "b"), (2, "c" * 499_996)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), capacity=1_000_000)
    assert {r.shard for r in placed.collect()} == {0}
