"""Near duplicates against a fingerprint and links worked out in plain Python."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from shelfscan.llm.simhash import near_duplicate_groups, without_near_duplicates
from tests.llm.conftest import ODD_ROWS


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_groups_equal_all_pairs(spark, distance):
    rng = random.Random(distance)
    texts = []
    for _ in range(12):
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(150)]
        for _ in range(6):
            texts.append(" ".join(words).title())
            words[rng.randrange(len(words))] = "Changed"
    rows = list(enumerate(texts, 1))
    found = {r.doc_id: r for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), max_distance=distance).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == plain_groups(prints, distance)


def test_odd_rows(odd, empty):
    found = near_duplicate_groups(odd).collect()
    assert len(found) == len(ODD_ROWS)
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    assert [by_id[i].component_id for i in (1, 2, 3)] == [1, 1, 1]
    assert by_id[6].component_id == by_id[5].component_id == 5
    assert near_duplicate_groups(empty).count() == 0
    assert without_near_duplicates(empty).count() == 0


def test_one_document_of_each_group_stays(odd):
    kept = without_near_duplicates(odd)
    assert kept.columns == odd.columns
    groups = {r.fingerprint for r in near_duplicate_groups(odd).collect()}
    assert kept.count() == len(groups)


def test_odd_distance_is_refused(odd):
    with pytest.raises(ValueError, match="even"):
        near_duplicate_groups(odd, max_distance=3)
