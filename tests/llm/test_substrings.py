"""Repeated passages against a search of every window."""

from __future__ import annotations

import random
import re

import pytest

from shelfscan.llm.substrings import without_repeats
from tests.llm.conftest import ODD_ROWS


def plain_result(docs: dict[int, str], width: int) -> dict[int, tuple[int, str]]:
    first, out = set(), {}
    for doc in sorted(docs):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", docs[doc]), set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in first:
                gone.update(range(i, i + width))
            first.add(window)
        out[doc] = len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    return out


@pytest.mark.parametrize("width", [3, 5, 20])
def test_removal_equals_plain_search(spark, width):
    rng = random.Random(width)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 2 * width))) for _ in range(25)]
    docs = {n: "\n".join(rng.choices(passages, k=rng.randint(0, 6))) for n in range(80)}
    docs |= {100 + n: docs[n] for n in range(0, 80, 3)}
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(7)
    found = {r.doc_id: r for r in without_repeats(table, window_words=width).collect()}
    assert {n: (r.n_removed, r.kept) for n, r in found.items()} == plain_result(docs, width)
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in found.values())


def test_odd_rows(odd, empty):
    found = without_repeats(odd).collect()
    assert len(found) == len(ODD_ROWS)
    long = next(r for r in found if r.doc_id == 7)
    # Windows from the fifth word on repeat the first four.
    assert (long.n_words, long.n_removed) == (60_000, 59_996)
    assert all(r.n_removed == 0 for r in found if r.doc_id != 7)
    assert without_repeats(empty).count() == 0
