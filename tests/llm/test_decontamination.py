"""Benchmark passages against a search of every window in every text."""

from __future__ import annotations

import random
import re

from shelfscan.llm import decontamination
from shelfscan.llm.decontamination import contamination, uncontaminated
from tests.llm.conftest import ODD_ROWS

ITEMS = "item_id string, text string"


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text: str | None, items: dict[str, str | None], width: int) -> tuple[int, list[str]]:
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items.items():
        own = plain_words(item_text)
        n = min(width, len(own))
        known = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in known:
                hit.update(range(i, i + n))
                found.add(item)
    return len(hit), sorted(found)


def test_hits_equal_plain_search(spark, monkeypatch):
    rng = random.Random(3)

    def text(n: int) -> str:
        return "".join(rng.choice(["A", "b", "É", "é", "İ", "c9", "dd"]) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))

    items = {f"i{n}": text(rng.randint(0, 9)) for n in range(30)} | {"nothing": None, "blank": " ?"}
    docs = {n: text(rng.randint(0, 80)) for n in range(60)}
    tables = spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), ITEMS)
    expected = {n: plain_hits(t, items, 4) for n, t in docs.items()}
    for block in (decontamination.BLOCK_WINDOWS, 20):
        monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
        found = contamination(*tables, window_words=4).collect()
        assert {r.doc_id: (r.n_hit, r["items"]) for r in found} == expected
        assert {r.doc_id: r.n_words for r in found} == {n: len(plain_words(t)) for n, t in docs.items()}
    clean = {r.doc_id for r in uncontaminated(*tables, window_words=4).collect()}
    assert clean == {n for n, (hit, _) in expected.items() if not hit}


def test_items_without_an_id_count(spark):
    docs = spark.createDataFrame([(1, "so one two three it is"), (2, "four five"), (3, "six")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two three"), (None, "four five"), ("a", "five")], ITEMS)
    found = {r.doc_id: (r.n_hit, r["items"], r.contaminated) for r in contamination(docs, items).collect()}
    assert found == {1: (3, [], True), 2: (2, ["a"], True), 3: (0, [], False)}
    assert [r.doc_id for r in uncontaminated(docs, items).collect()] == [3]


def test_odd_rows(spark, odd, empty):
    items = spark.createDataFrame([("a", "One"), ("a", "One"), ("b", None), (None, "nowhere to be found")], ITEMS)
    found = contamination(odd, items).collect()
    assert len(found) == len(ODD_ROWS)
    assert {r.doc_id for r in found if r.contaminated} == {5, 6}
    assert uncontaminated(odd, items).columns == odd.columns
    assert uncontaminated(odd, items).count() == len(ODD_ROWS) - 3
    none = spark.createDataFrame([], ITEMS)
    assert contamination(odd, none).filter("contaminated").count() == 0
    assert contamination(empty, items).count() == uncontaminated(empty, none).count() == 0
