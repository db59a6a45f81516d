"""The filter audit against applying the filters one by one."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from shelfscan.llm import filter_audit
from tests.llm.conftest import ODD_ROWS, with_clashing_columns


def failed(rows):
    """The filters that each row fails, by their definition."""
    least = {}
    for i, text, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {
            *("A" * (len(words) < 200)),
            *("B" * (100 * len(set(words)) < 50 * len(words))),
            *("C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text))),
            *("D" * bool(re.search(r"[#$%&*|]", text))),
            *("E" * (i is not None and least[text] < i)),
        }


def brute_force(rows, labels):
    good, toxic = ({i for i, *l in labels if l[at] == 1} for at in (0, 1))
    fails = [(part or "", i, f) for (i, _, part), f in zip(rows, failed(rows), strict=True)]
    out, shapley = {}, Counter()
    for part in {p for p, _, _ in fails}:
        for order in permutations("ABCDE"):
            left = [(i, f) for p, i, f in fails if p == part]
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                every = [f for p, _, f in fails if p == part and name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[part, name] += len(gone)
                alone = sum(f == {name} for f in every)
                lost = [sum(i in s for i in gone) for s in (good, toxic)]
                out[part, "".join(order), step] = [len(left), len(gone), len(every) - len(gone), alone, *lost]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def audit(spark, rows, labels):
    docs = with_clashing_columns(spark.createDataFrame(rows, "doc_id long, text string, language string"))
    marks = with_clashing_columns(spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    return {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.filter_interactions(docs, marks, "language").collect()}


@pytest.mark.parametrize("section", [1 << 28, 1 << 16])
def test_audit_equals_filtering_step_by_step(spark, monkeypatch, section):
    """Also where the texts' sketch takes several sections."""
    monkeypatch.setattr(filter_audit, "SECTION", section)
    monkeypatch.setattr(filter_audit, "CELLS_PER_TEXT", 512)
    rng = random.Random(6)
    words = ["word", "Über", "日本", "ABC", "x|y", "plain", "text", *map(str, range(150))]
    texts = [rng.choice([" ", "\t", "\x0b\n"]).join(rng.choices(words[rng.randrange(6) :], k=rng.choice([3, 199, 200, 260]))) for _ in range(150)]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in range(300)]
    rows += [(1000 + i if i is not None else None, t, "odd") for i, t in ODD_ROWS]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 1010, 2)]
    assert audit(spark, rows, labels) == brute_force(rows, labels)


def test_no_documents(spark):
    assert audit(spark, [], []) == {}


def test_unique_texts_are_cleared(spark):
    """Few of many unique texts remain possible repeats, and all repeats do."""
    hashes = spark.range(50_000).selectExpr("xxhash64(id) AS hash").unionAll(spark.range(100).selectExpr("xxhash64(id) AS hash"))
    total = 1 << 20
    look_up = filter_audit.may_repeat(spark, filter_audit.repeated_cells(hashes, total), 0, total)
    found = [r.hash for r in hashes.filter(look_up("hash")).collect()]
    repeats = {h for h, n in Counter(found).items() if n > 1}
    assert len(repeats) == 100 and len(found) < 200 + 0.02 * 50_000
