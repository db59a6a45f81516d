"""Licence names against a plain search, and notices with and without their key phrase."""

from __future__ import annotations

import random
import re

from shelfscan.llm.licenses import NAMES, NOTICES, licenses
from tests.llm.conftest import ODD_ROWS


def plain_names(text: str) -> tuple[int, int | None, int | None, list[str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    found = [(i, label) for name, label in NAMES.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
    starts = [i for i, _ in found]
    return len(found), min(starts, default=None), max(starts, default=None), sorted({label for _, label in found})


def test_names_equal_plain_search(spark):
    rng = random.Random(6)
    pieces = ["MIT", "License", "apache", "general", "Public", "licenſe", "LİCENSE", "the", "mit license", "General Public License"]
    docs = {n: "".join(rng.choice(pieces) + rng.choice([" ", "-", "\n", ", "]) for _ in range(rng.randint(0, 40))) for n in range(200)}
    found = licenses(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_names, r.first_word, r.last_word, r.names) for r in found} == {n: plain_names(t) for n, t in docs.items()}


def test_notices_are_found_in_context(spark):
    filler = "Some words before. "
    rows = [(n, f"{filler * n}{notice.text}. And some after.") for n, notice in enumerate(NOTICES)]
    rows.append((100, "people obtaining a copy of this software are granted a tour, free of charge, hereby"))
    found = {r.doc_id: r for r in licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(notice.label in found[n].notices for n, notice in enumerate(NOTICES))
    assert found[100].notices == [] and found[100].score == 0


def test_all_notices_of_one_text_are_found(spark):
    text = "\n\n".join(f"{notice.text}." for notice in NOTICES)
    (found,) = licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert found.notices == sorted({notice.label for notice in NOTICES})


def test_lesser_and_affero_licences_are_not_the_general_one(spark):
    rows = [
        (1, "under the terms of the GNU Lesser General Public License version 2.1 or later"),
        (2, "under the terms of the GNU Affero General Public License version 3"),
        (3, "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"),
        (4, "licensed under the GNU General Public License, version 2"),
        (5, "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/"),
    ]
    found = {r.doc_id: r.notices for r in licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["lgpl"], 2: ["agpl-3.0"], 3: ["lgpl"], 4: ["gpl-2.0"], 5: ["apache-2.0"]}


def test_odd_rows(odd, empty):
    found = licenses(odd).collect()
    assert len(found) == len(ODD_ROWS)
    assert all((r.names, r.notices, r.score) == ([], [], 0) for r in found)
    assert licenses(empty).count() == 0
