"""The automaton against a substring search, and accuracy on texts held out from learning."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shelfscan.llm.language import (
    PASSAGE_CHARS,
    PASSAGES,
    Pieces,
    document_languages,
    learn,
    passages,
    predict,
    suffix_automaton,
)
from tests.llm.conftest import ODD_ROWS


def plain_phrases(text: str, known: str) -> int:
    count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in known:
            end += 1
        count, start = count + 1, end
    return count


def test_phrases_equal_plain_parsing_whatever_the_pieces():
    rng = random.Random(9)
    for _ in range(100):
        known = "".join(rng.choices("abcd", k=rng.randint(1, 60)))
        texts = ["".join(rng.choices("abcde", k=rng.randint(0, 80))) for _ in range(5)] + [known * 3, "ab" * 40]
        automaton = suffix_automaton([ord(c) - 97 for c in known], 4)
        codes = [np.array([ord(c) - 97 for c in text], np.int32) for text in texts]
        expected = [plain_phrases(text, known) for text in texts]
        for piece, lead in ((1, 1), (7, 3), (16, 0), (1000, 64)):
            assert Pieces(codes, piece, lead).phrases(automaton, 4).tolist() == expected


def test_languages_of_six_scripts(spark):
    # Made-up words in six scripts; two of the languages have few labelled texts.
    rng = random.Random(4)
    scripts = {"latin": 0x61, "greek": 0x3B1, "cyrillic": 0x430, "hebrew": 0x5D0, "hiragana": 0x3042, "han": 0x4E00}
    words = {
        lang: ["".join(chr(start + rng.randrange(600 if lang == "han" else 22)) for _ in range(rng.randint(2, 6))) for _ in range(150)]
        for lang, start in scripts.items()
    }
    rows = []
    for lang in scripts:
        rows += [(len(rows) + n, " ".join(rng.choices(words[lang], k=40)), lang) for n in range(3 if lang in ("hebrew", "han") else 60)]
    new = [(n, " ".join(rng.choices(words[lang], k=12)), lang) for n, lang in enumerate(list(scripts) * 20)]
    schema = "doc_id long, text string, lang string"
    model = learn(spark.createDataFrame(rows, schema), "lang", "doc_id", "text")
    found = {r.doc_id: r.lang_pred for r in predict(spark.createDataFrame(new, schema), model).collect()}
    assert found == {n: lang for n, _, lang in new}


def test_long_texts_are_learned_to_their_end(spark):
    text = "a" * 5000 + "z" * 100
    (row,) = spark.createDataFrame([(text,)], "text string").select(passages(F.col("text")).alias("drawn")).collect()
    assert row.drawn.endswith("z" * 100) and len(row.drawn) == PASSAGES * (PASSAGE_CHARS + 1) - 1


def test_held_out_documents_are_recognised(spark, data_root):
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter("lang IS NOT NULL AND text RLIKE '[a-z]'").select("doc_id", "lang")
    judged = document_languages(spark, f"{data_root}/sf0.01").filter("held_out").join(truth, "doc_id")
    right, total = judged.selectExpr("sum(int(lang = lang_pred))", "count(*)").first()
    assert right / total >= 0.95


def test_odd_rows(spark, odd, empty):
    labelled = spark.createDataFrame(
        [(1, "good morning to all of you", "en"), (2, "guten Morgen euch allen", "de"), (3, None, "fr"), (4, "???", "it"), (5, "hola", None)],
        "doc_id long, text string, lang string",
    )
    model = learn(labelled, "lang", "doc_id", "text")
    assert model.languages == ["de", "en"]
    found = predict(odd, model).collect()
    assert len(found) == len(ODD_ROWS)
    assert {r.lang_pred for r in found if r.doc_id in (1, 2, 3, 8)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found)
    assert predict(empty, model).count() == 0
    unlearned = learn(labelled.filter("false"), "lang", "doc_id", "text")
    assert {r.lang_pred for r in predict(odd, unlearned).collect()} == {"und"}
