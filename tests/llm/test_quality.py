"""Text counts against plain Python, and verdicts on made-up good and bad texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from shelfscan.llm.quality import document_quality, good_documents, text_counts
from tests.llm.conftest import ODD_ROWS

WORDS = "the report says that most people in town walk to work when weather allows and they like it because streets are quiet".split()


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if times[run] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def prose(rng: random.Random, n: int = 120) -> str:
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.1 else "") for _ in range(n))


def test_counts_equal_plain_ones():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "é", "日", " ", " ", "\n", "\t", "#", "|", " ", "\x0b"]) for _ in range(rng.randint(0, 60)))
        assert text_counts(text.encode())[:5] == plain_counts(text), repr(text)
    assert text_counts(None)[:5] == (0, 0, 0, 0, 0)


def test_bad_texts_go_and_good_ones_stay(spark):
    rng = random.Random(2)
    good = [prose(rng) for _ in range(160)]
    # Texts spoilt on purpose: symbols, shouting, stuttering.
    symbols = [re.sub(" ", lambda m: rng.choice([" ", " ### ", " $%& "]), prose(rng)) for _ in range(15)]
    shouts = [prose(rng).upper().replace(" ", "!!! ") for _ in range(15)]
    stutter = [" ".join(w for w in prose(rng).split() for _ in range(2)) for _ in range(10)]
    rows = list(enumerate([*good, *symbols, *shouts, *stutter]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id for r in document_quality(docs).filter("kept").collect()}
    assert len(kept & set(range(160))) >= 157
    assert len(kept - set(range(160))) <= 2
    assert {r.doc_id for r in good_documents(docs).collect()} == kept


def test_odd_rows(odd, empty):
    found = document_quality(odd).collect()
    assert len(found) == len(ODD_ROWS)
    assert all(r.base_failed and r.kept is False for r in found)
    assert good_documents(odd).columns == odd.columns
    assert good_documents(odd).count() == document_quality(empty).count() == good_documents(empty).count() == 0
