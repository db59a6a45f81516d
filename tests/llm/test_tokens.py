"""Encoding in parts against the BPE library on whole texts, and exact round trips."""

from __future__ import annotations

import random

import pytest

from shelfscan.llm import tokens
from tests.llm.conftest import ODD_ROWS


@pytest.fixture(scope="module")
def encoder():
    with open(tokens.default_rank_path(), "rb") as file:
        return tokens.encoding(file.read())


def test_parts_give_the_ids_of_the_whole(encoder):
    rng = random.Random(5)
    pieces = ["word", "don't", "'s", " ", "  ", "\n", " ", "12", "é", "日本", "🙂", "_", "!?", "<|endoftext|>", "́", "²", "Ⅷ"]
    for _ in range(500):
        text = "".join(rng.choices(pieces, k=60))
        cut = list(tokens.parts(text, 8))
        assert "".join(cut) == text
        assert [i for p in cut for i in encoder.encode_ordinary(p)] == encoder.encode_ordinary(text), repr(text)


@pytest.mark.parametrize("space", [" ", "\t", "\n", " \n", "\u2003"])
@pytest.mark.parametrize("around", [("", ""), ("word", "next"), ("!", "'s"), ("\x1c", "\x1f"), ("one two", "")])
def test_long_white_space(encoder, space, around):
    """Runs that the split pattern can still take have the same ids; longer ones encode and decode exactly."""
    text = around[0] + 60_000 * space + around[1] + 20_000 * space + around[1]
    assert tokens.encode(encoder, text) == encoder.encode_ordinary(text)
    text = around[0] + 2_000_000 * space + around[1]
    assert encoder.decode(tokens.encode(encoder, text)) == text


def test_round_trip_of_odd_rows(odd, empty, encoder):
    found = tokens.encoded(odd, tokens.default_rank_path()).collect()
    assert sorted((r.doc_id or 0, r.decoded.decode()) for r in found) == sorted((i or 0, t or "") for i, t in ODD_ROWS)
    for row in found:
        assert row.tokens == encoder.encode_ordinary(row.decoded.decode())
    assert tokens.encoded(empty, tokens.default_rank_path()).count() == 0
    assert tokens.token_digests(tokens.encoded(odd, tokens.default_rank_path())).count() == len(ODD_ROWS)
