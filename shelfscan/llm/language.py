"""Language identification by cross-parsing: how few phrases of known text make up a new one.

For each language, a suffix automaton of labelled text recognises every
substring of it.  A text is parsed from left to right into the longest
substrings that the automaton knows.  Each phrase costs about the logarithm of
the known text's length in bits, so phrases times that, per character, is the
cross-entropy of the text against the language, and the least one wins.

Parsing advances many pieces of text at once, one character per step.  Each
piece is entered a little before its start, by when the parse has nearly always met that of the
text from its beginning.  Where it hasn't, the piece is parsed again from
where the one before it ended, so pieces never change the phrases of a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.llm.tables import slices

# Labelled text learned per language: at most so many documents, and of each at most
# so many passages of so many characters, spread evenly over the whole text.
SAMPLE_DOCS = 64
PASSAGES = 6
PASSAGE_CHARS = 100
# Characters parsed in one piece, and those before it that lead into it.
PIECE = 1024
LEAD = 64
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def fold(text: str, letters: np.ndarray) -> np.ndarray:
    """Code points of the lower-cased text; what follows a word up to the next is one space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = letters[points]
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    return np.where(is_letter, points, 32)[keep]


class Automaton(NamedTuple):
    """Transitions of a suffix automaton, packed: that of a state by a code stands at ``base[state] + code``.

    ``owner`` there names the state it belongs to, and ``target`` the state it leads to.
    """

    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray

    def step(self, state, code):
        """The next state, or -1 where none is known."""
        at = self.base[state] + code
        return np.where(self.owner[at] == state, self.target[at], -1)


def substring_states(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of each state of the automaton of all substrings of ``codes``; state 0 is the start."""
    following, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        new = len(following)
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in following[at]:
            following[at][code] = new
            at = link[at]
        if at >= 0:
            target = following[at][code]
            if length[target] != length[at] + 1:
                copy = len(following)
                following.append(dict(following[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and following[at].get(code) == target:
                    following[at][code] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return following


def suffix_automaton(codes: list[int], alphabet: int) -> Automaton:
    """The packed automaton of ``codes``, each below ``alphabet``; it can be asked for codes up to ``alphabet``."""
    states = substring_states(codes)
    owner = [-1] * (alphabet + 1)
    target = [-1] * (alphabet + 1)
    base = np.zeros(len(states), np.int32)
    # States with several moves go first, past gaps that seldom fit them; those with one move fill the gaps.
    branching = [s for s, moves in enumerate(states) if len(moves) > 1]
    single = [s for s, moves in enumerate(states) if len(moves) == 1]
    for group, patience in ((sorted(branching, key=lambda s: -len(states[s])), 50), (single, 0)):
        begin = alphabet
        for state in group:
            moves = states[state]
            least = min(moves)
            at = begin
            while any(at + code - least < len(owner) and owner[at + code - least] >= 0 for code in moves):
                at += 1
            begin = max(begin, at - patience)
            missing = at - least + alphabet + 1 - len(owner)
            owner += [-1] * missing
            target += [-1] * missing
            base[state] = at - least
            for code, following in moves.items():
                owner[at - least + code] = state
                target[at - least + code] = following
    return Automaton(base, np.array(owner, np.int32), np.array(target, np.int32))


class LanguageModel:
    """One automaton per language; all characters of the labelled texts have a code."""

    def __init__(self, samples: dict[str, list[str]]) -> None:
        letters = letter_table()
        folded = {
            lang: np.concatenate([fold(t, letters) for t in texts])
            for lang, texts in samples.items()
        }
        folded = {lang: points for lang, points in sorted(folded.items()) if len(points)}
        self.alphabet = np.unique(np.concatenate([np.zeros(0, np.uint32), *folded.values()]))
        codes = self.codes()
        self.languages = list(folded)
        self.automata = [suffix_automaton(codes[points].tolist(), len(self.alphabet)) for points in folded.values()]
        self.bits = np.array([np.log2(len(points) + 1) for points in folded.values()])

    def codes(self) -> np.ndarray:
        """Code of each code point; characters that no language knows share the last one."""
        codes = np.full(0x110000, len(self.alphabet), np.int32)
        codes[self.alphabet] = np.arange(len(self.alphabet))
        return codes


def advance(known: Automaton, first: np.ndarray, state: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The state after one more character, and whether it starts a phrase."""
    onward = known.step(state, code)
    ended = onward < 0
    return np.where(ended, first[code], onward), ended | (state == 0)


class Pieces:
    """Texts, given as codes, cut into pieces that are parsed side by side."""

    def __init__(self, texts: list[np.ndarray], piece: int = PIECE, lead: int = LEAD) -> None:
        sizes = np.array([len(t) for t in texts])
        counts = -(-sizes // piece)
        self.texts = len(texts)
        self.owner = np.repeat(np.arange(len(texts)), counts)
        start = (np.arange(len(self.owner)) - (np.cumsum(counts) - counts)[self.owner]) * piece
        self.follows = start > 0  # another piece of the same text
        self.lead = min(lead, piece)
        length = np.minimum(piece, sizes[self.owner] - start) + self.lead * self.follows
        self.order = np.argsort(-length, kind="stable")
        self.length = length[self.order]
        self.codes = np.zeros((int(length.max(initial=0)), len(self.owner)), np.int32)
        for column, at in enumerate(self.order):
            begin = start[at] - self.lead * self.follows[at]
            self.codes[: length[at], column] = texts[self.owner[at]][begin : begin + length[at]]

    def phrases(self, known: Automaton, alphabet: int) -> np.ndarray:
        """Number of longest known phrases that each text parses into; an unknown character is one of its own."""
        first = np.maximum(known.step(0, np.arange(alphabet + 1)), 0)
        n = len(self.owner)
        state, count = np.zeros(n, np.int32), np.zeros(n, np.int32)
        entry = np.zeros(n, np.int32)
        follows = self.follows[self.order]
        for step, codes in enumerate(self.codes):
            if step == self.lead:
                entry = np.where(follows, state, 0)
                count[follows] = 0
            live = int(np.searchsorted(-self.length, -step))
            state[:live], starts = advance(known, first, state[:live], codes[:live])
            count[:live] += starts
        back = np.argsort(self.order)
        state, count, entry = state[back], count[back], entry[back]
        for at in np.flatnonzero(self.follows[1:] & (entry[1:] != state[:-1])) + 1:
            while at < n and self.follows[at] and entry[at] != state[at - 1]:
                entry[at] = state[at - 1]
                state[at], count[at] = self._again(known, first, int(entry[at]), int(back[at]))
                at += 1
        return np.bincount(self.owner, count, self.texts)

    def _again(self, known: Automaton, first: np.ndarray, state: int, column: int) -> tuple[int, int]:
        """State after one piece entered in ``state``, and the phrases that start in it."""
        base, owner, target = map(memoryview, known)
        count = 0
        for code in self.codes[self.lead : self.length[column], column].tolist():
            at = base[state] + code
            ended = owner[at] != state
            count += ended or state == 0
            state = int(first[code]) if ended else target[at]
        return state, count


def identify(model: LanguageModel, texts: list[str | None], letters: np.ndarray, codes: np.ndarray) -> list[tuple[str, float]]:
    """Language and confidence of each text."""
    folded = [fold(t or "", letters) for t in texts]
    sizes = np.array([len(x) for x in folded])
    if not model.languages or not sizes.sum():
        return [(UNKNOWN, 0.0)] * len(texts)
    pieces = Pieces([codes[points] for points in folded])
    costs = np.stack([pieces.phrases(known, len(model.alphabet)) for known in model.automata], axis=1) * model.bits
    best = costs.argmin(axis=1)
    least = costs[np.arange(len(texts)), best]
    # Each language's chance if a text costs that many bits, tempered by length: 2 ** (bits saved per phrase).
    gain = (costs - least[:, None]) / np.maximum(least[:, None] / model.bits[best][:, None], 1)
    score = 1 / np.exp2(-gain).sum(axis=1)
    return [(model.languages[b], float(s)) if size else (UNKNOWN, 0.0) for b, s, size in zip(best, score, sizes, strict=True)]


def passages(text: Column) -> Column:
    """The whole text if it is short, else ``PASSAGES`` stretches of it from its start to its end."""
    spare = (F.length(text) - PASSAGE_CHARS) / (PASSAGES - 1)
    drawn = [F.substring(text, F.floor(spare * n).cast("int") + 1, F.lit(PASSAGE_CHARS)) for n in range(PASSAGES)]
    return F.when(F.length(text) <= PASSAGES * PASSAGE_CHARS, text).otherwise(F.concat_ws(" ", *drawn))


def learn(labelled: DataFrame, lang_col: str, id_col: str, text_col: str) -> LanguageModel:
    """Fit on at most ``SAMPLE_DOCS`` documents per language, the first by a hash of their ids."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    sample = (
        labelled.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .filter("lang IS NOT NULL AND text IS NOT NULL")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= SAMPLE_DOCS)
        .select("lang", "rank", passages(F.col("text")).alias("text"))
        .orderBy("lang", "rank")
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for row in sample:
        texts.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel(texts)


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` for every row of ``docs``, from the whole text.

    A text that is NULL or without letters is ``und`` with score 0, as is every
    text if the model knows no language.  Ties go to the first language in
    alphabetical order.  Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.automata, model.bits, model.alphabet))

    def label(batches):
        known = LanguageModel.__new__(LanguageModel)
        known.languages, known.automata, known.bits, known.alphabet = shared.value
        letters, codes = letter_table(), known.codes()
        for batch in slices(batches):
            langs, scores = zip(*identify(known, batch.column("text").to_pylist(), letters, codes), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(langs, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(label, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of learning: about every fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document under ``base_dir``, learned from four fifths of those labelled."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = learn(docs.filter(~held_out()), "lang", "doc_id", "text")
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
