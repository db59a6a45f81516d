"""Document quality by weak supervision: rules vote or abstain, and a fitted model weighs their votes.

Each rule looks at one trait of a text and votes good, bad or not at all.  No
labels are needed: expectation-maximisation estimates from agreements between
the rules how often each is right, over the counts of all vote patterns in
the corpus.  There are at most 3 patterns per rule to the power of the rules, so the counts
fit the driver whatever the corpus holds.  A document is kept if its probability of being
good is at least one half.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.tables import raw_texts, slices, stored

MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
CAPITALS = bytes(range(0x41, 0x5B))
MARKS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
NOT_LETTERS = bytes(b for b in range(0x80) if not chr(b).isalpha())
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_same_next", "n_capitals", "n_letters", "n_shouts", "n_marks")
# What is expected before any votes are counted: the share of good documents, the chances of a vote of bad, none and
# good in bad and in good documents (a bad one mostly has one fault and passes the other rules), and how much that weighs against what is
# counted, as a share of the documents.
PRIOR_GOOD, PRIOR_VOTES, PRIOR_WEIGHT = 0.8, ((0.25, 0.15, 0.6), (0.01, 0.19, 0.8)), 0.1
ROUNDS, SETTLED = 200, 1e-7


def repeated_words(ids: np.ndarray) -> int:
    """Words that lie in a run of three found twice or more, the first included."""
    n = len(ids)
    if n < 4:
        return 0
    pairs = ids[:-1] * n + ids[1:]
    if n >= 1 << 21:  # three numbers no longer fit 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    runs = pairs[:-1] * n + ids[2:]
    order = np.argsort(runs, kind="stable")
    same = np.flatnonzero(runs[order][1:] == runs[order][:-1])
    if not len(same):
        return 0
    hit = np.zeros(n, bool)
    at = np.concatenate([order[same], order[same + 1]])
    for i in range(3):
        hit[at + i] = True
    return int(hit.sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The numbers named in ``COUNTS`` for a UTF-8 text; all 0 for NULL."""
    words = text.split() if text else []
    if not words:
        return (0, 0, len(text) - len(text.translate(None, SYMBOLS)) if text else 0, *[0] * (len(COUNTS) - 3))
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    last = dict(zip(words, range(len(words)), strict=True))
    ids = np.fromiter(map(last.__getitem__, words), np.int64, len(words))
    ascii_letters = len(joined.translate(None, NOT_LETTERS + bytes(range(0x80, 0x100))))
    return (
        len(words),
        len(joined.translate(None, CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(ids),
        len(last),
        int((ids[1:] == ids[:-1]).sum()),
        len(joined) - len(joined.translate(None, CAPITALS)),
        ascii_letters,
        joined.count(b"!"),
        len(joined) - len(joined.translate(None, MARKS)),
    )


def rules() -> dict[str, Column]:
    """Votes by rule: 1 good, -1 bad, 0 none.  Short texts say too little for the rules on repetition."""
    words, letters = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("n_letters"), F.lit(1))

    def vote(share: Column, good: float, bad: float, heard: Column = F.lit(True)) -> Column:
        return F.when(heard & (share <= good), 1).when(heard & (share >= bad), -1).otherwise(0)

    length = F.col("word_chars") / words
    return {
        "symbols": vote(F.col("n_symbols") / words, 0.02, 0.15),
        "repeats": vote(F.col("n_repeat_words") / words, 0.1, 0.3, F.col("n_words") >= 20),
        "same_next": vote(F.col("n_same_next") / words, 0.03, 0.12, F.col("n_words") >= 20),
        "capitals": vote(F.col("n_capitals") / letters, 0.12, 0.3, F.col("n_letters") >= 20),
        "shouts": vote(F.col("n_shouts") / words, 0.03, 0.12),
        "marks": vote(F.col("n_marks") / F.greatest(F.col("word_chars"), F.lit(1)), 0.05, 0.08, F.col("n_words") >= 20),
        "same_lines": F.when(F.col("n_dup_lines") >= 3, -1).otherwise(0),
        "word_length": F.when((length < 2) | (length > 15), -1).when(length.between(3.5, 10), 1).otherwise(0),
    }


def estimate(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of good for each row of votes (documents x rules), by expectation-maximisation.

    A rule's chance of each vote is estimated apart for good and bad
    documents, so a rule that only ever finds faults counts for what it is.
    """
    votes = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    start = np.array(PRIOR_VOTES)
    chance = np.repeat(start[:, None, :], patterns.shape[1], axis=1)
    prior = PRIOR_WEIGHT * counts.sum()
    good, before = PRIOR_GOOD, np.full(len(counts), -1.0)
    for _ in range(ROUNDS):
        weight = np.einsum("prv,crv->pc", votes, np.log(chance)) + np.log([1 - good, good])
        posterior = 1 / (1 + np.exp(np.clip(weight[:, 0] - weight[:, 1], -700, 700)))
        if np.abs(posterior - before).max(initial=0) < SETTLED:
            break
        before = posterior
        share = np.stack([1 - posterior, posterior]) * counts
        chance = np.einsum("cp,prv->crv", share, votes) + prior * start[:, None, :]
        chance /= chance.sum(axis=2, keepdims=True)
        good = (share[1].sum() + prior * PRIOR_GOOD) / (counts.sum() + prior)
    return posterior


def quality_counts(docs: DataFrame, id_col: str, text_col: str, carry: bool = False) -> DataFrame:
    """``id`` and the numbers named in ``COUNTS`` for every row; ``carry`` keeps the row as ``doc``."""
    kept = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")] if carry else []
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), *kept)

    def count(batches):
        for batch in slices(batches):
            table = np.array([text_counts(t) for t in raw_texts(batch, "text")], np.int64).reshape(-1, len(COUNTS))
            own = [batch.column("id"), *([batch.column("doc")] if carry else [])]
            yield pa.RecordBatch.from_arrays([*own, *map(pa.array, table.T)], ["id", *(["doc"] if carry else []), *COUNTS])

    schema = rows.drop("text").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return rows.mapInArrow(count, schema)


def with_pattern(counted: DataFrame) -> DataFrame:
    """Add ``pattern``: the votes of all rules as one number, a digit from 0 to 2 each."""
    return counted.withColumn("pattern", reduce(lambda code, v: code * 3 + v + 1, rules().values(), F.lit(0)))


def fitted(counted: DataFrame) -> DataFrame:
    """``pattern, quality``: the probability of good for each pattern of votes seen in ``counted``.

    The model is fitted on all rows with words: those that fail the base rules
    show it what bad documents look like.
    """
    seen = with_pattern(counted).filter("n_words > 0").groupBy("pattern").count().collect()
    codes, counts = np.array([r["pattern"] for r in seen], int), np.array([r["count"] for r in seen], float)
    places = 3 ** np.arange(len(rules()))[::-1]
    good = estimate(codes[:, None] // places % 3 - 1, counts) if len(codes) else []
    rows = [(int(c), float(q)) for c, q in zip(codes, good, strict=True)]
    return counted.sparkSession.createDataFrame(rows, "pattern int, quality double")


def scored(counted: DataFrame, quality: DataFrame, min_words: int) -> DataFrame:
    """Add ``base_failed``, ``quality`` (probability of good) and ``kept`` to counted rows."""
    too_repetitive = 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    return (
        with_pattern(counted)
        .withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
        .join(F.broadcast(quality), "pattern", "left")  # at most 3 to the power of the rules
        .withColumn("quality", F.when(F.col("base_failed"), 0.0).otherwise(F.col("quality")))
        .withColumn("kept", F.col("quality") >= 0.5)
        .drop("pattern")
    )


def document_quality(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, ``base_failed``, ``quality`` and ``kept`` for every row of ``docs``.

    Texts with under ``min_words`` words, or mostly made of repeated runs of
    three words, fail outright; NULL and empty texts are among them.  Rows are judged
    alone, so repeated rows and NULL ids need no care.  Other columns are ignored.
    """
    counted = stored(quality_counts(docs, id_col, text_col), "quality-counts")
    return scored(counted, fitted(counted), min_words).withColumnRenamed("id", id_col)


def good_documents(docs: DataFrame, min_words: int = MIN_WORDS, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``document_quality`` would keep, with their columns unchanged.

    Texts are counted twice, once to fit and once to filter, rather than stored in between.
    """
    quality = fitted(quality_counts(docs, text_col, text_col))
    rows = quality_counts(docs.withColumn("_row", F.lit(0)), "_row", text_col, carry=True).drop("id")
    return scored(rows, quality, min_words).filter("kept").select("doc.*").drop("_row")


def documents_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base counts and the verdict on every document under ``base_dir``."""
    judged = document_quality(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "quality")
