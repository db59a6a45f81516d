"""Removal of repeated passages: every word window seen earlier in the corpus goes.

Each window of ``WINDOW_WORDS`` words has a Rabin-Karp hash.  Hashes are counted in two
steps, so that only windows that can repeat are shuffled.  First, each window
names the least hash of the short word runs inside it, its mark.  Equal windows
have equal marks, so a window whose mark is found once in the corpus is unique.
Then the hashes of the other windows are gathered, all but the first place of
each are marked for removal, and overlapping windows merge into maximal intervals.
Documents with equal texts are found before that, by a digest: all but the
first are windows seen earlier from end to end.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.llm.tables import raw_texts, slices, stored

WINDOW_WORDS = 20
# Words in the runs of which a window's mark is the least hash.
MARK_WORDS = 4
# Multiplier of the rolling hash, odd and so invertible modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One well-mixed 64-bit hash per word, computed once per distinct word."""
    distinct = {w: int.from_bytes(hashlib.blake2b(w, digest_size=8).digest(), "little") for w in set(words)}
    return np.fromiter(map(distinct.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` words, from prefix sums modulo 2**64."""
    n = len(words)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(words * powers(BASE, n), out=prefix[1:])
    sums = (prefix[length:] - prefix[:-length]) * powers(INVERSE, n - length + 1)
    sums ^= sums >> np.uint64(29)  # low bits of a sum modulo 2**64 are weak
    sums *= np.uint64(0xBF58476D1CE4E5B9)
    return sums ^ (sums >> np.uint64(32))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values, by doubling."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def windows(words: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and mark of every window of ``length`` words."""
    if len(words) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = word_hashes(words)
    short = min(MARK_WORDS, length)
    return run_hashes(hashes, length), sliding_least(run_hashes(hashes, short), length - short + 1)


def _arrays(lists: list[np.ndarray]) -> pa.ListArray:
    """Unsigned 64-bit arrays as one Arrow list column of signed longs."""
    ends = pa.array(np.cumsum([0, *map(len, lists)], dtype=np.int32))
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(lists).view(np.int64)))


def seen_here(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows have an equal one at a smaller ``(id, start)`` among those given."""
    order = np.lexsort((starts, ids, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    seen = np.zeros(len(order), bool)
    seen[order] = (ids[order] != ids[first]) | (starts[order] != starts[first])
    return seen


def repeated_windows(docs: DataFrame, window_words: int) -> tuple[DataFrame, DataFrame]:
    """Of ``docs`` (``id, text``): ``id, starts`` of the windows seen earlier, and ``id`` of whole copies."""
    kind = docs.schema["id"].dataType.simpleString()

    def sketch(batches):
        for batch in slices(batches):
            once, twice = [], []
            for text in raw_texts(batch, "text"):
                hashes, marks = windows(text.split() if text else [], window_words)
                order = np.sort(hashes)
                own = order[1:][order[1:] == order[:-1]]  # hashes that repeat within the text
                once.append(np.unique(marks))
                twice.append(np.unique(marks[np.isin(hashes, own)]) if len(own) else own)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("digest"), _arrays(once), _arrays(twice)], ["id", "digest", "once", "twice"])

    keyed = docs.select("id", "text", F.unhex(F.md5("text")).alias("digest"))
    sketches = stored(keyed.mapInArrow(sketch, f"id {kind}, digest binary, once array<bigint>, twice array<bigint>"), "window-marks")
    firsts = sketches.groupBy("digest").agg(F.min("id").alias("id"))
    copies = sketches.select("id").join(firsts.select("id"), "id", "left_anti")
    own = sketches.join(firsts.select("id"), "id", "left_semi")
    # A mark counts once for each document, and once more where a window repeats within it.
    marks = own.select("id", F.explode("once").alias("mark"))
    again = own.select(F.explode("twice").alias("mark"))
    shared = marks.select("mark").unionAll(again).groupBy("mark").count().filter("count > 1").select("mark")
    suspects = marks.join(shared, "mark").groupBy("id").agg(F.collect_list("mark").alias("marks"))

    def gather(batches):
        for batch in slices(batches, 2048):
            owners, starts, found = [], [], []
            marked = batch.column("marks")
            for row, text in enumerate(raw_texts(batch, "text")):
                hashes, marks = windows(text.split(), window_words)
                at = np.flatnonzero(np.isin(marks, marked[row].values.to_numpy().view(np.uint64)))
                owners.append(np.full(len(at), row, np.int32))
                starts.append(at)
                found.append(hashes[at])
            owner, start, hashes = np.concatenate(owners), np.concatenate(starts), np.concatenate(found)
            order = pc.rank(batch.column("id"), tiebreaker="dense").to_numpy()[owner].astype(np.int64)
            seen = seen_here(hashes, order, start)
            # What is settled here needs no meeting: a passage in every document would fill one task.
            # Such windows carry a negative start, and keys of this batch's own for small groups of them.
            settled = np.arange(seen.sum()) // 256
            hashes[seen] = (settled.astype(np.uint64) + np.uint64(1)) * (hashes[:1].sum() | np.uint64(1))
            start = np.where(seen, -1 - start, start)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), pa.array(start.astype(np.int32)), pa.array(hashes.view(np.int64))],
                ["id", "start", "hash"],
            )

    candidates = docs.join(suspects, "id").mapInArrow(gather, f"id {kind}, start int, hash bigint")
    place = F.when(F.col("start") >= 0, F.struct("id", "start"))
    first = F.min(place).over(Window.partitionBy("hash"))
    seen = (
        candidates.withColumn("first", first)
        .filter((F.col("start") < 0) | (place != F.col("first")))
        .withColumn("start", F.when(F.col("start") < 0, -1 - F.col("start")).otherwise(F.col("start")))
    )
    return seen.groupBy("id").agg(F.collect_list("start").alias("starts")), copies


def covered(starts: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which of ``words`` words lie in a window starting at one of ``starts``."""
    edges = np.zeros(words + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def without_repeats(
    docs: DataFrame, window_words: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, n_words, n_removed, removed, kept`` for every row of ``docs``.

    Words are what ASCII white space separates.  Every word covered by a
    window of ``window_words`` words that also starts earlier (at a smaller
    id, or before in the same text) is removed; ``removed`` lists the maximal
    intervals as ``start, end`` in words, end exclusive, and ``kept`` is the
    rest joined by single spaces.  A NULL text has no words.  Ids are meant to
    be unique: rows that share an id are read as one place, so a repeated row keeps its
    text, and so does a row with a NULL id.  Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    named = rows.filter("id IS NOT NULL")
    starts, copies = repeated_windows(named, window_words)
    known = starts.unionByName(copies.distinct().withColumn("starts", F.lit(None).cast("array<int>"))).withColumn("seen", F.lit(True))
    kind = rows.schema["id"].dataType.simpleString()

    def remove(batches):
        for batch in slices(batches):
            out = []
            for text, at, seen in zip(raw_texts(batch, "text"), batch.column("starts"), batch.column("seen").to_pylist(), strict=False):
                words = text.split()
                n = len(words)
                gone = np.zeros(n, bool)
                if seen and not at.is_valid:
                    gone[:] = n >= window_words
                elif seen:
                    gone = covered(at.values.to_numpy(), window_words, n)
                bounds = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                kept = words if not len(bounds) else [words[i] for i in np.flatnonzero(~gone)]
                out.append((n, int(gone.sum()), [{"start": a, "end": b} for a, b in bounds.reshape(-1, 2).tolist()], b" ".join(kept)))
            n, removed, spans, kept = zip(*out, strict=False)
            spans = pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), spans, pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "removed", "kept"],
            )

    schema = f"id {kind}, n_words bigint, n_removed bigint, removed array<struct<start:int,end:int>>, kept string"
    nameless = rows.filter("id IS NULL").select("*", F.lit(None).cast("array<int>").alias("starts"), F.lit(False).alias("seen"))
    judged = named.join(known, "id", "left").unionByName(nameless)
    return judged.mapInArrow(remove, schema).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words, removed words and a digest of the kept text for every document under ``base_dir``."""
    cleaned = without_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
