"""Byte-level BPE encoding and decoding with a local rank file.

A long text is cut before the BPE library sees it, at places where the split
pattern always starts a new piece whatever stands around: a single space
between two visible characters.  The pieces, and so the ids, are those of the
whole text, while memory per call stays bounded.  A very long run of white
space, which the split pattern can't take, is one piece by itself.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.tables import slices

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# How the rank file's vocabulary splits text into pieces before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters given to the encoder at once, where the text has a safe boundary.
PART_CHARS = 50_000
SAFE_BOUNDARY = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
# White space as the split pattern has it: four control characters don't count.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content; each task builds it once."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def parts(text: str, size: int = PART_CHARS):
    """``text`` in parts of about ``size`` characters, cut only at safe boundaries."""
    start = 0
    while len(text) - start > size and (cut := SAFE_BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text, special tokens read as ordinary text."""
    if len(text) <= PART_CHARS:
        return encoder.encode_ordinary(text)
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        # The last white space before a word belongs to what follows.
        end = run.end() - (run.end() < len(text))
        ids += [i for part in parts(text[start : run.start()]) for i in encoder.encode_ordinary(part)]
        ids += encoder._encode_single_piece(text[run.start() : end])
        start = end
    return ids + [i for part in parts(text[start:]) for i in encoder.encode_ordinary(part)]


def encoded(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, tokens, decoded`` for every row: the ids as an int array and the bytes they decode to.

    A NULL or empty text has no tokens.  Other columns of ``docs`` are ignored.
    The rank file is read here and travels with the job, so executors need no copy.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def encode_batches(batches):
        encoder = encoding(ranks.value)
        for batch in slices(batches):
            ids = [np.array(encode(encoder, t), np.int32) for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            texts = pa.array([encoder.decode_bytes(x.tolist()) for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), tokens, texts], ["id", "tokens", "decoded"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, tokens array<int>, decoded binary"
    return rows.mapInArrow(encode_batches, schema).withColumnRenamed("id", id_col)


def default_rank_path() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number of tokens and SHA-256 of the ids (little-endian, 32 bits each) and of the decoded bytes."""

    def digest(batches):
        for batch in slices(batches):
            column = batch.column("tokens")
            ids, ends = np.asarray(column.flatten(), np.dtype("<u4")), np.cumsum([0, *column.value_lengths().to_pylist()])
            shas = [hashlib.sha256(ids[a:b].tobytes()).hexdigest() for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(ends)), pa.array(shas), batch.column("decoded_sha256")],
                [id_col, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = tokens.select(F.col(id_col).alias("id"), "tokens", F.sha2("decoded", 256).alias("decoded_sha256"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"`{id_col}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and decoded bytes of every document under ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return token_digests(encoded(docs, default_rank_path()))
