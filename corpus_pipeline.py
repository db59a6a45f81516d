"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written before the next begins, so a run that loses executors repeats one stage at most.
Run it from Python with ``run(spark, folder)``, where the folder holds the
tables ``documents`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan.llm.decontamination import uncontaminated
from shelfscan.llm.quality import good_documents
from shelfscan.llm.secret_scan import redacted
from shelfscan.llm.simhash import without_near_duplicates
from shelfscan.llm.tables import stored
from shelfscan.llm.tokens import default_rank_path, encoded


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    return uncontaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder."""
    return redacted(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each text, and the bytes that they decode to."""
    return encoded(docs, default_rank_path())


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``; returns ``doc_id, tokens, decoded``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
