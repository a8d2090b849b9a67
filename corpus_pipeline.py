"""From raw documents to piece ids: filter, de-duplicate, decontaminate, mask, encode.

Every stage takes what the one before it kept and is written as Parquet before the next
one starts, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import decontamination, pieces, secrets, simhash, toxicity
from kestrel.sources.tables import table_path
from kestrel.workspace import output_path, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model finds harmless."""
    return toxicity.drop_toxic(docs, spark.read.parquet(table_path(base_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with live-looking credentials replaced in their texts."""
    return secrets.mask_live_secrets(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of every document, its next best splits, and whether the ids restore the text."""
    return pieces.segment_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base_dir``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, base_dir), output_path(spark, "corpus", name))
    return docs
