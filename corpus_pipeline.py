"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads all that the stage before it kept and is written as Parquet
before the next one starts, so a lost executor never costs more than one stage.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strikemart.llm import exact_duplicates, near_duplicates, packing, quality, secrets
from strikemart.llm.texts import documents, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of low quality; the classifier learns from the labels table."""
    return quality.drop_low_quality(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of equal documents."""
    return exact_duplicates.drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps all documents and blanks out their secrets."""
    return secrets.redact(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences, with the vocabulary in $TOKENIZER_DIR."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near-duplicates", dissimilar_documents),
    ("secrets", documents_without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
