"""Corpus jobs over a folder of tables, each taking (spark, folder) and returning a DataFrame."""

from __future__ import annotations

import os
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strikemart.llm import bpe, exact_duplicates, fingerprints, languages, near_duplicates, packing, pieces, quality, secrets, toxicity
from strikemart.llm.texts import documents


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def _vocabulary(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def tokenizer_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes and decodes every document with the multilingual vocabulary in `tokenizers` (default: $TOKENIZER_DIR)."""
    return bpe.round_trip(documents(spark, folder), _vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers))


def piece_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes and decodes every document with the SentencePiece vocabulary in `tokenizers` (default: $TOKENIZER_DIR)."""
    return pieces.round_trip(documents(spark, folder), _vocabulary("piece_bpe_32k.model", tokenizers))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.edit_robustness(documents(spark, folder))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal apart from the case of A to Z, and which one of them stays."""
    return exact_duplicates.exact_duplicates(documents(spark, folder))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with a new ledger."""
    return secrets.secret_report(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = documents(spark, folder)
    return languages.identify(docs, languages.learn(docs))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences with the vocabulary in `tokenizers` (default: $TOKENIZER_DIR).

    In place of its ids, each piece has ids_crc32, the checksum of them as little-endian 32-bit numbers.
    """

    def checksums(ids):
        ends, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<i4", copy=False)
        return pa.array([crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    return packing.pack(documents(spark, folder), _vocabulary("byte_bpe_50k.json", tokenizers), column="ids_crc32 long", of_ids=checksums)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs = documents(spark, folder)
    return quality.score(docs, quality.learn(docs, _labels(spark, folder)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = documents(spark, folder)
    return toxicity.score(docs, toxicity.learn(docs, _labels(spark, folder)))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates.near_duplicates(documents(spark, folder))
