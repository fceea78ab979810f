"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(divisor: int, remainder: int) -> Column:
    """Whether a document is kept out of learning: crc32 of its doc_id as text leaves `remainder`."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == remainder, F.lit(False))


def per_class(labelled: DataFrame, label: str, rows: int) -> DataFrame:
    """About `rows` rows of every class (all, if it has fewer), chosen by a hash of doc_id.

    Rows without label or doc_id are left out. Classes are counted first, so a
    rare class is never thinned out by a frequent one.
    """
    known = labelled.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    sizes = known.groupBy(F.col(label).alias("__class")).agg(F.count("*").alias("__n"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    return known.join(sizes, F.col(label) == F.col("__class")).where(share < rows / F.col("__n")).drop("__class", "__n")


def with_texts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents of a bounded sample, with its columns added.

    `chosen` comes from `per_class` and has at most a few ten thousand short
    rows, so it is sent to every task and no text is moved.
    """
    picked = chosen.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "__id")
    return docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("__id")).drop("__id")
