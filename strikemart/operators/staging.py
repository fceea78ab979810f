"""Staging: rename and clean raw report rows, one batch or all of them.

Staging is a single projection (plus an optional batch filter that reaches
the Parquet scan), so it never shuffles. It keeps one row per raw row: no
deduplication, and numeric nulls stay null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikemart import model
from strikemart.functions.text import CLEANERS, trim_ws


def batch_filter(df: DataFrame, batch_id: str | Column) -> DataFrame:
    """Rows of one batch."""
    return df.where(F.col("batch_id") == (batch_id if isinstance(batch_id, Column) else F.lit(batch_id)))


def _raw_name(staged_name: str) -> str:
    return {v: k for k, v in model.STAGING_RENAMES.items()}.get(staged_name, staged_name)


def clean_columns(raw: DataFrame, staged_names: Iterable[str]) -> DataFrame:
    """Only the listed staging columns of every raw row, cleaned.

    Two projections: the first trims each cleaned text value once, the second
    applies the column's rule to the trimmed value. Catalyst keeps them apart
    (it does not inline an expensive expression that is used more than once),
    so no value is trimmed twice however the rule branches.
    """
    names = list(staged_names)
    trimmed = raw.select(
        *[
            (trim_ws(_raw_name(n)) if n in model.STAGING_RULES else F.col(_raw_name(n))).alias(n)
            for n in names
        ]
    )
    return trimmed.select(
        *[
            (CLEANERS[model.STAGING_RULES[n]](F.col(n), trimmed=True) if n in model.STAGING_RULES else F.col(n)).alias(n)
            for n in names
        ]
    )


def stage_incidents(raw: DataFrame, batch_id: str | Column | None = None) -> DataFrame:
    """The staged view: 66 renamed and cleaned columns plus batch_id, one row per raw row.

    With a batch id only that batch is staged; without one every batch is.
    """
    if batch_id is not None:
        raw = batch_filter(raw, batch_id)
    return clean_columns(raw, model.STAGED_COLUMNS)


def publish_staged_view(raw: DataFrame, view_name: str, batch_id: str | None = None) -> DataFrame:
    """Publish the staged rows (of one batch, or all) as a temporary view for SQL users."""
    staged = stage_incidents(raw, batch_id)
    staged.createOrReplaceTempView(view_name)
    return staged
