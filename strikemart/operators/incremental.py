"""Incremental loading: new rows, new dimension members and new facts of a batch.

Novelty is always a left anti-join against what is already loaded; old
members and facts are never updated or deleted, and the first load of a
record wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strikemart import model
from strikemart.functions.keys import date_parts_complete, required_date, safe_date
from strikemart.functions.text import plain_decimal
from strikemart.operators.dimensions import date_attributes


def anti_join_new_rows(rows: DataFrame, seen: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is absent from `seen` (a NOT EXISTS written as a left anti-join).

    Keys are compared null-safely, so a null key only matches a null key.
    """
    s = seen.select(*[F.col(k).alias(f"_seen_{k}") for k in keys])
    cond = [rows[k].eqNullSafe(s[f"_seen_{k}"]) for k in keys]
    return rows.join(s, cond, "left_anti")


def new_record_rows(staged_batch: DataFrame, earlier_raw: DataFrame) -> DataFrame:
    """(record_id, batch_id) of a batch's staged rows whose record id no earlier raw row carries.

    Rows with a null record id are dropped; repeats inside the batch are kept.
    """
    rows = staged_batch.where(F.col("record_id").isNotNull()).select("record_id", "batch_id")
    seen = earlier_raw.where(F.col("record_id").isNotNull()).select("record_id")
    return rows.join(seen, "record_id", "left_anti").select("record_id", "batch_id")


def new_members(batch_members: DataFrame, existing: DataFrame, attributes: list[str]) -> DataFrame:
    """Distinct attribute tuples of the batch that equal no existing member (null equals null)."""
    members = batch_members.select(*attributes).distinct()
    return anti_join_new_rows(members, existing.select(*attributes), attributes)


def dim_append_new(staged_batch: DataFrame, existing_dim: DataFrame, spec: model.DimensionSpec) -> DataFrame:
    """The batch's members of a dimension that the accumulated dimension does not hold yet."""
    attrs = list(spec.attributes)
    rows = staged_batch.where(F.col(attrs[0]).isNotNull())
    return new_members(rows, existing_dim, attrs)


def dim_append_by_subkey(
    staged_batch: DataFrame, existing_dim: DataFrame, spec: model.DimensionSpec, match_on: list[str]
) -> DataFrame:
    """The batch's distinct member tuples whose `match_on` columns match no existing member.

    A known value of the sub-key with other attributes changed adds nothing.
    """
    attrs = list(spec.attributes)
    members = staged_batch.where(F.col(attrs[0]).isNotNull()).select(*attrs).distinct()
    return anti_join_new_rows(members, existing_dim.select(*match_on).distinct(), match_on)


def dates_of(staged: DataFrame) -> DataFrame:
    """Distinct dates formed by staged rows with three date parts; an impossible date fails the job."""
    return (
        staged.where(date_parts_complete(*model.DATE_PARTS))
        .select(required_date(*model.DATE_PARTS).alias("full_date"))
        .distinct()
    )


def dim_date_append_new(staged_batch: DataFrame, existing_dates: DataFrame, sunday: int = 0) -> DataFrame:
    """New observed dates of a batch with calendar attributes; by default Sunday is 0."""
    new = anti_join_new_rows(dates_of(staged_batch), existing_dates.select("full_date"), ["full_date"])
    fd = F.col("full_date")
    return new.select(fd, *date_attributes(fd, sunday))


def fact_append_new(candidates: DataFrame, existing_fact: DataFrame, key: str = "record_id") -> DataFrame:
    """Candidate facts whose record id the fact does not hold yet (later corrections are ignored)."""
    return candidates.join(existing_fact.select(key), key, "left_anti").select(*candidates.columns)


def ignored_corrections(staged: DataFrame) -> DataFrame:
    """What later batches change in incidents whose first load became the fact.

    `staged` holds the rows of passing batches, in which a record id occurs
    once. The loaded row of an incident is the first one with a valid date;
    each later row is compared with it, column by column. One shuffle on the
    record id, in which every row is held once: rows with a valid date come
    first, so a window finds the loaded row at the top. Returns record_id,
    batch_id, column_name, loaded_batch_id, loaded_value, resent_value.
    """
    compared = [c for c in staged.columns if c not in ("record_id", "batch_id")]
    dated = safe_date(*model.DATE_PARTS).isNotNull().alias("dated")
    sent = staged.select("record_id", "batch_id", dated, F.struct("batch_id", *compared).alias("sent"))
    top = Window.partitionBy("record_id").orderBy(F.desc("dated"), "batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    resent = sent.select("*", F.first("sent").over(top).alias("loaded"), F.first("dated").over(top).alias("any_dated"))
    resent = resent.where("any_dated AND batch_id > loaded.batch_id")
    types = dict(staged.dtypes)

    def change(c: str) -> F.Column:
        old, new = (plain_decimal(v) if types[c] == "double" else v.cast("string") for v in (F.col(f"loaded.{c}"), F.col(f"sent.{c}")))
        values = F.struct(F.lit(c).alias("column_name"), old.alias("loaded_value"), new.alias("resent_value"))
        return F.when(~F.col(f"sent.{c}").eqNullSafe(F.col(f"loaded.{c}")), values)

    rows = resent.select("record_id", "batch_id", F.col("loaded.batch_id").alias("loaded_batch_id"), F.explode(F.array_compact(F.array(*map(change, compared)))).alias("change"))
    return rows.select("record_id", "batch_id", "change.column_name", "loaded_batch_id", "change.loaded_value", "change.resent_value")
