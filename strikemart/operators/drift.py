"""How far each batch departs from all batches before it, column by column.

Rows are first added up to one count per batch, column and value. Everything
after that works on those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _value(field: T.StructField) -> Column:
    """A column's value in a form that all columns share, ordered as the value is; null for null and NaN."""
    kinds = {"text": T.StringType, "whole": T.LongType, "fraction": T.DoubleType}
    c = F.col(field.name)
    parts = [(c if isinstance(field.dataType, kind) else F.lit(None)).cast(kind()).alias(name) for name, kind in kinds.items()]
    missing = F.isnan(c) if isinstance(field.dataType, T.DoubleType) else F.lit(False)
    return F.struct(F.lit(field.name).alias("column_name"), F.when(c.isNotNull() & ~missing, F.struct(*parts)).alias("value"))


def _text_distance(counts: DataFrame) -> DataFrame:
    """Half the summed differences of the values' shares: 1 less what both sides have in common.

    Only values of the batch itself can be in common, so no batch needs a row
    for the values that it lacks.
    """
    before = Window.partitionBy("column_name", "value").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    shared = counts.withColumn("_earlier", F.coalesce(F.sum("n").over(before), F.lit(0))).where("earlier_present > 0")
    common = F.least(F.col("n") / F.col("present"), F.col("_earlier") / F.col("earlier_present"))
    return shared.groupBy("batch_id", "column_name").agg((1 - F.sum(common)).alias("distance"))


def _number_distance(counts: DataFrame, batches: int) -> DataFrame:
    """The largest difference between the two sides' shares of values up to any number.

    It occurs at a value of the batch or just below one. The earlier rows up to a
    value are summed over blocks of 1, 2, 4, ... batches: the batches before
    number 6 are a block of four and a block of two. So each count takes part in
    a few running sums, however many batches follow.
    """
    levels = range(max(batches - 1, 1).bit_length())
    number = lambda level: F.shiftright("rank", level)
    odd = lambda level: number(level).bitwiseAND(F.lit(1)) == 1
    block = lambda level, at: F.struct(F.lit(level).alias("level"), at.alias("at"))
    blocks = lambda found: F.explode(F.array_compact(F.array(*found))).alias("block")
    given = counts.select("column_name", "value", "n", blocks([F.when(~odd(i), block(i, number(i))) for i in levels]))
    given = given.groupBy("column_name", "value", "block").agg(F.sum("n").alias("n"), F.lit(None).cast("string").alias("batch_id"))
    asked = counts.select("column_name", "value", "batch_id", F.lit(0).alias("n"), blocks([F.when(odd(i), block(i, number(i) - 1)) for i in levels]))
    in_block = Window.partitionBy("column_name", "block")
    up_to, at = F.sum("n").over(in_block.orderBy("value")), F.sum("n").over(Window.partitionBy("column_name", "block", "value"))
    sums = given.unionByName(asked).select("*", up_to.alias("_up_to"), at.alias("_at")).where("batch_id IS NOT NULL")
    earlier = sums.groupBy("batch_id", "column_name", "value").agg(F.sum("_up_to").alias("earlier"), F.sum("_at").alias("earlier_at"))
    own = F.sum("n").over(Window.partitionBy("batch_id", "column_name").orderBy("value"))
    both = counts.withColumn("own", own).where("earlier_present > 0").join(earlier, ["batch_id", "column_name", "value"])
    apart = lambda mine, theirs: F.abs(mine / F.col("present") - theirs / F.col("earlier_present"))
    at_value = apart(F.col("own"), F.col("earlier"))
    below = apart(F.col("own") - F.col("n"), F.col("earlier") - F.col("earlier_at"))
    return both.groupBy("batch_id", "column_name").agg(F.max(F.greatest(at_value, below)).alias("distance"))


def value_counts_by_batch(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per batch_id, column_name and value; the value is null for null and NaN."""
    values = [_value(f) for f in rows.schema.fields if f.name in columns]
    return rows.select("batch_id", F.inline(F.array(*values))).groupBy("batch_id", "column_name", "value").agg(F.count("*").alias("n"))


def batch_drift(counts: DataFrame) -> DataFrame:
    """Each batch but the first against all before it: null_share, earlier_null_share and distance per column.

    `counts` comes from `value_counts_by_batch`. The distance is 0 for equal
    distributions and 1 for disjoint ones, null if a side has no values.
    """
    present = F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0))
    in_order = Window.partitionBy("column_name").orderBy("batch_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy("batch_id", "column_name").agg(F.sum("n").alias("rows"), present.alias("present")).select(
        "*",
        (F.row_number().over(in_order) - 1).alias("rank"),
        F.sum("rows").over(before).alias("earlier_rows"),
        F.sum("present").over(before).alias("earlier_present"),
    )
    batches = (totals.agg(F.max("rank")).first()[0] or 0) + 1
    valued = counts.where("value IS NOT NULL").join(totals, ["batch_id", "column_name"])
    is_text = F.col("value.text").isNotNull()
    distances = _text_distance(valued.where(is_text)).unionByName(_number_distance(valued.where(~is_text), batches))
    return totals.where("rank > 0").join(distances, ["batch_id", "column_name"], "left").select(
        "batch_id", "column_name",
        (1 - F.col("present") / F.col("rows")).alias("null_share"),
        (1 - F.col("earlier_present") / F.col("earlier_rows")).alias("earlier_null_share"),
        F.round("distance", 6).alias("distance"),
    )
