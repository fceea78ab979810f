"""Profiles that add up: one small summary per batch and column, merged without the rows.

Distinct values are estimated by HyperLogLog sketches, quantiles by KLL
sketches. With the sizes below, the standard error of a distinct count is 0.8%
and a quantile's rank is off by less than 0.3%.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strikemart.operators.profiling import value_text
from strikemart.sources import storage

DISTINCT_BITS = 14
QUANTILE_SIZE = 2000
ALL_BATCHES = "ALL"
# Spark sorts all values of a task that meets more than 128 groups with sketches.
COLUMNS_TOGETHER = 10
PROFILE_SCHEMA = "column_name string, row_count long, null_count long, distinct_values binary, numbers binary, batch_id string"


def _value(field: T.StructField) -> Column:
    """A column's value as text for distinct counts and, if it is a number, as a double for quantiles."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.DoubleType):
        c = c + F.lit(0.0)  # -0.0 becomes 0.0, which it equals
    number = c.cast("double") if isinstance(field.dataType, T.NumericType) else F.lit(None).cast("double")
    # Sketches skip empty texts, so each text gets a first character.
    text = F.concat(F.lit("="), value_text(c, field.dataType))
    return F.struct(F.lit(field.name).alias("column_name"), text.alias("text"), F.when(~F.isnan(number), number).alias("number"))


def profile_batches(rows: DataFrame) -> DataFrame:
    """One stored profile per batch_id and column of `rows`, in the columns of PROFILE_SCHEMA.

    A few columns are read at a time, so that a task holds few sketches at once.
    """
    fields = rows.schema.fields
    parts = [fields[i : i + COLUMNS_TOGETHER] for i in range(0, len(fields), COLUMNS_TOGETHER)]
    return reduce(DataFrame.unionByName, [_profile_columns(rows, part) for part in parts])


def _profile_columns(rows: DataFrame, fields: list[T.StructField]) -> DataFrame:
    values = rows.select("batch_id", F.inline(F.array(*[_value(f) for f in fields])))
    return values.groupBy("batch_id", "column_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("text").isNull()).alias("null_count"),
        F.hll_sketch_agg("text", DISTINCT_BITS).alias("distinct_values"),
        F.kll_sketch_agg_double("number", QUANTILE_SIZE).alias("numbers"),
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """The profiles of all batches together, made from the stored ones alone."""
    merged = profiles.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.hll_union_agg("distinct_values").alias("distinct_values"),
        F.kll_merge_agg_double("numbers", QUANTILE_SIZE).alias("numbers"),
    )
    return merged.withColumn("batch_id", F.lit(ALL_BATCHES))


def read_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles as figures: row_count, null_count, approx_distinct, and median and p95 of columns with numbers."""
    quantile = lambda q: F.when(F.kll_sketch_get_n_double("numbers") > 0, F.kll_sketch_get_quantile_double("numbers", F.lit(q)))
    return profiles.select(
        "batch_id", "column_name", "row_count", "null_count",
        F.hll_sketch_estimate("distinct_values").cast("double").alias("approx_distinct"),
        quantile(0.5).alias("median"), quantile(0.95).alias("p95"),
    )


def store_new_profiles(rows: DataFrame, path: str) -> DataFrame:
    """Profile the batches that `path` has no profiles of; returns all stored profiles.

    Only new batches are read beyond their batch_id. Profiles are kept in one
    partition per batch, which a repeated or interrupted run replaces whole.
    """
    spark = rows.sparkSession
    schema = T.StructType.fromDDL(PROFILE_SCHEMA)
    stored = storage.create_table_if_absent(spark, path, schema, ["batch_id"])
    new = rows.select("batch_id").distinct().join(stored.select("batch_id").distinct(), "batch_id", "left_anti")
    ids = [row.batch_id for row in new.collect()]
    if ids:
        profiles = profile_batches(rows.where(F.col("batch_id").isin(ids)))
        profiles.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
    return storage.read_batches(spark, path, schema)
