"""Profiles of a table: summary, null counts, value counts, distinct values and cardinalities.

Each profile is one distributed job over all columns at once, never a job per
column: per-column counts are columns of a single aggregate, and value-level
profiles unpivot every row into (column_name, value) pairs that are
partially aggregated on each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns with fewer distinct values than this get their values listed.
LISTED_VALUES_BELOW = 10


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text: integers in decimal, doubles in Spark's shortest form ('300.0'),
    timestamps as 'yyyy-MM-dd HH:mm:ss.SSSSSS' in UTC whatever the session time zone, text unchanged."""
    if isinstance(dtype, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def _fields(df: DataFrame, columns: list[str] | None) -> list[T.StructField]:
    by_name = {f.name: f for f in df.schema.fields}
    return [by_name[c] for c in (columns or df.columns)]


def _unpivot_text(df: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """(column_name, value) for every row and listed column; nulls stay as null values."""
    pairs = F.array(
        *[F.struct(F.lit(f.name).alias("column_name"), value_text(F.col(f.name), f.dataType).alias("value"))
          for f in fields]
    )
    return df.select(F.inline(pairs))


def _unpivot_counts(row: DataFrame, names: list[str], prefix: str, out: str) -> DataFrame:
    """Reshape one wide row of per-column counts into (position, column_name, out)."""
    entries = F.array(
        *[
            F.struct(F.lit(i + 1).cast("long").alias("position"), F.lit(n).alias("column_name"),
                     F.col(f"{prefix}{i}").alias(out))
            for i, n in enumerate(names)
        ]
    )
    return row.select("*", F.inline(entries))


def table_summary(df: DataFrame) -> DataFrame:
    """Per column: position, column_name, data_type, non_null_count and the table's row_count."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    types = {f.name: f.dataType.simpleString() for f in fields}
    type_map = F.create_map(*[x for n in types for x in (F.lit(n), F.lit(types[n]))])
    return (
        _unpivot_counts(counts, [f.name for f in fields], "_nn", "non_null_count")
        .select(
            "position",
            "column_name",
            type_map[F.col("column_name")].alias("data_type"),
            F.col("non_null_count").cast("long"),
            F.col("row_count").cast("long"),
        )
        .orderBy("position")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: null_count (NaN counts as missing in floating columns) and null_pct (0-100), most first."""
    fields = df.schema.fields

    def missing(f: T.StructField) -> Column:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing(f)).alias(f"_nc{i}") for i, f in enumerate(fields)],
    )
    return (
        _unpivot_counts(counts, [f.name for f in fields], "_nc", "null_count")
        .select(
            "column_name",
            F.col("null_count").cast("long"),
            F.coalesce(F.try_divide(F.col("null_count") * F.lit(100.0), F.col("_rows")), F.lit(0.0)).alias("null_pct"),
            "position",
        )
        .orderBy(F.desc("null_count"), F.asc("position"))
        .drop("position")
    )


def rows_with_null(df: DataFrame, column: str) -> DataFrame:
    """Rows in which the column is missing."""
    return df.where(F.col(column).isNull())


def preview(df: DataFrame, order_by: list[str], n: int = 5, columns: list[str] | None = None) -> DataFrame:
    """The first n rows in a stated order (Spark rows have no order of their own)."""
    return df.select(*(columns or df.columns)).orderBy(*order_by).limit(n)


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per listed column and non-null value (as stored): its row count, most frequent first."""
    pairs = _unpivot_text(df, _fields(df, columns)).where(F.col("value").isNotNull())
    return (
        pairs.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("column_name", F.desc("row_count"), "value")
    )


def distinct_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column, every distinct value as text, null included as one value."""
    return _unpivot_text(df, _fields(df, columns)).distinct()


def cardinality_profile(df: DataFrame, below: int = LISTED_VALUES_BELOW) -> DataFrame:
    """Per column: data_type, exact distinct count (null counts as a value) and, for columns
    with fewer than `below` distinct values, those non-null values quoted, sorted and joined.

    Distinct (column, value) pairs are counted per column; only pairs of
    columns under the threshold are collected, so no group ever gathers more
    than `below` values.
    """
    fields = df.schema.fields
    pairs = distinct_values(df)
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("unique_count"))
    small = counts.where(F.col("unique_count") < below).select("column_name")
    listed = (
        pairs.where(F.col("value").isNotNull())
        .join(F.broadcast(small), "column_name", "left_semi")
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list("value")).alias("_values"))
        .select(
            "column_name",
            F.array_join(F.transform("_values", lambda v: F.concat(F.lit("'"), v, F.lit("'"))), ", ").alias(
                "values_text"
            ),
        )
    )
    layout = df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position long, column_name string, data_type string",
    )
    return (
        layout.join(counts, "column_name", "left")
        .join(listed, "column_name", "left")
        .select(
            "column_name",
            "data_type",
            F.coalesce(F.col("unique_count"), F.lit(0)).cast("long").alias("unique_count"),
            F.coalesce(F.col("values_text"), F.lit("")).alias("values_text"),
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


def approx_cardinality_profile(df: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Per column: an estimate of the number of distinct non-null values.

    Rows are unpivoted to (column_name, value as text) and each column's
    values feed one HyperLogLog++ sketch (relative standard deviation
    `rsd`); partial aggregation keeps one small sketch per column and task.
    Text rendering is one-to-one within a column, so distinct texts are
    distinct stored values. Counts below 100 are promised to be exact:
    columns estimated below `exact_below`, far enough above that for any error
    of the estimate, are counted again exactly.
    """
    fields = df.schema.fields
    pairs = _unpivot_text(df, fields).where(F.col("value").isNotNull())
    est = {
        r["column_name"]: r["approx"]
        for r in pairs.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("approx")).collect()
    }
    low = [f for f in fields if est.get(f.name, 0) < exact_below]
    exact = {}
    if low:
        low_pairs = _unpivot_text(df.select(*[f.name for f in low]), low).where(F.col("value").isNotNull())
        for r in low_pairs.groupBy("column_name").agg(F.count_distinct("value").alias("n")).collect():
            exact[r["column_name"]] = r["n"]
    rows = [
        (i + 1, f.name, float(exact.get(f.name, est.get(f.name, 0)))) for i, f in enumerate(fields)
    ]
    return df.sparkSession.createDataFrame(
        rows, "position long, column_name string, approx_distinct double"
    ).orderBy("position").drop("position")
