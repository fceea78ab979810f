"""Reading the stored tables: raw reports, batch log, landing listing and report requests.

Tables are Parquet datasets named `<folder>/<table>.parquet`. Readers select
columns in the declared order and types, so downstream operators see one
schema whatever the writer inferred, and Catalyst can prune every column a
query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strikemart import model
from strikemart.session import read_small_parts, shuffle_small_parts, split_long_methods

RAW_TABLE = "strike_reports"
BATCH_LOG_TABLE = "batch_log"
LANDED_FILES_TABLE = "landed_files"
LANDED_LINES_TABLE = "landed_lines"
REPORT_REQUESTS_TABLE = "report_requests"


def table_path(folder: str, table: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of `schema`, in its order and types; a missing column becomes a typed null."""
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the folder as it is stored."""
    return spark.read.parquet(table_path(folder, table))


def read_raw_reports(spark: SparkSession, *paths: str) -> DataFrame:
    """The raw report table (66 report columns and 3 lineage columns) from one or more Parquet paths.

    Several paths form one table, e.g. the base table and batches appended
    later in another folder.
    """
    split_long_methods(spark)
    read_small_parts(spark)
    shuffle_small_parts(spark)
    frames = [conform(spark.read.parquet(p), model.RAW_SCHEMA) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def raw_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The raw report table of a folder of tables."""
    return read_raw_reports(spark, table_path(folder, RAW_TABLE))


def batch_log(spark: SparkSession, folder: str) -> DataFrame:
    """The batch status event log of a folder of tables."""
    return conform(read_table(spark, folder, BATCH_LOG_TABLE), model.BATCH_LOG_SCHEMA)


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The listing of the landing folder: path, file_name, modified_at, size_bytes, is_directory."""
    return read_table(spark, folder, LANDED_FILES_TABLE)


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of landed files that are not loaded yet: path, line_no, line."""
    return read_table(spark, folder, LANDED_LINES_TABLE)


def report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Queued dashboard report requests."""
    return read_table(spark, folder, REPORT_REQUESTS_TABLE)


def greatest_batch_id(raw: DataFrame) -> str:
    """The newest batch id of a raw table (one small aggregate; batch ids sort by load time)."""
    row = raw.agg(F.max("batch_id").alias("b")).first()
    if row is None or row["b"] is None:
        raise ValueError("the raw table holds no batch")
    return row["b"]
