"""Sinks: replacing, appending and partition-wise writing of Parquet tables.

Tables are Parquet folders. A full replace first materialises the new rows
(a reliable checkpoint in the shared checkpoint folder), so a failing build
raises before the old table is touched; only then is the table overwritten.
Large tables are written once, into a new version of their folder, which
becomes the current one when it is complete.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikemart.session import checkpoint_root, new_work_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute the rows now and cut their lineage (a reliable checkpoint, never a local one)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df: DataFrame) -> DataFrame:
    """Compute the rows now, like `materialize`, but keep them as a Parquet table of this run.

    For many rows: they take a fraction of a checkpoint's room, later steps read
    only the columns they need, and Spark knows the table's size when it chooses
    a join.
    """
    path = new_work_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table is stored at `path`."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at `path` with the rows of `df`; on a build failure the old table stays.

    Returns the stored table read back.
    """
    rows = materialize(df)
    rows.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(rows.schema).parquet(path)


def new_version(folder: str) -> str:
    """A fresh subfolder for the next version of the tables kept in `folder`."""
    return f"{folder.rstrip('/')}/version-{uuid.uuid4().hex[:12]}"


def publish_version(spark: SparkSession, folder: str, version: str) -> None:
    """Make a completely written version the current one; older versions stay readable until their owner deletes them."""
    path = f"{folder.rstrip('/')}/versions"
    last = spark.read.parquet(path).agg(F.max("number")).first()[0] if table_exists(spark, path) else 0
    append_rows(spark.createDataFrame([(last + 1, version.rsplit("/", 1)[1])], "number long, name string").coalesce(1), path)


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The subfolder of the current version of the tables in `folder`; None before the first one is published."""
    path = f"{folder.rstrip('/')}/versions"
    if not table_exists(spark, path):
        return None
    return f"{folder.rstrip('/')}/{spark.read.parquet(path).agg(F.max_by('name', 'number')).first()[0]}"


def create_table_if_absent(spark: SparkSession, path: str, schema, partition_by: list[str] | None = None) -> DataFrame:
    """An empty table with the declared schema, created only when nothing is stored at `path` yet."""
    w = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.schema(schema).parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a table without touching existing ones."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace one partition (column=value) of a table; other partitions are untouched.

    The rows are written straight into the partition folder, which clears it
    even when there are no new rows (a dynamic overwrite would leave old rows).
    """
    rows = materialize(df.drop(column))
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def partitioned_clustered_write(
    df: DataFrame,
    path: str,
    partition_column: str,
    partition_expr,
    cluster_by: list[str],
    num_partitions: int | None = None,
) -> None:
    """Write rows partitioned by a derived column and sorted by cluster keys inside each file.

    Range partitioning on (partition column, cluster keys) gives every task a
    contiguous key range: each task writes few files, a hot partition value is
    spread over several tasks instead of one, and Parquet min/max statistics
    of the cluster keys let readers skip row groups.
    """
    keyed = df.withColumn(partition_column, partition_expr)
    order = [partition_column, *cluster_by]
    if num_partitions:
        keyed = keyed.repartitionByRange(num_partitions, *order)
    else:
        keyed = keyed.repartitionByRange(*order)
    keyed.sortWithinPartitions(*order).write.partitionBy(partition_column).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema, derived: str) -> DataFrame:
    """A partitioned table read back with its declared schema, without its derived partition column.

    `schema` includes the partition column, so an empty table reads back too.
    """
    return spark.read.schema(schema).parquet(path).drop(derived)


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table partitioned by batch_id, read with its declared schema.

    The declared schema keeps the 14-digit batch ids as text (partition
    discovery alone would read them back as integers).
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def batch_row_count(raw: DataFrame) -> DataFrame:
    """Raw rows per batch, repeated rows counted each time."""
    return raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))
