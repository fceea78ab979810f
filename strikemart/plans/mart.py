"""Building the star schema: from one batch (full rebuild) or from all batches (accumulated history)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strikemart import model
from strikemart.operators import dimensions, facts, quality
from strikemart.operators.staging import stage_incidents
from strikemart.sources import storage


@dataclass
class Mart:
    """The fact and the eleven dimensions, keyed by table name."""

    fact: DataFrame
    dims: dict[str, DataFrame]

    def dim(self, name: str) -> DataFrame:
        return self.dims[name]


def loadable_batches(staged: DataFrame) -> DataFrame:
    """The ids of batches that pass all forty rules and hold no impossible date, materialised.

    The verdicts come from one aggregate over all batches; the short list of
    passing ids is checkpointed so later joins read it instead of recomputing.
    """
    return storage.materialize(quality.passing_batches(staged))


def restrict_to_batches(rows: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Rows whose batch is in the (materialised) batch list.

    The list has one short id per load, so it is broadcast. Spark estimates its
    size from the rows that it was computed from, and for a large raw table would
    sort and send all of their columns by batch instead. A raw table partitioned
    by batch_id is also pruned at scan time.
    """
    return rows.join(F.broadcast(batch_ids), "batch_id", "left_semi").select(*rows.columns)


def passing_staged_rows(raw: DataFrame) -> DataFrame:
    """Staged rows of every batch that passes all rules and has no impossible date."""
    staged = stage_incidents(raw)
    return restrict_to_batches(staged, loadable_batches(staged))


def history_fact(staged_ok: DataFrame) -> DataFrame:
    """One fact per record id: its row from the smallest passing batch with a full valid date."""
    return facts.first_version(facts.fact_build(staged_ok, fail_on_impossible_date=False))


def full_history_mart(raw: DataFrame) -> Mart:
    """The accumulated mart over all loaded batches, gated batch by batch; first version wins."""
    staged_ok = passing_staged_rows(raw)
    return Mart(fact=history_fact(staged_ok), dims=dimensions.build_all_dimensions(staged_ok))


def batch_mart(staged_batch: DataFrame) -> Mart:
    """The mart of one batch's staged rows: dimensions of those rows and their facts."""
    return Mart(fact=facts.fact_build(staged_batch), dims=dimensions.build_all_dimensions(staged_batch))


def gated_batch(raw: DataFrame, batch_id: str) -> DataFrame:
    """One batch's staged rows after enforcing the forty rules (raises QualityGateError on failure)."""
    staged = stage_incidents(raw, batch_id)
    quality.enforce_gate(staged)
    return staged


# -- stored marts ------------------------------------------------------------------------

FACT_TABLE = "fact_wildlife_strike"
FACT_PARTITION_COLUMN = "incident_year"
FACT_CLUSTER_KEYS = ["airport_id", "operator_id", "species_id"]


def fact_storage_schema(fact_schema: T.StructType) -> T.StructType:
    """The stored fact's schema: the fact columns plus the derived year partition column."""
    return T.StructType(fact_schema.fields + [T.StructField(FACT_PARTITION_COLUMN, T.IntegerType(), True)])


def write_fact(fact: DataFrame, path: str, num_partitions: int | None = None) -> DataFrame:
    """Store the fact partitioned by incident year and clustered by airport, operator and species keys.

    Daily partitions would hold a few dozen rows each, so the year is the
    partition grain; date filters still prune through the year column and the
    row-group statistics of the sorted incident dates. `path` must be new: the
    rows are computed while they are written. Returns the stored rows read
    back, without the derived year column.
    """
    storage.partitioned_clustered_write(
        fact,
        path,
        FACT_PARTITION_COLUMN,
        F.year("incident_date"),
        FACT_CLUSTER_KEYS,
        num_partitions,
    )
    return read_fact(fact.sparkSession, path)


FACT_SCHEMA = T.StructType(
    [T.StructField("incident_date", T.DateType(), True)]
    + [T.StructField(k, T.LongType(), True) for k in model.FACT_KEY_COLUMNS]
    + [T.StructField(n, t, True) for n, t in model.RAW_REPORT_COLUMNS if n in model.FACT_MEASURE_COLUMNS]
    + [T.StructField(n, T.LongType(), True) for n in model.FLAG_COLUMNS]
    + [T.StructField("batch_id", T.StringType(), True)]
)


_RAW_TYPES = {model.STAGING_RENAMES.get(n, n): t for n, t in model.RAW_REPORT_COLUMNS}
DATE_DIMENSION_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("full_date", T.DateType())]
    + [T.StructField(n, T.LongType()) for n in ("year", "month", "day", "day_of_week")]
    + [T.StructField("month_name", T.StringType()), T.StructField("quarter", T.LongType()),
       T.StructField("is_weekend", T.BooleanType())]
)


def dimension_schema(name: str) -> T.StructType:
    """Stored schema of a dimension table: id, then its attributes with their staged types."""
    if name == "dim_date":
        return DATE_DIMENSION_SCHEMA
    attrs = model.DIMENSION_BY_NAME[name].attributes
    return T.StructType([T.StructField("id", T.LongType())] + [T.StructField(a, _RAW_TYPES[a]) for a in attrs])


def read_fact(spark: SparkSession, path: str, keep_partition_column: bool = False) -> DataFrame:
    """The stored fact (49 columns).

    With `keep_partition_column` the derived incident_year column stays, so
    report date filters can also bound it and prune year partitions.
    """
    schema = fact_storage_schema(FACT_SCHEMA)
    if keep_partition_column:
        return spark.read.schema(schema).parquet(path)
    return storage.read_partitioned(spark, path, schema, FACT_PARTITION_COLUMN)


def require_unique_ids(tables: dict[str, DataFrame]) -> None:
    """Raise if two members of a dimension have the same key, which would merge them in every report."""
    ids = reduce(DataFrame.union, [df.select(F.lit(name).alias("table"), "id") for name, df in tables.items()])
    repeated = ids.groupBy("table", "id").count().where("count > 1").first()
    if repeated:
        raise ValueError(f"{repeated['table']}: several members have the key {repeated['id']}")


def write_dimensions_and_fact(staged_rows: DataFrame, fact: DataFrame, folder: str) -> Mart:
    """Store a mart as a new version of `folder`; all dimension members come from one grouping-sets aggregation."""
    return write_members_and_fact(dimensions.all_dimension_members(staged_rows), fact, folder)


def write_members_and_fact(members: DataFrame, fact: DataFrame, folder: str, kept: DataFrame | None = None) -> Mart:
    """Store a mart as a new version of `folder`, which becomes current when all of it is written.

    `members` are rows of `all_dimension_members`; they are checkpointed (one
    small row per member). The fact is written once. `kept` are more facts, read
    from the version before: they are clustered as they are stored, so they are
    copied without being sent to other tasks. A failure at any point leaves the
    version before it, dimensions and fact together, as the current one.
    """
    spark = fact.sparkSession
    version = storage.new_version(folder)
    members = storage.materialize(members)
    tables = dimensions.split_dimension_members(members)
    require_unique_ids(tables)
    for name, df in tables.items():
        df.write.parquet(f"{version}/{name}")
    stored_fact = write_fact(fact, f"{version}/{FACT_TABLE}")
    if kept is not None:
        append_fact(kept, f"{version}/{FACT_TABLE}")
        stored_fact = read_fact(spark, f"{version}/{FACT_TABLE}")
    storage.publish_version(spark, folder, version)
    return Mart(fact=stored_fact, dims=_read_dimensions(spark, version))


def store_full_history_mart(raw: DataFrame, folder: str) -> Mart:
    """Build and store the accumulated mart: gate pass, one pass for all dimensions, one for the fact."""
    staged_ok = passing_staged_rows(raw)
    return write_dimensions_and_fact(staged_ok, history_fact(staged_ok), folder)


def store_batch_mart(staged_batch: DataFrame, folder: str) -> Mart:
    """Store the mart of one gated batch (dimensions and fact replaced)."""
    return write_dimensions_and_fact(staged_batch, facts.fact_build(staged_batch), folder)


def _read_dimensions(spark: SparkSession, version: str) -> dict[str, DataFrame]:
    return {name: spark.read.schema(dimension_schema(name)).parquet(f"{version}/{name}") for name in model.ALL_DIMENSION_NAMES}


def read_mart(spark: SparkSession, folder: str) -> Mart:
    """The current version of a stored mart."""
    version = storage.current_version(spark, folder)
    if version is None:
        raise ValueError(f"no mart is stored in {folder}")
    return Mart(fact=read_fact(spark, f"{version}/{FACT_TABLE}", keep_partition_column=True), dims=_read_dimensions(spark, version))


def append_fact(rows: DataFrame, path: str) -> None:
    """Append facts to a stored fact, into their year partitions, sorted by the cluster keys."""
    keyed = rows.withColumn(FACT_PARTITION_COLUMN, F.year("incident_date"))
    keyed = keyed.sortWithinPartitions(FACT_PARTITION_COLUMN, *FACT_CLUSTER_KEYS)
    storage.append_rows(keyed, path, [FACT_PARTITION_COLUMN])
