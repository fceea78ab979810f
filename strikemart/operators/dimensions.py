"""Dimensions: distinct attribute tuples with deterministic hash keys.

A member is a distinct attribute tuple of staged rows whose first attribute
is present. Its id is `surrogate_key` of all attributes in order, computed
after the distinct (so once per member, not once per row), and facts compute
the same key from their own row, so no fact needs a lookup join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strikemart import model
from strikemart.functions.keys import safe_date, surrogate_key
from strikemart.functions.text import UNKNOWN
from strikemart.sources import storage


def build_dimension(staged: DataFrame, spec: model.DimensionSpec) -> DataFrame:
    """(id, *attributes): one row per distinct tuple of rows whose first attribute is not null."""
    attrs = list(spec.attributes)
    members = staged.where(F.col(attrs[0]).isNotNull()).select(*attrs).distinct()
    return members.select(surrogate_key(*attrs).alias("id"), *attrs)


def date_attributes(full_date: F.Column, sunday: int = 1) -> list:
    """Calendar attributes of a date; day_of_week runs from `sunday` (1 or 0) for Sunday."""
    dow = F.dayofweek(full_date).cast("long") - F.lit(1 - sunday)
    return [
        F.year(full_date).cast("long").alias("year"),
        F.month(full_date).cast("long").alias("month"),
        F.dayofmonth(full_date).cast("long").alias("day"),
        dow.alias("day_of_week"),
        F.date_format(full_date, "MMMM").alias("month_name"),
        F.quarter(full_date).cast("long").alias("quarter"),
        dow.isin(sunday, sunday + 6).alias("is_weekend"),
    ]


def observed_dates(staged: DataFrame) -> DataFrame:
    """Distinct valid dates formed by the three incident date parts (rows with a missing part are skipped)."""
    d = safe_date(*model.DATE_PARTS)
    return staged.select(d.alias("full_date")).where(F.col("full_date").isNotNull()).distinct()


def build_date_dimension(staged: DataFrame, sunday: int = 1) -> DataFrame:
    """One row per observed incident date (no calendar fill), keyed by a hash of the date."""
    dates = observed_dates(staged)
    fd = F.col("full_date")
    return dates.select(surrogate_key(fd).alias("id"), fd, *date_attributes(fd, sunday))


def build_all_dimensions(staged: DataFrame) -> dict[str, DataFrame]:
    """All eleven dimensions of the same staged rows, keyed by table name (eleven lazy queries)."""
    dims = {"dim_date": build_date_dimension(staged)}
    for spec in model.DIMENSIONS:
        dims[spec.name] = build_dimension(staged, spec)
    return dims


def _grouping_id(columns: list[str], grouped: set[str]) -> int:
    """Spark's grouping_id of a grouping set: one bit per column, set when the column is not grouped."""
    n = len(columns)
    return sum(1 << (n - 1 - i) for i, c in enumerate(columns) if c not in grouped)


def all_dimension_members(staged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The members of all eleven dimensions in one aggregation (grouping sets).

    One scan of the attribute columns; every row feeds each grouping set, and
    partial aggregation on every task collapses the rows to distinct members
    before the (small) shuffle. The `_set` column tells the dimensions apart.
    With `by`, the members are those of each value of these columns, which lead
    the result.
    """
    specs = [model.DATE_DIMENSION] + model.DIMENSIONS
    columns: list[str] = []
    for spec in specs:
        columns += [a for a in spec.attributes if a not in columns]
    rows = staged.select(
        *by, *[c for c in columns if c != "full_date"], safe_date(*model.DATE_PARTS).alias("full_date")
    )
    # Columns of every set come first, so that they leave the grouping ids as they are.
    sets = [[*by, *spec.attributes] for spec in specs]
    return rows.groupingSets(sets, *by, *columns).agg(F.grouping_id().alias("_set"))


def split_dimension_members(members: DataFrame) -> dict[str, DataFrame]:
    """The eleven dimensions, with keys and calendar attributes, from `all_dimension_members` rows."""
    specs = [model.DATE_DIMENSION] + model.DIMENSIONS
    columns = [c for c in members.columns if c != "_set"]
    dims = {}
    for spec in specs:
        attrs = list(spec.attributes)
        rows = members.where(
            (F.col("_set") == F.lit(_grouping_id(columns, set(attrs)))) & F.col(attrs[0]).isNotNull()
        )
        if spec.name == "dim_date":
            fd = F.col("full_date")
            dims[spec.name] = rows.select(surrogate_key(fd).alias("id"), fd, *date_attributes(fd))
        else:
            dims[spec.name] = rows.select(surrogate_key(*attrs).alias("id"), *attrs)
    return dims


def unknown_member(dim: DataFrame, spec: model.DimensionSpec, placeholder: str = UNKNOWN) -> DataFrame:
    """The dimension plus one all-placeholder member when it has none; never two.

    The placeholder row is anti-joined against the dimension, so it is only
    added when missing. Numeric attributes of the placeholder are null.
    """
    attrs = list(spec.attributes)
    types = dict(dim.dtypes)
    default = dim.sparkSession.range(1).select(
        *[
            (F.lit(placeholder) if types[a] == "string" else F.lit(None)).cast(types[a]).alias(a)
            for a in attrs
        ]
    )
    missing = default.join(dim.select(*attrs), [default[a].eqNullSafe(dim[a]) for a in attrs], "left_anti")
    return dim.unionByName(missing.select(surrogate_key(*attrs).alias("id"), *attrs))


def sequence_keys(
    existing: DataFrame, new_members: DataFrame, attributes: list[str], id_column: str = "id"
) -> DataFrame:
    """New members numbered max(existing id) + 1, + 2, ... as a serial key would be.

    Numbering is distributed: each member's id is the base, plus the sizes of
    the partitions before its own (one small aggregate over partition ids),
    plus its row number inside its partition, so no single task ever sees all
    new members. The members are materialised with their partition first, so
    both uses see the same one. Only the current largest id reaches the driver.
    """
    base = existing.agg(F.max(id_column)).first()[0] or 0
    with_part = storage.materialize(new_members.select(*attributes).withColumn("_part", F.spark_partition_id()))
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_offset"))
    w_in = Window.partitionBy("_part").orderBy(*attributes)
    numbered = with_part.withColumn("_pos", F.row_number().over(w_in))
    return numbered.join(offsets, "_part").select(
        (F.lit(base) + F.col("_offset") + F.col("_pos")).cast("long").alias(id_column), *attributes
    )


def number_members(members: DataFrame, attributes: list[str], id_column: str = "id") -> DataFrame:
    """Members numbered 1..n in ascending attribute order (a serial key loaded in sorted order)."""
    empty = members.sparkSession.range(0).select(F.lit(0).cast("long").alias(id_column))
    ordered = members.select(*attributes).repartitionByRange(*attributes)
    return sequence_keys(empty, ordered.sortWithinPartitions(*attributes), attributes, id_column)
