"""The strike fact: staged measures and flags with dimension keys in place of attributes.

Because every dimension key is a hash of the member's attributes, a fact row
computes its eleven keys from its own attributes: the fact build is one
projection with no join and no shuffle. The join-based lookups are kept as
operators too, for dimensions with sequence keys and to cross-check the hash
path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strikemart import model
from strikemart.functions.keys import date_parts_complete, required_date, safe_date, surrogate_key
from strikemart.sources import storage


def dimension_key(spec: model.DimensionSpec) -> Column:
    """The key of a row's member in one dimension, computed from the row itself."""
    return surrogate_key(*spec.attributes)


def fact_build(staged: DataFrame, fail_on_impossible_date: bool = True) -> DataFrame:
    """One fact per staged row whose three date parts are all present (49 columns).

    Rows missing a date part are left out; a row whose parts form no calendar
    date fails the job (or is left out when `fail_on_impossible_date` is off).
    Engine positions are not carried.
    """
    complete = staged.where(date_parts_complete(*model.DATE_PARTS))
    if fail_on_impossible_date:
        incident_date = required_date(*model.DATE_PARTS)
    else:
        incident_date = safe_date(*model.DATE_PARTS)
    with_date = complete.withColumn("incident_date", incident_date)
    if not fail_on_impossible_date:
        with_date = with_date.where(F.col("incident_date").isNotNull())
    keys = [surrogate_key(F.col("incident_date")).alias("date_id")]
    keys += [dimension_key(spec).alias(spec.key_column + "__key") for spec in model.DIMENSIONS]
    # Dimension attributes share names with fact keys (airport_id), so keys get a
    # temporary suffix until the attributes are projected away.
    out = with_date.select(
        "incident_date",
        *keys,
        *model.FACT_MEASURE_COLUMNS,
        *model.FLAG_COLUMNS,
        "batch_id",
    )
    return out.select(
        "incident_date",
        "date_id",
        *[F.col(spec.key_column + "__key").alias(spec.key_column) for spec in model.DIMENSIONS],
        *model.FACT_MEASURE_COLUMNS,
        *model.FLAG_COLUMNS,
        "batch_id",
    )


def first_version(rows: DataFrame, key: str = "record_id", order: str = "batch_id") -> DataFrame:
    """One row per key: the one with the smallest `order` value (first load wins).

    A single shuffle on the key; the window keeps the row without collecting
    any group. Keys are high-cardinality incident numbers, so no task holds a
    hot group. The first row is the one with none before it: for a row number
    Spark would also sort the rows of every input file before the shuffle, which
    drops few of them and spills most.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return rows.withColumn("_before", F.lag(F.lit(True)).over(w)).where("_before IS NULL").drop("_before")


# -- join-based key lookups ---------------------------------------------------------


def date_key_lookup(staged: DataFrame, dim_date: DataFrame) -> DataFrame:
    """(record_id, incident_date, date_id) by an inner join on the date the three parts form.

    Rows with a missing part drop out; an impossible date fails the job.
    """
    rows = staged.where(date_parts_complete(*model.DATE_PARTS)).select(
        "record_id", required_date(*model.DATE_PARTS).alias("incident_date")
    )
    d = storage.materialize(
        dim_date.select(F.col("id").alias("date_id"), F.col("full_date").alias("incident_date"))
    )
    return rows.join(d, "incident_date", "inner").select("record_id", "incident_date", "date_id")


def key_lookup(
    rows: DataFrame,
    dim: DataFrame,
    attributes: list[str],
    key_name: str,
    null_safe: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """Attach a dimension key by an inner equi-join on every attribute.

    With `null_safe`, null matches null (and nothing else) in every attribute.
    The dimension is materialised first, so Spark knows its size in bytes when
    it chooses the join.
    """
    keep = keep if keep is not None else rows.columns
    d = storage.materialize(
        dim.select(F.col("id").alias(key_name), *[F.col(a).alias(f"_d_{a}") for a in attributes])
    )
    if null_safe:
        cond = [rows[a].eqNullSafe(d[f"_d_{a}"]) for a in attributes]
    else:
        cond = [rows[a] == d[f"_d_{a}"] for a in attributes]
    return rows.join(d, cond, "inner").select(*[rows[c] for c in keep], d[key_name])


def composite_key_lookup(staged: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """(record_id, airport_id, operator_id, species_id) by joins on all attributes of each member."""
    names = ("dim_airport", "dim_operator", "dim_species")
    specs = [model.DIMENSION_BY_NAME[n] for n in names]
    attrs = [a for spec in specs for a in spec.attributes]
    rows = staged.select("record_id", *attrs)
    carried = ["record_id", *attrs]
    for name, spec in zip(names, specs):
        rows = key_lookup(rows, dims[name], list(spec.attributes), f"_key_{name}", keep=carried)
        carried = carried + [f"_key_{name}"]
    return rows.select(
        "record_id", *[F.col(f"_key_{n}").alias(s.key_column) for n, s in zip(names, specs)]
    )


def null_safe_key_lookup(staged: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """(record_id, aircraft_id) by a null-safe join on all nine airframe attributes."""
    attrs = list(model.DIMENSION_BY_NAME["dim_aircraft"].attributes)
    return key_lookup(
        staged.select("record_id", *attrs), dim_aircraft, attrs, "aircraft_id", null_safe=True, keep=["record_id"]
    )


# -- star joins -------------------------------------------------------------------------


def attach_members(
    fact: DataFrame, dim: DataFrame, key_column: str, attributes: list[str], how: str = "inner"
) -> DataFrame:
    """Facts with attributes of their member in one dimension, joined on fact key = member id.

    `inner` keeps only facts whose member exists (required attributes);
    `left` keeps every fact and leaves a missing member's attributes null.
    """
    if how not in ("inner", "left"):
        raise ValueError("a star join is inner or left")
    members = dim.select(F.col("id").alias(f"_{key_column}_member"), *attributes)
    return fact.join(members, fact[key_column] == members[f"_{key_column}_member"], how).drop(
        f"_{key_column}_member"
    )
