"""Dashboard reports over the star schema (fact plus dimensions).

Every report takes the fact and the dimensions it needs and returns a lazy
DataFrame. Filters are applied to the fact before any join; aggregations
group on the fact's integer keys first, so dimension attributes are joined
onto already-aggregated rows (at most one row per member) rather than onto
every fact. Only the dimensions a report uses are joined.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strikemart import model
from strikemart.functions.text import is_real_value
from strikemart.sources import storage

# Derived partition column of a stored fact, present when it was read for reporting.
YEAR_PARTITION_COLUMN = "incident_year"


@dataclass(frozen=True)
class ReportFilter:
    """Optional inclusive date bounds and an exact airport name; None disables a test."""

    start_date: dt.date | str | None = None
    end_date: dt.date | str | None = None
    airport_name: str | None = None


def _as_date(v: dt.date | str) -> Column:
    return F.lit(v).cast("date")


def apply_filters(fact: DataFrame, dim_airport: DataFrame | None, flt: ReportFilter | None) -> DataFrame:
    """Facts matching the filter.

    Date bounds are tested on the fact's own incident_date; a stored fact
    that carries its year partition column also gets the implied year bounds,
    which prune whole partitions. The airport name is a semi-join
    with the airport members of that name, so every airport sharing the name
    matches. Unset arguments add no predicate and no join.
    """
    if flt is None:
        return fact
    partitioned = YEAR_PARTITION_COLUMN in fact.columns
    if flt.start_date is not None:
        fact = fact.where(F.col("incident_date") >= _as_date(flt.start_date))
        if partitioned:
            fact = fact.where(F.col(YEAR_PARTITION_COLUMN) >= F.year(_as_date(flt.start_date)))
    if flt.end_date is not None:
        fact = fact.where(F.col("incident_date") <= _as_date(flt.end_date))
        if partitioned:
            fact = fact.where(F.col(YEAR_PARTITION_COLUMN) <= F.year(_as_date(flt.end_date)))
    if flt.airport_name is not None:
        if dim_airport is None:
            raise ValueError("an airport filter needs the airport dimension")
        named = dim_airport.where(F.col("airport_name") == F.lit(flt.airport_name)).select(
            F.col("id").alias("_airport_key")
        )
        fact = fact.join(named, fact["airport_id"] == named["_airport_key"], "left_semi")
    return fact


def kpis(fact: DataFrame, dim_airport: DataFrame | None = None, flt: ReportFilter | None = None) -> DataFrame:
    """Always one row: matching incidents, and the sums of aircraft_damage and injuries (0 when none)."""
    f = apply_filters(fact, dim_airport, flt)
    return f.agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.coalesce(F.sum(F.col("aircraft_damage").cast("long")), F.lit(0)).cast("long").alias("total_aircraft_damage"),
        F.coalesce(F.sum(F.col("injuries").cast("long")), F.lit(0)).cast("long").alias("total_injuries"),
    )


def yearly_trend(fact: DataFrame, dim_airport: DataFrame | None = None, flt: ReportFilter | None = None) -> DataFrame:
    """Matching incidents per calendar year, ascending; years without incidents are absent."""
    f = apply_filters(fact, dim_airport, flt)
    return (
        f.groupBy(F.year("incident_date").cast("long").alias("year"))
        .agg(F.count(F.lit(1)).alias("total_incidents"))
        .orderBy("year")
    )


def _counts_by_member(f: DataFrame, key: str, dim: DataFrame, attributes: list[str]) -> DataFrame:
    """Counts per member attribute tuple: aggregate on the key, then join the (small) member rows."""
    per_key = f.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    members = dim.select(F.col("id").alias(key), *attributes)
    return (
        per_key.join(members, key, "inner")
        .groupBy(*attributes)
        .agg(F.sum("_n").cast("long").alias("total_incidents"))
    )


def phase_distribution(
    fact: DataFrame,
    dim_flight_phase: DataFrame,
    dim_airport: DataFrame | None = None,
    flt: ReportFilter | None = None,
) -> DataFrame:
    """Matching incidents per flight phase (UNKNOWN included), by count descending then phase."""
    f = apply_filters(fact, dim_airport, flt)
    return _counts_by_member(f, "flight_phase_id", dim_flight_phase, ["flight_phase"]).orderBy(
        F.desc("total_incidents"), F.asc("flight_phase")
    )


def phase_share(distribution: DataFrame) -> DataFrame:
    """Each phase's share of all matching incidents (shares add up to 1).

    The distribution has one row per phase, so the unpartitioned window runs
    over a handful of rows.
    """
    total = F.sum("total_incidents").over(Window.partitionBy())
    return distribution.withColumn("share", F.col("total_incidents") / total).orderBy(
        F.desc("total_incidents"), F.asc("flight_phase")
    )


def _ranked(counts: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows by `order`, numbered. Each task keeps its own first k rows, so only those are numbered in one task."""
    first = counts.orderBy(*order).limit(max(k, 0))
    return first.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_species(
    fact: DataFrame,
    dim_species: DataFrame,
    dim_airport: DataFrame | None = None,
    flt: ReportFilter | None = None,
    k: int = 10,
) -> DataFrame:
    """The k species names with most matching incidents; codes sharing a name merge."""
    f = apply_filters(fact, dim_airport, flt)
    counts = _counts_by_member(f, "species_id", dim_species, ["species_name"])
    ranked = _ranked(counts, [F.desc("total_incidents"), F.asc("species_name")], k)
    return ranked.select("rank", "species_name", "total_incidents").orderBy("rank")


def top_airports(fact: DataFrame, dim_airport: DataFrame, k: int = 10) -> DataFrame:
    """The k (airport_name, state) groups with most incidents over all time; takes no filters."""
    counts = _counts_by_member(fact, "airport_id", dim_airport, ["airport_name", "state"])
    ranked = _ranked(counts, [F.desc("total_incidents"), F.asc("airport_name"), F.asc("state")], k)
    return ranked.select("rank", "airport_name", "state", "total_incidents").orderBy("rank")


DETAIL_LABELS = {
    "full_date": "Date",
    "airport_name": "Airport Name",
    "state": "State",
    "operator_name": "Operator",
    "aircraft": "Aircraft",
    "species_name": "Species",
    "flight_phase": "Flight Phase",
    "injuries": "Injuries",
    "aircraft_damage": "Aircraft Damage",
}
# The detail report's dimensions, their fact keys and the attributes it shows.
DETAIL_LOOKUPS = [
    ("dim_airport", "airport_id", ["airport_name", "state"]),
    ("dim_operator", "operator_id", ["operator_name"]),
    ("dim_aircraft", "aircraft_id", ["aircraft"]),
    ("dim_species", "species_id", ["species_name"]),
    ("dim_flight_phase", "flight_phase_id", ["flight_phase"]),
]


def recent_incidents(
    fact: DataFrame,
    dims: dict[str, DataFrame],
    flt: ReportFilter | None = None,
    k: int = 1000,
) -> DataFrame:
    """The k latest matching incidents (date descending, then record_id) with member attributes.

    The limit is taken on the fact alone (a per-task top-k, then a merge of k
    rows per task), and those rows are stored before they are joined to the
    five dimensions, so the fact is scanned once. Each dimension is first
    reduced to the members that they use; attributes of a missing member are
    null.
    """
    f = apply_filters(fact, dims.get("dim_airport"), flt)
    rows = f.select(
        "record_id", "incident_date", "airport_id", "operator_id", "aircraft_id", "species_id",
        "flight_phase_id", "injuries", "aircraft_damage",
    )
    top = storage.materialize(_ranked(rows, [F.desc("incident_date"), F.asc("record_id")], k))
    out = top
    for name, key, attrs in DETAIL_LOOKUPS:
        used = top.select(F.col(key).alias("_used"))
        members = dims[name].join(used, dims[name]["id"] == used["_used"], "left_semi")
        members = members.select(F.col("id").alias(f"_{key}"), *attrs)
        out = out.join(members, out[key] == members[f"_{key}"], "left").drop(f"_{key}")
    return out.select(
        "rank",
        F.col("incident_date").alias("full_date"),
        "airport_name",
        "state",
        "operator_name",
        "aircraft",
        "species_name",
        "flight_phase",
        "injuries",
        "aircraft_damage",
    ).orderBy("rank")


def display_labels(detail: DataFrame) -> DataFrame:
    """The detail report with the dashboard's column captions."""
    return detail.withColumnsRenamed({k: v for k, v in DETAIL_LABELS.items() if k in detail.columns})


def exclude_unknown(df: DataFrame, column: str = "airport_name") -> DataFrame:
    """Rows whose value is present and not the exact UNKNOWN placeholder."""
    return df.where(is_real_value(column))


def airport_options(dim_airport: DataFrame) -> DataFrame:
    """Sorted distinct airport names for the filter, without null or UNKNOWN."""
    return exclude_unknown(dim_airport.select("airport_name")).distinct().orderBy("airport_name")


def part_damage_by_aircraft_type(fact: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Per aircraft type and aircraft part: all incidents, strikes to the part, damages to it and their share.

    Facts are added up per aircraft before the join, so only small rows meet
    the dimension. A null flag counts as 0, a part never hit has zero counts.
    """
    hits = [f"{p}_{kind}" for p in model.AIRCRAFT_PARTS for kind in ("strike", "damage")]
    per_aircraft = fact.groupBy("aircraft_id").agg(F.count("*").alias("n"), *[F.count_if(F.col(c) == 1).alias(c) for c in hits])
    per_type = (
        per_aircraft.join(dim_aircraft.select(F.col("id").alias("aircraft_id"), "aircraft_type"), "aircraft_id")
        .groupBy("aircraft_type")
        .agg(*[F.sum(c).alias(c) for c in ("n", *hits)])
    )
    each = F.inline(F.array(*[F.struct(F.lit(p).alias("part"), F.col(f"{p}_strike").alias("strikes"), F.col(f"{p}_damage").alias("damages")) for p in model.AIRCRAFT_PARTS]))
    rows = per_type.select("aircraft_type", F.col("n").alias("total_incidents"), each)
    return rows.select(
        "aircraft_type", "part", "total_incidents", "strikes", "damages", (F.col("damages") / F.col("total_incidents")).alias("damage_share")
    )
