"""Jobs for analysts and data stewards: batch profiles and drift, name spellings, patterns and damage risk.

Like the jobs of `jobs`, each takes a session and a folder of tables and
returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikemart import model
from strikemart.operators import conditions, drift, names, sketches
from strikemart.plans import damage_risk
from strikemart.plans import mart as marts
from strikemart.session import new_work_dir
from strikemart.sources import storage, tables

# The dimensions with names that people type, and the columns of the names.
NAME_COLUMNS = {"airport": "airport_name", "operator": "operator_name", "species": "species_name"}


def batch_profiles(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Row, null and distinct counts and quantiles of every raw column, per batch and for all batches together.

    Profiles are stored under `out_folder`; a later run there reads only batches
    that have none yet.
    """
    path = f"{out_folder or new_work_dir(spark, 'profiles')}/batch_profiles"
    stored = sketches.store_new_profiles(tables.raw_reports(spark, folder), path)
    return sketches.read_profiles(stored.unionByName(sketches.merge_profiles(stored)))


def batch_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each batch's columns depart from those of all batches before it."""
    columns = [name for name, _ in model.RAW_REPORT_COLUMNS if name != "record_id"]
    return drift.batch_drift(storage.materialize(drift.value_counts_by_batch(tables.raw_reports(spark, folder), columns)))


def similar_member_names(spark: SparkSession, folder: str, max_distance: int = 2) -> DataFrame:
    """Airport, operator and species names of the accumulated mart that are probably spellings of one name."""
    mart = marts.full_history_mart(tables.raw_reports(spark, folder))
    fact = storage.store_rows(mart.fact.select("airport_id", "operator_id", "species_id"))
    named = [names.name_incidents(fact, mart.dims[f"dim_{d}"], f"{d}_id", column, d) for d, column in NAME_COLUMNS.items()]
    return names.similar_names(storage.materialize(reduce(DataFrame.unionByName, named)), max_distance)


def condition_patterns(spark: SparkSession, folder: str, one_in: int = 1000) -> DataFrame:
    """Weather, flight phases and damaged parts that occur together in at least one of `one_in` incidents."""
    mart = marts.full_history_mart(tables.raw_reports(spark, folder))
    rows = conditions.incident_conditions(mart.fact, mart.dims["dim_precipitation"], mart.dims["dim_flight_phase"])
    return conditions.condition_patterns(rows, one_in)


def damage_risk_scores(
    spark: SparkSession, folder: str, since: dt.date = dt.date(2014, 1, 1), out_folder: str | None = None
) -> DataFrame:
    """The probability of aircraft damage for each incident from `since` on, learnt from all earlier ones.

    The fitted model is stored as `damage_model` under `out_folder`, which must not hold one yet.
    """
    fact = storage.store_rows(marts.full_history_mart(tables.raw_reports(spark, folder)).fact.select(*damage_risk.FACT_COLUMNS))
    path = f"{out_folder or new_work_dir(spark, 'damage-risk')}/damage_model"
    fitted = damage_risk.learn_damage_risk(fact.where(F.col("incident_date") < F.lit(since)), path)
    return damage_risk.damage_risk(fact.where(F.col("incident_date") >= F.lit(since)), fitted)
