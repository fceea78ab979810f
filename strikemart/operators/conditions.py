"""Conditions that occur together in incidents: weather, flight phase and damaged parts."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikemart.model import AIRCRAFT_PARTS
from strikemart.operators.history import with_members
from strikemart.sources import storage

NO_CONDITION = ["UNKNOWN", "NONE"]


def incident_conditions(fact: DataFrame, dim_precipitation: DataFrame, dim_flight_phase: DataFrame) -> DataFrame:
    """One row per fact with its `conditions`: an array such as [weather=FOG, phase=LANDING, damaged=nose]."""
    rows = with_members(fact, dim_precipitation, "precipitation_id", ["precipitation"], "_")
    rows = with_members(rows, dim_flight_phase, "flight_phase_id", ["flight_phase"], "_")
    weather = F.transform(F.split("_precipitation", ","), lambda label: F.trim(label))
    labels = F.transform(F.filter(weather, lambda label: ~label.isin(NO_CONDITION)), lambda label: F.concat(F.lit("weather="), label))
    phase = F.when(~F.col("_flight_phase").isin(NO_CONDITION), F.concat(F.lit("phase="), F.col("_flight_phase")))
    damaged = [F.when(F.col(f"{part}_damage") == 1, F.lit(f"damaged={part}")) for part in AIRCRAFT_PARTS]
    return rows.select(F.array_distinct(F.array_compact(F.concat(labels, F.array(phase, *damaged)))).alias("conditions"))


def condition_patterns(rows: DataFrame, one_in: int) -> DataFrame:
    """Sets of two or more conditions that at least one in `one_in` rows has, with their support and lift.

    `rows` has an array of distinct `conditions`, which may be empty. Returns
    conditions (joined by ' + '), size, total_incidents, support and lift, the
    support over what independent conditions would have.
    """
    rows = storage.materialize(rows)
    total = rows.count()
    # Slightly below the bound, which is then held exactly in whole numbers.
    sets = FPGrowth(itemsCol="conditions", minSupport=0.999 / one_in).fit(rows).freqItemsets
    sets = storage.materialize(sets.where(F.col("freq") * one_in >= total).select(F.array_sort("items").alias("items"), "freq"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("alone"))
    each = sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("item")).join(single, "item")
    found = each.groupBy("items", "freq").agg(F.product("alone").alias("expected"))
    support = F.col("freq") / total
    return found.select(
        F.array_join("items", " + ").alias("conditions"), F.size("items").cast("long").alias("size"),
        F.col("freq").alias("total_incidents"), support.alias("support"), (support / F.col("expected")).alias("lift"),
    )
