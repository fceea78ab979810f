"""Looking back from an incident: what its airport was called then, and which strikes came before.

Days are the unit of both. A busy airport has no more days than any other, so
windows over days stay small, and facts meet them by equal keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strikemart.operators.dimensions import UNKNOWN

AIRPORT_ATTRIBUTES = ["airport_name", "state", "faa_region"]


def with_members(fact: DataFrame, dim: DataFrame, key: str, attributes: list[str], prefix: str) -> DataFrame:
    """The fact with attributes of its members in one dimension, their names led by `prefix`."""
    members = dim.select(F.col("id").alias(key), *[F.col(a).alias(prefix + a) for a in attributes])
    return fact.join(members, key)


def attribute_periods(rows: DataFrame, key: str, day: str, order: str, attributes: list[str]) -> DataFrame:
    """The values that hold for each key, and from when: key, valid_from, valid_to (inclusive) and the attributes.

    Each attribute is settled by itself: the value reported on the latest day, of
    that day the one with the greatest `order`. UNKNOWN reports nothing, and is
    the value before the first report. The last period has no valid_to.
    """
    reported = [F.max_by(a, F.when(F.col(a) != UNKNOWN, F.col(order))).alias(a) for a in attributes]
    days = rows.groupBy(key, F.col(day).alias("valid_from")).agg(*reported)
    so_far = Window.partitionBy(key).orderBy("valid_from")
    filled = days.select(key, "valid_from", *[F.coalesce(F.last(a, ignorenulls=True).over(so_far), F.lit(UNKNOWN)).alias(a) for a in attributes])
    values = F.struct(*attributes)
    starts = filled.withColumn("_before", F.lag(values).over(so_far)).where(~values.eqNullSafe(F.col("_before"))).drop("_before")
    return starts.select(key, "valid_from", F.date_sub(F.lead("valid_from").over(so_far), 1).alias("valid_to"), *attributes)


def as_of(rows: DataFrame, periods: DataFrame, key: str, day: str, attributes: list[str]) -> DataFrame:
    """Each row with the attributes that held for its key on its day; null if none did yet.

    Rows and periods meet by key and calendar year, so that a frequent key is
    many small groups. Spark splits those that are still too large.
    """
    last = rows.agg(F.max(day)).first()[0]
    end = F.coalesce("valid_to", F.greatest(F.lit(last).cast("date"), "valid_from"))
    years = F.explode(F.sequence(F.year("valid_from"), F.year(end))).alias("_year")
    held = periods.select(F.col(key).alias("_key"), F.col("valid_from").alias("_from"), end.alias("_to"), *[F.col(a).alias(f"_{a}") for a in attributes], years)
    met = (F.col(key) == F.col("_key")) & (F.year(day) == F.col("_year")) & F.col(day).between(F.col("_from"), F.col("_to"))
    return rows.join(held, met, "left").select(*rows.columns, *[F.col(f"_{a}").alias(f"{a}_then") for a in attributes])


def airport_as_of_incident(reported: DataFrame, periods: DataFrame) -> DataFrame:
    """Per incident of `reported` (record_id, incident_date, airport code and attributes): its airport as last known by then."""
    known = as_of(reported, periods, "airport_code", "incident_date", AIRPORT_ATTRIBUTES)
    own = F.col("airport_code") == UNKNOWN
    return known.select(
        "record_id", F.col("airport_code").alias("airport_id"), *[F.when(own, F.col(a)).otherwise(F.col(f"{a}_then")).alias(a) for a in AIRPORT_ATTRIBUTES]
    )


def repeat_strikes(rows: DataFrame, days: int) -> DataFrame:
    """Per incident: how many strikes its airport had on the `days` days before and earlier that day.

    `rows` has record_id, incident_date, airport_code and species_code. Returns
    record_id, earlier_strikes, earlier_same_species, last_record_id and
    days_since_last. Earlier on the same day means a smaller record_id. UNKNOWN
    airports have no earlier strikes, UNKNOWN species no earlier ones of theirs.
    Strikes are counted by day and added up, so no pairs are formed.
    """
    rows = rows.withColumn("_day", F.unix_date("incident_date"))

    def daily(*keys: str) -> DataFrame:
        counted = rows.groupBy(*keys, "_day").agg(F.count("*").alias("_n"), F.max("record_id").alias("_last"))
        by_day = Window.partitionBy(*keys).orderBy("_day")
        before = F.coalesce(F.sum("_n").over(by_day.rangeBetween(-days, -1)), F.lit(0))
        return counted.select(*keys, "_day", before, F.lag("_last").over(by_day), F.lag("_day").over(by_day))

    def earlier(*keys: str) -> Column:
        return F.row_number().over(Window.partitionBy(*keys, "_day").orderBy("record_id")) - 1

    airport, species = ["airport_code"], ["airport_code", "species_code"]
    placed = rows.select(
        "*",
        earlier(*airport).alias("_same_day"),
        F.lag("record_id").over(Window.partitionBy("airport_code", "_day").orderBy("record_id")).alias("_previous"),
        earlier(*species).alias("_same_day_species"),
    )
    joined = placed.join(daily(*airport).toDF(*airport, "_day", "_before", "_last_id", "_last_day"), [*airport, "_day"])
    joined = joined.join(daily(*species).toDF(*species, "_day", "_before_species", "_x", "_y"), [*species, "_day"])
    known = F.col("airport_code") != UNKNOWN
    recent = F.col("_last_day") >= F.col("_day") - days
    last = F.when(F.col("_previous").isNotNull(), F.struct(F.col("_previous").alias("id"), F.lit(0).alias("ago"))).when(
        recent, F.struct(F.col("_last_id").alias("id"), (F.col("_day") - F.col("_last_day")).alias("ago"))
    )
    return joined.select(
        "record_id",
        F.when(known, F.col("_same_day") + F.col("_before")).otherwise(0).cast("long").alias("earlier_strikes"),
        F.when(known & (F.col("species_code") != UNKNOWN), F.col("_same_day_species") + F.col("_before_species")).otherwise(0).cast("long").alias("earlier_same_species"),
        F.when(known, last["id"]).alias("last_record_id"),
        F.when(known, last["ago"]).cast("long").alias("days_since_last"),
    )


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """How two versions of a fact differ: record_id, change (added, removed or changed) and changed_columns.

    Each version has one row per record_id. The batch does not count. Null equals
    only null, and NaN equals NaN.
    """
    compared = [c for c in new.columns if c not in ("record_id", "batch_id")]
    side = lambda fact, name: fact.select("record_id", F.struct(*compared).alias(name))
    both = side(old, "old").join(side(new, "new"), "record_id", "full")
    differing = F.concat_ws(", ", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differing != "", "changed")
    found = both.select("record_id", change.alias("change"), differing.alias("changed_columns")).where("change IS NOT NULL")
    return found.withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")))
