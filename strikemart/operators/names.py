"""Names in one dimension that differ by a few typing errors.

Of two names within k edits, the shorter one cut into k + 1 pieces has a piece
that no edit touches, and the other name holds it within k places of where it
was. Names meet by such pieces, so no pair is missed and most are never compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_incidents(fact: DataFrame, dim: DataFrame, key: str, column: str, dimension: str) -> DataFrame:
    """Each distinct name of a dimension with the number of its facts: dimension, name, incidents."""
    counted = fact.groupBy(F.col(key).alias("id")).agg(F.count("*").alias("n"))
    named = dim.select("id", F.col(column).alias("name")).join(counted, "id", "left").groupBy("name")
    return named.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("incidents")).select(F.lit(dimension).alias("dimension"), "name", "incidents")


def _piece(length: Column, number: int, pieces: int) -> tuple[Column, Column]:
    """Where the piece `number` of a text of this length starts (from 0), and how long it is."""
    start, end = (F.floor(length * i / pieces).cast("int") for i in (number, number + 1))
    return start, end - start


def _keys(found: list[Column]) -> Column:
    return F.explode(F.array_distinct(F.filter(F.array(*found), lambda key: key.isNotNull()))).alias("_key")


def close_texts(texts: DataFrame, group: str, column: str, max_distance: int) -> DataFrame:
    """All pairs of different texts in a group within `max_distance` edits: group, a, b, distance, each pair once.

    `texts` has distinct (group, column) rows. An edit inserts, deletes or
    replaces one character.
    """
    text, pieces = F.col(column), max_distance + 1
    length = F.char_length(text)
    own, met = [], []
    for i in range(pieces):
        start, size = _piece(length, i, pieces)
        own.append(F.struct(length.alias("length"), F.lit(i).alias("piece"), F.substring(text, start + 1, size).alias("part")))
        for shorter_by in range(pieces):
            start, size = _piece(length - shorter_by, i, pieces)
            for shift in range(-max_distance, max_distance + 1):
                at = start + shift
                key = F.struct((length - shorter_by).alias("length"), F.lit(i).alias("piece"), F.substring(text, at + 1, size).alias("part"))
                met.append(F.when((length >= shorter_by) & (at >= 0) & (at + size <= length), key))
    short = texts.select(group, text.alias("a"), _keys(own))
    long = texts.select(group, text.alias("b"), _keys(met))
    once = (F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b"))
    near = F.levenshtein("a", "b", max_distance) >= 0
    pairs = short.join(long, [group, "_key"]).where(once & near).select(group, "a", "b").distinct()
    return pairs.withColumn("distance", F.levenshtein("a", "b").cast("long"))


def similar_names(names: DataFrame, max_distance: int) -> DataFrame:
    """Pairs of different names in a dimension within `max_distance` edits once both are in upper case.

    `names` has dimension, name and incidents. Returns dimension, name_a, name_b
    (name_a the smaller), distance, incidents_a and incidents_b.
    """
    spelt = names.withColumn("_upper", F.upper("name"))
    texts = spelt.select("dimension", "_upper").distinct()
    same = texts.select("dimension", F.col("_upper").alias("a"), F.col("_upper").alias("b"), F.lit(0).cast("long").alias("distance"))
    pairs = same.unionByName(close_texts(texts, "dimension", "_upper", max_distance))
    sides = [spelt.select("dimension", F.col("_upper").alias(s), F.struct("name", "incidents").alias(f"_{s}")) for s in ("a", "b")]
    both = reduce(lambda rows, side: rows.join(side, ["dimension", side.columns[1]]), sides, pairs)
    # Names with one upper-case form meet in both orders; other pairs meet once, in either order.
    both = both.where((F.col("a") != F.col("b")) | (F.col("_a.name") < F.col("_b.name")))
    first, second = F.least("_a", "_b"), F.greatest("_a", "_b")
    return both.select(
        "dimension", first["name"].alias("name_a"), second["name"].alias("name_b"), "distance",
        first["incidents"].alias("incidents_a"), second["incidents"].alias("incidents_b"),
    )
