"""Key laws, dimension members and the join path against the hash path."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strikemart import model
from strikemart.functions.keys import safe_date, surrogate_key
from strikemart.operators import dimensions, facts
from strikemart.operators.staging import stage_incidents
from rows import raw_rows

cell = st.one_of(st.none(), st.sampled_from(["", "a", "b", ",", "1:a", "~", "null", "a,b"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(cell, cell), min_size=1, max_size=15))
def test_key_is_a_function_of_the_tuple_only(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select("a", "b", surrogate_key("a", "b").alias("k")).collect()
    by_tuple = {}
    for r in rows:
        assert r["k"] >= 0
        by_tuple.setdefault((r["a"], r["b"]), set()).add(r["k"])
    assert all(len(v) == 1 for v in by_tuple.values())
    keys = [next(iter(v)) for v in by_tuple.values()]
    assert len(keys) == len(set(keys))


def test_null_and_text_null_get_different_keys(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "null"), ("a,", None)], "a string, b string")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert len(set(keys)) == 4


def test_safe_date_rejects_impossible_dates(spark):
    df = spark.createDataFrame([(2015, 2, 30), (2016, 2, 29), (2015, 13, 1), (2015, 4, 31), (None, 1, 1)], "y long, m long, d long")
    got = [r[0] for r in df.select(safe_date("y", "m", "d")).collect()]
    assert [str(g) if g else None for g in got] == [None, "2016-02-29", None, None, None]


def test_aircraft_null_mass_is_its_own_member(spark):
    raw = raw_rows(spark, [
        {"record_id": 1, "aircraft_mass": None},
        {"record_id": 2, "aircraft_mass": -1},
        {"record_id": 3, "aircraft_mass": None},
    ])
    staged = stage_incidents(raw)
    dim = dimensions.build_dimension(staged, model.DIMENSION_BY_NAME["dim_aircraft"])
    assert dim.count() == 2
    looked_up = facts.null_safe_key_lookup(staged, dim).orderBy("record_id").collect()
    assert [r["record_id"] for r in looked_up] == [1, 2, 3]
    assert looked_up[0]["aircraft_id"] == looked_up[2]["aircraft_id"] != looked_up[1]["aircraft_id"]


def test_join_path_equals_hash_path(spark):
    raw = raw_rows(spark, [
        {"record_id": 1, "airport": "A", "state": "TX"},
        {"record_id": 2, "airport": "A", "state": "OK"},
        {"record_id": 3, "airport": " A", "operator": None},
        {"record_id": 4, "species_name": "Gull", "incident_day": None},
    ])
    staged = stage_incidents(raw)
    dims = dimensions.build_all_dimensions(staged)
    joined = facts.composite_key_lookup(staged, dims).orderBy("record_id").collect()
    built = facts.fact_build(staged).orderBy("record_id").collect()
    by_id = {r["record_id"]: r for r in built}
    for r in joined:
        if r["record_id"] in by_id:
            for k in ("airport_id", "operator_id", "species_id"):
                assert r[k] == by_id[r["record_id"]][k]
    dates = facts.date_key_lookup(staged, dims["dim_date"]).collect()
    assert sorted(r["record_id"] for r in dates) == [1, 2, 3]
    assert {r["date_id"] for r in dates} == {r["date_id"] for r in built}


def test_unknown_member_added_once(spark):
    spec = model.DIMENSION_BY_NAME["dim_airport"]
    raw = raw_rows(spark, [{"record_id": 1}])
    dim = dimensions.build_dimension(stage_incidents(raw), spec)
    once = dimensions.unknown_member(dim, spec)
    twice = dimensions.unknown_member(once, spec)
    assert once.count() == 2 and twice.count() == 2
    unknown = once.where(F.col("airport_id") == "UNKNOWN").first()
    assert unknown["airport_name"] == "UNKNOWN"
    expected = spark.createDataFrame([("UNKNOWN",) * 4], ", ".join(f"{a} string" for a in spec.attributes))
    assert unknown["id"] == expected.select(surrogate_key(*spec.attributes)).first()[0]


def test_sequence_keys_continue_after_the_largest_id(spark):
    attrs = ["airport_id", "airport_name", "state", "faa_region"]
    existing = spark.createDataFrame([(5, "A", "a", "s", "r"), (9, "B", "b", "s", "r")], "id long, airport_id string, airport_name string, state string, faa_region string")
    new = spark.createDataFrame([(f"N{i}", "n", "s", "r") for i in range(7)], ", ".join(f"{a} string" for a in attrs)).repartition(3)
    ids = sorted(r["id"] for r in dimensions.sequence_keys(existing, new, attrs).collect())
    assert ids == list(range(10, 17))


def test_grouping_sets_members_equal_separate_dimensions(spark):
    raw = raw_rows(spark, [
        {"record_id": 1, "aircraft_mass": None, "engines": 2},
        {"record_id": 2, "aircraft_mass": 3, "visibility": " NIGHT"},
        {"record_id": 3, "incident_month": None, "precipitation": "FOG, RAIN"},
    ])
    staged = stage_incidents(raw)
    a = dimensions.build_all_dimensions(staged)
    b = dimensions.split_dimension_members(dimensions.all_dimension_members(staged))
    for name in a:
        assert sorted(map(tuple, a[name].collect()), key=str) == sorted(map(tuple, b[name].collect()), key=str)
