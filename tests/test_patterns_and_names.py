"""Similar names, conditions that occur together and damage risk against brute force and held-out accuracy."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from conftest import folder
from rows import raw_rows
from strikemart.operators import conditions, names
from strikemart.plans import analyses, damage_risk
from strikemart.plans import mart as marts
from strikemart.sources import tables


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _all_pairs(named: list[tuple[str, str, int]], max_distance: int) -> set:
    found = set()
    for (d, a, n), (e, b, m) in combinations(sorted(named), 2):
        if d == e and abs(len(a) - len(b)) <= max_distance + 1:
            distance = _edits(a.upper(), b.upper())
            if distance <= max_distance:
                found.add((d, a, b, distance, n, m))
    return found


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_no_similar_name_is_missed(spark, max_distance):
    # Made up for the test: short, empty, repeated-letter and accented names, and edits of long ones.
    draw = random.Random(max_distance)
    texts = {"", "A", "b", "AB", "Ab", "ABC", "ÉCOLE", "école", "ÉCOLÉ", "A B", "A B", "\U0001f985 AIR", "AIR"}
    texts |= {"".join(draw.choice("abA ") for _ in range(draw.randint(1, 9))) for _ in range(80)}
    for _ in range(40):
        name = list("NORTH FIELD REGIONAL AIRPORT " * draw.randint(1, 3))
        for _ in range(draw.randint(0, 3)):
            name[draw.randrange(len(name))] = draw.choice(["", "X", "YZ", "e"])
        texts.add("".join(name))
    named = [(d, text, i) for d in ("airport", "species") for i, text in enumerate(sorted(texts))]
    got = names.similar_names(spark.createDataFrame(named, "dimension string, name string, incidents long"), max_distance).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == _all_pairs(named, max_distance)


def test_similar_member_names_on_a_stored_table(spark):
    mart = marts.full_history_mart(tables.raw_reports(spark, folder("sf0.001")))
    keys = {r.id: r.species_name for r in mart.dims["dim_species"].collect()}
    counts = dict.fromkeys(keys.values(), 0)
    for r in mart.fact.select("species_id").collect():
        counts[keys[r.species_id]] += 1
    got = analyses.similar_member_names(spark, folder("sf0.001")).where("dimension = 'species'").collect()
    assert {tuple(r) for r in got} == _all_pairs([("species", name, n) for name, n in counts.items()], 2)


def _patterns(rows: list[set], one_in: int) -> dict:
    count = lambda items: sum(set(items) <= row for row in rows)
    every, found = sorted(set().union(*rows)), {}
    for size in range(2, len(every) + 1):
        for items in combinations(every, size):
            n = count(items)
            if n and n * one_in >= len(rows):
                expected = 1.0
                for item in items:
                    expected *= count([item]) / len(rows)
                found[" + ".join(items)] = (size, n, n / len(rows), n / len(rows) / expected)
    return found


@pytest.mark.parametrize("one_in", [1, 10, 1000])
def test_patterns_equal_all_combinations(spark, one_in):
    draw = random.Random(5)
    rows = [{item for item in "abcdefg" if draw.random() < 0.3} | {"z"} for _ in range(70)] + [set()] * (0 if one_in == 1 else 30)
    df = spark.createDataFrame([(sorted(row),) for row in rows], "conditions array<string>")
    got = {r.conditions: tuple(r)[1:] for r in conditions.condition_patterns(df, one_in).collect()}
    expected = _patterns(rows, one_in)
    assert got.keys() == expected.keys()
    for key, figures in expected.items():
        assert got[key] == pytest.approx(figures)
    assert conditions.condition_patterns(df.limit(0), one_in).count() == 0


def test_conditions_of_an_incident(spark):
    raw = raw_rows(spark, [
        {"record_id": 1, "precipitation": "FOG, RAIN", "flight_phase": "TAXI", "nose_damage": 1, "engine_ingested": 1},
        {"record_id": 2, "precipitation": "NONE", "flight_phase": None, "nose_damage": None},
    ])
    mart = marts.full_history_mart(raw)
    rows = conditions.incident_conditions(mart.fact, mart.dims["dim_precipitation"], mart.dims["dim_flight_phase"])
    assert sorted(sorted(r.conditions) for r in rows.collect()) == [[], ["damaged=nose", "phase=TAXI", "weather=FOG", "weather=RAIN"]]


def test_damage_risk_ranks_later_incidents_and_keeps_to_the_damaged_share(spark):
    fact = marts.full_history_mart(tables.raw_reports(spark, folder("sf0.01"))).fact
    known = {r.record_id: r.aircraft_damage for r in fact.where("incident_date >= '2014-01-01'").select("record_id", "aircraft_damage").collect()}
    scores = {r.record_id: r.damage_probability for r in analyses.damage_risk_scores(spark, folder("sf0.01")).collect()}
    assert scores.keys() == known.keys() and all(0 <= p <= 1 for p in scores.values())
    ranked = sorted((scores[i], damaged) for i, damaged in known.items() if damaged is not None)
    damaged = [p for p, d in ranked if d == 1]
    spared = [p for p, d in ranked if d == 0]
    right = sum((a > b) + (a == b) / 2 for a in damaged for b in spared)
    assert right >= 0.7 * len(damaged) * len(spared)
    assert abs(sum(p for p, _ in ranked) / len(ranked) - len(damaged) / len(ranked)) <= 0.03


def test_damage_risk_without_much_to_learn_from(spark, tmp_path):
    fact = marts.full_history_mart(raw_rows(spark, [{"record_id": i, "aircraft_damage": 0} for i in range(5)])).fact
    assert damage_risk.learn_damage_risk(fact.limit(0), f"{tmp_path}/none") is None
    assert {r.damage_probability for r in damage_risk.damage_risk(fact, None).collect()} == {0.5}
    fitted = damage_risk.learn_damage_risk(fact, f"{tmp_path}/one")
    assert {r.damage_probability for r in damage_risk.damage_risk(fact, fitted).collect()} == {0.0}
    assert damage_risk.damage_risk(fact.limit(0), fitted).count() == 0
