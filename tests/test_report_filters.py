"""Report filters on small facts made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from rows import raw_rows
from strikemart.operators import reports
from strikemart.plans import mart as marts

NAMED = "SHARED FIELD"


@pytest.fixture(scope="module")
def mart(spark):
    """Incidents on 1 to 5 March 2015; two airports in different states share a name."""
    airports = [("QAAA", NAMED, "TX"), ("QAAB", NAMED, "OK"), ("QAAC", "OTHER FIELD", "TX")]
    rows = []
    for day in range(1, 6):
        for code, name, state in airports:
            n = len(rows) + 1
            species = "GULL" if day % 2 else "CROW"
            rows.append({"record_id": n, "incident_day": day, "airport_id": code, "airport": name, "state": state,
                         "species_id": species, "species_name": species, "aircraft_damage": n % 2})
    return marts.full_history_mart(raw_rows(spark, rows))


def _answers(mart, flt, k=10):
    d = mart.dims
    return {
        "kpis": reports.kpis(mart.fact, d["dim_airport"], flt).collect(),
        "years": reports.yearly_trend(mart.fact, d["dim_airport"], flt).collect(),
        "phases": reports.phase_distribution(mart.fact, d["dim_flight_phase"], d["dim_airport"], flt).collect(),
        "species": reports.top_species(mart.fact, d["dim_species"], d["dim_airport"], flt, k).collect(),
        "detail": reports.recent_incidents(mart.fact, d, flt, k).collect(),
    }


def test_both_date_bounds_are_inclusive_and_a_name_covers_all_its_airports(mart):
    found = _answers(mart, reports.ReportFilter("2015-03-02", "2015-03-04", NAMED))
    assert tuple(found["kpis"][0]) == (6, 3, 0)
    assert [tuple(r) for r in found["years"]] == [(2015, 6)]
    assert [tuple(r) for r in found["phases"]] == [("APPROACH", 6)]
    assert [tuple(r) for r in found["species"]] == [(1, "CROW", 4), (2, "GULL", 2)]
    assert [r["full_date"].day for r in found["detail"]] == [4, 4, 3, 3, 2, 2]
    assert {(r["airport_name"], r["state"]) for r in found["detail"]} == {(NAMED, "TX"), (NAMED, "OK")}


@pytest.mark.parametrize("flt", [reports.ReportFilter("2015-03-04", "2015-03-02"), reports.ReportFilter(airport_name="shared field")])
def test_no_match_gives_zeros_or_no_rows(mart, flt):
    found = _answers(mart, flt)
    assert tuple(found.pop("kpis")[0]) == (0, 0, 0)
    assert not any(found.values())


@pytest.mark.parametrize("k", [0, 1, 5000])
def test_top_rows_for_any_limit(mart, k):
    found = [tuple(r) for r in reports.top_airports(mart.fact, mart.dims["dim_airport"], k).collect()]
    assert found == [(1, "OTHER FIELD", "TX", 5), (2, NAMED, "OK", 5), (3, NAMED, "TX", 5)][:k]
    assert len(reports.recent_incidents(mart.fact, mart.dims, None, k).collect()) == min(k, 15)
