"""Builders of small raw report tables for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from strikemart import model

DEFAULTS = {
    "record_id": 1,
    "incident_year": 2015,
    "incident_month": 3,
    "incident_day": 14,
    "operator_id": "AAL",
    "operator": "TEST AIR",
    "aircraft": "B-737",
    "airport_id": "QABC",
    "airport": "TEST FIELD",
    "state": "TX",
    "faa_region": "ASW",
    "flight_phase": "APPROACH",
    "visibility": "DAY",
    "precipitation": "NONE",
    "species_id": "S1",
    "species_name": "TEST GULL",
    "species_quantity": "1",
    "flight_impact": "NONE",
    "warning_issued": "N",
    "aircraft_damage": 0,
}
for _flag in model.PART_FLAG_COLUMNS:
    DEFAULTS[_flag] = 0


def raw_rows(spark, rows: list[dict], batch_id: str = "20240101000000", file_name: str = "incidents.csv"):
    """A raw table from partial rows: unspecified report columns take DEFAULTS or null."""
    names = [n for n, _ in model.RAW_REPORT_COLUMNS]
    load_time = dt.datetime(2024, 1, 1)
    data = []
    for r in rows:
        full = {**DEFAULTS, **r}
        data.append(
            tuple(full.get(n) for n in names)
            + (r.get("batch_id", batch_id), r.get("source_file_name", file_name), r.get("ingestion_timestamp", load_time))
        )
    return spark.createDataFrame(data, model.RAW_SCHEMA)
