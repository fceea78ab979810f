"""Part damage per aircraft type and the lookups of one-column dimensions."""

from __future__ import annotations

from conftest import folder
from strikemart import model
from strikemart.operators.reports import part_damage_by_aircraft_type
from strikemart.operators.staging import stage_incidents
from strikemart.plans import jobs
from strikemart.sources import tables


def test_part_damage_counts(spark):
    flags = ", ".join(f"{c} long" for c in model.PART_FLAG_COLUMNS)

    def row(aircraft, **hits):
        return (aircraft, *[hits.get(c, 0) for c in model.PART_FLAG_COLUMNS])

    fact = spark.createDataFrame(
        [row(1, nose_strike=1, nose_damage=1), row(2, nose_damage=1, tail_strike=None), row(3)], f"aircraft_id long, {flags}"
    )
    dim = spark.createDataFrame([(1, "A"), (2, "A"), (3, "UNKNOWN")], "id long, aircraft_type string")
    rows = part_damage_by_aircraft_type(fact, dim).collect()
    assert len(rows) == 2 * 14
    found = {(r["aircraft_type"], r["part"]): tuple(r)[2:] for r in rows}
    assert found["A", "nose"] == (2, 1, 2, 1.0)
    assert found["A", "tail"] == (2, 0, 0, 0.0)
    assert found["UNKNOWN", "nose"] == (1, 0, 0, 0.0)


def test_single_key_lookup_finds_one_member_per_row(spark):
    raw = tables.raw_reports(spark, folder("sf0.001"))
    staged = stage_incidents(raw, tables.greatest_batch_id(raw))
    keys = jobs.single_key_lookup(spark, folder("sf0.001"))
    assert keys.count() == staged.count()
    assert keys.select("visibility_id").distinct().count() == staged.select("visibility").distinct().count()
    assert keys.where(" or ".join(f"{c} is null" for c in keys.columns if c != "record_id")).isEmpty()
