"""Looking at raw rows, captions of the detail report and listing a real landing folder."""

from __future__ import annotations

import os

from rows import raw_rows
from strikemart.operators import profiling, reports
from strikemart.sources import landing


def test_preview_and_rows_with_a_missing_value(spark):
    raw = raw_rows(spark, [{"record_id": 3}, {"record_id": 1, "state": None}, {"record_id": 2}])
    assert [tuple(r) for r in profiling.preview(raw, ["record_id"], 2, ["record_id"]).collect()] == [(1,), (2,)]
    assert [r["record_id"] for r in profiling.rows_with_null(raw, "state").collect()] == [1]


def test_detail_captions(spark):
    detail = spark.createDataFrame([(1, "QAAA FIELD", 0)], "rank long, airport_name string, aircraft_damage long")
    assert reports.display_labels(detail).columns == ["rank", "Airport Name", "Aircraft Damage"]


def test_newest_file_of_a_real_folder(spark, tmp_path):
    for age, name in enumerate(["new.csv", "old.csv"]):
        (tmp_path / name).write_text("Record ID\n1\n")
        os.utime(tmp_path / name, (1_700_000_000 - age,) * 2)
    (tmp_path / "newer.txt").write_text("made up for the test")
    newest = landing.latest_file_scan(landing.list_folder(spark, str(tmp_path)), f"file:{tmp_path}").first()
    assert newest["file_name"] == "new.csv"
