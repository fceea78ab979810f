"""Runs that store tables: gating, safe replacement, backlog replays, the scheduled run and the stream."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import folder
from strikemart import model
from strikemart.operators import batches, quality
from strikemart.operators.staging import stage_incidents
from strikemart.plans import backlog, jobs
from strikemart.plans import mart as marts
from strikemart.sources import landing, storage, tables
from rows import raw_rows


def fresh() -> str:
    return tempfile.mkdtemp(prefix="strikemart-test-")


def test_failing_batch_writes_nothing(spark):
    raw = raw_rows(spark, [{"record_id": 1}, {"record_id": 1, "flight_phase": "HOVER"}])
    out = fresh()
    with pytest.raises(quality.QualityGateError):
        marts.store_batch_mart(marts.gated_batch(raw, "20240101000000"), f"{out}/mart")
    assert not os.path.exists(f"{out}/mart")


def test_failed_build_keeps_the_old_table(spark):
    path = f"{fresh()}/dim"
    good = spark.createDataFrame([(1, "a")], "id long, v string")
    storage.replace_table(good, path)
    bad = spark.createDataFrame([(2, "b")], "id long, v string").select(
        F.col("id"), F.raise_error(F.lit("build failed")).cast("string").alias("v")
    )
    with pytest.raises(Exception):
        storage.replace_table(bad, path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, "a")]


def test_impossible_date_fails_the_fact_build(spark):
    raw = raw_rows(spark, [{"record_id": 1, "incident_month": 2, "incident_day": 30}])
    from strikemart.operators import facts

    with pytest.raises(Exception):
        facts.fact_build(stage_incidents(raw)).collect()


def test_full_history_first_version_wins(spark):
    b1 = raw_rows(spark, [{"record_id": 1, "height": 10.0}, {"record_id": 2}], batch_id="20240101000000")
    b2 = raw_rows(spark, [{"record_id": 1, "height": 99.0}, {"record_id": 3}], batch_id="20240101000500")
    b3 = raw_rows(spark, [{"record_id": 4}, {"record_id": 4}], batch_id="20240101001000")
    m = marts.full_history_mart(b1.unionByName(b2).unionByName(b3))
    rows = {r["record_id"]: r for r in m.fact.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["height"] == 10.0 and rows[1]["batch_id"] == "20240101000000"


def test_backlog_load_is_replay_safe(spark):
    work = fresh()
    raw = raw_rows(spark, [{"record_id": 1}], batch_id="20240101000000").unionByName(
        raw_rows(spark, [{"record_id": 2}, {"record_id": 1, "height": 5.0}], batch_id="20240101000500")
    ).unionByName(raw_rows(spark, [{"record_id": 3, "radome_strike": 2}], batch_id="20240101001000"))
    log = spark.createDataFrame(
        [
            (1, "20240101000000", "a.csv", dt.datetime(2024, 1, 1, 0, 0), "ANALYTIC", dt.datetime(2024, 1, 1, 0, 1)),
            (2, "20240101000500", "b.csv", dt.datetime(2024, 1, 1, 0, 5), "PROCESSED", dt.datetime(2024, 1, 1, 0, 6)),
            (3, "20240101001000", "c.csv", dt.datetime(2024, 1, 1, 0, 10), "PROCESSED", dt.datetime(2024, 1, 1, 0, 11)),
        ],
        model.BATCH_LOG_SCHEMA,
    )
    storage.append_rows(log, f"{work}/log")
    loaded = raw.where(F.col("batch_id") == "20240101000000")
    marts.store_full_history_mart(loaded, f"{work}/mart")
    added = backlog.load_backlog(raw, f"{work}/mart", f"{work}/log", dt.datetime(2024, 1, 1, 1))
    assert sorted(r["record_id"] for r in added.collect()) == [2]
    status = {r["batch_id"]: r["process_status"] for r in batches.current_status(spark.read.parquet(f"{work}/log")).collect()}
    assert status == {"20240101000000": "ANALYTIC", "20240101000500": "ANALYTIC", "20240101001000": "FAILED_ANALYTIC"}
    again = backlog.load_backlog(raw, f"{work}/mart", f"{work}/log", dt.datetime(2024, 1, 1, 2))
    assert again.count() == 0
    fact = marts.read_mart(spark, f"{work}/mart").fact
    assert sorted(r["record_id"] for r in fact.collect()) == [1, 2]


def test_latest_file_scan_rules(spark):
    listing = spark.createDataFrame(
        [
            ("/landing/strikes/a.csv", "a.csv", dt.datetime(2024, 1, 1, 0, 0), 10, False),
            ("/landing/strikes/b.CSV", "b.CSV", dt.datetime(2024, 1, 2), 10, False),
            ("/landing/strikes/c.csv.part", "c.csv.part", dt.datetime(2024, 1, 3), 10, False),
            ("/landing/strikes/sub/d.csv", "d.csv", dt.datetime(2024, 1, 4), 10, False),
            ("/landing/strikes/e.csv", "e.csv", dt.datetime(2024, 1, 1, 0, 0), 0, False),
        ],
        "path string, file_name string, modified_at timestamp, size_bytes long, is_directory boolean",
    )
    assert landing.latest_file_scan(listing, "/landing/strikes").first()["file_name"] == "e.csv"
    with pytest.raises(landing.LandingError):
        landing.latest_file_scan(listing.where("file_name <> 'a.csv' and file_name <> 'e.csv'"), "/landing/strikes")


def test_scheduled_refresh_run(spark):
    data = folder("sf0.001")
    out = jobs.scheduled_refresh_run(spark, data, work_folder=fresh())
    batch_ids = {r["batch_id"] for r in out.select("batch_id").distinct().collect()}
    assert len(batch_ids) == 1
    assert next(iter(batch_ids)) > tables.greatest_batch_id(tables.raw_reports(spark, data))
    assert out.count() > 0


def test_raw_table_created_once_and_appended(spark):
    path = fresh() + "/raw"
    empty = storage.create_table_if_absent(spark, path, model.RAW_SCHEMA, ["batch_id"])
    assert empty.count() == 0 and empty.schema == model.RAW_SCHEMA
    rows = raw_rows(spark, [{"record_id": 1}, {"record_id": 1}])
    storage.append_rows(rows, path, ["batch_id"])
    storage.create_table_if_absent(spark, path, model.RAW_SCHEMA, ["batch_id"])
    stored = storage.read_batches(spark, path, model.RAW_SCHEMA)
    assert stored.count() == 2
    assert stored.first()["batch_id"] == "20240101000000"
