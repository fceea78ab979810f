"""Jobs that store tables: repeated runs, failed runs and odd landing lines."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from conftest import folder
from strikemart import model
from strikemart.operators import incremental
from strikemart.operators.staging import stage_incidents
from strikemart.plans import backlog, jobs, refresh
from strikemart.plans import mart as marts
from strikemart.sources import landing, storage, tables
from strikemart.streaming import ingest
from rows import raw_rows

LOADED = "sf0.001"
# The smallest tables have no pending batch that passes all rules.
WITH_PASSING_BACKLOG = "sf0.1"


def _current(spark, path):
    from strikemart.operators.batches import current_status

    return {r["batch_id"]: r["process_status"] for r in current_status(spark.read.parquet(path)).collect()}


def test_backlog_fails_cleanly_is_retried_and_then_adds_nothing(spark, tmp_path, monkeypatch):
    work = str(tmp_path)

    def facts():
        return marts.read_mart(spark, f"{work}/mart").fact.count()

    def broken(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(backlog, "_new_rows", broken)
        with pytest.raises(RuntimeError):
            jobs.incremental_backlog_load(spark, folder(WITH_PASSING_BACKLOG), work_folder=work)
    before = facts()
    status = _current(spark, f"{work}/batch_log")
    assert model.FAILED_ANALYTIC in status.values()
    assert model.ANALYTIC_RUNNING not in status.values()

    added = jobs.incremental_backlog_load(spark, folder(WITH_PASSING_BACKLOG), work_folder=work).count()
    after = facts()
    assert added > 0
    assert after == before + added

    assert jobs.incremental_backlog_load(spark, folder(WITH_PASSING_BACKLOG), work_folder=work).count() == 0
    assert facts() == after


def test_status_and_registration_append_to_one_log(spark, tmp_path):
    first = jobs.batch_status(spark, folder(LOADED), out_folder=str(tmp_path)).count()
    again = jobs.batch_status(spark, folder(LOADED), out_folder=str(tmp_path))
    assert again.count() == first + 1
    log = spark.read.parquet(f"{tmp_path}/batch_log")
    events = {tuple(r) for r in log.collect()}
    for _ in range(2):
        jobs.batch_register(spark, folder(LOADED), out_folder=str(tmp_path))
        after = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/batch_log").collect()}
        assert events <= after
        assert {r[1] for r in after if r[4] == model.PENDING} == {r["batch_id"] for r in log.select("batch_id").distinct().collect()}


def test_a_killed_backlog_load_is_taken_up_by_the_next(spark, tmp_path, monkeypatch):
    loaded, waiting = "20240101000000", "20240101000500"
    raw = raw_rows(spark, [{"record_id": 1}], loaded).unionByName(raw_rows(spark, [{"record_id": 2}], waiting))
    marts.store_full_history_mart(raw.where(f"batch_id = '{loaded}'"), f"{tmp_path}/mart")
    now = dt.datetime(2024, 1, 2)
    events = [(1, loaded, "a.csv", now, model.ANALYTIC, now), (2, waiting, "b.csv", now, model.PROCESSED, now)]
    spark.createDataFrame(events, model.BATCH_LOG_SCHEMA).write.parquet(f"{tmp_path}/log")

    def killed(*_):
        raise KeyboardInterrupt

    load = lambda minutes: backlog.load_backlog(raw, f"{tmp_path}/mart", f"{tmp_path}/log", now + dt.timedelta(minutes=minutes))
    with monkeypatch.context() as m:
        m.setattr(backlog, "_new_rows", killed)
        with pytest.raises(KeyboardInterrupt):
            load(1)
    assert _current(spark, f"{tmp_path}/log")[waiting] == model.ANALYTIC_RUNNING
    assert [r["record_id"] for r in load(2).collect()] == [2]
    assert set(_current(spark, f"{tmp_path}/log").values()) == {model.ANALYTIC}
    assert load(3).count() == 0


def test_a_backlog_load_reads_the_raw_table_once(spark, tmp_path, monkeypatch):
    loaded, good, bad = "20240101000000", "20240101000500", "20240101001000"
    odd = {"airport": None, "state": " ", "engines": None, "incident_day": 15}
    rows = [
        {"record_id": 1, "batch_id": loaded},
        {"record_id": 1, "batch_id": good, "airport": "RENAMED FIELD"},
        {"record_id": 2, "batch_id": good} | odd,
        {"record_id": 3, "batch_id": good, "incident_month": None, "species_id": "S2"},
        {"record_id": 4, "batch_id": bad, "species_id": "S3"},
        {"record_id": 4, "batch_id": bad, "species_id": "S3"},
    ]
    raw_rows(spark, rows).write.parquet(f"{tmp_path}/raw")
    raw = tables.read_raw_reports(spark, f"{tmp_path}/raw")
    marts.store_full_history_mart(raw.where(f"batch_id = '{loaded}'"), f"{tmp_path}/mart")
    now = dt.datetime(2024, 1, 2)
    events = [(i, b, "a.csv", now, s, now) for i, (b, s) in enumerate([(loaded, model.ANALYTIC), (good, model.PROCESSED), (bad, model.PROCESSED)])]
    spark.createDataFrame(events, model.BATCH_LOG_SCHEMA).write.parquet(f"{tmp_path}/log")

    computed = []
    for name in ("materialize", "store_rows"):
        run = getattr(storage, name)
        monkeypatch.setattr(storage, name, lambda df, run=run: (computed.append(df._jdf.queryExecution().executedPlan().toString()), run(df))[1])
    added = backlog.load_backlog(raw, f"{tmp_path}/mart", f"{tmp_path}/log", now + dt.timedelta(minutes=1))
    assert sum(f"{tmp_path}/raw" in plan for plan in computed) == 1

    assert [(r["record_id"], r["batch_id"]) for r in added.collect()] == [(2, good)]
    dims = marts.read_mart(spark, f"{tmp_path}/mart").dims
    assert {(r["airport_name"], r["state"]) for r in dims["dim_airport"].collect()} == {("TEST FIELD", "TX"), ("RENAMED FIELD", "TX"), ("UNKNOWN", "UNKNOWN")}
    assert sorted(r["species_id"] for r in dims["dim_species"].collect()) == ["S1", "S2"]
    assert sorted(r["full_date"].day for r in dims["dim_date"].collect()) == [14, 15]
    assert _current(spark, f"{tmp_path}/log") == {loaded: model.ANALYTIC, good: model.ANALYTIC, bad: model.FAILED_ANALYTIC}


def test_a_stream_leaves_older_batches_and_their_facts_unread(spark, tmp_path):
    old, new = "20240101000000", "20240101000500"
    targets = ingest.StreamTargets(*[f"{tmp_path}/{name}" for name in ("raw", "mart", "checkpoint", "log")])
    marts.store_full_history_mart(raw_rows(spark, [{"record_id": 1}, {"record_id": 2}], old), targets.mart_folder)
    assert ingest.streamed_facts(spark, targets).count() == 0
    raw_rows(spark, [{"record_id": 2}, {"record_id": 3}], new).write.partitionBy("batch_id").parquet(targets.raw_folder)
    # Made up for the test: a loaded batch whose file fails whoever reads it.
    (tmp_path / "raw" / f"batch_id={old}").mkdir()
    (tmp_path / "raw" / f"batch_id={old}" / "part-0.parquet").write_text("not a Parquet file")
    now = dt.datetime(2024, 1, 2)
    events = [(1, old, "a.csv", now, model.ANALYTIC, now), (2, new, "b.csv", now, model.PROCESSED, now)]
    spark.createDataFrame(events, model.BATCH_LOG_SCHEMA).write.parquet(targets.log)
    spark.createDataFrame([("b.csv", "b.csv", new, now, False), ("c.csv", "c.csv", "0", now, True)], ingest.FILES_SCHEMA).write.mode("append").parquet(targets.files)

    raw = storage.read_batches(spark, targets.raw_folder, model.RAW_SCHEMA)
    backlog.load_backlog(raw, targets.mart_folder, targets.log, now + dt.timedelta(minutes=1))
    added = ingest.streamed_facts(spark, targets)
    assert [(r["record_id"], r["batch_id"]) for r in added.collect()] == [(3, new)]
    assert f"GreaterThanOrEqual(batch_id,{new})" in added._jdf.queryExecution().executedPlan().toString()


def test_the_default_run_time_follows_the_landed_file_that_is_loaded(spark):
    data = folder(LOADED)
    assert landing.batch_id_of(refresh.default_run_time(tables.landed_files(spark, data), tables.raw_reports(spark, data))) == "20240304062600"


def test_counts_go_on_after_a_restart_and_count_nothing_twice(spark, tmp_path):
    def land(rows):
        raw_rows(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/strike_reports.parquet")

    def counted():
        return {(str(r["month"]), r["airport_id"]): r["total_incidents"] for r in jobs.live_monthly_counts(spark, f"{tmp_path}/in", f"{tmp_path}/work").collect()}

    land([{"record_id": 1}, {"record_id": 1}, {"record_id": None}, {"record_id": 9, "incident_month": 13}])
    first = {("2015-03-01", "QABC"): 1}
    assert counted() == first
    land([{"record_id": 1}, {"record_id": 2, "incident_year": 1990, "airport_id": " "}, {"record_id": 1, "incident_month": 4}])
    assert counted() == first | {("1990-03-01", "UNKNOWN"): 1, ("2015-04-01", "QABC"): 1}
    assert counted() == first | {("1990-03-01", "UNKNOWN"): 1, ("2015-04-01", "QABC"): 1}


def test_lines_with_an_empty_first_or_a_huge_quoted_field_load(spark):
    lines = [(1, "Airport,Record ID"), (2, ",7"), (3, '"' + "a,b" * 40_000 + '",8'), (4, '"a ""b""",9')]
    rows = spark.createDataFrame(lines, "line_no long, line string")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("airport", T.StringType())])
    found = {r["record_id"]: r["airport"] for r in landing.parse_csv_lines(rows, schema).collect()}
    assert found == {7: None, 8: "a,b" * 40_000, 9: 'a "b"'}
    short = rows.union(spark.createDataFrame([(5, "only one field")], rows.schema))
    assert landing.parse_csv_lines(short, schema, "DROPMALFORMED").count() == 3


def test_batch_ids_are_utc():
    east = dt.timezone(dt.timedelta(hours=-5))
    assert landing.batch_id_of(dt.datetime(2024, 3, 4, 1, 30, 50, tzinfo=east)) == "20240304063050"


def test_new_members_and_facts_are_appended_once(spark, tmp_path):
    early = [{"record_id": 1, "airport_id": "QAAA"}, {"record_id": 2, "airport_id": "QAAB"}]
    late = [{"record_id": 2, "airport_id": "QAAB"}, {"record_id": 3, "airport_id": "QNEW"}]
    raw = raw_rows(spark, early, "20240101000000").unionByName(raw_rows(spark, late, "20240101000500"))
    raw.write.parquet(f"{tmp_path}/in/strike_reports.parquet")
    for added in (["QNEW"], []):
        rows = jobs.dim_append_new(spark, f"{tmp_path}/in", out_folder=f"{tmp_path}/dims").collect()
        assert [r["airport_id"] for r in rows] == added
        stored = spark.read.parquet(f"{tmp_path}/dims/dim_airport")
        assert sorted(r["airport_id"] for r in stored.collect()) == ["QAAA", "QAAB", "QNEW"]
        assert stored.select("id").distinct().count() == 3
    for added in ([3], []):
        rows = jobs.fact_append_new(spark, f"{tmp_path}/in", out_folder=f"{tmp_path}/facts").collect()
        assert [r["record_id"] for r in rows] == added
        path = f"{storage.current_version(spark, f'{tmp_path}/facts')}/{marts.FACT_TABLE}"
        assert sorted(r["record_id"] for r in marts.read_fact(spark, path).collect()) == [1, 2, 3]


def test_a_failed_mart_build_leaves_the_old_mart(spark, tmp_path):
    marts.store_batch_mart(stage_incidents(raw_rows(spark, [{"record_id": 1}])), str(tmp_path))
    impossible = raw_rows(spark, [{"record_id": 2, "airport_id": "QNEW", "incident_month": 2, "incident_day": 30}])
    with pytest.raises(Exception):
        marts.store_batch_mart(stage_incidents(impossible), str(tmp_path))
    kept = marts.read_mart(spark, str(tmp_path))
    assert [r["record_id"] for r in kept.fact.collect()] == [1]
    assert [r["airport_id"] for r in kept.dims["dim_airport"].collect()] == ["QABC"]


def test_corrections_are_compared_with_the_first_dated_load(spark):
    loads = [
        ("20240101000000", {"record_id": 1, "incident_day": None, "height": 5.0}),
        ("20240101000500", {"record_id": 1, "height": 12_500_000.0, "state": None}),
        ("20240101001000", {"record_id": 1, "height": 12_500_000.0, "state": None}),
        ("20240101001500", {"record_id": 1, "height": None, "state": "tx", "injuries": 2}),
        ("20240101001500", {"record_id": 2}),
    ]
    raw = reduce(DataFrame.unionByName, [raw_rows(spark, [row], batch) for batch, row in loads])
    found = {tuple(r) for r in incremental.ignored_corrections(stage_incidents(raw)).collect()}
    change = (1, "20240101001500")
    old = "20240101000500"
    assert found == {
        (*change, "height", old, "12500000.0", None),
        (*change, "state", old, "UNKNOWN", "tx"),
        (*change, "injuries", old, None, "2"),
    }
