"""Wide rows are sorted and sent as seldom as possible."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from rows import raw_rows
from strikemart import model
from strikemart.operators import facts, incremental, sketches
from strikemart.operators.staging import stage_incidents
from strikemart.plans import analyses, jobs, mart
from strikemart.sources import storage, tables
from strikemart.streaming import ingest


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_first_version_is_found_without_sorting_rows_before_they_are_sent(spark):
    rows = spark.createDataFrame([(1, "b", 2), (1, "a", 1), (2, "b", 3), (None, "c", 4), (None, "c", 4)], "record_id long, batch_id string, v int")
    first = facts.first_version(rows)
    assert plan(first).count("Sort ") == 1
    assert sorted(first.collect(), key=str) == sorted([(1, "a", 1), (2, "b", 3), (None, "c", 4)], key=str)


def test_a_resent_row_is_sent_once_to_be_compared(spark):
    changes = incremental.ignored_corrections(stage_incidents(raw_rows(spark, [{}])))
    assert "_w0" not in plan(changes)  # Spark's name of a copy made for a window


def test_rows_stay_where_they_are_to_meet_a_batch_list_that_seems_large(spark):
    rows = raw_rows(spark, [{"record_id": 1, "batch_id": "a"}, {"record_id": 2, "batch_id": "b"}])
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1")
    try:
        kept = mart.restrict_to_batches(rows, spark.createDataFrame([("b",)], "batch_id string"))
        assert "hashpartitioning" not in plan(kept)
        assert [r.record_id for r in kept.collect()] == [2]
    finally:
        spark.conf.set(limit, before)


def test_a_task_holds_sketches_of_few_columns(spark):
    profiles = sketches.profile_batches(raw_rows(spark, [{}, {"batch_id": "b"}]))
    assert plan(profiles).count("Generate inline") == -(-len(model.RAW_SCHEMA) // sketches.COLUMNS_TOGETHER)
    assert profiles.count() == 2 * len(model.RAW_SCHEMA)


def test_a_task_reads_small_parts_of_the_raw_table(spark, tmp_path):
    raw_rows(spark, [{}]).write.parquet(str(tmp_path / "strike_reports.parquet"))
    limit = "spark.sql.files.maxPartitionBytes"
    plain, own = spark.newSession(), spark.newSession()
    own.conf.set(limit, "64MB")
    for session, expected in ((plain, "16MB"), (own, "64MB")):
        assert tables.raw_reports(session, str(tmp_path)).count() == 1
        assert session.conf.get(limit) == expected


def test_a_task_joins_small_shuffled_parts(spark, tmp_path):
    raw_rows(spark, [{}]).write.parquet(str(tmp_path / "strike_reports.parquet"))
    limit = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    plain, own = spark.newSession(), spark.newSession()
    own.conf.set(limit, "32MB")
    for session, expected in ((plain, "8MB"), (own, "32MB")):
        assert tables.raw_reports(session, str(tmp_path)).count() == 1
        assert session.conf.get(limit) == expected


def test_stored_rows_are_small_enough_to_join_where_facts_are(spark):
    many = spark.range(200_000)
    few = storage.store_rows(many.where("id % 100000 = 0"))
    assert "BroadcastHashJoin" in plan(many.join(few, "id"))
    assert sorted(r.id for r in few.collect()) == [0, 100_000]


def test_only_what_the_damage_risk_needs_is_kept_of_facts(spark, tmp_path, monkeypatch):
    raw_rows(spark, [{"record_id": 1}, {"record_id": 2, "incident_year": 2013}]).write.parquet(str(tmp_path / "strike_reports.parquet"))
    kept = []
    store = storage.store_rows
    monkeypatch.setattr(storage, "store_rows", lambda df: (kept.append(df.columns), store(df))[1])
    assert [r.record_id for r in analyses.damage_risk_scores(spark, str(tmp_path)).collect()] == [1]
    assert len(kept) == 1 and not {"date_id", "batch_id", "nose_damage"} & set(kept[0])


def test_ids_are_made_for_members_and_not_for_each_report_that_is_looked_up(spark, tmp_path):
    rows = [{"record_id": 1}, {"record_id": 2, "airport": None, "species_name": " "}, {"record_id": 3, "incident_day": None}, {"record_id": 4, "incident_day": 15}]
    raw_rows(spark, rows).write.parquet(str(tmp_path / "strike_reports.parquet"))
    latest = jobs.recent_incidents(spark, str(tmp_path), k=3)
    assert "md5(" not in plan(latest)
    assert [(r["rank"], r.full_date.day, r.airport_name, r.species_name) for r in latest.collect()] == [
        (1, 15, "TEST FIELD", "TEST GULL"), (2, 14, "TEST FIELD", "TEST GULL"), (3, 14, "UNKNOWN", "UNKNOWN"),
    ]
    named = jobs.recent_incidents(spark, str(tmp_path), airport_name="UNKNOWN")
    assert [r["rank"] for r in named.collect()] == [1]


def test_landed_lines_stay_where_they_are_to_meet_their_header(spark):
    # Made up for the test: two files of one column each.
    rows = [(path, dt.datetime(2024, 1, 1), 0, n, line) for path in ("a", "b") for n, line in enumerate(("Record ID", "7"))]
    lines = spark.createDataFrame(rows, "path string, modified_at timestamp, block long, line_no long, line string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1")
    try:
        parsed = ingest.parsed_lines(lines, T.StructType([T.StructField("record_id", T.LongType())]))
        assert "SortMergeJoin" not in plan(parsed)
        assert sorted((r.path, r.fits, r.record_id) for r in parsed.collect()) == [("a", True, 7), ("b", True, 7)]
    finally:
        spark.conf.set(limit, before)
