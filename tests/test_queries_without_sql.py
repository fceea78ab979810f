"""Queries with no reference SQL, checked against brute force, exact laws or accuracy bounds."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from conftest import duck, folder
from strikemart import model
from strikemart.operators import batches
from strikemart.plans import jobs
from strikemart.plans.reference_sql import SQL

RAW_COLUMNS = [n for n, _ in model.RAW_REPORT_COLUMNS + model.LINEAGE_COLUMNS]


def _as_text(v):
    """Rendering of a stored value as the profiles state it."""
    if v is None:
        return None
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, dt.datetime):
        v = v.astimezone(dt.timezone.utc) if v.tzinfo else v
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(v)


@pytest.fixture(scope="module")
def raw_columns():
    table = pq.read_table(folder("sf0.001") + "/strike_reports.parquet").to_pydict()
    return {c: [_as_text(v) for v in table[c]] for c in RAW_COLUMNS}


def test_distinct_values_brute_force(spark, raw_columns):
    got = {(r["column_name"], r["value"]) for r in jobs.distinct_values(spark, folder("sf0.001")).collect()}
    want = {(c, v) for c, vals in raw_columns.items() for v in vals}
    assert got == want


def test_cardinality_profile_brute_force(spark, raw_columns):
    rows = jobs.cardinality_profile(spark, folder("sf0.001")).collect()
    assert [r["column_name"] for r in rows] == RAW_COLUMNS
    for r in rows:
        vals = set(raw_columns[r["column_name"]])
        assert r["unique_count"] == len(vals)
        shown = sorted(v for v in vals if v is not None)
        expected = ", ".join(f"'{v}'" for v in shown) if len(vals) < 10 else ""
        assert r["values_text"] == expected


def test_approx_cardinality_within_bounds(spark, raw_columns):
    rows = jobs.approx_cardinality_profile(spark, folder("sf0.001")).collect()
    assert [r["column_name"] for r in rows] == RAW_COLUMNS
    for r in rows:
        exact = len({v for v in raw_columns[r["column_name"]] if v is not None})
        if exact < 100:
            assert r["approx_distinct"] == exact
        else:
            assert abs(r["approx_distinct"] - exact) <= 0.05 * exact


def test_sequence_keys_number_new_members_after_existing(spark):
    data = folder("sf0.01")
    got = jobs.sequence_keys(spark, data).collect()
    con = duck(data)
    new_members = {tuple(r) for r in con.sql(SQL["dim_append_new"]).fetchall()}
    before = con.sql(SQL["dim_append_new"].split("SELECT DISTINCT airport_id")[0]
                     + "SELECT count(*) FROM (SELECT DISTINCT airport_id, airport_name, state, faa_region FROM ok"
                     + " WHERE airport_id IS NOT NULL)").fetchall()[0][0]
    assert {tuple(r)[1:] for r in got} == new_members
    assert sorted(r["id"] for r in got) == list(range(before + 1, before + len(new_members) + 1))


def test_batch_status_appends_one_event(spark):
    data = folder("sf0.001")
    log = duck(data).sql("SELECT * FROM batch_log").fetchall()
    after = jobs.batch_status(spark, data, status=model.ANALYTIC).collect()
    assert len(after) == len(log) + 1
    newest = max(after, key=lambda r: r["event_id"])
    assert newest["event_id"] == max(r[0] for r in log) + 1
    assert newest["process_status"] == model.ANALYTIC
    current = {r["batch_id"]: r["process_status"] for r in batches.current_status(spark.createDataFrame(after)).collect()}
    assert current[newest["batch_id"]] == model.ANALYTIC


def test_backlog_load_adds_unseen_records_of_passing_pending_batches(spark):
    data = folder("sf0.1")
    con = duck(data)
    added = jobs.incremental_backlog_load(spark, data).collect()
    pending = {r[0] for r in con.sql(SQL["pending_batches"]).fetchall()}
    gate = con.sql(SQL["quality_gate"]).fetchall()
    failing = {b for b, _, _, _, passed in gate if not passed}
    impossible = {r[0] for r in con.sql(SQL["fact_dropped_dates"]).fetchall() if r[3] > 0}
    loadable = pending - failing - impossible
    assert {r["batch_id"] for r in added} <= loadable
    ids = [r["record_id"] for r in added]
    assert len(ids) == len(set(ids))
