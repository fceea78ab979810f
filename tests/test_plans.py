"""Plan checks: filters reach the scan, no Python UDFs or cartesian products, partitions are pruned,
and reports come back in their stated order."""

from __future__ import annotations

import tempfile

import pytest

from conftest import folder
from strikemart.operators import reports
from strikemart.operators.staging import stage_incidents
from strikemart.plans import jobs
from strikemart.plans import mart as marts
from strikemart.sources import tables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_batch_filter_reaches_the_scan(spark, capsys):
    raw = tables.raw_reports(spark, folder("sf0.001"))
    text = plan_text(stage_incidents(raw, "20240304061000").select("record_id", "airport_name"), capsys)
    assert "EqualTo(batch_id,20240304061000)" in text
    assert "ReadSchema: struct<record_id:bigint,airport:string,batch_id:string>" in text


@pytest.mark.parametrize(
    "name",
    ["quality_gate", "fact_build", "kpis", "top_species", "recent_incidents", "check_accepted_values",
     "null_profile", "exclude_unknown", "anti_join_new_rows", "pending_batches"],
)
def test_no_python_udf_or_cartesian_product(spark, capsys, name):
    text = plan_text(getattr(jobs, name)(spark, folder("sf0.001")), capsys)
    for op in FORBIDDEN:
        assert op not in text


def test_fact_build_needs_no_join(spark, capsys):
    text = plan_text(jobs.fact_build(spark, folder("sf0.001")), capsys)
    assert "Join" not in text and "Exchange" not in text


def test_stored_fact_prunes_year_partitions(spark, capsys):
    work = tempfile.mkdtemp(prefix="strikemart-test-")
    raw = tables.raw_reports(spark, folder("sf0.001"))
    marts.store_full_history_mart(raw, f"{work}/mart")
    m = marts.read_mart(spark, f"{work}/mart")
    flt = reports.ReportFilter("2015-01-01", "2015-09-30", None)
    text = plan_text(reports.kpis(m.fact, m.dims["dim_airport"], flt), capsys)
    assert "PartitionFilters: [isnotnull(incident_year" in text
    assert "incident_year#" in text and "<= 2015" in text


def test_report_order(spark):
    m = marts.full_history_mart(tables.raw_reports(spark, folder("sf0.001")))
    years = [r["year"] for r in reports.yearly_trend(m.fact).collect()]
    assert years == sorted(years)
    phases = [(r["total_incidents"], r["flight_phase"]) for r in
              reports.phase_distribution(m.fact, m.dims["dim_flight_phase"]).collect()]
    assert phases == sorted(phases, key=lambda p: (-p[0], p[1]))
    detail = reports.recent_incidents(m.fact, m.dims, None, 50).collect()
    assert [r["rank"] for r in detail] == list(range(1, 51))
    dates = [r["full_date"] for r in detail]
    assert dates == sorted(dates, reverse=True)
    shares = reports.phase_share(reports.phase_distribution(m.fact, m.dims["dim_flight_phase"])).collect()
    assert abs(sum(r["share"] for r in shares) - 1.0) < 1e-9
