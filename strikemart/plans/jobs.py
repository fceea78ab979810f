"""Named jobs: each takes a session and a folder of tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each reads the
stored tables of the folder (raw reports, batch log, landing listing and
lines, report requests), composes the operators and returns the lazy
result; jobs that store tables write them under a fresh folder in the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strikemart import model
from strikemart.functions.keys import surrogate_key
from strikemart.operators import batches, dimensions, facts, history, incremental, profiling, quality, reports
from strikemart.operators.staging import clean_columns, publish_staged_view, stage_incidents
from strikemart.plans import backlog, refresh, replacement
from strikemart.plans import mart as marts
from strikemart.plans import requests as report_queue
from strikemart.sources import landing
from strikemart.sources import storage, tables
from strikemart.session import new_work_dir
from strikemart.streaming import counts, ingest

STAGED_VIEW = "staged_strikes"

# -- helpers -------------------------------------------------------------------------------


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.raw_reports(spark, folder)


def _batch_or_latest(raw: DataFrame, batch_id: str | None) -> str:
    return batch_id if batch_id is not None else tables.greatest_batch_id(raw)


def _passing_before(raw: DataFrame, batch_id: str) -> DataFrame:
    """Staged rows of passing batches whose id is smaller than `batch_id`."""
    return marts.passing_staged_rows(raw.where(F.col("batch_id") < F.lit(batch_id)))


def _filter(start_date=None, end_date=None, airport_name=None) -> reports.ReportFilter:
    return reports.ReportFilter(start_date, end_date, airport_name)


# -- cleaning ------------------------------------------------------------------------------


def fill_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """The 18 descriptive text columns of every raw row, trimmed, with UNKNOWN for missing values."""
    return clean_columns(_raw(spark, folder), model.FILL_UNKNOWN_COLUMNS)


def code_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """The engine make code of every raw row as canonical text."""
    return clean_columns(_raw(spark, folder), ["engine_make"])


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """The first engine position of every raw row, trimmed, empty as null."""
    return clean_columns(_raw(spark, folder), ["engine1_position"])


def integer_code(spark: SparkSession, folder: str) -> DataFrame:
    """Engine positions 2 and 4 of every raw row as canonical integer text or null."""
    return clean_columns(_raw(spark, folder), ["engine2_position", "engine4_position"])


def recode_keep_null(spark: SparkSession, folder: str) -> DataFrame:
    """The third engine position of every raw row, with CHANGE CODE recoded to C."""
    return clean_columns(_raw(spark, folder), ["engine3_position"])


def recode_with_default(spark: SparkSession, folder: str) -> DataFrame:
    """The flight impact of every raw row with the two shutdown spellings merged."""
    return clean_columns(_raw(spark, folder), ["flight_impact"])


def yes_no_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """The warning flag of every raw row as Y, N or UNKNOWN."""
    return clean_columns(_raw(spark, folder), ["warning_issued"])


def exclude_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows of all batches with a real airport name."""
    staged = stage_incidents(_raw(spark, folder)).select("record_id", "batch_id", "airport_name")
    return reports.exclude_unknown(staged, "airport_name")


# -- keys and dimensions ---------------------------------------------------------------------


def surrogate_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged row with the airport key computed from its own attribute tuple."""
    staged = stage_incidents(_raw(spark, folder))
    attrs = model.DIMENSION_BY_NAME["dim_airport"].attributes
    return staged.select("record_id", "batch_id", surrogate_key(*attrs).alias("airport_key"))


def _history_dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    staged_ok = marts.passing_staged_rows(_raw(spark, folder))
    if name == "dim_date":
        return dimensions.build_date_dimension(staged_ok)
    return dimensions.build_dimension(staged_ok, model.DIMENSION_BY_NAME[name])


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Observed incident dates of the passing batches with calendar attributes."""
    return _history_dimension(spark, folder, "dim_date")


def dim_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Airport members of the passing batches."""
    return _history_dimension(spark, folder, "dim_airport")


def dim_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Operator members of the passing batches."""
    return _history_dimension(spark, folder, "dim_operator")


def dim_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft members (nine airframe and engine attributes) of the passing batches."""
    return _history_dimension(spark, folder, "dim_aircraft")


def dim_species(spark: SparkSession, folder: str) -> DataFrame:
    """Species members of the passing batches."""
    return _history_dimension(spark, folder, "dim_species")


def dim_visibility(spark: SparkSession, folder: str) -> DataFrame:
    """Light condition members of the passing batches."""
    return _history_dimension(spark, folder, "dim_visibility")


def dim_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Weather members of the passing batches; each combination is one member."""
    return _history_dimension(spark, folder, "dim_precipitation")


def dim_flight_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Flight phase members of the passing batches."""
    return _history_dimension(spark, folder, "dim_flight_phase")


def dim_warning(spark: SparkSession, folder: str) -> DataFrame:
    """Warning state members of the passing batches."""
    return _history_dimension(spark, folder, "dim_warning")


def dim_flight_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Flight impact members of the passing batches."""
    return _history_dimension(spark, folder, "dim_flight_impact")


def dim_species_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Species quantity band members of the passing batches."""
    return _history_dimension(spark, folder, "dim_species_quantity")


def unknown_member(spark: SparkSession, folder: str) -> DataFrame:
    """The airport dimension with a guaranteed all-UNKNOWN member."""
    spec = model.DIMENSION_BY_NAME["dim_airport"]
    return dimensions.unknown_member(_history_dimension(spark, folder, "dim_airport"), spec)


# -- lookups and fact ------------------------------------------------------------------------


def date_key_lookup(spark: SparkSession, folder: str, batch_id: str | None = None) -> DataFrame:
    """Staged rows of one batch with the date key found by joining the batch's date dimension."""
    raw = _raw(spark, folder)
    staged = stage_incidents(raw, _batch_or_latest(raw, batch_id))
    return facts.date_key_lookup(staged, dimensions.build_date_dimension(staged))


def composite_key_lookup(spark: SparkSession, folder: str, batch_id: str | None = None) -> DataFrame:
    """Staged rows of one batch with airport, operator and species keys found by joins on all attributes."""
    raw = _raw(spark, folder)
    staged = stage_incidents(raw, _batch_or_latest(raw, batch_id))
    dims = {n: dimensions.build_dimension(staged, model.DIMENSION_BY_NAME[n])
            for n in ("dim_airport", "dim_operator", "dim_species")}
    return facts.composite_key_lookup(staged, dims)


def null_safe_key_lookup(spark: SparkSession, folder: str, batch_id: str | None = None) -> DataFrame:
    """Staged rows of one batch with the aircraft key found by a null-safe nine-column join."""
    raw = _raw(spark, folder)
    staged = stage_incidents(raw, _batch_or_latest(raw, batch_id))
    dim = dimensions.build_dimension(staged, model.DIMENSION_BY_NAME["dim_aircraft"])
    return facts.null_safe_key_lookup(staged, dim)


def single_key_lookup(spark: SparkSession, folder: str, batch_id: str | None = None) -> DataFrame:
    """Staged rows of one batch with the keys of the six one-column dimensions found by joins."""
    raw = _raw(spark, folder)
    staged = stage_incidents(raw, _batch_or_latest(raw, batch_id))
    specs = [d for d in model.DIMENSIONS if len(d.attributes) == 1]
    keys = ["visibility_id", "precipitation_id", "flight_phase_id", "warning_id", "flight_impact_id", "species_quantity_id"]
    rows = staged.select("record_id", *[d.attributes[0] for d in specs])
    for d in specs:
        rows = facts.key_lookup(rows, dimensions.build_dimension(staged, d), list(d.attributes), d.key_column)
    return rows.select("record_id", *keys)


def fact_build(spark: SparkSession, folder: str, batch_id: str | None = None) -> DataFrame:
    """The facts of one batch (keys computed from each row's own attributes)."""
    raw = _raw(spark, folder)
    return facts.fact_build(stage_incidents(raw, _batch_or_latest(raw, batch_id)))


def fact_dropped_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: staged rows and those left out of the fact for a missing or impossible date."""
    return quality.fact_dropped_dates(stage_incidents(_raw(spark, folder)))


# -- data rules ------------------------------------------------------------------------------


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and required column: null rows."""
    return quality.check_not_null(stage_incidents(_raw(spark, folder)))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Record ids repeated within a batch, with their row counts."""
    return quality.check_unique(stage_incidents(_raw(spark, folder)))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, column and value: staged category values outside the accepted lists."""
    return quality.check_accepted_values(stage_incidents(_raw(spark, folder)))


def check_binary_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and flag column: values that are neither 0 nor 1."""
    return quality.check_binary_flags(stage_incidents(_raw(spark, folder)))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """All forty rules for every batch, with failing rows and pass or fail."""
    return quality.quality_gate(stage_incidents(_raw(spark, folder)))


# -- marts -----------------------------------------------------------------------------------


def full_history_mart(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Build and store the accumulated mart (eleven dimensions, then the fact); returns the stored fact."""
    out_folder = out_folder or new_work_dir(spark, "history-mart")
    return marts.store_full_history_mart(_raw(spark, folder), out_folder).fact


def build_mart_from_latest_batch(
    spark: SparkSession, folder: str, out_folder: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """Main run: gate the newest batch, then replace the dimensions and the fact with its mart.

    The batch's staged rows are published as the view `staged_strikes`. A failing
    rule raises before anything is written. Returns the stored fact.
    """
    raw = _raw(spark, folder)
    batch_id = _batch_or_latest(raw, batch_id)
    publish_staged_view(raw, STAGED_VIEW, batch_id)
    staged = marts.gated_batch(raw, batch_id)
    out_folder = out_folder or new_work_dir(spark, "batch-mart")
    return marts.store_batch_mart(staged, out_folder).fact


def table_materialize(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Replace a dimension table with the airport members of the newest batch; returns the table."""
    raw = _raw(spark, folder)
    staged = stage_incidents(raw, tables.greatest_batch_id(raw))
    rows = dimensions.build_dimension(staged, model.DIMENSION_BY_NAME["dim_airport"])
    out_folder = out_folder or new_work_dir(spark, "materialize")
    return storage.replace_table(rows, f"{out_folder}/dim_airport")


def partitioned_fact_write(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Store the newest batch's facts partitioned by year and clustered by keys; returns them read back."""
    raw = _raw(spark, folder)
    fact = facts.fact_build(stage_incidents(raw, tables.greatest_batch_id(raw)))
    out_folder = out_folder or new_work_dir(spark, "fact")
    version = storage.new_version(out_folder)
    stored = marts.write_fact(fact, f"{version}/{marts.FACT_TABLE}")
    storage.publish_version(spark, out_folder, version)
    return stored


def batch_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per batch."""
    return storage.batch_row_count(_raw(spark, folder))


# -- incremental -----------------------------------------------------------------------------


def anti_join_new_rows(spark: SparkSession, folder: str, batch_id: str | None = None) -> DataFrame:
    """(record_id, batch_id) of a batch's staged rows whose id no earlier batch carries."""
    raw = _raw(spark, folder)
    b = _batch_or_latest(raw, batch_id)
    earlier = raw.where(F.col("batch_id") < F.lit(b))
    return incremental.new_record_rows(stage_incidents(raw, b), earlier)


def dim_append_new(spark: SparkSession, folder: str, batch_id: str | None = None,
                   dimension: str = "dim_airport", out_folder: str | None = None) -> DataFrame:
    """Append a batch's new members to a stored dimension; returns the members added.

    The table under `out_folder` is made from the earlier passing batches by
    the first run there. Its members are never changed, and a repeated run adds
    nothing.
    """
    raw = _raw(spark, folder)
    b = _batch_or_latest(raw, batch_id)
    spec = model.DIMENSION_BY_NAME[dimension]
    path = f"{out_folder or new_work_dir(spark, 'dimension')}/{dimension}"
    if not storage.table_exists(spark, path):
        dimensions.build_dimension(_passing_before(raw, b), spec).write.parquet(path)
    existing = spark.read.schema(marts.dimension_schema(dimension)).parquet(path)
    new = storage.materialize(incremental.dim_append_new(stage_incidents(raw, b), existing, spec))
    storage.append_rows(new.select(surrogate_key(*spec.attributes).alias("id"), *spec.attributes), path)
    return new


def dim_date_append_new(spark: SparkSession, folder: str, batch_id: str | None = None) -> DataFrame:
    """New observed dates of a batch, with Sunday as day 0."""
    raw = _raw(spark, folder)
    b = _batch_or_latest(raw, batch_id)
    existing = dimensions.observed_dates(_passing_before(raw, b))
    return incremental.dim_date_append_new(stage_incidents(raw, b), existing, sunday=0)


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What later batches correct in incidents that the accumulated mart keeps as first loaded."""
    return incremental.ignored_corrections(marts.passing_staged_rows(_raw(spark, folder)))


def dim_append_by_subkey(spark: SparkSession, folder: str, batch_id: str | None = None) -> DataFrame:
    """New aircraft members of a batch, tested for novelty on the first four airframe columns."""
    raw = _raw(spark, folder)
    b = _batch_or_latest(raw, batch_id)
    spec = model.DIMENSION_BY_NAME["dim_aircraft"]
    existing = dimensions.build_dimension(_passing_before(raw, b), spec)
    return incremental.dim_append_by_subkey(stage_incidents(raw, b), existing, spec, list(spec.attributes[:4]))


def sequence_keys(spark: SparkSession, folder: str, batch_id: str | None = None) -> DataFrame:
    """New airport members of a batch numbered after a serial-keyed dimension of earlier batches."""
    raw = _raw(spark, folder)
    b = _batch_or_latest(raw, batch_id)
    spec = model.DIMENSION_BY_NAME["dim_airport"]
    attrs = list(spec.attributes)
    members = dimensions.build_dimension(_passing_before(raw, b), spec).select(*attrs)
    existing = storage.materialize(dimensions.number_members(members, attrs))
    new = incremental.dim_append_new(stage_incidents(raw, b), existing, spec)
    return dimensions.sequence_keys(existing, new, attrs)


def fact_append_new(spark: SparkSession, folder: str, batch_id: str | None = None, out_folder: str | None = None) -> DataFrame:
    """Append a passing batch's facts of unseen record ids to a stored fact; returns the facts added.

    The fact under `out_folder` is made from the earlier passing batches by the
    first run there. Stored facts are never changed, a failing batch adds
    nothing, and neither does a repeated run.
    """
    raw = _raw(spark, folder)
    b = _batch_or_latest(raw, batch_id)
    staged_b = stage_incidents(raw, b)
    verdict = quality.batch_verdicts(staged_b).first()
    candidates = facts.fact_build(staged_b)
    if verdict is None or not verdict["loadable"]:
        return candidates.limit(0)
    out_folder = out_folder or new_work_dir(spark, "fact")
    version = storage.current_version(spark, out_folder)
    if version is None:
        version = storage.new_version(out_folder)
        marts.write_fact(marts.history_fact(_passing_before(raw, b)), f"{version}/{marts.FACT_TABLE}")
        storage.publish_version(spark, out_folder, version)
    path = f"{version}/{marts.FACT_TABLE}"
    new = storage.store_rows(incremental.fact_append_new(candidates, marts.read_fact(spark, path)))
    marts.append_fact(new, path)
    return new


# -- batch log -------------------------------------------------------------------------------


def _log_copy(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """The batch log kept at `path`, copied there from the folder by the first run."""
    if not storage.table_exists(spark, path):
        tables.batch_log(spark, folder).write.parquet(path)
    return spark.read.schema(model.BATCH_LOG_SCHEMA).parquet(path)


def batch_register(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Register every loaded batch as PENDING; returns one row per batch and file.

    The log under `out_folder` is the one that status changes go to. Batches
    that it never held as PENDING are appended as events of their load time.
    """
    rows = storage.materialize(batches.register_batches(_raw(spark, folder)))
    out_folder = out_folder or new_work_dir(spark, "batch-log")
    path = f"{out_folder}/batch_log"
    log = _log_copy(spark, folder, path)
    known = log.where(F.col("process_status") == model.PENDING).select("batch_id", "source_file_name", "ingestion_timestamp")
    new = rows.join(known, known.columns, "left_anti")
    last = log.agg(F.max("event_id")).first()[0] or 0
    events = new.withColumn("event_time", F.col("ingestion_timestamp")).withColumn(
        "event_id", F.lit(last) + F.row_number().over(Window.orderBy("ingestion_timestamp", "batch_id", "source_file_name"))
    )
    storage.append_rows(storage.materialize(tables.conform(events, model.BATCH_LOG_SCHEMA)), path)
    return rows


def batch_status(
    spark: SparkSession,
    folder: str,
    batch_id: str | None = None,
    status: str = model.ANALYTIC_RUNNING,
    event_time: dt.datetime | None = None,
    out_folder: str | None = None,
) -> DataFrame:
    """Append one status event for a batch (default: the newest) and return the whole log afterwards.

    Without an explicit time the event is stamped one second after the log's
    latest event, so the new status is the batch's current one.
    """
    out_folder = out_folder or new_work_dir(spark, "batch-log")
    path = f"{out_folder}/batch_log"
    log = _log_copy(spark, folder, path)
    b = batch_id if batch_id is not None else log.agg(F.max("batch_id")).first()[0]
    t = event_time if event_time is not None else log.agg(F.max("event_time")).first()[0] + dt.timedelta(seconds=1)
    event = storage.materialize(batches.status_events(log, spark.createDataFrame([(b,)], "batch_id string"), status, t))
    storage.append_rows(event, path)
    return spark.read.parquet(path)


def batch_current_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch's current status from the event log."""
    return batches.current_status(tables.batch_log(spark, folder))


def pending_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches waiting for the mart load, with their load order."""
    return batches.pending_batches(tables.batch_log(spark, folder))


# -- profiling -------------------------------------------------------------------------------


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and non-null count of every raw column, with the row count."""
    return profiling.table_summary(_raw(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per raw column, with their percentage."""
    return profiling.null_profile(_raw(spark, folder))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Value frequencies of the inspected raw category columns."""
    return profiling.value_counts(_raw(spark, folder), model.VALUE_COUNT_COLUMNS)


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values (null included) of every raw column."""
    return profiling.distinct_values(_raw(spark, folder))


def cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, exact distinct count and small value lists of every raw column."""
    return profiling.cardinality_profile(_raw(spark, folder))


def approx_cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts of every raw column."""
    return profiling.approx_cardinality_profile(_raw(spark, folder))


# -- reports ---------------------------------------------------------------------------------


def _history(spark: SparkSession, folder: str) -> marts.Mart:
    return marts.full_history_mart(_raw(spark, folder))


def kpis(spark: SparkSession, folder: str, start_date=None, end_date=None, airport_name=None) -> DataFrame:
    """Headline numbers of the accumulated mart under the dashboard filters."""
    m = _history(spark, folder)
    return reports.kpis(m.fact, m.dims["dim_airport"], _filter(start_date, end_date, airport_name))


def yearly_trend(spark: SparkSession, folder: str, start_date=None, end_date=None, airport_name=None) -> DataFrame:
    """Incidents per year under the dashboard filters."""
    m = _history(spark, folder)
    return reports.yearly_trend(m.fact, m.dims["dim_airport"], _filter(start_date, end_date, airport_name))


def phase_distribution(
    spark: SparkSession, folder: str, start_date=None, end_date=None, airport_name=None
) -> DataFrame:
    """Incidents per flight phase under the dashboard filters."""
    m = _history(spark, folder)
    return reports.phase_distribution(
        m.fact, m.dims["dim_flight_phase"], m.dims["dim_airport"], _filter(start_date, end_date, airport_name)
    )


def phase_share(spark: SparkSession, folder: str, start_date=None, end_date=None, airport_name=None) -> DataFrame:
    """Each flight phase's share of the matching incidents."""
    return reports.phase_share(phase_distribution(spark, folder, start_date, end_date, airport_name))


def top_airports(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k airports (name and state) with most incidents over all time."""
    m = _history(spark, folder)
    return reports.top_airports(m.fact, m.dims["dim_airport"], k)


def top_species(
    spark: SparkSession, folder: str, start_date=None, end_date=None, airport_name=None, k: int = 10
) -> DataFrame:
    """The k species names struck most often under the dashboard filters."""
    m = _history(spark, folder)
    return reports.top_species(
        m.fact, m.dims["dim_species"], m.dims["dim_airport"], _filter(start_date, end_date, airport_name), k
    )


def recent_incidents(
    spark: SparkSession, folder: str, start_date=None, end_date=None, airport_name=None, k: int = 1000
) -> DataFrame:
    """The k latest matching incidents with their member attributes.

    The members are computed before they are looked up by id. Otherwise Spark
    would look up each raw report before it reduces them to members, and make an
    id for every report.
    """
    m = _history(spark, folder)
    dims = {name: storage.materialize(m.dims[name].select("id", *attrs)) for name, _, attrs in reports.DETAIL_LOOKUPS}
    return reports.recent_incidents(m.fact, dims, _filter(start_date, end_date, airport_name), k)


def part_damage_by_aircraft_type(spark: SparkSession, folder: str) -> DataFrame:
    """Which aircraft parts are struck and damaged, and how often, per aircraft type of the accumulated mart."""
    m = _history(spark, folder)
    return reports.part_damage_by_aircraft_type(m.fact, m.dims["dim_aircraft"])


def airport_options(spark: SparkSession, folder: str) -> DataFrame:
    """Airport names offered by the dashboard filter."""
    return reports.airport_options(_history_dimension(spark, folder, "dim_airport"))


def default_dashboard_top_species(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's opening view: the ten species struck most from 2015-01-01 to 2015-09-30."""
    return top_species(spark, folder, "2015-01-01", "2015-09-30", None, 10)


def report_request_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Every queued dashboard request answered in one job from the accumulated mart."""
    return report_queue.answer_requests(_history(spark, folder), tables.report_requests(spark, folder))


# -- landing and scheduled runs ----------------------------------------------------------------


def latest_file_scan(spark: SparkSession, folder: str, landing_folder: str = refresh.LANDING_FOLDER) -> DataFrame:
    """The newest CSV file directly in the landing folder (fails when there is none)."""
    return landing.latest_file_scan(tables.landed_files(spark, folder), landing_folder)


def scheduled_refresh_run(
    spark: SparkSession, folder: str, run_time: dt.datetime | None = None, work_folder: str | None = None
) -> DataFrame:
    """Ingest the newest landed file as a new batch, then rebuild the mart from it; returns its facts."""
    work_folder = work_folder or new_work_dir(spark, "refresh")
    return refresh.scheduled_refresh_run(spark, folder, work_folder, run_time)


def incremental_backlog_load(
    spark: SparkSession, folder: str, run_time: dt.datetime | None = None, work_folder: str | None = None
) -> DataFrame:
    """Load the pending batches into the mart accumulated from the batches already marked ANALYTIC.

    The accumulated mart and a copy of the batch log are written under
    `work_folder` by the first run there; every run appends to them, so a
    repeated run adds nothing.
    """
    work_folder = work_folder or new_work_dir(spark, "backlog")
    raw = _raw(spark, folder)
    log_path = f"{work_folder}/batch_log"
    if storage.current_version(spark, f"{work_folder}/mart") is None:
        log = tables.batch_log(spark, folder)
        done = batches.current_status(log).where(F.col("process_status") == model.ANALYTIC).select("batch_id")
        loaded = marts.restrict_to_batches(raw, storage.materialize(done))
        marts.store_full_history_mart(loaded, f"{work_folder}/mart")
    log = _log_copy(spark, folder, log_path)
    t = run_time or (log.agg(F.max("event_time")).first()[0] + dt.timedelta(minutes=1)).replace(microsecond=0)
    return backlog.load_backlog(raw, f"{work_folder}/mart", log_path, t)


def stream_ingest(spark: SparkSession, folder: str, work_folder: str | None = None) -> DataFrame:
    """Stream the landed files that are not loaded yet into the accumulated mart; returns all facts the stream has added.

    The first run under `work_folder` stores the mart of the loaded batches
    there. A later run takes only files that have landed since.
    """
    work = work_folder or new_work_dir(spark, "stream")
    targets = ingest.StreamTargets(f"{work}/strike_reports", f"{work}/mart", f"{work}/checkpoint", f"{work}/log")
    raw = _raw(spark, folder)
    if storage.current_version(spark, targets.mart_folder) is None:
        marts.store_full_history_mart(raw, targets.mart_folder)
    lines = ingest.table_lines(spark, folder, refresh.LANDING_FOLDER)
    ingest.start_stream_ingest(lines, targets, refresh.default_run_time(tables.landed_files(spark, folder), raw)).awaitTermination()
    return ingest.streamed_facts(spark, targets)


def live_monthly_counts(spark: SparkSession, folder: str, work_folder: str | None = None) -> DataFrame:
    """Incidents per month and airport, counted as a stream of the raw table's files; a later run counts only new files."""
    work = work_folder or new_work_dir(spark, "live-counts")
    # As a pattern, the path may name one file as well as a folder of files.
    reports_read = spark.readStream.schema(model.RAW_SCHEMA).parquet(f"{tables.table_path(folder, tables.RAW_TABLE)}*")
    counts.start_monthly_counts(reports_read, work).awaitTermination()
    return counts.read_monthly_counts(spark, work)


# -- looking back ------------------------------------------------------------------------------


def _with_codes(mart: marts.Mart) -> DataFrame:
    """Each fact's record_id, incident_date and the code and attributes of its airport."""
    fact = mart.fact.select("record_id", "incident_date", "airport_id", "species_id")
    named = history.with_members(fact, mart.dims["dim_airport"], "airport_id", ["airport_id", *history.AIRPORT_ATTRIBUTES], "_")
    return named.select("record_id", "incident_date", "species_id", F.col("_airport_id").alias("airport_code"), *[F.col(f"_{a}").alias(a) for a in history.AIRPORT_ATTRIBUTES])


def airport_as_of_incident(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Each incident's airport as last reported by its day.

    The periods in which an airport's name, state and region hold are stored as
    `airport_periods` under `out_folder`, and serve incidents of any date.
    """
    reported = storage.materialize(_with_codes(_history(spark, folder)).drop("species_id"))
    periods = history.attribute_periods(reported, "airport_code", "incident_date", "record_id", history.AIRPORT_ATTRIBUTES)
    periods = storage.replace_table(periods, f"{out_folder or new_work_dir(spark, 'airport-periods')}/airport_periods")
    return history.airport_as_of_incident(reported, periods)


def repeat_strikes(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """For each incident, the strikes at its airport in the days before, and those by the same species."""
    mart = _history(spark, folder)
    coded = history.with_members(_with_codes(mart), mart.dims["dim_species"], "species_id", ["species_id"], "_")
    return history.repeat_strikes(coded.select("record_id", "incident_date", "airport_code", F.col("_species_id").alias("species_code")), days)


def refresh_changes(spark: SparkSession, folder: str, new: str | None = None, old: str | None = None) -> DataFrame:
    """Facts added, removed and changed from the mart of batch `old` to that of `new` (default: the newest two that pass all checks)."""
    raw = _raw(spark, folder)
    if new is None or old is None:
        passing = marts.loadable_batches(stage_incidents(raw))
        new = new or passing.agg(F.max("batch_id")).first()[0]
        old = old or passing.where(F.col("batch_id") < F.lit(new)).agg(F.max("batch_id")).first()[0]
    versions = [facts.fact_build(stage_incidents(raw.where(F.col("batch_id") == F.lit(b)))) for b in (old, new)]
    return history.fact_changes(*versions)


def batch_replace(spark: SparkSession, folder: str, batch_id: str, rows: DataFrame, work_folder: str | None = None) -> DataFrame:
    """Replace the raw rows of one batch by `rows` and bring the accumulated mart in line; returns its facts.

    The first run under `work_folder` stores the raw table and its mart there.
    """
    work = work_folder or new_work_dir(spark, "replacement")
    if storage.current_version(spark, f"{work}/{replacement.MART}") is None:
        replacement.store_history(_raw(spark, folder), work)
    return replacement.replace_batch(spark, work, batch_id, rows).fact.select(*model.FACT_COLUMNS)
