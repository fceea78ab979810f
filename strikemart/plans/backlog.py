"""Loading the backlog of pending batches into the accumulated mart, as one set-based job.

Pending batches (current status PROCESSED or FAILED_ANALYTIC) are loaded
oldest first: each is checked against the forty rules and for impossible
dates; a failing batch adds nothing and is marked FAILED_ANALYTIC; passing
batches add their unseen dimension members, then the facts of record ids
the mart does not hold yet, the earliest batch of the run winning. All
batches are handled together: the raw table is read once for their cleaned
rows, which are stored; then one rule aggregate, one aggregate for the members
of all dimensions and one anti-join for each, one anti-join and one
first-version window for the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikemart import model
from strikemart.operators import batches, dimensions, facts, incremental, quality
from strikemart.operators.staging import stage_incidents
from strikemart.plans import mart as marts
from strikemart.sources import storage


def _read_log(spark, log_path: str) -> DataFrame:
    return spark.read.schema(model.BATCH_LOG_SCHEMA).parquet(log_path)


def load_backlog(
    raw: DataFrame,
    mart_folder: str,
    log_path: str,
    run_time: dt.datetime,
) -> DataFrame:
    """Load all pending batches into the stored mart under `mart_folder`; returns the facts added.

    Status events go to the log table at `log_path`: ANALYTIC_RUNNING for every
    pending batch first, then ANALYTIC or FAILED_ANALYTIC once its rows are in.
    All new rows are computed first, then dimension members are appended before
    any fact. If that fails, all pending batches are marked FAILED_ANALYTIC, so
    the next run tries them again, and the error is raised. A run that was
    killed leaves its batches running; only one run at a time loads a mart, so
    they are marked as failed here and loaded with the others. A replay finds no
    pending passing batch and adds nothing.
    """
    spark = raw.sparkSession
    log = _read_log(spark, log_path)
    killed = storage.materialize(batches.status_events(log, batches.interrupted_loads(log), model.FAILED_ANALYTIC, run_time))
    if not killed.isEmpty():
        storage.append_rows(killed, log_path)
        log = _read_log(spark, log_path)
    pending = storage.materialize(batches.pending_batches(log))
    batch_ids = [r["batch_id"] for r in pending.select("batch_id").collect()]
    if not batch_ids:
        return spark.createDataFrame([], marts.FACT_SCHEMA)
    # Most of the raw table is loaded already. A scan that knows the batch ids skips other partitions
    # and row groups, and rows of other batches are dropped before any text is cleaned.
    waiting = marts.restrict_to_batches(raw.where(F.col("batch_id").isin(batch_ids)), pending.select("batch_id"))
    staged = storage.store_rows(stage_incidents(waiting))
    verdicts = storage.materialize(quality.batch_verdicts(staged))
    storage.append_rows(storage.materialize(batches.status_events(log, pending, model.ANALYTIC_RUNNING, run_time)), log_path)
    later = run_time + dt.timedelta(seconds=1)
    version = storage.current_version(spark, mart_folder)
    try:
        new_members, added = _new_rows(staged, verdicts, pending, marts.read_mart(spark, mart_folder))
        for name, rows in new_members.items():
            storage.append_rows(rows, f"{version}/{name}")
        marts.append_fact(added, f"{version}/{marts.FACT_TABLE}")
    except Exception:
        failed = batches.status_events(_read_log(spark, log_path), pending, model.FAILED_ANALYTIC, later)
        storage.append_rows(storage.materialize(failed), log_path)
        raise
    outcome = verdicts.select(
        "batch_id",
        F.when(F.col("loadable"), F.lit(model.ANALYTIC)).otherwise(F.lit(model.FAILED_ANALYTIC)).alias("process_status"),
    )
    finished = storage.materialize(batches.status_events(_read_log(spark, log_path), outcome, None, later))
    storage.append_rows(finished, log_path)
    return added


def _new_rows(staged: DataFrame, verdicts: DataFrame, pending: DataFrame, stored: marts.Mart) -> tuple[dict[str, DataFrame], DataFrame]:
    """The dimension members and facts that passing batches add to the stored mart, all computed before any is written."""
    staged_ok = marts.restrict_to_batches(staged, verdicts.where("loadable").select("batch_id"))
    found = dimensions.split_dimension_members(storage.materialize(dimensions.all_dimension_members(staged_ok)))
    members = {}
    for spec in model.DIMENSIONS:
        attrs = list(spec.attributes)
        new = incremental.dim_append_new(found[spec.name], stored.dims[spec.name], spec)
        members[spec.name] = storage.materialize(new.select(dimensions.surrogate_key(*attrs).alias("id"), *attrs))
    date_parts = found["dim_date"].select(*[F.col(c).alias(part) for c, part in zip(("year", "month", "day"), model.DATE_PARTS)])
    new_dates = incremental.anti_join_new_rows(
        dimensions.observed_dates(date_parts), stored.dims["dim_date"].select("full_date"), ["full_date"]
    )
    fd = F.col("full_date")
    members["dim_date"] = storage.materialize(
        new_dates.select(dimensions.surrogate_key(fd).alias("id"), fd, *dimensions.date_attributes(fd))
    )
    order = pending.select("batch_id", "load_order")
    candidates = facts.fact_build(staged_ok, fail_on_impossible_date=False).join(order, "batch_id")
    unseen = incremental.fact_append_new(candidates, stored.fact)
    first = facts.first_version(unseen, order="load_order")
    return members, storage.store_rows(first.select(*model.FACT_COLUMNS))
