"""The batch log: status events of loaded batches and the views derived from them.

The log is append-only: a status change is a new event, and a batch's
current status is its latest event (by event_time, then event_id). Events
logged twice are identical rows and count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strikemart import model


def register_batches(raw: DataFrame, status: str = model.PENDING) -> DataFrame:
    """One log row per distinct (batch_id, source_file_name, ingestion_timestamp) of raw rows."""
    return (
        raw.select("batch_id", "source_file_name", "ingestion_timestamp")
        .distinct()
        .withColumn("process_status", F.lit(status))
    )


def current_status(log: DataFrame) -> DataFrame:
    """Per batch: source_file_name, ingestion_timestamp, process_status and status_time of its latest event.

    A grouped max_by over (event_time, event_id): partial aggregation keeps one
    candidate per batch and task, so no batch's events are gathered in one place.
    """
    latest = F.max_by(
        F.struct("source_file_name", "ingestion_timestamp", "process_status", "event_time"),
        F.struct("event_time", "event_id"),
    )
    return (
        log.groupBy("batch_id")
        .agg(latest.alias("_latest"))
        .select(
            "batch_id",
            F.col("_latest.source_file_name").alias("source_file_name"),
            F.col("_latest.ingestion_timestamp").alias("ingestion_timestamp"),
            F.col("_latest.process_status").alias("process_status"),
            F.col("_latest.event_time").alias("status_time"),
        )
    )


def pending_batches(log: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """Batches whose current status is PROCESSED or FAILED_ANALYTIC, with load_order by load time then id.

    The ranking window runs over the pending batches only, one row each.
    """
    statuses = statuses or model.LOADABLE_STATUSES
    pending = current_status(log).where(F.col("process_status").isin(statuses))
    w = Window.orderBy("ingestion_timestamp", "batch_id")
    return pending.select(
        "batch_id",
        "ingestion_timestamp",
        "process_status",
        F.row_number().over(w).cast("long").alias("load_order"),
    )


def interrupted_loads(log: DataFrame) -> DataFrame:
    """Batches whose current status says that they are being loaded; before a load starts, these were left by a killed one."""
    return current_status(log).where(F.col("process_status") == model.ANALYTIC_RUNNING)


def status_events(
    log: DataFrame, batches: DataFrame, status: str | None, event_time: dt.datetime | F.Column
) -> DataFrame:
    """New log events setting `status` on the given batches (a DataFrame with batch_id).

    With `status` None each batch row carries its own process_status.

    Event ids continue after the largest id in the log (the one value brought
    to the driver), in batch order; the lineage columns come from each batch's
    existing events.
    """
    base = log.agg(F.max("event_id")).first()[0] or 0
    lineage = current_status(log).select("batch_id", "source_file_name", "ingestion_timestamp")
    wanted = batches.select("batch_id", F.col("process_status") if status is None else F.lit(status).alias("process_status"))
    targets = wanted.distinct().join(lineage, "batch_id", "inner")
    w = Window.orderBy("batch_id")
    t = event_time if isinstance(event_time, F.Column) else F.lit(event_time)
    return targets.select(
        (F.lit(base) + F.row_number().over(w)).cast("long").alias("event_id"),
        "batch_id",
        "source_file_name",
        "ingestion_timestamp",
        "process_status",
        t.cast("timestamp").alias("event_time"),
    )
