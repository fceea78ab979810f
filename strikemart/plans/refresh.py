"""The scheduled run: ingest the newest landed CSV file as a new batch, then rebuild the mart from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikemart import model
from strikemart.plans import mart as marts
from strikemart.sources import json_files, landing, storage, tables

LANDING_FOLDER = "/landing/strikes"


def ingest_landed_file(
    lines: DataFrame,
    file_name: str,
    run_time: dt.datetime,
    raw_folder: str,
    mode: str = "FAILFAST",
) -> str:
    """Parse one landed file's lines, stamp them as batch `run_time` and append them to the raw table.

    The raw table is partitioned by batch_id; the rows are appended and never
    deduplicated. A file named `.json` or `.jsonl` holds JSON lines; its batch also
    has the column `other_fields`. Returns the new batch id.
    """
    batch_id = landing.batch_id_of(run_time)
    if file_name.endswith((".json", ".jsonl")):
        parsed, keep = json_files.parse_json_lines(lines, mode=mode), (json_files.OTHER_FIELDS,)
    else:
        parsed, keep = landing.parse_csv_lines(lines, mode=mode), ()
    rows = landing.stamp_batch(parsed, batch_id, file_name, run_time, keep)
    storage.append_rows(rows, raw_folder, partition_by=["batch_id"])
    return batch_id


def ingest_latest_landed_file(
    spark: SparkSession,
    listing: DataFrame,
    all_lines: DataFrame,
    run_time: dt.datetime,
    raw_folder: str,
    landing_folder: str = LANDING_FOLDER,
) -> str:
    """Pick the newest CSV in the landing folder, load it as a new batch and return the batch id."""
    latest = landing.latest_file_scan(listing, landing_folder).first()
    lines = all_lines.where(F.col("path") == F.lit(latest["path"]))
    return ingest_landed_file(lines, latest["file_name"], run_time, raw_folder)


def read_raw_with_appends(spark: SparkSession, base_paths: list[str], raw_folder: str) -> DataFrame:
    """The raw table made of stored base tables and the batches appended under `raw_folder`."""
    base = tables.read_raw_reports(spark, *base_paths)
    return base.unionByName(storage.read_batches(spark, raw_folder, model.RAW_SCHEMA))


def default_run_time(listing: DataFrame, raw: DataFrame, landing_folder: str = LANDING_FOLDER) -> dt.datetime:
    """Five minutes past the later of the newest landed file and the newest load, in whole seconds.

    The newest landed file is the one that the run loads; subfolders and
    unfinished files do not count.
    """
    landed = landing.latest_file_scan(listing, landing_folder).first()["modified_at"]
    loaded = raw.agg(F.max("ingestion_timestamp")).first()[0]
    latest = max(landed, loaded) if loaded else landed
    return (latest + dt.timedelta(minutes=5)).replace(microsecond=0)


def scheduled_refresh_run(
    spark: SparkSession,
    folder: str,
    work_folder: str,
    run_time: dt.datetime | None = None,
    landing_folder: str = LANDING_FOLDER,
) -> DataFrame:
    """Ingest the newest landed file as a new batch, gate it and rebuild the mart from it alone.

    Raw rows are appended first and stay even when the batch then fails a
    rule; the gate runs before any mart write, so a failing batch leaves the
    stored mart unchanged. Returns the stored fact of the new batch.
    """
    raw_folder = f"{work_folder}/strike_reports"
    listing = tables.landed_files(spark, folder)
    base_raw = tables.raw_reports(spark, folder)
    t = run_time or default_run_time(listing, base_raw, landing_folder)
    batch_id = ingest_latest_landed_file(
        spark, listing, tables.landed_lines(spark, folder), t, raw_folder, landing_folder
    )
    raw = read_raw_with_appends(spark, [tables.table_path(folder, tables.RAW_TABLE)], raw_folder)
    return marts.store_batch_mart(marts.gated_batch(raw, batch_id), f"{work_folder}/mart").fact
