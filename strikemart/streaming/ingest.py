"""Continuous ingestion: every new CSV file of a landing folder goes through to the accumulated mart.

A Structured Streaming source delivers the text lines of new files. Each file
becomes one load batch, and the files of a micro-batch are loaded together:
lines are parsed by their own file's header, a file with a malformed header or
line is set aside whole, the others are appended to the raw table and then
loaded like any backlog of batches, oldest file first.

Three records make every step safe to repeat: the stream's checkpoint, the
table of files taken (which fixes each file's batch id) and the batch log. A run
that was interrupted is taken up by the next one, and no file is loaded twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strikemart import model
from strikemart.operators.staging import stage_incidents
from strikemart.plans import backlog
from strikemart.plans import mart as marts
from strikemart.sources import storage, tables
from strikemart.sources.landing import csv_candidates

FILES_SCHEMA = "path string, source_file_name string, batch_id string, ingestion_timestamp timestamp, set_aside boolean"


@dataclass(frozen=True)
class StreamTargets:
    """Where the stream writes: the raw table, the mart, the stream's checkpoint, and its files table and batch log."""

    raw_folder: str
    mart_folder: str
    checkpoint: str
    log_folder: str

    @property
    def files(self) -> str:
        return f"{self.log_folder}/files"

    @property
    def log(self) -> str:
        return f"{self.log_folder}/batch_log"


def folder_lines(spark: SparkSession, landing_folder: str, files_per_trigger: int = 100) -> DataFrame:
    """The lines of new CSV files of a real folder, as a stream; `block` and the reading order place them in their file."""
    rows = spark.readStream.option("pathGlobFilter", "*.csv").option("maxFilesPerTrigger", files_per_trigger).text(landing_folder)
    return rows.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )


def table_lines(spark: SparkSession, folder: str, landing_folder: str) -> DataFrame:
    """The same for landing files whose listing and lines are kept as tables; new files of the lines table are the stream."""
    path = tables.table_path(folder, tables.LANDED_LINES_TABLE)
    # As a pattern, the path may name one file as well as a folder of files.
    lines = spark.readStream.schema("path string, line_no long, line string").parquet(f"{path}*")
    listed = csv_candidates(tables.landed_files(spark, folder), landing_folder).select("path", "modified_at")
    return lines.join(listed, "path").select("path", "modified_at", F.lit(0).cast("long").alias("block"), "line_no", "line")


def parsed_lines(lines: DataFrame, schema: T.StructType = model.REPORT_SCHEMA) -> DataFrame:
    """Raw report rows of many CSV files, each read by its own header line.

    Returns path, modified_at, `fits` and the columns of `schema`, for every
    line after the header that is not empty. `fits` is false where the header
    does not name exactly the declared columns, or the line has another number
    of fields or a value of another type.
    """
    fields = [f"c{i}" for i in range(len(schema))]
    kinds = ", ".join(f"{c} STRING" for c in [*fields, "malformed"])
    options = {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "malformed"}
    placed = lines.select(
        "path",
        "modified_at",
        F.struct("block", F.coalesce("line_no", F.monotonically_increasing_id()).alias("line_no")).alias("position"),
        F.regexp_replace("line", "\r$", "").alias("line"),
    )
    parsed = placed.withColumn("f", F.from_csv("line", kinds, options))
    cells = storage.store_rows(
        parsed.select("path", "modified_at", "position", (F.col("line") == "").alias("empty"),
                      F.col("f.malformed").isNull().alias("whole"), F.array(*[f"f.{c}" for c in fields]).alias("cells"))
    )
    first = cells.groupBy("path").agg(F.min("position").alias("first"), F.min_by(F.struct("whole", "cells"), "position").alias("header"))
    names = F.transform("header.cells", lambda h: F.lower(F.regexp_replace(F.trim(h), r"\s+", "_")))
    declared = F.array(*[F.lit(n) for n in sorted(schema.fieldNames())])
    headers = first.select("path", "first", names.alias("names"), (F.col("header.whole") & (F.array_sort(names) == declared)).alias("named"))
    # One header per file of a micro-batch goes to the lines, which stay where they are.
    body = cells.join(F.broadcast(headers), "path").where("position <> first AND NOT empty")

    def text(name: str) -> F.Column:
        return F.get("cells", F.array_position("names", F.lit(name)).cast("int") - 1)

    typed = body.select(
        "path", "modified_at", "named", "whole",
        *[text(f.name).try_cast(f.dataType).alias(f.name) for f in schema],
        F.array(*[text(f.name).isNotNull() for f in schema]).alias("given"),
    )
    valid = F.array(*[F.col(f.name).isNotNull() for f in schema]) == F.col("given")
    return typed.select("path", "modified_at", F.coalesce(F.col("named") & F.col("whole") & valid, F.lit(False)).alias("fits"), *schema.fieldNames())


def _take_files(rows: DataFrame, targets: StreamTargets, base_time: dt.datetime, interval: dt.timedelta) -> DataFrame:
    """Enter files not seen before in the files table, oldest first, with the batch id each will have."""
    spark = rows.sparkSession
    taken = storage.create_table_if_absent(spark, targets.files, FILES_SCHEMA)
    found = rows.groupBy("path", "modified_at").agg((~F.min("fits")).alias("set_aside")).join(taken.select("path"), "path", "left_anti")
    last = taken.agg(F.max("ingestion_timestamp")).first()[0]
    start = base_time if last is None else last + interval
    # One row per new file of a micro-batch, whose number the stream bounds.
    rank = F.row_number().over(Window.orderBy("modified_at", "path"))
    loaded_at = F.lit(start).cast("timestamp") + (rank - 1) * F.lit(interval)
    new = found.select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("source_file_name"),
        F.date_format(loaded_at, "yyyyMMddHHmmss").alias("batch_id"),
        loaded_at.alias("ingestion_timestamp"),
        "set_aside",
    )
    storage.append_rows(storage.materialize(new), targets.files)
    return spark.read.schema(FILES_SCHEMA).parquet(targets.files)


def _log_events(spark: SparkSession, targets: StreamTargets, loaded: DataFrame) -> dt.datetime | None:
    """Log new raw batches as processed; returns a time after all events, None for an empty log."""
    log = storage.create_table_if_absent(spark, targets.log, model.BATCH_LOG_SCHEMA)
    last = log.agg(F.max("event_id")).first()[0] or 0
    new = loaded.join(log.select("batch_id"), "batch_id", "left_anti").select(
        (F.lit(last) + F.row_number().over(Window.orderBy("batch_id"))).alias("event_id"),
        "batch_id", "source_file_name", "ingestion_timestamp",
        F.lit(model.PROCESSED).alias("process_status"), F.col("ingestion_timestamp").alias("event_time"),
    )
    storage.append_rows(storage.materialize(tables.conform(new, model.BATCH_LOG_SCHEMA)), targets.log)
    log = spark.read.schema(model.BATCH_LOG_SCHEMA).parquet(targets.log)
    latest = log.agg(F.max("event_time")).first()[0]
    if latest is None:
        return None
    return latest + dt.timedelta(seconds=1)


def load_micro_batch(lines: DataFrame, targets: StreamTargets, base_time: dt.datetime, interval: dt.timedelta) -> None:
    """Load the files of one micro-batch, each as its own batch; repeating it adds nothing."""
    spark = lines.sparkSession
    rows = parsed_lines(lines)
    files = _take_files(rows, targets, base_time, interval)
    log = storage.create_table_if_absent(spark, targets.log, model.BATCH_LOG_SCHEMA)
    waiting = storage.materialize(files.where("NOT set_aside").join(log.select("batch_id"), "batch_id", "left_anti"))
    stamped = rows.join(F.broadcast(waiting.select("path", "batch_id", "source_file_name", "ingestion_timestamp")), "path")
    # Replaces only the partitions of these batches, which an interrupted run may have left.
    writer = stamped.select(*model.RAW_SCHEMA.fieldNames()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch_id").parquet(targets.raw_folder)
    run_time = _log_events(spark, targets, waiting)
    if run_time is not None:
        raw = storage.read_batches(spark, targets.raw_folder, model.RAW_SCHEMA)
        backlog.load_backlog(raw, targets.mart_folder, targets.log, run_time)


def init_empty_mart(spark: SparkSession, folder: str) -> None:
    """Store an empty mart (eleven dimensions and the fact) as the current version of the folder."""
    marts.store_batch_mart(stage_incidents(spark.createDataFrame([], model.RAW_SCHEMA)), folder)


def start_stream_ingest(
    lines: DataFrame,
    targets: StreamTargets,
    base_time: dt.datetime,
    interval: dt.timedelta = dt.timedelta(minutes=5),
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading a stream of landing-file lines into an existing mart.

    The first file becomes the batch of `base_time`, each later one that of one
    `interval` after the file before it.
    """
    writer = lines.writeStream.foreachBatch(lambda found, _: load_micro_batch(found, targets, base_time, interval))
    writer = writer.option("checkpointLocation", targets.checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")).start()


def streamed_facts(spark: SparkSession, targets: StreamTargets) -> DataFrame:
    """All facts that the stream has added to the mart.

    The stored facts of batches older than its first one are skipped by their row groups' largest batch id.
    """
    loaded = storage.create_table_if_absent(spark, targets.files, FILES_SCHEMA).where("NOT set_aside").select("batch_id")
    first = loaded.agg(F.min("batch_id")).first()[0]
    fact = marts.read_mart(spark, targets.mart_folder).fact.where(F.col("batch_id") >= F.lit(first))
    return fact.join(loaded, "batch_id", "left_semi").select(*model.FACT_COLUMNS)
