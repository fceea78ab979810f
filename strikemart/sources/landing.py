"""The landing folder: choosing the newest CSV file and turning its lines into raw report rows.

A landing folder is seen through its listing (path, file_name, modified_at,
size_bytes, is_directory), either read from a real folder with Spark's
binary-file source (metadata only, file contents are never read) or given
as a table. File text arrives as (path, line_no, line) rows and is parsed
with Spark's own CSV parser (`from_csv`), so parsing runs on the executors.
"""

from __future__ import annotations

import csv
import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strikemart import model


class LandingError(RuntimeError):
    """Raised when the landing folder has no file to load or a file cannot be parsed."""


def list_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Listing of files directly in a real folder whose names match the glob (contents not read)."""
    df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "false")
        .load(folder)
    )
    return df.select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.lit(False).alias("is_directory"),
    )


def csv_candidates(listing: DataFrame, folder: str, suffix: str = ".csv") -> DataFrame:
    """Files lying directly in `folder` (no subfolder) whose name ends in `suffix`, case included."""
    prefix = folder.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return listing.where(
        (~F.col("is_directory"))
        & F.col("path").startswith(prefix)
        & ~rest.contains("/")
        & F.col("file_name").endswith(suffix)
        & (rest == F.col("file_name"))
    )


def latest_file_scan(listing: DataFrame, folder: str, suffix: str = ".csv") -> DataFrame:
    """The newest candidate file (ties to the greatest path) as (path, file_name, modified_at).

    Raises LandingError when the folder holds no candidate. Size is ignored,
    so an empty file may win.
    """
    latest = (
        csv_candidates(listing, folder, suffix)
        .orderBy(F.desc("modified_at"), F.desc("path"))
        .limit(1)
        .select("path", "file_name", "modified_at")
    )
    rows = latest.collect()
    if not rows:
        raise LandingError(f"no {suffix} file in {folder}")
    return listing.sparkSession.createDataFrame(rows, latest.schema)


def header_to_column(header: str) -> str:
    """Stored column name of a landing-file header: lower case, spaces as underscores."""
    return re.sub(r"\s+", "_", header.strip().lower())


def _strip_cr(c):
    return F.regexp_replace(c, "\r$", "")


def parse_csv_lines(
    lines: DataFrame,
    schema: T.StructType = model.REPORT_SCHEMA,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Raw report columns from the text lines of one CSV file with a header line.

    Columns are matched by header name, so files that order columns
    differently load correctly; a header that misses a declared column or
    names an unknown one raises LandingError. Trailing carriage returns and
    empty lines are dropped. Lines with the wrong number of fields or values
    that do not fit the declared type fail the job (mode FAILFAST), are
    dropped (DROPMALFORMED) or keep nulls (PERMISSIVE).
    """
    first = lines.where(F.col("line_no") == 1).select(_strip_cr(F.col("line")).alias("h")).collect()
    if not first:
        raise LandingError("the file has no header line")
    headers = [header_to_column(h) for h in next(csv.reader([first[0]["h"]]))]
    declared = {f.name: f.dataType for f in schema.fields}
    unknown = [h for h in headers if h not in declared]
    missing = [n for n in declared if n not in headers]
    if unknown or missing:
        raise LandingError(f"header does not match the declared columns: unknown {unknown}, missing {missing}")
    # The parser keeps the text of lines with the wrong number of fields in the last column.
    text_schema = ", ".join([*(f"`c{i}` STRING" for i in range(len(headers))), "`malformed` STRING"])
    body = lines.where(F.col("line_no") > 1).select("line_no", _strip_cr(F.col("line")).alias("line"))
    body = body.where(F.col("line") != "")
    # The parsed struct comes out of a one-row generator, so later checks refer to it
    # as a column instead of repeating the parser call in every predicate.
    parsed = body.select(
        "line_no",
        F.inline(
            F.array(
                F.struct(
                    F.from_csv(
                        F.col("line"),
                        text_schema,
                        {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "malformed"},
                    ).alias("_f"),
                )
            )
        ),
    )
    texts = parsed.select(
        "line_no", F.col("_f.malformed").isNull().alias("_fields_ok"), *[F.col(f"_f.c{i}").alias(f"_t{i}") for i in range(len(headers))]
    )
    typed = texts.select(
        "line_no",
        "_fields_ok",
        *[F.col(f"_t{i}") for i in range(len(headers))],
        *[
            (F.col(f"_t{i}") if isinstance(declared[h], T.StringType) else F.col(f"_t{i}").try_cast(declared[h])).alias(h)
            for i, h in enumerate(headers)
        ],
    )
    castable = F.lit(True)
    for i, h in enumerate(headers):
        if not isinstance(declared[h], T.StringType):
            castable = castable & (F.col(f"_t{i}").isNull() | F.col(h).isNotNull())
    checked = typed.select("line_no", (F.col("_fields_ok") & castable).alias("_ok"), *headers)
    if mode == "FAILFAST":
        checked = checked.withColumn(
            "_ok",
            F.when(
                ~F.col("_ok"),
                F.raise_error(F.concat(F.lit("malformed CSV line "), F.col("line_no").cast("string"))),
            ).otherwise(F.col("_ok")),
        ).where("_ok")  # the filter keeps the check in the plan
    elif mode == "DROPMALFORMED":
        checked = checked.where("_ok")
    elif mode != "PERMISSIVE":
        raise ValueError(f"unknown mode {mode}")
    return checked.select(*[f.name for f in schema.fields])


def stamp_batch(
    rows: DataFrame, batch_id: str, source_file_name: str, ingestion_timestamp, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Raw rows with the three lineage columns of one load, and the `keep` columns beyond those of a report."""
    return rows.select(
        *[F.col(n) for n, _ in model.RAW_REPORT_COLUMNS],
        *keep,
        F.lit(batch_id).alias("batch_id"),
        F.lit(source_file_name).alias("source_file_name"),
        F.lit(ingestion_timestamp).cast("timestamp").alias("ingestion_timestamp"),
    )


def batch_id_of(ts) -> str:
    """The batch id of a load time: its UTC timestamp as yyyyMMddHHmmss.

    A time without zone is local, as Spark takes it.
    """
    return ts.astimezone(dt.timezone.utc).strftime("%Y%m%d%H%M%S")
