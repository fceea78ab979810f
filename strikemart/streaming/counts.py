"""Incident counts per month and airport that follow a stream of raw reports.

A stream keeps every incident it has counted in its state, for no report is too
late. Each step writes the counts as a new version, which becomes current when it
is complete. A restarted stream goes on from its checkpoint, and a step that is
repeated replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strikemart import model
from strikemart.functions.keys import safe_date
from strikemart.operators.staging import clean_columns
from strikemart.sources import storage

COUNTS_SCHEMA = "month date, airport_id string, total_incidents long"


def monthly_counts(reports: DataFrame) -> DataFrame:
    """Different incidents per month and airport, of a stream or a table of raw reports.

    Rows without a record_id or a calendar date are skipped. An incident sent
    again counts once for each month and airport that it is given.
    """
    month = F.trunc(safe_date(*model.DATE_PARTS), "month").alias("month")
    rows = reports.select("record_id", month, "airport_id").where("record_id IS NOT NULL AND month IS NOT NULL")
    incidents = clean_columns(rows, ["record_id", "month", "airport_id"]).dropDuplicates(["record_id", "month", "airport_id"])
    return incidents.groupBy("month", "airport_id").agg(F.count("*").alias("total_incidents"))


def start_monthly_counts(reports: DataFrame, folder: str) -> StreamingQuery:
    """Count all reports that have arrived, into the tables under `folder`; a later start takes those that came since."""
    spark = reports.sparkSession

    def publish(counts: DataFrame, _: int) -> None:
        version = storage.new_version(f"{folder}/counts")
        counts.write.parquet(version)
        storage.publish_version(spark, f"{folder}/counts", version)

    writer = monthly_counts(reports).writeStream.outputMode("complete").foreachBatch(publish)
    return writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()


def read_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts as of the last complete step; none before the first."""
    version = storage.current_version(spark, f"{folder}/counts")
    return spark.read.schema(COUNTS_SCHEMA).parquet(version) if version else spark.createDataFrame([], COUNTS_SCHEMA)
