"""Live occurrence presence from records arriving as a stream.

Each micro-batch reduces its records to the latest version per gbifid, applies the
occurrence selection and indexing, and appends that to a change log written under the
batch's id.  A replayed batch rewrites the same folder, so a restart from the streaming
checkpoint never counts a record twice.  Per-cell counts are the log compacted to the
latest version per gbifid, grouped by cell.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import points, selection
from fathom.session import prepare, scratch_path
from fathom.sources import tables as T

LOG_COLUMNS = ("gbifid", "lastinterpreted", "selected", "hex_05")
SOURCE_COLUMNS = ("gbifid", "lastinterpreted", "depth", "basisofrecord", "decimallatitude", "decimallongitude",
                  "issue")


def _batch_changes(batch: DataFrame) -> DataFrame:
    latest = selection.latest_version(batch.select(*SOURCE_COLUMNS), "gbifid", "lastinterpreted")
    marked = latest.withColumn("selected", F.coalesce(selection.occurrence_predicate(), F.lit(False)))
    indexed = points.index_points(marked, "decimallongitude", "decimallatitude", 5)
    return indexed.select(*LOG_COLUMNS)


def start_presence_stream(spark: SparkSession, source_dir: str, work_dir: str, available_now: bool = True,
                          max_files_per_trigger: int = 8):
    """Start the stream from occurrence Parquet files in ``source_dir``; returns the streaming query."""
    prepare(spark)
    schema = spark.read.parquet(source_dir).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir).select(*SOURCE_COLUMNS))
    log_dir = os.path.join(work_dir, "log")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _batch_changes(batch).write.mode("overwrite").parquet(os.path.join(log_dir, f"batch={batch_id}"))

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", os.path.join(work_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def cell_presence(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per cell: distinct selected gbifids whose latest version lies there, and the latest version time."""
    log = spark.read.parquet(os.path.join(work_dir, "log")).select(*LOG_COLUMNS)
    latest = selection.latest_version(log, "gbifid", "lastinterpreted")
    counted = latest.filter(F.col("selected") & F.col("hex_05").isNotNull())
    return counted.groupBy("hex_05").agg(F.count_distinct("gbifid").alias("n_records"),
                                         F.max("lastinterpreted").alias("last_interpreted"))


def occurrence_stream_presence(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stream over the whole occurrence table until caught up, then read per-cell counts."""
    work_dir = work_dir or scratch_path(prepare(spark), "occurrence-stream")
    query = start_presence_stream(spark, T.table_pattern(data_dir, T.OCCURRENCES), work_dir)
    query.awaitTermination()
    return cell_presence(spark, work_dir)
