"""De-duplication of eDNA records arriving as a stream, keyed by lower-case UUID.

Streaming ``dropDuplicates`` keeps the seen keys in the state store and the Parquet sink
commits files through its own log, so each record reaches the sink once even when the
query restarts from its checkpoint.  Keys carry no event time, so state holds every key
seen; the RocksDB state store keeps that on local disk rather than in executor memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.session import prepare, scratch_path
from fathom.sources import tables as T

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_dedup_stream(spark: SparkSession, source_dir: str, work_dir: str, available_now: bool = True,
                       max_files_per_trigger: int = 8):
    """Start the de-duplicating stream over eDNA Parquet files in ``source_dir``; returns the query."""
    prepare(spark)
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    schema = spark.read.parquet(source_dir).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir)
              .select(F.lower("id").alias("id"), "dataset_id", "depth")
              .dropDuplicates(["id"]))
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", os.path.join(work_dir, "records"))
              .option("checkpointLocation", os.path.join(work_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def edna_stream_dedup(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the de-duplicating stream over the whole eDNA table until caught up; return the sink."""
    work_dir = work_dir or scratch_path(prepare(spark), "edna-stream")
    query = start_dedup_stream(spark, T.table_pattern(data_dir, T.EDNA), work_dir)
    query.awaitTermination()
    return spark.read.parquet(os.path.join(work_dir, "records"))
