"""Incremental merge of a new batch of occurrence records into the keyed occurrence table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import selection
from fathom.session import prepare, scratch_path
from fathom.sources import tables as T

MERGE_COLUMNS = ("gbifid", "lastinterpreted", "depth", "datasetkey")
DEFAULT_CUTOFF = "2000-01-01T00:00:00.000Z"


def merge_latest(existing: DataFrame, batch: DataFrame, key: str = "gbifid",
                 order_col: str = "lastinterpreted") -> DataFrame:
    """One row per key: the version with the greatest ``order_col`` over both inputs.

    Inserting new keys and updating re-interpreted ones is one aggregation of the union;
    merging the same batch again picks the same versions, so a rerun changes nothing.
    """
    return selection.latest_version(existing.unionByName(batch), key, order_col)


def occurrence_incremental_merge(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                                 out_dir: str | None = None) -> DataFrame:
    """Split the occurrences at ``cutoff`` into a keyed table and a batch, merge, and write the result."""
    prepare(spark)
    raw = T.read_table(spark, data_dir, T.OCCURRENCES).select(*MERGE_COLUMNS)
    existing = selection.latest_version(raw.filter(F.col("lastinterpreted") < cutoff), "gbifid", "lastinterpreted")
    batch = raw.filter(~(F.col("lastinterpreted") < cutoff) | F.col("lastinterpreted").isNull())
    merged = merge_latest(existing.select(*MERGE_COLUMNS), batch)
    path = out_dir or scratch_path(spark, "occurrence-merged")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*MERGE_COLUMNS)
