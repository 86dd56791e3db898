"""A refresh that starts from the providers' files as delivered."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import scoring
from fathom.plans.refresh import refresh
from fathom.session import prepare, scratch_path
from fathom.sources import geojson, providers
from fathom.sources import tables as T

# Delivered tables: the observation source each feeds, and its reader.
DELIVERED = {
    T.OCCURRENCES: ("occurrence", providers.read_occurrence),
    T.CHEMISTRY: ("chemistry", providers.read_chemistry),
    T.GEOLOGY: ("geology", providers.read_geology),
    T.EDNA: ("edna", providers.read_edna),
}


def load_deliveries(spark: SparkSession, files: dict[str, str], out_dir: str) -> DataFrame:
    """Write the delivered files as typed tables under ``out_dir`` and return (source, read_records, rejected_records).

    ``files`` gives the path of each table's files: delimited text, or GeoJSON for the survey tracks.  Records
    with a wrong field count are kept as text under ``out_dir/rejected``.
    """
    prepare(spark)
    counts = []
    for table, (source, read) in DELIVERED.items():
        scan = read(spark, files[table])
        rejected = os.path.join(out_dir, "rejected", table)
        scan.rows.write.mode("overwrite").parquet(T.table_path(out_dir, table))
        scan.rejected.write.mode("overwrite").parquet(rejected)
        counts.append(T.read_table(spark, out_dir, table).select(F.lit(source).alias("source"), F.lit(0).alias("wrong")))
        counts.append(spark.read.parquet(rejected).select(F.lit(source).alias("source"), F.lit(1).alias("wrong")))
    geojson.read_track_features(spark, files[T.SONAR]).write.mode("overwrite").parquet(T.table_path(out_dir, T.SONAR))
    counts.append(T.read_table(spark, out_dir, T.SONAR).select(F.lit("wcsd").alias("source"), F.lit(0).alias("wrong")))
    return reduce(DataFrame.unionByName, counts).groupBy("source").agg(
        F.count(F.lit(1)).alias("read_records"), F.sum("wrong").alias("rejected_records"))


def refresh_from_files(spark: SparkSession, data_dir: str, files: dict[str, str], as_of: dt.date | str | None = None,
                       root: str | None = None) -> DataFrame:
    """Run the monthly refresh from delivered ``files`` and report what each source brought.

    ``data_dir`` holds the tables that are not delivered: water polygons, survey raster and metrics history.
    Returns, per source, the records read and rejected, the observations kept and removed by the clean-up and
    the grid cells that they score.
    """
    delivered = scratch_path(spark, "deliveries")
    read = load_deliveries(spark, files, delivered)
    inputs = T.Inputs(data_dir, delivered, (*DELIVERED, T.SONAR))
    live = refresh(spark, inputs, as_of, root, raster=(T.SURVEY_PIXELS, T.SURVEY_GRID))
    pixels = T.read_table(spark, data_dir, T.SURVEY_PIXELS).agg(F.count(F.lit(1)).alias("read_records"))
    read = read.unionByName(pixels.select(F.lit("mapping").alias("source"), "read_records", F.lit(0).alias("rejected_records")))
    scored = live.read("scores_05").agg(*[F.count_if(F.col(f"{n}_score") > 0).alias(n) for n in scoring.SCORE_LAYERS])
    pairs = ", ".join(f"'{n}', {n}" for n in scoring.SCORE_LAYERS)
    scored = scored.selectExpr(f"stack({len(scoring.SCORE_LAYERS)}, {pairs}) as (source, scored_cells)")
    # no source without observations is left out: its counts are 0
    every = scored.join(read, "source", "left").join(live.read("layer_counts").withColumnRenamed("layer", "source"), "source", "left")
    return every.select("source", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
        "read_records", "rejected_records", "kept_rows", "removed_rows", "scored_cells")])
