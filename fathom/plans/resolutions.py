"""How the explored share of the ocean depends on the size of the grid's cells."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions import cells
from fathom.plans.coverage import LAYER_NAMES, CoverageRun, coverage_run
from fathom.session import prepare
from fathom.sources import tables as T

# Longitude and latitude of each layer's positions.
POSITIONS = {"occurrence": ("decimallongitude", "decimallatitude"), "chemistry": ("longitude", "latitude"),
             "geology": ("longitude", "latitude"), "edna": ("decimallongitude", "decimallatitude"), "wcsd": ("lon", "lat")}


def observed_cells(run: CoverageRun, resolutions: Sequence[int]) -> DataFrame:
    """(resolution, cell, layer) of every cell that holds a position, with all resolutions found in one pass.

    A parent cell does not cover quite the same ground as its children, so each resolution starts from the
    position.  Repeated cells are dropped in each task before they are shuffled.
    """
    points = reduce(DataFrame.unionByName, [
        run.layer(name).select(F.lit(name).alias("layer"), F.col(lon).cast("double").alias("lon"),
                               F.col(lat).cast("double").alias("lat")) for name, (lon, lat) in POSITIONS.items()])
    placed = points.select("layer", *[cells.point_to_cell("lat", "lon", r).alias(f"at_{r}") for r in resolutions])
    each = F.array(*[F.struct(F.lit(r).alias("resolution"), F.col(f"at_{r}").alias("cell")) for r in resolutions])
    return placed.select("layer", F.inline(each)).filter("cell is not null").distinct()


def coverage_of(grids: DataFrame, observed: DataFrame) -> DataFrame:
    """Grid cells and observed cells per resolution and layer, and for any layer (``combined``).

    ``grids`` has (resolution, cell) without repeats, ``observed`` (resolution, cell, layer).  Cells outside
    their grid do not count.  Only resolutions with grid cells have rows.
    """
    found = observed.groupBy("resolution", "cell").agg(*[F.max(F.col("layer") == n).alias(n) for n in LAYER_NAMES])
    counts = grids.join(found, ["resolution", "cell"], "left").groupBy("resolution").agg(
        F.count("cell").alias("grid_cells"), *[F.count_if(n).alias(n) for n in LAYER_NAMES],
        F.count(F.coalesce(*LAYER_NAMES)).alias("combined"))
    rows = F.array(*[F.struct(F.lit(n).alias("layer"), F.col(n).alias("observed_cells")) for n in (*LAYER_NAMES, "combined")])
    return counts.select("resolution", "grid_cells", F.inline(rows)).select(
        "resolution", "layer", "grid_cells", "observed_cells", (F.col("observed_cells") / F.col("grid_cells")).alias("share"))


def coverage_by_resolution(spark: SparkSession, data_dir: str, resolutions: Sequence[int] = (4, 5, 6)) -> DataFrame:
    """Explored share of the ocean grid at several resolutions, per observation type and for all together.

    An empty grid keeps its rows, with a NULL share.
    """
    prepare(spark)
    runs = {r: coverage_run(spark, data_dir, r, (T.SURVEY_PIXELS, T.SURVEY_GRID)) for r in resolutions}
    at = lambda r, df: df.select(F.lit(r).alias("resolution"), F.col(runs[r].cell).alias("cell"))
    grids = reduce(DataFrame.union, [at(r, run.grid) for r, run in runs.items()])
    mapped = reduce(DataFrame.union, [at(r, run.mapping) for r, run in runs.items()])
    observed = observed_cells(runs[resolutions[0]], resolutions).unionByName(mapped.withColumn("layer", F.lit("mapping")))
    frame = spark.range(1).select(F.explode(F.array(*map(F.lit, resolutions))).alias("resolution")).select(
        "resolution", F.explode(F.array(*map(F.lit, (*LAYER_NAMES, "combined")))).alias("layer"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return frame.join(coverage_of(grids, observed), ["resolution", "layer"], "left").select(
        "resolution", "layer", count("grid_cells"), count("observed_cells"), "share")
