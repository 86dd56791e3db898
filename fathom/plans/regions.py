"""How well the sea regions that a user brings are explored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions import cells
from fathom.operators import polygons, scoring
from fathom.plans.coverage import coverage_run
from fathom.session import materialize, prepare
from fathom.sources import geojson
from fathom.sources import tables as T


def summarise_regions(regions: DataFrame, members: DataFrame, scores: DataFrame, cell_col: str = "hex_05") -> DataFrame:
    """One row per region: its cells, their area, mean score, and the types never observed in them.

    ``regions`` has (region), ``members`` (region, cell) without repeats.  Cells without scores count as
    unexplored.  A region without cells has no mean and misses every type.
    """
    found = members.join(scores, cell_col, "left").withColumn("area", cells.cell_area_km2(cell_col))
    seen = F.col("combined_score") > 0
    summary = found.groupBy("region").agg(
        F.count(cell_col).alias("cells"), F.count_if(seen).alias("explored_cells"), F.sum("area").alias("area_km2"),
        F.sum(F.when(seen, F.col("area"))).alias("explored_km2"),
        F.avg(F.coalesce("combined_score", F.lit(0.0))).alias("mean_combined"),
        *[F.max(F.col(c) > 0).alias(c) for c in scoring.SCORE_COLUMNS])
    missing = [F.when(~F.coalesce(c, F.lit(False)), name) for c, name in zip(scoring.SCORE_COLUMNS, scoring.SCORE_LAYERS)]
    number = lambda c, zero: F.coalesce(c, F.lit(zero)).alias(c)
    return regions.select("region").distinct().join(summary, "region", "left").select(
        "region", number("cells", 0), number("explored_cells", 0), number("area_km2", 0.0), number("explored_km2", 0.0),
        "mean_combined", F.array_compact(F.array(*missing)).alias("missing_types"))


def region_coverage(spark: SparkSession, data_dir: str, regions_path: str, name: str = "name") -> DataFrame:
    """Coverage of the regions of a GeoJSON file; ``name`` is the property that tells them apart.

    A region has the grid cells whose centre lies inside one of its polygons.  Regions may overlap; each
    counts in full.  Features without the property are left out.
    """
    prepare(spark)
    run = coverage_run(spark, data_dir, raster=(T.SURVEY_PIXELS, T.SURVEY_GRID))
    regions = materialize(geojson.read_regions(spark, regions_path, name).filter("region is not null"), "regions")
    inside = polygons.cover(regions.filter("rings is not null").select("polygon_id", "rings"), run.res).filter("centre_inside")
    members = inside.join(regions.select("polygon_id", "region"), "polygon_id").select("region", run.cell).distinct()
    return summarise_regions(regions, members, run.scores, run.cell)
