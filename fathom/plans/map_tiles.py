"""Web map tiles of the scores, so that a browser loads only the cells in view."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.plans import exports
from fathom.plans.coverage import coverage_run
from fathom.session import file_stamps, make_folder, materialize, prepare, replace_file, scratch_path, staging_folder
from fathom.sources import tables as T

# Zoom levels and the resolution shown at each; a tile then holds at most a few thousand cells.
LEVELS = ((2, 3), (4, 4), (6, 5))


def _row(lat: Column, n: int) -> Column:
    """Position from the top of a Web Mercator map that is ``n`` tiles high."""
    return (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2 * n


def _lat(row: Column, n: int) -> Column:
    return F.degrees(F.atan(F.sinh(math.pi * (1 - 2 * row / n))))


def _apart(ring: Column, west: Column, east: Column, south: Column, north: Column) -> Column:
    """True if some edge of a closed convex ring has the whole box on its outer side."""
    n = F.size(ring) - 1
    middle = F.aggregate(F.slice(ring, 1, n), F.array(F.lit(0.0), F.lit(0.0)),
                         lambda s, v: F.array(s[0] + v[0] / n, s[1] + v[1] / n))

    def outside(a: Column, b: Column) -> Column:
        side = lambda x, y: (b[0] - a[0]) * (y - a[1]) - (b[1] - a[1]) * (x - a[0])
        inner = F.signum(side(middle[0], middle[1]))
        return F.greatest(*[inner * side(x, y) for x in (west, east) for y in (south, north)]) <= 0

    return F.exists(F.zip_with(F.slice(ring, 1, n), F.slice(ring, 2, n), outside), lambda x: x)


def place_on_tiles(features: DataFrame, zoom: int) -> DataFrame:
    """``features`` once per tile that their outline overlaps, with zoom, x and y.

    Outlines (``ring``, closed) may run past longitude 180; on tiles of the other side they are
    drawn there.  What lies beyond the outermost tiles is left out.
    """
    n = 1 << zoom
    lons, lats = F.transform("ring", lambda v: v[0]), F.transform("ring", lambda v: v[1])
    column = lambda lon: F.floor((lon + 180) / 360 * n)
    polar = lambda lat: F.least(F.greatest(lat, F.lit(-89.9)), F.lit(89.9))  # the map ends at 85
    boxed = (features.withColumn("x0", column(F.array_min(lons))).withColumn("x1", column(F.array_max(lons)))
             .withColumn("y0", F.greatest(F.floor(_row(polar(F.array_max(lats)), n)), F.lit(0)))
             .withColumn("y1", F.least(F.floor(_row(polar(F.array_min(lats)), n)), F.lit(n - 1))).filter("y0 <= y1"))
    tiles = (boxed.withColumn("at_x", F.explode(F.sequence("x0", "x1"))).withColumn("y", F.explode(F.sequence("y0", "y1"))))
    west = F.col("at_x") * 360 / n - 180
    # an outline meets every tile of a single row or column that its box meets
    corner = (F.col("x0") < F.col("x1")) & (F.col("y0") < F.col("y1"))
    apart = F.when(corner, _apart(F.col("ring"), west, west + 360 / n, _lat(F.col("y") + 1, n), _lat(F.col("y"), n)))
    turns = F.floor(F.col("at_x") / n) * 360.0
    drawn = F.when(turns == 0, F.col("ring")).otherwise(F.transform("ring", lambda v: F.array(v[0] - turns, v[1])))
    return tiles.filter(~F.coalesce(apart, F.lit(False))).select(
        F.lit(zoom).alias("zoom"), F.pmod("at_x", F.lit(n)).cast("int").alias("x"), F.col("y").cast("int").alias("y"),
        *exports.GEOJSON_PROPERTIES, drawn.alias("ring"))


def write_tiles(placed: DataFrame, out_dir: str) -> None:
    """Write each tile as one feature collection, ``out_dir/zoom/x/y.geojson``.

    A file replaces that of an earlier run; tiles that have no cells any more keep theirs, so give
    each release a folder of its own.
    """
    spark = placed.sparkSession
    feature = F.struct("h3_index", exports.feature_json(exports.polygon_geometry()).alias("text"))
    documents = placed.groupBy("zoom", "x", "y").agg(F.array_sort(F.collect_list(feature)).alias("all")).select(
        "zoom", "x", "y", F.concat(F.lit('{"type":"FeatureCollection","features":['), F.array_join("all.text", ","), F.lit("]}")))
    with staging_folder(spark, out_dir) as staging:
        documents.write.partitionBy("zoom", "x", "y").text(staging)
        made = set()
        for path, _, _ in file_stamps(spark, staging):
            if found := re.search(r"/zoom=(\d+)/x=(\d+)/y=(\d+)/part-[^/]*$", path):
                zoom, x, y = found.groups()
                folder = os.path.join(out_dir, zoom, x)
                if folder not in made:
                    make_folder(spark, folder)
                    made.add(folder)
                replace_file(spark, path, os.path.join(folder, f"{y}.geojson"))


def web_map_tiles(spark: SparkSession, data_dir: str, levels: Sequence[tuple[int, int]] = LEVELS,
                  out_dir: str | None = None) -> DataFrame:
    """Write the score maps as web map tiles and return every tile's cells with their combined score."""
    prepare(spark)
    run = coverage_run(spark, data_dir, raster=(T.SURVEY_PIXELS, T.SURVEY_GRID))
    # outlines are written before they are compared with tiles, which reads them many times
    parts = [place_on_tiles(materialize(exports.polygon_features(run.scores if res == run.res else run.rollup(res), res),
                                        "tile-features"), zoom) for zoom, res in levels]
    placed = materialize(reduce(DataFrame.unionByName, parts), "map-tiles")
    write_tiles(placed, out_dir or scratch_path(spark, "tiles"))
    return placed.select("zoom", "x", "y", "h3_index", "combined")
