"""Published outputs: score tables as CSV and GeoJSON, and snapshots of the tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions import cells
from fathom.plans.cells import antimeridian_flag, unwrap_and_close
from fathom.plans.coverage import coverage_run
from fathom.session import materialize, prepare, scratch_path
from fathom.sources import tables as T

# Export column order of the CSV files, and the score column each one is taken from.
CSV_COLUMNS = (("combined", "combined_score"), ("mapping", "mapping_score"), ("occurrence", "occurrence_score"),
               ("chemistry", "chemistry_score"), ("geology", "geology_score"), ("edna_score", "edna_score"),
               ("wcsd_score", "wcsd_score"))
# Property order of the GeoJSON features.
GEOJSON_PROPERTIES = ("h3_index", "combined", "mapping", "chemistry", "geology", "occurrence", "edna_score",
                      "wcsd_score")


def scores_at(spark: SparkSession, data_dir: str, res: int) -> DataFrame:
    """The score table at ``res``: the cell scores, or their roll-up to a coarser resolution."""
    run = coverage_run(spark, data_dir)
    return run.scores if res == run.res else run.rollup(res)


def export_view(scores: DataFrame, res: int) -> DataFrame:
    """Cell id as lower-case hex and the scores under their export names, NULL as 0."""
    cell = f"hex_{res:02d}"
    return scores.select(cells.to_hex(cell).alias("h3_index"),
                         *[F.coalesce(F.col(src), F.lit(0.0)).alias(name) for name, src in CSV_COLUMNS],
                         F.col(cell).alias("_cell"))


def score_csv_export(spark: SparkSession, data_dir: str, res: int = 5, out_dir: str | None = None) -> DataFrame:
    """Write ``h3_scores_NN`` as CSV with a header and return the rows as read back."""
    prepare(spark)
    path = os.path.join(out_dir or scratch_path(spark, "export"), f"h3_scores_{res:02d}")
    view = export_view(scores_at(spark, data_dir, res), res).drop("_cell")
    view.write.mode("overwrite").option("header", "true").csv(path)
    return read_score_csv(spark, path)


def read_score_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows of an exported score CSV."""
    schema = "h3_index string, " + ", ".join(f"{name} double" for name, _ in CSV_COLUMNS)
    return spark.read.option("header", "true").schema(schema).csv(path)


def feature_json(geometry: Column) -> Column:
    """The GeoJSON text of a feature with the export's properties."""
    return F.to_json(F.struct(F.lit("Feature").alias("type"),
                              F.struct(*[F.col(p) for p in GEOJSON_PROPERTIES]).alias("properties"),
                              geometry.alias("geometry")))


def _feature_json(props: DataFrame, geometry: Column) -> DataFrame:
    return props.select(feature_json(geometry).alias("value"))


def polygon_geometry() -> Column:
    """GeoJSON geometry of the rows of :func:`polygon_features`."""
    return F.struct(F.lit("Polygon").alias("type"), F.array(F.col("ring")).alias("coordinates"))


def point_geometry() -> Column:
    """GeoJSON geometry of the rows of :func:`point_features`."""
    return F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates"))


def polygon_features(scores: DataFrame, res: int) -> DataFrame:
    """One row per cell: properties in feature order and the closed, unwrapped [lng, lat] ring."""
    view = export_view(scores, res)
    ring = cells.cell_boundary("_cell", "lnglat")
    with_ring = view.withColumn("_r", ring).withColumn("_flag", antimeridian_flag(F.col("_r")))
    return with_ring.select(*GEOJSON_PROPERTIES, unwrap_and_close(F.col("_r"), F.col("_flag")).alias("ring"))


def point_features(scores: DataFrame, res: int) -> DataFrame:
    """One row per cell: properties in feature order and the centre as lon, lat."""
    view = export_view(scores, res).withColumn("_c", cells.cell_centre("_cell"))
    return view.select(*GEOJSON_PROPERTIES, F.col("_c.lon").alias("lon"), F.col("_c.lat").alias("lat"))


def score_geojson_polygons(spark: SparkSession, data_dir: str, res: int = 5,
                           out_dir: str | None = None) -> DataFrame:
    """Write ``h3_hexagons_NN`` as GeoJSON Polygon features, one per line; return the feature rows."""
    prepare(spark)
    # outlines are computed once; the GeoJSON text and the returned rows both read that copy
    feats = materialize(polygon_features(scores_at(spark, data_dir, res), res), "hexagon-features")
    path = os.path.join(out_dir or scratch_path(spark, "export"), f"h3_hexagons_{res:02d}")
    _feature_json(feats, polygon_geometry()).write.mode("overwrite").text(path)
    return feats


def score_geojson_points(spark: SparkSession, data_dir: str, res: int = 5,
                         out_dir: str | None = None) -> DataFrame:
    """Write ``h3_points_NN`` as GeoJSON Point features, one per line; return the feature rows."""
    prepare(spark)
    feats = materialize(point_features(scores_at(spark, data_dir, res), res), "point-features")
    path = os.path.join(out_dir or scratch_path(spark, "export"), f"h3_points_{res:02d}")
    _feature_json(feats, point_geometry()).write.mode("overwrite").text(path)
    return feats


FEATURE_SCHEMA = ("struct<type:string, properties:struct<h3_index:string, combined:double, mapping:double, "
                  "chemistry:double, geology:double, occurrence:double, edna_score:double, wcsd_score:double>, "
                  "geometry:struct<type:string, coordinates:string>>")


def read_features(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Features written one per line (by the exports above), parsed back into properties and geometry."""
    f = spark.read.text(path).select(F.from_json("value", FEATURE_SCHEMA).alias("f"))
    props = [F.col(f"f.properties.{p}").alias(p) for p in GEOJSON_PROPERTIES]
    coords = F.col("f.geometry.coordinates")
    if kind == "ring":
        ring = F.from_json(coords, "array<array<array<double>>>")[0]
        return f.select(*props, ring.alias("ring"))
    pt = F.from_json(coords, "array<double>")
    return f.select(*props, pt[0].alias("lon"), pt[1].alias("lat"))


SNAPSHOT_TABLES = (T.METRICS_HISTORY, T.WATER, T.PIXELS, T.RASTER_GRID, T.OCCURRENCES, T.CHEMISTRY, T.GEOLOGY,
                   T.EDNA, T.SONAR, T.CELL_LIST)


def snapshot_name(at: dt.datetime) -> str:
    """Folder name of a snapshot taken at ``at``: yyyyMMdd_HHmmss."""
    return at.strftime("%Y%m%d_%H%M%S")


def snapshot_tables(spark: SparkSession, data_dir: str, at: dt.datetime | None = None,
                    out_root: str | None = None, tables=SNAPSHOT_TABLES) -> DataFrame:
    """Copy every table in full under ``out_root/yyyyMMdd_HHmmss`` and report source and copy row counts."""
    prepare(spark)
    at = at or dt.datetime.now()
    root = os.path.join(out_root or scratch_path(spark, "snapshots"), snapshot_name(at))
    parts = []
    for name in tables:
        src = T.read_table(spark, data_dir, name)
        dst = os.path.join(root, f"{name}.parquet")
        src.write.mode("overwrite").parquet(dst)
        parts.append(src.select(F.lit(name).alias("table_name"), F.lit("source").alias("side")))
        parts.append(spark.read.parquet(dst).select(F.lit(name).alias("table_name"), F.lit("snapshot").alias("side")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("table_name").agg(F.count_if(F.col("side") == "source").alias("source_rows"),
                                          F.count_if(F.col("side") == "snapshot").alias("snapshot_rows"))
