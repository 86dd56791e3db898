"""GeoJSON and cell-list sources: survey-line features, polygons and supplied cell lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Track properties carried from each feature, in table order.
TRACK_PROPERTIES = ("objectid", "cruise_name", "dataset_name", "platform_name", "departure_port", "arrival_port",
                    "instrument_name", "frequency", "citation_link", "cloud_path", "shape_length", "start_date",
                    "end_date")
# Names under which the provider delivers them; plain column names are read as well.
PROVIDER_NAMES = {p: p.upper() for p in TRACK_PROPERTIES} | {"shape_length": "Shape__Length"}


def read_track_features(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature of GeoJSON FeatureCollection files: properties and geometry as text.

    Each file is one JSON document (read whole by one task); features become rows, and
    the geometry object is kept as its JSON text (a string field keeps the raw object), so
    LineString and MultiLineString parse later by type.  Missing properties are NULL.
    """
    names = [*PROVIDER_NAMES.values(), *TRACK_PROPERTIES]
    doc = spark.read.option("multiLine", "true").schema("features array<struct<properties: string, geometry: string>>").json(path)
    feats = doc.select(F.explode("features").alias("f"))
    feats = feats.select(F.json_tuple("f.properties", *names).alias(*[f"p{i}" for i in range(len(names))]), "f.geometry")
    types = {"objectid": "long", "shape_length": "double"}
    return feats.select(*[F.coalesce(f"p{i}", f"p{i + len(TRACK_PROPERTIES)}").cast(types.get(p, "string")).alias(p)
                          for i, p in enumerate(TRACK_PROPERTIES)], "geometry")


def _polygons(spark: SparkSession, path: str) -> DataFrame:
    """(polygon_id, properties, rings) of every polygon, a row for each member of a multi-polygon.

    The id is a hash of the file, the feature's position and the member's position, so it needs no
    numbering pass.
    """
    doc = (spark.read.option("multiLine", "true")
           .schema("features array<struct<properties: string, geometry: string>>").json(path))
    feats = doc.select(F.col("_metadata.file_path").alias("file"), F.posexplode("features").alias("pos", "f"))
    gtype = F.get_json_object(F.col("f.geometry"), "$.type")
    coords = F.get_json_object(F.col("f.geometry"), "$.coordinates")
    polys = F.when(gtype == "Polygon", F.array(F.from_json(coords, "array<array<array<double>>>"))) \
        .when(gtype == "MultiPolygon", F.from_json(coords, "array<array<array<array<double>>>>"))
    return (feats.select("file", "pos", "f.properties", F.posexplode_outer(polys).alias("member", "rings"))
            .select(F.xxhash64("file", "pos", "member").alias("polygon_id"), "properties", "rings"))


def read_polygon_features(spark: SparkSession, path: str) -> DataFrame:
    """Polygons and multi-polygons of GeoJSON FeatureCollection files as (polygon_id, rings).

    A multi-polygon becomes one row per member polygon.
    """
    return _polygons(spark, path).filter("rings is not null").select("polygon_id", "rings")


def read_regions(spark: SparkSession, path: str, name: str) -> DataFrame:
    """(region, polygon_id, rings) of GeoJSON FeatureCollection files; ``name`` is the property that names a region.

    A region has a row per polygon; one without any polygon has a row with NULL rings.
    """
    return _polygons(spark, path).select(F.json_tuple("properties", name).alias("region"), "polygon_id", "rings")


_OPEN, _CLOSE = '{"type":"FeatureCollection","features":[', "]}"


def write_collection(features: DataFrame, key: str, folder: str) -> None:
    """Write features (JSON text in ``feature``) as one FeatureCollection, a feature a line in the order of ``key``.

    Keys are text without repeats.  One document needs one writer: a single task sorts the finished
    lines, which spills to disk, so keep to collections that one file should hold.
    """
    first = features.agg(F.min(key)).first()[0]
    comma = F.when(F.col(key) == F.lit(first), "").otherwise(",")
    body = features.select(F.lit(1).alias("at"), F.col(key).alias("key"), F.concat(comma, "feature").alias("value"))
    frame = features.sparkSession.range(0, 3, 2, 1).select(
        F.col("id").cast("int").alias("at"), F.lit("").alias("key"),
        F.when(F.col("id") == 0, _OPEN).otherwise(_CLOSE).alias("value"))
    frame.union(body).repartition(1).sortWithinPartitions("at", "key").select("value").write.text(folder)


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """The features (JSON text) of a collection written by :func:`write_collection`, read in parallel by lines."""
    lines = spark.read.text(path).filter(~F.col("value").isin(_OPEN, _CLOSE))
    return lines.select(F.ltrim("value", F.lit(",")).alias("feature"))


def read_cell_list(spark: SparkSession, path: str) -> DataFrame:
    """A one-column text list of cells under the header ``h3_index``."""
    return spark.read.option("header", "true").schema("h3_index string").csv(path)
