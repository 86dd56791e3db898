"""Load jobs for the observation layers: select, key, index to cells and write.

Each job reads one provider table, applies that provider's selection, keeps one row per
record key where the provider has a key, adds ``location`` and ``hex_05`` and returns
the layer.  ``write_layer`` persists a layer with a report of the rows each step
dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import points, selection
from fathom.session import prepare, scratch_path
from fathom.sources import tables as T

RES = 5


# Occurrence columns the selection reads, and those later jobs of a run use.
OCCURRENCE_SELECTION_COLUMNS = ("gbifid", "lastinterpreted", "depth", "basisofrecord", "decimallatitude",
                                "decimallongitude", "issue")
OCCURRENCE_RUN_COLUMNS = OCCURRENCE_SELECTION_COLUMNS + ("datasetkey", "scientificname", "species", "year", "license")


def occurrence_layer(spark: SparkSession, data_dir: str, columns=None, interpreted_before: str | None = None) -> DataFrame:
    """Latest version per gbifid, then the occurrence selection, indexed.

    ``columns`` limits the source columns carried (the selection's own are always read);
    by default all 50 are kept.  Versions are compared as whole rows inside one
    aggregation, so naming fewer columns is what lets the scan skip the others.
    ``interpreted_before`` leaves out versions interpreted at that time or later, or at an unknown time.
    """
    raw = T.read_table(spark, data_dir, T.OCCURRENCES)
    if interpreted_before is not None:
        raw = raw.filter(F.col("lastinterpreted") < interpreted_before)
    if columns is not None:
        keep = set(columns) | set(OCCURRENCE_SELECTION_COLUMNS)
        raw = raw.select(*[c for c in raw.columns if c in keep])
    latest = selection.selected_latest(raw, "gbifid", "lastinterpreted", selection.occurrence_predicate())
    kept = latest.withColumn("depth_m", selection.parse_decimal(F.col("depth")))
    return points.index_points(kept, "decimallongitude", "decimallatitude", RES)


def edna_layer(spark: SparkSession, data_dir: str, dna_ids: DataFrame | None = None) -> DataFrame:
    """Depth 200-12,000 m, id lower-cased and de-duplicated, indexed; all 151 columns kept.

    ``dna_ids`` (a table with column ``id``) keeps only records that carry DNA-derived
    data, which the archive lists as a separate extension rather than a column.
    """
    raw = T.read_table(spark, data_dir, T.EDNA)
    kept = raw.filter(selection.edna_predicate()).withColumn("id", F.lower(F.col("id")))
    if dna_ids is not None:
        kept = kept.join(dna_ids.select(F.lower(F.col("id")).alias("id")).distinct(), "id", "left_semi")
    # rows sharing a lower-cased id are copies, so any one stands for the key
    one = selection.any_row(kept, "id")
    return points.index_points(one, "decimallongitude", "decimallatitude", RES)


def _deeper_than(df: DataFrame, min_depth: float | None) -> DataFrame:
    """Rows with a known depth above ``min_depth`` (-9999 is the providers' missing code); all rows when None."""
    if min_depth is None:
        return df
    d = F.col("depth").cast("double")
    return df.filter(d.isNotNull() & ~F.isnan(d) & (d != -9999) & (d > F.lit(min_depth)))


def chemistry_layer(spark: SparkSession, data_dir: str, min_depth: float | None = None) -> DataFrame:
    """Every bottle row, indexed by (longitude, latitude); no key, repeats stay.

    ``min_depth`` optionally keeps only samples deeper than that many metres.
    """
    raw = _deeper_than(T.read_table(spark, data_dir, T.CHEMISTRY), min_depth)
    return points.index_points(raw, "longitude", "latitude", RES)


def geology_layer(spark: SparkSession, data_dir: str, min_depth: float | None = None) -> DataFrame:
    """Every sample row, indexed by its start position; no key, repeats stay.

    ``min_depth`` optionally keeps only samples from water deeper than that many metres.
    """
    raw = _deeper_than(T.read_table(spark, data_dir, T.GEOLOGY), min_depth)
    return points.index_points(raw, "longitude", "latitude", RES)


def load_report(spark: SparkSession, data_dir: str, layer: str, written: DataFrame) -> DataFrame:
    """One row for a layer: rows read, rows dropped as key repeats, dropped by selection, and kept.

    The rows kept are those of the ``written`` layer.
    """
    if layer == "occurrence":  # versions first, then the selection
        raw = T.read_table(spark, data_dir, T.OCCURRENCES).groupBy("gbifid").agg(F.count(F.lit(1)).alias("n"))
        read = raw.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows_read"), F.count(F.lit(1)).alias("left"))
        repeats, chosen = F.col("rows_read") - F.col("left"), F.col("left") - F.col("rows_kept")
    elif layer == "edna":  # the selection first, then one row per id
        raw = T.read_table(spark, data_dir, T.EDNA).select("depth")
        read = raw.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(selection.edna_predicate()).alias("left"))
        repeats, chosen = F.col("left") - F.col("rows_kept"), F.col("rows_read") - F.col("left")
    else:
        raise ValueError(layer)
    kept = written.agg(F.count(F.lit(1)).alias("rows_kept"))
    both = (read.select("rows_read", "left", F.lit(None).cast("long").alias("rows_kept"))
            .unionByName(kept.select(F.lit(None).cast("long").alias("rows_read"), F.lit(None).cast("long").alias("left"), "rows_kept"))
            .agg(*[F.max(c).alias(c) for c in ("rows_read", "left", "rows_kept")]))
    return both.select(F.lit(layer).alias("layer"), "rows_read", repeats.alias("dropped_key_repeats"),
                       chosen.alias("dropped_selection"), "rows_kept")


def write_layer(layer_df: DataFrame, path: str) -> str:
    """Write a layer table, clustered by cell so later joins and scans prune well.

    The hash of the row splits a busy cell, or the rows without one, over several tasks.
    """
    (layer_df.repartitionByRange("hex_05", F.xxhash64(*layer_df.columns)).sortWithinPartitions("hex_05")
     .write.mode("overwrite").parquet(path))
    return path


def write_report(report: DataFrame, path: str) -> None:
    """Write the one-row load report as JSON next to the layer (any file system Spark reaches)."""
    report.coalesce(1).write.mode("overwrite").json(path)


# ---------------------------------------------------------------------------------------
# Load jobs: write the full layer table, return its key columns
# ---------------------------------------------------------------------------------------

def _write_layer_and_report(spark: SparkSession, data_dir: str, layer: DataFrame, out_dir: str | None,
                            report: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "layer")
    written = spark.read.parquet(write_layer(layer, os.path.join(out_dir, "layer")))
    if report is not None:
        write_report(load_report(spark, data_dir, report, written), os.path.join(out_dir, "report"))
    return written


def occurrence_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest version per gbifid, selected and indexed; the written table keeps all columns."""
    prepare(spark)
    layer = _write_layer_and_report(spark, data_dir, occurrence_layer(spark, data_dir, None), out_dir, "occurrence")
    return layer.select("gbifid", "datasetkey", "scientificname", "lastinterpreted", "depth_m",
                        F.col("decimallongitude").alias("lon"), F.col("decimallatitude").alias("lat"), "hex_05")


def edna_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Selected eDNA records, one per lower-cased id, indexed."""
    prepare(spark)
    layer = _write_layer_and_report(spark, data_dir, edna_layer(spark, data_dir), out_dir, "edna")
    return layer.select("id", "dataset_id", "scientificname", "depth",
                        F.col("decimallongitude").alias("lon"), F.col("decimallatitude").alias("lat"), "hex_05")


def chemistry_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every bottle row indexed by its position; values kept as given."""
    prepare(spark)
    layer = _write_layer_and_report(spark, data_dir, chemistry_layer(spark, data_dir), out_dir)
    return layer.select("expocode", "station", "castnumber", "bottle", "depth",
                        F.col("longitude").alias("lon"), F.col("latitude").alias("lat"), "hex_05")


def geology_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every seafloor sample indexed by its start position."""
    prepare(spark)
    layer = _write_layer_and_report(spark, data_dir, geology_layer(spark, data_dir), out_dir)
    return layer.select("imlgsnumber", "device", "depth", F.col("longitude").alias("lon"),
                        F.col("latitude").alias("lat"), "hex_05")


def point_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every geology sample's start position and its resolution-5 cell, no selection."""
    prepare(spark)
    raw = T.read_table(spark, data_dir, T.GEOLOGY).select("imlgsnumber", "longitude", "latitude")
    return points.index_points(raw, "longitude", "latitude", RES).select("imlgsnumber", "location", "hex_05")


# ---------------------------------------------------------------------------------------
# Selections and parsing on their own
# ---------------------------------------------------------------------------------------

def occurrence_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing the occurrence predicate, repeats kept: key, version and parsed depth."""
    raw = T.read_table(spark, data_dir, T.OCCURRENCES)
    return (raw.filter(selection.occurrence_predicate())
            .select("gbifid", "lastinterpreted", selection.parse_decimal(F.col("depth")).alias("depth_m")))


def edna_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with depth 200 to 12,000 m inclusive, repeats kept."""
    raw = T.read_table(spark, data_dir, T.EDNA)
    return raw.filter(selection.edna_predicate()).select("id", "depth")


def occurrence_depth_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth text parsed to metres; ``ok`` is false for text that is present but does not parse."""
    raw = T.read_table(spark, data_dir, T.OCCURRENCES).select("gbifid", "depth")
    parsed = selection.parse_decimal(F.col("depth"))
    return raw.select("gbifid", "depth", parsed.alias("depth_m"),
                      (F.col("depth").isNull() | parsed.isNotNull()).alias("ok"))


# Point sources and their coordinate columns (longitude, latitude).
POINT_SOURCES = (("occurrence", T.OCCURRENCES, "decimallongitude", "decimallatitude"),
                 ("chemistry", T.CHEMISTRY, "longitude", "latitude"),
                 ("geology", T.GEOLOGY, "longitude", "latitude"),
                 ("edna", T.EDNA, "decimallongitude", "decimallatitude"))


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input row whose position cannot be placed, as (source, reason, row as JSON)."""
    parts = []
    for name, table, lon, lat in POINT_SOURCES:
        raw = T.read_table(spark, data_dir, table)
        reason = points.quarantine_reason(F.col(lon).cast("double"), F.col(lat).cast("double"))
        parts.append(raw.select(F.lit(name).alias("source"), reason.alias("reason"),
                                F.to_json(F.struct(*raw.columns)).alias("record"))
                     .filter(F.col("reason").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def point_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts of quarantined rows per (source, reason); the rows themselves are written."""
    rows = quarantined_rows(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "point-quarantine")
    rows.write.mode("overwrite").partitionBy("source").parquet(out_dir)
    rows = spark.read.parquet(out_dir)
    return rows.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what some of the jobs above return
# ---------------------------------------------------------------------------------------

_SQL_DEPTH = (f"case when regexp_matches(trim(depth), '{selection.DECIMAL_PATTERN}') "
              "then try_cast(trim(depth) as double) end")
_SQL_ISSUES = ", ".join(f"'{x}'" for x in selection.GEOSPATIAL_ISSUES)

OCCURRENCE_SELECTION_SQL = f"""
select gbifid, lastinterpreted, {_SQL_DEPTH} as depth_m
from occurrences
where basisofrecord = 'MACHINE_OBSERVATION'
  and decimallatitude is not null and decimallongitude is not null
  and isfinite({_SQL_DEPTH}) and {_SQL_DEPTH} > 200
  and not list_has_any(string_split(coalesce(issue, ''), ';'), [{_SQL_ISSUES}])
"""

EDNA_SELECTION_SQL = """
select id, depth from edna_records
where depth is not null and not isnan(depth) and depth between 200 and 12000
"""

OCCURRENCE_DEPTH_PARSE_SQL = f"""
select gbifid, depth, {_SQL_DEPTH} as depth_m, depth is null or depth_m is not null as ok
from occurrences
"""

_SQL_REASON = """case when {lon} is null or {lat} is null or not isfinite({lon}) or not isfinite({lat}) then 'null'
                      when abs({lat}) > 90 then 'lat_range'
                      when abs({lon}) > 180 then 'lon_wrapped'
                      when {lon} = 0 and {lat} = 0 then 'zero' end"""

POINT_QUARANTINE_SQL = "select source, reason, count(*) as n_rows from (" + " union all ".join(
    f"select '{name}' as source, {_SQL_REASON.format(lon=lon, lat=lat)} as reason from {table}"
    for name, table, lon, lat in POINT_SOURCES) + ") where reason is not null group by source, reason"
