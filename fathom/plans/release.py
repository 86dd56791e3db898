"""A complete score release: every resolution as CSV, hexagon GeoJSON and point GeoJSON, one file each."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.plans import exports
from fathom.plans.coverage import coverage_run
from fathom.session import list_names, materialize, prepare, replace_file, scratch_path, staging_folder
from fathom.sources import geojson
from fathom.sources import tables as T

RESOLUTIONS = (5, 4, 3)


def read_collection(spark: SparkSession, path: str) -> DataFrame:
    """Properties of the features of a released collection."""
    return (geojson.read_feature_lines(spark, path)
            .select(F.from_json("feature", exports.FEATURE_SCHEMA).alias("f")).select("f.properties.*"))


def publish_release(scores: dict[int, DataFrame], out_dir: str) -> dict[str, str]:
    """Write three files per score table into ``out_dir`` and return their paths by name.

    All files are complete before the first one gets its name, and each takes the place of the file of an
    earlier release.  Other files in ``out_dir`` stay.
    """
    spark = next(iter(scores.values())).sparkSession

    def write(job: tuple[str, int]) -> tuple[str, str]:
        kind, res = job
        table = scores[res]
        if kind == "scores":
            name = f"h3_scores_{res:02d}.csv"
            rows = exports.export_view(table, res).drop("_cell").repartition(1).sortWithinPartitions("h3_index")
            rows.write.option("header", "true").csv(os.path.join(staging, name))
            return name, os.path.join(staging, name)
        features, geometry = ((exports.polygon_features, exports.polygon_geometry()) if kind == "hexagons"
                              else (exports.point_features, exports.point_geometry()))
        name = f"h3_{kind}_{res:02d}.geojson"
        # features are turned into text where they lie; the grid has at most 2 + 120 * 7^res of them
        lines = features(table, res).select("h3_index", exports.feature_json(geometry).alias("feature"))
        geojson.write_collection(materialize(lines, f"release-{kind}"), "h3_index", os.path.join(staging, name))
        return name, os.path.join(staging, name)

    jobs = [(kind, res) for res in scores for kind in ("hexagons", "points", "scores")]
    with staging_folder(spark, out_dir) as staging:
        with ThreadPoolExecutor(len(jobs)) as pool:  # each job ends in a single task, so they run side by side
            written = dict(pool.map(write, jobs))
        for name, folder in written.items():
            part, = [f for f in list_names(spark, folder) if f.startswith("part-")]
            replace_file(spark, os.path.join(folder, part), os.path.join(out_dir, name))
    return {name: os.path.join(out_dir, name) for name in sorted(written)}


def score_release_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the scores at all resolutions and return, per file, what the file as written holds.

    Files without cells are valid too.  Sums are exact to 18 decimals, so the files of one resolution agree.
    """
    prepare(spark)
    run = coverage_run(spark, data_dir, raster=(T.SURVEY_PIXELS, T.SURVEY_GRID))
    scores = {res: run.scores if res == run.res else materialize(run.rollup(res), "rollup") for res in RESOLUTIONS}
    files = publish_release(scores, out_dir or scratch_path(spark, "release"))

    def contents(name: str, path: str) -> DataFrame:
        rows = exports.read_score_csv(spark, path) if name.endswith(".csv") else read_collection(spark, path)
        total = lambda c: F.coalesce(F.sum(F.col(c).cast("decimal(28,18)")), F.lit(0)).cast("double")
        return rows.agg(F.count("h3_index").alias("cells"), F.count_if(F.col("combined") > 0).alias("observed_cells"),
                        total("combined").alias("combined_sum"), total("mapping").alias("mapping_sum")
                        ).select(F.lit(name).alias("file"), "*")

    return reduce(DataFrame.unionByName, [contents(*f) for f in files.items()])
