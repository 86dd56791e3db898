"""Score releases, coverage by cell size, expedition plans and regions."""

import json
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from fathom.functions import cells
from fathom.operators import scoring, tracks
from fathom.plans import expeditions, regions, release, resolutions
from fathom.plans.coverage import coverage_run
from fathom.sources import geojson
from fathom.sources import tables as T

SCORES = "hex_05 long, " + ", ".join(f"{c} double" for c in (*scoring.SCORE_COLUMNS, "combined_score"))


@pytest.fixture(scope="module")
def corner(spark, small_dir, tmp_path_factory):
    """The smallest tables with a few of the water polygons."""
    root = str(tmp_path_factory.mktemp("corner"))
    for name in os.listdir(small_dir):
        if name != "water_polygons.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(root, name))
    T.read_table(spark, small_dir, T.WATER).orderBy("polygon_id").limit(12).write.parquet(T.table_path(root, T.WATER))
    return root


def test_release_files_agree(spark, corner, tmp_out):
    rows = {r["file"]: tuple(r)[1:] for r in release.score_release_export(spark, corner, tmp_out).collect()}
    assert len(rows) == 9
    for res in ("03", "04", "05"):
        assert len({v for name, v in rows.items() if f"_{res}." in name}) == 1
    run = coverage_run(spark, corner, raster=(T.SURVEY_PIXELS, T.SURVEY_GRID))
    n, total = run.scores.agg(F.count("*"), F.sum("combined_score")).first()
    assert rows["h3_scores_05.csv"][0] == n and rows["h3_scores_05.csv"][2] == pytest.approx(total)


def test_coverage_counts_by_hand(spark):
    grids = spark.createDataFrame([(4, 1), (4, 2), (5, 1), (5, 2), (5, 3), (5, 4)], "resolution int, cell long")
    seen = spark.createDataFrame([(4, 1, "geology"), (4, 9, "geology"), (5, 1, "geology"), (5, 1, "edna"), (5, 4, "mapping")],
                                 "resolution int, cell long, layer string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in resolutions.coverage_of(grids, seen).collect()}
    assert len(got) == 14
    assert got[4, "geology"] == (2, 1, 0.5) and got[4, "edna"] == (2, 0, 0.0) and got[4, "combined"] == (2, 1, 0.5)
    assert got[5, "combined"] == (4, 2, 0.5) and got[5, "mapping"] == (4, 1, 0.25)


def test_coverage_at_one_resolution_equals_the_scores(spark, corner):
    got = {r["layer"]: r for r in resolutions.coverage_by_resolution(spark, corner, (5,)).collect()}
    scores = coverage_run(spark, corner, raster=(T.SURVEY_PIXELS, T.SURVEY_GRID)).scores
    want = scores.agg(F.count("*").alias("grid"), *[F.count_if(F.col(f"{n}_score") > 0).alias(n)
                                                    for n in (*scoring.SCORE_LAYERS, "combined")]).first()
    assert {n: (r["grid_cells"], r["observed_cells"]) for n, r in got.items()} == {
        n: (want["grid"], want[n]) for n in (*scoring.SCORE_LAYERS, "combined")}


@pytest.mark.parametrize("seed", range(3))
def test_each_line_of_a_plan_adds_most(spark, seed):
    rng = random.Random(seed)
    lines = {k: {rng.randrange(30) for _ in range(rng.randrange(12))} for k in range(9)}
    lines[20] = set(lines[3])  # a tie
    visits = spark.createDataFrame([(k, c) for k, v in lines.items() for c in v], "line long, cell long")
    want, done = [], set()
    while len(want) < 5:
        added, line = min((-len(v - done), k) for k, v in lines.items())
        if not added:
            break
        want.append((line, -added))
        done |= lines[line]
    assert expeditions.largest_additions(visits, 5) == want
    assert expeditions.largest_additions(visits.limit(0), 5) == []


def test_lines_take_the_short_way_across_the_date_line():
    pts = tracks.sample_part([[179.9, 0], [-179.9, 0], [-179.8, 0]], "spaced", 500, None, short_way=True)
    assert len(pts) == 67 and pts[:, 0].min() == 179.9 and pts[:, 0].max() <= 180.2
    assert len(tracks.sample_part([[179.9, 0], [-179.9, 0]], "spaced", 500, None)) == 45


def test_cell_areas_fill_the_sphere(spark):
    """All cells of a resolution, those around the poles included, cover the Earth once."""
    base = spark.range(122).select((F.lit(0x8001FFFFFFFFFFF) + F.col("id") * (1 << 45)).alias("c"))
    total = base.agg(F.sum(cells.cell_area_km2("c"))).first()[0]
    assert total == pytest.approx(4 * math.pi * cells.EARTH_RADIUS_AREA_KM ** 2, rel=1e-9)


def test_regions_are_read_with_all_their_polygons(spark, tmp_out):
    square = lambda x: [[[x, 0], [x + 1, 0], [x + 1, 1], [x, 0]]]
    shapes = [("a", {"type": "Polygon", "coordinates": square(0)}),
              ("b", {"type": "MultiPolygon", "coordinates": [square(3), square(5)]}), ("c", None)]
    rows = [(n, json.dumps({"type": "Feature", "properties": {"name": n}, "geometry": g})) for n, g in shapes]
    path = os.path.join(tmp_out, "regions")
    geojson.write_collection(spark.createDataFrame(rows, "key string, feature string"), "key", path)
    got = geojson.read_regions(spark, path, "name").collect()
    assert sorted((r["region"], r["rings"] and r["rings"][0][0][0]) for r in got if r["rings"]) == [("a", 0), ("b", 3), ("b", 5)]
    assert [r["region"] for r in got if r["rings"] is None] == ["c"]
