"""Region outlines: corner order, touching rings and area, on small rasters."""

import numpy as np

from fathom.operators import raster

GEO = {"west": -10.0, "north": 5.0, "pixel_size": 0.5, "n_rows": 300, "n_cols": 300, "nodata": -1}


def _outlines(spark, picture, size=256):
    rows = [(r, c, int(v)) for r, line in enumerate(picture) for c, v in enumerate(line) if v != "."]
    pixels = spark.createDataFrame(rows, "row int, col int, val smallint")
    return pixels, {(r["first_row"], r["first_col"]): r for r in raster.tile_outlines(pixels, GEO, size).collect()}


def _grid(ring):
    return [(round((GEO["north"] - lat) / 0.5), round((lon - GEO["west"]) / 0.5)) for lon, lat in ring]


def _area(ring):
    p = np.array(ring)
    return float(np.sum(p[:-1, 0] * p[1:, 1] - p[1:, 0] * p[:-1, 1]) / 2)


def test_touching_holes_stay_apart(spark):
    _, got = _outlines(spark, ["11111", "12111", "11211", "11111"])
    shell, first, second = map(_grid, got[0, 0]["outline"])
    assert shell == [(0, 0), (4, 0), (4, 5), (0, 5), (0, 0)]  # counterclockwise with north up
    assert first == [(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)] and second == [(2, 2), (2, 3), (3, 3), (3, 2), (2, 2)]
    assert len(got) == 3


def test_a_shell_that_meets_itself_at_a_corner(spark):
    _, got = _outlines(spark, ["111", "1.1", "11."])
    shell, hole = map(_grid, got[0, 0]["outline"])
    assert (2, 2) in shell and (2, 2) in hole and len(set(shell)) == len(shell) - 1 and len(set(hole)) == len(hole) - 1


def test_area_law_on_noise(spark):
    rnd = np.random.default_rng(1)
    picture = ["".join(rnd.choice(list("1112."), 40)) for _ in range(40)]
    pixels, got = _outlines(spark, picture, 16)
    counts = {(r["first_row"], r["first_col"]): r["n_pixels"] for r in raster.tile_regions(pixels, GEO, 16).collect()}
    assert counts.keys() == got.keys()
    for key, row in got.items():
        areas = [_area(ring) for ring in row["outline"]]
        assert areas[0] > 0 and all(a < 0 for a in areas[1:])
        assert abs(sum(areas) - counts[key] * 0.25) < 1e-9
        for ring in map(_grid, row["outline"]):
            assert ring[0] == ring[-1] == min(ring) and len(set(ring)) == len(ring) - 1
        starts = [_grid(ring)[0] for ring in row["outline"]]
        assert starts[1:] == sorted(starts[1:])
