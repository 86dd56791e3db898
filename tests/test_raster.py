"""Raster tiles and regions against a direct flood fill on a small made-up raster."""

import numpy as np

from fathom.operators import raster


def _flood(grid, nodata, tile=None):
    h, w = grid.shape
    seen = np.zeros_like(grid, dtype=bool)
    out = {}
    for r in range(h):
        for c in range(w):
            if seen[r, c] or grid[r, c] == nodata:
                continue
            stack, n = [(r, c)], 0
            seen[r, c] = True
            while stack:
                y, x = stack.pop()
                n += 1
                for dy, dx in ((0, 1), (1, 0), (0, -1), (-1, 0)):
                    yy, xx = y + dy, x + dx
                    if not (0 <= yy < h and 0 <= xx < w) or seen[yy, xx] or grid[yy, xx] != grid[r, c]:
                        continue
                    if tile and (yy // tile != r // tile or xx // tile != c // tile):
                        continue
                    seen[yy, xx] = True
                    stack.append((yy, xx))
            out[(r, c)] = (int(grid[r, c]), n)
    return out


def _setup(spark, seed=4, h=13, w=17):
    rng = np.random.default_rng(seed)
    grid = rng.choice([11, 12, 40, -32767], size=(h, w), p=[0.45, 0.3, 0.2, 0.05]).astype(np.int16)
    rows = [(r, c, int(grid[r, c])) for r in range(h) for c in range(w)]
    pixels = spark.createDataFrame(rows, "row int, col int, val smallint")
    geo = {"west": -180.0, "north": 85.0, "pixel_size": 0.025, "n_rows": h, "n_cols": w, "nodata": -32767}
    return grid, pixels, geo


def test_tile_regions_and_global_regions(spark):
    grid, pixels, geo = _setup(spark)
    size = 5
    per_tile = {(r["first_row"], r["first_col"]): (r["val"], r["n_pixels"])
                for r in raster.tile_regions(pixels, geo, size).collect()}
    assert per_tile == _flood(grid, -32767, tile=size)
    whole = {(r["first_row"], r["first_col"]): (r["val"], r["n_pixels"])
             for r in raster.global_regions(pixels, geo, size).collect()}
    assert whole == _flood(grid, -32767)


def test_tiles_hold_row_major_values(spark):
    grid, pixels, geo = _setup(spark)
    tiles = {r["rid"]: r for r in raster.tiles(pixels, geo, 5).collect()}
    per_row = 4
    t = tiles[1 * per_row + 2]
    assert (t["width"], t["height"]) == (5, 5)
    assert t["vals"] == [int(v) for v in grid[5:10, 10:15].reshape(-1)]
    edge = tiles[2 * per_row + 3]
    assert (edge["width"], edge["height"]) == (2, 3)
    assert edge["west"] == -180.0 + 15 * 0.025 and edge["north"] == 85.0 - 10 * 0.025


def _area(ring):
    (x, y), (nx, ny) = ring[:-1].T, ring[1:].T
    return float(np.sum(x * ny - nx * y) / 2)


def test_region_outlines_hold_exactly_their_pixels(spark):
    grid, pixels, geo = _setup(spark, seed=9, h=24, w=24)
    size = geo["pixel_size"]
    regions = raster.tile_regions(pixels, geo, 24).withColumn("polygon", raster.region_polygon("runs", geo)).collect()
    assert {(r["first_row"], r["first_col"]) for r in regions} == set(_flood(grid, -32767))
    lon = -180.0 + (np.arange(24) + 0.5) * size
    holes = 0
    for region in regions:
        rings = [np.array(ring) for ring in region["polygon"]]
        areas = [_area(ring) / size ** 2 for ring in rings]
        assert areas[0] > 0 and all(area < 0 for area in areas[1:])
        assert round(sum(areas), 4) == region["n_pixels"]
        holes += len(rings) - 1
        members = {(r, c) for r, c0, c1 in region["runs"] for c in range(c0, c1 + 1)}
        for row in range(24):
            lat = 85.0 - (row + 0.5) * size
            inside = np.zeros(24, dtype=bool)
            for ring in rings:
                for (x, y), (_, ny) in zip(ring[:-1], ring[1:]):
                    inside ^= ((y > lat) != (ny > lat)) & (lon < x)
            assert set(np.flatnonzero(inside)) == {c for r, c in members if r == row}
    assert holes > 0


def test_cells_take_the_code_under_their_centre_by_either_join(spark):
    _, pixels, geo = _setup(spark, h=40, w=40)
    candidates = raster.raster_candidate_cells(pixels, {**geo, "north": 10.0}, 6)
    codes = {(r["row"], r["col"]): r["val"] for r in pixels.collect()}
    expected = {}
    for r in candidates.select("hex_06", raster.cells.cell_centre("hex_06").alias("c")).collect():
        at = int((10.0 - r["c"]["lat"]) // 0.025), int((r["c"]["lon"] + 180.0) // 0.025)
        if codes.get(at) in range(10, 18):
            expected[r["hex_06"]] = codes[at]
    assert expected
    for small in (False, True):
        mapped = raster.map_cells(candidates, pixels, {**geo, "north": 10.0}, "hex_06", broadcast_cells=small)
        assert {r["hex_06"]: r["val"] for r in mapped.collect()} == expected
