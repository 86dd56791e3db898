"""Categorical rasters: tiling, code classes, same-value regions and mapping to cells.

A raster arrives as a pixel table ``(row, col, val)`` plus a one-row georeference
``(west, north, pixel_size, n_rows, n_cols, nodata)``; row 0 is the northern edge.  The
tile (256 x 256 pixels by default) is the unit of parallel work: a tile's pixels are one
bounded group, regions are labelled per tile, and regions that continue across tile edges
are joined afterwards on a graph of border contacts that is far smaller than the raster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fathom.functions import cells, hexgrid
from fathom.operators import graph, polygons
from fathom.session import ship_package

TILE = 256
DIRECT_LO, DIRECT_HI = 10, 17


def georef(grid_df: DataFrame) -> dict:
    """The georeference row as a dict (a one-row table, read once on the driver)."""
    row = grid_df.first()
    return row.asDict()


def class_filter(pixels: DataFrame, lo: int = DIRECT_LO, hi: int = DIRECT_HI) -> DataFrame:
    """Pixels whose code is in [lo, hi]; no-data and other codes drop."""
    return pixels.filter(F.col("val").between(lo, hi))


def with_tile(pixels: DataFrame, n_cols: int, size: int = TILE) -> DataFrame:
    """Add the tile row, tile column and tile id ``rid`` (row-major over tiles) of each pixel."""
    per_row = -(-n_cols // size)
    return (pixels
            .withColumn("tr", F.floor(F.col("row") / size).cast("long"))
            .withColumn("tc", F.floor(F.col("col") / size).cast("long"))
            .withColumn("rid", F.col("tr") * per_row + F.col("tc")))


def tiles(pixels: DataFrame, geo: dict, size: int = TILE) -> DataFrame:
    """One row per tile with at least one pixel: rid, georeference, size and row-major values."""
    n_cols = int(geo["n_cols"])
    px = with_tile(pixels, n_cols, size)
    agg = (px.groupBy("rid", "tr", "tc")
           .agg(F.min("row").alias("r0"), F.countDistinct("row").alias("height"),
                F.array_sort(F.collect_list(F.struct("row", "col", "val"))).alias("_px")))
    return agg.select(
        "rid",
        (F.lit(float(geo["west"])) + F.col("tc") * size * F.lit(float(geo["pixel_size"]))).alias("west"),
        (F.lit(float(geo["north"])) - F.col("r0") * F.lit(float(geo["pixel_size"]))).alias("north"),
        F.lit(float(geo["pixel_size"])).alias("pixel_size"),
        F.least(F.lit(size), F.lit(n_cols) - F.col("tc") * size).cast("int").alias("width"),
        F.col("height").cast("int"),
        F.transform("_px", lambda p: p["val"]).cast("array<smallint>").alias("vals"))


def _label(rows: np.ndarray, cols: np.ndarray, vals: np.ndarray, nodata: int):
    """Connected same-value components of pixels under 4-connectivity; -1 for no-data."""
    n = len(rows)
    order = np.lexsort((cols, rows))
    rows, cols, vals = rows[order], cols[order], vals[order]
    # number of each pixel at its place in the tile, with an empty row and column after the last
    top, left = (int(rows.min()), int(cols.min())) if n else (0, 0)
    place = np.full((int(rows.max()) - top + 2, int(cols.max()) - left + 2) if n else (1, 1), -1, np.int64)
    place[rows - top, cols - left] = np.arange(n)
    a_list, b_list = [], []
    for dr, dc in ((0, 1), (1, 0)):
        idx = place[rows - top + dr, cols - left + dc]
        src = np.flatnonzero(idx >= 0)
        dst = idx[src]
        same = (vals[src] == vals[dst]) & (vals[src] != nodata)
        a_list.append(src[same])
        b_list.append(dst[same])
    a = np.concatenate(a_list)
    b = np.concatenate(b_list)
    lab = np.arange(n, dtype=np.int64)
    while True:
        m = np.minimum(lab[a], lab[b])
        new = lab.copy()
        np.minimum.at(new, a, m)
        np.minimum.at(new, b, m)
        new = new[new]
        while True:
            nn = new[new]
            if np.array_equal(nn, new):
                break
            new = nn
        if np.array_equal(new, lab):
            break
        lab = new
    lab = np.where(vals == nodata, -1, lab)
    return rows, cols, vals, lab


def tile_regions(pixels: DataFrame, geo: dict, size: int = TILE) -> DataFrame:
    """Per-tile regions: (rid, region key, val, pixel count, first row, first col, runs).

    ``runs`` lists each region's pixels as row runs [row, first col, last col], the pixel
    outline of the region; a region's key is the row-major index of its first pixel.
    """
    ship_package(pixels.sparkSession)
    nodata = int(geo["nodata"])
    px = with_tile(pixels, int(geo["n_cols"]), size).select("rid", "row", "col", "val")

    def per_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        rows, cols, vals, lab = _label(pdf["row"].to_numpy(), pdf["col"].to_numpy(),
                                       pdf["val"].to_numpy(), nodata)
        keep = lab >= 0
        df = pd.DataFrame({"row": rows[keep], "col": cols[keep], "val": vals[keep], "lab": lab[keep]})
        if df.empty:
            return pd.DataFrame({"rid": [], "val": [], "n_pixels": [], "first_row": [], "first_col": [],
                                 "runs": []})
        df = df.sort_values(["lab", "row", "col"])
        # row runs of consecutive columns within a region
        brk = (df["lab"].diff().fillna(1) != 0) | (df["row"].diff().fillna(1) != 0) | (df["col"].diff().fillna(2) != 1)
        df["run"] = brk.cumsum()
        runs = df.groupby(["lab", "run"]).agg(row=("row", "first"), c0=("col", "min"), c1=("col", "max"))
        run_lists = runs.groupby(level=0).apply(lambda g: [[int(r), int(a), int(b)] for r, a, b in
                                                          zip(g["row"], g["c0"], g["c1"])])
        g = df.groupby("lab")
        first = g.first()
        out = pd.DataFrame({
            "rid": int(pdf["rid"].iloc[0]),
            "val": first["val"].astype("int32"),
            "n_pixels": g.size().astype("int64"),
            "first_row": first["row"].astype("int32"),
            "first_col": first["col"].astype("int32"),
            "runs": run_lists,
        })
        return out.reset_index(drop=True)

    schema = "rid bigint, val int, n_pixels bigint, first_row int, first_col int, runs array<array<int>>"
    return px.groupBy("rid").applyInPandas(per_tile, schema)


def _outlines(region: np.ndarray, row: np.ndarray, c0: np.ndarray, c1: np.ndarray) -> list[list[np.ndarray]]:
    """Rings of [col, row] corners around each region's row runs: the outer ring, then its holes.

    On every grid line the corners of an outline pair up, first with second, third with fourth,
    into its straight sides.  Following a side along a row and one along a column in turn gives
    the rings.  Where two pixels of a region touch at a corner only, the rings touch there.
    """
    def four(top_left, top_right, low_left, low_right):
        return np.concatenate([top_left, top_right, low_left, low_right])

    n = len(row)
    corner = pd.DataFrame({
        "region": np.tile(region, 4), "y": four(row, row, row + 1, row + 1), "x": four(c0, c1 + 1, c0, c1 + 1),
        "right": np.tile(np.repeat([0, 1], n), 2), "below": np.repeat([1, 0], 2 * n)})
    # a side that goes on from one row to the next has no corner between them
    corner = corner[~corner.duplicated(["region", "y", "x", "right"], keep=False)]
    corner = corner.sort_values(["region", "y", "x", "right"], ignore_index=True)
    along_row = np.arange(len(corner)) ^ 1
    down = corner.sort_values(["region", "x", "y", "below"]).index.to_numpy()
    along_column = np.empty_like(down)
    along_column[down] = down.reshape(-1, 2)[:, ::-1].ravel()
    steps = along_row.tolist(), along_column.tolist()
    points = corner[["x", "y"]].to_numpy()
    owner = corner["region"].tolist()
    rings: list[list[np.ndarray]] = [[] for _ in range(int(region.max()) + 1 if n else 0)]
    seen = bytearray(len(corner))
    for start in range(len(corner)):
        if seen[start]:
            continue
        own = rings[owner[start]]
        # outer rings run counter-clockwise on a map with north up, holes clockwise
        turn = 0 if own else 1
        ring, at = [start], start
        seen[start] = 1
        while (at := steps[turn][at]) != start:
            ring.append(at)
            seen[at] = 1
            turn ^= 1
        own.append(points[ring + [start]])
    return rings


def region_polygon(runs_col: str, geo: dict) -> F.Column:
    """Outline of a region's row runs as closed lon/lat rings: the outer ring, then its holes."""
    west, north, size = float(geo["west"]), float(geo["north"]), float(geo["pixel_size"])

    @arrow_udf("array<array<array<double>>>")
    def polygon(runs: pa.Array) -> pa.Array:
        per_region = pc.list_value_length(runs).fill_null(0).to_numpy(zero_copy_only=False)
        row, c0, c1 = runs.flatten().flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, 3).T
        rings = _outlines(np.repeat(np.arange(len(runs)), per_region), row, c0, c1)
        rings += [[]] * (len(runs) - len(rings))
        flat = [ring for own in rings for ring in own]
        points = np.concatenate(flat) * [size, -size] + [west, north] if flat else np.zeros((0, 2))

        def nested(lengths, values):
            return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), values)

        pairs = nested([2] * len(points), pa.array(points.ravel(), pa.float64()))
        return nested([len(own) for own in rings], nested([len(ring) for ring in flat], pairs))

    return polygon(F.col(runs_col))


# Steps along a pixel's sides with the pixel on the left: east, north, west, south, as (row, column).
_STEPS = np.array([(0, 1), (-1, 0), (0, -1), (1, 0)])
# Where the side that goes in each of these directions begins, from the pixel's north-west corner.
_SIDES = np.array([(1, 0), (1, 1), (0, 1), (0, 0)])


def trace_rings(rows: np.ndarray, cols: np.ndarray, region: np.ndarray) -> dict[int, list[np.ndarray]]:
    """Rings of (row, col) corners around the pixels of each region: the shell, then the holes by first corner.

    Sides have their region on the left, so shells run counterclockwise with north up and holes clockwise.
    Where a region meets itself at a corner only, a ring turns right, away from the region, which keeps
    rings apart that touch there.  A ring starts at its northernmost corner, the westernmost of several.
    """
    if not len(rows):
        return {}
    width = int(cols.max()) + 3
    order = np.lexsort((cols, rows))
    rows, cols, region = rows[order].astype(np.int64), cols[order].astype(np.int64), region[order]
    at = rows * width + cols
    corner, heading, owner = [], [], []
    for side, (dr, dc) in enumerate(((1, 0), (0, 1), (-1, 0), (0, -1))):  # the neighbour across each side
        other = at + dr * width + dc
        found = np.minimum(np.searchsorted(at, other), len(at) - 1)
        border = (at[found] != other) | (region[found] != region)
        corner.append((rows[border] + _SIDES[side, 0]) * width + cols[border] + _SIDES[side, 1])
        heading.append(np.full(border.sum(), side))
        owner.append(region[border])
    corner, heading, owner = map(np.concatenate, (corner, heading, owner))
    names, owner = np.unique(owner, return_inverse=True)
    n_corners = (int(rows.max()) + 2) * width
    key = (owner * n_corners + corner) * 4 + heading
    order = np.argsort(key)
    key, corner, heading, owner = key[order], corner[order], heading[order], owner[order]
    end = owner * n_corners + corner + _STEPS[heading] @ np.array([width, 1])
    following = np.full(len(key), -1)
    for turn in (1, 0, -1):  # a right turn, looked up last, goes before going on and turning left
        wanted = end * 4 + (heading + turn) % 4
        found = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
        following = np.where(key[found] == wanted, found, following)
    steps, turns, seen = following.tolist(), (heading[following] != heading).tolist(), bytearray(len(key))
    rings: dict[int, list[np.ndarray]] = {int(n): [] for n in names}
    for start in range(len(key)):
        if seen[start]:
            continue
        ring, side = [start], start
        while True:
            seen[side] = 1
            if turns[side]:
                ring.append(steps[side])
            side = steps[side]
            if side == start:
                break
        rings[int(names[owner[start]])].append(np.stack(np.divmod(corner[ring], width), axis=1))
    return rings


def tile_outlines(pixels: DataFrame, geo: dict, size: int = TILE) -> DataFrame:
    """(rid, val, first_row, first_col, outline) of every same-value region within a tile.

    An outline has the region's rings as [lon, lat] corners, closed, with corners only where they turn; see
    :func:`trace_rings`.  No-data and absent pixels lie outside every region.
    """
    ship_package(pixels.sparkSession)
    nodata, west, north, width = int(geo["nodata"]), float(geo["west"]), float(geo["north"]), float(geo["pixel_size"])
    px = with_tile(pixels, int(geo["n_cols"]), size).select("rid", "row", "col", "val")

    def per_tile(table: pa.Table) -> pa.Table:
        rows, cols, vals, lab = _label(*(table[c].to_numpy() for c in ("row", "col", "val")), nodata)
        inside = lab >= 0
        rings = trace_rings(rows[inside], cols[inside], lab[inside])
        first = np.array(list(rings), np.int64)  # a region is labelled by its first pixel
        outlines = [[np.stack([west + ring[:, 1] * width, north - ring[:, 0] * width], axis=1).tolist() for ring in own]
                    for own in rings.values()]
        return pa.table({
            "rid": pa.repeat(table["rid"][0], len(first)), "val": pa.array(vals[first], pa.int32()),
            "first_row": pa.array(rows[first], pa.int32()), "first_col": pa.array(cols[first], pa.int32()),
            "outline": pa.array(outlines, pa.list_(pa.list_(pa.list_(pa.float64()))))})

    return px.groupBy("rid").applyInArrow(
        per_tile, "rid bigint, val int, first_row int, first_col int, outline array<array<array<double>>>")


def region_under(cell_df: DataFrame, regions: DataFrame, geo: dict, cell_col: str = "hex_05", size: int = TILE) -> DataFrame:
    """(cell, val, rid, first_row, first_col): the region that holds each cell's centre.

    ``regions`` are those of :func:`tile_regions`.  Centres meet the row runs of their own tile and row, so
    no region is unfolded into pixels.
    """
    row, col = centre_pixel(F.col("_c.lon"), F.col("_c.lat"), geo)
    centres = cell_df.select(cell_col).withColumn("_c", cells.cell_centre(cell_col)).select(
        cell_col, row.alias("row"), col.alias("col"))
    centres = with_tile(centres, int(geo["n_cols"]), size).select(cell_col, "rid", "row", "col")
    runs = regions.select("rid", "val", "first_row", "first_col", F.explode("runs").alias("run")).select(
        "rid", "val", "first_row", "first_col", F.col("run")[0].alias("row"), F.col("run")[1].alias("c0"), F.col("run")[2].alias("c1"))
    return centres.join(runs, ["rid", "row"]).filter(F.col("col").between(F.col("c0"), F.col("c1"))).select(
        cell_col, "val", "rid", "first_row", "first_col")


def global_regions(pixels: DataFrame, geo: dict, size: int = TILE) -> DataFrame:
    """Regions over the whole raster, joining tile regions that touch across tile edges.

    Tile regions become nodes; equal-valued pixel pairs across a tile edge become links.
    Components of that graph, which is far smaller than the raster, are the regions.
    """
    # the per-tile labelling is read three times below, so it is computed once
    regs = tile_regions(pixels, geo, size).checkpoint()
    n_cols = int(geo["n_cols"])
    key = F.col("first_row").cast("long") * n_cols + F.col("first_col")
    nodes = regs.select(key.alias("node"), "val", "n_pixels", "first_row", "first_col", "runs", "rid")
    # only pixels on a tile's border can touch another tile: whole runs in its first and last
    # row, otherwise the ends of runs that reach its first or last column
    run = nodes.select("node", "rid", "val", F.explode("runs").alias("r")).select(
        "node", "rid", "val", F.col("r")[0].alias("row"), F.col("r")[1].alias("c0"), F.col("r")[2].alias("c1"))
    ends = F.filter(F.array_distinct(F.array("c0", "c1")), lambda c: (c % size).isin(0, size - 1))
    edge_px = run.select("node", "rid", "val", "row", F.explode(
        F.when((F.col("row") % size).isin(0, size - 1), F.sequence("c0", "c1")).otherwise(ends)).alias("col"))
    right = edge_px.select(F.col("node").alias("n2"), F.col("rid").alias("rid2"),
                           F.col("row").alias("row2"), F.col("col").alias("col2"), F.col("val").alias("val2"))
    links = []
    for dr, dc in ((0, 1), (1, 0)):
        cond = ((F.col("row") + dr) == F.col("row2")) & ((F.col("col") + dc) == F.col("col2")) & \
               (F.col("val") == F.col("val2")) & (F.col("rid") != F.col("rid2"))
        links.append(edge_px.join(right, cond).select(F.col("node").alias("a"), F.col("n2").alias("b")))
    edges = links[0].unionByName(links[1]).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    label = graph.connected_components(nodes.select("node"), edges)
    joined = nodes.join(label, "node")
    first_key = F.min(F.struct("first_row", "first_col"))
    return (joined.groupBy("component")
            .agg(F.first("val").alias("val"), F.sum("n_pixels").alias("n_pixels"), first_key.alias("_f"))
            .select(F.col("val").cast("int"), "n_pixels", F.col("_f.first_row").alias("first_row"),
                    F.col("_f.first_col").alias("first_col")))


def centre_pixel(lon: F.Column, lat: F.Column, geo: dict):
    """Half-open pixel holding a point: (row, col)."""
    size = float(geo["pixel_size"])
    col = F.floor((lon - F.lit(float(geo["west"]))) / size).cast("int")
    row = F.floor((F.lit(float(geo["north"])) - lat) / size).cast("int")
    return row, col


def map_cells(cell_df: DataFrame, pixels: DataFrame, geo: dict, cell_col: str = "hex_05",
              lo: int = DIRECT_LO, hi: int = DIRECT_HI, broadcast_cells: bool = False) -> DataFrame:
    """Code of the pixel under each cell centre, kept for codes in [lo, hi].

    With ``broadcast_cells``, for cell lists of a checked size, pixels are matched where they are
    read; otherwise both sides are shuffled by pixel.
    """
    centred = cell_df.select(cell_col).withColumn("_c", cells.cell_centre(cell_col))
    row, col = centre_pixel(F.col("_c.lon"), F.col("_c.lat"), geo)
    keyed = centred.select(cell_col, row.alias("row"), col.alias("col"))
    keyed = F.broadcast(keyed) if broadcast_cells else keyed
    kept = class_filter(pixels, lo, hi).select("row", "col", F.col("val").cast("int").alias("val"))
    return keyed.join(kept, ["row", "col"]).select(cell_col, "val")


def raster_candidate_cells(pixels: DataFrame, geo: dict, res: int = 5, size: int = TILE) -> DataFrame:
    """Every cell whose centre falls inside a tile's footprint, taken from each tile's box."""
    n_cols = int(geo["n_cols"])
    west, north, ps = float(geo["west"]), float(geo["north"]), float(geo["pixel_size"])
    boxes = (with_tile(pixels, n_cols, size).groupBy("rid", "tc")
             .agg(F.min("row").alias("r0"), F.max("row").alias("r1"))
             .select("rid",
                     (F.lit(west) + F.col("tc") * size * ps).alias("lon0"),
                     (F.lit(west) + F.least((F.col("tc") + 1) * size, F.lit(n_cols)) * ps).alias("lon1"),
                     (F.lit(north) - (F.col("r1") + 1) * ps).alias("lat0"),
                     (F.lit(north) - F.col("r0") * ps).alias("lat1")))
    ship_package(pixels.sparkSession)
    cell_col = f"hex_{res:02d}"

    def run(batches):
        for batch in batches:
            d = batch.to_pydict()
            out = []
            for a, b, c, e in zip(d["lon0"], d["lon1"], d["lat0"], d["lat1"]):
                cand = polygons.candidate_cells(a, b, c, e, res)
                if len(cand) == 0:
                    continue
                la, ln = hexgrid.cell_to_latlng(cand)
                inside = (ln >= a) & (ln < b) & (la > c) & (la <= e)
                out.append(cand[inside])
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out), pa.int64())], names=[cell_col])

    n_parts = max(pixels.sparkSession.sparkContext.defaultParallelism * 2, 4)
    return boxes.repartition(n_parts).mapInArrow(run, f"{cell_col} bigint").distinct()


def with_region(mapped: DataFrame, pixels: DataFrame, geo: dict, cell_col: str = "hex_05",
                size: int = TILE) -> DataFrame:
    """Add the tile region holding each mapped cell's centre pixel, as ``region_row``/``region_col``.

    A region is named by its first pixel; the lookup is an equi-join on the tile id and a
    test of the region's row runs, so no region is exploded back into pixels.
    """
    n_cols = int(geo["n_cols"])
    per_row = -(-n_cols // size)
    centred = mapped.withColumn("_c", cells.cell_centre(cell_col))
    row, col = centre_pixel(F.col("_c.lon"), F.col("_c.lat"), geo)
    keyed = (centred.drop("_c").withColumn("_row", row).withColumn("_col", col)
             .withColumn("rid", F.floor(F.col("_row") / size) * per_row + F.floor(F.col("_col") / size)))
    regs = tile_regions(pixels, geo, size).select("rid", "runs", F.col("first_row").alias("region_row"),
                                                  F.col("first_col").alias("region_col"))
    hit = F.exists("runs", lambda r: (r[0] == F.col("_row")) & (F.col("_col") >= r[1]) & (F.col("_col") <= r[2]))
    return (keyed.join(regs, "rid", "left").filter(hit | F.col("runs").isNull())
            .drop("runs", "_row", "_col", "rid"))
