"""Polygon layers: reprojection and covers by hexagonal cells.

A cover assigns cells to polygons in lon/lat degrees.  Each polygon's bounding box, grown
by a margin that holds any cell reaching into the polygon, is cut into blocks; blocks are
spread across tasks, so one huge polygon never lands in a single task.  Inside a block,
candidate cells come from indexing a lattice of sample points finer than the smallest
cell, and each candidate whose centre lies in the block is tested exactly:

* centre cover: the cell centre is inside the shell and outside every hole;
* overlap cover: the hexagon and the polygon area share interior points - the centre is
  inside, or an outline edge properly crosses a ring edge, or a ring lies inside the cell.

Points and edges that merely touch are left open.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.functions import hexgrid
from fathom.session import ship_package

EARTH_RADIUS_MERCATOR = 6378137.0
KM_PER_DEG = 111.19
# Candidates are the children of the coarser cells hit by a lattice of sample points.  Its
# spacing, at resolution 5, puts a point inside every parent (smallest resolution-4 inradius
# about 14 km); it reaches past the block far enough that the parent of any cell centred in
# the block is hit (child centres lie within about 21 km of the parent centre).
SAMPLE_KM = 17.0
SAMPLE_MARGIN_DEG = 0.5
# largest distance from a resolution-5 cell centre to its outline, degrees of latitude, with slack
MARGIN_DEG = 0.16
BLOCK_DEG = 5.0
# Polygons with more vertices than this get blocks smaller than BLOCK_DEG, down to MIN_BLOCK_DEG.
VERTICES_PER_BLOCK = 2000
MIN_BLOCK_DEG = 0.5


def _at(res: int, length: float) -> float:
    """A length for resolution 5 at ``res``: cells shrink by the square root of 7 per resolution."""
    return length * 7 ** ((5 - res) / 2)


def to_wgs84(df: DataFrame, rings_col: str = "rings") -> DataFrame:
    """Web Mercator metres to lon/lat degrees; longitude clamped to [-180, 180]."""
    r = EARTH_RADIUS_MERCATOR

    def vertex(v):
        lon = F.least(F.greatest(F.degrees(v[0] / r), F.lit(-180.0)), F.lit(180.0))
        return F.array(lon, F.degrees(F.atan(F.sinh(v[1] / r))))

    return df.withColumn(rings_col, F.transform(rings_col, lambda ring: F.transform(ring, vertex)))


def polygon_blocks(polys: DataFrame, res: int = 5, block_deg: float = BLOCK_DEG) -> DataFrame:
    """One row per (polygon, block) over each polygon's grown bounding box.

    Blocks are ``block_deg`` wide for simple polygons and narrower for detailed ones (side
    shrinking with the square root of the vertex count past VERTICES_PER_BLOCK), so a long
    coastline is spread over many tasks, each testing only the edges near its block.
    """
    m = _at(res, MARGIN_DEG)
    pts = F.flatten(F.col("rings"))
    size = F.greatest(F.least(F.lit(block_deg) * F.sqrt(F.lit(float(VERTICES_PER_BLOCK)) / F.size(pts)),
                              F.lit(block_deg)), F.lit(MIN_BLOCK_DEG))
    lons = F.transform(pts, lambda v: v[0])
    lats = F.transform(pts, lambda v: v[1])
    boxed = (polys
             .withColumn("lat0", F.greatest(F.array_min(lats) - m, F.lit(-90.0)))
             .withColumn("lat1", F.least(F.array_max(lats) + m, F.lit(90.0)))
             .withColumn("_cos", F.greatest(F.cos(F.radians(F.greatest(F.abs("lat0"), F.abs("lat1")))),
                                            F.lit(0.02)))
             .withColumn("lon0", F.array_min(lons) - F.lit(m) / F.col("_cos"))
             .withColumn("lon1", F.array_max(lons) + F.lit(m) / F.col("_cos")))
    boxed = boxed.withColumn("_bd", size)
    nx = F.greatest(F.ceil((F.col("lon1") - F.col("lon0")) / F.col("_bd")), F.lit(1)).cast("int")
    ny = F.greatest(F.ceil((F.col("lat1") - F.col("lat0")) / F.col("_bd")), F.lit(1)).cast("int")
    return (boxed
            .withColumn("bx", F.explode(F.sequence(F.lit(0), nx - 1)))
            .withColumn("by", F.explode(F.sequence(F.lit(0), ny - 1)))
            .withColumn("b_lon0", F.col("lon0") + F.col("bx") * F.col("_bd"))
            .withColumn("b_lon1", F.least(F.col("lon0") + (F.col("bx") + 1) * F.col("_bd"), F.col("lon1")))
            .withColumn("b_lat0", F.col("lat0") + F.col("by") * F.col("_bd"))
            .withColumn("b_lat1", F.least(F.col("lat0") + (F.col("by") + 1) * F.col("_bd"), F.col("lat1")))
            .select("polygon_id", "rings", "b_lon0", "b_lon1", "b_lat0", "b_lat1"))


# ---------------------------------------------------------------------------------------
# NumPy geometry used inside tasks
# ---------------------------------------------------------------------------------------

def ring_edges(rings) -> np.ndarray:
    """All edges of all rings as rows (x1, y1, x2, y2), closing edges included."""
    parts = [np.concatenate([r, np.roll(r, -1, axis=0)], axis=1) for r in rings]
    return np.concatenate(parts) if parts else np.zeros((0, 4))


# Points or outlines are tested against edges in chunks holding about this many pairs.
PAIRS_PER_CHUNK = 2_000_000


def _chunk(n_rows: int) -> int:
    return max(1, PAIRS_PER_CHUNK // max(n_rows, 1))


def _points_in_rings(px, py, edges):
    """Even-odd test of points against all ring edges (shell and holes) together.

    Only edges whose latitude span meets the points' and that reach east of the
    westernmost point can cross a ray cast east, so a block never scans a whole coastline.
    """
    inside = np.zeros(len(px), dtype=bool)
    if len(px) == 0 or len(edges) == 0:
        return inside
    x1, y1, x2, y2 = edges.T
    keep = ((np.maximum(y1, y2) >= py.min()) & (np.minimum(y1, y2) <= py.max())
            & (np.maximum(x1, x2) >= px.min()) & (y1 != y2))
    e = edges[keep]
    step = _chunk(len(px))
    for k in range(0, len(e), step):
        a, b, c, d = (col[None, :] for col in e[k:k + step].T)
        cond = (b > py[:, None]) != (d > py[:, None])
        with np.errstate(divide="ignore", invalid="ignore"):
            xint = a + (py[:, None] - b) * (c - a) / (d - b)
        inside ^= (np.count_nonzero(cond & (px[:, None] < xint), axis=1) % 2).astype(bool)
    return inside


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _outline_crosses(hx, hy, hv, edges):
    """True where a cell outline properly crosses some ring edge.  hx, hy: (n, 10).

    Only edges whose bounding box meets the outlines' bounding box are tested.
    """
    n = hx.shape[0]
    out = np.zeros(n, dtype=bool)
    if n == 0 or len(edges) == 0:
        return out
    cnt = hv.sum(axis=1)
    idx = np.arange(10)[None, :]
    nxt = (idx + 1) % np.maximum(cnt, 1)[:, None]
    rows = np.arange(n)[:, None]
    ax, ay = hx[..., None], hy[..., None]
    bx, by = hx[rows, nxt][..., None], hy[rows, nxt][..., None]
    seg_ok = hv[..., None]
    lo_x, hi_x = hx[hv].min(), hx[hv].max()
    lo_y, hi_y = hy[hv].min(), hy[hv].max()
    x1, y1, x2, y2 = edges.T
    keep = ((np.maximum(x1, x2) >= lo_x) & (np.minimum(x1, x2) <= hi_x)
            & (np.maximum(y1, y2) >= lo_y) & (np.minimum(y1, y2) <= hi_y) & ((x1 != x2) | (y1 != y2)))
    e = edges[keep]
    step = _chunk(n * 10)
    for k in range(0, len(e), step):
        qx1, qy1, qx2, qy2 = (col[None, None, :] for col in e[k:k + step].T)
        o1 = _orient(ax, ay, bx, by, qx1, qy1)
        o2 = _orient(ax, ay, bx, by, qx2, qy2)
        o3 = _orient(qx1, qy1, qx2, qy2, ax, ay)
        o4 = _orient(qx1, qy1, qx2, qy2, bx, by)
        hit = (o1 * o2 < 0) & (o3 * o4 < 0) & seg_ok
        out |= hit.any(axis=(1, 2))
    return out


def _point_in_outlines(qx, qy, hx, hy, hv):
    """Even-odd test of one point against many cell outlines."""
    cnt = hv.sum(axis=1)
    n = hx.shape[0]
    idx = np.arange(10)[None, :]
    nxt = (idx + 1) % np.maximum(cnt, 1)[:, None]
    rows = np.arange(n)[:, None]
    ax, ay = hx, hy
    bx, by = hx[rows, nxt], hy[rows, nxt]
    with np.errstate(divide="ignore", invalid="ignore"):
        cond = ((ay > qy) != (by > qy)) & hv
        xint = ax + (qy - ay) * (bx - ax) / (by - ay)
        return (cond & (qx < xint)).sum(axis=1) % 2 == 1


def children(parents, res):
    """All children at ``res`` of cells one resolution coarser (pentagon gaps omitted)."""
    shift = 3 * (15 - res)
    base = (parents & ~np.int64(15 << 52)) | np.int64(res << 52)
    kids = np.concatenate([(base & ~np.int64(7 << shift)) | np.int64(d << shift) for d in range(7)])
    pent = np.tile(hexgrid.is_pentagon(parents), 7)
    digit = np.repeat(np.arange(7), len(parents))
    return kids[~(pent & (digit == 1))]


def candidate_cells(lon0, lon1, lat0, lat1, res):
    """Every cell at ``res`` whose centre may lie in the box (and some more)."""
    slat, slon = _sample_lattice(lon0, lon1, lat0, lat1, _at(res, SAMPLE_KM), _at(res, SAMPLE_MARGIN_DEG))
    par = np.unique(hexgrid.latlng_to_cell(slat, slon, res - 1))
    par = par[par != 0]
    return np.unique(children(par, res))


def _sample_lattice(lon0, lon1, lat0, lat1, step_km, m):
    step = step_km / KM_PER_DEG
    lats = np.arange(max(lat0 - m, -90.0), min(lat1 + m, 90.0) + step, step)
    lats = np.clip(lats, -90.0, 90.0)
    out_lat, out_lon = [], []
    for la in lats:
        c = max(math.cos(math.radians(la)), 0.005)
        mlon = m / c
        lons = np.arange(lon0 - mlon, lon1 + mlon + step / c, step / c)
        if lons[-1] - lons[0] > 360:
            lons = np.arange(-180.0, 180.0, step / c)
        out_lon.append(lons)
        out_lat.append(np.full(len(lons), la))
    return np.concatenate(out_lat), np.concatenate(out_lon)


def cover_block(rings, lon0, lon1, lat0, lat1, res):
    """Cells decided by one block: (cells, centre_inside, overlaps)."""
    cand = candidate_cells(lon0, lon1, lat0, lat1, res)
    if len(cand) == 0:
        return cand, np.zeros(0, bool), np.zeros(0, bool)
    clat, clon = hexgrid.cell_to_latlng(cand)
    # bring the centre longitude into the block's frame (blocks may reach past 180)
    adj = clon.copy()
    for shift in (-360.0, 360.0):
        alt = clon + shift
        use = ~((adj >= lon0) & (adj < lon1)) & (alt >= lon0) & (alt < lon1)
        adj = np.where(use, alt, adj)
    mine = (adj >= lon0) & (adj < lon1) & (clat >= lat0) & (clat < lat1)
    cand, clat, adj = cand[mine], clat[mine], adj[mine]
    if len(cand) == 0:
        return cand, np.zeros(0, bool), np.zeros(0, bool)
    edges = ring_edges(rings)
    centre_in = _points_in_rings(adj, clat, edges)
    overlap = centre_in.copy()
    rest = ~centre_in
    if rest.any():
        blat, blon, bv = hexgrid.cell_to_boundary(cand[rest])
        blon = blon + 360.0 * np.round((adj[rest][:, None] - blon) / 360.0)
        blat = np.where(bv, blat, 0.0)
        blon = np.where(bv, blon, 0.0)
        hit = _outline_crosses(blon, blat, bv, edges)
        for ring in rings:
            hit |= _point_in_outlines(ring[0, 0], ring[0, 1], blon, blat, bv)
        overlap[rest] = hit
    return cand, centre_in, overlap


def cover(polys: DataFrame, res: int = 5) -> DataFrame:
    """(polygon_id, cell, centre_inside) for every cell overlapping each polygon.

    ``polys`` holds ``polygon_id`` and ``rings`` in lon/lat degrees.
    """
    ship_package(polys.sparkSession)
    blocks = polygon_blocks(polys, res)
    n_parts = max(polys.sparkSession.sparkContext.defaultParallelism * 4, 8)
    cell_col = f"hex_{res:02d}"

    def run(batches):
        for batch in batches:
            d = batch.to_pydict()
            pid_out, cell_out, cin_out = [], [], []
            for pid, rings, a, b, c, e in zip(d["polygon_id"], d["rings"], d["b_lon0"], d["b_lon1"],
                                              d["b_lat0"], d["b_lat1"]):
                rr = [np.asarray(r, dtype=np.float64) for r in rings if r]
                rr = [r for r in rr if len(r) >= 3]
                if not rr:
                    continue
                cells_, cin, ov = cover_block(rr, a, b, c, e, res)
                keep = ov
                pid_out.append(np.full(int(keep.sum()), pid, dtype=np.int64))
                cell_out.append(cells_[keep])
                cin_out.append(cin[keep])
            if pid_out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(pid_out), pa.int64()),
                     pa.array(np.concatenate(cell_out), pa.int64()),
                     pa.array(np.concatenate(cin_out), pa.bool_())],
                    names=["polygon_id", cell_col, "centre_inside"])

    schema = f"polygon_id bigint, {cell_col} bigint, centre_inside boolean"
    return blocks.repartition(n_parts).mapInArrow(run, schema)
