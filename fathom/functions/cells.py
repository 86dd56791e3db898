"""Spark column functions over hexagonal cell ids.

Hierarchy and validity are pure bit arithmetic and stay JVM-side as column expressions.
Only the sphere-to-grid projection (points to cells, centres, outlines) runs in Python,
as Arrow-batched UDFs over the NumPy kernel in ``hexgrid``; ids never pass through pandas,
so 64-bit values stay exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from fathom.functions import hexgrid

PENTAGON_BASE_CELLS = hexgrid.PENTAGON_BASE_CELLS
RES_MASK = 15 << 52
POINT_TYPE = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
RING_TYPE = T.ArrayType(T.ArrayType(T.DoubleType()))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shipped(udf):
    """Return ``udf`` after making sure executors can import this package to run it."""
    from pyspark.sql import SparkSession

    from fathom.session import ship_package

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)
    return udf


def parent(c, res: int) -> Column:
    """Ancestor at resolution ``res``: resolution field set, finer digits set to 7."""
    low = (1 << (3 * (15 - res))) - 1
    keep = ~RES_MASK & ((1 << 63) - 1)
    return (_col(c).bitwiseAND(F.lit(keep)).bitwiseOR(F.lit(res << 52)).bitwiseOR(F.lit(low)))


def resolution(c) -> Column:
    """Resolution field of a cell id (bits 52-55)."""
    return F.shiftright(_col(c), 52).bitwiseAND(F.lit(15))


def base_cell(c) -> Column:
    """Base cell of a cell id (bits 45-51), 0 to 121."""
    return F.shiftright(_col(c), 45).bitwiseAND(F.lit(127))


def digit(c, r: int) -> Column:
    """Digit ``r`` (1-15) of a cell id: the child position chosen at resolution ``r``."""
    return F.shiftright(_col(c), 3 * (15 - r)).bitwiseAND(F.lit(7))


def is_pentagon(c) -> Column:
    """True for the pentagon cells: a pentagon base cell with every used digit 0."""
    c = _col(c)
    res = resolution(c)
    zero = F.lit(True)
    for r in range(1, 16):
        zero = zero & ((res < r) | (digit(c, r) == 0))
    return base_cell(c).isin(*PENTAGON_BASE_CELLS) & zero


def is_valid_cell(c, res: int) -> Column:
    """True for a well-formed cell id at resolution ``res``.

    Mode 1, reserved bits 0, base cell below 122, used digits 0-6, unused digits 7, and
    under a pentagon base cell no leading non-zero digit of 1 (that branch does not exist).
    """
    c = _col(c)
    ok = (F.shiftright(c, 63).bitwiseAND(F.lit(1)) == 0)
    ok = ok & (F.shiftright(c, 59).bitwiseAND(F.lit(15)) == 1)
    ok = ok & (F.shiftright(c, 56).bitwiseAND(F.lit(7)) == 0)
    ok = ok & (resolution(c) == res)
    ok = ok & (base_cell(c) < 122)
    for r in range(1, 16):
        ok = ok & ((digit(c, r) < 7) if r <= res else (digit(c, r) == 7))
    # leading non-zero digit of 1 under a pentagon base cell
    lead_one = F.lit(False)
    zeros_before = F.lit(True)
    for r in range(1, res + 1):
        lead_one = lead_one | (zeros_before & (digit(c, r) == 1))
        zeros_before = zeros_before & (digit(c, r) == 0)
    return ok & ~(base_cell(c).isin(*PENTAGON_BASE_CELLS) & lead_one)


def child_count(c, child_res: int) -> Column:
    """Number of descendants at ``child_res``: 7^d, or 1 + 5(7^d - 1)/6 under a pentagon."""
    c = _col(c)
    hexagon = F.pow(F.lit(7), F.lit(child_res) - resolution(c)).cast("long")
    pent = (F.lit(1) + F.lit(5) * (hexagon - 1) / 6).cast("long")
    return F.when(is_pentagon(c), pent).otherwise(hexagon)


def from_hex(c) -> Column:
    """Hex text to a cell id (lower/upper case accepted), NULL when not 1-15 hex digits."""
    c = _col(c)
    return F.when(c.rlike("^[0-9a-fA-F]{1,15}$"), F.conv(c, 16, 10).cast("long"))


def to_hex(c) -> Column:
    """Cell id to lower-case hex text without leading zeros."""
    return F.lower(F.hex(_col(c)))


# ---------------------------------------------------------------------------------------
# Projection UDFs over Arrow batches
# ---------------------------------------------------------------------------------------

def _float_array(a: pa.Array) -> np.ndarray:
    return a.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)


def _long_array(a: pa.Array):
    arr = a.cast(pa.int64())
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    return arr.fill_null(0).to_numpy(zero_copy_only=False), valid


def point_to_cell_udf(res: int):
    """UDF (lat, lon) -> cell id at ``res``; NULL when the point cannot be placed."""
    @arrow_udf(T.LongType())
    def point_to_cell(lat: pa.Array, lon: pa.Array) -> pa.Array:
        cells = hexgrid.latlng_to_cell(_float_array(lat), _float_array(lon), res)
        return pa.array(cells, type=pa.int64(), mask=cells == 0)

    return point_to_cell


def point_to_cell(lat, lon, res: int = 5) -> Column:
    """Cell at ``res`` holding each (lat, lon) point; NULL when the point cannot be placed."""
    return _shipped(point_to_cell_udf(res))(_col(lat), _col(lon))


@arrow_udf(POINT_TYPE)
def _cell_centre(h: pa.Array) -> pa.Array:
    ids, valid = _long_array(h)
    lat = np.full(len(ids), np.nan)
    lng = np.full(len(ids), np.nan)
    if valid.any():
        la, ln = hexgrid.cell_to_latlng(ids[valid])
        lat[valid] = la
        lng[valid] = ln
    mask = ~valid
    return pa.StructArray.from_arrays(
        [pa.array(lng, mask=mask), pa.array(lat, mask=mask)], names=["lon", "lat"], mask=pa.array(mask))


def cell_centre(c) -> Column:
    """Cell centre as struct<lon, lat> in degrees."""
    return _shipped(_cell_centre)(_col(c))


def _ring_array(lat, lng, valid, ids_valid, lat_first: bool) -> pa.Array:
    """Rings as list<list<double>> from (n, 10) vertex arrays, built without a per-row loop."""
    keep = valid & np.asarray(ids_valid, dtype=bool)[:, None]
    a, b = (lat, lng) if lat_first else (lng, lat)
    pts = np.stack([a[keep], b[keep]], axis=1).reshape(-1)
    offsets = np.concatenate([[0], np.cumsum(keep.sum(axis=1))]).astype(np.int32)
    inner = pa.FixedSizeListArray.from_arrays(pa.array(pts, pa.float64()), 2).cast(pa.list_(pa.float64()))
    mask = pa.array(~np.asarray(ids_valid, dtype=bool))
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), inner, mask=mask)


def _boundary_udf(lat_first: bool):
    @arrow_udf(RING_TYPE)
    def boundary(h: pa.Array) -> pa.Array:
        ids, valid = _long_array(h)
        lat = np.full((len(ids), 10), np.nan)
        lng = np.full((len(ids), 10), np.nan)
        ok = np.zeros((len(ids), 10), dtype=bool)
        if valid.any():
            la, ln, va = hexgrid.cell_to_boundary(ids[valid])
            lat[valid], lng[valid], ok[valid] = la, ln, va
        return _ring_array(lat, lng, ok, valid, lat_first)
    return boundary


_boundary_latlng = _boundary_udf(True)
_boundary_lnglat = _boundary_udf(False)


def cell_boundary(c, order: str = "latlng") -> Column:
    """Cell boundary ring, not closed, as [lat, lng] (default) or [lng, lat] pairs."""
    return _shipped(_boundary_latlng if order == "latlng" else _boundary_lnglat)(_col(c))


@arrow_udf(T.ArrayType(T.LongType()))
def _edge_neighbours(h: pa.Array) -> pa.Array:
    ids, valid = _long_array(h)
    n = len(ids)
    nb = np.zeros((n, 10), dtype=np.int64)
    if valid.any():
        res = hexgrid.get_resolution(ids[valid])
        pl, pn, pv = hexgrid.neighbor_probes(ids[valid])
        found = np.zeros(pl.shape, dtype=np.int64)
        for r in np.unique(res):
            m = (res == r)[:, None] & pv
            found[m] = hexgrid.latlng_to_cell(pl[m], pn[m], int(r))
        nb[valid] = found
    # per row: drop misses and the cell itself, then repeats (sorted, so repeats are adjacent)
    nb[(nb == 0) | (nb == ids[:, None])] = np.iinfo(np.int64).max
    nb.sort(axis=1)
    keep = nb != np.iinfo(np.int64).max
    keep[:, 1:] &= nb[:, 1:] != nb[:, :-1]
    offsets = np.concatenate([[0], np.cumsum(keep.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(nb[keep], type=pa.int64()),
                                    mask=pa.array(~valid))


def edge_neighbours(c) -> Column:
    """Cells sharing an edge with the cell (six for hexagons, five for pentagons)."""
    return _shipped(_edge_neighbours)(_col(c))


EARTH_RADIUS_AREA_KM = 6371.0072


def cell_area_km2(c) -> Column:
    """Area inside the cell's outline on a sphere with the Earth's surface.

    Each edge adds the signed area between it and the equator; around a pole, the rest of the half
    sphere is the cell.
    """
    ring = cell_boundary(c, "lnglat")
    following = F.concat(F.slice(ring, 2, F.size(ring) - 1), F.slice(ring, 1, 1))

    def edge(a: Column, b: Column) -> Column:
        turn = F.radians(b[0] - a[0])
        turn = turn - F.round(turn / (2 * math.pi)) * (2 * math.pi)
        t, u = F.tan(F.radians(a[1]) / 2), F.tan(F.radians(b[1]) / 2)
        return F.struct(turn.alias("turn"), (2 * F.atan2(F.tan(turn / 2) * (t + u), 1 + t * u)).alias("area"))

    total = F.aggregate(F.zip_with(ring, following, edge), F.struct(F.lit(0.0).alias("turn"), F.lit(0.0).alias("area")),
                        lambda s, e: F.struct((s.turn + e.turn).alias("turn"), (s.area + e.area).alias("area")),
                        lambda s: F.when(F.abs(s.turn) < math.pi, F.abs(s.area)).otherwise(2 * math.pi - F.abs(s.area)))
    return total * EARTH_RADIUS_AREA_KM ** 2
