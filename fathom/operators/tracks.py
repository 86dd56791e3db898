"""Survey tracks: parsing GeoJSON line geometry, lengths, parts and sampled footprints.

A track is a list of parts, each a list of [lon, lat] vertices.  Lengths and part
splitting are array expressions inside the JVM; sampling points along parts needs a
running sum over segments, done part by part in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.operators import points
from fathom.session import ship_package

EARTH_RADIUS_MEAN = 6371008.8
LINE = "array<array<double>>"
MULTI = "array<array<array<double>>>"
# Sample points that a task holds at a time.
POINTS_AT_ONCE = 20_000


def parse_geometry(text: Column) -> Column:
    """GeoJSON LineString or MultiLineString text to parts of [lon, lat] vertices."""
    gtype = F.get_json_object(text, "$.type")
    coords = F.get_json_object(text, "$.coordinates")
    return (F.when(gtype == "MultiLineString", F.from_json(coords, MULTI))
            .when(gtype == "LineString", F.array(F.from_json(coords, LINE))))


def planar_length(parts: Column) -> Column:
    """Sum over parts of straight segment lengths in coordinate units; NULL for NULL parts."""
    def part_len(p):
        n = F.size(p)
        segs = F.zip_with(F.slice(p, 1, F.greatest(n - 1, F.lit(0))),
                          F.slice(p, 2, F.greatest(n - 1, F.lit(0))),
                          lambda a, b: F.hypot(b[0] - a[0], b[1] - a[1]))
        return F.aggregate(segs, F.lit(0.0), lambda acc, x: acc + x)
    return F.aggregate(F.transform(parts, part_len), F.lit(0.0), lambda acc, x: acc + x)


def load_tracks(raw: DataFrame) -> DataFrame:
    """Keyed tracks: one row per objectid (repeated features are identical), geometry parsed.

    ``wcsdid`` is the provider's objectid, which is unique per feature, so the key needs no
    global numbering pass.
    """
    spark = raw.sparkSession
    # few and long texts: parsing and sampling them takes more tasks than their size asks for
    one = raw.dropDuplicates(["objectid"]).repartition(spark.sparkContext.defaultParallelism * 4, "objectid")
    props = [c for c in raw.columns if c != "geometry"]
    return one.select(F.col("objectid").cast("long").alias("wcsdid"), *props,
                      parse_geometry(F.col("geometry")).alias("geom"))


def explode_parts(tracks: DataFrame, key: str = "objectid", geom: str = "geom") -> DataFrame:
    """One row per part, numbered from 0 in source order; NULL geometry gives no rows."""
    return tracks.select(key, F.posexplode(geom).alias("part", "vertices"))


def _haversine(lon1, lat1, lon2, lat2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dphi = p2 - p1
    dl = np.radians(lon2 - lon1)
    a = np.sin(dphi / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_MEAN * np.arcsin(np.sqrt(np.clip(a, 0, 1)))


def _interpolate(v: np.ndarray, seg: np.ndarray, cum: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Points at distances ``targets`` along a polyline with segment lengths ``seg`` that add up to ``cum``."""
    idx = np.clip(np.searchsorted(cum, targets, side="right") - 1, 0, len(seg) - 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        frac = np.where(seg[idx] > 0, (targets - cum[idx]) / seg[idx], 0.0)
    frac = np.clip(frac, 0.0, 1.0)
    return v[idx] + (v[idx + 1] - v[idx]) * frac[:, None]


def walk_part(vertices, mode: str, step: float, track_length: float | None, short_way: bool = False,
              at_once: int = POINTS_AT_ONCE) -> Iterator[np.ndarray]:
    """Sample points of one part in order, as (n, 2) arrays of [lon, lat] with at most ``at_once`` points.

    With ``short_way``, a segment whose longitudes differ by more than 180 crosses longitude 180;
    the points after it keep counting past 180.

    literal: for k in 0..round_half_even(L/step), the point at fraction k/L of the part's
        planar length, L being the whole track's planar length; L = 0 gives the first vertex.
    spaced: every ``step`` metres of great-circle distance along the part, from its start.
    """
    v = np.asarray(vertices, dtype=np.float64).reshape(-1, 2)
    if len(v) < 2:
        yield v
        return
    if short_way:
        jump = np.diff(v[:, 0])
        turns = np.cumsum(np.where(jump > 180, -360.0, np.where(jump < -180, 360.0, 0.0)))
        v = v + np.stack([np.append(0.0, turns), np.zeros(len(v))], axis=1)
    L = track_length or 0.0
    if mode == "literal":
        seg = np.hypot(np.diff(v[:, 0]), np.diff(v[:, 1]))
    else:
        seg = _haversine(v[:-1, 0], v[:-1, 1], v[1:, 0], v[1:, 1])
    part_len = seg.sum()
    if (L if mode == "literal" else part_len) <= 0:
        yield v[:1]
        return
    # NumPy rounds half to even
    n = int(np.round(L / step)) + 1 if mode == "literal" else int(part_len // step) + 2
    cum = np.concatenate([[0.0], np.cumsum(seg)])
    for first in range(0, n, at_once):
        k = np.arange(first, min(first + at_once, n))
        targets = np.minimum(k / L, 1.0) * part_len if mode == "literal" else k * step
        yield _interpolate(v, seg, cum, targets if mode == "literal" else targets[targets <= part_len])


def sample_part(vertices, mode: str, step: float, track_length: float | None, short_way: bool = False) -> np.ndarray:
    """All sample points of one part, see ``walk_part``."""
    return np.concatenate(list(walk_part(vertices, mode, step, track_length, short_way)))


def _sampler(mode: str, step: float, short_way: bool, names: list[str]):
    """Task function from (key, part, length, vertices) to one row a sample point.

    Points leave in batches of a bounded size, so a task's memory depends neither on how many parts it
    has nor on how long they are.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, part, length, vertices = batch.columns
            lengths = length.cast(pa.float64()).fill_null(0.0).to_numpy(zero_copy_only=False)
            rows, ks, points, held = [], [], [], 0

            def filled() -> pa.RecordBatch:
                row, lonlat = pa.array(np.concatenate(rows)), np.concatenate(points)
                return pa.RecordBatch.from_arrays(
                    [key.take(row), part.take(row).cast(pa.int32()), pa.array(np.concatenate(ks), pa.int32()),
                     pa.array(lonlat[:, 0]), pa.array(lonlat[:, 1])], names=names)

            for i, line in enumerate(vertices):
                if not line.is_valid:
                    continue
                k = 0
                flat = line.values.flatten().to_numpy(zero_copy_only=False)
                for found in walk_part(flat, mode, step, lengths[i], short_way):
                    rows.append(np.full(len(found), i))
                    ks.append(np.arange(k, k + len(found)))
                    points.append(found)
                    k += len(found)
                    held += len(found)
                    if held >= POINTS_AT_ONCE:
                        yield filled()
                        rows, ks, points, held = [], [], [], 0
            if held:
                yield filled()
    return sample


def footprints(tracks: DataFrame, mode: str = "literal", step: float = 500.0, key: str = "objectid",
               geom: str = "geom", res: int = 5, short_way: bool = False) -> DataFrame:
    """Sample points along every part and index them: (key, part, k, lon, lat, hex_05)."""
    ship_package(tracks.sparkSession)
    with_len = tracks.select(key, geom, planar_length(F.col(geom)).alias("_len"))
    parts = with_len.select(key, "_len", F.posexplode(geom).alias("part", "vertices"))
    names = [key, "part", "k", "lon", "lat"]
    types = [parts.schema[key].dataType, T.IntegerType(), T.IntegerType(), T.DoubleType(), T.DoubleType()]
    pts = parts.select(key, "part", "_len", "vertices").mapInArrow(
        _sampler(mode, step, short_way, names), T.StructType([T.StructField(n, t) for n, t in zip(names, types)]))
    return points.index_points(pts, "lon", "lat", res).drop("location")
