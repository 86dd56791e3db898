"""Track parsing, lengths and both sampling modes against direct computation."""

import json
import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fathom.operators import tracks


def _tracks(spark, geoms):
    rows = [(i, json.dumps(g) if g is not None else None) for i, g in enumerate(geoms)]
    raw = spark.createDataFrame(rows, "objectid long, geometry string")
    return tracks.load_tracks(raw)


LINE = {"type": "LineString", "coordinates": [[0.0, 0.0], [3.0, 4.0]]}
MULTI = {"type": "MultiLineString", "coordinates": [[[179.5, 0.0], [-179.5, 0.0]], [[10.0, 10.0]]]}


def test_parse_and_length(spark):
    t = _tracks(spark, [LINE, MULTI, None])
    got = {r["objectid"]: (r["geom"], r["len"]) for r in
           t.select("objectid", "geom", tracks.planar_length(F.col("geom")).alias("len")).collect()}
    assert got[0] == ([[[0.0, 0.0], [3.0, 4.0]]], 5.0)
    assert got[1][1] == pytest.approx(359.0)          # no unwrapping at longitude 180
    assert got[2] == (None, None)


def test_literal_sampling(spark):
    # whole-track length 359 degrees: round(359 / 500) = 1, so k = 0, 1 at fractions k / 359;
    # the one-vertex second part gives its vertex once
    t = _tracks(spark, [MULTI])
    pts = tracks.footprints(t, "literal", 500.0).orderBy("part", "k").collect()
    assert [(r["part"], r["k"]) for r in pts] == [(0, 0), (0, 1), (1, 0)]
    assert pts[1]["lon"] == pytest.approx(179.5 - 359.0 / 359.0)
    assert (pts[2]["lon"], pts[2]["lat"]) == (10.0, 10.0)


def test_spaced_sampling_matches_direct_walk(spark):
    line = {"type": "LineString", "coordinates": [[0.0, 0.0], [0.0, 0.05], [0.05, 0.05]]}
    t = _tracks(spark, [line])
    pts = tracks.footprints(t, "spaced", 500.0).orderBy("k").collect()
    seg = 2 * math.pi * tracks.EARTH_RADIUS_MEAN * 0.05 / 360   # metres per 0.05 degree on a meridian
    first_leg = seg
    total = first_leg + tracks._haversine(0.0, 0.05, 0.05, 0.05)
    assert len(pts) == int(total // 500) + 1
    assert pts[3]["lat"] == pytest.approx(0.05 * 1500 / first_leg)
    assert all(r["hex_05"] is not None for r in pts)


@pytest.mark.parametrize("mode, step, short_way", [("spaced", 500.0, False), ("spaced", 500.0, True),
                                                   ("literal", 0.002, False)])
def test_points_leave_in_batches_of_bounded_size(mode, step, short_way):
    # one long line and many short ones, made up for the test
    lines = [[[0.0, 0.0], [0.0, 80.0]]] + [[[1.0, 0.0], [1.0, 1.0]]] * 300 + [None, []]
    n = len(lines)
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(n), pa.int64()), pa.array([7] * n, pa.int32()), pa.array([1.0] * n),
         pa.array(lines, pa.list_(pa.list_(pa.float64())))], names=["line", "part", "length", "vertices"])
    out = list(tracks._sampler(mode, step, short_way, ["line", "part", "k", "lon", "lat"])(iter([batch])))
    assert len(out) > 3 and max(b.num_rows for b in out) < 2 * tracks.POINTS_AT_ONCE
    got = pa.Table.from_batches(out).to_pydict()
    whole = [tracks.sample_part(line, mode, step, 1.0, short_way) for line in lines if line]
    assert got["line"] == [i for i, p in enumerate(whole) for _ in p]
    assert got["k"] == [k for p in whole for k in range(len(p))]
    assert got["lat"] == [lat for p in whole for lat in p[:, 1]]
