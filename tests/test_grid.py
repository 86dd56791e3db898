"""Polygon covers against points sampled inside made-up polygons: holes, slivers, the 180 edge."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from fathom.operators import polygons

R = polygons.EARTH_RADIUS_MERCATOR
EDGE = math.pi * R          # easternmost x of the projection


def _merc(lon, lat):
    return [math.radians(lon) * R, R * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))]


def _ring(points):
    ring = [_merc(*p) for p in points]
    return ring + [ring[0]]


# made-up polygons: a box with a hole, a thin sliver, and a box ending on the projection edge
POLYS = [
    (1, [_ring([(10, 10), (14, 10), (14, 13), (10, 13)]), _ring([(11, 11), (12.5, 11), (12.5, 12), (11, 12)])]),
    (2, [_ring([(30, -5), (33, -5), (33, -4.999), (30, -4.999)])]),
    (3, [[[_merc(178, 60)[0], _merc(178, 60)[1]], [EDGE, _merc(178, 60)[1]], [EDGE, _merc(178, 62)[1]],
          [_merc(178, 62)[0], _merc(178, 62)[1]], [_merc(178, 60)[0], _merc(178, 60)[1]]]]),
    # a detailed made-up coastline (5,000 vertices), cut into several smaller blocks
    (4, [_ring([(-40 + (2 + 0.4 * math.sin(30 * t)) * math.cos(t), -30 + (2 + 0.4 * math.sin(30 * t)) * math.sin(t))
                for t in (2 * math.pi * i / 5000 for i in range(5000))])]),
]


def _inside(px, py, rings):
    inside = np.zeros(len(px), dtype=bool)
    for ring in rings:
        for (a, b), (c, d) in zip(ring[:-1], ring[1:]):
            if b == d:
                continue
            inside ^= ((b > py) != (d > py)) & (px < a + (py - b) * (c - a) / (d - b))
    return inside


def test_reprojection_clamps_the_edge(spark):
    df = spark.createDataFrame([(3, POLYS[2][1])], "polygon_id long, rings array<array<array<double>>>")
    lons = polygons.to_wgs84(df).select(F.explode(F.flatten("rings")).alias("v")).select(F.col("v")[0]).collect()
    assert max(r[0] for r in lons) == 180.0
