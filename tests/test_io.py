"""File round trips: delimited text with broken records, and GeoJSON features."""

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

import numpy as np
from fathom.operators import scoring
from fathom.plans import exports
from fathom.sources import delimited


def test_delimited_arity_and_quotes(spark, tmp_out):
    path = os.path.join(tmp_out, "in.csv")
    # made-up provider file: a quoted newline, an empty field, one short and one long record
    with open(path, "w") as fh:
        fh.write('id,name,depth\n1,"a, b",250\n2,"line\nbreak",\n3,short\n4,x,5,extra\n5,"say ""hi""",7.5\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("depth", T.DoubleType())])
    scan = delimited.read_delimited(spark, path, schema)
    rows = sorted(tuple(r) for r in scan.rows.collect())
    assert rows == [(1, "a, b", 250.0), (2, "line\nbreak", None), (5, 'say "hi"', 7.5)]
    assert scan.rejected.count() == 2
    assert scan.rows.select("id").count() == 3


def test_header_with_another_field_count_fails(spark, tmp_out):
    import pytest

    path = os.path.join(tmp_out, "in.csv")
    with open(path, "w") as fh:
        fh.write("id,name,depth,added\n1,a,2,3\n")
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "name", "depth")])
    with pytest.raises(delimited.HeaderMismatch):
        delimited.read_delimited(spark, path, schema)


def test_feature_text_reads_back(spark, tmp_out):
    cell = 0x85283473fffffff
    scores = spark.createDataFrame([(cell, None, 1.0, None, None, None, 0.5)],
                                   "hex_05 long, " + ", ".join(f"{c} double" for c in scoring.SCORE_COLUMNS))
    scores = scores.select("hex_05", *scoring.SCORE_COLUMNS, scoring.combine())
    for kind, feats, geometry in (
            ("ring", exports.polygon_features(scores, 5),
             F.struct(F.lit("Polygon").alias("type"), F.array(F.col("ring")).alias("coordinates"))),
            ("point", exports.point_features(scores, 5),
             F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")))):
        path = os.path.join(tmp_out, kind)
        exports._feature_json(feats, geometry).write.mode("overwrite").text(path)
        assert [tuple(r) for r in exports.read_features(spark, path, kind).collect()] == \
            [tuple(r) for r in feats.collect()]
