"""Source readers on small made-up files."""

import json
import os
import re

import pytest

from fathom.operators import tracks
from fathom.sources import delimited, geojson, providers


def test_track_features(spark, tmp_out):
    # made-up survey lines: a multi-part line, a plain line with no ports, and a NULL geometry
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"objectid": 1, "cruise_name": "C1", "shape_length": 10.5,
                                           "start_date": "2010-01-02"},
         "geometry": {"type": "MultiLineString", "coordinates": [[[1.0, 2.0], [3.0, 4.0]], [[5.0, 6.0]]]}},
        {"type": "Feature", "properties": {"objectid": 2}, "geometry": {"type": "LineString",
                                                                       "coordinates": [[0.0, 0.0], [1.0, 1.0]]}},
        {"type": "Feature", "properties": {"objectid": 3}, "geometry": None}]}
    path = os.path.join(tmp_out, "tracks.geojson")
    with open(path, "w") as fh:
        json.dump(doc, fh)
    raw = geojson.read_track_features(spark, path)
    got = {r["objectid"]: r for r in tracks.load_tracks(raw).collect()}
    assert got[1]["geom"] == [[[1.0, 2.0], [3.0, 4.0]], [[5.0, 6.0]]] and got[1]["shape_length"] == 10.5
    assert got[2]["geom"] == [[[0.0, 0.0], [1.0, 1.0]]] and got[2]["departure_port"] is None
    assert got[3]["geom"] is None


def test_provider_layout_reads_by_position(spark, tmp_out):
    names = [n for n, _ in providers.GEOLOGY_COLUMNS]
    values = ["x"] * len(names)
    values[names.index("latitude")] = "12.5"
    values[names.index("depth")] = ""
    path = os.path.join(tmp_out, "geology.csv")
    with open(path, "w") as fh:
        fh.write(",".join(names) + "\n" + ",".join(values) + "\n" + ",".join(values[:-1]) + "\n")
    scan = providers.read_geology(spark, path, strict=False)
    rows = scan.rows.collect()
    assert len(rows) == 1 and rows[0]["latitude"] == 12.5 and rows[0]["depth"] is None
    assert scan.rejected.count() == 1


def test_polygon_features(spark, tmp_out):
    # made-up polygons: one with a hole and a two-member multi-polygon
    square = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {}, "geometry": {"type": "Polygon", "coordinates": [square, square]}},
        {"type": "Feature", "properties": {}, "geometry": {"type": "MultiPolygon",
                                                           "coordinates": [[square], [square]]}}]}
    path = os.path.join(tmp_out, "water.geojson")
    with open(path, "w") as fh:
        json.dump(doc, fh)
    got = geojson.read_polygon_features(spark, path).collect()
    assert sorted(len(r["rings"]) for r in got) == [1, 1, 2] and len({r["polygon_id"] for r in got}) == 3
    assert all(ring == square for r in got for ring in r["rings"])


def test_records_with_line_breaks_however_files_are_split(spark, tmp_out):
    import csv
    import random

    rnd = random.Random(1)
    odd = ["", "plain", 'a "quoted" word', "two\nlines", "\n\n", ",", "é漢", "with\rreturn", '"', " padded "]
    names, rows = ["a", "b", "c"], []
    for part in range(3):  # made-up records, a few of them with a field too many or too few
        here = [[rnd.choice(odd) for _ in range(rnd.choice([3] * 12 + [2, 4]))] for _ in range(200)]
        with open(os.path.join(tmp_out, f"{part}.csv"), "w", newline="") as fh:
            writer = csv.writer(fh, lineterminator="\r\n" if part == 1 else "\n", quoting=csv.QUOTE_ALL)
            writer.writerows([names, *here])
        rows += here
    expected = sorted([tuple(v or None for v in r) for r in rows if len(r) == 3], key=str)
    schema = providers.schema_of([(n, "string") for n in names])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("700", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            scan = delimited.read_delimited(spark, tmp_out, schema)
            assert sorted(map(tuple, scan.rows.collect()), key=str) == expected
            assert scan.rejected.count() == len(rows) - len(expected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_every_header_is_checked(spark, tmp_out):
    for name, header in (("1.csv", '"a, with a separator",b'), ("2.csv", "a,b,c")):
        with open(os.path.join(tmp_out, name), "w") as fh:
            fh.write(header + "\n1,2\n")
    schema = providers.schema_of([("a", "bigint"), ("b", "string")])
    assert delimited.read_delimited(spark, os.path.join(tmp_out, "1.csv"), schema).rows.collect() == [(1, "2")]
    with pytest.raises(delimited.HeaderMismatch):
        delimited.read_delimited(spark, tmp_out, schema)


def test_text_of_whole_records_is_not_shuffled(spark, tmp_out, capsys):
    with open(os.path.join(tmp_out, "a.csv"), "w") as fh:  # made-up records, one with a line break
        fh.write('a,b\n1,x\n2,"y\nz"\n')
    records = delimited.read_records(spark, tmp_out)
    assert sorted(r["record"] for r in records.collect()) == ["1,x", '2,"y\nz"', "a,b"]
    capsys.readouterr()
    records.filter("not header").select("record").explain()
    plan = [(re.search("[A-Z]", line).start(), line) for line in capsys.readouterr().out.splitlines() if re.search("[A-Z]", line)]

    def above(at: int) -> list[str]:
        depth, found = plan[at][0], []
        for d, line in reversed(plan[:at]):
            if d < depth:
                depth = d
                found.append(line)
        return found

    scans = [i for i, (_, line) in enumerate(plan) if re.search(r"FileScan parquet \[.*?\brecord#", line)]
    # one scan is for records without line breaks, one for the others
    assert [any(" Exchange " in line for line in above(i)) for i in scans] == [False, True]


def test_headers_of_several_lines(spark, tmp_out):
    for i in range(5):  # made-up files, the later ones longer
        with open(os.path.join(tmp_out, f"{i}.csv"), "w") as fh:
            fh.write(f'"a\n{i}",b\r\n' + "1,x\n" * (1 + 50 * i))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("100", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            headers = delimited.read_records(spark, tmp_out).filter("header").select("record").collect()
            assert sorted(r["record"] for r in headers) == [f'"a\n{i}",b' for i in range(5)]
            # all files are looked at together, so the first of those with a wrong header is named
            with pytest.raises(delimited.HeaderMismatch, match="0.csv"):
                delimited.read_delimited(spark, tmp_out, providers.schema_of([("a", "bigint")]))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
