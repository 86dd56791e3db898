"""Cell id columns: hierarchy, validity, children, text ids and neighbours."""

import numpy as np

from fathom.functions import cells


def test_lineage_example(spark):
    df = spark.createDataFrame([(0x85283473fffffff,)], "h long")
    row = df.select(*[cells.parent("h", r).alias(f"p{r}") for r in range(4, -1, -1)]).first()
    assert [format(v, "x") for v in row] == ["8428347ffffffff", "832834fffffffff", "822837fffffffff",
                                             "81283ffffffffff", "8029fffffffffff"]


def _pentagon(res):
    """The pentagon on base cell 4 at ``res``: every digit 0."""
    return (1 << 59) | (res << 52) | (4 << 45) | ((1 << (3 * (15 - res))) - 1)


def test_validity_rejects_odd_ids(spark):
    pentagon = _pentagon(5)
    # a leading digit of 1 under a pentagon base cell names a cell that does not exist
    missing = pentagon & ~(7 << (3 * 14)) | (1 << (3 * 14))
    values = [("85283473fffffff", True), ("85283473ffffff7", False), ("8528347ffffffff", False),
              (format(pentagon, "x"), True), (format(missing, "x"), False), ("850a4aaffffffff", True)]
    df = spark.createDataFrame([(v,) for v, _ in values], "t string")
    got = [r["ok"] for r in df.select(cells.is_valid_cell(cells.from_hex("t"), 5).alias("ok")).collect()]
    assert got == [ok for _, ok in values]


def test_hex_text_round_trip(spark):
    df = spark.createDataFrame([("85283473fffffff",), ("0x1",), ("",), ("zz",), ("00000000000000a",)], "t string")
    rows = df.select("t", cells.from_hex("t").alias("id")).withColumn("back", cells.to_hex("id")).collect()
    assert rows[0]["id"] == 0x85283473fffffff and rows[0]["back"] == "85283473fffffff"
    assert rows[1]["id"] is None and rows[2]["id"] is None and rows[3]["id"] is None
    assert rows[4]["back"] == "a"
