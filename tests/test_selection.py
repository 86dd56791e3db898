"""Text parsing, record selection and version de-duplication, on made-up odd rows."""

from pyspark.sql import functions as F

from fathom.operators import points, selection


def test_depth_parsing(spark):
    texts = ["250", "250.0", " 250 ", "250m", "-250", "NaN", None, "", "1e3", ".5", "inf"]
    df = spark.createDataFrame([(t,) for t in texts], "depth string")
    got = [r["d"] for r in df.select(selection.parse_decimal(F.col("depth")).alias("d")).collect()]
    assert got == [250.0, 250.0, 250.0, None, -250.0, None, None, None, 1000.0, 0.5, None]


def test_occurrence_predicate(spark):
    cols = "basisofrecord string, decimallatitude double, decimallongitude double, depth string, issue string"
    rows = [("MACHINE_OBSERVATION", 1.0, 2.0, "250", ""),                          # kept
            ("machine_observation", 1.0, 2.0, "250", ""),                          # case matters
            ("MACHINE_OBSERVATION", None, 2.0, "250", ""),                         # no latitude
            ("MACHINE_OBSERVATION", 1.0, 2.0, "200", ""),                          # not above 200
            ("MACHINE_OBSERVATION", 1.0, 2.0, "250", "COORDINATE_ROUNDED;ZERO_COORDINATE"),
            ("MACHINE_OBSERVATION", 1.0, 2.0, " 300 ", None)]                      # kept
    df = spark.createDataFrame(rows, cols)
    assert df.filter(selection.occurrence_predicate()).count() == 2


def test_latest_version_keeps_one_row_per_key(spark):
    df = spark.createDataFrame([(1, "2020", "a"), (1, "2021", "b"), (1, "2021", "b"), (2, "2019", "c")],
                               "k long, t string, v string")
    got = {r["k"]: (r["t"], r["v"]) for r in selection.latest_version(df, "k", "t").collect()}
    assert got == {1: ("2021", "b"), 2: ("2019", "c")}


def test_quarantine_reasons(spark):
    rows = [(None, 1.0), (float("nan"), 1.0), (1.0, 95.0), (200.0, 1.0), (0.0, 0.0), (1.0, 1.0)]
    df = spark.createDataFrame(rows, "lon double, lat double")
    got = [r["r"] for r in df.select(points.quarantine_reason(F.col("lon"), F.col("lat")).alias("r")).collect()]
    assert got == ["null", "null", "lat_range", "lon_wrapped", "zero", None]


def test_index_points_null_cells(spark):
    df = spark.createDataFrame([(-122.0553238, 37.3615593), (None, 1.0), (1.0, -9999.0), (-9999.0, 10.0)],
                               "lon double, lat double")
    got = [r["hex_05"] for r in points.index_points(df, "lon", "lat").collect()]
    assert got[0] == 0x85283473fffffff and got[1] is None and got[2] is None and got[3] is not None


def test_latest_version_keeps_keys_without_a_date_and_settles_ties(spark):
    rows = [(1, None, "a"), (1, None, "b"), (2, "2020", "x"), (2, "2020", "y"), (2, None, "z")]
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, "k long, t string, v string").repartition(3)
        got = {r["k"]: (r["t"], r["v"]) for r in selection.latest_version(df, "k", "t").collect()}
        assert got == {1: (None, "b"), 2: ("2020", "y")}


def test_selected_latest_is_the_latest_version_filtered(spark):
    # made-up versions: a later one that fails, an earlier one that fails, ties of both kinds, no date, no answer
    rows = [(1, "2020", "yes"), (1, "2021", "no"), (2, "2020", "no"), (2, "2021", "yes"), (3, "2020", "yes"), (3, "2020", "no"),
            (4, "2020", "yes"), (4, "2020", "zero"), (5, None, "yes"), (5, None, "yes"), (6, "2020", "no"), (7, "2021", None),
            (7, "2020", "yes"), (None, "2020", "yes"), (None, "2021", "no"), (8, "2020", "yes"), (8, None, "no")]
    df = spark.createDataFrame(rows, "k long, t string, v string").repartition(3)
    got = selection.selected_latest(df, "k", "t", F.col("v") == "yes")
    want = selection.latest_version(df, "k", "t").filter("v = 'yes'")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) == [
        (2, "2021", "yes"), (3, "2020", "yes"), (5, None, "yes"), (8, "2020", "yes")]


def test_any_row_keeps_whole_rows(spark):
    rows = [("a", 1, None), ("a", 1, None), ("b", None, "x"), (None, 2, "y"), (None, 2, "y")]
    df = spark.createDataFrame(rows, "id string, n int, v string").select("n", "id", "v").repartition(3)
    got = selection.any_row(df, "id")
    assert got.columns == ["n", "id", "v"]
    assert {tuple(r) for r in got.collect()} == {(1, "a", None), (None, "b", "x"), (2, None, "y")} and got.count() == 3
