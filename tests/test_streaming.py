"""Streams resume from their checkpoints without counting a record twice."""

import os

from pyspark.sql import functions as F

from fathom.operators import points, selection
from fathom.streaming import edna, occurrences

OCC_COLUMNS = ("gbifid long, lastinterpreted string, depth string, basisofrecord string, decimallatitude double, "
               "decimallongitude double, issue string")


def _occ_rows(offset):
    # made-up records: a re-interpreted version that moves a record and one that fails selection later
    return [(1, f"2020-01-0{offset}", "300", "MACHINE_OBSERVATION", 37.36, -122.05 + offset, ""),
            (2, "2019-05-05", "250", "MACHINE_OBSERVATION", 10.0, 10.0, ""),
            (3, f"2021-01-0{offset}", "300" if offset == 1 else "NaN", "MACHINE_OBSERVATION", 5.0, 5.0, ""),
            (4 + offset, "2018-01-01", "500", "MACHINE_OBSERVATION", -20.0, 40.0, "")]


def _expected(spark, rows):
    df = spark.createDataFrame(rows, OCC_COLUMNS)
    latest = selection.latest_version(df, "gbifid", "lastinterpreted").filter(selection.occurrence_predicate())
    idx = points.index_points(latest, "decimallongitude", "decimallatitude").filter(F.col("hex_05").isNotNull())
    return {r["hex_05"]: (r["n"], r["t"]) for r in idx.groupBy("hex_05").agg(
        F.count(F.lit(1)).alias("n"), F.max("lastinterpreted").alias("t")).collect()}


def test_occurrence_stream_resumes(spark, tmp_out):
    src = os.path.join(tmp_out, "landing")
    work = os.path.join(tmp_out, "work")
    spark.createDataFrame(_occ_rows(1), OCC_COLUMNS).coalesce(1).write.parquet(os.path.join(src, "b1"))
    occurrences.start_presence_stream(spark, src + "/*", work).awaitTermination()
    first = {r["hex_05"]: (r["n_records"], r["last_interpreted"]) for r in
             occurrences.cell_presence(spark, work).collect()}
    assert first == _expected(spark, _occ_rows(1))
    # a restart with nothing new changes nothing
    occurrences.start_presence_stream(spark, src + "/*", work).awaitTermination()
    assert {r["hex_05"]: (r["n_records"], r["last_interpreted"]) for r in
            occurrences.cell_presence(spark, work).collect()} == first
    spark.createDataFrame(_occ_rows(2), OCC_COLUMNS).coalesce(1).write.parquet(os.path.join(src, "b2"))
    occurrences.start_presence_stream(spark, src + "/*", work).awaitTermination()
    got = {r["hex_05"]: (r["n_records"], r["last_interpreted"]) for r in occurrences.cell_presence(spark, work).collect()}
    assert got == _expected(spark, _occ_rows(1) + _occ_rows(2))


def test_edna_stream_dedup_resumes(spark, tmp_out):
    src = os.path.join(tmp_out, "landing")
    work = os.path.join(tmp_out, "work")
    schema = "id string, dataset_id string, depth double"
    # made-up UUIDs; the second batch repeats one in upper case
    spark.createDataFrame([("aa-1", "d", 1.0), ("bb-2", "d", 2.0)], schema).write.parquet(os.path.join(src, "b1"))
    edna.start_dedup_stream(spark, src + "/*", work).awaitTermination()
    spark.createDataFrame([("AA-1", "d", 1.0), ("cc-3", "d", 3.0)], schema).write.parquet(os.path.join(src, "b2"))
    edna.start_dedup_stream(spark, src + "/*", work).awaitTermination()
    edna.start_dedup_stream(spark, src + "/*", work).awaitTermination()
    got = sorted(r["id"] for r in spark.read.parquet(os.path.join(work, "records")).collect())
    assert got == ["aa-1", "bb-2", "cc-3"]


def test_streams_read_one_file_and_a_folder_of_part_files_alike(spark, tmp_out):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("occurrences", "edna_records"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).repartition(3).write.parquet(
            os.path.join(tmp_out, f"{name}.parquet"))
    for job in (occurrences.occurrence_stream_presence, edna.edna_stream_dedup):
        one, parts = (job(spark, folder) for folder in (small, tmp_out))
        key = one.columns[0]
        assert one.count() == parts.count() > 0
        assert one.select(key).exceptAll(parts.select(key)).isEmpty()
