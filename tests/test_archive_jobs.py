"""Archive and load jobs over a small made-up archive, with the rows it must give."""

from __future__ import annotations

import tempfile

import pytest
from test_upsert_files import meta_file, prof_file
from thalassa.plans import archive, ingest, tables


@pytest.fixture(scope="module")
def folder(spark):
    """Three profile files - one new, one in the ledger, one cut off - and a metadata file."""
    path = tempfile.mkdtemp(prefix="archive-jobs-")
    files = {
        "prof_files/A.nc": prof_file([1, 1, 2], "A", with_centre=True),  # two records of cycle 1
        "prof_files/B.nc": prof_file([5], "D", with_centre=False),
        "prof_files/C.nc": prof_file([6], "D", with_centre=False)[:-4],
        "prof_files/D.NC": prof_file([7], "D", with_centre=False),  # no candidate
        "meta_files/M.nc": meta_file("2000001", "PA0 = -1.5; PA1=2", "y=thermistor output"),
    }
    rows = [(f"file:/a/{name}", None, len(data), bytearray(data)) for name, data in files.items()]
    listing = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
    listing.write.parquet(f"{path}/nc_files.parquet")
    spark.createDataFrame([("B.nc", None)], "filename string, processed_at timestamp").write.parquet(f"{path}/processedfiles.parquet")
    return path


def test_last_record_in_a_file_stays(spark, folder):
    rows = archive.keep_last_in_file_job(spark, folder).select("path", "record_idx", "cycle_number").collect()
    assert sorted(map(tuple, rows)) == [("file:/a/prof_files/A.nc", 1, 1), ("file:/a/prof_files/A.nc", 2, 2), ("file:/a/prof_files/B.nc", 0, 5)]


def test_header_row_of_a_metadata_file(spark, folder):
    (row,) = archive.file_scalars_job(spark, folder).collect()
    given = {"path": "file:/a/meta_files/M.nc", "platform_number": "2000001", "date_update": "20250101000000",
             "predeployment_calib_coefficient": "PA0 = -1.5; PA1=2", "predeployment_calib_equation": "y=thermistor output"}
    assert row.asDict() == dict.fromkeys(row.asDict()) | given
    assert len(row) == 14


def test_flat_export_has_a_row_for_each_level(spark, folder):
    flat = archive.flat_measurement_export_job(spark, folder)
    got = flat.select("platform_number", "cycle_number", "direction", "pres").collect()
    cycles = [(1, "A"), (1, "A"), (2, "A"), (5, "D")]
    assert sorted(map(tuple, got)) == sorted(("1000001", cycle, way, pres) for cycle, way in cycles for pres in (1.0, 2.0))
    assert flat.where("juld is not null or temp is not null or psal_adjusted is not null").count() == 0


def test_summary_counts_files_and_rows(spark, folder):
    got = ingest.ingest_summary_job(spark, folder).collect()
    assert sorted(map(tuple, got)) == [("meta", "loaded", 1, 1), ("prof", "failed", 1, 0), ("prof", "loaded", 1, 2 + 6), ("prof", "skipped", 1, 0)]


def test_new_files_bring_columns(spark, folder):
    got = ingest.evolve_schema_job(spark, folder).orderBy("position").collect()
    assert list(map(tuple, got)) == [
        (1, "platform_number", "string", False), (2, "cycle_number", "int", False),
        (3, "data_centre", "string", True), (4, "direction", "string", True), (5, "format_version", "string", True)]


def test_empty_columns_are_dropped_and_keys_kept(spark):
    path = tempfile.mkdtemp(prefix="archive-jobs-")
    table = spark.createDataFrame([("", 1, None, None, 0.5), ("", 2, "", float("nan"), None)],
                                  "platform_number string, cycle_number int, note string, x double, y double")
    table.write.parquet(f"{path}/profiles.parquet")
    (row,) = tables.drop_empty_columns_job(spark, path).collect()
    assert (row["table_name"], row["dropped_columns"], row["column_count"]) == ("profiles", ["note", "x"], 3)
    assert spark.read.parquet(row["path"]).columns == ["platform_number", "cycle_number", "y"]
