"""Merging decoded profile files into a profiles table: only the columns a
file carries are overwritten, new keys are inserted, NULL keys are skipped."""

from __future__ import annotations

import numpy as np
from test_netcdf import write_classic

from thalassa.plans import ingest
from thalassa.sources import archive as ar


def chars(text: str, width: int):
    return [bytes([c]) for c in text.encode().ljust(width, b" ")]


def prof_file(cycles, direction, with_centre: bool):
    n = len(cycles)
    variables = [
        ("FORMAT_VERSION", [], 2, np.array(b"3", dtype="S1"), {}),
        ("PLATFORM_NUMBER", ["N_PROF", "STRING8"], 2, np.array([chars("1000001", 8)] * n, dtype="S1"), {}),
        ("CYCLE_NUMBER", ["N_PROF"], 4, cycles, {"_FillValue": [99999]}),
        ("DIRECTION", ["N_PROF"], 2, np.array([direction.encode()] * n, dtype="S1"), {}),
        ("PRES", ["N_PROF", "N_LEVELS"], 5, [[1.0, 2.0]] * n, {"_FillValue": [99999.0]}),
    ]
    if with_centre:
        variables.append(("DATA_CENTRE", ["N_PROF", "STRING2"], 2, np.array([chars("KM", 2)] * n, dtype="S1"), {}))
    return write_classic([("N_PROF", n), ("N_LEVELS", 2), ("STRING8", 8), ("STRING2", 2)], variables)


def test_partial_column_upsert_from_files(spark):
    existing = spark.createDataFrame(
        [("1000001", 1, "D", "XX", "PRES TEMP", "20200101000000")],
        "platform_number string, cycle_number int, direction string, data_centre string, "
        "station_parameters string, date_update string")
    # Made-up archive files: A updates cycle 1 without a data centre; B adds
    # cycle 2 and carries a record whose cycle is the fill value.
    files = spark.createDataFrame([
        ("file:/a/prof_files/A.nc", "prof", "A.nc", bytearray(prof_file([1], "A", with_centre=False))),
        ("file:/a/prof_files/B.nc", "prof", "B.nc", bytearray(prof_file([2, 99999], "A", with_centre=True))),
    ], "path string, kind string, filename string, content binary")
    decoded = ar.decode_files(files)
    merged = ingest.upsert_headers(existing, decoded, "prof")
    assert merged.columns[:6] == existing.columns
    assert merged.columns[6:] == ["format_version"]
    rows = {r["cycle_number"]: r.asDict() for r in merged.collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["direction"] == "A"
    assert rows[1]["data_centre"] == "XX"
    assert rows[1]["station_parameters"] == "PRES TEMP"
    assert rows[1]["date_update"] == "20200101000000"
    assert rows[1]["format_version"] == "3"
    assert rows[2]["data_centre"] == "KM"
    assert rows[2]["station_parameters"] is None


def meta_file(platform: str, coefficients: str, equation: str):
    return write_classic(
        [("N_PARAM", 2), ("STRING8", 8), ("STRING32", 32), ("DATE_TIME", 14)],
        [
            ("PLATFORM_NUMBER", ["STRING8"], 2, np.array(chars(platform, 8), dtype="S1"), {}),
            ("DATE_UPDATE", ["DATE_TIME"], 2, np.array(chars("20250101000000", 14), dtype="S1"), {}),
            ("PREDEPLOYMENT_CALIB_COEFFICIENT", ["N_PARAM", "STRING32"], 2,
             np.array([chars(coefficients, 32), chars("TA9 = 1", 32)], dtype="S1"), {}),
            ("PREDEPLOYMENT_CALIB_EQUATION", ["N_PARAM", "STRING32"], 2,
             np.array([chars(equation, 32), chars("", 32)], dtype="S1"), {}),
        ])


def test_meta_upsert_widens_coefficients(spark):
    existing = spark.createDataFrame(
        [("2000001", None, 0.5, 0.7, "20200101000000", "not specified")],
        "platform_number string, last_updated timestamp, calib_pa0 double, calib_ta0 double, "
        "date_update string, calibration_equation_type string")
    # Made-up meta files: one updates a known float, one adds a new float.
    files = spark.createDataFrame([
        ("file:/a/meta_files/2000001_meta.nc", "meta", "2000001_meta.nc",
         bytearray(meta_file("2000001", "PA0 = -1.5; PA1=2", "y=thermistor output"))),
        ("file:/a/meta_files/2000002_meta.nc", "meta", "2000002_meta.nc",
         bytearray(meta_file("2000002", "TB1=3e-1", "none"))),
    ], "path string, kind string, filename string, content binary")
    merged = ingest.upsert_headers(existing, ar.decode_files(files), "meta")
    rows = {r["platform_number"]: r.asDict() for r in merged.collect()}
    one, two = rows["2000001"], rows["2000002"]
    assert (one["calib_pa0"], one["calib_pa1"], one["calib_ta0"]) == (-1.5, 2.0, 0.7)
    assert one["calibration_equation_type"] == "Custom or Unknown Formula"
    assert one["date_update"] == "20250101000000"
    assert (two["calib_tb1"], two["calib_pa0"]) == (0.3, None)
    assert "predeployment_calib_coefficient" not in merged.columns
    assert "calib_ta9" not in merged.columns
