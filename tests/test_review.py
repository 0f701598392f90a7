"""Quality flags, tracks, trusted levels and vector upkeep on small built tables."""

from __future__ import annotations

import datetime as dt
import math

from thalassa.plans import review
from thalassa.sources import sinks


def test_qc_summary_decodes_flags_and_counts_every_row(spark):
    rows = [("1", "1", "1 ", None), ("1", "\\x31", " ", "9"), ("1", "4", "1", None), ("2", None, "2", "3")]
    df = spark.createDataFrame(rows, "platform_number string, pres_qc string, temp_qc string, psal_qc string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in review.qc_summary(df).collect()}
    assert got == {
        ("1", "pres"): (2, 0, 0, 1, 0, 0, 0),
        ("1", "temp"): (2, 0, 0, 0, 1, 0, 0),
        ("1", "psal"): (0, 0, 0, 0, 0, 2, 1),
        ("2", "pres"): (0, 0, 0, 0, 0, 1, 0),
        ("2", "temp"): (0, 1, 0, 0, 0, 0, 0),
        ("2", "psal"): (0, 0, 1, 0, 0, 0, 0),
    }


def test_tracks_take_the_short_way_and_skip_unusable_profiles(spark):
    rows = [("1", 1, 100.0, 0.0, 179.5), ("1", 2, 101.0, math.nan, 10.0), ("1", 3, 102.0, 0.0, -179.5),
            ("1", 4, 102.0, 0.0, -179.5), ("1", 5, None, 0.0, 0.0), ("2", 1, 5.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "platform_number string, cycle_number int, juld double, latitude double, longitude double")
    got = {(r["platform_number"], r["cycle_number"]): r for r in review.tracks(df).collect()}
    assert sorted(got) == [("1", 1), ("1", 3), ("1", 4), ("2", 1)]
    one_degree = math.radians(1) * 6371.0
    assert got["1", 1]["distance_km"] is None and got["1", 1]["speed_km_day"] is None
    assert abs(got["1", 3]["distance_km"] - one_degree) < 1e-6
    assert got["1", 3]["elapsed_days"] == 2 and abs(got["1", 3]["speed_km_day"] - one_degree / 2) < 1e-6
    assert got["1", 4]["position_no"] == 3 and got["1", 4]["speed_km_day"] is None


def test_trusted_levels(spark):
    headers = spark.createDataFrame(
        [("1", 1, "D ", 100.0, 5.0, math.nan), ("1", 2, "R", None, None, 1.0)],
        "platform_number string, cycle_number int, data_mode string, juld double, latitude double, longitude double")
    columns = ("platform_number string, cycle_number int, n_levels bigint, pres double, pres_adjusted double, pres_qc string, "
               "temp double, temp_adjusted double, temp_qc string, psal double, psal_adjusted double, psal_qc string")
    rows = [
        ("1", 1, 0, 10.0, None, "1", 4.0, None, "1", 35.0, None, "1"),        # loses to the adjusted row
        ("1", 1, 0, 11.0, 11.5, "1", 4.0, 4.5, "\\x32", 99999.0, 35.0, "1"),  # no stored salinity
        ("1", 1, 1, 20.0, 20.5, "4", 4.0, None, "1", 35.0, None, "1"),        # bad pressure
        ("1", 2, 0, 10.0, 10.5, "1", 4.0, 9.0, "1", 35.0, None, "3"),         # real-time mode: stored values
        ("9", 1, 0, 10.0, None, "1", 4.0, None, "1", 35.0, None, "1"),        # no profile
    ]
    got = {tuple(r[:3]): (r["data_mode"], r["latitude"], r["longitude"], r["pres"], r["temp"], r["psal"])
           for r in review.trusted_levels(headers, spark.createDataFrame(rows, columns)).collect()}
    assert got == {("1", 1, 0): ("D", 5.0, None, 11.5, 4.5, None), ("1", 2, 0): ("R", None, 1.0, 10.0, 4.0, None)}


def test_vector_upkeep(spark):
    profiles = spark.createDataFrame([("1", 1), ("1", 1), ("1", 2), ("1", 3)], "platform_number string, cycle_number int")
    vectors = spark.createDataFrame(
        [(1, "1", 1, "v1", [1.0]), (2, "1", 1, "v2", [1.0]), (3, "1", 1, "v2", [1.0]), (4, "1", 2, "v1", [1.0]),
         (5, "1", 3, "v2", None), (6, "7", 1, "v2", [1.0])],
        "vector_id bigint, platform_number string, cycle_number int, model_version string, embedding array<double>")
    got = {tuple(r[:2]): tuple(r[2:]) for r in review.vector_upkeep(profiles, vectors).collect()}
    assert got == {("1", 1): ("keep", 3, 2), ("1", 2): ("embed", None, 1), ("1", 3): ("embed", None, 1), ("7", 1): ("remove", None, 1)}


def test_climatology_interpolates_each_profile_first(spark):
    june, july = (dt.datetime(2020, month, 5) for month in (6, 7))
    rows = [
        # Two readings at 5 dbar count as their mean; temperature is unknown at 15.
        ("1", 1, june, -0.5, 180.0, 5.0, 10.0, 30.0), ("1", 1, june, -0.5, 180.0, 5.0, 12.0, 30.0),
        ("1", 1, june, -0.5, 180.0, 15.0, None, 31.0), ("1", 1, june, -0.5, 180.0, 25.0, 7.0, 31.0),
        ("1", 2, june, -5.0, -176.0, 10.0, 20.0, None),     # same cell, a reading right at 10 dbar
        ("2", 1, july, 3.0, 2.0, 99.0, 5.0, 33.0),          # never around a standard pressure
        ("2", 2, None, 3.0, 2.0, 10.0, 5.0, 33.0),
    ]
    levels = spark.createDataFrame(rows, "platform_number string, cycle_number int, observed_at timestamp, latitude double, "
                                         "longitude double, pres double, temp double, psal double")
    got = [tuple(r) for r in review.climatology(levels).collect()]
    assert got == [(-5, -180, 6, 10, 15.0, 2, 30.5, 1)]


def test_csv_keeps_blanks_around_values(spark, tmp_path):
    sinks.write_csv(spark.createDataFrame([(" a ", "b")], "x string, y string"), str(tmp_path / "out"), single_file=True)
    lines = [line for part in (tmp_path / "out").glob("part-*") for line in part.read_text().splitlines()]
    assert lines == ["x,y", " a ,b"]
