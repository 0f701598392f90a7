"""Tests for impossible readings, spikes and offsets between floats."""

from __future__ import annotations

import math

import pytest

from thalassa.plans import sensors

LEVELS = "platform_number string, cycle_number int, latitude double, longitude double, pres double, temp double, psal double"


def failed(spark, temps, cycle=1):
    """``(pres, value, test)`` of the temperatures that fail, each reading given twice and from below upwards."""
    rows = [("1", cycle, pres, temp, None) for pres, temp in reversed(temps * 2)]
    df = spark.createDataFrame(rows, "platform_number string, cycle_number int, pres double, temp double, psal double")
    return sorted(tuple(r)[3:] for r in sensors.failed_readings(df).collect())


def test_spikes_have_neighbours_within_range(spark):
    # The fill value is out of range, so 10 and 9 are neighbours and neither is a spike.
    assert failed(spark, [(10.0, 10.0), (20.0, 99999.0), (30.0, 9.0), (40.0, 8.0)]) == [(20.0, 99999.0, "range")]
    assert failed(spark, [(10.0, 10.0), (20.0, 16.5), (30.0, 10.0)]) == [(20.0, 16.5, "spike")]
    assert failed(spark, [(10.0, 10.0), (20.0, 16.0), (30.0, 10.0)]) == []
    assert failed(spark, [(490.0, 4.0), (500.0, 6.5), (510.0, 4.0)]) == [(500.0, 6.5, "spike")]
    assert failed(spark, [(490.0, 4.0), (499.0, 6.5), (510.0, 4.0)]) == []


def test_bounds_pass_and_missing_values_take_no_part(spark):
    assert failed(spark, [(1.0, -2.5), (900.0, 40.0)]) == []
    assert failed(spark, [(1.0, -2.6)]) == [(1.0, -2.6, "range")]
    assert failed(spark, [(None, 99999.0), (math.nan, 99999.0), (1.0, None), (2.0, math.nan)]) == []
    assert failed(spark, [(10.0, 10.0), (15.0, None), (20.0, 17.0), (None, 17.0), (30.0, 10.0)]) == [(20.0, 17.0, "spike")]


def test_crossovers(spark):
    def profile(name, cycle, latitude, longitude, temp, psal):
        return [(name, cycle, latitude, longitude, pres, None if temp is None else temp + shift, psal + shift)
                for pres, shift in ((1400.0, -1.0), (1600.0, 1.0))]

    rows = [
        *profile("1", 1, 0.0, 179.0, 4.0, 35.0),
        *profile("1", 2, 0.0, 179.5, None, 35.5),
        *profile("2", 1, 0.0, -179.0, 3.0, 34.0),     # two and one and a half degrees away
        *profile("2", 2, 0.0, 100.0, 3.0, 34.0),      # far away
        *profile("3", 1, 89.0, 0.0, 1.0, 34.0),
        *profile("4", 1, 89.0, 180.0, None, 34.5),    # on the other side of the pole
        *profile("5", 1, math.nan, 0.0, 1.0, 34.0),
        ("6", 1, 0.0, 179.0, 1400.0, 4.0, 35.0),      # no reading below 1400 dbar
    ]
    got = {(r[0], r[1]): tuple(r)[2:] for r in sensors.crossovers(spark.createDataFrame(rows, LEVELS)).collect()}
    degree = math.radians(1) * 6371.0
    assert set(got) == {("1", "2"), ("3", "4")}
    assert got["1", "2"] == pytest.approx((2, 1.5 * degree, 1.25, 1.0))
    assert got["3", "4"][:3] == pytest.approx((1, 2 * degree, -0.5)) and got["3", "4"][3] is None
