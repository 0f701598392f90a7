"""Spatial search against brute force on built rows, including the date line and the poles."""

from __future__ import annotations

import datetime as dt
import math
import random

from thalassa.plans import explore


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))


def built_rows(seed=3):
    rnd = random.Random(seed)
    centres = [(0.0, 179.8), (0.0, -179.9), (89.5, 10.0), (-89.7, -120.0), (45.0, 0.0), (10.0, 60.0)]
    profiles, measurements = [], []
    for i in range(400):
        clat, clon = rnd.choice(centres)
        lat = max(-90.0, min(90.0, clat + rnd.uniform(-3, 3)))
        lon = ((clon + rnd.uniform(-3, 3) + 180.0) % 360.0) - 180.0
        plat = f"{1000000 + i % 37}"
        juld = 26000.0 + rnd.uniform(0, 30)
        if i % 50 == 0:
            lat = float("nan")
        profiles.append((plat, i, lat, lon, juld))
        for lev in range(3):
            measurements.append((plat, i, lev, 10.0 * lev, 5.0 + lev if i % 7 else float("nan"), 35.0))
    requests = [(j, clat, clon, 300.0, "temp", 3) for j, (clat, clon) in enumerate(centres)]
    requests.append((99, 0.0, 180.0, 5000.0, "pres", 50))
    return profiles, measurements, requests


def frames(spark):
    profiles, measurements, requests = built_rows()
    p = spark.createDataFrame(profiles, "platform_number string, cycle_number int, latitude double, longitude double, juld double")
    m = spark.createDataFrame(measurements, "platform_number string, cycle_number int, n_levels bigint, pres double, temp double, psal double")
    t0, t1 = dt.datetime(2021, 3, 1), dt.datetime(2021, 6, 1)
    r = spark.createDataFrame([(rid, lat, lon, rad, t0, t1, par, k) for rid, lat, lon, rad, par, k in requests],
                              "request_id bigint, latitude double, longitude double, radius_km double, "
                              "time_from timestamp, time_to timestamp, parameter string, k int")
    return p, m, r, profiles, measurements, requests


def test_observations_near_brute_force(spark):
    p, m, r, profiles, measurements, requests = frames(spark)
    got = sorted((x["request_id"], x["cycle_number"], x["n_levels"]) for x in explore.observations_near(r, p, m).collect())
    epoch = dt.datetime(1950, 1, 1)
    t0, t1 = dt.datetime(2021, 3, 1), dt.datetime(2021, 6, 1)
    levels = {}
    for row in measurements:
        levels.setdefault((row[0], row[1]), []).append(row)
    want = []
    for rid, qlat, qlon, rad, par, _ in requests:
        for plat, cyc, lat, lon, juld in profiles:
            if math.isnan(lat):
                continue
            when = epoch + dt.timedelta(microseconds=round(juld * 86400e6))
            if not (t0 <= when <= t1) or haversine(qlat, qlon, lat, lon) > rad:
                continue
            for lv in levels[(plat, cyc)]:
                value = {"pres": lv[3], "temp": lv[4], "psal": lv[5]}[par]
                if not math.isnan(value):
                    want.append((rid, cyc, lv[2]))
    assert got == sorted(want)
    assert got


def test_nearest_floats_brute_force(spark):
    p, _, r, profiles, _, requests = frames(spark)
    got = {}
    for x in explore.nearest_floats(r, p).collect():
        got.setdefault(x["request_id"], []).append((x["rank"], x["platform_number"], round(x["distance_km"], 6)))
    for rid, qlat, qlon, _, _, k in requests:
        best = {}
        for plat, _, lat, lon, _ in profiles:
            if math.isnan(lat):
                continue
            d = haversine(qlat, qlon, lat, lon)
            best[plat] = min(d, best.get(plat, float("inf")))
        ranked = sorted(best.items(), key=lambda kv: (kv[1], kv[0]))[:k]
        assert sorted(got[rid]) == [(i + 1, plat, round(d, 6)) for i, (plat, d) in enumerate(ranked)]
