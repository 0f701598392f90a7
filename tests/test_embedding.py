"""Vectors of summaries: equal waters, missing values, near neighbours, and a saved encoder."""

from __future__ import annotations

import datetime as dt

import numpy as np

from thalassa.plans import embedding

SUMMARY = ("platform_number string, cycle_number int, observed_at timestamp, latitude double, longitude double, "
           "level_count bigint, max_pres double, min_temp double, max_temp double")


def summaries(spark):
    rnd = np.random.default_rng(4)
    rows = []
    for i in range(300):
        latitude, longitude = float(rnd.uniform(-60, 60)), float(rnd.uniform(-180, 180))
        warmest = float(rnd.uniform(0, 30))
        rows.append((str(i), 1, dt.datetime(2020, 1 + i % 12, 5), latitude, longitude, 50 + i % 60, 1000.0 + i, warmest / 4, warmest))
    return [*rows, ("same", 9, *rows[0][2:]), ("none", 1, None, None, None, 0, None, None, None),
            ("fill", 1, None, None, None, 0, None, None, 99999.0)]


def vectors(df):
    return {r["platform_number"]: np.array(r["embedding"]) for r in df.collect()}


def test_vectors_describe_the_water(spark, tmp_path):
    rows = summaries(spark)
    table = spark.createDataFrame(rows, SUMMARY)
    got = vectors(embedding.embed_profiles(table, "made-up version", str(tmp_path)))
    assert len(got) == len(rows)
    assert all(len(v) == 32 and abs(np.linalg.norm(v) - 1) < 1e-4 for v in got.values())
    assert (got["0"] == got["same"]).all() and (got["none"] == got["fill"]).all()

    floats = [r for r in rows if r[0].isdigit()]
    matrix = np.stack([got[r[0]] for r in floats])
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -2)
    nearest = scores.argmax(axis=1)
    for column in (3, 8):
        values = np.array([r[column] for r in floats])
        apart = np.abs(values[:, None] - values)[np.triu_indices(len(values), 1)]
        assert np.median(np.abs(values - values[nearest])) <= np.median(apart) / 2

    # Later profiles get the same vectors from what was saved.
    encoder = embedding.WaterEncoder.load(spark, f"{tmp_path}/encoder")
    later = vectors(encoder.encode(table.where("platform_number in ('7', 'none')")))
    assert all((later[name] == got[name]).all() for name in ("7", "none"))
    store = spark.read.parquet(f"{tmp_path}/vectors")
    assert store.select("vector_id").distinct().count() == len(rows)
    assert [r[0] for r in store.select("model_version").distinct().collect()] == ["made-up version"]


def test_no_profiles(spark, tmp_path):
    assert embedding.embed_profiles(spark.createDataFrame([], SUMMARY), "v", str(tmp_path)).count() == 0
