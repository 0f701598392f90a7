"""Tests for the inventory of floats and for loaded files whose rows are gone."""

from __future__ import annotations

import datetime as dt
import math

from test_upsert_files import meta_file

from thalassa.plans import inventory

HEADER = "platform_number string, cycle_number int, date_update string, juld double"
LEVEL = "platform_number string, cycle_number int, n_levels bigint, pres double, temp double, psal double"


def tables(spark):
    nan = math.nan
    meta = [("1", "20200101000000", "\\x4142", " P ", None), ("1", "20190101000000", "old", "old", "old"), ("6", None, None, None, None)]
    return {
        "meta": spark.createDataFrame(meta, "platform_number string, date_update string, platform_type string, "
                                            "project_name string, pi_name string"),
        "profiles": spark.createDataFrame([
            ("1", 1, "20200101000000", 18262.0), ("1", 1, "20190101000000", 1.0),   # the older version has another time
            ("1", 4, None, 18263.0), ("2", 7, None, nan)], HEADER),
        "sprof": spark.createDataFrame([("1", 1, None, None), ("1", 1, None, 5.0)], HEADER),
        "tech": spark.createDataFrame([("3", 1, None, None), ("3", 2, None, None)], HEADER),
        "measurements": spark.createDataFrame([
            ("1", 1, 0, 5.0, nan, None), ("1", 1, 0, 6.0, nan, None), ("1", 1, 1, None, nan, None), ("1", 2, 0, None, 4.0, None),
            ("4", 1, 0, None, None, None)], LEVEL),
        "rtraj": spark.createDataFrame([("5", None, nan), ("5", None, nan), ("5", 1, nan)], "platform_number string, cycle_number int, juld double"),
    }


def test_inventory_counts_each_thing_once(spark):
    got = {r["platform_number"]: tuple(r)[1:] for r in inventory.float_inventory(tables(spark)).collect()}
    first, last = dt.datetime(2000, 1, 1), dt.datetime(2000, 1, 2)
    nothing = (None, None, None)
    assert got == {
        "1": (True, "AB", "P", None, 2, 2, first, last, 1, 0, 2, 0),
        "2": (False, *nothing, 1, 0, None, None, 0, 0, 0, 0),
        "3": (False, *nothing, 0, 0, None, None, 0, 2, 0, 0),
        "4": (False, *nothing, 0, 0, None, None, 0, 0, 0, 0),
        "5": (False, *nothing, 0, 0, None, None, 0, 0, 0, 2),
        "6": (True, *nothing, 0, 0, None, None, 0, 0, 0, 0),
    }


def test_repair_releases_only_files_whose_rows_are_gone(spark, tmp_path):
    header = spark.createDataFrame([("1000001", 1), ("1000001", 2)], "platform_number string, cycle_number int")
    held = {
        "meta": header.select("platform_number"),
        "profiles": header,
        "sprof": header.where("cycle_number = 1"),
        "tech": header,
        "measurements": header.where("cycle_number = 1"),
    }
    kept = ["1000001_meta.nc", "1000001_tech.nc", "R1000001_001.nc", "SD1000001_001.nc", "1000002_Rtraj.nc", "r1000002_001.nc", "x.nc"]
    lost = {
        "D1000001_002.nc": ("prof", "levels", False),
        "SR1000001_002.nc": ("sprof", "both", False),
        "R1000002_99999999999.nc": ("prof", "both", False),
        "1000002_meta.nc": ("meta", "header", True),
        "1000003_meta.nc": ("meta", "header", False),   # the copy in the archive is broken
        "1000002_tech.nc": ("tech", "header", False),   # the archive has the name under another kind
    }
    ledger = spark.createDataFrame([(name, None) for name in [*kept, *lost]], "filename string, processed_at timestamp")
    whole = meta_file("1000002", "PA0 = 1", "x")
    files = [("meta", "1000002_meta.nc", whole), ("meta", "1000003_meta.nc", whole[:50]), ("meta", "1000002_tech.nc", whole)]
    listing = spark.createDataFrame(
        [(f"file:/a/{kind}_files/{name}", None, len(content), bytearray(content)) for kind, name, content in files],
        "path string, modification_time timestamp, length bigint, content binary")
    path = str(tmp_path / "ledger")
    got = {r["filename"]: tuple(r)[1:] for r in inventory.repair_ledger(ledger, held, listing, path).collect()}
    assert got == lost
    assert sorted(r["filename"] for r in spark.read.parquet(path).collect()) == sorted(kept)
