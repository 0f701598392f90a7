"""The training-set queries against a plain-Python restatement of their rules."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest
from conftest import data_dir

from thalassa.operators.dedup import keep_latest_observation
from thalassa.plans import training

LOOSE = {"", "0", "0.0", "n/a", "none", "nan", "not specified"}


def py_clean(v):
    """Hex-decode ``\\x..`` text, then strip whitespace and NULs."""
    if v is None:
        return None
    if v.startswith("\\x"):
        try:
            v = bytes.fromhex(v.replace("\\x", "")).decode("utf-8", "ignore")
        except ValueError:
            pass
    return v.strip().strip("\x00")


def nan_none(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def joined_rows(folder):
    p = pq.read_table(f"{folder}/profiles.parquet").to_pylist()
    m = pq.read_table(f"{folder}/meta.parquet").to_pylist()
    ms = pq.read_table(f"{folder}/measurements.parquet").to_pylist()
    meta_by = {}
    for r in m:
        meta_by.setdefault(r["platform_number"], []).append(r)
    lev_by = {}
    for r in ms:
        lev_by.setdefault((r["platform_number"], r["cycle_number"]), []).append(r)
    out = []
    empty_meta = {k: None for k in m[0]} if m else {}
    empty_lev = {k: None for k in ms[0]} if ms else {}
    for r in p:
        metas = meta_by.get(r["platform_number"], [empty_meta]) if r["platform_number"] is not None else [empty_meta]
        levs = lev_by.get((r["platform_number"], r["cycle_number"]), [empty_lev]) \
            if r["platform_number"] is not None and r["cycle_number"] is not None else [empty_lev]
        for mr in metas:
            for lr in levs:
                row = dict(r)
                for k, v in mr.items():
                    if k != "platform_number":
                        row[k + "_1" if k in r else k] = v
                for k, v in lr.items():
                    if k not in ("platform_number", "cycle_number"):
                        row[k] = v
                out.append({k: py_clean(v) if isinstance(v, str) else v for k, v in row.items()})
    return out


def asc_key(v):
    return (v is None, v if v is not None else 0)


def desc_key(v):
    return (v is None, -v if v is not None else 0)


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("data_set", FOLDERS)
def test_training_rows_brute_force(spark, data_set):
    folder = data_dir(data_set)
    if not os.path.isdir(folder):
        pytest.skip("missing data set")
    cols = training.TRAINING_ROW_COLUMNS
    groups = {}
    for r in joined_rows(folder):
        row = {c: nan_none(r.get(c)) for c in cols}
        groups.setdefault((row["platform_number"], row["cycle_number"], row["n_levels"]), []).append(row)
    rest = [c for c in cols if c not in ("platform_number", "cycle_number", "n_levels", "juld", "pres", "temp", "psal")]

    def key(row):
        return (desc_key(row["juld"]), asc_key(row["pres"]), asc_key(row["temp"]), asc_key(row["psal"]),
                *[asc_key(row[c]) for c in rest])

    want = sorted((tuple(min(rows, key=key)[c] for c in cols) for rows in groups.values()), key=str)
    got = sorted((tuple(nan_none(v) for v in r) for r in training.training_rows_job(spark, folder).collect()), key=str)
    assert got == want


@pytest.mark.parametrize("data_set", FOLDERS)
def test_column_validity_brute_force(spark, data_set):
    folder = data_dir(data_set)
    if not os.path.isdir(folder):
        pytest.skip("missing data set")
    rows = joined_rows(folder)
    got = {r["column_name"]: (r["valid_count"], r["total"]) for r in training.column_validity_job(spark, folder).collect()}
    for name, (valid, total) in got.items():
        assert total == len(rows)
        want = sum(1 for r in rows if r[name] is not None and r[name].strip().lower() not in LOOSE)
        assert valid == want, name


def test_one_hot_categories_sum_to_rows(spark):
    folder = data_dir("sf0.001")
    report = training.one_hot_categories_job(spark, folder).collect()
    n = training.training_rows_job(spark, folder).count()
    per = {}
    for r in report:
        per[r["source_column"]] = per.get(r["source_column"], 0) + r["row_count"]
        assert r["output_column"] == f"{r['source_column']}_{r['category']}"
    assert per and all(v == n for v in per.values())
    assert all(any(r["source_column"] == s and r["category"] == "nan" for r in report) for s in per)


def test_export_shape_and_indicator_groups(spark):
    folder = data_dir("sf0.001")
    table = training.training_table_job(spark, folder)
    groups = {}
    for c in table.columns:
        for src in ["direction", "data_mode", "platform_type", "calibration_equation_type", "sampling_scheme_summary"]:
            if c.startswith(src + "_"):
                groups.setdefault(src, []).append(c)
    assert groups
    from pyspark.sql import functions as F
    for cols in groups.values():
        total = sum((F.col(f"`{c}`") for c in cols), F.lit(0))
        assert table.where(total != 1).count() == 0
    assert table.count() == training.training_rows_job(spark, folder).count()


def test_cutting_tables_down_first_picks_the_same_rows(spark):
    """Against the choice among all joined rows, with ties, NaN and hex-encoded names that clean to one float."""
    profiles = spark.createDataFrame(
        [("f", 1, 2.0, "b"), ("f", 1, 2.0, "a"), ("f", 1, float("nan"), "0"), ("f", 2, None, "\\x41"), ("\\x66", 1, 3.0, "z"), ("g", 1, 1.0, "c")],
        "platform_number string, cycle_number int, juld double, direction string")
    meta = spark.createDataFrame([("f", "t2", 1), ("f", "t1", 2), ("\\x66", "t3", 3)], "platform_number string, platform_type string, juld int")
    levels = spark.createDataFrame(
        [("f", 1, 0, 5.0, None, "2"), ("f", 1, 0, 5.0, 1.0, "1"), ("f", 1, 0, 5.0, 1.0, "0"), ("f", 1, 1, float("nan"), 1.0, "1"),
         ("\\x66", 1, 0, 9.0, 9.0, "9"), ("f", 9, 0, 1.0, 1.0, "1")],
        "platform_number string, cycle_number int, n_levels long, pres double, temp double, pres_qc string")
    for some in (profiles, profiles.where("platform_number in ('f', 'g')")):
        for parts in ((some, meta, levels), (some, meta, None)):
            expected = keep_latest_observation(training.cleaned_join(*parts))
            got = training.latest_observations(*parts)
            assert got.columns == expected.columns
            assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_csv_export_is_compressed_and_whole(spark, tmp_path):
    """Text that every row repeats takes little space, and all values come back."""
    schema = "platform_number string, project_name string, temp double"
    rows = [(str(n), 'a "quoted", long name ' * 20, None if n % 7 == 0 else n / 4) for n in range(2000)]
    table = spark.createDataFrame(rows, schema)
    shape = training.export_training_table(table, str(tmp_path / "parquet"), str(tmp_path / "csv")).first()
    assert tuple(shape) == (2000, 3)
    assert sum(f.stat().st_size for f in (tmp_path / "csv").iterdir()) < 2000 * 20 * len('a "quoted", long name ') / 10
    back = spark.read.schema(schema).csv(str(tmp_path / "csv"), header=True, escape='"', ignoreTrailingWhiteSpace=False)
    assert sorted(map(str, back.collect())) == sorted(map(str, table.collect()))


def test_training_table_leaves_compressed_csv(spark, tmp_path):
    """The CSV beside the returned Parquet table has its rows, in gzip files."""
    header = "platform_number string, cycle_number int, direction string"
    profiles = spark.createDataFrame([("f", n, "A") for n in range(50)], header)
    meta = spark.createDataFrame([("f", "APEX")], "platform_number string, platform_type string")
    for name, table in (("profiles", profiles), ("meta", meta)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    table = training.training_table_job(spark, str(tmp_path))
    folder = os.path.dirname(os.path.dirname(table.inputFiles()[0])) + "/csv"
    files = [name for name in os.listdir(folder.removeprefix("file://")) if name.startswith("part-")]
    assert files and all(name.endswith(".csv.gz") for name in files)
    assert spark.read.csv(folder, header=True).count() == table.count() == 50


def test_long_notes_take_little_space_in_the_export(spark, tmp_path):
    """Notes too long for a dictionary, repeated by every level of a float, are stored about once."""
    levels = spark.range(40_000, numPartitions=1).selectExpr("cast(id div 100 as string) as platform_number", "id as n_levels")
    # Made-up notes of 12,800 characters that share no text.
    notes = "array_join(transform(sequence(1, 200), i -> sha2(concat(platform_number, '-', i), 256)), '') as deployment_notes"
    table = levels.selectExpr("*", notes)
    training.export_training_table(table, str(tmp_path / "parquet"), str(tmp_path / "csv"))
    assert sum(f.stat().st_size for f in (tmp_path / "parquet").iterdir()) < 3 * 400 * 12_800
    assert spark.read.parquet(str(tmp_path / "parquet")).exceptAll(table).isEmpty()
