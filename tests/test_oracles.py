"""Queries whose result SQL can state exactly, compared with DuckDB at sf0.01."""

from __future__ import annotations

import os

import pytest
from conftest import data_dir

from oracle import duckdb_rows, normalized, spark_rows
from thalassa.plans import archive, explore, sensors, tables, training

CASES = {
    "scan_nc_folders": (archive.scan_nc_folders_job, archive.SCAN_NC_FOLDERS_SQL),
    "unseen_files": (archive.unseen_files_job, archive.UNSEEN_FILES_SQL),
    "recent_files": (tables.recent_files_job, tables.RECENT_FILES_SQL),
    "union_by_name": (tables.union_by_name_job, tables.UNION_BY_NAME_SQL),
    "drop_all_missing": (tables.drop_all_missing_job, tables.DROP_ALL_MISSING_SQL),
    "count_stale_duplicates": (tables.count_stale_duplicates_job, tables.COUNT_STALE_DUPLICATES_SQL),
    "key_violations": (tables.key_violations_job, tables.KEY_VIOLATIONS_SQL),
    "orphan_rows": (tables.orphan_rows_job, tables.ORPHAN_ROWS_SQL),
    "decode_time": (tables.decode_time_job, tables.DECODE_TIME_SQL),
    "cascade_delete": (tables.cascade_delete_job, tables.CASCADE_DELETE_SQL),
    "numbered_dump": (tables.numbered_dump_job, tables.NUMBERED_DUMP_SQL),
    "compare_parameters": (explore.compare_parameters_job, explore.COMPARE_PARAMETERS_SQL),
    "nearest_floats": (explore.nearest_floats_job, explore.NEAREST_FLOATS_SQL),
    "depth_time_grid": (explore.depth_time_grid_job, explore.DEPTH_TIME_GRID_SQL),
    "join_profile_meta": (training.join_profile_meta_job, training.JOIN_PROFILE_META_SQL),
    "join_measurements": (training.join_measurements_job, training.JOIN_MEASUREMENTS_SQL),
    "training_view": (training.training_view_job, training.TRAINING_VIEW_SQL),
    "keep_latest": (tables.keep_latest_job, tables.KEEP_LATEST_SQL),
    "time_features": (tables.time_features_job, tables.TIME_FEATURES_SQL),
    "table_row_counts": (tables.table_row_counts_job, tables.TABLE_ROW_COUNTS_SQL),
    "list_columns": (tables.list_columns_job, tables.LIST_COLUMNS_SQL),
    "null_like_counts": (tables.null_like_counts_job, tables.NULL_LIKE_COUNTS_SQL),
    "clean_text": (tables.clean_text_job, tables.CLEAN_TEXT_SQL),
    "automatic_quality_control": (sensors.automatic_quality_control_job, sensors.FAILED_READINGS_SQL),
}


DATA_SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, data_set):
    folder = data_dir(data_set)
    if not os.path.isdir(folder):
        pytest.skip(f"no {data_set} data set")
    job, sql = CASES[name]
    got_cols, got = spark_rows(job(spark, folder))
    want_cols, want = duckdb_rows(folder, sql)
    assert got_cols == want_cols
    assert len(got) == len(want)
    assert normalized(got) == normalized(want)


STRICT = {"", "0", "0.0", "n/a", "N/A", "none", "None", "NONE", "nan", "NaN", "NAN"}


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_column_emptiness_brute_force(spark, data_set):
    import pyarrow.parquet as pq

    folder = data_dir(data_set)
    got = {(r["table_name"], r["column_name"]): r["is_empty"] for r in tables.column_emptiness_job(spark, folder).collect()}
    for name in ["meta", "profiles", "tech", "sprof", "measurements"]:
        t = pq.read_table(f"{folder}/{name}.parquet")
        for col in t.column_names:
            values = [v for v in t.column(col).to_pylist() if v is not None]
            want = t.num_rows > 0 and all(str(v).strip() in STRICT for v in values)
            assert got[(name, col)] == want, (name, col)
