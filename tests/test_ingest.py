"""Loading the archive: batch load, streaming in several batches, restarts."""

from __future__ import annotations

import os
import tempfile
import threading

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from thalassa.plans import ingest
from thalassa.sources import catalog as cat


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_second_load_over_updated_ledger_loads_nothing(spark):
    folder = data_dir("sf0.001")
    scratch = tempfile.mkdtemp(prefix="ingest-test-")
    tables = cat.dataset_tables(spark, folder, ingest.LOAD_TABLES)
    listing = cat.read_table(spark, folder, "nc_files")
    first = ingest.ArchiveLoad(spark, listing, cat.read_table(spark, folder, "processedfiles"), tables,
                               os.path.join(scratch, "a"))
    paths = first.write_all()
    statuses = {r["status"] for r in first.statuses().collect()}
    assert "loaded" in statuses
    again = ingest.ArchiveLoad(spark, listing, spark.read.parquet(paths["processedfiles"]), tables,
                               os.path.join(scratch, "b"))
    assert "loaded" not in {r["status"] for r in again.statuses().collect()}
    ledger = spark.read.parquet(paths["processedfiles"])
    assert ledger.count() == ledger.select("filename").distinct().count()


def test_merge_again_changes_nothing(spark):
    folder = data_dir("sf0.001")
    scratch = tempfile.mkdtemp(prefix="ingest-test-")
    tables = cat.dataset_tables(spark, folder, ingest.LOAD_TABLES)
    listing = cat.read_table(spark, folder, "nc_files")
    load = ingest.ArchiveLoad(spark, listing, cat.read_table(spark, folder, "processedfiles"), tables,
                              os.path.join(scratch, "a"))
    merged = load.headers("prof")
    again = ingest.upsert_headers(merged, load.decoded, "prof")
    assert _rows(again) == _rows(merged)
