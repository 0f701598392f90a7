"""Inventory and inspection of the landed tables."""

from __future__ import annotations

import tempfile

from conftest import data_dir

from thalassa.plans import archive, tables
from thalassa.sources import archive as ar
from thalassa.sources import catalog as cat


def listed(spark, folder):
    return [(r["table_name"], r["table_type"]) for r in tables.list_tables_job(spark, folder).orderBy("position").collect()]


def test_each_data_set_lists_its_own_tables(spark):
    every = [(n, "BASE TABLE") for n in cat.DATASET_TABLES] + [("training_data", "VIEW")]
    assert listed(spark, data_dir("sf0.001")) == sorted(every)
    small = tempfile.mkdtemp(prefix="tables-test-")
    spark.range(3).write.parquet(f"{small}/meta.parquet")
    assert listed(spark, small) == [("meta", "BASE TABLE")]
    assert listed(spark, data_dir("sf0.001")) == sorted(every)


def test_preview_returns_some_rows_of_the_table(spark):
    some = tables.preview_job(spark, data_dir("sf0.001"), 7)
    assert some.count() == 7 and some.columns == cat.read_table(spark, data_dir("sf0.001"), "measurements").columns


def test_decoding_some_variables_gives_the_same_headers(spark):
    """Jobs that need headers leave the levels undecoded."""
    folder = data_dir("sf0.001")
    whole = archive.decoded_archive(spark, folder, kinds=archive.PROFILE_KINDS)
    expected = sorted(map(str, archive.rec.record_headers(whole).collect()))
    assert sorted(map(str, archive.record_headers_job(spark, folder).collect())) == expected
    some = archive.decoded_archive(spark, folder, kinds=archive.PROFILE_KINDS, variables=["juld"])
    names = {v["name"] for r in ar.readable(some).select("variables").collect() for v in r["variables"]}
    assert names == {"JULD"}
    assert some.where("reason is not null").count() == whole.where("reason is not null").count()
