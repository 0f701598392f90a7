"""Loading a real archive folder read with the binaryFile source."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from conftest import data_dir
from test_upsert_files import prof_file

from thalassa.plans import ingest
from thalassa.sources import archive
from thalassa.sources import catalog as cat


def test_folder_load_moves_loaded_and_skipped_files(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    prof = os.path.join(root, "incoming", "prof_files")
    os.makedirs(os.path.join(prof, "old"))
    # Made-up archive: two readable files, one truncated file, one file the
    # ledger already holds, a nested copy and a file with another suffix.
    files = {
        "R7777777_001.nc": prof_file([1], "A", True),
        "R7777777_002.nc": prof_file([2], "D", False),
        "R7777777_003.nc": prof_file([3], "A", True)[:-40],
        "R7777777_004.nc": prof_file([4], "A", True),
        "R7777777_007.nc": b"",
        "R7777777_005.NC": prof_file([5], "A", True),
        os.path.join("old", "R7777777_006.nc"): prof_file([6], "A", True),
    }
    for name, content in files.items():
        with open(os.path.join(prof, name), "wb") as f:
            f.write(content)
    tables_dir = os.path.join(root, "tables")
    os.makedirs(tables_dir)
    src = data_dir("sf0.001")
    for name in ingest.LOAD_TABLES:
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), os.path.join(tables_dir, f"{name}.parquet"))
    ledger = pq.read_table(f"{src}/processedfiles.parquet")
    extra = pa.table({"filename": ["R7777777_004.nc"], "processed_at": pa.array([None], ledger.schema.field("processed_at").type)})
    pq.write_table(pa.concat_tables([ledger, extra.cast(ledger.schema)]), os.path.join(tables_dir, "processedfiles.parquet"))

    processed = os.path.join(root, "processed")
    paths = ingest.load_archive_folder(spark, os.path.join(root, "incoming"), tables_dir,
                                       os.path.join(root, "out"), processed)
    status = {os.path.basename(r["path"]): r["status"] for r in spark.read.parquet(paths["status"]).collect()}
    assert status == {"R7777777_001.nc": "loaded", "R7777777_002.nc": "loaded",
                      "R7777777_003.nc": "failed", "R7777777_004.nc": "skipped", "R7777777_007.nc": "failed"}
    moved = sorted(os.listdir(os.path.join(processed, "processed_prof_files")))
    assert moved == ["R7777777_001.nc", "R7777777_002.nc", "R7777777_004.nc"]
    assert sorted(os.listdir(prof)) == ["R7777777_003.nc", "R7777777_005.NC", "R7777777_007.nc", "old"]
    profiles = {(r["platform_number"], r["cycle_number"]) for r in spark.read.parquet(paths["profiles"]).collect()}
    assert {("1000001", 1), ("1000001", 2)} <= profiles
    names = {r["filename"] for r in spark.read.parquet(paths["processedfiles"]).collect()}
    assert {"R7777777_001.nc", "R7777777_002.nc"} <= names and "R7777777_003.nc" not in names


def test_first_load_into_empty_tables(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    prof = os.path.join(root, "incoming", "prof_files")
    os.makedirs(prof)
    # Made-up archive file for the test.
    with open(os.path.join(prof, "R7777777_001.nc"), "wb") as f:
        f.write(prof_file([1, 2], "A", True))
    tables_dir = os.path.join(root, "tables")
    assert sorted(cat.create_tables(spark, tables_dir)) == sorted(cat.BASE_SCHEMAS)
    assert cat.create_tables(spark, tables_dir) == []
    paths = ingest.load_archive_folder(spark, os.path.join(root, "incoming"), tables_dir, os.path.join(root, "out"))
    profiles = spark.read.parquet(paths["profiles"])
    assert profiles.columns[:2] == ["platform_number", "cycle_number"]
    assert {"direction", "data_centre", "format_version"} <= set(profiles.columns)
    assert profiles.count() == 2
    assert spark.read.parquet(paths["measurements"]).count() == 4
    assert [r["filename"] for r in spark.read.parquet(paths["processedfiles"]).collect()] == ["R7777777_001.nc"]


def test_decoding_keeps_session_settings_and_splits_large_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    # Made-up files: more in one partition than are decoded at once.
    count = 2 * archive.DECODE_BATCH_FILES + 3
    rows = [(f"/a/prof_files/{i}.nc", "prof", f"{i}.nc", prof_file([i], "A", True)) for i in range(count)]
    files = spark.createDataFrame(rows, "path string, kind string, filename string, content binary").coalesce(1)
    decoded = archive.decode_files(files)
    assert sorted(r["path"] for r in decoded.where("reason is null").collect()) == sorted(r[0] for r in rows)
    assert spark.conf.get(setting) == before


def test_failed_files_load_once_whole_copies_arrive(spark):
    out = tempfile.mkdtemp(prefix="retry-")
    # Made-up listing: one good file, one cut short that arrives whole later, one that stays cut.
    whole = {f"/a/prof_files/R7777777_00{i}.nc": prof_file([i], "A", True) for i in (1, 2, 3)}
    cut = {path: content if path.endswith("1.nc") else content[:-40] for path, content in whole.items()}
    later = {**whole, "/a/prof_files/R7777777_003.nc": cut["/a/prof_files/R7777777_003.nc"]}

    def listing(files):
        rows = [(path, None, len(content), content) for path, content in files.items()]
        return spark.createDataFrame(rows, archive.LISTING_SCHEMA)

    def load(files, name):
        tables = {t: cat.table_or_empty(spark, f"{out}/none", t) for t in ingest.LOAD_TABLES}
        ledger = cat.table_or_empty(spark, f"{out}/none", "processedfiles")
        return ingest.ArchiveLoad(spark, listing(files), ledger, tables, f"{out}/{name}").write_all()

    def rows(path, *without):
        return sorted((tuple(r) for r in spark.read.parquet(path).drop(*without).collect()), key=str)

    load(cut, "first")
    found = {r["filename"]: (r["first_reason"], r["status"], r["reason"])
             for r in ingest.retry_failed(spark, listing(later), f"{out}/first", f"{out}/second").collect()}
    assert found == {"R7777777_002.nc": ("truncated", "loaded", None), "R7777777_003.nc": ("truncated", "failed", "truncated")}
    once = load(later, "once")
    for table in ("profiles", "measurements", "processedfiles", "errors"):
        assert rows(f"{out}/second/{table}", "processed_at") == rows(once[table], "processed_at"), table


def test_moving_a_file_takes_few_calls_to_the_jvm(spark, tmp_path, monkeypatch):
    folder = tmp_path / "incoming" / "prof_files"
    folder.mkdir(parents=True)
    names = [f"R7777777_{n:03d} [a].nc" for n in range(100)]
    for name in names:
        (folder / name).write_text(name)
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *args, **more: calls.append(args) or send(*args, **more))
    paths = [f"file:{folder}/{name}" for name in [*names, "missing.nc"]]
    assert ingest.move_files(spark, paths, str(tmp_path / "processed")) == len(names)
    assert {f.name: f.read_text() for f in (tmp_path / "processed" / "processed_prof_files").iterdir()
            if not f.name.endswith(".crc")} == {name: name for name in names}
    assert not list(folder.glob("*.nc"))
    assert len(calls) < 10 * len(names)


def test_a_retry_leaves_levels_of_other_profiles_where_they_are(spark, tmp_path):
    """Only profiles in the retried files go through the merge; the table is that of one load."""
    contents = {f"file:/a/prof_files/R7777777_00{n}.nc": bytes(prof_file([n], "A", True)) for n in (1, 2, 3)}  # made up

    def listing(cut):
        rows = [(path, None, len(c), bytearray(c[:-40] if path.endswith(cut) else c)) for path, c in contents.items()]
        return spark.createDataFrame(rows, archive.LISTING_SCHEMA)

    def load(name, cut, tables, ledger, retried=None):
        return ingest.ArchiveLoad(spark, listing(cut), ledger, tables, f"{tmp_path}/{name}", retried=retried)

    empty = {n: spark.createDataFrame([], cat.BASE_SCHEMAS[n]) for n in [*ingest.LOAD_TABLES, "processedfiles"]}
    first = load("first", "003.nc", empty, empty["processedfiles"]).write_all()
    tables = {name: spark.read.parquet(first[name]) for name in ingest.LOAD_TABLES}
    second = load("second", "none", tables, spark.read.parquet(first["processedfiles"]), spark.read.parquet(first["errors"]))
    levels = second.measurements()
    assert "LeftAnti" in levels._jdf.queryExecution().executedPlan().toString()
    whole = load("whole", "none", empty, empty["processedfiles"]).measurements()
    assert levels.columns == whole.columns
    assert sorted(map(str, levels.collect())) == sorted(map(str, whole.collect())) != []
