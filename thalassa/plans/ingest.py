"""Loading the archive into the keyed float tables.

A load takes the archive listing, the ledger and the current tables:

1. candidates: files directly in a kind folder named ``*.nc``;
2. ``skipped`` when the base name is in the ledger, else decoded; a file
   that is not complete NetCDF classic is ``failed`` and goes to the errors
   table, the rest are ``loaded``;
3. headers of loaded files are merged into meta, profiles, tech and sprof
   by key, levels of prof and sprof files into measurements, trajectory
   records appended to rtraj - each merge overwriting only the columns a
   file carries (see :mod:`thalassa.operators.merge`), new columns added
   with inferred types;
4. the ledger gains each loaded file's base name after its rows are written.

Files apply in kind order, then ascending file name, then record, so one
batch of many files gives the same tables as those files one at a time.
The decoded files are written once and every table is derived from that
copy, which also cuts the lineage back to the raw bytes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thalassa.operators import merge as mg
from thalassa.operators import records as rec
from thalassa.operators.dedup import keep_latest, nans_to_nulls
from thalassa.plans.archive import ANY_ROOT, candidates
from thalassa.session import new_output_path, stored, use_utc
from thalassa.sources import archive as ar
from thalassa.sources import catalog as cat

HEADER_TABLE = {"meta": "meta", "prof": "profiles", "tech": "tech", "sprof": "sprof"}
LEVEL_KIND_RANK = {"prof": 0, "sprof": 1}
# File names sent to every task that reads the archive, at most; the bytes of
# more files than that are shuffled to their names instead.
BROADCAST_FILES = 1_000_000
# Profiles, as 64-bit hashes, that are sent to every task that reads levels, at most.
BROADCAST_PROFILES = 4_000_000
# Files moved at once, and paths held for it.
MOVING_THREADS = 16
MOVING_PATHS = 10_000
STATUS_SCHEMA = "path string, kind string, filename string, status string, header_rows bigint, level_rows bigint"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def split_by_ledger(cands: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(seen, unseen) candidates by exact base-name match with the ledger.

    The ledger is first cut down to the names of candidates.  Where these are
    few, as in a batch of new files, that is a scan without a shuffle or sort.
    """
    names = ledger.select("filename").join(cands.select("filename"), "filename", "left_semi").distinct()
    return cands.join(names, "filename", "left_semi"), cands.join(names, "filename", "left_anti")


def with_contents(files: DataFrame, listing: DataFrame) -> DataFrame:
    """``files`` (``path, kind, filename``) with their bytes from the listing.

    Names go to where the bytes are read, so no join shuffles file contents.
    """
    files = stored(files.select("path", "kind", "filename"), "files")
    if files.count() <= BROADCAST_FILES:
        files = F.broadcast(files)
    return listing.select("path", "content").join(files, "path")


def _distinct_record_keys() -> Column:
    """Distinct (platform, cycle) pairs over a profile file's records."""
    n = F.coalesce(ar.dim_size("N_PROF"), F.lit(1))
    plat, cyc = ar.var("platform_number"), ar.var("cycle_number")
    plat_v, cyc_v = rec.values_as(plat, "string"), rec.values_as(cyc, "double")
    plat_a, cyc_a = rec._along_record_flag(plat), rec._along_record_flag(cyc)
    pairs = F.transform(rec._indices(n), lambda i: F.struct(
        rec.header_value(plat_v, plat_a, i).alias("p"), rec.header_value(cyc_v, cyc_a, i).alias("c")))
    return F.size(F.array_distinct(pairs))


def file_statuses(seen: DataFrame, decoded: DataFrame) -> DataFrame:
    """One row per candidate: status and the rows it gives its tables."""
    skipped = seen.select("path", "kind", "filename", F.lit("skipped").alias("status"),
                          F.lit(0).cast("bigint").alias("header_rows"), F.lit(0).cast("bigint").alias("level_rows"))
    is_prof = F.col("kind").isin("prof", "sprof")
    n_prof = F.coalesce(ar.dim_size("N_PROF"), F.lit(1))
    n_lev = F.coalesce(ar.dim_size("N_LEVELS"), F.lit(0))
    n_meas = F.coalesce(ar.dim_size("N_MEASUREMENT"), F.lit(1))
    loaded = F.col("reason").isNull()
    header = (F.when(~loaded, 0)
              .when(is_prof, _distinct_record_keys())
              .when(F.col("kind") == "rtraj", n_meas)
              .otherwise(1))
    level = F.when(loaded & is_prof, n_prof * n_lev).otherwise(0)
    attempted = decoded.select(
        "path", "kind", "filename",
        F.when(loaded, "loaded").otherwise("failed").alias("status"),
        header.cast("bigint").alias("header_rows"),
        level.cast("bigint").alias("level_rows"))
    return skipped.unionByName(attempted)


def errors(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("path", "kind", "filename", "reason", "error")


def loaded_names(decoded: DataFrame) -> DataFrame:
    return ar.readable(decoded).select("filename").distinct()


def new_entries(ledger: DataFrame, decoded: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """Ledger entries for the loaded files that it does not name yet."""
    return loaded_names(decoded).join(ledger.select("filename"), "filename", "left_anti").select(
        "filename", F.lit(processed_at).cast("timestamp").alias("processed_at"))


def ledger_after(ledger: DataFrame, decoded: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """Earlier entries unchanged plus one per newly loaded base name."""
    return ledger.select("filename", "processed_at").unionByName(new_entries(ledger, decoded, processed_at))


# --------------------------------------------------------------- headers


def fitted_headers(decoded: DataFrame) -> dict:
    """Header columns of every kind of table file, and the calibration keys under ``calibration``."""
    return rec.fit_header_columns_by_kind(decoded, list(HEADER_TABLE)) | {"calibration": rec.fit_calibration_keys(decoded)}


def header_updates(decoded: DataFrame, kind: str, raw: list[tuple[str, str]] | None = None,
                   keys: list[str] | None = None) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Header rows of a kind's loaded files, derived columns applied, with the
    names of the columns each file carries, and their column schema.

    ``raw`` and ``keys`` are the fitted header columns and calibration keys;
    they are fitted here when not given."""
    if raw is None:
        raw = rec.fit_header_columns(decoded, [kind])
    if keys is None:
        keys = rec.fit_calibration_keys(decoded) if kind == "meta" else []
    rows = rec.header_rows(decoded, raw, kinds=[kind], present_col=mg.PRESENT)
    return rec.derive_header_columns(rows, raw, mg.PRESENT, keys), rec.derived_schema(raw, keys)


def evolved_schema(table: DataFrame, decoded: DataFrame, kind: str) -> list[tuple[str, str]]:
    """The table's columns after a load of ``kind`` files."""
    _, incoming = header_updates(decoded, kind)
    return mg.evolved_columns(table.schema, incoming)


def only_chosen(rows: DataFrame, chosen: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """The rows of ``chosen`` records (``path``, keys, ``file_date_update``), to be
    applied from the oldest file to the newest; all rows if none are given."""
    if chosen is None:
        return rows
    dates = chosen.select("path", *keys, "file_date_update")
    return rows.join(dates, ["path", *keys]).withColumn("filename", F.concat_ws(" ", "file_date_update", "filename"))


def upsert_headers(table: DataFrame, decoded: DataFrame, kind: str, processed_at: dt.datetime | None = None,
                   fitted: dict | None = None, chosen: DataFrame | None = None) -> DataFrame:
    """Merge the headers of loaded ``kind`` files into ``table`` by key, all or
    those of ``chosen`` records."""
    name = HEADER_TABLE[kind]
    keys = cat.KEYS[name]
    fitted = fitted or {}
    updates, incoming = header_updates(decoded, kind, fitted.get(kind), fitted.get("calibration"))
    updates = only_chosen(updates, chosen, keys)
    columns = mg.evolved_columns(table.schema, incoming)
    start = keep_latest(table, keys, version=cat.VERSION_COLUMN[name], observed="juld")
    merged = mg.merge(mg.base_rows(start, columns), mg.update_rows(updates, columns), keys, columns)
    if "last_updated" in merged.columns and processed_at is not None:
        merged = merged.withColumn("last_updated", F.coalesce("last_updated", F.lit(processed_at).cast("timestamp")))
    return merged


def upsert_levels(measurements: DataFrame, decoded: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Merge the levels of loaded prof and sprof files into measurements, all or
    those of ``chosen`` records."""
    keys = cat.KEYS["measurements"]
    levels = rec.explode_levels(decoded, kinds=list(LEVEL_KIND_RANK), present_col=mg.PRESENT)
    levels = only_chosen(levels, chosen, cat.KEYS["profiles"])
    columns = mg.evolved_columns(measurements.schema, rec.LEVEL_KEY_COLUMNS + [("n_levels", "bigint")]
                                 + rec.LEVEL_COLUMNS)
    rank = F.when(F.col("kind") == "sprof", LEVEL_KIND_RANK["sprof"]).otherwise(LEVEL_KIND_RANK["prof"])
    return mg.merge_onto_collapsed(measurements, mg.update_rows(levels, columns, kind_rank=rank), keys, columns)


def _profile_hash() -> Column:
    return F.xxhash64(*(F.col(name).cast(kind) for name, kind in rec.LEVEL_KEY_COLUMNS))


def profile_marks(decoded: DataFrame) -> DataFrame | None:
    """A hash per profile of which the decoded files hold levels, or None if these are too many to broadcast."""
    records = rec.header_rows(decoded, rec.LEVEL_KEY_COLUMNS, kinds=list(LEVEL_KIND_RANK))
    marks = stored(records.select(_profile_hash().alias("mark")).distinct(), "profile_marks")
    return F.broadcast(marks) if marks.count() <= BROADCAST_PROFILES else None


def of_profiles(levels: DataFrame, marks: DataFrame, how: str = "left_semi") -> DataFrame:
    """The levels of marked profiles, or all others with ``left_anti``.

    Two profiles may share a hash, so some levels of unmarked ones can be among the first.
    """
    return levels.join(marks, _profile_hash() == F.col("mark"), how)


def upsert_some_levels(measurements: DataFrame, decoded: DataFrame, marks: DataFrame | None,
                       chosen: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """:func:`upsert_levels` for a table with one row per key, in two parts.

    The first has the merged levels of the marked profiles.  The second has all other
    levels, which stay as they are and need no shuffle.
    """
    if marks is None:
        merged = upsert_levels(measurements, decoded, chosen)
        return merged, merged.limit(0)
    merged = upsert_levels(of_profiles(measurements, marks), decoded, chosen)
    columns = [(f.name, f.dataType.simpleString()) for f in merged.schema.fields]
    return merged, nans_to_nulls(mg.conform(of_profiles(measurements, marks, "left_anti"), columns))


def trajectory_rows(decoded: DataFrame, rtraj: DataFrame) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Trajectory records of loaded rtraj files, typed as the evolved table."""
    raw = rec.fit_header_columns(decoded, ["rtraj"], order="position")
    columns = mg.evolved_columns(rtraj.schema, raw, sort_new=False)
    rows = rec.header_rows(decoded, raw, kinds=["rtraj"])
    return mg.conform(rows, columns), columns


def append_trajectory(rtraj: DataFrame, decoded: DataFrame) -> DataFrame:
    """Every existing row plus every record of the loaded rtraj files."""
    new, columns = trajectory_rows(decoded, rtraj)
    return mg.conform(rtraj, columns).unionByName(new)


# ------------------------------------------------------------------ load


class ArchiveLoad:
    """One load of an archive listing against a ledger and current tables."""

    def __init__(self, spark: SparkSession, listing: DataFrame, ledger: DataFrame,
                 tables: dict[str, DataFrame], workdir: str, root: str | None = ANY_ROOT,
                 processed_at: dt.datetime | None = None, kinds: Sequence[str] = ar.KINDS,
                 retried: DataFrame | None = None):
        """``retried`` is the errors table of an earlier load: only its files are
        loaded, and those no longer in the listing stay in the errors table."""
        use_utc(spark)
        self.spark = spark
        self.tables = tables
        self.ledger = ledger
        self.workdir = workdir
        self.processed_at = processed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        cands = candidates(listing, root).where(F.col("kind").isin(list(kinds)))
        self.missing = None
        if retried is not None:
            self.missing = retried.join(cands.select("path"), "path", "left_anti")
            cands = cands.join(retried.select("path"), "path", "left_semi")
        self.seen, unseen = split_by_ledger(cands, ledger)
        # Decode once; everything else reads this copy.
        decoded_path = f"{workdir}/_decoded"
        ar.decode_files(with_contents(unseen, listing)).write.mode("overwrite").parquet(decoded_path)
        self.decoded = spark.read.parquet(decoded_path)
        self._fitted = None

    def statuses(self) -> DataFrame:
        return file_statuses(self.seen, self.decoded)

    def errors(self) -> DataFrame:
        found = errors(self.decoded)
        return found if self.missing is None else found.unionByName(self.missing)

    def fitted(self) -> dict:
        """Header columns of every kind and the calibration keys, fitted once."""
        if self._fitted is None:
            self._fitted = fitted_headers(self.decoded)
        return self._fitted

    def headers(self, kind: str) -> DataFrame:
        return upsert_headers(self.tables[HEADER_TABLE[kind]], self.decoded, kind, self.processed_at,
                              self.fitted())

    def measurements(self) -> DataFrame:
        if self.missing is not None:  # the earlier load left one row per key
            merged, others = upsert_some_levels(self.tables["measurements"], self.decoded, profile_marks(self.decoded))
            return merged.unionByName(others)
        return upsert_levels(self.tables["measurements"], self.decoded)

    def rtraj(self) -> DataFrame:
        return append_trajectory(self.tables["rtraj"], self.decoded)

    def ledger_after(self) -> DataFrame:
        return ledger_after(self.ledger, self.decoded, self.processed_at)

    def write_all(self) -> dict[str, str]:
        """Write every table to a new snapshot folder, errors beside them, and
        the ledger last; returns the written paths."""
        self.fitted()
        outputs = {name: (lambda k=kind: self.headers(k)) for kind, name in HEADER_TABLE.items()}
        outputs.update({"measurements": self.measurements, "rtraj": self.rtraj, "errors": self.errors,
                        "_status": self.statuses})
        # The table writes are independent Spark jobs; submitting them
        # together keeps the cluster busy while small tables finish.
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            written = dict(zip(outputs, pool.map(lambda n: self._write(outputs[n](), n), outputs)))
        paths = {("status" if n == "_status" else n): p for n, p in written.items()}
        paths["processedfiles"] = self._write(self.ledger_after(), "processedfiles")
        return paths

    def _write(self, df: DataFrame, name: str) -> str:
        path = f"{self.workdir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return path


def move_files(spark: SparkSession, paths: Iterable[str], processed_root: str) -> int:
    """Move archive files into ``<processed_root>/processed_<kind>_files``.

    Only paths that exist are moved (a stored listing names no real files);
    returns the number moved.  This touches file metadata only, through the
    Hadoop file system, one rename per file.
    """
    # Every step towards a class or object of the JVM is a round trip, so what the files of a folder share is kept.
    as_path, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    systems, made = {}, set()

    def move(path: str) -> bool:
        source, (folder, name) = as_path(path), path.rsplit("/", 1)
        if folder not in systems:
            systems[folder] = source.getFileSystem(conf)
        system = systems[folder]
        if not system.exists(source):
            return False
        target = f"{processed_root.rstrip('/')}/processed_{folder.rsplit('/', 1)[-1]}"
        if target not in made:
            system.mkdirs(as_path(target))
            made.add(target)
        return system.rename(source, as_path(f"{target}/{name}"))

    moved, waiting = 0, iter(paths)
    with ThreadPoolExecutor(max_workers=MOVING_THREADS) as pool:
        while some := list(islice(waiting, MOVING_PATHS)):
            moved += sum(pool.map(move, some))
    return moved


def move_processed(spark: SparkSession, statuses: DataFrame, processed_root: str) -> int:
    """Move the loaded and skipped files of a finished load; failed ones stay for a retry."""
    done = statuses.where(F.col("status").isin("loaded", "skipped")).select("path")
    return move_files(spark, (row["path"] for row in done.toLocalIterator()), processed_root)


def load_archive_folder(spark: SparkSession, archive_root: str, tables_dir: str, out_dir: str,
                        processed_root: str | None = None) -> dict[str, str]:
    """Load a real archive folder: list it with the ``binaryFile`` source,
    merge the unseen files into the tables of ``tables_dir``, write the new
    tables, errors and ledger under ``out_dir``, then move the loaded and
    skipped files under ``processed_root`` (failed files stay for a retry).

    The paths to move stream to the driver a partition at a time; each move
    is one file-system rename.
    """
    use_utc(spark)
    tables = {t: cat.table_or_empty(spark, tables_dir, t) for t in LOAD_TABLES}
    ledger = cat.table_or_empty(spark, tables_dir, "processedfiles")
    load = ArchiveLoad(spark, ar.read_archive(spark, archive_root), ledger, tables, out_dir)
    paths = load.write_all()
    if processed_root:
        move_processed(spark, spark.read.parquet(paths["status"]), processed_root)
    return paths


def retry_failed(spark: SparkSession, listing: DataFrame, snapshot: str, out_dir: str) -> DataFrame:
    """Try the files in the errors table of an earlier load again.

    ``snapshot`` is the folder that load wrote.  Files that load now are merged
    into its tables and recorded in its ledger, under ``out_dir``, and only the
    others are left in the errors table there.  Returns per retried file
    ``path, kind, filename``, its ``first_reason``, its ``status`` now and the
    ``reason`` why it still fails.
    """
    use_utc(spark)
    earlier = spark.read.parquet(f"{snapshot}/errors")
    tables = {t: spark.read.parquet(f"{snapshot}/{t}") for t in LOAD_TABLES}
    ledger = spark.read.parquet(f"{snapshot}/processedfiles")
    paths = ArchiveLoad(spark, listing, ledger, tables, out_dir, retried=earlier).write_all()
    still = spark.read.parquet(paths["errors"]).select("path", "reason")
    return earlier.withColumnRenamed("reason", "first_reason").join(still, "path", "left").select(
        "path", "kind", "filename", "first_reason",
        F.when(F.col("reason").isNull(), "loaded").otherwise("failed").alias("status"), "reason")


# ------------------------------------------------------------------ jobs

LOAD_TABLES = ["meta", "profiles", "sprof", "tech", "measurements", "rtraj"]


def _load(spark: SparkSession, data_dir: str, name: str, kinds: Sequence[str] = ar.KINDS) -> ArchiveLoad:
    use_utc(spark)
    tables = {t: cat.table_or_empty(spark, data_dir, t) for t in LOAD_TABLES}
    listing = cat.read_table(spark, data_dir, "nc_files")
    ledger = cat.table_or_empty(spark, data_dir, "processedfiles")
    return ArchiveLoad(spark, listing, ledger, tables, new_output_path(spark, name), kinds=kinds)


def ingest_archive_once_job(spark: SparkSession, data_dir: str, processed_root: str | None = None) -> DataFrame:
    """Load every unseen archive file once, write all tables, the errors
    table and the ledger, and report each candidate's outcome.

    With ``processed_root``, loaded and skipped files that exist under their
    listed paths are then moved there."""
    statuses = spark.read.parquet(_load(spark, data_dir, "ingest").write_all()["status"])
    if processed_root:
        move_processed(spark, statuses, processed_root)
    return statuses


def ingest_summary(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy("kind", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum(F.col("header_rows") + F.col("level_rows")).cast("bigint").alias("row_count"))


def ingest_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and rows per kind and outcome of a load over the whole archive."""
    return ingest_summary(_load(spark, data_dir, "ingest_summary").statuses())


def ingest_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after a load: earlier entries plus every loaded file."""
    load = _load(spark, data_dir, "ingest_ledger")
    paths = load.write_all()
    return spark.read.parquet(paths["processedfiles"])


def evolve_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema of profiles after the unseen prof files are loaded."""
    load = _load(spark, data_dir, "evolve_schema", ["prof"])
    table = load.tables["profiles"]
    existing = {f.name for f in table.schema.fields}
    cols = evolved_schema(table, load.decoded, "prof")
    rows = [(i, c, t, c not in existing) for i, (c, t) in enumerate(cols, start=1)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, is_new boolean")


def _upsert_job(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    load = _load(spark, data_dir, f"upsert_{HEADER_TABLE[kind]}", [kind])
    path = load._write(load.headers(kind), HEADER_TABLE[kind])
    return spark.read.parquet(path)


def upsert_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles merged with the headers of unseen prof files."""
    return _upsert_job(spark, data_dir, "prof")


def upsert_sprof_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sprof merged with the headers of unseen sprof files."""
    return _upsert_job(spark, data_dir, "sprof")


def upsert_tech_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tech merged with the records of unseen tech files."""
    return _upsert_job(spark, data_dir, "tech")


def upsert_meta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meta merged with unseen meta files, coefficients widened to columns."""
    return _upsert_job(spark, data_dir, "meta")


def upsert_measurements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements merged with the levels of unseen prof and sprof files."""
    load = _load(spark, data_dir, "upsert_measurements", list(LEVEL_KIND_RANK))
    return spark.read.parquet(load._write(load.measurements(), "measurements"))


def append_trajectory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rtraj with the records of unseen rtraj files appended."""
    load = _load(spark, data_dir, "append_trajectory", ["rtraj"])
    return spark.read.parquet(load._write(load.rtraj(), "rtraj"))


def ingest_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The errors table that a load writes: files it could not read, and why."""
    return spark.read.parquet(_load(spark, data_dir, "ingest").write_all()["errors"])
