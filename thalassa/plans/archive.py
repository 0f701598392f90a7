"""Jobs over the incoming archive: listing, decoding, catalogs and file rows.

Each job takes the data set folder; the archive listing is its ``nc_files``
table (the shape of Spark's ``binaryFile`` source) and the ingest ledger its
``processedfiles`` table.  ``root`` restricts candidates to one archive root;
by default any folder named ``<kind>_files`` is a kind folder.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thalassa.functions.time import juld_to_timestamp
from thalassa.operators import records as rec
from thalassa.operators.dedup import keep_last_in_file
from thalassa.operators.quality import all_missing
from thalassa.session import new_output_path, use_utc
from thalassa.sources import archive as ar
from thalassa.sources.catalog import read_table
from thalassa.sources.sinks import write_csv

ANY_ROOT = None
PROFILE_KINDS = ["prof", "sprof"]


def _pattern(root: str | None) -> str:
    if root is None:
        return r"^.*/(" + "|".join(ar.KINDS) + r")_files/([^/]*\.nc)\z"
    return ar.candidate_pattern(root)


def candidates(listing: DataFrame, root: str | None = ANY_ROOT, with_content: bool = False) -> DataFrame:
    """Candidate files of the listing, with kind and base name."""
    pat = _pattern(root)
    cols = [F.col("path"), F.regexp_extract("path", pat, 1).alias("kind"),
            F.regexp_extract("path", pat, 2).alias("filename")]
    if with_content:
        cols += [F.col("length"), F.col("modification_time"), F.col("content")]
    return listing.where(F.col("path").rlike(pat)).select(*cols)


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "nc_files")


def decoded_archive(spark: SparkSession, data_dir: str, root: str | None = ANY_ROOT,
                    kinds: Sequence[str] = ar.KINDS, variables: Collection[str] | None = None) -> DataFrame:
    """Every candidate file of the given kinds decoded, with all variables or those named."""
    files = candidates(_listing(spark, data_dir), root, with_content=True)
    return ar.decode_files(files.where(F.col("kind").isin(list(kinds))), variables)


def _names(*columns: Sequence[tuple[str, str]]) -> set[str]:
    return {name for some in columns for name, _ in some}


def scan_nc_folders_job(spark: SparkSession, data_dir: str, root: str | None = ANY_ROOT) -> DataFrame:
    """Candidate NetCDF files of the five kind folders with kind and base name."""
    return candidates(_listing(spark, data_dir), root)


def unseen_files_job(spark: SparkSession, data_dir: str, root: str | None = ANY_ROOT) -> DataFrame:
    """Candidates whose base name the ingest ledger has not recorded."""
    ledger = read_table(spark, data_dir, "processedfiles")
    return ar.unseen_files(candidates(_listing(spark, data_dir), root), ledger).select("path", "kind", "filename")


def decode_nc_job(spark: SparkSession, data_dir: str, root: str | None = ANY_ROOT) -> DataFrame:
    """Long table of typed variable values, with one error row per unreadable file."""
    return ar.decode_nc_rows(decoded_archive(spark, data_dir, root))


def archive_catalog_job(spark: SparkSession, data_dir: str, root: str | None = ANY_ROOT) -> DataFrame:
    """Structure of every readable file's variables."""
    return ar.archive_catalog(decoded_archive(spark, data_dir, root))


def archive_dimensions_job(spark: SparkSession, data_dir: str, root: str | None = ANY_ROOT) -> DataFrame:
    """Named dimensions of every readable file."""
    return ar.archive_dimensions(decoded_archive(spark, data_dir, root, variables=()))


def archive_global_attributes_job(spark: SparkSession, data_dir: str, root: str | None = ANY_ROOT) -> DataFrame:
    """Global attributes of every readable file."""
    return ar.archive_global_attributes(decoded_archive(spark, data_dir, root, variables=()))


def quarantine_bad_files_job(spark: SparkSession, data_dir: str, root: str | None = ANY_ROOT) -> DataFrame:
    """Unseen candidates that are not NetCDF classic, with the reason, written
    to an errors table kept apart from the loaded tables."""
    ledger = read_table(spark, data_dir, "processedfiles")
    files = ar.unseen_files(candidates(_listing(spark, data_dir), root, with_content=True), ledger)
    bad = ar.quarantine(ar.decode_files(files, variables=()))
    out = new_output_path(spark, "errors")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _record_headers(spark: SparkSession, data_dir: str, root: str | None) -> DataFrame:
    return rec.record_headers(decoded_archive(spark, data_dir, root, PROFILE_KINDS, _names(rec.RECORD_COLUMNS)))


def _file_scalars(spark: SparkSession, data_dir: str, root: str | None) -> DataFrame:
    return rec.file_scalars(decoded_archive(spark, data_dir, root, ["meta"], _names(rec.META_SCALAR_COLUMNS)))


def record_headers_job(spark: SparkSession, data_dir: str, root: str | None = ANY_ROOT) -> DataFrame:
    """One cleaned header row per profile record of prof and sprof files."""
    return _record_headers(spark, data_dir, root)


def keep_last_in_file_job(spark: SparkSession, data_dir: str, root: str | None = ANY_ROOT) -> DataFrame:
    """Per profile file, the last header record of each float and cycle."""
    return keep_last_in_file(_record_headers(spark, data_dir, root))


def sampling_summary_job(spark: SparkSession, data_dir: str, root: str | None = ANY_ROOT) -> DataFrame:
    """Short label of each profile record's vertical sampling scheme."""
    return rec.sampling_summaries(_record_headers(spark, data_dir, root))


def file_scalars_job(spark: SparkSession, data_dir: str, root: str | None = ANY_ROOT) -> DataFrame:
    """Header row of each meta file."""
    return _file_scalars(spark, data_dir, root)


def parse_calibration_job(spark: SparkSession, data_dir: str, root: str | None = ANY_ROOT) -> DataFrame:
    """Named calibration coefficients of each meta file."""
    return rec.calibration_coefficients(_file_scalars(spark, data_dir, root))


def equation_type_job(spark: SparkSession, data_dir: str, root: str | None = ANY_ROOT) -> DataFrame:
    """Class of each meta file's calibration equation."""
    return rec.equation_types(_file_scalars(spark, data_dir, root))


def widen_calibration_job(spark: SparkSession, data_dir: str, root: str | None = ANY_ROOT) -> DataFrame:
    """Meta header rows with one double column per calibration coefficient,
    replacing the coefficient text; the equation text becomes its class."""
    decoded = decoded_archive(spark, data_dir, root, ["meta"], _names(rec.META_SCALAR_COLUMNS))
    keys = rec.fit_calibration_keys(decoded)
    columns = rec.META_SCALAR_COLUMNS
    rows = rec.header_rows(decoded, columns, kinds=["meta"], present_col="__present")
    wide = rec.derive_header_columns(rows, columns, "__present", keys)
    return wide.drop("kind", "filename", "record_idx", "__present")


def explode_levels_job(spark: SparkSession, data_dir: str, root: str | None = ANY_ROOT) -> DataFrame:
    """One row per depth level of every profile record of prof and sprof files."""
    names = _names(rec.LEVEL_KEY_COLUMNS, rec.LEVEL_COLUMNS)
    levels = rec.explode_levels(decoded_archive(spark, data_dir, root, PROFILE_KINDS, names))
    return levels.drop("kind", "filename")


FLAT_RECORD_COLUMNS = [("platform_number", "string"), ("cycle_number", "int"), ("direction", "string"),
                       ("juld", "double"), ("latitude", "double"), ("longitude", "double")]
FLAT_LEVEL_COLUMNS = ["pres", "temp", "psal", "pres_adjusted", "temp_adjusted", "psal_adjusted"]


def flat_measurements(decoded: DataFrame) -> DataFrame:
    """One measurement row per (file, record, level) with its header values;
    rows with pressure, temperature and salinity all missing are dropped."""
    levels = rec.explode_levels(decoded, record_columns=FLAT_RECORD_COLUMNS)
    flat = levels.where(~all_missing(["pres", "temp", "psal"]))
    return flat.select(
        "platform_number", "cycle_number", "direction",
        juld_to_timestamp("juld").alias("juld"),
        "latitude", "longitude", *FLAT_LEVEL_COLUMNS,
    )


def flat_measurement_export_job(spark: SparkSession, data_dir: str, root: str | None = ANY_ROOT) -> DataFrame:
    """Flatten prof and sprof files into measurement rows and write them as
    one CSV dataset with a header; returns the rows read back from Parquet."""
    names = _names(FLAT_RECORD_COLUMNS, rec.LEVEL_COLUMNS)
    flat = flat_measurements(decoded_archive(spark, data_dir, root, PROFILE_KINDS, names))
    out = new_output_path(spark, "flat_measurements")
    flat.write.mode("overwrite").parquet(f"{out}/parquet")
    stored = spark.read.parquet(f"{out}/parquet")
    write_csv(stored, f"{out}/csv")
    return stored


# ------------------------------------- the same results as DuckDB SQL

SCAN_NC_FOLDERS_SQL = """
SELECT path,
       regexp_extract(path, '/(meta|prof|tech|sprof|rtraj)_files/([^/]*\\.nc)$', 1) AS kind,
       regexp_extract(path, '/(meta|prof|tech|sprof|rtraj)_files/([^/]*\\.nc)$', 2) AS filename
FROM nc_files
WHERE regexp_matches(path, '/(meta|prof|tech|sprof|rtraj)_files/[^/]*\\.nc$')
"""

UNSEEN_FILES_SQL = """
WITH c AS (
  SELECT path,
         regexp_extract(path, '/(meta|prof|tech|sprof|rtraj)_files/([^/]*\\.nc)$', 1) AS kind,
         regexp_extract(path, '/(meta|prof|tech|sprof|rtraj)_files/([^/]*\\.nc)$', 2) AS filename
  FROM nc_files WHERE regexp_matches(path, '/(meta|prof|tech|sprof|rtraj)_files/[^/]*\\.nc$')
)
SELECT * FROM c WHERE filename NOT IN (SELECT filename FROM processedfiles WHERE filename IS NOT NULL)
"""
