"""Jobs over the landed tables: inventory, inspection, cleaning and checks."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thalassa.functions import text as tx
from thalassa.functions.time import day_of_year, juld_to_timestamp, month_of
from thalassa.operators import quality as q
from thalassa.operators.dedup import keep_latest, nan_to_null, stale_rows
from thalassa.operators.ordering import first_rows_numbered, number_rows
from thalassa.operators.reshape import union_by_name
from thalassa.plans.training import training_view_sql
from thalassa.session import new_output_path, use_utc
from thalassa.sources import catalog as cat

NUMBERED_DUMP_LIMIT = 50
RECENT_FILES_LIMIT = 50
PREVIEW_ROWS = 200
CATALOG_PREFIX = "ocean"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return cat.read_table(spark, data_dir, name)


def _tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    use_utc(spark)
    return cat.dataset_tables(spark, data_dir, names)


# ------------------------------------------------------------ inventory


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of every landed table."""
    return cat.table_row_counts(_tables(spark, data_dir, cat.LANDED_TABLES))


def list_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and type of each column of the landed tables; absent tables
    give no rows."""
    return cat.list_columns(spark, _tables(spark, data_dir, cat.LANDED_TABLES))


def catalog_database(data_dir: str) -> str:
    """The database in which a data set is registered; every data set has its own."""
    return f"{CATALOG_PREFIX}_{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def register_catalog(spark: SparkSession, data_dir: str, database: str) -> list[str]:
    """Register the data set's tables as external tables of ``database`` and
    define the training view over them.  Tables that the data set has no longer
    are dropped.  Dropping an external table only forgets its metadata; its
    files stay."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP VIEW IF EXISTS `{database}`.training_data")
    present = []
    for name in cat.DATASET_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        if not cat.table_exists(spark, data_dir, name):
            continue
        location = cat.table_path(data_dir, name).replace("'", "\\'")
        spark.sql(f"CREATE TABLE `{database}`.`{name}` USING parquet LOCATION '{location}'")
        present.append(name)
    if {"profiles", "meta", "measurements"} <= set(present):
        spark.sql(f"CREATE VIEW `{database}`.training_data AS {training_view_sql(f'`{database}`.')}")
    return present


def list_tables_job(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Tables and views of the data set's catalog in name order, with type."""
    use_utc(spark)
    database = database or catalog_database(data_dir)
    register_catalog(spark, data_dir, database)
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        kind = "VIEW" if t.tableType == "VIEW" else "BASE TABLE"
        rows.append((t.name, kind))
    rows.sort()
    out = [(i, n, k) for i, (n, k) in enumerate(rows, start=1)]
    return spark.createDataFrame(out, "position int, table_name string, table_type string")


def recent_files(ledger: DataFrame, n: int = RECENT_FILES_LIMIT) -> DataFrame:
    order = [F.col("processed_at").desc_nulls_first(), F.col("filename").asc_nulls_last()]
    top = first_rows_numbered(ledger.select("filename", "processed_at"), order, n, name="rank")
    return top.select(F.col("rank").cast("int").alias("rank"), "filename", "processed_at")


def recent_files_job(spark: SparkSession, data_dir: str, n: int = RECENT_FILES_LIMIT) -> DataFrame:
    """The newest ledger entries, newest first (NULL time first)."""
    return recent_files(_read(spark, data_dir, "processedfiles"), n)


def preview(df: DataFrame, n: int | None = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` rows of a table in no particular order; all when None."""
    return df if n is None else df.limit(n)


def preview_job(spark: SparkSession, data_dir: str, n: int | None = PREVIEW_ROWS) -> DataFrame:
    """A quick look at the measurements table."""
    return preview(_read(spark, data_dir, "measurements"), n)


# Key order of the numbered listing; other columns follow in table order.
DUMP_ORDER = ["platform_number", "cycle_number", "date_update", "juld", "latitude", "longitude", "direction",
              "data_mode", "sampling_scheme_summary", "data_centre", "station_parameters", "positioning_system"]


def numbered_dump(profiles: DataFrame, limit: int | None = NUMBERED_DUMP_LIMIT) -> DataFrame:
    """The first ``limit`` profiles in key order, numbered from 1."""
    first = [c for c in DUMP_ORDER if c in profiles.columns]
    rest = [c for c in profiles.columns if c not in first]
    order = [_q(c).asc_nulls_first() for c in first + rest]
    out = first_rows_numbered(profiles, order, limit, name="row_num")
    return out.select("row_num", *[_q(c) for c in profiles.columns])


def numbered_dump_job(spark: SparkSession, data_dir: str, limit: int | None = NUMBERED_DUMP_LIMIT) -> DataFrame:
    """Numbered listing of the first profiles in key order."""
    return numbered_dump(_read(spark, data_dir, "profiles"), limit)


def sort_profiles(profiles: DataFrame) -> DataFrame:
    """Every profile with its position in export order: float and cycle
    ascending, newest observation first, missing values (NaN too) last."""
    juld = nan_to_null(F.col("juld"), profiles.schema["juld"].dataType)
    order = [F.col("platform_number").asc_nulls_last(), F.col("cycle_number").asc_nulls_last(),
             juld.desc_nulls_last()]
    out = number_rows(profiles, order, name="position")
    first = ["platform_number", "cycle_number", "juld"]
    return out.select("position", *first, *[_q(c) for c in profiles.columns if c not in first])


def sort_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles numbered in the export's order."""
    return sort_profiles(_read(spark, data_dir, "profiles"))


def union_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core and biogeochemical profile headers in one table, aligned by name."""
    return union_by_name([_read(spark, data_dir, "profiles"), _read(spark, data_dir, "sprof")])


# --------------------------------------------------------------- cleaning


def map_strings(df: DataFrame, fn) -> DataFrame:
    return df.select(*[
        fn(_q(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else _q(f.name)
        for f in df.schema.fields
    ])


def clean_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with every text column stripped of whitespace, then NULs."""
    return map_strings(_read(spark, data_dir, "profiles"), tx.clean_text)


def decode_hex_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meta with hex-encoded byte text decoded and every text column cleaned."""
    return map_strings(_read(spark, data_dir, "meta"), tx.decode_hex_text)


def decode_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile's juld with its UTC timestamp."""
    p = _read(spark, data_dir, "profiles")
    return p.select("platform_number", "cycle_number", "juld", juld_to_timestamp("juld").alias("observed_at"))


def time_features(df: DataFrame, juld: str = "juld") -> DataFrame:
    ts = juld_to_timestamp(juld)
    return df.withColumn("observed_at", ts).withColumn("month", month_of("observed_at")).withColumn(
        "day_of_year", day_of_year("observed_at"))


def time_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation time, month and day of year of each profile."""
    p = _read(spark, data_dir, "profiles")
    return time_features(p).select("platform_number", "cycle_number", "observed_at", "month", "day_of_year")


def drop_all_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements with at least one of pressure, temperature, salinity."""
    return q.drop_all_missing(_read(spark, data_dir, "measurements"))


# ----------------------------------------------------------------- checks


def null_like_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, strict and loose null-like counts per text column of profiles and meta."""
    return q.null_like_counts(_tables(spark, data_dir, ["profiles", "meta"]))


def column_emptiness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each column of the keyed tables holds only missing values (all rows)."""
    return q.column_emptiness(_tables(spark, data_dir, cat.KEYED_TABLES))


EMPTINESS_SAMPLE_ROWS = 1000


def column_emptiness_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fast emptiness check on at most 1,000 rows per table."""
    return q.column_emptiness(_tables(spark, data_dir, cat.KEYED_TABLES), sample_rows=EMPTINESS_SAMPLE_ROWS)


def key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or partly NULL primary keys of the keyed tables."""
    return q.key_violations(_tables(spark, data_dir, cat.KEYED_TABLES), cat.KEYS)


def orphan_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and tech rows whose float has no meta row."""
    t = _tables(spark, data_dir, ["profiles", "tech", "meta"])
    return q.orphan_rows({"profiles": t["profiles"], "tech": t["tech"]}, t["meta"])


def count_stale_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [stale_rows(df, cat.KEYS[name]).select(F.lit(name).alias("table_name"), "stale_rows")
             for name, df in tables.items() if cat.VERSION_COLUMN.get(name)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_stale_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows keep_latest would delete per versioned table."""
    return count_stale_duplicates(_tables(spark, data_dir, ["meta", "profiles", "tech", "sprof"]))


def keep_latest_table(df: DataFrame, name: str) -> DataFrame:
    version = cat.VERSION_COLUMN[name]
    return keep_latest(df, cat.KEYS[name], version=version, observed="juld")


def keep_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles without stale versions, written to a new path and read back."""
    out = new_output_path(spark, "profiles_latest")
    keep_latest_table(_read(spark, data_dir, "profiles"), "profiles").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------ maintenance

CASCADE_FROM = ["meta", "profiles", "tech"]
CASCADE_TABLES = ["meta", "profiles", "tech", "sprof", "measurements", "rtraj"]


def cascade_delete(tables: dict[str, DataFrame], floats: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Remove the floats in ``floats`` (column ``platform_number``) from meta
    and, by cascade, from profiles and tech; other tables keep every row.

    With ``out_dir`` the three reduced tables are written there.  Returns
    rows before, deleted and after per table.
    """
    doomed = floats.select("platform_number").where(F.col("platform_number").isNotNull()).distinct()
    parts = []
    for name in CASCADE_TABLES:
        if name not in tables:
            continue
        df = tables[name]
        if name in CASCADE_FROM:
            if out_dir:
                df.join(doomed, "platform_number", "left_anti").write.mode("overwrite").parquet(f"{out_dir}/{name}")
            flagged = df.join(doomed.withColumn("__gone", F.lit(1)), "platform_number", "left")
            counts = flagged.agg(F.count(F.lit(1)).alias("b"), F.count("__gone").alias("g")).select(
                "b", (F.col("b") - F.col("g")).alias("a"))
        else:
            counts = df.agg(F.count(F.lit(1)).alias("b")).withColumn("a", F.col("b"))
        parts.append(counts.select(
            F.lit(name).alias("table_name"),
            F.col("b").cast("bigint").alias("rows_before"),
            (F.col("b") - F.col("a")).cast("bigint").alias("rows_deleted"),
            F.col("a").cast("bigint").alias("rows_after")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CASCADE_PLATFORM_TYPE = "TIDEPOLE"


def cascade_delete_job(spark: SparkSession, data_dir: str, platform_type: str = CASCADE_PLATFORM_TYPE) -> DataFrame:
    """Delete the floats of one platform type from meta, profiles and tech,
    writing the reduced tables to new paths."""
    tables = _tables(spark, data_dir, CASCADE_TABLES)
    floats = tables["meta"].where(F.col("platform_type") == F.lit(platform_type))
    out = new_output_path(spark, "cascade_delete")
    report = cascade_delete(tables, floats, out)
    stored = f"{out}/_report"
    report.write.mode("overwrite").parquet(stored)
    return spark.read.parquet(stored)


def optimize_table(df: DataFrame, name: str, out_path: str) -> tuple[str, list[str], int, int]:
    """Write the cleaned copy of one keyed table to ``out_path``.

    One aggregation pass finds the empty non-key columns and counts the
    rows; the copy keeps the latest version per key without those columns;
    the stale count is the rows the copy left out, read from the written
    files' footers.  Returns (table, empty columns, stale rows, rows after).
    """
    keys = cat.KEYS[name]
    flags = q.emptiness_flags(df, q.undecided_columns(df)).first()
    total = int(flags["__n"])
    empty = sorted(c for i, c in enumerate(df.columns) if total > 0 and flags[f"c{i}"] and c not in keys)
    latest = df
    if cat.VERSION_COLUMN.get(name) and cat.VERSION_COLUMN[name] in df.columns:
        latest = keep_latest(df, keys, version=cat.VERSION_COLUMN[name], observed="juld")
    latest.select(*[_q(c) for c in df.columns if c not in empty]).write.mode("overwrite").parquet(out_path)
    after = df.sparkSession.read.parquet(out_path).count()
    return name, empty, total - after, after


def optimize_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Report empty columns and stale rows of each keyed table and write its
    cleaned copy (empty non-key columns dropped, latest version per key)
    under ``out_dir``; the input tables are not touched.  The tables are
    processed concurrently, as independent Spark jobs."""
    spark = next(iter(tables.values())).sparkSession
    names = [n for n in cat.KEYED_TABLES if n in tables]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        rows = list(pool.map(lambda n: optimize_table(tables[n], n, f"{out_dir}/{n}"), names))
    return spark.createDataFrame(rows, "table_name string, empty_columns array<string>, stale_rows bigint, rows_after bigint")


def optimize_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance pass over the five keyed tables."""
    out = new_output_path(spark, "optimized")
    return optimize_tables(_tables(spark, data_dir, cat.KEYED_TABLES), out)


def drop_empty_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each keyed table without its empty non-key columns; reports
    the dropped columns and where each table was written."""
    out = new_output_path(spark, "without_empty_columns")
    rows = []
    for name, df in _tables(spark, data_dir, cat.KEYED_TABLES).items():
        empty = sorted(q.empty_columns(df, exclude=cat.KEYS[name]))
        path = f"{out}/{name}"
        df.select(*[_q(c) for c in df.columns if c not in empty]).write.mode("overwrite").parquet(path)
        rows.append((name, empty, len(df.columns) - len(empty), path))
    return spark.createDataFrame(rows, "table_name string, dropped_columns array<string>, column_count int, path string")


# ------------------------------------- the same results as DuckDB SQL
# Independent statements of what some of the jobs above return, over the
# data set's tables registered as views under their own names.

RECENT_FILES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY processed_at DESC NULLS FIRST, filename ASC) AS INTEGER) AS rank,
       filename, processed_at
FROM processedfiles
ORDER BY processed_at DESC NULLS FIRST, filename ASC
LIMIT 50
"""

UNION_BY_NAME_SQL = """
SELECT platform_number, cycle_number, direction, data_mode, juld, latitude, longitude, date_update,
       sampling_scheme_summary, data_centre, station_parameters, positioning_system,
       CAST(NULL AS VARCHAR) AS parameter_data_mode
FROM profiles
UNION ALL
SELECT platform_number, cycle_number, direction, data_mode, juld, latitude, longitude, date_update,
       sampling_scheme_summary, data_centre, station_parameters, positioning_system, parameter_data_mode
FROM sprof
"""

DROP_ALL_MISSING_SQL = """
SELECT * FROM measurements
WHERE NOT ((pres IS NULL OR isnan(pres)) AND (temp IS NULL OR isnan(temp)) AND (psal IS NULL OR isnan(psal)))
"""

COUNT_STALE_DUPLICATES_SQL = """
SELECT 'meta' AS table_name, CAST(count(*) - count(DISTINCT (platform_number,)) AS BIGINT) AS stale_rows FROM meta
UNION ALL SELECT 'profiles', CAST(count(*) - count(DISTINCT (platform_number, cycle_number)) AS BIGINT) FROM profiles
UNION ALL SELECT 'tech', CAST(count(*) - count(DISTINCT (platform_number, cycle_number)) AS BIGINT) FROM tech
UNION ALL SELECT 'sprof', CAST(count(*) - count(DISTINCT (platform_number, cycle_number)) AS BIGINT) FROM sprof
"""

KEY_VIOLATIONS_SQL = """
SELECT 'meta' AS table_name, platform_number, CAST(NULL AS INTEGER) AS cycle_number, CAST(NULL AS BIGINT) AS n_levels,
       CAST(count(*) AS BIGINT) AS row_count, platform_number IS NULL AS has_null
FROM meta GROUP BY platform_number HAVING count(*) > 1 OR platform_number IS NULL
UNION ALL
SELECT 'profiles', platform_number, cycle_number, NULL, count(*), platform_number IS NULL OR cycle_number IS NULL
FROM profiles GROUP BY platform_number, cycle_number
HAVING count(*) > 1 OR platform_number IS NULL OR cycle_number IS NULL
UNION ALL
SELECT 'tech', platform_number, cycle_number, NULL, count(*), platform_number IS NULL OR cycle_number IS NULL
FROM tech GROUP BY platform_number, cycle_number
HAVING count(*) > 1 OR platform_number IS NULL OR cycle_number IS NULL
UNION ALL
SELECT 'sprof', platform_number, cycle_number, NULL, count(*), platform_number IS NULL OR cycle_number IS NULL
FROM sprof GROUP BY platform_number, cycle_number
HAVING count(*) > 1 OR platform_number IS NULL OR cycle_number IS NULL
UNION ALL
SELECT 'measurements', platform_number, cycle_number, n_levels, count(*),
       platform_number IS NULL OR cycle_number IS NULL OR n_levels IS NULL
FROM measurements GROUP BY platform_number, cycle_number, n_levels
HAVING count(*) > 1 OR platform_number IS NULL OR cycle_number IS NULL OR n_levels IS NULL
"""

ORPHAN_ROWS_SQL = """
SELECT 'profiles' AS table_name, platform_number, cycle_number, CAST(count(*) AS BIGINT) AS row_count
FROM profiles p WHERE NOT EXISTS (SELECT 1 FROM meta m WHERE m.platform_number = p.platform_number)
GROUP BY platform_number, cycle_number
UNION ALL
SELECT 'tech', platform_number, cycle_number, count(*)
FROM tech t WHERE NOT EXISTS (SELECT 1 FROM meta m WHERE m.platform_number = t.platform_number)
GROUP BY platform_number, cycle_number
"""

DECODE_TIME_SQL = """
SELECT platform_number, cycle_number, juld,
       CASE WHEN juld IS NULL OR isnan(juld) OR isinf(juld) THEN NULL
            ELSE make_timestamp(CAST(round(juld * 86400000000.0) AS BIGINT) - 631152000000000) END AS observed_at
FROM profiles
"""

CASCADE_DELETE_SQL = """
WITH d AS (SELECT DISTINCT platform_number FROM meta WHERE platform_type = 'TIDEPOLE')
SELECT 'meta' AS table_name, CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(*) FILTER (WHERE platform_number IN (SELECT platform_number FROM d)) AS BIGINT) AS rows_deleted,
       CAST(count(*) FILTER (WHERE platform_number NOT IN (SELECT platform_number FROM d)
                                OR platform_number IS NULL) AS BIGINT) AS rows_after FROM meta
UNION ALL
SELECT 'profiles', count(*), count(*) FILTER (WHERE platform_number IN (SELECT platform_number FROM d)),
       count(*) FILTER (WHERE platform_number NOT IN (SELECT platform_number FROM d) OR platform_number IS NULL)
FROM profiles
UNION ALL
SELECT 'tech', count(*), count(*) FILTER (WHERE platform_number IN (SELECT platform_number FROM d)),
       count(*) FILTER (WHERE platform_number NOT IN (SELECT platform_number FROM d) OR platform_number IS NULL)
FROM tech
UNION ALL SELECT 'sprof', count(*), 0, count(*) FROM sprof
UNION ALL SELECT 'measurements', count(*), 0, count(*) FROM measurements
UNION ALL SELECT 'rtraj', count(*), 0, count(*) FROM rtraj
"""

NUMBERED_DUMP_SQL = """
SELECT row_number() OVER (ORDER BY platform_number NULLS FIRST, cycle_number NULLS FIRST, date_update NULLS FIRST,
           juld NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, direction NULLS FIRST, data_mode NULLS FIRST,
           sampling_scheme_summary NULLS FIRST, data_centre NULLS FIRST, station_parameters NULLS FIRST,
           positioning_system NULLS FIRST) AS row_num, *
FROM profiles
ORDER BY row_num
LIMIT 50
"""

KEEP_LATEST_SQL = """
SELECT platform_number, cycle_number, direction, data_mode, juld, latitude, longitude, date_update,
       sampling_scheme_summary, data_centre, station_parameters, positioning_system
FROM (
  SELECT *, row_number() OVER (PARTITION BY platform_number, cycle_number
      ORDER BY date_update DESC NULLS LAST, CASE WHEN isnan(juld) THEN NULL ELSE juld END DESC NULLS LAST,
               direction ASC NULLS LAST, data_mode ASC NULLS LAST, latitude ASC NULLS LAST,
               longitude ASC NULLS LAST, sampling_scheme_summary ASC NULLS LAST, data_centre ASC NULLS LAST,
               station_parameters ASC NULLS LAST, positioning_system ASC NULLS LAST) AS rn
  FROM profiles)
WHERE rn = 1
"""

TIME_FEATURES_SQL = """
WITH t AS (
  SELECT platform_number, cycle_number,
         CASE WHEN juld IS NULL OR isnan(juld) OR isinf(juld) THEN NULL
              ELSE make_timestamp(CAST(round(juld * 86400000000.0) AS BIGINT) - 631152000000000) END AS observed_at
  FROM profiles)
SELECT platform_number, cycle_number, observed_at, CAST(month(observed_at) AS INTEGER) AS month,
       CAST(dayofyear(observed_at) AS INTEGER) AS day_of_year
FROM t
"""

TABLE_ROW_COUNTS_SQL = """
SELECT t.table_name, t.row_count,
       CAST((SELECT count(*) FROM information_schema.columns c WHERE c.table_name = t.table_name) AS INTEGER)
         AS column_count
FROM (
  SELECT 'meta' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM meta
  UNION ALL SELECT 'profiles', count(*) FROM profiles
  UNION ALL SELECT 'sprof', count(*) FROM sprof
  UNION ALL SELECT 'tech', count(*) FROM tech
  UNION ALL SELECT 'measurements', count(*) FROM measurements
  UNION ALL SELECT 'rtraj', count(*) FROM rtraj
  UNION ALL SELECT 'processedfiles', count(*) FROM processedfiles
) t
"""

LIST_COLUMNS_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'DOUBLE' THEN 'double' ELSE 'timestamp' END AS data_type
FROM information_schema.columns
WHERE table_name IN ('meta', 'profiles', 'sprof', 'tech', 'measurements', 'rtraj', 'processedfiles')
"""

# Trimming in the SQL below uses the characters Python's str.strip() removes
# (ASCII whitespace, the information separators, the Unicode spaces).
_WS_SQL = ("chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)"
           "||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)"
           "||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)")


def _null_like_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        s = f"trim({c}, {_WS_SQL})"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
            f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
            f"CAST(count(*) FILTER (WHERE {s} IN ('', '0', '0.0', 'n/a', 'N/A', 'none', 'None', 'NONE', 'nan', "
            f"'NaN', 'NAN')) AS BIGINT) AS strict, "
            f"CAST(count(*) FILTER (WHERE lower({s}) IN ('', '0', '0.0', 'n/a', 'none', 'nan', 'not specified')) "
            f"AS BIGINT) AS loose FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_LIKE_COUNTS_SQL = (
    _null_like_sql("profiles", ["platform_number", "direction", "data_mode", "date_update", "sampling_scheme_summary",
                                "data_centre", "station_parameters", "positioning_system"])
    + "\nUNION ALL\n"
    + _null_like_sql("meta", ["platform_number", "platform_type", "project_name", "pi_name", "date_update",
                              "calibration_equation_type", "wmo_inst_type", "launch_date", "float_serial_no",
                              "deployment_notes"]))

CLEAN_TEXT_SQL = """
SELECT {cols}
FROM profiles
""".format(cols=", ".join(
    f"trim(trim({c}, {_WS_SQL}), chr(0)) AS {c}" if c not in ("cycle_number", "juld", "latitude", "longitude") else c
    for c in ["platform_number", "cycle_number", "direction", "data_mode", "juld", "latitude", "longitude",
              "date_update", "sampling_scheme_summary", "data_centre", "station_parameters", "positioning_system"]))
