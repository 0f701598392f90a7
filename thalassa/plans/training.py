"""The model-training dataset: joins, cleaning, pruning, dedup and encoding.

The flagship export runs, in order:

1. profiles LEFT JOIN meta on platform (meta's repeated names renamed),
2. LEFT JOIN measurements on platform and cycle,
3. hex-decode and strip every text column,
4. drop text columns with under 1% meaningful values,
5. keep the latest observation per float, cycle and level,
6. one-hot encode the category columns,
7. make names unique, then write Parquet and CSV.

Steps 4 and 6 need small fitted facts (which columns are sparse, which
category values exist); each is one aggregation whose bounded result is
collected.  Everything else is one lazy plan.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thalassa.functions.text import decode_hex_text, null_like_loose
from thalassa.operators.dedup import (first_per_key, keep_latest_observation, latest_observation_order,
                                      nans_to_nulls)
from thalassa.operators.quality import sparse_columns
from thalassa.operators.reshape import (CATEGORY_COLUMNS, fit_categories, one_hot, one_hot_report,
                                        unique_names)
from thalassa.session import new_output_path, stored, use_utc
from thalassa.sources.catalog import read_table, table_exists
from thalassa.sources.sinks import write_csv, write_parquet

PROFILE_KEY = ["platform_number", "cycle_number"]
FLOAT_KEY = "platform_number"

# Columns of the pre-encoding training rows, in output order.
TRAINING_ROW_COLUMNS = [
    "platform_number", "cycle_number", "n_levels", "juld", "latitude", "longitude", "direction",
    "data_mode", "sampling_scheme_summary", "platform_type", "project_name", "pi_name",
    "calibration_equation_type", "pres", "temp", "psal",
]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def joined_names(profiles: DataFrame, meta: DataFrame, measurements: DataFrame | None) -> list[tuple[str, str, str]]:
    """``(source_table, source_name, unique_name)`` for every column of the join."""
    seq = [("profiles", c) for c in profiles.columns]
    seq += [("meta", c) for c in meta.columns if c != FLOAT_KEY]
    if measurements is not None:
        seq += [("measurements", c) for c in measurements.columns if c not in PROFILE_KEY]
    names = unique_names([c for _, c in seq])
    return [(t, c, u) for (t, c), u in zip(seq, names)]


def unique_column_names(spark: SparkSession, profiles: DataFrame, meta: DataFrame,
                        measurements: DataFrame | None) -> DataFrame:
    rows = [(i, t, c, u) for i, (t, c, u) in enumerate(joined_names(profiles, meta, measurements), start=1)]
    return spark.createDataFrame(rows, "position int, source_table string, source_name string, unique_name string")


def join_profile_meta(profiles: DataFrame, meta: DataFrame) -> DataFrame:
    """Every profile row with its float's metadata (left join on platform).

    Meta is one row per float and small next to the level data, so adaptive
    execution broadcasts it when its measured size is under the broadcast
    threshold and falls back to a sort-merge join otherwise.
    """
    names = joined_names(profiles, meta, None)
    p, m = profiles.alias("p"), meta.alias("m")
    cols = [F.col(f"p.`{c}`").alias(u) if t == "profiles" else F.col(f"m.`{c}`").alias(u) for t, c, u in names]
    return p.join(m, F.col("p.platform_number") == F.col("m.platform_number"), "left").select(*cols)


def join_measurements(profiles: DataFrame, meta: DataFrame, measurements: DataFrame | None) -> DataFrame:
    """The profile-and-meta rows with every depth level attached (left join on
    platform and cycle); levels without a header are left out."""
    names = joined_names(profiles, meta, measurements)
    base = join_profile_meta(profiles, meta)
    if measurements is None:
        return base
    base_cols = [u for t, _, u in names if t != "measurements"]
    # Never broadcast the level table (see cleaned_join).
    b, ms = base.alias("b"), measurements.hint("merge").alias("ms")
    cond = (F.col("b.platform_number") == F.col("ms.platform_number")) & (
        F.col("b.cycle_number") == F.col("ms.cycle_number"))
    cols = [F.col(f"b.`{u}`").alias(u) for u in base_cols]
    cols += [F.col(f"ms.`{c}`").alias(u) for t, c, u in names if t == "measurements"]
    return b.join(ms, cond, "left").select(*cols)


def cleaned_join(profiles: DataFrame, meta: DataFrame, measurements: DataFrame | None) -> DataFrame:
    """:func:`join_measurements` with every text value hex-decoded and cleaned.

    Cleaning is per value, so each table is cleaned before the join, where
    its rows are not yet repeated once per level; the joins still match on
    the raw platform text, exactly as the uncleaned join does.
    """
    names = joined_names(profiles, meta, measurements)

    def prepared(df: DataFrame, alias: str) -> DataFrame:
        cols = [decode_hex_text(_q(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else _q(f.name)
                for f in df.schema.fields]
        return df.select(*cols, F.col("platform_number").alias("__key")).alias(alias)

    p, m = prepared(profiles, "p"), prepared(meta, "m")
    cols = [F.col(f"p.`{c}`").alias(u) if t == "profiles" else F.col(f"m.`{c}`").alias(u)
            for t, c, u in names if t != "measurements"]
    base = p.join(m, F.col("p.__key") == F.col("m.__key"), "left").select(*cols, F.col("p.__key").alias("__key"))
    if measurements is None:
        return base.drop("__key")
    # The level table is the largest input and the build side of a left
    # join: it is never broadcast; both sides shuffle on (platform, cycle).
    b, ms = base.alias("b"), prepared(measurements.hint("merge"), "ms")
    cond = (F.col("b.__key") == F.col("ms.__key")) & (F.col("b.cycle_number") == F.col("ms.cycle_number"))
    out = [F.col(f"b.`{u}`").alias(u) for t, _, u in names if t != "measurements"]
    out += [F.col(f"ms.`{c}`").alias(u) for t, c, u in names if t == "measurements"]
    return b.join(ms, cond, "left").select(*out)


def latest_observations(profiles: DataFrame, meta: DataFrame, measurements: DataFrame | None,
                        columns: Collection[str] | None = None) -> DataFrame:
    """:func:`keep_latest_observation` of :func:`cleaned_join`, in all ``columns`` or those named.

    The join pairs every version of a profile with every metadata row of its
    float and every copy of its levels.  Each part of the order that picks a row
    looks at one of the three tables, so the row picked is made of the first row
    of each.  The tables are therefore cut down before they are joined: no text is
    shuffled once per level, and the joined rows are not sorted again.
    """
    names = joined_names(profiles, meta, measurements)
    if columns is not None:
        names = [n for n in names if n[2] in columns]

    def latest(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
        raw = [_q(k).alias(f"__{k}") for k in keys]
        own = [(decode_hex_text(_q(c)) if isinstance(df.schema[c].dataType, T.StringType) else _q(c)).alias(u)
               for t, c, u in names if t == table]
        rows = df.select(*raw, *own)
        marks = [f"__{k}" for k in keys]
        return nans_to_nulls(first_per_key(rows, marks, latest_observation_order(rows, marks)))

    out = latest(profiles, "profiles", PROFILE_KEY).join(latest(meta, "meta", [FLOAT_KEY]), f"__{FLOAT_KEY}", "left")
    if measurements is not None:
        # Levels are dealt out once, by what both the choice of a row and the join need.
        levels = latest(measurements.repartition(*PROFILE_KEY), "measurements", [*PROFILE_KEY, "n_levels"])
        out = out.join(levels.hint("merge"), [f"__{k}" for k in PROFILE_KEY], "left")
    out = out.select(*[_q(u) for _, _, u in names])
    # Platform names that are equal only once they are cleaned stand for one float.
    platforms = profiles.select(_q(FLOAT_KEY).alias("raw")).distinct().groupBy(decode_hex_text(F.col("raw"))).count()
    return out if platforms.where("count > 1").isEmpty() else keep_latest_observation(out)


def training_validity(profiles: DataFrame, meta: DataFrame, measurements: DataFrame | None) -> DataFrame:
    """Share of meaningful values in each text column of :func:`cleaned_join`.

    The join itself is never built.  Each table is counted per join key, and a
    row counts as often as the join repeats it: the product of the rows that
    the other tables have for its key, or 1 where a table has none.
    """
    tables = {"profiles": (profiles, PROFILE_KEY), "meta": (meta, [FLOAT_KEY])}
    if measurements is not None:
        tables["measurements"] = (measurements, PROFILE_KEY)
    texts: list[tuple[str, str]] = []
    counted = {}
    for table, (df, keys) in tables.items():
        cleaned, valid = [], []
        for source, name, unique in joined_names(profiles, meta, measurements):
            if source == table and isinstance(df.schema[name].dataType, T.StringType):
                text = f"text_{len(texts)}"
                cleaned.append(decode_hex_text(_q(name)).alias(text))
                valid.append(F.count_if(F.col(text).isNotNull() & ~null_like_loose(text)).alias(f"valid_{len(texts)}"))
                texts.append((table, unique))
        counted[table] = df.select(*keys, *cleaned).groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{table}_rows"), *valid)
    joined = counted["profiles"]
    for table in list(tables)[1:]:
        joined = joined.join(counted[table], tables[table][1], "left")

    def repeats(table: str) -> Column:
        out = F.lit(1).cast("bigint")
        for other in tables:
            if other != table:
                out = out * F.coalesce(F.col(f"{other}_rows"), F.lit(1))
        return out

    sums = [F.coalesce(F.sum(F.col(f"valid_{i}") * repeats(table)), F.lit(0)) for i, (table, _) in enumerate(texts)]
    total = F.coalesce(F.sum(F.col("profiles_rows") * repeats("profiles")), F.lit(0))
    shares = F.array(*(F.struct(F.lit(name).alias("column_name"), valid.alias("valid_count"))
                       for (_, name), valid in zip(texts, sums)))
    return joined.agg(total.alias("total"), shares.alias("shares")).select("total", F.inline("shares")).select(
        "column_name", "valid_count", "total",
        F.when(F.col("total") > 0, F.lit(100.0) * F.col("valid_count") / F.col("total")).otherwise(0.0).alias("valid_pct"))


def training_rows(profiles: DataFrame, meta: DataFrame, measurements: DataFrame | None) -> DataFrame:
    """Model-ready rows before encoding: one latest observation per float,
    cycle and level, over the cleaned join."""
    rows = latest_observations(profiles, meta, measurements, TRAINING_ROW_COLUMNS)
    return rows.select(*[_q(c) for c in TRAINING_ROW_COLUMNS if c in rows.columns])


def training_view(profiles: DataFrame, meta: DataFrame, measurements: DataFrame) -> DataFrame:
    """Profiles with float metadata and levels (inner joins), renamed target
    and features, complete positions and readings only; text as stored."""
    # The level table is never broadcast: it is the largest input.
    p, m, ms = profiles.alias("p"), meta.alias("m"), measurements.hint("merge").alias("ms")

    def present(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.isnan(F.col(c))

    joined = (
        p.where(present("latitude") & present("longitude"))
        .join(m, F.col("p.platform_number") == F.col("m.platform_number"), "inner")
        .join(ms.where(present("temp") & present("pres")),
              (F.col("p.platform_number") == F.col("ms.platform_number"))
              & (F.col("p.cycle_number") == F.col("ms.cycle_number")), "inner")
    )
    return joined.select(
        F.col("p.platform_number").alias("platform_number"),
        F.col("p.cycle_number").alias("cycle_number"),
        F.col("p.latitude").alias("latitude"),
        F.col("p.longitude").alias("longitude"),
        F.col("p.direction").alias("direction"),
        F.col("p.juld").alias("juld"),
        F.col("m.platform_type").alias("platform_type"),
        F.col("m.project_name").alias("project_name"),
        F.col("m.pi_name").alias("pi_name"),
        F.col("ms.temp").alias("target_temperature"),
        F.col("ms.pres").alias("pressure"),
        F.col("ms.psal").alias("salinity"),
    )


class TrainingTable:
    """The fitted export: which columns were pruned, which categories encoded."""

    def __init__(self, profiles: DataFrame, meta: DataFrame, measurements: DataFrame | None,
                 min_valid_pct: float = 1.0, categories: list[str] | None = None):
        measured = training_validity(profiles, meta, measurements).collect()
        if not measured or measured[0]["total"] == 0:
            raise ValueError("the training join returned no rows")
        self.dropped = [r["column_name"] for r in measured if r["valid_pct"] < min_valid_pct]
        names = [name for _, _, name in joined_names(profiles, meta, measurements)]
        kept = latest_observations(profiles, meta, measurements, [c for c in names if c not in self.dropped])
        # The deduplicated rows feed both the category fit, which reads only
        # the category columns, and the export.
        self.rows = stored(kept, "training_rows")
        wanted = categories if categories is not None else CATEGORY_COLUMNS
        self.encoded = [c for c in wanted if c in self.rows.columns]
        self.categories = fit_categories(self.rows, self.encoded)

    def report(self) -> DataFrame:
        return one_hot_report(self.rows, self.encoded)

    def frame(self) -> DataFrame:
        encoded = one_hot(self.rows, self.categories)
        return encoded.toDF(*unique_names(encoded.columns))


def training_table(profiles: DataFrame, meta: DataFrame, measurements: DataFrame | None) -> DataFrame:
    return TrainingTable(profiles, meta, measurements).frame()


def export_training_table(table: DataFrame, parquet_path: str, csv_path: str) -> DataFrame:
    """Write the table to Parquet (overwrite) and gzip CSV, and return its shape.

    The CSV is read back from the Parquet copy so the plan runs once.  As text,
    every level repeats its float's metadata and all indicators; plain files
    would take more than ten times the space.
    """
    write_parquet(table, parquet_path)
    stored = table.sparkSession.read.parquet(parquet_path)
    write_csv(stored, csv_path, compressed=True)
    return stored.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        "row_count", F.lit(len(stored.columns)).cast("int").alias("column_count"))


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, data_dir: str, need_measurements: bool = False):
    use_utc(spark)
    for required in ("profiles", "meta"):
        if not table_exists(spark, data_dir, required):
            raise FileNotFoundError(f"required table '{required}' is missing under {data_dir}")
    profiles = read_table(spark, data_dir, "profiles")
    meta = read_table(spark, data_dir, "meta")
    measurements = read_table(spark, data_dir, "measurements") if (
        need_measurements or table_exists(spark, data_dir, "measurements")) else None
    return profiles, meta, measurements


def join_profile_meta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles left-joined to float metadata."""
    profiles, meta, _ = _inputs(spark, data_dir)
    return join_profile_meta(profiles, meta)


def join_measurements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile-and-meta rows left-joined to their depth levels."""
    return join_measurements(*_inputs(spark, data_dir))


def unique_column_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique output names of the training join's columns."""
    return unique_column_names(spark, *_inputs(spark, data_dir))


def training_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, latest-observation rows of the training join."""
    return training_rows(*_inputs(spark, data_dir))


def column_validity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meaningful-value share of each text column of the cleaned join."""
    return training_validity(*_inputs(spark, data_dir))


def drop_sparse_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns the export prunes for having under 1% meaningful values."""
    return sparse_columns(training_validity(*_inputs(spark, data_dir)))


def sparse_column_names(profiles: DataFrame, meta: DataFrame, measurements: DataFrame | None,
                        min_valid_pct: float = 1.0) -> list[str]:
    """Names of the text columns the export prunes (a bounded collect)."""
    validity = training_validity(profiles, meta, measurements)
    return [r["column_name"] for r in sparse_columns(validity, min_valid_pct).collect()]


def one_hot_categories(profiles: DataFrame, meta: DataFrame, measurements: DataFrame | None) -> DataFrame:
    """Category values of the training rows per encoded column, with their
    indicator column names and row counts (a ``nan`` row stands for NULL)."""
    dropped = set(sparse_column_names(profiles, meta, measurements))
    rows = training_rows(profiles, meta, measurements)
    return one_hot_report(rows, [c for c in CATEGORY_COLUMNS if c in rows.columns and c not in dropped])


def one_hot_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category values the export encodes, with their indicator columns."""
    return one_hot_categories(*_inputs(spark, data_dir))


def one_hot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated training rows with categories as 0/1 indicators."""
    return TrainingTable(*_inputs(spark, data_dir)).frame()


def training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship model-ready table, exported to Parquet and CSV.

    Returns the table read back from its Parquet export.
    """
    table = training_table(*_inputs(spark, data_dir))
    out = new_output_path(spark, "training_table")
    parquet_path, csv_path = f"{out}/parquet", f"{out}/csv"
    export_training_table(table, parquet_path, csv_path)
    return spark.read.parquet(parquet_path)


def training_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flagship table and report its row and column counts."""
    table = training_table(*_inputs(spark, data_dir))
    out = new_output_path(spark, "training_export")
    shape = export_training_table(table, f"{out}/parquet", f"{out}/csv")
    return spark.createDataFrame([tuple(shape.first())], "row_count bigint, column_count int")


def training_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planned training view, registered as the temporary view
    ``training_data`` and returned."""
    profiles, meta, measurements = _inputs(spark, data_dir, need_measurements=True)
    view = training_view(profiles, meta, measurements)
    view.createOrReplaceTempView("training_data")
    return view


# ------------------------------------- the same results as DuckDB SQL

JOIN_PROFILE_META_SQL = """
SELECT p.*, m.last_updated, m.platform_type, m.project_name, m.pi_name, m.date_update AS date_update_1,
       m.calibration_equation_type, m.calib_pa0, m.calib_pa1, m.calib_ta0, m.calib_tb1, m.wmo_inst_type,
       m.launch_date, m.float_serial_no, m.deployment_notes
FROM profiles p LEFT JOIN meta m ON p.platform_number = m.platform_number
"""

JOIN_MEASUREMENTS_SQL = """
SELECT p.*, m.last_updated, m.platform_type, m.project_name, m.pi_name, m.date_update AS date_update_1,
       m.calibration_equation_type, m.calib_pa0, m.calib_pa1, m.calib_ta0, m.calib_tb1, m.wmo_inst_type,
       m.launch_date, m.float_serial_no, m.deployment_notes,
       ms.n_levels, ms.pres, ms.temp, ms.psal, ms.pres_qc, ms.temp_qc, ms.psal_qc, ms.pres_adjusted,
       ms.temp_adjusted, ms.psal_adjusted, ms.doxy
FROM profiles p LEFT JOIN meta m ON p.platform_number = m.platform_number
LEFT JOIN measurements ms ON p.platform_number = ms.platform_number AND p.cycle_number = ms.cycle_number
"""


def training_view_sql(prefix: str = "") -> str:
    """SQL of the training view, for tables whose names begin with ``prefix``."""
    return f"""
SELECT p.platform_number, p.cycle_number, p.latitude, p.longitude, p.direction, p.juld,
       m.platform_type, m.project_name, m.pi_name,
       ms.temp AS target_temperature, ms.pres AS pressure, ms.psal AS salinity
FROM {prefix}profiles p
JOIN {prefix}meta m ON p.platform_number = m.platform_number
JOIN {prefix}measurements ms ON p.platform_number = ms.platform_number AND p.cycle_number = ms.cycle_number
WHERE p.latitude IS NOT NULL AND NOT isnan(p.latitude) AND p.longitude IS NOT NULL AND NOT isnan(p.longitude)
  AND ms.temp IS NOT NULL AND NOT isnan(ms.temp) AND ms.pres IS NOT NULL AND NOT isnan(ms.pres)
"""


TRAINING_VIEW_SQL = training_view_sql()
