"""Reviewed products of the float tables: trusted levels, quality flags, tracks, vector upkeep."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thalassa.functions.geo import haversine_km
from thalassa.functions.text import decode_hex_text
from thalassa.functions.time import juld_to_timestamp
from thalassa.operators.dedup import keep_latest
from thalassa.operators.spreading import spread_by_key
from thalassa.session import new_output_path, use_utc
from thalassa.sources.catalog import read_table

PROFILE_KEY = ["platform_number", "cycle_number"]
LEVEL_KEY = [*PROFILE_KEY, "n_levels"]
PARAMETERS = ["pres", "temp", "psal"]
# Readings at or above this value stand for "no reading".
FILL_VALUE = 99999.0
ADJUSTED_MODES = ["A", "D"]
GOOD_FLAGS = ["1", "2"]
FLAGS = ["1", "2", "3", "4"]
CLIMATE_VARIABLES = ["temp", "psal"]
STANDARD_PRESSURES = [10, 100, 500, 1000]
CELL_DEGREES = 5


def present(value: Column) -> Column:
    """The number, or NULL where it stands for "no reading"."""
    return F.when(~F.isnan(value) & (value < FILL_VALUE), value)


def qc_summary(measurements: DataFrame) -> DataFrame:
    """Rows per float, parameter and quality flag of the parameter.

    Equal flags are counted first, so each distinct text is decoded once per
    float and not once per reading.
    """
    flags = [f"{name}_qc" for name in PARAMETERS]
    counted = measurements.groupBy("platform_number", *flags).agg(F.count(F.lit(1)).alias("n"))
    pairs = F.explode(F.array(*(F.struct(F.lit(p).alias("parameter"), F.col(f).alias("flag")) for p, f in zip(PARAMETERS, flags))))
    rows = counted.select("platform_number", "n", pairs.alias("p")).select(
        "platform_number", "n", "p.parameter", decode_hex_text("p.flag").alias("flag"))

    def total(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)

    flag = F.col("flag")
    return rows.groupBy("platform_number", "parameter").agg(
        *(total(flag == value, f"flag_{value}") for value in FLAGS),
        total(flag == "", "blank"),
        total(flag.isNull(), "missing"),
        total(~flag.isin("", *FLAGS), "other"),
    )


def tracks(profiles: DataFrame) -> DataFrame:
    """Positions of each float in time order, with the way since the last one.

    Profiles without a position or time are passed over.
    """
    observed = profiles.withColumn("observed_at", juld_to_timestamp("juld"))
    usable = observed.where(
        F.col("observed_at").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~F.isnan("latitude") & ~F.isnan("longitude"))
    order = Window.partitionBy("platform_number").orderBy("observed_at", "cycle_number")
    elapsed = (F.unix_micros("observed_at") - F.unix_micros(F.lag("observed_at").over(order))) / F.lit(86_400_000_000)
    distance = haversine_km(F.lag("latitude").over(order), F.lag("longitude").over(order), "latitude", "longitude")
    return usable.select(
        *PROFILE_KEY,
        F.row_number().over(order).alias("position_no"),
        "observed_at",
        "latitude",
        "longitude",
        F.when(F.lag("observed_at").over(order).isNotNull(), distance).alias("distance_km"),
        elapsed.alias("elapsed_days"),
    ).withColumn("speed_km_day", F.when(F.col("elapsed_days") != 0, F.col("distance_km") / F.col("elapsed_days")))


def trusted_levels(headers: DataFrame, measurements: DataFrame) -> DataFrame:
    """One row of trusted readings per float, cycle and level.

    Adjusted readings replace stored ones where the profile's data mode says
    so, and readings without a good flag are left out.  Of several rows for one
    level a whole row is taken: one with an adjusted pressure before others,
    then the one with the smallest readings.
    """
    headers = headers.select(
        *PROFILE_KEY,
        decode_hex_text("data_mode").alias("data_mode"),
        juld_to_timestamp("juld").alias("observed_at"),
        present(F.col("latitude")).alias("latitude"),
        present(F.col("longitude")).alias("longitude"),
    )
    # Dealt out by profile once, which serves the choice of a row per level and sums per profile.
    read = [f"{name}{part}" for name in PARAMETERS for part in ("", "_qc", "_adjusted")]
    rows = spread_by_key(measurements.select(*LEVEL_KEY, *read), PROFILE_KEY).join(headers, PROFILE_KEY)
    uses_adjusted = F.coalesce(F.col("data_mode").isin(ADJUSTED_MODES), F.lit(False))

    def adjusted(name: str) -> Column:
        return F.when(uses_adjusted & present(F.col(name)).isNotNull(), present(F.col(f"{name}_adjusted")))

    def reading(name: str) -> Column:
        is_good = decode_hex_text(f"{name}_qc").isin(GOOD_FLAGS)
        return F.when(is_good, F.coalesce(adjusted(name), present(F.col(name)))).alias(name)

    carried = ["data_mode", "observed_at", "latitude", "longitude"]
    rows = rows.select(*LEVEL_KEY, *carried, adjusted("pres").isNull().alias("stored"), *map(reading, PARAMETERS))
    rows = rows.where("pres is not null and (temp is not null or psal is not null)")
    order = [F.asc("stored"), F.asc("pres"), F.asc_nulls_last("temp"), F.asc_nulls_last("psal")]
    place = F.row_number().over(Window.partitionBy(*LEVEL_KEY).orderBy(*order))
    return rows.withColumn("place", place).where("place = 1").select(*LEVEL_KEY, *carried, *PARAMETERS)


def at_pressures(levels: DataFrame, pressures: Sequence[int], carried: Sequence[str]) -> DataFrame:
    """Temperature and salinity of each profile at given pressures, NULL outside its readings.

    ``carried`` are columns that all levels of a profile share.  A value lies on
    the line between the nearest readings above and below, which are a minimum
    and a maximum, so that no profile is gathered into a list.
    """
    profile = [*PROFILE_KEY, *carried]
    points = levels.groupBy(*profile, "pres").agg(*(F.avg(v).alias(v) for v in CLIMATE_VARIABLES))

    def nearest(variable: str, pressure: int) -> list[Column]:
        point = F.struct("pres", F.col(variable).alias("value"))
        known = F.col(variable).isNotNull()
        return [F.max(F.when(known & (F.col("pres") <= pressure), point)).alias(f"{variable}_{pressure}_above"),
                F.min(F.when(known & (F.col("pres") >= pressure), point)).alias(f"{variable}_{pressure}_below")]

    def value(variable: str, pressure: int) -> Column:
        a, b = F.col(f"{variable}_{pressure}_above"), F.col(f"{variable}_{pressure}_below")
        share = (F.lit(pressure) - a["pres"]) / (b["pres"] - a["pres"])
        return F.when(a["pres"] == b["pres"], a["value"]).otherwise(a["value"] + share * (b["value"] - a["value"]))

    pairs = [(v, p) for v in CLIMATE_VARIABLES for p in pressures]
    around = points.groupBy(*profile).agg(*(column for v, p in pairs for column in nearest(v, p)))
    values = F.explode(F.array(*(
        F.struct(F.lit(p).alias("pressure"), *(value(v, p).alias(v) for v in CLIMATE_VARIABLES)) for p in pressures)))
    return around.select(*profile, values.alias("at")).select(*profile, "at.*")


def climatology(levels: DataFrame) -> DataFrame:
    """Mean temperature and salinity per 5-degree cell, month and standard pressure.

    ``levels`` are trusted levels.
    """
    located = levels.where("observed_at is not null and latitude is not null and longitude is not null")
    turn = 360 // CELL_DEGREES
    # Whole turns are taken off the cell number, which is exact.
    lon_cell = F.pmod(F.floor(F.col("longitude") / CELL_DEGREES) + turn // 2, F.lit(turn)) * CELL_DEGREES - 180
    rows = at_pressures(located, STANDARD_PRESSURES, ["observed_at", "latitude", "longitude"]).select(
        (F.floor(F.col("latitude") / CELL_DEGREES) * CELL_DEGREES).cast("int").alias("lat_cell"),
        lon_cell.cast("int").alias("lon_cell"),
        F.month("observed_at").alias("month"),
        "pressure",
        *CLIMATE_VARIABLES,
    )
    return rows.where("temp is not null or psal is not null").groupBy("lat_cell", "lon_cell", "month", "pressure").agg(
        *(f(v).alias(f"{name}_{v}") for v in CLIMATE_VARIABLES for name, f in (("mean", F.avg), ("n", F.count))))


def vector_upkeep(profiles: DataFrame, vectors: DataFrame) -> DataFrame:
    """What to do for each profile and each vector's profile: keep, embed or remove.

    Only a vector of the newest model version with an embedding is kept, the
    one with the greatest id.
    """
    version = vectors.agg(F.max("model_version")).first()[0]
    valid = F.col("embedding").isNotNull() & F.col("model_version").eqNullSafe(F.lit(version))
    stored = vectors.groupBy(*PROFILE_KEY).agg(
        F.max(F.when(valid, F.col("vector_id"))).alias("newest"), F.count(F.lit(1)).alias("stored"))
    known = profiles.select(*PROFILE_KEY).distinct().withColumn("known", F.lit(True))
    vector_id = F.when(F.col("known"), F.col("newest"))
    action = F.when(F.col("known").isNull(), "remove").when(vector_id.isNull(), "embed").otherwise("keep")
    return known.join(stored, PROFILE_KEY, "full").select(
        *PROFILE_KEY,
        action.alias("action"),
        vector_id.alias("vector_id"),
        (F.coalesce("stored", F.lit(0)) - vector_id.isNotNull().cast("int")).cast("bigint").alias("surplus_vectors"),
    )


# ------------------------------------------------------------------ jobs


def measurement_qc_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality flags per float and parameter, for data-mode review."""
    return qc_summary(read_table(spark, data_dir, "measurements"))


def float_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track of every float with distance, time and drift speed between profiles."""
    use_utc(spark)
    return tracks(keep_latest(read_table(spark, data_dir, "profiles"), PROFILE_KEY, "date_update"))


def analysis_ready_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The level readings to analyse: one trusted row per float, cycle and level."""
    use_utc(spark)
    headers = keep_latest(read_table(spark, data_dir, "profiles"), PROFILE_KEY, "date_update")
    return trusted_levels(headers, read_table(spark, data_dir, "measurements"))


def monthly_climatology_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional means of temperature and salinity by month at standard pressures."""
    return climatology(analysis_ready_levels_job(spark, data_dir))


def vector_store_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vector store without surplus vectors and report what each profile needs."""
    vectors = read_table(spark, data_dir, "profile_vectors")
    upkeep = vector_upkeep(read_table(spark, data_dir, "profiles"), vectors)
    kept = vectors.join(upkeep.where("vector_id is not null").select("vector_id"), "vector_id", "left_semi")
    kept.write.parquet(new_output_path(spark, "vector_store"))
    return upkeep
