"""Exploration jobs: space-time search, nearest floats, summaries and grids.

Spatial search joins requests to observations through a grid of latitude /
longitude cells: each request lists the cells its search circle can touch,
each observation its one cell, and an equi-join on the cell pairs them up
before the exact haversine test.  No request ever meets the observations of
far-away cells, and the join is an ordinary hash join that adaptive
execution can broadcast (a small request side) or split (a hot cell).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thalassa.functions.geo import EARTH_RADIUS_KM, haversine_km, valid_position
from thalassa.functions.time import juld_to_timestamp, month_start
from thalassa.operators.dedup import keep_latest
from thalassa.operators.spreading import spread_by_key
from thalassa.session import use_utc
from thalassa.sources import catalog as cat

CELL_DEGREES = 1.0
# Size of the cells in which floats are counted to find out how far to look.
COUNT_CELL_DEGREES = 2.5
# Length of the stretches of time that search requests with a time window are joined by.
PERIOD_DAYS = 180
MEASURED_PARAMETERS = ["pres", "temp", "psal", "pres_adjusted", "temp_adjusted", "psal_adjusted", "doxy"]
SEARCHABLE = ["temp", "psal", "pres"]
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM


def _present(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def cell_of(lat: Column, lon: Column, size: float = CELL_DEGREES) -> Column:
    """Grid cell of a position as a struct (row, column)."""
    n_lat = int(round(180.0 / size))
    n_lon = int(round(360.0 / size))
    # Latitude 90 belongs to the last row of cells.
    row = F.least(F.floor((lat + F.lit(90.0)) / F.lit(size)).cast("int"), F.lit(n_lat - 1))
    col = F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(size)).cast("int"), F.lit(n_lon))
    return F.struct(row.alias("r"), col.alias("c"))


def covering_cells(lat: Column, lon: Column, radius_km: Column, size: float = CELL_DEGREES) -> Column:
    """Every grid cell that a circle of ``radius_km`` around a point can touch.

    The latitude band is exact (a meridian arc is never longer than the
    great circle); the longitude half-width is the standard spherical bound
    ``asin(sin(r) / cos(lat))``, widened to all longitudes when the circle
    reaches a pole.  One extra cell on each side absorbs rounding.
    """
    n_lat = int(round(180.0 / size))
    n_lon = int(round(360.0 / size))
    ang = radius_km / F.lit(EARTH_RADIUS_KM)
    dlat = F.degrees(ang)
    lat_lo = F.greatest(lat - dlat, F.lit(-90.0))
    lat_hi = F.least(lat + dlat, F.lit(90.0))
    ratio = F.sin(F.least(ang, F.lit(math.pi / 2))) / F.cos(F.radians(lat))
    polar = (lat + dlat >= 90.0) | (lat - dlat <= -90.0) | (ratio >= 1.0) | (ang >= math.pi / 2)
    dlon = F.when(polar, F.lit(180.0)).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0)))))
    r0 = F.greatest(F.floor((lat_lo + 90.0) / size).cast("int") - 1, F.lit(0))
    r1 = F.least(F.floor((lat_hi + 90.0) / size).cast("int") + 1, F.lit(n_lat - 1))
    c0 = F.floor((lon - dlon + 180.0) / size).cast("int") - 1
    c1 = F.floor((lon + dlon + 180.0) / size).cast("int") + 1
    full = (c1 - c0 + 1) >= n_lon
    cols = F.when(full, F.sequence(F.lit(0), F.lit(n_lon - 1))).otherwise(
        F.transform(F.sequence(c0, c1), lambda c: F.pmod(c, F.lit(n_lon))))
    return F.flatten(F.transform(F.sequence(r0, r1), lambda r: F.transform(
        cols, lambda c: F.struct(r.alias("r"), c.alias("c")))))


def profile_positions(profiles: DataFrame) -> DataFrame:
    """Profile rows with a valid position and their grid cell."""
    return profiles.where(valid_position("latitude", "longitude")).withColumn(
        "cell", cell_of(F.col("latitude"), F.col("longitude")))


# ----------------------------------------------------------- search


def observations_near(requests: DataFrame, profiles: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per request, the level values of its parameter observed within its
    radius and time window.

    Requests meet profiles by cell and by period, so those of other years are
    not joined at all."""
    def period(at: str) -> Column:
        return F.floor(F.unix_seconds(at) / (PERIOD_DAYS * 86_400))

    req = requests.where("time_from <= time_to").select(
        "request_id", "parameter", "radius_km", "time_from", "time_to",
        F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lon"),
        F.explode(F.sequence(period("time_from"), period("time_to"))).alias("period"),
        covering_cells(F.col("latitude"), F.col("longitude"), F.col("radius_km")).alias("cells"))
    req = req.withColumn("cell", F.explode("cells")).drop("cells")
    prof = profile_positions(profiles).select(
        "platform_number", "cycle_number", "latitude", "longitude", "cell",
        juld_to_timestamp("juld").alias("observed_at")).where(F.col("observed_at").isNotNull())
    prof = prof.withColumn("period", period("observed_at"))
    pairs = (req.join(prof, ["cell", "period"])
             .where(F.col("observed_at").between(F.col("time_from"), F.col("time_to")))
             .withColumn("distance_km", haversine_km("q_lat", "q_lon", "latitude", "longitude"))
             .where(F.col("distance_km") <= F.col("radius_km")))
    ms = measurements.select("platform_number", "cycle_number", "n_levels", *SEARCHABLE)
    value = F.lit(None).cast("double")
    for p in reversed(SEARCHABLE):
        value = F.when(F.col("parameter") == F.lit(p), F.col(p)).otherwise(value)
    joined = pairs.join(ms, ["platform_number", "cycle_number"]).withColumn("value", value)
    return joined.where(_present(F.col("value"))).select(
        "request_id", "platform_number", "cycle_number", "n_levels", "observed_at",
        "latitude", "longitude", "distance_km", "value")


def radius_with_floats(requests: DataFrame, positions: DataFrame) -> DataFrame:
    """``requests`` with a ``radius_km`` in which at least ``k`` floats surely lie.

    One position of each float is counted per cell of a coarse grid.  A request
    takes cells from the nearest on until they hold ``k`` floats, and reaches
    to the far end of the last one; half around the Earth if there are too few.
    The counts are one row, no longer than the grid has cells.
    """
    one_each = positions.groupBy("platform_number").agg(F.min(F.struct("latitude", "longitude")).alias("at"))
    counts = one_each.groupBy(cell_of(F.col("at.latitude"), F.col("at.longitude"), COUNT_CELL_DEGREES).alias("cell")).agg(
        F.count(F.lit(1)).alias("floats"))
    grid = counts.agg(F.collect_list(F.struct("cell", "floats")).alias("grid"))

    def reach(counted: Column) -> Column:
        latitude = (counted["cell"]["r"] + 0.5) * COUNT_CELL_DEGREES - 90
        longitude = (counted["cell"]["c"] + 0.5) * COUNT_CELL_DEGREES - 180
        # No point of a cell is farther from its middle than by way of its edges.
        edges = math.radians(COUNT_CELL_DEGREES) * EARTH_RADIUS_KM
        return F.struct((haversine_km("latitude", "longitude", latitude, longitude) + edges).alias("km"), counted["floats"].alias("floats"))

    def add(found: Column, cell: Column) -> Column:
        more = F.struct((found["wanted"] - cell["floats"]).alias("wanted"), cell["km"].alias("km"))
        return F.when(found["wanted"] > 0, more).otherwise(found)

    start = F.struct(F.col("k").cast("long").alias("wanted"), F.lit(0.0).alias("km"))
    radius = F.aggregate(F.array_sort(F.transform("grid", reach)), start, add,
                         lambda found: F.when(found["wanted"] > 0, HALF_CIRCUMFERENCE_KM).otherwise(found["km"]))
    return requests.crossJoin(grid).withColumn("radius_km", F.least(radius, F.lit(HALF_CIRCUMFERENCE_KM))).drop("grid")


def nearest_floats(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per request, its k floats of smallest haversine distance (over all the
    float's positions), ties by platform number, ranked 1..k.

    Every request first gets a radius that surely holds k floats, so one join
    with the positions in the cells of that circle finds the exact answer.
    """
    positions = profile_positions(profiles).select("platform_number", "latitude", "longitude", "cell").distinct()
    wanted = radius_with_floats(requests.select("request_id", "latitude", "longitude", "k"), positions)
    wanted = wanted.select("request_id", "k", "radius_km", F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lon"))
    around = covering_cells(F.col("q_lat"), F.col("q_lon"), F.col("radius_km"))
    found = (wanted.withColumn("cell", F.explode(around)).join(positions, "cell")
             .withColumn("distance_km", haversine_km("q_lat", "q_lon", "latitude", "longitude"))
             .where(F.col("distance_km") <= F.col("radius_km"))
             .groupBy("request_id", "k", "platform_number").agg(F.min("distance_km").alias("distance_km")))
    rank = F.row_number().over(Window.partitionBy("request_id").orderBy("distance_km", "platform_number"))
    return found.withColumn("rank", rank).where(F.col("rank") <= F.col("k")).select(
        "request_id", "rank", "platform_number", "distance_km")


# ------------------------------------------------------------ summaries


def compare_parameters(measurements: DataFrame, parameters=MEASURED_PARAMETERS) -> DataFrame:
    """Count, mean, minimum and maximum of each level variable, from one
    aggregation pass whose one-row result is unpivoted."""
    cols = [p for p in parameters if p in measurements.columns]
    aggs = []
    for i, p in enumerate(cols):
        v = F.when(_present(F.col(p)), F.col(p))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    one = measurements.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(p).alias("parameter"), F.col(f"n{i}").cast("bigint").alias("n"),
                 F.col(f"a{i}").alias("mean"), F.col(f"lo{i}").alias("minimum"), F.col(f"hi{i}").alias("maximum"))
        for i, p in enumerate(cols)])).alias("s")
    return one.select(stack).select("s.*")


def profile_summaries(profiles: DataFrame, measurements: DataFrame) -> DataFrame:
    """One summary per profile from its latest header and all its levels.

    Levels are aggregated per key before the join, so the join sees one row
    per profile on each side.  They are dealt out by profile first: counting
    distinct levels groups by level, and those groups are as many as the rows.
    """
    head = keep_latest(profiles, ["platform_number", "cycle_number"]).select(
        "platform_number", "cycle_number",
        juld_to_timestamp("juld").alias("observed_at"),
        F.when(~F.isnan("latitude"), F.col("latitude")).alias("latitude"),
        F.when(~F.isnan("longitude"), F.col("longitude")).alias("longitude"))
    pres = F.when(_present(F.col("pres")), F.col("pres"))
    temp = F.when(_present(F.col("temp")), F.col("temp"))
    key = ["platform_number", "cycle_number"]
    rows = spread_by_key(measurements.select(*key, "n_levels", "pres", "temp"), key)
    levels = rows.groupBy(*key).agg(
        F.count_distinct(F.when(pres.isNotNull(), F.col("n_levels"))).alias("level_count"),
        F.max(pres).alias("max_pres"), F.min(temp).alias("min_temp"), F.max(temp).alias("max_temp"))
    out = head.join(levels, ["platform_number", "cycle_number"], "left").withColumn(
        "level_count", F.coalesce(F.col("level_count"), F.lit(0)).cast("bigint"))
    where = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                   F.format_string(" at %.3f, %.3f", F.col("latitude"), F.col("longitude"))).otherwise(F.lit(""))
    when = F.when(F.col("observed_at").isNotNull(),
                  F.concat(F.lit(" on "), F.date_format("observed_at", "yyyy-MM-dd"))).otherwise(F.lit(""))
    depth = F.when(F.col("max_pres").isNotNull(), F.format_string(" to %.1f dbar", F.col("max_pres"))).otherwise(F.lit(""))
    trange = F.when(F.col("min_temp").isNotNull(),
                    F.format_string(", temperature %.2f to %.2f C", F.col("min_temp"), F.col("max_temp"))).otherwise(F.lit(""))
    summary = F.concat(F.lit("Float "), F.col("platform_number"), F.lit(" cycle "),
                       F.col("cycle_number").cast("string"), where, when,
                       F.lit(", "), F.col("level_count").cast("string"), F.lit(" levels"), depth, trange)
    return out.select("platform_number", "cycle_number", "observed_at", "latitude", "longitude",
                      "level_count", "max_pres", "min_temp", "max_temp", summary.alias("summary"))


def depth_time_grid(profiles: DataFrame, measurements: DataFrame, step: float = 50.0) -> DataFrame:
    """Mean temperature per float, calendar month and pressure band."""
    head = keep_latest(profiles, ["platform_number", "cycle_number"]).select(
        "platform_number", "cycle_number", juld_to_timestamp("juld").alias("observed_at"))
    rows = (measurements.where(_present(F.col("pres")) & _present(F.col("temp")))
            .select("platform_number", "cycle_number", "pres", "temp")
            .join(head.where(F.col("observed_at").isNotNull()), ["platform_number", "cycle_number"]))
    return rows.groupBy(
        "platform_number",
        month_start("observed_at").alias("month_start"),
        (F.floor(F.col("pres") / F.lit(step)) * F.lit(step)).cast("double").alias("pres_bin"),
    ).agg(F.avg("temp").alias("mean_temp"), F.count(F.lit(1)).cast("bigint").alias("n"))


# ------------------------------------------------------------------ jobs


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return cat.read_table(spark, data_dir, name)


def observations_near_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of each search request's parameter within its radius and window."""
    return observations_near(_read(spark, data_dir, "search_points"), _read(spark, data_dir, "profiles"),
                             _read(spark, data_dir, "measurements"))


def nearest_floats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k floats closest to each search request's position."""
    return nearest_floats(_read(spark, data_dir, "search_points"), _read(spark, data_dir, "profiles"))


def compare_parameters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum of each measured parameter."""
    return compare_parameters(_read(spark, data_dir, "measurements"))


def profile_summaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One retrieval summary per profile."""
    return profile_summaries(_read(spark, data_dir, "profiles"), _read(spark, data_dir, "measurements"))


def depth_time_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per float, month and 50-dbar pressure band."""
    return depth_time_grid(_read(spark, data_dir, "profiles"), _read(spark, data_dir, "measurements"))


# ------------------------------------- the same results as DuckDB SQL

COMPARE_PARAMETERS_SQL = """
WITH long AS (
  UNPIVOT (SELECT pres, temp, psal, pres_adjusted, temp_adjusted, psal_adjusted, doxy FROM measurements)
  ON pres, temp, psal, pres_adjusted, temp_adjusted, psal_adjusted, doxy INTO NAME parameter VALUE value
)
SELECT p.parameter, CAST(count(l.value) AS BIGINT) AS n, avg(l.value) AS mean, min(l.value) AS minimum,
       max(l.value) AS maximum
FROM (VALUES ('pres'), ('temp'), ('psal'), ('pres_adjusted'), ('temp_adjusted'), ('psal_adjusted'), ('doxy')) p(parameter)
LEFT JOIN (SELECT parameter, value FROM long WHERE NOT isnan(value)) l ON l.parameter = p.parameter
GROUP BY p.parameter
"""

NEAREST_FLOATS_SQL = """
WITH pos AS (
  SELECT DISTINCT platform_number, latitude, longitude FROM profiles
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), d AS (
  SELECT s.request_id, s.k, p.platform_number,
         min(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(p.latitude - s.latitude) / 2), 2)
             + cos(radians(s.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - s.longitude) / 2), 2)))))
           AS distance_km
  FROM search_points s CROSS JOIN pos p
  GROUP BY s.request_id, s.k, p.platform_number
), r AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance_km, platform_number) AS rank FROM d
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, platform_number, distance_km FROM r WHERE rank <= k
"""

DEPTH_TIME_GRID_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY platform_number, cycle_number
        ORDER BY date_update DESC NULLS LAST, CASE WHEN isnan(juld) THEN NULL ELSE juld END DESC NULLS LAST,
                 direction NULLS LAST, data_mode NULLS LAST, latitude NULLS LAST, longitude NULLS LAST,
                 sampling_scheme_summary NULLS LAST, data_centre NULLS LAST, station_parameters NULLS LAST,
                 positioning_system NULLS LAST) AS rn
    FROM profiles) WHERE rn = 1
), obs AS (
  SELECT m.platform_number, m.pres, m.temp,
         make_timestamp(CAST(round(p.juld * 86400000000.0) AS BIGINT) - 631152000000000) AS observed_at
  FROM measurements m JOIN latest p ON m.platform_number = p.platform_number AND m.cycle_number = p.cycle_number
  WHERE p.juld IS NOT NULL AND NOT isnan(p.juld) AND m.pres IS NOT NULL AND NOT isnan(m.pres)
    AND m.temp IS NOT NULL AND NOT isnan(m.temp)
)
SELECT platform_number, date_trunc('month', observed_at) AS month_start, floor(pres / 50.0) * 50.0 AS pres_bin,
       avg(temp) AS mean_temp, CAST(count(*) AS BIGINT) AS n
FROM obs GROUP BY 1, 2, 3
"""
