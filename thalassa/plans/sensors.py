"""Finding readings and sensors that can't be right.

Single readings are tested against what sea water can be and against their
neighbours in the profile.  A sensor that drifts passes both tests; it shows
where its float comes near others, since deep water hardly changes.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thalassa.functions.geo import haversine_km, valid_position
from thalassa.operators.spreading import spread_by_key
from thalassa.plans.explore import cell_of, covering_cells
from thalassa.plans.review import PROFILE_KEY, analysis_ready_levels_job, at_pressures
from thalassa.session import stored
from thalassa.sources.catalog import read_table


class Limits(NamedTuple):
    """What a variable may be, and how far a reading may stand out above and below ``DEEP``."""

    least: float
    most: float
    spike_shallow: float
    spike_deep: float


LIMITS = {"temp": Limits(-2.5, 40.0, 6.0, 2.0), "psal": Limits(2.0, 41.0, 0.9, 0.3)}
# Pressure in dbar from which the tighter limit on spikes holds.
DEEP = 500.0

# Pressure in dbar at which floats are compared, and how near they must have come.
CROSSING_PRESSURE = 1500
CROSSING_KM = 500.0
CROSSING_CELL_DEGREES = 2.5


def _by_parameter(choose: Callable[[Limits], Column]) -> Column:
    """``choose`` of the limits that hold for the row's parameter."""
    return F.coalesce(*(F.when(F.col("parameter") == name, choose(limits)) for name, limits in LIMITS.items()))


def failed_readings(measurements: DataFrame) -> DataFrame:
    """Temperatures and salinities that fail the test of their range or for spikes.

    Equal readings of a profile count once.  Those out of range are no
    neighbours of the others.  Rows are shuffled once, by profile, before they
    are split into readings.
    """
    value = F.col("value")
    parts = F.explode(F.array(*(F.struct(F.lit(p).alias("parameter"), F.col(p).alias("value")) for p in LIMITS)))
    rows = spread_by_key(measurements.select(*PROFILE_KEY, "pres", *LIMITS), PROFILE_KEY)
    readings = rows.select(*PROFILE_KEY, "pres", parts.alias("reading")).select(*PROFILE_KEY, "reading.parameter", "pres", "reading.value")
    readings = readings.where("pres is not null and value is not null and not isnan(pres) and not isnan(value)").distinct()
    outside = ~value.between(_by_parameter(lambda x: F.lit(x.least)), _by_parameter(lambda x: F.lit(x.most)))
    readings = readings.withColumn("outside", outside)

    order = Window.partitionBy(*PROFILE_KEY, "parameter", "outside").orderBy("pres", "value")
    above, below = F.lag("value").over(order), F.lead("value").over(order)
    stands_out = F.abs(value - (above + below) / 2) - F.abs((below - above) / 2)
    limit = _by_parameter(lambda x: F.when(F.col("pres") < DEEP, x.spike_shallow).otherwise(x.spike_deep))
    test = F.when(F.col("outside"), "range").when(stands_out > limit, "spike")
    return readings.withColumn("test", test).where("test is not null").drop("outside")


def crossovers(levels: DataFrame, pressure: int = CROSSING_PRESSURE, within_km: float = CROSSING_KM) -> DataFrame:
    """How the deep salinity and temperature of two floats differ where they came near each other.

    ``levels`` are trusted levels.  Profiles meet through the cells of a grid,
    and pairs of profiles are summed up per pair of floats where they are
    found, so that no pair is shuffled.
    """
    place = ["latitude", "longitude"]
    located = levels.where(valid_position(*place))
    deep = at_pressures(located, [pressure], place).where("psal is not null")
    deep = stored(deep.select("platform_number", *place, "temp", "psal"), "deep_readings")
    position = [F.col(c) for c in place]
    around = covering_cells(*position, F.lit(within_km), CROSSING_CELL_DEGREES)
    a = deep.select(F.explode(around).alias("cell"), F.struct(*deep.columns).alias("a"))
    b = deep.select(cell_of(*position, CROSSING_CELL_DEGREES).alias("cell"), F.struct(*deep.columns).alias("b"))
    pairs = a.join(b, "cell").where("a.platform_number < b.platform_number").withColumn(
        "distance_km", haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude"))
    return pairs.where(F.col("distance_km") <= within_km).groupBy(
        F.col("a.platform_number").alias("float_a"), F.col("b.platform_number").alias("float_b")).agg(
        F.count(F.lit(1)).alias("crossings"),
        F.min("distance_km").alias("min_distance_km"),
        F.avg(F.col("a.psal") - F.col("b.psal")).alias("psal_offset"),
        F.avg(F.col("a.temp") - F.col("b.temp")).alias("temp_offset"))


# ------------------------------------------------------------------ jobs


def automatic_quality_control_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings that are impossible or stand out as single spikes."""
    return failed_readings(read_table(spark, data_dir, "measurements"))


def float_crossovers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets between the sensors of floats that passed near each other."""
    return crossovers(analysis_ready_levels_job(spark, data_dir))


# ------------------------------------- the same result as DuckDB SQL

FAILED_READINGS_SQL = """
WITH readings AS (
  SELECT DISTINCT platform_number, cycle_number, 'temp' AS parameter, pres, temp AS value FROM measurements
  UNION
  SELECT DISTINCT platform_number, cycle_number, 'psal', pres, psal FROM measurements
), known AS (
  SELECT *, CASE parameter WHEN 'temp' THEN value < -2.5 OR value > 40 ELSE value < 2 OR value > 41 END AS outside
  FROM readings WHERE pres IS NOT NULL AND NOT isnan(pres) AND value IS NOT NULL AND NOT isnan(value)
), beside AS (
  SELECT *, lag(value) OVER w AS a, lead(value) OVER w AS b FROM known WHERE NOT outside
  WINDOW w AS (PARTITION BY platform_number, cycle_number, parameter ORDER BY pres, value)
)
SELECT platform_number, cycle_number, parameter, pres, value, 'range' AS test FROM known WHERE outside
UNION ALL
SELECT platform_number, cycle_number, parameter, pres, value, 'spike' FROM beside
WHERE abs(value - (a + b) / 2) - abs((b - a) / 2)
  > CASE WHEN parameter = 'temp' THEN CASE WHEN pres < 500 THEN 6.0 ELSE 2.0 END ELSE CASE WHEN pres < 500 THEN 0.9 ELSE 0.3 END END
"""
