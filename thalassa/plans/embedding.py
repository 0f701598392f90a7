"""Vectors of profile summaries, so that a vector search finds similar waters.

A summary becomes a point whose coordinates are place, season, depth and
temperatures in standard deviations.  Waves of fixed random direction run
through that space, and the vector holds the cosine and sine of each wave at
the point.  So every vector has length 1, and the cosine similarity of two
falls smoothly with the distance of their points.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thalassa.plans.explore import profile_summaries
from thalassa.plans.review import PROFILE_KEY, present
from thalassa.session import new_output_path, stored, use_utc
from thalassa.sources.catalog import read_table

DIMENSIONS = 32
SEED = 20
# How much a standard deviation of each coordinate counts, in the order of ``coordinates``.
WEIGHTS = {
    "latitude": 1.0,
    "max_temp": 1.0,
    "min_temp": 0.2,
    "max_pres": 0.1,
    "level_count": 0.05,
    "east": 0.15,
    "north": 0.15,
    "winter": 0.1,
    "spring": 0.1,
    "day": 0.02,
}
# How far a missing coordinate moves a point away from those that have it.
MISSING_WEIGHT = 0.5


def coordinates() -> dict[str, Column]:
    """The coordinates of a summary in their own units; NULL where they are missing."""
    turn = F.radians(present(F.col("longitude")))
    season = F.dayofyear("observed_at") * (2 * math.pi / 365.25)
    plain = {name: present(F.col(name).cast("double")) for name in ("latitude", "max_temp", "min_temp", "max_pres", "level_count")}
    return plain | {"east": F.sin(turn), "north": F.cos(turn), "winter": F.cos(season), "spring": F.sin(season),
                    "day": F.unix_seconds("observed_at") / 86_400}


@dataclass
class WaterEncoder:
    """What turns summaries into vectors: the mean and spread of each coordinate and
    the direction of each wave, which has a part for every coordinate and one for its absence."""

    means: list[float]
    spreads: list[float]
    directions: list[list[float]]

    @classmethod
    def fit(cls, summaries: DataFrame) -> WaterEncoder:
        """Measure all summaries in one pass."""
        measures = [f(c) for c in coordinates().values() for f in (F.avg, F.stddev_pop)]
        row = list(summaries.agg(*(m.alias(f"m{i}") for i, m in enumerate(measures))).first())
        rnd = random.Random(SEED)
        scales = [*WEIGHTS.values(), *[MISSING_WEIGHT] * len(WEIGHTS)]
        directions = [[rnd.gauss(0, scale) for scale in scales] for _ in range(DIMENSIONS // 2)]
        return cls([m or 0.0 for m in row[::2]], [s or 1.0 for s in row[1::2]], directions)

    def save(self, spark: SparkSession, path: str) -> None:
        schema = "means array<double>, spreads array<double>, directions array<array<double>>"
        spark.createDataFrame([(self.means, self.spreads, self.directions)], schema).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WaterEncoder:
        row = spark.read.parquet(path).first()
        return cls(row["means"], row["spreads"], row["directions"])

    def encode(self, summaries: DataFrame) -> DataFrame:
        """``summaries`` with their vector in a column ``embedding``."""
        values = list(coordinates().values())
        standard = [F.coalesce((v - mean) / spread, F.lit(0.0)) for v, mean, spread in zip(values, self.means, self.spreads)]
        absent = [v.isNull().cast("double") for v in values]
        point = F.array(*standard, *absent)

        def wave(at: Column, direction: Column) -> Column:
            return F.aggregate(F.zip_with(at, direction, lambda x, d: x * d), F.lit(0.0), lambda total, x: total + x)

        phases = F.transform(F.lit(self.directions), lambda direction: wave(F.col("point"), direction))
        size = F.lit(math.sqrt(2 / DIMENSIONS))
        vector = F.flatten(F.transform("phases", lambda p: F.array(F.cos(p) * size, F.sin(p) * size)))
        return (summaries.withColumn("point", point).withColumn("phases", phases)
                .withColumn("embedding", vector.cast("array<float>")).drop("point", "phases"))


def embed_profiles(summaries: DataFrame, version: str, path: str) -> DataFrame:
    """Give every summary a vector and write them as a vector store.

    Writes the vectors to ``<path>/vectors`` and the encoder to
    ``<path>/encoder``; later profiles get comparable vectors from it.
    """
    spark = summaries.sparkSession
    # Read twice, to fit and to encode; the levels behind them only once.
    summaries = stored(summaries, "summaries")
    encoder = WaterEncoder.fit(summaries)
    encoder.save(spark, f"{path}/encoder")
    encoder.encode(summaries).select(
        F.monotonically_increasing_id().alias("vector_id"), *PROFILE_KEY, F.lit(version).alias("model_version"), "embedding",
    ).write.parquet(f"{path}/vectors")
    return spark.read.parquet(f"{path}/vectors")


def embed_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a new vector store with a vector for every profile."""
    use_utc(spark)
    path = new_output_path(spark, "embed_profiles")
    summaries = profile_summaries(read_table(spark, data_dir, "profiles"), read_table(spark, data_dir, "measurements"))
    return embed_profiles(summaries, f"waters-{path.rsplit('/run-', 1)[-1]}", path).select(*PROFILE_KEY, "embedding")
