"""The latest known position of every float, kept while profiles and fixes arrive.

Two streams run, one over profile headers and one over trajectory fixes.  Each
keeps what can still matter: the latest version of every profile, and the last
fix of every float.  Both are choices among rows that depend neither on the
order of the rows nor on repeats.  So a batch only writes its own choice, and a
batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from thalassa.functions.geo import valid_position
from thalassa.functions.time import juld_to_timestamp
from thalassa.operators.dedup import first_per_key, keep_latest
from thalassa.session import checkpoint_root, new_output_path, use_utc
from thalassa.sources.catalog import KEYS, child_names, table_path
from thalassa.streaming.ingest_stream import IDLE_POLL, file_glob

# Batches after which all choices so far are written as one table.
BATCHES_APART = 32
POSITION = ["platform_number", "observed_at", "latitude", "longitude", "cycle_number"]


class ChosenRows:
    """Rows that ``choose`` has picked from a stream so far, in the folder ``path``.

    Every batch writes to a folder of its own, named by its number.  Now and
    then a choice among all batches is written too, so that reading never
    takes more than that and a few small folders.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType, choose: Callable[[DataFrame], DataFrame]) -> None:
        self.spark, self.path, self.schema, self.choose = spark, path, schema, choose

    def _folders(self, name: str) -> list[tuple[int, str]]:
        """Number and path of each finished folder below ``name``."""
        folders = [(int(child.split("-")[0]), f"{self.path}/{name}/{child}") for child in child_names(self.spark, f"{self.path}/{name}")]
        return sorted((number, folder) for number, folder in folders if "_SUCCESS" in child_names(self.spark, folder))

    def add(self, batch: DataFrame, number: int) -> None:
        self.choose(batch).write.parquet(f"{self.path}/batches/{number}-{uuid.uuid4().hex}")
        if (number + 1) % BATCHES_APART == 0:
            self.read().write.parquet(f"{self.path}/so_far/{number}-{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        whole = self._folders("so_far")[-1:]
        last = whole[0][0] if whole else -1
        folders = [folder for _, folder in whole] + [folder for number, folder in self._folders("batches") if number > last]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.choose(self.spark.read.schema(self.schema).parquet(*folders))


def latest_profiles(profiles: DataFrame) -> DataFrame:
    return keep_latest(profiles, KEYS["profiles"])


def usable_fixes(rows: DataFrame) -> DataFrame:
    """Rows with a time and a position on the globe, as positions."""
    rows = rows.withColumn("observed_at", juld_to_timestamp("juld"))
    return rows.where(F.col("observed_at").isNotNull() & valid_position("latitude", "longitude")).select(*POSITION)


def last_fixes(fixes: DataFrame) -> DataFrame:
    """The last position of each float; of equal times a profile's, then the smallest."""
    source = [F.col("source")] if "source" in fixes.columns else []
    return first_per_key(fixes, ["platform_number"], [
        F.desc("observed_at"), *source, F.asc("latitude"), F.asc("longitude"), F.asc_nulls_last("cycle_number")])


class LivePositions:
    """The state of both streams below ``path``, and the map that follows from it."""

    def __init__(self, spark: SparkSession, path: str, profile_schema: StructType) -> None:
        self.profiles = ChosenRows(spark, f"{path}/profiles", profile_schema, latest_profiles)
        fix_schema = "platform_number string, observed_at timestamp, latitude double, longitude double, cycle_number int"
        self.fixes = ChosenRows(spark, f"{path}/fixes", fix_schema, last_fixes)

    def start(self, profiles: DataFrame, trajectories: DataFrame, checkpoint: str, continuous: bool = True) -> list[StreamingQuery]:
        """Start a query for each stream; without ``continuous`` they end when all present rows are read."""
        trigger = {"processingTime": IDLE_POLL} if continuous else {"availableNow": True}
        streams = {"profiles": (profiles, self.profiles), "fixes": (usable_fixes(trajectories), self.fixes)}
        return [
            rows.writeStream.foreachBatch(kept.add).option("checkpointLocation", f"{checkpoint}/{name}").trigger(**trigger).start()
            for name, (rows, kept) in streams.items()
        ]

    def read(self) -> DataFrame:
        """One row per float with a known position."""
        by_profile = usable_fixes(self.profiles.read()).withColumn("source", F.lit("profile"))
        by_fix = self.fixes.read().withColumn("source", F.lit("trajectory"))
        return last_fixes(by_profile.unionByName(by_fix)).select(*POSITION, "source")


def live_float_positions_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Read profiles and trajectory fixes as streams and return the latest position of every float.

    ``run`` is the folder with the state of a run to go on with; by default a new one is made.
    """
    use_utc(spark)
    run = run or new_output_path(spark, "live_positions")
    checkpoint = f"{checkpoint_root(spark)}/live_positions/{run.rsplit('/', 1)[-1]}"
    paths = [table_path(data_dir, name) for name in ("profiles", "rtraj")]
    schemas = [spark.read.parquet(path).schema for path in paths]
    streams = [spark.readStream.schema(schema).parquet(file_glob(path)) for schema, path in zip(schemas, paths)]
    positions = LivePositions(spark, run, schemas[0])
    for query in positions.start(*streams, checkpoint, continuous=False):
        query.awaitTermination()
    return positions.read()
