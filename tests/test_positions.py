"""Live positions: late stale versions, ties, any order of arrival, and a stop inside a batch."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.errors import StreamingQueryException

from thalassa.streaming import positions

HEADER = "platform_number string, cycle_number int, date_update string, juld double, latitude double, longitude double"
FIX = "platform_number string, cycle_number int, juld double, latitude double, longitude double"

PROFILES = [
    ("1", 1, "20200103000000", 10.0, 1.0, 1.0),
    ("1", 1, "20200101000000", 99.0, 9.0, 9.0),      # a stale version with a later time
    ("1", 2, "20200101000000", 50.0, 5.0, 5.0),
    ("1", 2, "20200102000000", 50.0, math.nan, 5.0),  # the version that counts has no position
    ("2", 1, None, 20.0, 2.0, 2.0),
    ("3", 1, None, 5.0, 91.0, 0.0),
]
FIXES = [
    ("1", 1, 10.0, 0.0, 0.0),                         # a profile of the same time goes first
    ("2", 3, 21.0, 4.0, 1.0), ("2", None, 21.0, 3.0, 2.0), ("2", 8, 21.0, 3.0, 2.0), ("2", 8, 21.0, 3.0, 2.0),
    ("3", 1, None, 1.0, 1.0), ("4", None, 7.0, -90.0, 180.0),
]


def day(n):
    return dt.datetime(1950, 1, 1) + dt.timedelta(days=n)


EXPECTED = [
    ("1", day(10), 1.0, 1.0, 1, "profile"),
    ("2", day(21), 3.0, 2.0, 8, "trajectory"),
    ("4", day(7), -90.0, 180.0, None, "trajectory"),
]


class Stopping(positions.ChosenRows):
    """Stops in its third batch, once that batch's rows are written."""

    def add(self, batch, number):
        super().add(batch, number)
        if number == 2:
            raise InterruptedError("stopped inside a batch")


@pytest.mark.parametrize("step", [1, -1])
def test_order_batches_and_a_restart_change_nothing(spark, tmp_path, monkeypatch, step):
    monkeypatch.setattr(positions, "BATCHES_APART", 2)
    streams = []
    for name, rows, schema in (("profiles", PROFILES, HEADER), ("fixes", FIXES, FIX)):
        for row in rows[::step]:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/{name}")
        streams.append(stream)
    live = positions.LivePositions(spark, f"{tmp_path}/state", spark.read.parquet(f"{tmp_path}/profiles").schema)
    assert live.read().count() == 0

    kept = live.profiles
    live.profiles = Stopping(spark, kept.path, kept.schema, kept.choose)
    queries = live.start(*streams, f"{tmp_path}/checkpoint", continuous=False)
    with pytest.raises(StreamingQueryException):
        queries[0].awaitTermination()
    queries[1].awaitTermination()

    live.profiles = kept
    for query in live.start(*streams, f"{tmp_path}/checkpoint", continuous=False):
        query.awaitTermination()
    assert sorted(tuple(r) for r in live.read().collect()) == EXPECTED
