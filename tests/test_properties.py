"""Properties of the keyed operators: partitioning does not change results,
and merging files in several batches equals merging them at once."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from thalassa.operators import merge as mg
from thalassa.operators.dedup import keep_latest

COLS = [("k", "int"), ("a", "int"), ("b", "int")]
# Made-up update rows: key, values, which columns the file carries, file name, record.
UPDATES = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 9) | st.none(), st.integers(0, 9) | st.none(),
              st.sampled_from([["k", "a"], ["k", "b"], ["k", "a", "b"]]),
              st.sampled_from(["f1.nc", "f2.nc", "f3.nc", "f4.nc"]), st.integers(0, 3)),
    min_size=1, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@SETTINGS
@given(updates=UPDATES)
def test_merge_in_batches_equals_merge_at_once(spark, updates):
    schema = "k int, a int, b int, __present array<string>, filename string, record_idx int"
    base_table = spark.createDataFrame([(0, 1, 1), (2, 2, 2)], "k int, a int, b int")
    files = sorted({u[4] for u in updates})
    at_once = mg.merge(mg.base_rows(base_table, COLS),
                       mg.update_rows(spark.createDataFrame(updates, schema), COLS), ["k"], COLS)
    table = base_table
    for f in files:
        batch = spark.createDataFrame([u for u in updates if u[4] == f], schema)
        table = mg.merge(mg.base_rows(table, COLS), mg.update_rows(batch, COLS), ["k"], COLS)
    assert _rows(table) == _rows(at_once)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2),
                               st.sampled_from(["20200101000000", "20210101000000", "", None]),
                               st.floats(0, 10) | st.just(float("nan")) | st.none(), st.integers(0, 5) | st.none()),
                     min_size=1, max_size=30))
def test_keep_latest_ignores_partitioning(spark, rows):
    df = spark.createDataFrame(rows, "platform_number int, cycle_number int, date_update string, juld double, x int")
    keys = ["platform_number", "cycle_number"]
    one = _rows(keep_latest(df.coalesce(1), keys))
    many = _rows(keep_latest(df.repartition(5), keys))
    assert one == many
    assert _rows(keep_latest(keep_latest(df, keys), keys)) == one
