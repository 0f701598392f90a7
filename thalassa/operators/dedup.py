"""Keeping one row per key: latest version, last record in a file, latest observation.

Each rule is a ``row_number() == 1`` over a window with a total order, which
Spark plans as a WindowGroupLimit: every map task keeps its own top row per
key before the shuffle, so only one candidate per key and task crosses the
network even when one key holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ORDERABLE_SKIP = (T.MapType,)


def nan_to_null(c: Column, dtype: T.DataType) -> Column:
    """NaN as NULL for floating columns; other types unchanged."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Every floating-point NaN in ``df`` as NULL."""
    return df.select(
        [nan_to_null(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields]
    )


def _tiebreak(df: DataFrame, used: Sequence[str]) -> list[Column]:
    used = set(used)
    return [
        F.col(f"`{f.name}`").asc_nulls_last()
        for f in df.schema.fields
        if f.name not in used and not isinstance(f.dataType, _ORDERABLE_SKIP)
    ]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``; NULL keys form groups."""
    # A table of key columns only has nothing else to order by; its rows of
    # one key are identical.
    order = list(order) or [F.col(f"`{k}`") for k in keys]
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order)
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def latest_version_order(df: DataFrame, keys: Sequence[str], version: str = "date_update",
                         observed: str | None = "juld") -> list[Column]:
    """Greatest version text first (NULL last), then greatest ``observed``
    (NULL and NaN last), then the remaining columns ascending, NULLs last."""
    order = [F.col(version).desc_nulls_last()] if version in df.columns else []
    used = list(keys) + [version]
    if observed and observed in df.columns:
        dtype = df.schema[observed].dataType
        order.append(nan_to_null(F.col(observed), dtype).desc_nulls_last())
        used.append(observed)
    return order + _tiebreak(df, used)


def keep_latest(df: DataFrame, keys: Sequence[str], version: str = "date_update",
                observed: str | None = "juld") -> DataFrame:
    """One row per key: the latest version by ``version`` text.

    Ties go to the greatest ``observed`` value, then to the row whose other
    columns, in table order, are smallest.  Rows come back unchanged, and the
    result is a fixed point: applying it again changes nothing.
    """
    return first_per_key(df, keys, latest_version_order(df, keys, version, observed))


def stale_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows beyond the first per key (NULL key parts count as values), as one
    ``stale_rows`` value; 0 for an empty table or unique keys."""
    per_key = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("stale_rows"))


def keep_last_in_file(records: DataFrame, keys: Sequence[str] = ("platform_number", "cycle_number"),
                      file_col: str = "path", record_col: str = "record_idx") -> DataFrame:
    """Within each file, the record with the greatest index per key."""
    return first_per_key(records, [file_col, *keys], [F.col(record_col).desc()])


def latest_observation_order(df: DataFrame, keys: Sequence[str], observed: str = "juld",
                             readings: Sequence[str] = ("pres", "temp", "psal")) -> list[Column]:
    """Greatest ``observed`` first (NULL and NaN last), then the smallest
    readings, then the remaining columns ascending, NULLs last."""
    order = []
    used = list(keys)
    if observed in df.columns:
        order.append(nan_to_null(F.col(observed), df.schema[observed].dataType).desc_nulls_last())
        used.append(observed)
    for r in readings:
        if r in df.columns:
            order.append(nan_to_null(F.col(r), df.schema[r].dataType).asc_nulls_last())
            used.append(r)
    for f in df.schema.fields:
        if f.name not in used and not isinstance(f.dataType, _ORDERABLE_SKIP):
            order.append(nan_to_null(F.col(f"`{f.name}`"), f.dataType).asc_nulls_last())
    return order


def keep_latest_observation(df: DataFrame, keys: Sequence[str] = ("platform_number", "cycle_number", "n_levels"),
                            observed: str = "juld") -> DataFrame:
    """One row per float, cycle and level: the latest observation.

    NaN is treated as NULL in the ordering and comes out as NULL.
    """
    keys = [k for k in keys if k in df.columns]
    return nans_to_nulls(first_per_key(df, keys, latest_observation_order(df, keys, observed)))
