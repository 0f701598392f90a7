"""Keyed merges that overwrite only the columns each file carries.

A load applies many files at once.  Each update row carries the names of
the columns its file has (``present``) and an ordering key; for every key
and column the merged value is the one of the last row, in that order, whose
file has the column - ``max_by(value, ordering)`` with the ordering NULL for
rows lacking the column.  Existing rows rank below every update, so columns
no file carries survive, and a column a file carries overwrites even with
NULL.  The merge is one aggregation with map-side partial combining, so a
hot key costs no more than its number of partial results.

Merging the same files again gives the same table: the merge is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thalassa.operators.dedup import nan_to_null

PRESENT = "__present"
ORDER = "__order"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def evolved_columns(existing: T.StructType, incoming: Sequence[tuple[str, str]],
                    sort_new: bool = True) -> list[tuple[str, str]]:
    """Existing columns with their types, then incoming columns not yet
    present (ascending by name unless ``sort_new`` is False); existing types
    never change."""
    have = {f.name for f in existing.fields}
    out = [(f.name, f.dataType.simpleString()) for f in existing.fields]
    new = [(c, t) for c, t in incoming if c not in have]
    if sort_new:
        new = sorted(new)
    seen = set()
    for c, t in new:
        if c not in seen:
            out.append((c, t))
            seen.add(c)
    return out


def conform(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """``df`` with exactly ``columns`` (missing ones NULL), cast with
    ``try_cast`` so a value of another type becomes NULL rather than failing."""
    have = set(df.columns)
    return df.select(*[
        (_q(c).try_cast(t) if c in have else F.lit(None).cast(t)).alias(c) for c, t in columns
    ])


def base_rows(table: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Existing rows as merge input: every column present, lowest order."""
    names = [c for c, _ in columns]
    return conform(table, columns).select(
        *[_q(c) for c in names],
        F.array(*[F.lit(c) for c in names]).alias(PRESENT),
        F.struct(F.lit(0).alias("source"), F.lit(0).alias("kind"), F.lit("").alias("file"),
                 F.lit(0).alias("record")).alias(ORDER),
    )


def update_rows(updates: DataFrame, columns: Sequence[tuple[str, str]], kind_rank: Column | int = 0,
                file_col: str = "filename", record_col: str = "record_idx") -> DataFrame:
    """Update rows as merge input, ordered by kind rank, file name and record.

    ``updates`` carries the names of its file's columns in ``__present``.
    """
    kind = kind_rank if isinstance(kind_rank, Column) else F.lit(kind_rank)
    order = F.struct(F.lit(1).alias("source"), kind.cast("int").alias("kind"),
                     F.col(file_col).cast("string").alias("file"),
                     F.col(record_col).cast("int").alias("record")).alias(ORDER)
    return updates.select(
        *[(_q(c).try_cast(t) if c in updates.columns else F.lit(None).cast(t)).alias(c) for c, t in columns],
        F.col(PRESENT), order)


def merge(base: DataFrame, updates: DataFrame, keys: Sequence[str], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per key: base rows overwritten column by column by updates.

    Both inputs come from :func:`base_rows` and :func:`update_rows`; update
    rows with a NULL key part are ignored.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & _q(k).isNotNull()
    rows = base.unionByName(updates.where(not_null))
    aggs = [
        F.max_by(_q(c), F.when(F.array_contains(F.col(PRESENT), F.lit(c)), F.col(ORDER))).alias(c)
        for c, _ in columns if c not in keys
    ]
    if not aggs:
        return rows.select(*[_q(k) for k in keys]).distinct()
    merged = rows.groupBy(*[_q(k) for k in keys]).agg(*aggs)
    return merged.select(*[_q(c) for c, _ in columns])


def collapse_levels(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, each column its greatest non-NULL, non-NaN value."""
    aggs = [F.max(nan_to_null(_q(f.name), f.dataType)).alias(f.name)
            for f in table.schema.fields if f.name not in keys]
    return table.groupBy(*[_q(k) for k in keys]).agg(*aggs).select(*[_q(c) for c in table.columns])


def merge_onto_collapsed(table: DataFrame, updates: DataFrame, keys: Sequence[str],
                         columns: Sequence[tuple[str, str]]) -> DataFrame:
    """:func:`merge` onto :func:`collapse_levels` of ``table`` in a single
    aggregation: per key and column, the last update whose file has the
    column wins; with no such update, the greatest non-NULL, non-NaN value
    of the existing rows stays.  One shuffle of the table instead of two.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & _q(k).isNotNull()
    base = conform(table, columns).select(
        "*", F.array().cast("array<string>").alias(PRESENT),
        F.lit(None).cast(updates.schema[ORDER].dataType).alias(ORDER), F.lit(False).alias("__upd"))
    rows = base.unionByName(updates.where(not_null).withColumn("__upd", F.lit(True)))
    aggs = []
    for c, t in columns:
        if c in keys:
            continue
        carried = F.col("__upd") & F.array_contains(F.col(PRESENT), F.lit(c))
        latest = F.max_by(_q(c), F.when(carried, F.col(ORDER)))
        kept = F.max(F.when(~F.col("__upd"), nan_to_null(_q(c), base.schema[c].dataType)))
        aggs.append(F.when(F.max(F.when(carried, F.lit(1))).isNotNull(), latest).otherwise(kept).alias(c))
    merged = rows.groupBy(*[_q(k) for k in keys]).agg(*aggs)
    return merged.select(*[_q(c) for c, _ in columns])
