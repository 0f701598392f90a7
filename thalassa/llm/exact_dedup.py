"""Exact deduplication of documents by content hash, checked byte by byte.

Texts are equal when they are identical after each run of ASCII whitespace is
replaced by one space.  Documents are grouped by the 128-bit hash of that text
and by the text itself, so that two texts with one hash stay apart.  Copies
collapse in the map tasks already, which keeps a group with a large share of
all rows from landing in one task.

Defined results: NULL text counts as empty, and empty texts are equal.  Rows
that repeat a ``doc_id`` and its text share one verdict in :func:`copy_groups`,
and one of them stays in :func:`drop_copies`.  A NULL ``doc_id`` stays only where
no copy has an id.  Different texts under one id are told apart.  Other columns
are neither read nor changed, whatever their names; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thalassa.session import stored
from thalassa.sources.catalog import read_table

# Runs that are not a single space already; those need no replacement.
WHITESPACE_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised_text(text: Column) -> Column:
    """``text`` with each run of ASCII whitespace as one space, NULL as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE_RUNS, " ")


def copy_groups(docs: DataFrame) -> DataFrame:
    """Per document the group of equal texts it belongs to.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``: the smallest
    id of the group, its number of rows, whether this row stays, and the
    SHA-256 of the normalised text.
    """
    contents = docs.select("doc_id", normalised_text(F.col("text")).alias("content"))
    groups = (
        contents.groupBy(F.md5("content").alias("hash"), "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    # The two digests only lead a row back to its group; the grouping above compared the texts.
    rows = contents.select("doc_id", F.md5("content").alias("hash"), F.sha2("content", 256).alias("text_sha256"))
    return rows.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """A stored copy of ``docs`` whose rows have a number of their own, and the
    name of its column.  Ids may repeat or be missing, these numbers do not."""
    key = "row_key"
    while key in docs.columns:
        key += "_"
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "documents"), key


def without_rows(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose ``key`` is in the only column of ``dropped``, nor the key itself."""
    return rows.join(dropped.toDF(key), key, "left_anti").drop(key)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, the one with the smallest id.

    A row with an id goes before one without, and of rows that repeat an id and
    its text the first stays.
    """
    rows, key = with_row_keys(docs)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(key).alias("row"))
    copies = copy_groups(rows.select(place.alias("doc_id"), "text")).where(~F.col("kept"))
    return without_rows(rows, key, copies.select("doc_id.row"))


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy group of every document in the ``documents`` table."""
    return copy_groups(read_table(spark, data_dir, "documents"))
