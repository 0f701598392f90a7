"""Writers for exported datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from thalassa.session import PARQUET_CODEC


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as Parquet."""
    df.write.mode("overwrite").option("compression", PARQUET_CODEC).parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, compressed: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as CSV: a header row, missing values as
    empty fields, quotes escaped by doubling, blanks around values kept.

    ``single_file`` funnels the rows through one task to produce one part
    file; use it only for exports meant to be opened as one file.
    ``compressed`` writes gzip files, which suits wide tables that repeat
    much text; CSV readers open them as they do plain ones.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .option("header", True)
        .option("compression", "gzip" if compressed else "none")
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path))
