"""The data set's tables: reading them by name and describing them.

A data set is a folder holding one Parquet table per name
(``<folder>/<name>.parquet``).  The keyed float tables and their keys are
declared here once and shared by every job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Primary keys of the keyed float tables.
KEYS: dict[str, list[str]] = {
    "meta": ["platform_number"],
    "profiles": ["platform_number", "cycle_number"],
    "tech": ["platform_number", "cycle_number"],
    "sprof": ["platform_number", "cycle_number"],
    "measurements": ["platform_number", "cycle_number", "n_levels"],
}

# Version column per table; measurements are not versioned.
VERSION_COLUMN: dict[str, str | None] = {
    "meta": "date_update",
    "profiles": "date_update",
    "tech": "date_update",
    "sprof": "date_update",
    "measurements": None,
}

# Columns every table starts with; the rest are added as loaded files bring
# them.  Audit timestamps are filled with the load time on insert.
BASE_SCHEMAS: dict[str, str] = {
    "meta": "platform_number string, last_updated timestamp",
    "profiles": "platform_number string, cycle_number int",
    "tech": "platform_number string, cycle_number int",
    "sprof": "platform_number string, cycle_number int",
    "measurements": "platform_number string, cycle_number int, n_levels bigint",
    "rtraj": "platform_number string",
    "processedfiles": "filename string, processed_at timestamp",
}

KEYED_TABLES = ["meta", "profiles", "tech", "sprof", "measurements"]
LANDED_TABLES = ["meta", "profiles", "sprof", "tech", "measurements", "rtraj", "processedfiles"]
DATASET_TABLES = LANDED_TABLES + ["nc_files", "profile_vectors", "search_points", "vector_queries"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the data set folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether ``root`` holds the table, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jsc = spark.sparkContext._jsc
    path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = path.getFileSystem(jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, on any Hadoop file system; none if it is absent."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in system.listStatus(folder)] if system.exists(folder) else []


def simple_type(dt: T.DataType) -> str:
    return dt.simpleString()


def list_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each given table: 1-based position and Spark type name."""
    rows = [
        (name, pos, field.name, simple_type(field.dataType))
        for name, df in tables.items()
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count per table, as one small union of global counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("bigint").alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def dataset_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """The present tables among ``names``; a missing table is simply absent."""
    return {n: read_table(spark, root, n) for n in names if table_exists(spark, root, n)}


def table_or_empty(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table, or an empty one with its base columns when absent."""
    if table_exists(spark, root, name):
        return read_table(spark, root, name)
    return spark.createDataFrame([], BASE_SCHEMAS[name])


def create_tables(spark: SparkSession, root: str) -> list[str]:
    """Write each absent table of :data:`BASE_SCHEMAS` under ``root`` as an
    empty Parquet table with its base columns; returns the names created."""
    created = []
    for name, schema in BASE_SCHEMAS.items():
        if not table_exists(spark, root, name):
            spark.createDataFrame([], schema).write.parquet(table_path(root, name))
            created.append(name)
    return created
