"""Session helpers: time zone, output and checkpoint locations."""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.thalassa.output.dir"
# Long texts that many rows repeat leave Parquet's dictionaries; this codec finds them again.
PARQUET_CODEC = "zstd"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every timestamp in the data set is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def output_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their results.

    ``spark.thalassa.output.dir`` wins, then the shared checkpoint folder.
    Only where neither is set is it the session's warehouse directory, which
    may be a local folder; a warning says so.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if not shared:
            shared = spark.conf.get("spark.sql.warehouse.dir")
            logging.getLogger(__name__).warning("no %s or spark.checkpoint.dir set; writing to %s", OUTPUT_DIR_KEY, shared)
        root = shared.rstrip("/") + "/thalassa"
    return root.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one job's output."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{name}/run-{stamp}-{uuid.uuid4().hex[:10]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to a folder under the output root only when the setting is
    absent (as in local tests), and records it on the SparkContext so that
    ``DataFrame.checkpoint()`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = output_root(spark) + "/_checkpoints"
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint root and read back.

    This cuts its lineage as a checkpoint does, and later steps read only the
    columns that they need.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}/{uuid.uuid4().hex}"
    df.write.option("compression", PARQUET_CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_code() -> None:
    """Serialize this package's functions by value into Python tasks, so
    executors need no installed copy of it (only PySpark, NumPy, PyArrow)."""
    import thalassa
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(thalassa)
