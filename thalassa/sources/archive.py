"""The incoming NetCDF archive: listing candidate files and decoding them.

An archive is a root folder with one sub-folder per file kind
(``<root>/<kind>_files/<name>.nc``).  Its listing has the shape Spark's
``binaryFile`` source returns (path, modification time, length, content),
whether it comes from that source or from a stored listing table.

Decoding is the one step that runs Python in the executors: a
``mapInArrow`` over the files turns each file's bytes into one row holding
its dimensions, global attributes and variables (values as flat arrays).
Everything downstream - records, levels, headers, catalogs - is a narrow
Spark projection or ``explode`` of that row, so no shuffle is needed between
reading a file and producing its rows.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thalassa.session import ship_code
from thalassa.sources import netcdf as nc

KINDS = ["meta", "prof", "tech", "sprof", "rtraj"]

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Decoded files handed back to Spark at once.
DECODE_BATCH_FILES = 64


def candidate_pattern(root: str) -> str:
    root = root.rstrip("/")
    return r"^\Q" + root + r"\E/(" + "|".join(KINDS) + r")_files/([^/]*\.nc)\z"


def scan_nc_folders(listing: DataFrame, root: str) -> DataFrame:
    """Candidate files: directly inside a kind folder, name ending in ``.nc``
    (case-sensitive).  Content is not inspected."""
    pat = candidate_pattern(root)
    return listing.where(F.col("path").rlike(pat)).select(
        "path",
        F.regexp_extract("path", pat, 1).alias("kind"),
        F.regexp_extract("path", pat, 2).alias("filename"),
    )


def unseen_files(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidates whose base name the ledger has not recorded (exact match).

    The ledger side is reduced to its distinct names before the anti-join.
    """
    names = ledger.select(F.col("filename")).where(F.col("filename").isNotNull()).distinct()
    return candidates.join(names, on="filename", how="left_anti")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """List the archive with the ``binaryFile`` source, restricted to the kind
    folders and ``*.nc`` names; sub-folders are not searched."""
    root = root.rstrip("/")
    paths = [f"{root}/{k}_files" for k in KINDS]
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    present = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        if hp.getFileSystem(conf).exists(hp):
            present.append(p)
    if not present:
        return spark.createDataFrame([], LISTING_SCHEMA)
    return binary_files(spark, present, pathGlobFilter="*.nc", recursiveFileLookup=False)


def binary_files(spark: SparkSession, paths: list[str], **options: str | bool) -> DataFrame:
    """Files below ``paths`` as rows of the listing, empty ones included.

    The ``binaryFile`` source gives no rows for empty files.  They are found
    in its list of file names, which Spark's driver holds in any case.
    """
    files = spark.read.format("binaryFile").options(**options).load(paths)
    names = [re.sub("^file:/+", "file:/", unquote(name)) for name in files.inputFiles()]
    files = files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    listed = spark.createDataFrame(pa.table({"path": pa.array(names, pa.string())}))
    empty = listed.join(files.select("path"), "path", "left_anti").select(
        "path", F.lit(None).cast("timestamp").alias("modification_time"), F.lit(0).cast("bigint").alias("length"),
        F.lit(b"").alias("content"))
    return files.unionByName(empty)


# ---------------------------------------------------------------- decoding

DIM_T = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("is_unlimited", T.BooleanType()),
])
ATT_T = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("nc_type", T.StringType()),
    T.StructField("text_value", T.StringType()),
    T.StructField("num_values", T.ArrayType(T.DoubleType())),
])
VAR_T = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("lname", T.StringType()),
    T.StructField("nc_type", T.StringType()),
    T.StructField("dims", T.ArrayType(T.StringType())),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("n_attributes", T.IntegerType()),
    T.StructField("joined", T.BooleanType()),
    T.StructField("num_values", T.ArrayType(T.DoubleType())),
    T.StructField("str_values", T.ArrayType(T.StringType())),
    T.StructField("first_numbers", T.ArrayType(T.DoubleType())),
    T.StructField("first_texts", T.ArrayType(T.StringType())),
])
DECODED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("num_records", T.IntegerType()),
    T.StructField("dims", T.ArrayType(DIM_T)),
    T.StructField("attributes", T.ArrayType(ATT_T)),
    T.StructField("variables", T.ArrayType(VAR_T)),
])


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(dt)


ARROW_DECODED = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in DECODED_SCHEMA.fields])


def decode_one(path: str, content: bytes, wanted: Collection[str] | None = None) -> dict:
    """Decoded fields of one file; unreadable files carry a reason and error.

    ``wanted`` are lower-cased names of variables; the values of others are not
    decoded and the others left out."""
    try:
        f = nc.parse(content)
    except nc.NetCDFError as e:
        return {"path": path, "reason": e.reason, "error": str(e), "num_records": None,
                "dims": None, "attributes": None, "variables": None}
    except Exception as e:  # any other defect of the bytes is a format error
        return {"path": path, "reason": "unknown_format", "error": f"unknown_format: {e}",
                "num_records": None, "dims": None, "attributes": None, "variables": None}
    joinable = nc.joinable_dimensions(f)
    variables = []
    for i, v in enumerate(f.variables):
        if wanted is not None and v.name.lower() not in wanted:
            continue
        is_char = v.nc_type == "char"
        join = is_char and bool(v.dims) and v.dims[-1] in joinable
        variables.append({
            "position": i,
            "name": v.name,
            "lname": v.name.lower(),
            "nc_type": v.nc_type,
            "dims": v.dims,
            "shape": v.shape,
            "n_attributes": len(v.attributes),
            "joined": join,
            "num_values": None if is_char else nc.numeric_values(v),
            "str_values": nc.char_strings(v, join) if is_char else None,
            "first_numbers": None if is_char else nc.first_numbers(v),
            "first_texts": nc.first_texts(v) if is_char else None,
        })
    attributes = [{
        "position": i,
        "name": a.name,
        "nc_type": a.nc_type,
        "text_value": a.values if a.nc_type == "char" else None,
        "num_values": None if a.nc_type == "char" else a.values.astype("float64").tolist(),
    } for i, a in enumerate(f.attributes)]
    dims = [{"position": i, "name": d.name, "size": d.size, "is_unlimited": d.is_unlimited}
            for i, d in enumerate(f.dimensions)]
    return {"path": path, "reason": None, "error": None, "num_records": f.num_records,
            "dims": dims, "attributes": attributes, "variables": variables}


def _decode_batches(batches: Iterator[pa.RecordBatch], wanted: Collection[str] | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, DECODE_BATCH_FILES):
            files = batch.slice(start, DECODE_BATCH_FILES).to_pylist()
            rows = [decode_one(f["path"], f["content"], wanted) | {"kind": f["kind"], "filename": f["filename"]}
                    for f in files]
            yield pa.RecordBatch.from_pylist(rows, schema=ARROW_DECODED)


def decode_files(files: DataFrame, variables: Collection[str] | None = None, spread: bool = True) -> DataFrame:
    """One decoded row per file of ``files`` (columns ``path``, ``kind``,
    ``filename`` and ``content``), with all variables or those named in lower case.

    Each task decodes the files of its own input split, so decoding is as
    parallel as the listing, and a task holds no more bytes than its split.
    Few splits are first spread over all cores unless ``spread`` is False.
    """
    spark = files.sparkSession
    ship_code()
    files = files.select("path", "kind", "filename", "content")
    # A listing stored as few large Parquet row groups arrives in fewer
    # splits than there are cores; spread its files before decoding.  A
    # listing of many splits (the binaryFile source) is decoded in place.
    parallelism = spark.sparkContext.defaultParallelism
    if spread and files.rdd.getNumPartitions() < parallelism:
        files = files.repartition(parallelism)
    wanted = None if variables is None else frozenset(variables)
    return files.mapInArrow(lambda batches: _decode_batches(batches, wanted), DECODED_SCHEMA)


# ------------------------------------------------------------ derived views


def var(name: str) -> Column:
    """The decoded variable with lower-cased name ``name`` (NULL if absent)."""
    return F.try_element_at(F.filter(F.col("variables"), lambda v: v["lname"] == F.lit(name)), F.lit(1))


def dim_size(name: str) -> Column:
    """Size of the named dimension (NULL if absent)."""
    return F.try_element_at(F.filter(F.col("dims"), lambda d: d["name"] == F.lit(name)), F.lit(1))["size"]


def readable(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def decode_nc_rows(decoded: DataFrame) -> DataFrame:
    """Long table: one row per (file, variable), or one error row per file."""
    ok = readable(decoded).select("path", "kind", F.explode("variables").alias("v")).select(
        "path", "kind",
        F.col("v.lname").alias("variable"),
        F.col("v.dims").alias("dims"),
        F.col("v.shape").alias("shape"),
        F.col("v.num_values").alias("num_values"),
        F.col("v.str_values").alias("str_values"),
        F.lit(None).cast("string").alias("error"),
    )
    bad = decoded.where(F.col("reason").isNotNull()).select(
        "path", "kind",
        F.lit(None).cast("string").alias("variable"),
        F.lit(None).cast("array<string>").alias("dims"),
        F.lit(None).cast("array<int>").alias("shape"),
        F.lit(None).cast("array<double>").alias("num_values"),
        F.lit(None).cast("array<string>").alias("str_values"),
        F.col("error"),
    )
    return ok.unionByName(bad)


def archive_catalog(decoded: DataFrame) -> DataFrame:
    """Structure of every readable file: one row per variable, name as stored."""
    return readable(decoded).select("path", F.explode("variables").alias("v")).select(
        "path",
        F.col("v.name").alias("variable"),
        F.col("v.nc_type").alias("nc_type"),
        F.col("v.dims").alias("dims"),
        F.col("v.shape").alias("shape"),
        F.col("v.n_attributes").alias("n_attributes"),
        F.col("v.first_numbers").alias("first_numbers"),
        F.col("v.first_texts").alias("first_texts"),
    )


def archive_dimensions(decoded: DataFrame) -> DataFrame:
    return readable(decoded).select("path", F.explode("dims").alias("d")).select(
        "path",
        F.col("d.position").alias("position"),
        F.col("d.name").alias("dimension"),
        F.col("d.size").alias("size"),
        F.col("d.is_unlimited").alias("is_unlimited"),
    )


def archive_global_attributes(decoded: DataFrame) -> DataFrame:
    return readable(decoded).select("path", F.explode("attributes").alias("a")).select(
        "path",
        F.col("a.name").alias("attribute"),
        F.col("a.nc_type").alias("nc_type"),
        F.col("a.text_value").alias("text_value"),
        F.col("a.num_values").alias("num_values"),
    )


def quarantine(decoded: DataFrame) -> DataFrame:
    """Unreadable files with the reason they were set aside."""
    return decoded.where(F.col("reason").isNotNull()).select("path", "kind", "filename", "reason")
