"""From decoded files to rows: records, levels and header columns.

A decoded file row holds each variable's values as one flat row-major array.
These functions turn such rows into table rows with narrow projections and
``explode``: a file's rows are produced in the task that decoded it.

Record dimension: ``N_PROF`` in profile files, ``N_MEASUREMENT`` in
trajectory files, ``N_CYCLE`` otherwise when present; files without any
(meta, tech) give one record.  Level dimension: ``N_LEVELS``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thalassa.functions.text import calibration_entries, equation_type, sampling_summary
from thalassa.sources.archive import dim_size, readable, var

RECORD_DIMENSIONS = ["N_PROF", "N_MEASUREMENT", "N_CYCLE"]
LEVEL_DIMENSION = "N_LEVELS"

# Header columns of profile records and their types.
RECORD_COLUMNS = [
    ("platform_number", "string"), ("cycle_number", "int"), ("direction", "string"),
    ("data_mode", "string"), ("data_centre", "string"), ("juld", "double"),
    ("latitude", "double"), ("longitude", "double"), ("vertical_sampling_scheme", "string"),
]
# Level variables of profile files and their types.
LEVEL_COLUMNS = [
    ("pres", "double"), ("temp", "double"), ("psal", "double"),
    ("pres_qc", "string"), ("temp_qc", "string"), ("psal_qc", "string"),
    ("pres_adjusted", "double"), ("temp_adjusted", "double"), ("psal_adjusted", "double"),
    ("doxy", "double"),
]
# Columns of a meta file's header row and their types.
META_SCALAR_COLUMNS = [
    ("data_type", "string"), ("platform_number", "string"), ("platform_type", "string"),
    ("float_serial_no", "string"), ("project_name", "string"), ("pi_name", "string"),
    ("date_update", "string"), ("launch_date", "string"), ("launch_latitude", "double"),
    ("launch_longitude", "double"), ("parameter", "string"),
    ("predeployment_calib_coefficient", "string"), ("predeployment_calib_equation", "string"),
]

# Derived header columns: source variable -> (derived name, derivation).
DERIVED_COLUMNS = {
    "vertical_sampling_scheme": ("sampling_scheme_summary", sampling_summary),
    "predeployment_calib_equation": ("calibration_equation_type", equation_type),
}
CALIBRATION_SOURCE = "predeployment_calib_coefficient"


def effective_dims(v: Column) -> Column:
    """Dimensions after joining char arrays along their string dimension."""
    return F.when(v["joined"], F.slice(v["dims"], 1, F.greatest(F.size(v["dims"]) - 1, F.lit(0)))).otherwise(v["dims"])


def values_as(v: Column, dtype: str) -> Column:
    """The variable's values as an array of ``dtype``."""
    if dtype == "string":
        return F.coalesce(v["str_values"], F.transform(v["num_values"], lambda x: x.cast("string")))
    return F.transform(v["num_values"], lambda x: x.try_cast(dtype) if dtype != "double" else x)


def record_dimension() -> Column:
    """Name of the file's record dimension, NULL when it has none."""
    names = F.transform(F.col("dims"), lambda d: d["name"])
    out = F.lit(None).cast("string")
    for d in reversed(RECORD_DIMENSIONS):
        out = F.when(F.array_contains(names, F.lit(d)), F.lit(d)).otherwise(out)
    return out


def header_value(values: Column, along: Column, record: Column) -> Column:
    """Element ``record`` of a variable along the record dimension, else its
    first element (NULL when empty or absent)."""
    return F.when(along, F.try_element_at(values, record + 1)).otherwise(F.try_element_at(values, F.lit(1)))


def _along(v: Column, rec_dim: Column) -> Column:
    eff = effective_dims(v)
    return (F.size(eff) == 1) & (F.try_element_at(eff, F.lit(1)) == rec_dim)


def _eligible(v: Column, rec_dim: Column) -> Column:
    """Header variable: not on the level dimension, and either along the
    record dimension or of at most one dimension once char arrays are joined."""
    eff = effective_dims(v)
    return ~F.array_contains(v["dims"], F.lit(LEVEL_DIMENSION)) & (
        _along(v, rec_dim) | (F.size(eff) <= 1))


def _records(files: DataFrame) -> DataFrame:
    """Files with their record dimension and count; a file without a record
    dimension has one record."""
    rec = record_dimension()
    return files.withColumn("__rec_dim", rec).withColumn(
        "__n_records", F.when(F.col("__rec_dim").isNull(), F.lit(1)).otherwise(dim_size_col("__rec_dim")))


def dim_size_col(name_col: str) -> Column:
    return F.try_element_at(F.filter(F.col("dims"), lambda d: d["name"] == F.col(name_col)), F.lit(1))["size"]


def _indices(n: Column) -> Column:
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def header_rows(decoded: DataFrame, columns: Sequence[tuple[str, str]], kinds: Sequence[str] | None = None,
                present_col: str | None = None) -> DataFrame:
    """One row per record of each readable file with the given header columns.

    ``columns`` are (lower-cased variable name, type).  A column the file lacks,
    or whose variable is not a header variable, is NULL.  With ``present_col``
    the rows also carry the names of the columns their file has.
    """
    files = readable(decoded)
    if kinds is not None:
        files = files.where(F.col("kind").isin(list(kinds)))
    files = _records(files)
    rec_dim = F.col("__rec_dim")
    projected = [F.col("path"), F.col("kind"), F.col("filename"), F.col("__n_records")]
    present = []
    for name, dtype in columns:
        v = var(name)
        ok = v.isNotNull() & _eligible(v, rec_dim)
        projected.append(F.when(ok, values_as(v, dtype)).alias(f"__v_{name}"))
        projected.append(F.coalesce(ok & _along(v, rec_dim), F.lit(False)).alias(f"__a_{name}"))
        present.append(F.when(ok, F.lit(name)))
    if present_col:
        projected.append(F.filter(F.array(*present), lambda x: x.isNotNull()).alias(present_col))
    slim = files.select(*projected)
    exploded = slim.select("*", F.explode(_indices(F.col("__n_records"))).alias("record_idx"))
    out = [F.col("path"), F.col("kind"), F.col("filename"), F.col("record_idx").cast("int").alias("record_idx")]
    for name, dtype in columns:
        out.append(header_value(F.col(f"__v_{name}"), F.col(f"__a_{name}"), F.col("record_idx")).cast(dtype).alias(name))
    if present_col:
        out.append(F.col(present_col))
    return exploded.select(*out)


def record_headers(decoded: DataFrame) -> DataFrame:
    """Header rows of every profile record of readable prof and sprof files."""
    rows = header_rows(decoded, RECORD_COLUMNS, kinds=["prof", "sprof"])
    return rows.select("path", "record_idx", *[c for c, _ in RECORD_COLUMNS])


def file_scalars(decoded: DataFrame) -> DataFrame:
    """Header row of each readable meta file."""
    rows = header_rows(decoded, META_SCALAR_COLUMNS, kinds=["meta"])
    return rows.select("path", *[c for c, _ in META_SCALAR_COLUMNS])


LEVEL_KEY_COLUMNS = [("platform_number", "string"), ("cycle_number", "int")]


def explode_levels(decoded: DataFrame, kinds: Sequence[str] = ("prof", "sprof"),
                   present_col: str | None = None,
                   record_columns: Sequence[tuple[str, str]] = LEVEL_KEY_COLUMNS) -> DataFrame:
    """One row per (file, record, level), padding levels included.

    Each level row carries ``record_columns`` of its record (platform and
    cycle by default).  Level values of variables on (record, level) are
    taken per element; a variable on the level dimension alone repeats on
    every record; a variable the file lacks is NULL.
    """
    files = readable(decoded).where(F.col("kind").isin(list(kinds)))
    n_prof = F.coalesce(dim_size("N_PROF"), F.lit(1))
    n_lev = F.coalesce(dim_size(LEVEL_DIMENSION), F.lit(0))
    proj = [
        F.col("path"), F.col("kind"), F.col("filename"),
        n_prof.alias("__np"), n_lev.alias("__nl"),
    ]
    for name, dtype in record_columns:
        v = var(name)
        src = "string" if dtype == "string" else "double"
        proj.append(F.when(v.isNotNull() & ~F.array_contains(v["dims"], F.lit(LEVEL_DIMENSION)),
                           values_as(v, src)).alias(f"__h_{name}"))
        proj.append(_along_record_flag(v).alias(f"__ha_{name}"))
    present = []
    for name, dtype in LEVEL_COLUMNS:
        v = var(name)
        on_levels = v.isNotNull() & F.array_contains(v["dims"], F.lit(LEVEL_DIMENSION))
        proj.append(F.when(on_levels, values_as(v, dtype)).alias(f"__v_{name}"))
        proj.append(F.coalesce(F.size(v["dims"]) == 1, F.lit(False)).alias(f"__one_{name}"))
        present.append(F.when(on_levels, F.lit(name)))
    if present_col:
        proj.append(F.filter(F.array(*present), lambda x: x.isNotNull()).alias(present_col))
    slim = files.select(*proj)
    nl = F.col("__nl")

    def level(k: Column) -> Column:
        rec = F.floor(k / nl).cast("int")
        lev = k - rec * nl
        fields = [rec.alias("record_idx"), lev.cast("bigint").alias("n_levels")]
        for name, dtype in record_columns:
            fields.append(header_value(F.col(f"__h_{name}"), F.col(f"__ha_{name}"), rec).try_cast(dtype).alias(name))
        for name, dtype in LEVEL_COLUMNS:
            idx = F.when(F.col(f"__one_{name}"), lev + 1).otherwise(k + 1)
            fields.append(F.try_element_at(F.col(f"__v_{name}"), idx).cast(dtype).alias(name))
        return F.struct(*fields)

    total = F.col("__np") * nl
    extra = [F.col(present_col)] if present_col else []
    exploded = slim.select("path", "kind", "filename", *extra,
                           F.explode(F.transform(_indices(total), level)).alias("l"))
    cols = ["record_idx", "n_levels"] + [c for c, _ in record_columns] + [c for c, _ in LEVEL_COLUMNS]
    return exploded.select("path", "kind", "filename", *[F.col(f"l.`{c}`").alias(c) for c in cols], *extra)


def _along_record_flag(v: Column) -> Column:
    eff = effective_dims(v)
    return F.coalesce((F.size(eff) == 1) & (F.try_element_at(eff, F.lit(1)) == F.lit("N_PROF")), F.lit(False))


def sampling_summaries(headers: DataFrame) -> DataFrame:
    return headers.select("path", "record_idx",
                          sampling_summary(F.col("vertical_sampling_scheme")).alias("sampling_scheme_summary"))


def calibration_coefficients(scalars: DataFrame) -> DataFrame:
    """One row per (meta file, coefficient) parsed from its coefficient text."""
    return scalars.select("path", "platform_number",
                          F.explode(calibration_entries(F.col(CALIBRATION_SOURCE))).alias("c")).select(
        "path", "platform_number", F.col("c.coefficient").alias("coefficient"), F.col("c.value").alias("value"))


def equation_types(scalars: DataFrame) -> DataFrame:
    return scalars.select("path", "platform_number",
                          equation_type(F.col("predeployment_calib_equation")).alias("calibration_equation_type"))


# ---------------------------------------------------------- header schemas

NC_TYPE_TO_SQL = {"float": "double", "double": "double", "byte": "bigint", "short": "bigint",
                  "int": "bigint", "char": "string"}


def header_variables(decoded: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Distinct (kind, column, type) of the header variables the files bring,
    with the first position at which a file declares each."""
    files = _records(readable(decoded).where(F.col("kind").isin(list(kinds))))
    rec_dim = F.col("__rec_dim")
    mapping = F.create_map(*[x for k, t in NC_TYPE_TO_SQL.items() for x in (F.lit(k), F.lit(t))])
    cells = files.select("kind", F.explode(F.filter(F.col("variables"), lambda v: _eligible(v, rec_dim))).alias("v"))
    return cells.groupBy("kind", F.col("v.lname").alias("column_name"),
                         F.element_at(mapping, F.col("v.nc_type")).alias("data_type")).agg(
        F.min("v.position").alias("position"))


def fit_header_columns_by_kind(decoded: DataFrame, kinds: Sequence[str], order: str = "name"
                               ) -> dict[str, list[tuple[str, str]]]:
    """:func:`fit_header_columns` for several kinds from one aggregation."""
    rows = header_variables(decoded, kinds).collect()
    return {k: _fitted([r for r in rows if r["kind"] == k], order) for k in kinds}


def fit_header_columns(decoded: DataFrame, kinds: Sequence[str], order: str = "name") -> list[tuple[str, str]]:
    """Header columns with their inferred types, sorted by name (or by first
    position in the files); a bounded collect, one row per distinct name."""
    return _fitted(header_variables(decoded, kinds).collect(), order)


def _fitted(rows, order: str) -> list[tuple[str, str]]:
    found: dict[str, tuple[str, int]] = {}
    rank = {"double": 0, "bigint": 1, "string": 2}
    for r in rows:
        prev = found.get(r["column_name"])
        if prev is None:
            found[r["column_name"]] = (r["data_type"], r["position"])
        else:
            t = r["data_type"] if rank[r["data_type"]] > rank[prev[0]] else prev[0]
            found[r["column_name"]] = (t, min(prev[1], r["position"]))
    if order == "position":
        return [(c, t) for c, (t, _) in sorted(found.items(), key=lambda kv: (kv[1][1], kv[0]))]
    return [(c, t) for c, (t, _) in sorted(found.items())]


def derive_header_columns(rows: DataFrame, columns: Sequence[tuple[str, str]], present_col: str,
                          calibration_keys: Sequence[str] = ()) -> DataFrame:
    """Apply the load's derivations to raw header rows: sampling text to its
    summary, equation text to its class, coefficient text to ``calib_*``
    columns.  The present-column list is renamed alongside."""
    names = [c for c, _ in columns]
    out = [F.col(c) for c in rows.columns if c not in names and c != present_col]
    present = F.col(present_col)
    for name in names:
        if name in DERIVED_COLUMNS:
            new, fn = DERIVED_COLUMNS[name]
            out.append(fn(F.col(name)).alias(new))
            present = F.transform(present, _renamer(name, new))
        elif name == CALIBRATION_SOURCE:
            entries = F.map_from_entries(calibration_entries(F.col(name)))
            for key in calibration_keys:
                out.append(F.try_element_at(entries, F.lit(key)).alias(key))
            has = F.array_contains(present, F.lit(name))
            present = F.array_union(
                F.filter(present, _not_equal(name)),
                F.when(has, F.map_keys(entries)).otherwise(F.array().cast("array<string>")))
        else:
            out.append(F.col(name))
    out.append(present.alias(present_col))
    return rows.select(*out)


def _renamer(old: str, new: str):
    return lambda x: F.when(x == F.lit(old), F.lit(new)).otherwise(x)


def _not_equal(value: str):
    return lambda x: x != F.lit(value)


def derived_schema(columns: Sequence[tuple[str, str]], calibration_keys: Sequence[str] = ()) -> list[tuple[str, str]]:
    """Column names and types after :func:`derive_header_columns`."""
    out = []
    for name, dtype in columns:
        if name in DERIVED_COLUMNS:
            out.append((DERIVED_COLUMNS[name][0], "string"))
        elif name == CALIBRATION_SOURCE:
            out += [(k, "double") for k in calibration_keys]
        else:
            out.append((name, dtype))
    return out


def fit_calibration_keys(decoded: DataFrame) -> list[str]:
    """Sorted coefficient column names found in meta files' coefficient text."""
    scalars = header_rows(decoded, [(CALIBRATION_SOURCE, "string")], kinds=["meta"])
    keys = scalars.select(F.explode(calibration_entries(F.col(CALIBRATION_SOURCE))).alias("c")).select(
        F.col("c.coefficient").alias("k")).distinct().collect()
    return sorted(r["k"] for r in keys)
