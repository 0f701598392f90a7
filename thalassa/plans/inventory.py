"""What the tables hold of each float, and which loaded files they have lost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thalassa.functions.text import decode_hex_text
from thalassa.functions.time import juld_to_timestamp
from thalassa.operators.dedup import keep_latest
from thalassa.plans.archive import candidates
from thalassa.plans.ingest import HEADER_TABLE, with_contents
from thalassa.session import new_output_path, stored, use_utc
from thalassa.sources import archive as ar
from thalassa.sources.catalog import KEYS, read_table

META_TEXTS = ["platform_type", "project_name", "pi_name"]
COUNTS = ["cycles", "missing_cycles", "sprof_cycles", "tech_cycles", "levels", "fixes"]
INVENTORY_COLUMNS = ["platform_number", "has_meta", *META_TEXTS, "cycles", "missing_cycles", "first_observed", "last_observed",
                     "sprof_cycles", "tech_cycles", "levels", "fixes"]

# Names of files that bring keyed rows: profiles of either kind, then the two kinds of one file per float.
KEYED_NAME = r"^(?:(S?)[RD](\d{7})_(\d+)|(\d{7})_(meta|tech))\.nc\z"


def float_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per float of any table, with its metadata and what each table has of it.

    Every table is first counted per float.  The counts are then put together
    by one more grouping and not by joins, so a float may be absent anywhere.
    """
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("platform_number").agg(F.count(F.lit(1)).alias(name))

    def cycles(name: str) -> DataFrame:
        return tables[name].where("cycle_number is not null").select("platform_number", "cycle_number").distinct()

    meta = keep_latest(tables["meta"], KEYS["meta"]).select(
        "platform_number", F.lit(True).alias("has_meta"), *(decode_hex_text(c).alias(c) for c in META_TEXTS))
    cycle = F.col("cycle_number").cast("long")
    observed = juld_to_timestamp("juld")
    profiles = keep_latest(tables["profiles"], KEYS["profiles"]).groupBy("platform_number").agg(
        F.count(cycle).alias("cycles"),
        (F.max(cycle) - F.min(cycle) + 1 - F.count(cycle)).alias("missing_cycles"),
        F.min(observed).alias("first_observed"),
        F.max(observed).alias("last_observed"))
    has_reading = reduce(Column.__or__, (F.col(c).isNotNull() & ~F.isnan(c) for c in ("pres", "temp", "psal")))
    parts = [
        meta,
        profiles,
        counted(cycles("sprof"), "sprof_cycles"),
        counted(cycles("tech"), "tech_cycles"),
        counted(tables["measurements"].where(has_reading).select(*KEYS["measurements"]).distinct(), "levels"),
        counted(tables["rtraj"].distinct(), "fixes"),
        # Floats whose rows above are all left out are still listed.
        *(tables[name].select("platform_number").distinct() for name in ("sprof", "tech", "measurements")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("platform_number is not null")
    values = [c for c in INVENTORY_COLUMNS if c != "platform_number"]
    found = rows.groupBy("platform_number").agg(*(F.max(c).alias(c) for c in values))
    return found.fillna(0, COUNTS).fillna({"has_meta": False}).select(*INVENTORY_COLUMNS)


def lost_files(ledger: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Files that the ledger names as loaded though the tables lack their rows.

    Returns ``filename, kind, missing``, where ``missing`` is ``header``,
    ``levels`` or ``both``.  Names that do not tell a key are left out.
    """
    def part(group: int) -> Column:
        return F.regexp_extract("filename", KEYED_NAME, group)

    # Files of one per float have no cycle, which counts as equal here.
    named = ledger.where(F.col("filename").rlike(KEYED_NAME)).select("filename").distinct().select(
        "filename",
        F.when(part(5) != "", part(5)).when(part(1) == "S", "sprof").otherwise("prof").alias("kind"),
        F.concat(part(2), part(4)).alias("platform_number"),
        F.when(part(5) != "", -1).otherwise(part(3).try_cast("int")).alias("cycle_number"))
    headers = reduce(DataFrame.union, (
        tables[table].select(F.lit(kind).alias("kind"), "platform_number",
                             (F.lit(-1) if kind in ("meta", "tech") else F.col("cycle_number")).alias("cycle_number"))
        for kind, table in HEADER_TABLE.items())).distinct().withColumn("has_header", F.lit(True))
    levels = tables["measurements"].select("platform_number", "cycle_number").distinct().withColumn("has_levels", F.lit(True))
    rows = named.join(headers, ["kind", "platform_number", "cycle_number"], "left")
    rows = rows.join(levels, ["platform_number", "cycle_number"], "left")
    no_header = F.col("has_header").isNull()
    no_levels = F.col("kind").isin("prof", "sprof") & F.col("has_levels").isNull()
    missing = F.when(no_header & no_levels, "both").when(no_header, "header").when(no_levels, "levels")
    return rows.select("filename", "kind", missing.alias("missing")).where("missing is not null")


def repair_ledger(ledger: DataFrame, tables: dict[str, DataFrame], listing: DataFrame, path: str) -> DataFrame:
    """Write the ledger without lost files to ``path``, so that the next load takes them again.

    Returns the lost files and whether the archive still has a readable copy.
    Only the copies of lost files are opened.
    """
    lost = stored(lost_files(ledger, tables), "lost_files")
    ledger.join(lost, "filename", "left_anti").select(*ledger.columns).write.parquet(path)
    copies = candidates(listing).join(lost, ["filename", "kind"], "left_semi")
    opened = ar.decode_files(with_contents(copies, listing), variables=[])
    restored = ar.readable(opened).select("filename", "kind").distinct().withColumn("in_archive", F.lit(True))
    return lost.join(restored, ["filename", "kind"], "left").fillna({"in_archive": False}).select(*lost.columns, "in_archive")


# ------------------------------------------------------------------ jobs


def float_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The float search page: metadata and holdings of every float, gaps included."""
    use_utc(spark)
    return float_inventory({name: read_table(spark, data_dir, name) for name in [*KEYS, "rtraj"]})


def repair_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release loaded files whose rows are gone, and say which of them a load can restore."""
    use_utc(spark)
    tables = {name: read_table(spark, data_dir, name) for name in KEYS}
    ledger, listing = (read_table(spark, data_dir, name) for name in ("processedfiles", "nc_files"))
    return repair_ledger(ledger, tables, listing, new_output_path(spark, "repair_ledger"))
