"""Edge cases of the text, time and calibration column functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from thalassa.functions import text as tx
from thalassa.functions.time import juld_to_timestamp


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_clean_text_strips_whitespace_then_nul(spark):
    assert one(spark, tx.clean_text, "A \u0000") == "A "
    assert one(spark, tx.clean_text, "A\u0000 ") == "A"
    assert one(spark, tx.clean_text, "\t B  ") == "B"
    assert one(spark, tx.clean_text, "") == ""
    assert one(spark, tx.clean_text, None) is None


def test_decode_hex_text(spark):
    assert one(spark, tx.decode_hex_text, "\\x3120") == "1"
    assert one(spark, tx.decode_hex_text, "\\xzz") == "\\xzz"
    assert one(spark, tx.decode_hex_text, "\\x414") == "\\x414"
    assert one(spark, tx.decode_hex_text, "\\x41\\x42") == "AB"
    assert one(spark, tx.decode_hex_text, "\\x41 42") == "AB"
    assert one(spark, tx.decode_hex_text, "\\x41ff42") == "AB"
    assert one(spark, tx.decode_hex_text, " plain ") == "plain"
    # Length does not matter, neither for whole hex text nor for almost hex text.
    assert one(spark, tx.decode_hex_text, "\\x" + "41" * 100_000) == "A" * 100_000
    assert one(spark, tx.decode_hex_text, "\\x" + "41" * 100_000 + "4") == "\\x" + "41" * 100_000 + "4"


def test_null_like_strict_and_loose(spark):
    df = spark.createDataFrame([("N/a",), ("not specified",), (" N/A ",), ("0",), ("x",)], "v string")
    got = df.select(tx.null_like_strict("v").alias("s"), tx.null_like_loose("v").alias("l")).collect()
    assert [(r["s"], r["l"]) for r in got] == [
        (False, True), (False, True), (True, True), (True, True), (False, False)]


def test_sampling_summary(spark):
    assert one(spark, tx.sampling_summary, "Primary sampling:  averaged   [2 dbar]") == "averaged [2 dbar]"
    assert one(spark, tx.sampling_summary, "Secondary sampling: discrete") == "not specified"
    assert one(spark, tx.sampling_summary, None) == "not specified"


def test_equation_type(spark):
    assert one(spark, tx.equation_type, "") == "Custom or Unknown Formula"
    assert one(spark, tx.equation_type, None) == "not specified"
    std = "y=thermistor output; pressure (psia) = PA0 + PA1*y"
    assert one(spark, tx.equation_type, std) == "Standard Pressure/Temperature Formula"


def test_calibration_entries_last_repeat_wins(spark):
    df = spark.createDataFrame([("PA0=-1.5e-3 PA0 = 2 TB=2E+4 x=1 C=.5",), ("T_A1=7",), (None,)], "v string")
    got = [sorted((e["coefficient"], e["value"]) for e in r["c"])
           for r in df.select(tx.calibration_entries("v").alias("c")).collect()]
    assert got == [[("calib_pa0", 2.0), ("calib_tb", 2.0)], [("calib_a1", 7.0)], []]


def test_juld_to_timestamp(spark):
    df = spark.createDataFrame([(26722.5,), (None,), (float("nan"),), (1e12,)], "v double")
    got = [r["t"] for r in df.select(juld_to_timestamp("v").alias("t")).collect()]
    assert got[0] == dt.datetime(2023, 3, 1, 12, 0, 0)
    assert got[1:] == [None, None, None]
