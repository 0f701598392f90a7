"""Property tests: the Spark text expressions agree with Python's string rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thalassa.functions import text as tx

# Made-up text for the test: letters, digits, hex escapes, whitespace of all
# kinds, NULs and a few non-ASCII characters.
ALPHABET = st.sampled_from(list("AaZz09fF \t\n\r\x0b\x0c\x1c\x1f\x00\x85\xa0 　éÅ\\x"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12) | st.none(), min_size=1, max_size=40)


def py_clean(v):
    return None if v is None else v.strip().strip("\x00")


def py_hex(v):
    if v is None:
        return None
    if v.startswith("\\x"):
        try:
            v = bytes.fromhex(v.replace("\\x", "")).decode("utf-8", "ignore")
        except ValueError:
            pass
    return v.strip().strip("\x00")


def run(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r["r"] for r in df.select(fn(F.col("v")).alias("r")).collect()]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=TEXTS)
def test_clean_text_matches_python(spark, values):
    assert run(spark, values, tx.clean_text) == [py_clean(v) for v in values]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.builds(lambda s: "\\x" + s, st.text(alphabet=st.sampled_from(list("0123456789abcdefABCDEF \\xg")),
                                                              max_size=10)) | st.none(), min_size=1, max_size=30))
def test_decode_hex_text_matches_python(spark, values):
    assert run(spark, values, tx.decode_hex_text) == [py_hex(v) for v in values]
