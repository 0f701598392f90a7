"""Text cleaning and classification as native column expressions.

Everything here builds ``pyspark.sql.Column`` objects, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII whitespace, the four
# information separators and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Java regular expression character class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
NUL = "\x00"

# Values that count as missing when stripped text is compared exactly
# (case-sensitive), as the empty-column cleanup does.
NULL_LIKE_STRICT = ["", "0", "0.0", "n/a", "N/A", "none", "None", "NONE", "nan", "NaN", "NAN"]
# Values that count as missing after stripping and lower-casing, as the
# sparse-column pruning of the training export does.
NULL_LIKE_LOOSE = ["", "0", "0.0", "n/a", "none", "nan", "not specified"]

# Calibration coefficient pattern: KEY = number.
CALIBRATION_PATTERN = r"([A-Z0-9]+)\s*=\s*(-?\d+\.?\d*(?:e-?\d+)?)"
CALIBRATION_PREFIX = "calib_"

# Sampling scheme marker and the label used when it is absent.
SAMPLING_MARKER = "Primary sampling:"
NOT_SPECIFIED = "not specified"

# Calibration equation classes and the two phrases of the standard formula.
EQUATION_STANDARD = "Standard Pressure/Temperature Formula"
EQUATION_CUSTOM = "Custom or Unknown Formula"
EQUATION_PHRASES = ("y=thermistor output", "pressure (psia)")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (Python's notion of it)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_nul(c: Column | str) -> Column:
    """Remove leading and trailing NUL characters."""
    return F.btrim(_col(c), F.lit(NUL))


# One-byte values that clean to the empty string: ASCII whitespace and NUL.
_ONE_BYTE_BLANKS = [ch for ch in WHITESPACE if ord(ch) < 128] + [NUL]


def clean_text(c: Column | str) -> Column:
    """Strip whitespace, then NULs, once each: ``'A\\0 '`` gives ``'A'``.

    Values of at most one byte (flags, modes, directions - most of the level
    data) take a shortcut: they are either blank, giving ``''``, or already
    clean.
    """
    c = _col(c)
    one_byte = F.when(c.isin(_ONE_BYTE_BLANKS), F.lit("")).otherwise(c)
    return F.when(F.octet_length(c) <= 1, one_byte).otherwise(strip_nul(strip_whitespace(c)))


def drop_invalid_utf8(c: Column) -> Column:
    """Text from bytes, with invalid UTF-8 sequences dropped."""
    return F.regexp_replace(F.make_valid_utf8(c.cast("string")), "\ufffd", "")


# What may be in hex-encoded text.  Removing it all needs no backtracking, so
# the length of a value does not matter.
_HEX_PAIR_OR_SPACE = r"[0-9a-fA-F]{2}|[ \t\n\x0B\f\r]"


def decode_hex_text(c: Column | str) -> Column:
    """Undo ``\\x..`` hex-encoded byte text, then clean it.

    Text starting with backslash-x has every backslash-x removed; when the
    rest is whole hex byte pairs (whitespace between pairs allowed) it is
    decoded as UTF-8 dropping invalid bytes, otherwise the value is kept.
    Then whitespace and NULs are stripped as :func:`clean_text` does.
    """
    c = _col(c)
    body = F.replace(c, F.lit("\\x"), F.lit(""))
    is_hex = c.startswith("\\x") & (F.regexp_replace(body, _HEX_PAIR_OR_SPACE, "") == "")
    decoded = drop_invalid_utf8(F.unhex(F.regexp_replace(body, r"[ \t\n\x0B\f\r]", "")))
    return clean_text(F.when(is_hex, decoded).otherwise(c))


# Values of at most one byte that are null-like under either rule: the empty
# string, ASCII whitespace (it strips to '') and '0'.
_ONE_BYTE_NULL_LIKE = [""] + [ch for ch in WHITESPACE if ord(ch) < 128] + ["0"]


def _one_byte_or(text: Column, full: Column) -> Column:
    return F.when(F.octet_length(text) <= 1, text.isin(_ONE_BYTE_NULL_LIKE)).otherwise(full)


def null_like_strict(c: Column | str) -> Column:
    """Non-NULL value whose stripped text is a strict null-like token."""
    text = _col(c).cast("string")
    return _one_byte_or(text, strip_whitespace(text).isin(NULL_LIKE_STRICT))


def null_like_loose(c: Column | str) -> Column:
    """Non-NULL value whose stripped, lower-cased text is a loose null-like token."""
    text = _col(c).cast("string")
    return _one_byte_or(text, F.lower(strip_whitespace(text)).isin(NULL_LIKE_LOOSE))


def sampling_summary(c: Column | str) -> Column:
    """Short label of a vertical sampling scheme text."""
    c = _col(c)
    body = strip_whitespace(F.replace(c, F.lit(SAMPLING_MARKER), F.lit("")))
    label = F.regexp_replace(body, WHITESPACE_CLASS + "+", " ")
    return F.when(c.isNotNull() & c.contains(SAMPLING_MARKER), label).otherwise(F.lit(NOT_SPECIFIED))


def equation_type(c: Column | str) -> Column:
    """Class of a calibration equation text."""
    c = _col(c)
    standard = c.contains(EQUATION_PHRASES[0]) & c.contains(EQUATION_PHRASES[1])
    return (
        F.when(c.isNull(), F.lit(NOT_SPECIFIED))
        .when(standard, F.lit(EQUATION_STANDARD))
        .otherwise(F.lit(EQUATION_CUSTOM))
    )


def calibration_entries(c: Column | str, pattern: str = CALIBRATION_PATTERN) -> Column:
    """Coefficients of a calibration text as ``array<struct<coefficient, value>>``.

    All non-overlapping matches left to right; a repeated key keeps its last
    match.  NULL or unmatched text gives an empty array.
    """
    c = F.coalesce(_col(c), F.lit(""))
    keys = F.regexp_extract_all(c, F.lit(pattern), 1)
    values = F.regexp_extract_all(c, F.lit(pattern), 2)
    pairs = F.arrays_zip(keys.alias("k"), values.alias("v"))
    last = F.filter(
        pairs,
        lambda x, i: ~F.array_contains(F.slice(keys, i + 2, F.greatest(F.size(keys) - i - 1, F.lit(0))), x["k"]),
    )
    return F.transform(
        last,
        lambda x: F.struct(
            F.concat(F.lit(CALIBRATION_PREFIX), F.lower(x["k"])).alias("coefficient"),
            x["v"].try_cast("double").alias("value"),
        ),
    )
