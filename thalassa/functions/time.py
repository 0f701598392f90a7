"""Time conversions for ``juld``, the day count since 1950-01-01 00:00 UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days from the Unix epoch back to 1950-01-01, and microseconds per day.
JULD_EPOCH_OFFSET_DAYS = 7305
MICROS_PER_DAY = 86_400_000_000
# Microseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999999Z,
# the ends of Spark's timestamp range.
MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000
MAX_TIMESTAMP_MICROS = 253_402_300_799_999_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def juld_to_timestamp(c: Column | str) -> Column:
    """UTC timestamp of a juld value, rounded to the microsecond.

    NULL, NaN, infinite and out-of-range values give NULL.
    """
    c = _col(c).cast("double")
    micros = F.round(c * F.lit(float(MICROS_PER_DAY))) - F.lit(float(JULD_EPOCH_OFFSET_DAYS * MICROS_PER_DAY))
    ok = (
        c.isNotNull()
        & ~F.isnan(c)
        & (micros >= F.lit(float(MIN_TIMESTAMP_MICROS)))
        & (micros <= F.lit(float(MAX_TIMESTAMP_MICROS)))
    )
    return F.when(ok, F.timestamp_micros(micros.cast("long")))


def month_of(ts: Column | str) -> Column:
    """Calendar month 1-12 of a timestamp in the session time zone (UTC)."""
    return F.month(_col(ts))


def day_of_year(ts: Column | str) -> Column:
    return F.dayofyear(_col(ts))


def month_start(ts: Column | str) -> Column:
    """First instant of the timestamp's calendar month."""
    return F.date_trunc("month", _col(ts))
