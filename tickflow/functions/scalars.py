"""Scalar column expressions: text-to-number parsing, ISO times, value guards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number as the trade service accepts it: optional sign, digits with an
# optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# What nearly all numbers look like: they need neither trimming nor further checks.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"

NAN = float("nan")


# White space removed around text values: space, tab, line feed, vertical tab,
# form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\u000c\r"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def parse_decimal_text(c: Column) -> Column:
    """Decimal text to double: null or empty becomes 0.0, other non-numbers null."""
    s = strip_ws(c)
    return (
        F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))
        .when(c.isNull() | (s == ""), F.lit(0.0))
        .when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def positive_finite(c: Column) -> Column:
    """True for a number > 0 that is not infinite or NaN (Spark orders NaN
    above infinity); false for null."""
    return F.coalesce((c > 0) & (c < F.lit(float("inf"))), F.lit(False))


def is_finite(c: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become null."""
    return F.when(is_finite(c), c)


def nan_if_null(c: Column) -> Column:
    """Null becomes NaN so that arithmetic propagates a missing input."""
    return F.coalesce(c.cast("double"), F.lit(NAN))


def is_missing(c: Column) -> Column:
    """Null, or NaN for floating columns."""
    return c.isNull() | F.isnan(c)


def iso_from_ms(ms: Column) -> Column:
    """Epoch ms to ISO-8601 UTC text; ``.mmm000`` only when the ms are non-zero.

    Matches Python's ``datetime.isoformat`` followed by ``Z``. Needs a UTC session.
    """
    frac = F.pmod(ms, F.lit(1000))
    base = F.date_format(F.timestamp_millis(ms), "yyyy-MM-dd'T'HH:mm:ss")
    return F.concat(
        base,
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 3, "0"), F.lit("000")))
        .otherwise(F.lit("")),
        F.lit("Z"),
    )


def ms_from_iso(text: Column) -> Column:
    """ISO-8601 UTC text ('Z' or '+00:00', optional fraction) to epoch ms.

    The fraction is truncated to milliseconds.
    """
    ts = text.try_cast("timestamp")
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("bigint")


def pair_to_coin(pair: Column) -> Column:
    """Coin of a pair: a trailing USDT removed, then a trailing USD removed."""
    no_usdt = F.regexp_replace(pair, "USDT$", "")
    return F.regexp_replace(no_usdt, "USD$", "")


def where_computed(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter ``rows`` by columns that are costly to compute.

    Spark moves a filter below the columns that it names and so computes them again, once
    for each time they are named. It doesn't do so past a random column.
    """
    return rows.withColumn("_drawn", F.rand(0)).where(condition & (F.col("_drawn") >= 0)).drop("_drawn")


def window_start(ms: Column, size_ms: int | Column) -> Column:
    """Epoch-aligned window start of a time in ms (floor, also for negatives)."""
    size = size_ms if isinstance(size_ms, Column) else F.lit(size_ms)
    return (ms - F.pmod(ms, size)).cast("bigint")
