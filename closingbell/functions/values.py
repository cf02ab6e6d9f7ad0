"""Null, NaN and comparison helpers for the double-valued price columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values, nulls included, pass through."""
    return F.when(~F.isnan(c), c)


def usable_close(c: Column) -> Column:
    """True for a close above zero. NaN compares above every number in Spark,
    so it is excluded explicitly. A null close gives false, never null, and
    the plain conjunction lets the scan skip row groups on `close > 0`."""
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def same_value(a: Column, b: Column, numeric: bool = True) -> Column:
    """Null-safe equality that, for numbers, also treats NaN as equal to NaN."""
    if not numeric:
        return a.eqNullSafe(b)
    return a.eqNullSafe(b) | F.coalesce(F.isnan(a) & F.isnan(b), F.lit(False))


def same_price_value(a: Column, b: Column, numeric: bool = True) -> Column:
    """Equality after reading NaN as null, for comparing stored price rows."""
    if not numeric:
        return a.eqNullSafe(b)
    return nan_to_null(a).eqNullSafe(nan_to_null(b))
