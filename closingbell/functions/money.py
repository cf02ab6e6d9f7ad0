"""Rounding of money held as doubles to cents.

Published money columns take a double, write it with 15 significant digits,
and round that decimal to 2 places with halves away from zero. So
1.89 / 1.08 * 7.86 = 13.754999999999999 becomes 13.755 and then 13.76.

Formatting the double as text would round its shortest round-trip digits
rather than its exact binary value, and so round up a value whose exact
expansion lies just below a 15-digit half-way point (80236.41499999995).
`with_cents` rounds the exact value instead, with an error-free product of
doubles and integer arithmetic, all in generated JVM code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.schemas import MONEY

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def _split(a: Column):
    c = a * F.lit(_SPLITTER)
    hi = c - (c - a)
    return hi, a - hi


def _two_product(a: Column, b: Column):
    """Return (p, err) with p = fl(a*b) and a*b = p + err exactly."""
    p = a * b
    ahi, alo = _split(a)
    bhi, blo = _split(b)
    err = ((ahi * bhi - p) + ahi * blo + alo * bhi) + alo * blo
    return p, err


def with_cents(df: DataFrame, values: dict) -> DataFrame:
    """Add DECIMAL(20,2) columns: for each name -> double Column, the value
    rounded to 15 significant digits, then to cents with halves away from
    zero. Null, NaN and infinite values give null.

    For 1e-6 <= |x| < 1e15 the work is integer arithmetic: e = floor(log10|x|)
    and t = 10**(14 - e), exact as a double because the JVM's `pow` is exact
    for integral results; |x| * t is formed exactly as p + err with an
    error-free product, so the 15-digit mantissa M is rounded on the exact
    value; the cents are then M rounded half up at the right digit with `div`.
    From 1e15 the value is rounded to tens, hundreds or thousands: as a decimal
    while it may have a fraction, which decides ties, and as a long from 1e16.
    Smaller magnitudes round to 0.00. A value that DECIMAL(20,2) cannot hold
    stops the job with an overflow error. The stages are narrow projections, each in generated code.
    """
    names = list(values)
    tmp = {n: f"__cents_{i}" for i, n in enumerate(names)}
    s1 = {}
    for n in names:
        t = tmp[n]
        x = values[n]
        ax = F.abs(x)
        ok = x.isNotNull() & ~F.isnan(x) & (ax >= F.lit(1e-6)) & (ax < F.lit(1e15))
        e = F.when(ok, F.floor(F.log10(ax))).cast("int")
        s1[f"{t}_x"] = x
        s1[f"{t}_ok"] = ok
        s1[f"{t}_e"] = e
        s1[f"{t}_t"] = F.pow(F.lit(10.0), F.lit(14) - e)
    df = df.withColumns(s1)
    s2 = {}
    for n in names:
        t = tmp[n]
        p, err = _two_product(F.abs(F.col(f"{t}_x")), F.col(f"{t}_t"))
        s2[f"{t}_p"] = p
        s2[f"{t}_r"] = err
    df = df.withColumns(s2)
    s3 = {}
    for n in names:
        t = tmp[n]
        p, err = F.col(f"{t}_p"), F.col(f"{t}_r")
        m0 = F.rint(p)
        diff = p - m0
        mant = (m0 + F.when((diff == 0.5) & (err > 0), 1.0).otherwise(0.0)
                - F.when((diff == -0.5) & (err < 0), 1.0).otherwise(0.0)).cast("long")
        drop = F.lit(12) - F.col(f"{t}_e")
        s3[f"{t}_m"] = mant
        s3[f"{t}_d"] = drop
        s3[f"{t}_pd"] = F.pow(F.lit(10.0), F.greatest(drop, F.lit(0))).cast("long")
        s3[f"{t}_pu"] = F.pow(F.lit(10.0), F.greatest(-drop, F.lit(0))).cast("long")
    df = df.withColumns(s3)
    s4 = {}
    for n in names:
        t = tmp[n]
        # Half up on the exact integer mantissa: add half of the dropped unit.
        dropped = F.expr(f"({t}_m + {t}_pd div 2) div {t}_pd")
        cents = F.when(F.col(f"{t}_d") > 0, dropped).otherwise(F.col(f"{t}_m") * F.col(f"{t}_pu"))
        s4[f"{t}_c"] = cents
    df = df.withColumns(s4)
    s5 = {}
    for n in names:
        t = tmp[n]
        x = F.col(f"{t}_x")
        magnitude = F.col(f"{t}_c").cast("decimal(20,0)") * F.lit(0.01).cast("decimal(2,2)")
        exact = F.when(x < 0, -magnitude).otherwise(magnitude)
        finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
        other = F.round(F.when(finite, x).cast("decimal(38,18)"), 2)
        size = F.abs(x)
        whole = F.when((size >= 1e15) & (size < 1e18), x).cast("long")
        tens = F.bround(F.when((size >= 1e15) & (size < 1e16), x).cast("decimal(20,1)"), -1)
        large = F.when(size < 1e16, tens).when(size < 1e17, F.bround(whole, -2)) \
            .otherwise(F.bround(whole, -3)).cast("decimal(20,0)")
        s5[n] = F.when(F.col(f"{t}_ok"), exact).when(whole.isNotNull(), large).otherwise(other).cast(MONEY)
    df = df.withColumns(s5)
    return df.drop(*[c for c in df.columns if c.startswith("__cents_")])


def mean_to_cents(total: Column, count: Column) -> Column:
    """Exact mean of DECIMAL(20,2) values, rounded to cents half away from zero.

    `avg` on decimals rounds the quotient to 6 places before a second rounding
    could see it; dividing the exact sum by the count keeps enough digits for a
    single correct rounding. Null when the count is zero.
    """
    return F.when(count > 0, F.round(total / count, 2).cast(MONEY))
