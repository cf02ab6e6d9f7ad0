import math
import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from closingbell.functions.money import with_cents


def model(x):
    """15 significant digits of the exact binary value, then cents half up."""
    if x is None or x != x or math.isinf(x):
        return None
    d = Decimal(x)
    if d == 0:
        return Decimal("0.00")
    s = d.quantize(Decimal(1).scaleb(d.adjusted() - 14), rounding=ROUND_HALF_EVEN)
    return s.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_documented_cases(spark):
    df = spark.createDataFrame([(1.89 / 1.08 * 7.86,), (-0.125,), (80236.41499999995,), (None,),
                                (float("nan"),), (0.0,), (2.675,)], "x double")
    got = [r.c for r in with_cents(df, {"c": F.col("x")}).collect()]
    assert got[0] == Decimal("13.76")
    assert got[1] == Decimal("-0.13")
    assert got[2] == Decimal("80236.41")
    assert got[3] is None and got[4] is None
    assert got[5] == Decimal("0.00")
    assert got[6] == Decimal("2.68")


def test_matches_exact_model_near_half_cents(spark):
    rnd = random.Random(11)
    vals = []
    for _ in range(3000):
        c = round(rnd.uniform(0.5, 3000), rnd.choice([2, 3, 4]))
        vals.append(c / round(rnd.uniform(0.9, 1.2), 6) * round(rnd.uniform(1, 100), 6))
        tie = float(Decimal(rnd.randint(1, 10 ** 8)) / 100 + Decimal("0.005"))
        y = tie
        for _ in range(rnd.randint(0, 30)):
            y = math.nextafter(y, math.inf if rnd.random() < 0.5 else -math.inf)
        vals.append(y)
        vals.append(-y)
        vals.append(rnd.choice([-1, 1]) * 10 ** rnd.uniform(14.9, 17.9))
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = with_cents(df, {"c": F.col("x")}).collect()
    bad = [(r.x, r.c, model(r.x)) for r in rows if r.c != model(r.x)]
    assert not bad, bad[:5]
