import datetime as dt
from decimal import Decimal as D

import pytest

from closingbell.operators import pricing, profiles

PRICES = [
    ("2024-05-22", "BBB", 250.0, None), ("2024-05-22", "DDD", 10.0, None),
    ("2024-05-23", "AAA", 1.89, 100.0), ("2024-05-23", "BBB", 0.0, 400.0),
    ("2024-05-24", "AAA", 146.8, 200.0), ("2024-05-24", "BBB", 252.5, 500.0),
    ("2024-05-24", "CCC", None, 600.0), ("2024-05-27", "AAA", 150.0, 300.0),
]
RATES = [
    ("2024-05-22", "EUR", 1.25, 8.0, 90.0, None), ("2024-05-23", "EUR", 1.08, 7.86, 90.16, 1.64),
    ("2024-05-24", "EUR", 1.07, 7.84, 90.15, 1.65), ("2024-05-25", "EUR", 1.08, 7.86, 90.16, 1.64),
]


def frames(spark, rates=RATES, prices=PRICES):
    p = spark.createDataFrame(
        [(dt.date.fromisoformat(d), s, c, c, c, c, v, "XNAS") for d, s, c, v in prices],
        "date date, symbol string, open double, high double, low double, close double, volume double, exchange string")
    r = spark.createDataFrame([(dt.date.fromisoformat(d), *rest) for d, *rest in rates],
                              "date date, base string, rate_usd double, rate_cny double, rate_inr double, rate_aud double")
    return p, r


def test_converted_closes(spark):
    p, r = frames(spark)
    rows = {(x.date.isoformat(), x.symbol): tuple(x)[2:] for x in pricing.prices_in_currencies(p, r).collect()}
    assert rows == {
        ("2024-05-22", "BBB"): (D("250.00"), D("200.00"), D("1600.00"), D("18000.00"), None, None),
        ("2024-05-22", "DDD"): (D("10.00"), D("8.00"), D("64.00"), D("720.00"), None, None),
        ("2024-05-23", "AAA"): (D("1.89"), D("1.75"), D("13.76"), D("157.78"), D("2.87"), 100.0),
        ("2024-05-24", "AAA"): (D("146.80"), D("137.20"), D("1075.62"), D("12368.24"), D("226.37"), 200.0),
        ("2024-05-24", "BBB"): (D("252.50"), D("235.98"), D("1850.09"), D("21273.71"), D("389.37"), 500.0),
    }


def test_profiles(spark):
    p, r = frames(spark)
    out = profiles.stock_profiles(pricing.prices_in_currencies(p, r))
    rows = {(x.date.isoformat(), x.symbol): tuple(x)[2:] for x in out.collect()}
    aaa = (D("74.35"), D("69.48"), D("544.69"), D("6263.01"), D("114.62"), 300.0, 2)
    bbb = (D("251.25"), D("217.99"), D("1725.05"), D("19636.86"), D("389.37"), 500.0, 2)
    assert rows == {
        ("2024-05-22", "BBB"): bbb, ("2024-05-22", "DDD"): (D("10.00"), D("8.00"), D("64.00"), D("720.00"), None, None, 1),
        ("2024-05-23", "AAA"): aaa, ("2024-05-24", "AAA"): aaa, ("2024-05-24", "BBB"): bbb,
    }


@pytest.mark.parametrize("bad", [("2024-05-24", "USD", 1.07, 7.84, 90.15, 1.65),
                                 ("2024-05-24", "EUR", 0.0, 7.84, 90.15, 1.65)])
def test_wrong_base_or_zero_usd_rate_fails(spark, bad):
    rates = [r for r in RATES if r[0] != bad[0]] + [bad]
    p, r = frames(spark, rates=rates)
    with pytest.raises(Exception, match="conversion needs a non-zero EUR-based rate"):
        pricing.prices_in_currencies(p, r).collect()


def test_unused_bad_rate_does_not_fail(spark):
    rates = RATES + [("2024-06-01", "USD", 0.0, 1.0, 1.0, 1.0)]
    p, r = frames(spark, rates=rates)
    assert pricing.prices_in_currencies(p, r).count() == 5


def test_nan_close_is_left_out(spark):
    p, r = frames(spark, prices=PRICES + [("2024-05-25", "NNN", float("nan"), 1.0)])
    assert pricing.prices_in_currencies(p, r).where("symbol = 'NNN'").count() == 0
