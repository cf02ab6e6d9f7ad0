"""Worst falls on a made-up price history with a split, ties and a missing rate."""

from datetime import date, datetime

import pytest

from closingbell.operators.history import worst_falls
from closingbell.sources.tables import read_table


def test_falls_include_splits_and_take_the_earliest_of_equals(spark, sf0001):
    landed = read_table(spark, sf0001, "eod_records").schema
    closes = {"S": [(100.0, 1.0), (80.0, 1.0), (50.0, 2.0), (40.0, 1.0), (50.0, 1.0)],
              "UP": [(1.0, None), (2.0, float("nan")), (2.0, -1.0)]}
    rows = [{"symbol": symbol, "date": f"2024-01-0{day}T00:00:00+0000", "close": close, "split_factor": split,
             "fetched_at": datetime(2024, 2, 1), "batch_id": 1}
            for symbol, days in closes.items() for day, (close, split) in enumerate(days, 1)]
    kinds = {f.name: f.dataType.typeName() for f in landed.fields}
    records = spark.createDataFrame(
        [tuple(str(r["batch_id"]) if c == "batch_id" and kinds[c] == "string" else r.get(c) for c in landed.names) for r in rows], landed)
    rates = spark.createDataFrame(
        [(date(2024, 1, day), "EUR", 2.0, 8.0, None, 3.0) for day in range(1, 6)],
        "date date, base string, rate_usd double, rate_cny double, rate_inr double, rate_aud double")
    found = {r.currency: r for r in worst_falls(records, rates).collect() if r.symbol == "S"}
    assert sorted(found) == ["AUD", "CNY", "EUR", "USD"]
    for r in found.values():
        assert r.fall == pytest.approx(0.2)
        assert (r.high_date.day, r.low_date.day, r.recovered_on.day) == (1, 2, 3)
    assert worst_falls(records.where("symbol = 'UP'"), rates).isEmpty()
