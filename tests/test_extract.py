import datetime as dt

import pytest

from closingbell.sources import extract
from closingbell.sources.tables import read_table


def test_extract_auto_modes(spark, sf0001):
    src = read_table(spark, sf0001, "stock_price")
    target = read_table(spark, sf0001, "serving_stock_price")
    rows, kind = extract.extract_auto(src, target, mode="incremental", cursor="date")
    mark = extract.high_water_mark(target)
    assert kind == "incremental" and rows.where(f"date <= DATE'{mark}'").count() == 0
    rows, kind = extract.extract_auto(src, target.limit(0), mode="incremental", cursor="date")
    assert kind == "full" and rows.count() == src.count()
    assert extract.extract_auto(src, None, mode="incremental", cursor="date")[1] == "full"
    with pytest.raises(extract.ExtractConfigError):
        extract.extract_auto(src, target, mode="sometimes")
    with pytest.raises(extract.ExtractConfigError):
        extract.extract_auto(src, target, mode="incremental")
    with pytest.raises(extract.ExtractConfigError):
        extract.extract_auto(None, target)


def test_lookback_lowers_the_bound(spark, sf0001):
    src = read_table(spark, sf0001, "stock_price")
    mark = dt.date(2025, 3, 31)
    strict = extract.extract_incremental(src, "date", mark).count()
    wider = extract.extract_incremental(src, "date", mark, lookback_days=30).count()
    assert wider == src.where(f"date > DATE'{mark - dt.timedelta(days=30)}'").count() >= strict


def test_parameterized_extract_binds_names_and_values(spark, sf0001):
    read_table(spark, sf0001, "stock_price").createOrReplaceTempView("prices_for_binding")
    out = extract.extract_parameterized(spark, "prices_for_binding", "date", dt.date(2025, 6, 1), ["symbol", "close"])
    assert out.columns == ["symbol", "close"]
    with pytest.raises(Exception):
        extract.extract_parameterized(spark, "no_such_table", "date", dt.date(2025, 6, 1), ["symbol"]).collect()
