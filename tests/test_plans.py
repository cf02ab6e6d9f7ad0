"""Physical plans keep the hot paths in the JVM and push work to the scans."""

from closingbell.operators import pricing, profiles
from closingbell.plans import reports
from closingbell.sources import extract
from closingbell.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_conversion_broadcasts_rates_and_stays_in_the_jvm(spark, sf001):
    p = read_table(spark, sf001, "stock_price")
    r = read_table(spark, sf001, "currency_exchange_rate")
    text = plan(pricing.prices_in_currencies(p, r))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "Python" not in text and "ArrowEval" not in text
    assert "GreaterThan(close,0.0)" in text.split("PushedFilters")[1]


def test_profiles_aggregate_before_joining_back(spark, sf001):
    p = read_table(spark, sf001, "stock_price")
    r = read_table(spark, sf001, "currency_exchange_rate")
    converted = pricing.prices_in_currencies(p, r)
    text = plan(profiles.symbol_avg_close(converted))
    assert "partial_sum" in text and "Window" not in text
    text = plan(profiles.stock_profiles(converted))
    assert "BroadcastHashJoin" in text and "partial_sum" not in text


def test_incremental_extract_pushes_the_cursor_to_the_scan(spark, sf001):
    p = read_table(spark, sf001, "stock_price")
    import datetime as dt
    text = plan(extract.extract_incremental(p, "date", dt.date(2025, 3, 31)))
    assert "PushedFilters: [IsNotNull(date), GreaterThan(date,2025-03-31)]" in text


def test_as_of_filter_reaches_both_scans(spark, sf001):
    text = plan(reports.price_on_date(spark, sf001))
    assert text.count("LessThanOrEqual(date,2025-05-15)") >= 2


def test_projection_prunes_columns(spark, sf001):
    text = plan(reports.prices_without_rate(spark, sf001))
    assert "ReadSchema: struct<date:date,symbol:string,close:double>" in text


def test_key_conflicts_do_not_move_whole_records(spark, sf001):
    exchanges = [line for line in plan(reports.key_conflicts_in_batches(spark, sf001)).splitlines() if "Exchange " in line]
    assert exchanges and all("symbol" in line and "close" not in line for line in exchanges)
