"""Read-only reports over a folder of market tables, each `(spark, folder)`.

Each function reads only the tables it needs from `<folder>/<name>.parquet`
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from closingbell.operators import history, merge, pricing, profiles, rates, runs
from closingbell.sources import extract, feeds
from closingbell.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 5, 15)


def _prices(spark, folder):
    return read_table(spark, folder, "stock_price")


def _rates(spark, folder):
    return read_table(spark, folder, "currency_exchange_rate")


def _converted(spark, folder):
    return pricing.prices_in_currencies(_prices(spark, folder), _rates(spark, folder))


# -- converted closes -----------------------------------------------------------

def converted_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily close per symbol in five currencies (not stored)."""
    return _converted(spark, folder)


def filter_positive_close(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.filter_positive_close(_prices(spark, folder))


def join_prices_rates(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.join_prices_rates(_prices(spark, folder), _rates(spark, folder))


def convert_cross_rate(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.convert_cross_rate(_prices(spark, folder), _rates(spark, folder))


def round_money(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.round_money(_prices(spark, folder), _rates(spark, folder))


def prices_without_rate(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.prices_without_rate(_prices(spark, folder), _rates(spark, folder))


def fx_backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.fx_backfill_requests(_prices(spark, folder), _rates(spark, folder))


def close_in_currency_long(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.close_in_currency_long(_converted(spark, folder))


def latest_prices_in_currencies(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.latest_converted(_converted(spark, folder))


def price_on_date(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return pricing.latest_converted(_converted(spark, folder), as_of=as_of)


def sort_date_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.sort_date_symbol(_converted(spark, folder).checkpoint())


# -- profiles ---------------------------------------------------------------------

def _converted_keys(spark, folder):
    usable = pricing.filter_positive_close(_prices(spark, folder)).select("date", "symbol")
    return usable.join(pricing.bounded_broadcast(_rates(spark, folder).select("date")),
                       "date", "left_semi")


def agg_distinct_days(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.distinct_days(_converted_keys(spark, folder))


def approx_distinct_days(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_distinct_days(_converted_keys(spark, folder))


def symbol_avg_close(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.symbol_avg_close(_converted(spark, folder))


def approx_median_close(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_median_close(_prices(spark, folder))


def daily_market_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.daily_market_summary(_prices(spark, folder))


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.symbol_coverage(_prices(spark, folder))


# -- rate table checks --------------------------------------------------------------

def rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return rates.rate_gaps(_rates(spark, folder))


def validate_rate_table(spark: SparkSession, folder: str) -> DataFrame:
    return rates.validate_rate_table(_rates(spark, folder))


# -- landed feeds -------------------------------------------------------------------

def normalize_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.normalize_fx_rates(read_table(spark, folder, "fx_responses"))


def source_latest_date(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.latest_rate_date(read_table(spark, folder, "fx_responses"))


def source_date_spine(spark: SparkSession, folder: str, n: int = 6) -> DataFrame:
    return feeds.date_spine(feeds.latest_rate_date(read_table(spark, folder, "fx_responses")), n)


def parse_eod_responses(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.parse_eod_responses(read_table(spark, folder, "eod_responses"))


def explode_records(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.explode_records(read_table(spark, folder, "eod_responses"))


def normalize_eod_prices(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.normalize_eod_prices(read_table(spark, folder, "eod_responses"))


def normalize_trade_date(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.normalize_trade_date(read_table(spark, folder, "eod_records"))


# -- landed price records -------------------------------------------------------------

def _records(spark, folder):
    return read_table(spark, folder, "eod_records")


def key_conflicts_in_batches(spark: SparkSession, folder: str) -> DataFrame:
    return merge.key_conflicts_in_batches(_records(spark, folder))


def duplicate_landed_batches(spark: SparkSession, folder: str) -> DataFrame:
    return merge.duplicate_landed_batches(_records(spark, folder))


def approx_symbols_per_exchange(spark: SparkSession, folder: str) -> DataFrame:
    return merge.approx_symbols_per_exchange(_records(spark, folder))


def price_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.price_revisions(_records(spark, folder))


def monthly_growth_in_currencies(spark: SparkSession, folder: str) -> DataFrame:
    return history.monthly_growth(_records(spark, folder), _rates(spark, folder))


def worst_fall_in_currencies(spark: SparkSession, folder: str) -> DataFrame:
    return history.worst_falls(_records(spark, folder), _rates(spark, folder))


def price_backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    return history.missing_sessions(_prices(spark, folder))


def price_corrections(spark: SparkSession, folder: str) -> DataFrame:
    winners = merge.batch_winners(_records(spark, folder))
    return merge.price_corrections(winners, _prices(spark, folder))


def months_touched_by_upsert(spark: SparkSession, folder: str) -> DataFrame:
    winners = merge.batch_winners(_records(spark, folder))
    return merge.months_touched(winners, _prices(spark, folder))


def late_price_records(spark: SparkSession, folder: str) -> DataFrame:
    mark = extract.high_water_mark(read_table(spark, folder, "serving_stock_price"))
    return merge.late_price_records(_records(spark, folder), mark)


def reconcile_raw_serving(spark: SparkSession, folder: str) -> DataFrame:
    return extract.reconcile(_prices(spark, folder), read_table(spark, folder, "serving_stock_price"))


def agg_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    tables = ("serving_stock_price", "serving_currency_exchange_rate")
    return extract.high_water_marks({t: read_table(spark, folder, t) for t in tables})


def extract_full(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_full(_prices(spark, folder))


def extract_incremental(spark: SparkSession, folder: str, lookback_days: int = 0) -> DataFrame:
    serving = read_table(spark, folder, "serving_stock_price")
    return extract.extract_incremental(_prices(spark, folder), "date",
                                       extract.high_water_mark(serving), lookback_days)


# -- run history ------------------------------------------------------------------------

def _logs(spark, folder):
    return read_table(spark, folder, "pipeline_logs")


def agg_next_run_id(spark: SparkSession, folder: str) -> DataFrame:
    return runs.next_run_ids(_logs(spark, folder), also=["new_pipeline"])


def run_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_history_summary(_logs(spark, folder))


def failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    return runs.failed_runs(_logs(spark, folder))


def unfinished_runs(spark: SparkSession, folder: str) -> DataFrame:
    return runs.unfinished_runs(_logs(spark, folder))


def run_durations(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_durations(_logs(spark, folder))


def duplicate_run_ids(spark: SparkSession, folder: str) -> DataFrame:
    return runs.duplicate_run_ids(_logs(spark, folder))


def last_success_per_job(spark: SparkSession, folder: str) -> DataFrame:
    return runs.last_success_per_job(_logs(spark, folder))


def run_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_incidents(_logs(spark, folder))
