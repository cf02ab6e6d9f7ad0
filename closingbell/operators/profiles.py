"""Per-symbol statistics over converted closes and raw prices.

Statistics are plain grouped aggregates, which Spark combines map-side, so a
symbol holding a large share of the rows never gathers in a single task. Where
every detail row needs its symbol's figures, the one-row-per-symbol result is
joined back, broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.functions.money import mean_to_cents
from closingbell.functions.values import nan_to_null, usable_close
from closingbell.operators.joins import bounded_broadcast
from closingbell.operators.pricing import filter_positive_close
from closingbell.schemas import CURRENCIES, STOCK_PROFILES


def _symbol_stats(converted: DataFrame) -> DataFrame:
    aggs = []
    for c in CURRENCIES:
        col = f"close_{c.lower()}"
        aggs.append(F.sum(col).alias(f"{col}_sum"))
        aggs.append(F.count(col).alias(f"{col}_n"))
    aggs += [
        F.sum("volume").alias("total_volume"),
        F.count("date").alias("total_days"),  # (date, symbol) is unique
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ]
    stats = converted.groupBy("symbol").agg(*aggs)
    return stats.select(
        "symbol",
        *[mean_to_cents(F.col(f"close_{c.lower()}_sum"), F.col(f"close_{c.lower()}_n"))
          .alias(f"avg_close_{c.lower()}") for c in CURRENCIES],
        F.col("total_volume").cast("double"), F.col("total_days").cast("long"),
        "first_date", "last_date")


def symbol_avg_close(converted: DataFrame) -> DataFrame:
    """One row per symbol: exact mean of its rounded closes in every currency
    (rounded to cents), total volume, distinct trading days and date range."""
    return _symbol_stats(converted)


def stock_profiles(converted: DataFrame) -> DataFrame:
    """For every converted close, its symbol's all-history figures.

    Figures include later dates, so one new day changes every row of the
    symbol and the table is rebuilt rather than appended to.
    """
    # Stored, since both the size check and the join read it.
    stats = _symbol_stats(converted).drop("first_date", "last_date").checkpoint()
    detail = converted.select("date", "symbol")
    joined = detail.join(bounded_broadcast(stats), "symbol", "inner")
    return joined.select(*[F.col(f.name).cast(f.dataType) for f in STOCK_PROFILES.fields])


def distinct_days(converted_keys: DataFrame) -> DataFrame:
    """Exact number of dates per symbol of a table with the key (date, symbol)."""
    return converted_keys.groupBy("symbol").agg(F.count("date").alias("total_days"))


def approx_distinct_days(converted_keys: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct dates per symbol (relative standard
    deviation `rsd`), for very long histories."""
    return converted_keys.groupBy("symbol").agg(
        F.approx_count_distinct("date", rsd).cast("long").alias("total_days_approx"))


def approx_median_close(prices: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median positive close per symbol and its exact row count.

    The quantile sketch returns one of the symbol's own closes whose rank is
    within n / accuracy of the middle rank.
    """
    return filter_positive_close(prices).groupBy("symbol").agg(
        F.percentile_approx("close", 0.5, accuracy).alias("median_close"),
        F.count("*").alias("rows"))


def daily_market_summary(prices: DataFrame) -> DataFrame:
    """Per trading day and exchange: distinct symbols with a positive close,
    their total volume and rows without a volume."""
    vol = nan_to_null(F.col("volume"))
    return filter_positive_close(prices).groupBy("date", "exchange").agg(
        F.count_distinct("symbol").alias("symbols"),
        F.sum(vol).alias("total_volume"),
        F.count(F.when(vol.isNull(), 1)).alias("rows_without_volume"))


def symbol_coverage(prices: DataFrame) -> DataFrame:
    """Per symbol: first and last day held, rows held and rows whose close is
    null, NaN, zero or negative."""
    return prices.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("rows"),
        F.count(F.when(~usable_close(F.col("close")), 1)).alias("bad_close_rows"))


__all__ = [
    "symbol_avg_close", "stock_profiles", "distinct_days", "approx_distinct_days",
    "approx_median_close", "daily_market_summary", "symbol_coverage",
]
