"""Converted closes: positive closes joined to the day's EUR-based rates.

A rate is units of a currency per 1 EUR and every close is in USD, so
    close_eur = close / rate_usd
    close_x   = close_eur * rate_x          (x in CNY, INR, AUD)
computed on unrounded doubles, then rounded to cents for publication.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.money import with_cents
from closingbell.functions.values import nan_to_null, usable_close
from closingbell.operators.joins import bounded_broadcast
from closingbell.schemas import BASE_CURRENCY, CURRENCIES, PRICES_IN_CURRENCIES, STOCK_PRICE

RATE_COLUMNS = ("base", "rate_usd", "rate_cny", "rate_inr", "rate_aud")
CLOSE_COLUMNS = tuple(f"close_{c.lower()}" for c in CURRENCIES)


class RateTableError(RuntimeError):
    """A rate row used by a conversion has the wrong base or a zero USD rate."""


def filter_positive_close(prices: DataFrame) -> DataFrame:
    """Price rows whose stored close is above zero; null, NaN, zero and
    negative closes are left out."""
    return prices.where(usable_close(F.col("close")))


def join_prices_rates(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Inner many-to-one join of prices to the rate row of their day.

    A price on a day without a rate row drops out; there is no carry-forward.
    The rate table has one row per day, so it is broadcast after a size check.
    """
    rate_side = rates.select("date", *RATE_COLUMNS)
    joined = prices.join(bounded_broadcast(rate_side), "date", "inner")
    return joined.select(*[c.name for c in STOCK_PRICE.fields], *RATE_COLUMNS)


def _fail_on_bad_rate(joined: DataFrame, check_base: bool = True) -> DataFrame:
    """Stop the job when a matched rate row would give a wrong conversion.

    The check is evaluated inside the scan, so it costs no extra pass. It
    refers to a price column as well as rate columns so that the optimizer
    keeps it above the join: only rate rows that a price uses are checked.
    """
    wrong_base = (F.col("base") != F.lit(BASE_CURRENCY)) & F.lit(check_base)
    bad = (wrong_base | (F.col("rate_usd") == 0)) & F.col("close").isNotNull()
    message = F.concat(
        F.lit("rate row for "), F.col("date").cast("string"),
        F.lit(" has base "), F.coalesce(F.col("base"), F.lit("null")),
        F.lit(" and USD rate "), F.coalesce(F.col("rate_usd").cast("string"), F.lit("null")),
        F.lit("; conversion needs a non-zero EUR-based rate"))
    return joined.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def cross_rate_values(joined: DataFrame) -> DataFrame:
    """Add unrounded double closes in every currency to joined price/rate rows."""
    eur = F.col("close") / F.col("rate_usd")
    cols = {"close_usd": F.col("close"), "close_eur": eur}
    for c in CURRENCIES:
        if c not in ("USD", "EUR"):
            cols[f"close_{c.lower()}"] = eur * F.col(f"rate_{c.lower()}")
    return joined.withColumns(cols)


def convert_cross_rate(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Unrounded closes in every currency for positive closes with a rate row.

    A zero USD rate on a used row fails the job; a null rate nulls only the
    currencies that use it.
    """
    joined = _fail_on_bad_rate(join_prices_rates(filter_positive_close(prices), rates), check_base=False)
    return cross_rate_values(joined).select("date", "symbol", *CLOSE_COLUMNS)


def prices_in_currencies(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Daily close of every symbol in USD, EUR, CNY, INR and AUD, in cents.

    Keeps positive closes that have a rate row on their day; fails when a
    matched rate row has a base other than EUR or a zero USD rate. Money
    values are rounded with 15 significant digits, then to cents, halves away
    from zero. NaN volumes become null.
    """
    joined = _fail_on_bad_rate(join_prices_rates(filter_positive_close(prices), rates))
    values = cross_rate_values(joined).select(
        "date", "symbol",
        *[F.col(c).alias(f"{c}_value") for c in CLOSE_COLUMNS],
        nan_to_null(F.col("volume")).alias("volume"))
    rounded = with_cents(values, {c: F.col(f"{c}_value") for c in CLOSE_COLUMNS})
    return rounded.select(*[F.col(f.name).cast(f.dataType) for f in PRICES_IN_CURRENCIES.fields])


def round_money(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """The CNY conversion of every priced row as a double and in cents.

    Rows need a non-null, non-NaN close (of any sign) and a rate row with
    USD and CNY rates, so the rounding rule can be checked on every value the
    published tables could hold.
    """
    rate_side = rates.where(F.col("rate_usd").isNotNull() & F.col("rate_cny").isNotNull()) \
        .select("date", "rate_usd", "rate_cny")
    rows = prices.where(F.col("close").isNotNull() & ~F.isnan("close")) \
        .select("date", "symbol", "close") \
        .join(bounded_broadcast(rate_side), "date", "inner")
    valued = rows.select("date", "symbol",
                         ((F.col("close") / F.col("rate_usd")) * F.col("rate_cny")).alias("value"))
    return with_cents(valued, {"cents": F.col("value")})


def prices_without_rate(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Positive-close price rows whose day has no rate row at all. A rate row
    with null rates still counts as present."""
    rate_days = bounded_broadcast(rates.select("date"))
    return filter_positive_close(prices).join(rate_days, "date", "left_anti") \
        .select("date", "symbol", "close")


def fx_backfill_requests(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Days with positive closes but no rate row, newest first, with the number
    of prices each would recover.

    The ranking window sees one row per missing calendar day, a set bounded by
    the calendar rather than by the price volume.
    """
    per_day = prices_without_rate(prices, rates).groupBy("date").agg(F.count("*").alias("prices"))
    rank = F.row_number().over(Window.orderBy(F.col("date").desc()))
    return per_day.select(F.col("date").alias("request_date"), "prices",
                          rank.cast("int").alias("day_rank"))


def close_in_currency_long(converted: DataFrame) -> DataFrame:
    """One row per day, symbol and currency from converted closes."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("currency"), F.col(f"close_{c.lower()}").alias("close"))
        for c in CURRENCIES])
    return converted.select("date", "symbol", "volume", F.inline(entries)) \
        .select("date", "symbol", "currency", "close", "volume")


def latest_converted(converted: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Each symbol's converted close on its latest date, optionally on or
    before `as_of`.

    `max` over a struct led by the date is a plain aggregate, so busy symbols
    are combined map-side instead of gathering in one task.
    """
    rows = converted
    if as_of is not None:
        rows = rows.where(F.col("date") <= F.lit(as_of).cast("date"))
    value_cols = ["date", *CLOSE_COLUMNS, "volume"]
    latest = rows.groupBy("symbol").agg(F.max(F.struct(*value_cols)).alias("latest"))
    return latest.select("symbol", *[F.col(f"latest.{c}").alias(c) for c in value_cols])


def sort_date_symbol(converted: DataFrame) -> DataFrame:
    """Converted closes by date and then symbol, each with its place from 1 on.

    Ranges of the order are sorted side by side and counted; a row's place is its
    place in its range and the rows in the ranges before. No task sees all rows.
    """
    ranges = converted.repartitionByRange("date", "symbol").sortWithinPartitions("date", "symbol")
    # The high bits of this number are the range, the low 33 the place in it.
    place = F.monotonically_increasing_id()
    numbered = ranges.withColumn("place", place).checkpoint()
    of_range = F.shiftright("place", 33)
    sizes = numbered.groupBy(of_range.alias("range")).agg(F.count("*").alias("n"))  # a row for each range
    before = F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = F.broadcast(sizes.select("range", before.alias("before")))
    position = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return numbered.join(offsets, of_range == F.col("range")).select(
        position.alias("position"), *[f.name for f in PRICES_IN_CURRENCIES.fields])
