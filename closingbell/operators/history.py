"""What prices did over time: versions of landed prices, growth over months, worst
falls, and the trading sessions that a symbol's prices lack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.dates import month_of
from closingbell.functions.values import nan_to_null
from closingbell.operators import merge, pricing
from closingbell.operators.joins import bounded_broadcast
from closingbell.schemas import CURRENCIES, PRICE_VALUES

NUMBERS = tuple(c for c in PRICE_VALUES if c != "exchange")


def price_revisions(records: DataFrame) -> DataFrame:
    """Each version of each landed daily price and the period in which it was the
    newest known.

    A record starts a version if any value differs from the record before it, so
    re-delivered copies add nothing and a value that returns is a new version.
    Copies go before the records of a key are put in order.
    """
    valid = merge.valid_price_records(records)
    merge.fail_on_conflicts(merge.record_hashes(valid))
    values = F.struct(*[nan_to_null(F.col(c)).alias(c) if c in NUMBERS else F.col(c) for c in PRICE_VALUES])
    known = valid.select(F.col("trade_date").alias("date"), "symbol", *merge.BATCH_ORDER, values.alias("v")).distinct()
    in_order = Window.partitionBy("date", "symbol").orderBy(*merge.BATCH_ORDER)
    before = known.withColumn("before", F.lag("v").over(in_order))
    starts = before.where(F.col("before").isNull() | ~F.col("v").eqNullSafe(F.col("before")))
    return starts.select(
        "date", "symbol", F.row_number().over(in_order).alias("version"), F.col("fetched_at").alias("known_from"),
        F.lead("fetched_at").over(in_order).alias("known_to"), "v.*")


def _next_month(month: Column) -> Column:
    return month_of(F.add_months(F.concat(month, F.lit("-01")).cast("date"), 1))


def monthly_growth(records: DataFrame, rates: DataFrame) -> DataFrame:
    """How many times its value a holding of each symbol had at a month's last
    converted close, compared with that of the month before, in each currency.

    Every split lies between two neighbouring month-ends: that of its month and the
    one before or after it. So splits are multiplied by month, without a look at the
    days between.
    """
    winners = merge.batch_winners(records, more=["split_factor"]).checkpoint()
    closes = [f"close_{c.lower()}" for c in CURRENCIES]
    converted = pricing.convert_cross_rate(winners, rates)
    ends = converted.groupBy("symbol", month_of(F.col("date")).alias("month")).agg(
        F.max(F.struct("date", *closes)).alias("end")).checkpoint()
    splits = winners.where("split_factor > 0 AND NOT isnan(split_factor) AND split_factor != 1") \
        .select("symbol", month_of(F.col("date")).alias("month"), "date", "split_factor")
    factors = splits.join(ends, ["symbol", "month"]).select(
        "symbol", F.when(F.col("date") > F.col("end.date"), _next_month(F.col("month"))).otherwise(F.col("month")).alias("month"),
        "split_factor").groupBy("symbol", "month").agg(F.product("split_factor").alias("factor"))
    earlier = ends.select("symbol", _next_month(F.col("month")).alias("month"), F.col("end").alias("start"))
    factor = F.coalesce("factor", F.lit(1.0))
    return ends.join(earlier, ["symbol", "month"]).join(factors, ["symbol", "month"], "left").select(
        "symbol", "month", F.col("start.date").alias("from_date"), F.col("end.date").alias("to_date"),
        *[(F.col(f"end.{c}") / F.col(f"start.{c}") * factor).alias(c.replace("close", "growth")) for c in closes])


# Values that differ by no more than this share are taken as equal.
EQUAL = 1e-12


def worst_falls(records: DataFrame, rates: DataFrame) -> DataFrame:
    """The largest share of its value that a holding of each symbol lost between two
    days, splits included, in each currency, and when that was made good.

    Closes are multiplied by the splits up to their day before they are converted,
    which needs no second join. A symbol has a row for each day at most, so its
    windows stay small however many symbols there are.
    """
    so_far = Window.partitionBy("symbol").orderBy("date")
    factor = F.when((F.col("split_factor") > 0) & ~F.isnan("split_factor"), F.col("split_factor")).otherwise(1.0)
    held = merge.batch_winners(records, more=["split_factor"]).withColumn(
        "close", F.col("close") * F.product(factor).over(so_far))
    each = F.array(*[F.struct(F.lit(c).alias("currency"), F.col(f"close_{c.lower()}").alias("value")) for c in CURRENCIES])
    values = pricing.convert_cross_rate(held, rates).select("symbol", "date", F.inline(each)).where("value IS NOT NULL")

    own = Window.partitionBy("symbol", "currency")
    falls = (values.withColumn("peak", F.max("value").over(own.orderBy("date")))
             .withColumn("lost", 1 - F.col("value") / F.col("peak"))
             .withColumn("fall", F.max("lost").over(own)).where(F.col("fall") > EQUAL)
             .withColumn("low_date", F.min(F.when(F.col("lost") >= F.col("fall") * (1 - EQUAL), F.col("date"))).over(own))
             .withColumn("high", F.max(F.when(F.col("date") == F.col("low_date"), F.col("peak"))).over(own)))
    as_high = F.col("value") >= F.col("high") * (1 - EQUAL)
    return falls.groupBy("symbol", "currency").agg(
        F.max("fall").alias("fall"),
        F.min(F.when(as_high & (F.col("date") < F.col("low_date")), F.col("date"))).alias("high_date"),
        F.max("low_date").alias("low_date"),
        F.min(F.when(as_high & (F.col("date") > F.col("low_date")), F.col("date"))).alias("recovered_on"))


def missing_sessions(prices: DataFrame) -> DataFrame:
    """For each symbol the runs of its exchange's trading sessions without a row.

    A session is a day on which any row names the exchange; sessions are numbered.
    Between two neighbouring rows of a symbol the missing sessions are those with
    the numbers in between, so symbols are never combined with all sessions.
    """
    last_day = F.lit(prices.agg(F.max("date")).first()[0]).cast("date")
    by_date = Window.partitionBy("exchange").orderBy("date")  # a row for each day of the calendar
    sessions = prices.where("exchange IS NOT NULL").select("exchange", "date").distinct().select(
        "exchange", "date", F.row_number().over(by_date).alias("number"),
        F.coalesce(F.date_sub(F.lead("date").over(by_date), 1), last_day).alias("until")).checkpoint()
    # Every day from a session to the next has the number of sessions up to it.
    days = sessions.select("exchange", F.col("date").alias("session"), "number",
                           F.explode(F.sequence("date", "until")).alias("date"))
    home = prices.groupBy("symbol").agg(
        F.max(F.when(F.col("exchange").isNotNull(), F.struct("date", "exchange"))).alias("home"),
        F.min("date").alias("first"), F.max("date").alias("last")).where("home IS NOT NULL") \
        .select("symbol", F.col("home.exchange").alias("exchange"), "first", "last").checkpoint()
    held = prices.select("symbol", "date").join(bounded_broadcast(home), "symbol") \
        .join(bounded_broadcast(days), ["exchange", "date"], "left") \
        .where("date = session OR date = first OR date = last")
    # A day before the exchange's first session has number 0, one that is no session closes no gap.
    held = held.select("symbol", "exchange", "date", F.coalesce("number", F.lit(0)).alias("number"),
                       F.coalesce(F.col("date") == F.col("session"), F.lit(False)).cast("int").alias("own"))
    before = F.lag("number").over(Window.partitionBy("symbol").orderBy("date"))
    gaps = held.select("symbol", "exchange", (before + 1).alias("low"), (F.col("number") - F.col("own")).alias("high")) \
        .where("high >= low")
    for place in ("low", "high"):
        gaps = gaps.join(bounded_broadcast(sessions.select("exchange", F.col("number").alias(place), F.col("date").alias(f"{place}_date"))),
                         ["exchange", place])
    return gaps.select("symbol", "exchange", F.col("low_date").alias("date_from"), F.col("high_date").alias("date_to"),
                       (F.col("high") - F.col("low") + 1).cast("int").alias("sessions"))
