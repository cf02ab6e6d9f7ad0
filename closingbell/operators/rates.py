"""Checks on the rate table: gaps in its calendar and rows unfit for conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.schemas import BASE_CURRENCY


def rate_gaps(rates: DataFrame) -> DataFrame:
    """Maximal runs of calendar days with no rate row, between the table's
    first and last date.

    The table has one row per calendar day, so the ordered window sees a set
    bounded by the calendar, not by data volume.
    """
    days = rates.select("date").distinct()
    nxt = F.lead("date").over(Window.orderBy("date"))
    pairs = days.select("date", nxt.alias("next_date"))
    gaps = pairs.where(F.datediff("next_date", "date") > 1)
    return gaps.select(
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "date") - 1).cast("int").alias("days"))


def validate_rate_table(rates: DataFrame) -> DataFrame:
    """Rate rows with at least one problem, listed in a fixed order:
    wrong_base, usd_missing, usd_not_positive, other_not_positive."""
    usd = F.col("rate_usd")
    others = [F.coalesce(F.col(c) <= 0, F.lit(False)) for c in ("rate_cny", "rate_inr", "rate_aud")]
    checks = F.array(
        F.when(~F.coalesce(F.col("base") == F.lit(BASE_CURRENCY), F.lit(False)), F.lit("wrong_base")),
        F.when(usd.isNull() | F.isnan(usd), F.lit("usd_missing")),
        F.when(F.coalesce(usd <= 0, F.lit(False)), F.lit("usd_not_positive")),
        F.when(others[0] | others[1] | others[2], F.lit("other_not_positive")),
    )
    return rates.select("date", F.array_compact(checks).alias("problems")) \
        .where(F.size("problems") > 0)
