"""Extracts from a source table for raw-to-serving copies.

The cursor is table-wide and strict: rows are copied when their cursor value
is greater than the largest value the target holds. Only that one value
reaches the driver; filters are pushed down to the Parquet scan (and prune
month folders when the source has a month layout).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.values import same_value
from closingbell.schemas import PRICE_VALUES, STOCK_PRICE, STOCK_PRICE_KEYS

PRICE_COLUMNS = tuple(f.name for f in STOCK_PRICE.fields)
RATE_COLUMNS = ("date", "base", "rate_usd", "rate_cny", "rate_inr", "rate_aud")


class ExtractConfigError(ValueError):
    """An extract was configured with an unknown mode or missing names."""


def high_water_mark(target: DataFrame | None, cursor: str = "date"):
    """Largest cursor value in the whole target; None when it is missing or empty."""
    if target is None:
        return None
    return target.agg(F.max(cursor)).first()[0]


def high_water_marks(tables: dict) -> DataFrame:
    """One row per named table with its largest date, null when empty."""
    parts = [df.agg(F.max("date").alias("high_water_mark")).select(
        F.lit(name).alias("table_name"), "high_water_mark") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_full(source: DataFrame, columns=PRICE_COLUMNS) -> DataFrame:
    """Every source row with the configured columns, values unchanged."""
    return source.select(*columns)


def incremental_bound(mark, lookback_days: int = 0):
    if mark is None:
        return None
    if lookback_days:
        mark = mark - dt.timedelta(days=lookback_days)
    return mark


def extract_incremental(source: DataFrame, cursor: str, mark, lookback_days: int = 0,
                        columns=None) -> DataFrame:
    """Source rows whose cursor is strictly greater than `mark` less
    `lookback_days`; every row when the mark is None."""
    bound = incremental_bound(mark, lookback_days)
    rows = source if bound is None else source.where(F.col(cursor) > F.lit(bound))
    return rows.select(*(columns or source.columns))


def extract_auto(source: DataFrame, target: DataFrame | None, mode: str = "full",
                 cursor: str | None = None, columns=None, lookback_days: int = 0):
    """Pick a full or incremental extract from the mode and the target's
    state. Returns (rows, extract_type). A missing or empty target gives a
    full extract."""
    if source is None:
        raise ExtractConfigError("a source table is required")
    if mode not in ("full", "incremental"):
        raise ExtractConfigError(f"unknown extract mode {mode!r}")
    if mode == "incremental" and not cursor:
        raise ExtractConfigError("an incremental extract needs a cursor column")
    cols = columns or source.columns
    if mode == "incremental":
        mark = high_water_mark(target, cursor)
        if mark is not None:
            return extract_incremental(source, cursor, mark, lookback_days, cols), "incremental"
    return extract_full(source, cols), "full"


def extract_parameterized(spark: SparkSession, table: str, cursor: str, value, columns) -> DataFrame:
    """Rows of a table named at run time whose cursor exceeds a value bound
    at run time. Names go through IDENTIFIER() and the value is a bound
    parameter, so nothing is spliced into the statement text."""
    args = {"tbl": table, "cur": cursor, "val": value}
    select_list = []
    for i, c in enumerate(columns):
        args[f"c{i}"] = c
        select_list.append(f"IDENTIFIER(:c{i})")
    statement = (f"SELECT {', '.join(select_list)} FROM IDENTIFIER(:tbl) "
                 "WHERE IDENTIFIER(:cur) > :val")
    return spark.sql(statement, args=args)


def reconcile(raw: DataFrame, serving: DataFrame) -> DataFrame:
    """Keys up to the serving cursor that are missing on either side or whose
    values differ (null equals null, NaN equals NaN)."""
    mark = high_water_mark(serving)
    if mark is None:
        return raw.limit(0).select("date", "symbol", F.lit("").alias("status"))
    r = raw.where(F.col("date") <= F.lit(mark)).select(
        *STOCK_PRICE_KEYS, F.lit(True).alias("in_raw"), *[F.col(c).alias(f"r_{c}") for c in PRICE_VALUES])
    s = serving.where(F.col("date") <= F.lit(mark)).select(
        *STOCK_PRICE_KEYS, F.lit(True).alias("in_serving"), *[F.col(c).alias(f"s_{c}") for c in PRICE_VALUES])
    both = r.join(s, list(STOCK_PRICE_KEYS), "full_outer")
    differs = None
    for c in PRICE_VALUES:
        d = ~same_value(F.col(f"r_{c}"), F.col(f"s_{c}"), numeric=c != "exchange")
        differs = d if differs is None else (differs | d)
    status = (F.when(F.col("in_serving").isNull(), F.lit("missing_in_serving"))
               .when(F.col("in_raw").isNull(), F.lit("missing_in_raw"))
               .when(differs, F.lit("different")))
    return both.select("date", "symbol", status.alias("status")).where(F.col("status").isNotNull())
