"""Parsing of landed feed responses into typed rows.

Responses are landed once as (id, fetched_at, http_status, body) rows; every
step here is a narrow projection over them, parsed with declared schemas so
that a changed or broken body gives nulls instead of a new inferred schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.functions.dates import iso_day, trade_day
from closingbell.functions.jsontext import is_json_object, json_text
from closingbell.functions.values import nan_to_null
from closingbell.schemas import (
    BASE_CURRENCY, EOD_ENVELOPE_JSON, EOD_NUMBER_FIELDS, EOD_TEXT_FIELDS, FX_BODY_JSON,
    QUOTED_CURRENCIES, rate_column,
)

# "NaN" and "Infinity" in quotes are text, not numbers.
STRICT = {"allowNonNumericNumbers": "false"}

# --------------------------------------------------------------------------
# Rate feed


def _fx_fields(responses: DataFrame, more=()) -> DataFrame:
    """Every response with `is_object`, and the fields of its body if it is one."""
    parsed = responses.select("response_id", "fetched_at", "http_status", is_json_object(F.col("body")).alias("is_object"),
                              F.from_json("body", FX_BODY_JSON, STRICT).alias("b"), *more)
    return parsed.select(
        "response_id", "fetched_at", "http_status", "is_object",
        F.col("b.success").alias("success"),
        F.col("b.timestamp").alias("timestamp"),
        F.col("b.historical").alias("historical"),
        json_text(F.col("b.base")).alias("base"),
        json_text(F.col("b.date")).alias("date"),
        *[F.col(f"b.rates.{c}").alias(rate_column(c)) for c in QUOTED_CURRENCIES],
        json_text(F.col("b.error.type")).alias("error_type"), *more)


def parse_fx_responses(responses: DataFrame) -> DataFrame:
    """Typed fields of every rate response whose body is one complete JSON
    object, whatever its status. Other bodies give no row; a field of another
    JSON type than declared gives null."""
    return _fx_fields(responses).where("is_object").drop("is_object")


def unparseable_responses(responses: DataFrame) -> DataFrame:
    """The responses whose body is not one complete JSON object, as they came."""
    return responses.where(~is_json_object(F.col("body")))


def checked_fx_responses(responses: DataFrame, more=()) -> DataFrame:
    """Every rate response as a rate row (and its columns named in `more`), with the first check that it fails as
    `reason`, or null when it is accepted: http_status, unparseable, not_success,
    bad_date, wrong_base, bad_usd_rate."""
    usd = F.col("rate_usd")
    reason = (
        F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("http_status"))
        .when(~F.col("is_object"), F.lit("unparseable"))
        .when(~F.coalesce(F.col("success"), F.lit(False)), F.lit("not_success"))
        .when(iso_day(F.col("date")).isNull(), F.lit("bad_date"))
        .when(~F.coalesce(F.col("base") == F.lit(BASE_CURRENCY), F.lit(False)), F.lit("wrong_base"))
        .when(~F.coalesce(~F.isnan(usd) & (usd > 0), F.lit(False)), F.lit("bad_usd_rate"))
    )
    return _fx_fields(responses, more).select(
        "response_id", "fetched_at", reason.alias("reason"), iso_day(F.col("date")).alias("date"), "base",
        *[rate_column(c) for c in QUOTED_CURRENCIES], *more)


def rejected(checked: DataFrame) -> DataFrame:
    """The responses that fail a check, with its name."""
    return checked.where(F.col("reason").isNotNull()).select("response_id", "fetched_at", "reason")


def quarantine_fx_responses(responses: DataFrame) -> DataFrame:
    """Rate responses that cannot become a rate row, with the first failed check."""
    return rejected(checked_fx_responses(responses))


def accepted_fx_rates(responses: DataFrame) -> DataFrame:
    """Rate rows of accepted responses, with their version columns."""
    return checked_fx_responses(responses).where(F.col("reason").isNull()).drop("reason")


def normalize_fx_rates(responses: DataFrame) -> DataFrame:
    """Successful rate responses reduced to rate-table rows, one per response,
    with response_id and fetched_at kept to order versions. The date comes
    from the body's date, never from its epoch timestamp."""
    good = _fx_fields(responses).where("http_status = 200 AND is_object AND success")
    return good.select("response_id", "fetched_at", iso_day(F.col("date")).alias("date"), "base",
                       *[rate_column(c) for c in QUOTED_CURRENCIES])


def latest_rate_date(responses: DataFrame) -> DataFrame:
    """One row: the newest real body date among successful 200 responses,
    null when there is none. The clock and the request play no part."""
    return normalize_fx_rates(responses).agg(F.max("date").alias("latest_date"))


def date_spine(latest: DataFrame, n: int = 6) -> DataFrame:
    """The n calendar days ending at `latest_date`, ranked newest first.
    No rows when the latest date is null."""
    if n < 1:
        raise ValueError("n must be a positive number of days")
    days = F.sequence(F.date_sub("latest_date", n - 1), F.col("latest_date"))
    return latest.select("latest_date", F.explode(days).alias("request_date")).select(
        "request_date", (F.datediff("latest_date", "request_date") + 1).cast("int").alias("day_rank"))


# --------------------------------------------------------------------------
# Price feed

_RECORD_FIELDS = (*EOD_TEXT_FIELDS, *EOD_NUMBER_FIELDS)


def parse_eod_responses(responses: DataFrame) -> DataFrame:
    """Every price response classified: parsed, error code, number of records
    and paging total (nulls when absent or unparsed)."""
    ok = is_json_object(F.col("body"))
    b = F.from_json("body", EOD_ENVELOPE_JSON, STRICT)
    df = responses.select("response_id", "fetched_at", "http_status", ok.alias("parsed"), b.alias("b"))
    return df.select(
        "response_id", "fetched_at", "http_status", "parsed",
        F.when(F.col("parsed"), F.col("b.error.code")).alias("error_code"),
        F.when(F.col("parsed") & F.col("b.data").isNotNull(), F.size("b.data")).cast("int")
        .alias("record_count"),
        F.when(F.col("parsed"), F.col("b.pagination.total")).cast("long").alias("page_total"),
    )


def checked_eod_responses(responses: DataFrame) -> DataFrame:
    """Every price response with its records as `data`, and the first check that
    it fails as `reason`: http_status, unparseable, no_data."""
    data = F.from_json("body", EOD_ENVELOPE_JSON, STRICT).getField("data")
    parsed = responses.select("response_id", "fetched_at", "http_status", is_json_object(F.col("body")).alias("is_object"),
                              data.alias("data"))
    reason = (F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("http_status"))
               .when(~F.col("is_object"), F.lit("unparseable"))
               .when(F.col("data").isNull() | (F.size("data") == 0), F.lit("no_data")))
    return parsed.select("response_id", "fetched_at", reason.alias("reason"), "data")


def quarantine_eod_responses(responses: DataFrame) -> DataFrame:
    """Price responses that yield no records, with the first failed check."""
    return rejected(checked_eod_responses(responses))


def records_of(checked: DataFrame) -> DataFrame:
    """One row per record of the responses that pass their checks, with the
    response's id and fetch time and the record's 0-based position. Values are as
    sent; non-numbers read as null."""
    rows = checked.where(F.col("reason").isNull()).select("response_id", "fetched_at", F.posexplode("data").alias("position", "r"))
    return rows.select("response_id", "fetched_at", F.col("position").cast("int"),
                       *[F.col(f"r.{f}").alias(f) for f in _RECORD_FIELDS])


def explode_records(responses: DataFrame) -> DataFrame:
    """One row per element of the data array of every parseable 200 price
    envelope, see `records_of`."""
    return records_of(checked_eod_responses(responses))


def normalize_eod_prices(responses: DataFrame) -> DataFrame:
    """Every record of parseable price envelopes in the raw price table's
    shape: calendar day from the first ten characters of the sent date,
    unadjusted values with NaN as null, adjusted fields dropped."""
    rec = explode_records(responses)
    return rec.select(
        "response_id", "position",
        trade_day(F.col("date")).alias("date"),
        "symbol",
        *[nan_to_null(F.col(c)).alias(c) for c in ("open", "high", "low", "close", "volume")],
        "exchange",
    )


def normalize_trade_date(records: DataFrame) -> DataFrame:
    """Each distinct trade-date text of landed records with its calendar day
    in the sender's own offset and how many records carry it."""
    return records.groupBy(F.col("date").alias("raw_date")).agg(F.count("*").alias("records")) \
        .select("raw_date", trade_day(F.col("raw_date")).alias("trade_date"), "records")
