"""Table schemas, keys and the currency list shared by every job."""

from pyspark.sql import types as T

# Currencies published for every close, in output order. USD is the quote
# currency of the prices; the others are reached through EUR-based rates.
CURRENCIES = ("USD", "EUR", "CNY", "INR", "AUD")

# Currencies quoted by the rate feed against EUR, in column order.
QUOTED_CURRENCIES = ("USD", "CNY", "INR", "AUD")

BASE_CURRENCY = "EUR"

STOCK_PRICE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("exchange", T.StringType()),
])
STOCK_PRICE_KEYS = ("date", "symbol")
PRICE_VALUES = ("open", "high", "low", "close", "volume", "exchange")

RATE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("base", T.StringType()),
    T.StructField("rate_usd", T.DoubleType()),
    T.StructField("rate_cny", T.DoubleType()),
    T.StructField("rate_inr", T.DoubleType()),
    T.StructField("rate_aud", T.DoubleType()),
])
RATE_KEYS = ("date",)

MONEY = T.DecimalType(20, 2)

PRICES_IN_CURRENCIES = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("symbol", T.StringType())]
    + [T.StructField(f"close_{c.lower()}", MONEY) for c in CURRENCIES]
    + [T.StructField("volume", T.DoubleType())]
)

STOCK_PROFILES = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("symbol", T.StringType())]
    + [T.StructField(f"avg_close_{c.lower()}", MONEY) for c in CURRENCIES]
    + [T.StructField("total_volume", T.DoubleType()),
       T.StructField("total_days", T.LongType())]
)

RUN_EVENTS = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("run_id", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("config", T.StringType()),
    T.StructField("logs", T.StringType()),
])
RUN_EVENT_KEYS = ("pipeline_name", "run_id", "timestamp", "status")

# Fields of one end-of-day record in the price feed, in the order the feed
# documents them.
EOD_NUMBER_FIELDS = (
    "open", "high", "low", "close", "volume",
    "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume",
    "split_factor", "dividend",
)
EOD_TEXT_FIELDS = ("date", "symbol", "exchange")

EOD_RECORD_JSON = T.StructType(
    [T.StructField(f, T.StringType()) for f in EOD_TEXT_FIELDS]
    + [T.StructField(f, T.DoubleType()) for f in EOD_NUMBER_FIELDS]
)

EOD_ENVELOPE_JSON = T.StructType([
    T.StructField("pagination", T.StructType([
        T.StructField("limit", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("total", T.LongType()),
    ])),
    T.StructField("data", T.ArrayType(EOD_RECORD_JSON)),
    T.StructField("error", T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("message", T.StringType()),
    ])),
])

# Text fields are read as variants, which keep apart "123" and 123.
FX_BODY_JSON = T.StructType([
    T.StructField("success", T.BooleanType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("historical", T.BooleanType()),
    T.StructField("base", T.VariantType()),
    T.StructField("date", T.VariantType()),
    T.StructField("rates", T.StructType(
        [T.StructField(c, T.DoubleType()) for c in QUOTED_CURRENCIES])),
    T.StructField("error", T.StructType([
        T.StructField("code", T.LongType()),
        T.StructField("type", T.VariantType()),
        T.StructField("info", T.StringType()),
    ])),
])


def rate_column(currency: str) -> str:
    """Column of the rate table that holds `currency` per 1 EUR."""
    return f"rate_{currency.lower()}"
