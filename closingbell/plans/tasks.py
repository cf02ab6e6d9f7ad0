"""Writing jobs run against a folder of market tables, each `(spark, folder)`.

The folder is treated as the current state of the warehouse and is never
written: a new store under the session's shared work folder starts from its
tables, takes what the job changes, and the function returns what the job left
in its output table. A table that the folder lacks is missing for the job too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import runs
from closingbell.plans import audit, jobs
from closingbell.schemas import STOCK_PRICE_KEYS
from closingbell.session import fresh_dir
from closingbell.sinks import load
from closingbell.sinks.store import TableStore
from closingbell.sources import extract, feeds, rest
from closingbell.sources.tables import read_table, table_path


def store_over(spark: SparkSession, folder: str, names=()) -> TableStore:
    """A new store whose named tables start from those of `folder`, uncopied."""
    return jobs.open_store(spark, fresh_dir(spark, "market"), {name: table_path(folder, name) for name in names})


def prices_in_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the stored converted closes from raw prices and rates."""
    store = store_over(spark, folder)
    return jobs.publish_prices_in_currencies(
        store, read_table(spark, folder, "stock_price"), read_table(spark, folder, "currency_exchange_rate"))


def stock_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild converted closes, then profiles from the stored closes."""
    store = store_over(spark, folder)
    jobs.publish_prices_in_currencies(
        store, read_table(spark, folder, "stock_price"), read_table(spark, folder, "currency_exchange_rate"))
    return jobs.publish_stock_profiles(store)


def quarantine_fx_responses(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.quarantine_fx_responses(store_over(spark, folder), read_table(spark, folder, "fx_responses"))


def quarantine_eod_responses(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.quarantine_eod_responses(store_over(spark, folder), read_table(spark, folder, "eod_responses"))


def quarantine_price_records(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.quarantine_price_records(store_over(spark, folder), read_table(spark, folder, "eod_records"))


def parse_fx_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields of all rate responses that are JSON; the others are set aside."""
    responses = read_table(spark, folder, "fx_responses")
    load.keep_rejects(store_over(spark, folder), "fx_response_unparseable", feeds.unparseable_responses(responses), ["response_id"])
    return feeds.parse_fx_responses(responses)


def ingest_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    store = store_over(spark, folder, [jobs.RAW_RATES])
    jobs.ingest_fx_rates(store, read_table(spark, folder, "fx_responses"))
    return store.read(jobs.RAW_RATES)


def ingest_eod_prices(spark: SparkSession, folder: str) -> DataFrame:
    store = store_over(spark, folder, [jobs.RAW_PRICES])
    jobs.ingest_eod_prices(store, read_table(spark, folder, "eod_responses"))
    return store.read(jobs.RAW_PRICES)


def ingest_raw(spark: SparkSession, folder: str) -> DataFrame:
    store = store_over(spark, folder, [jobs.RAW_RATES, jobs.RAW_PRICES])
    return jobs.ingest_raw(store, read_table(spark, folder, "fx_responses"),
                           read_table(spark, folder, "eod_responses"))


def source_rest_json(spark: SparkSession, folder: str) -> DataFrame:
    """Send all feed requests and land the replies, here those recorded with them."""
    return rest.land_replies(store_over(spark, folder), jobs.LANDED, read_table(spark, folder, "feed_requests"),
                             rest.recorded_reply, pause=0).drop("landing")


def fetch_and_publish_closes(spark: SparkSession, folder: str) -> DataFrame:
    """From feed requests, with their recorded replies, to published closes."""
    store = store_over(spark, folder, [jobs.RAW_RATES, jobs.RAW_PRICES])
    return jobs.fetch_and_publish_closes(store, read_table(spark, folder, "feed_requests"), rest.recorded_reply, pause=0)


def backfill_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Closes recovered by fetching missing rates, from recorded replies."""
    store = store_over(spark, folder, [jobs.RAW_RATES, jobs.RAW_PRICES])
    return jobs.backfill_fx_rates(store, read_table(spark, folder, "feed_requests"), rest.recorded_reply, pause=0)


def upsert_price_batches(spark: SparkSession, folder: str) -> DataFrame:
    store = store_over(spark, folder, [jobs.RAW_PRICES])
    return jobs.upsert_price_batches(store, read_table(spark, folder, "eod_records"))


def insert_new_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Append merge winners whose key the raw table does not hold yet."""
    store = store_over(spark, folder, [jobs.RAW_PRICES])
    return jobs.insert_new_prices(store, read_table(spark, folder, "eod_records"))


def resume_price_ingest(spark: SparkSession, folder: str) -> DataFrame:
    store = store_over(spark, folder, [jobs.RAW_PRICES])
    return jobs.resume_price_ingest(store, read_table(spark, folder, "eod_records"))


def replicate_stock_price(spark: SparkSession, folder: str) -> DataFrame:
    store = store_over(spark, folder, [jobs.RAW_PRICES, jobs.SERVING_PRICES])
    jobs.replicate(store, jobs.RAW_PRICES, jobs.SERVING_PRICES, STOCK_PRICE_KEYS)
    return store.read(jobs.SERVING_PRICES)


def replicate_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    store = store_over(spark, folder, [jobs.RAW_RATES, jobs.SERVING_RATES])
    jobs.replicate(store, jobs.RAW_RATES, jobs.SERVING_RATES, ("date",))
    return store.read(jobs.SERVING_RATES)


def replicate_with_lookback(spark: SparkSession, folder: str, lookback_days: int = 30) -> DataFrame:
    store = store_over(spark, folder, [jobs.RAW_PRICES, jobs.SERVING_PRICES])
    jobs.replicate(store, jobs.RAW_PRICES, jobs.SERVING_PRICES, STOCK_PRICE_KEYS,
                   lookback_days=lookback_days)
    return store.read(jobs.SERVING_PRICES)


_ALL_MARKET = [jobs.RAW_RATES, jobs.RAW_PRICES, jobs.SERVING_RATES, jobs.SERVING_PRICES]


def replicate_tables(spark: SparkSession, folder: str) -> DataFrame:
    store = store_over(spark, folder, _ALL_MARKET)
    return jobs.replicate_tables(store)


def refresh_serving(spark: SparkSession, folder: str) -> DataFrame:
    store = store_over(spark, folder, _ALL_MARKET)
    return jobs.refresh_serving(store)


def run_audited(spark: SparkSession, folder: str) -> DataFrame:
    store = store_over(spark, folder, [*_ALL_MARKET, jobs.RUN_HISTORY])
    return audit.run_audited(store, read_table(spark, folder, "fx_responses"),
                             read_table(spark, folder, "eod_responses"))


def replay_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    store = store_over(spark, folder, [jobs.RAW_PRICES, jobs.SERVING_PRICES])
    return jobs.replay_daily_runs(store, read_table(spark, folder, "eod_records"))


def rebuild_serving_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the serving rate table with a full copy of the raw rates."""
    store = store_over(spark, folder, [jobs.SERVING_RATES])
    load.overwrite(store, jobs.SERVING_RATES,
                   extract.extract_full(read_table(spark, folder, jobs.RAW_RATES), extract.RATE_COLUMNS))
    return store.read(jobs.SERVING_RATES)


def redact_run_log_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored run history with a copy whose access keys are masked."""
    store = store_over(spark, folder, [jobs.RUN_HISTORY])
    load.overwrite(store, jobs.RUN_HISTORY, runs.redact_run_log_secrets(store.read(jobs.RUN_HISTORY)))
    return store.read(jobs.RUN_HISTORY)


def extract_auto(spark: SparkSession, folder: str, mode: str = "incremental", cursor: str = "date") -> DataFrame:
    """The configured extract of raw prices for the serving copy: incremental
    on date, falling back to a full extract for a missing or empty target."""
    store = store_over(spark, folder, [jobs.SERVING_PRICES])
    serving = store.read(jobs.SERVING_PRICES) if store.exists(jobs.SERVING_PRICES) else None
    rows, kind = extract.extract_auto(read_table(spark, folder, "stock_price"), serving, mode=mode, cursor=cursor)
    return rows.withColumn("extract_type", F.lit(kind))
