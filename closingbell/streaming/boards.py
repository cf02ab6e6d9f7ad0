"""Streaming jobs over a folder of landed tables, each `(spark, folder)`.

Each function opens a new store over the tables it maintains, runs its
stream over everything landed so far (available-now trigger), and returns the
maintained table. `ingest.start` with a lasting store and checkpoint resumes a
stream where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell.plans import jobs
from closingbell.plans.tasks import store_over
from closingbell.schemas import PRICES_IN_CURRENCIES
from closingbell.session import fresh_dir
from closingbell.sources.tables import read_table
from closingbell.streaming import ingest


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    store = store_over(spark, folder, [jobs.RAW_RATES])
    stream = ingest.stream_table(spark, folder, "fx_responses")
    _run(ingest.start(stream, lambda df, name: ingest.fx_rate_batch(store, df, name), fresh_dir(spark, "stream-fx")))
    return store.read(jobs.RAW_RATES)


def stream_ingest_eod_prices(spark: SparkSession, folder: str) -> DataFrame:
    store = store_over(spark, folder, [jobs.RAW_PRICES])
    stream = ingest.stream_table(spark, folder, "eod_records")
    _run(ingest.start(stream, lambda df, name: ingest.price_record_batch(store, df, name), fresh_dir(spark, "stream-eod")))
    return store.read(jobs.RAW_PRICES)


def _live_closes(spark: SparkSession, store) -> DataFrame:
    if store.exists("live_prices_in_currencies"):
        return store.read("live_prices_in_currencies")
    return spark.createDataFrame([], PRICES_IN_CURRENCIES)


def stream_prices_in_currencies(spark: SparkSession, folder: str) -> DataFrame:
    store = store_over(spark, folder)
    rates = read_table(spark, folder, "currency_exchange_rate")
    stream = ingest.stream_table(spark, folder, "eod_records")
    _run(ingest.start(stream, lambda df, name: ingest.converted_batch(store, df, name, rates),
                      fresh_dir(spark, "stream-live")))
    return _live_closes(spark, store)


def stream_prices_in_currencies_late_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Converted closes from price records and rate responses that arrive in any
    order: each corrects what the other one led to before."""
    store = store_over(spark, folder, [jobs.RAW_RATES])
    stream = ingest.both_feeds(*[ingest.stream_table(spark, folder, name) for name in ("eod_records", "fx_responses")])
    _run(ingest.start(stream, lambda df, name: ingest.corrected_batch(store, df, name), fresh_dir(spark, "stream-both")))
    return _live_closes(spark, store)


def stream_run_status(spark: SparkSession, folder: str) -> DataFrame:
    store = store_over(spark, folder)
    stream = ingest.run_status_aggregate(ingest.stream_table(spark, folder, "pipeline_logs"))
    _run(ingest.start(stream, lambda df, name: ingest.run_status_batch(store, df, name),
                      fresh_dir(spark, "stream-runs"), output_mode="update"))
    return store.read("run_status_board")
