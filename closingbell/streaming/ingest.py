"""Streaming ingests: landed responses and records merged as they arrive.

Each micro-batch is merged with `foreachBatch`. Winners carry a version
(fetch time, then landing id) and a version table remembers the version
stored for every key, so a response processed late never overwrites a newer
one, and replaying a micro-batch after a restart changes nothing. Progress
lives in the query's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closingbell.operators import merge, pricing
from closingbell.operators.runs import FAIL, SUCCESS
from closingbell.schemas import PRICE_VALUES, RATE, RATE_KEYS, STOCK_PRICE_KEYS
from closingbell.sinks import load
from closingbell.sinks.store import TableStore
from closingbell.sources import feeds
from closingbell.sources.tables import table_path


WINNERS = "stream_price_winners"


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read `<folder>/<name>.parquet`, a file or a folder, as a file stream.
    A micro-batch takes all files that have landed, or so many at most."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        parent, _, file = path.rpartition("/")
        return reader.option("pathGlobFilter", file).parquet(parent)
    return reader.parquet(path)


def quarantine(store: TableStore, table: str, rows: DataFrame, batch: str) -> None:
    """Append rejected rows of a micro-batch. One that is replayed after a
    restart finds its rows there and adds nothing."""
    known = store.exists(table) and store.read(table).where(F.col("micro_batch") == batch).limit(1).count()
    if not known and rows.limit(1).count():
        store.append(table, rows.withColumn("micro_batch", F.lit(batch)))


def fx_rate_batch(store: TableStore, batch: DataFrame, name: str) -> DataFrame:
    """Merge one micro-batch of landed rate responses; returns the days in it."""
    checked = feeds.checked_fx_responses(batch).checkpoint()
    quarantine(store, "fx_response_rejects", feeds.rejected(checked), name)
    winners = merge.rate_winners(checked.where(F.col("reason").isNull()))
    load.merge_newer(store, "currency_exchange_rate", "currency_exchange_rate_versions", winners,
                     RATE_KEYS, merge.RESPONSE_ORDER, [f.name for f in RATE.fields if f.name != "date"])
    return winners.select("date")


def refuse_contradictions(store: TableStore, table: str, valid: DataFrame) -> None:
    """Raise when a poll reports a key in two ways, also where its records come in
    several micro-batches. A hash of each poll's record of a key is kept for that."""
    hashes = merge.record_hashes(valid).checkpoint()
    merge.fail_on_conflicts(hashes)
    if store.exists(table):
        key = ["batch_id", "trade_date", "symbol"]
        kept = store.read(table, store.months_in(table, hashes)).withColumnRenamed("greatest", "kept")
        hashes = hashes.join(kept, key, "left").checkpoint()
        merge.fail_on_conflicts(hashes.select(*key, "least", F.coalesce("kept", "greatest").alias("greatest")))
        hashes = hashes.where(F.col("kept").isNull())
    store.append(table, hashes.select("batch_id", "trade_date", "symbol", "greatest"))


def price_record_batch(store: TableStore, batch: DataFrame, name: str, table: str = "stock_price") -> DataFrame:
    """Merge one micro-batch of landed price records; returns the keys in it."""
    quarantine(store, "price_record_rejects", merge.quarantine_price_records(batch), name)
    valid = merge.valid_price_records(batch)
    refuse_contradictions(store, f"{table}_polls", valid)
    winners = merge.newest_records(valid).checkpoint()
    load.merge_newer(store, table, f"{table}_versions", winners, STOCK_PRICE_KEYS, merge.BATCH_ORDER, PRICE_VALUES)
    return winners.select(*STOCK_PRICE_KEYS)


def update_closes(store: TableStore, changed: DataFrame, rates: DataFrame,
                  live: str = "live_prices_in_currencies") -> None:
    """Insert, update or retract the converted closes of the winners in `changed`.

    They are derived from the stored winners, whether or not this run changed
    them, so a run stopped between the two tables is made good by its replay.
    """
    changed = merge.as_stock_price(changed).checkpoint()
    converted = pricing.prices_in_currencies(changed, rates).checkpoint()
    retracted = changed.select(*STOCK_PRICE_KEYS).join(
        converted.select(*STOCK_PRICE_KEYS), list(STOCK_PRICE_KEYS), "left_anti")
    load.merge_rows(store, live, converted, STOCK_PRICE_KEYS, deletes=retracted)


def converted_batch(store: TableStore, batch: DataFrame, name: str, rates: DataFrame) -> None:
    """Merge a micro-batch of price records and update the closes of its keys."""
    keys = price_record_batch(store, batch, name, table=WINNERS)
    if keys.limit(1).count():
        winners = store.read(WINNERS, store.months_in(WINNERS, keys))
        update_closes(store, winners.join(keys, list(STOCK_PRICE_KEYS), "left_semi"), rates)


def both_feeds(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Price records and rate responses as one stream with the columns `price`
    and `rate`, of which each row has one. One query then writes all tables."""
    price, rate = (F.struct(*df.columns) for df in (records, responses))
    nothing = {"price": records.schema, "rate": responses.schema}
    return records.select(price.alias("price"), F.lit(None).cast(nothing["rate"]).alias("rate")).unionAll(
        responses.select(F.lit(None).cast(nothing["price"]).alias("price"), rate.alias("rate")))


def corrected_batch(store: TableStore, batch: DataFrame, name: str) -> None:
    """Merge a micro-batch of `both_feeds` and update every close that a newer
    price or a newer rate changes.

    A new price changes the close of its key, a new rate those of its whole day,
    whichever came first. Only the months of these days are read and written.
    """
    keys = price_record_batch(store, batch.where("price IS NOT NULL").select("price.*"), name, table=WINNERS)
    days = fx_rate_batch(store, batch.where("rate IS NOT NULL").select("rate.*"), name)
    if not store.exists(WINNERS) or not store.exists("currency_exchange_rate"):
        return
    touched = keys.select("date").unionAll(days).distinct().checkpoint()  # a set bounded by the calendar
    months = store.months_in(WINNERS, touched)
    if months:
        winners = store.read(WINNERS, months)
        by_rate = winners.join(F.broadcast(days), "date", "left_semi")
        by_price = winners.join(F.broadcast(days), "date", "left_anti").join(keys, list(STOCK_PRICE_KEYS), "left_semi")
        update_closes(store, by_rate.unionAll(by_price), store.read("currency_exchange_rate"))


def run_status_batch(store: TableStore, batch: DataFrame, name: str, board: str = "run_status_board") -> None:
    """Upsert the runs whose aggregate changed in this micro-batch."""
    status = F.when(F.col("has_fail") == 1, F.lit(FAIL)) \
        .when(F.col("has_success") == 1, F.lit(SUCCESS)).otherwise(F.lit("running"))
    rows = batch.select("pipeline_name", F.col("run_id").cast("int"), status.alias("status"), "last_event_at")
    load.upsert(store, board, rows, ["pipeline_name", "run_id"])


def run_status_aggregate(events: DataFrame) -> DataFrame:
    """Streaming aggregate of run events per run, kept in the state store."""
    st = F.col("status")
    return events.groupBy("pipeline_name", "run_id").agg(
        F.max((st == FAIL).cast("int")).alias("has_fail"),
        F.max((st == SUCCESS).cast("int")).alias("has_success"),
        F.max("timestamp").alias("last_event_at"))


def start(stream: DataFrame, handler: Callable[[DataFrame, str], object], checkpoint: str, available_now: bool = True,
          output_mode: str = "append") -> StreamingQuery:
    """Start a foreachBatch query; `available_now` processes what has landed
    and stops, otherwise it keeps running. `handler` gets each micro-batch and
    a name for it, which is the same when it is replayed."""
    writer = stream.writeStream.outputMode(output_mode) \
        .option("checkpointLocation", checkpoint).foreachBatch(lambda df, epoch: handler(df, f"{checkpoint}/{epoch}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
