"""End-to-end jobs over a `TableStore`: ingest, merge, replicate, publish.

Table names follow the market layout: raw `stock_price` and
`currency_exchange_rate`, their serving copies `serving_stock_price` and
`serving_currency_exchange_rate`, the published `stock_prices_in_currencies`
and `aggregated_stock_profiles`, and the run history `pipeline_logs`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.dates import month_of
from closingbell.operators import merge, pricing, profiles
from closingbell.schemas import PRICE_VALUES, RATE, RATE_KEYS, STOCK_PRICE_KEYS
from closingbell.session import fresh_dir
from closingbell.sinks import load
from closingbell.sinks.store import TableStore
from closingbell.sources import extract, feeds, rest

log = logging.getLogger("closingbell.jobs")

RAW_PRICES, RAW_RATES = "stock_price", "currency_exchange_rate"
SERVING_PRICES, SERVING_RATES = "serving_stock_price", "serving_currency_exchange_rate"
PUBLISHED_CLOSES, PUBLISHED_PROFILES = "stock_prices_in_currencies", "aggregated_stock_profiles"
RUN_HISTORY = "pipeline_logs"

# Tables laid out in month folders, with the date column the month comes from.
MONTH_LAYOUT = {RAW_PRICES: "date", SERVING_PRICES: "date", PUBLISHED_CLOSES: "date",
                PUBLISHED_PROFILES: "date", "stock_price_versions": "date",
                "stock_price_polls": "trade_date",
                "stream_price_winners": "date", "stream_price_winners_versions": "date",
                "stream_price_winners_polls": "trade_date",
                "live_prices_in_currencies": "date"}

# Raw-to-serving copies: source, target, keys and cursor column.
REPLICATIONS = (
    (RAW_RATES, SERVING_RATES, RATE_KEYS, "date"),
    (RAW_PRICES, SERVING_PRICES, STOCK_PRICE_KEYS, "date"),
)


def open_store(spark, root: str, bases: dict | None = None, take_over: bool = False) -> TableStore:
    """The market tables stored under `root`, or started from `bases` by name.
    `take_over` allows writing tables whose last writer was killed."""
    return TableStore(spark, root, MONTH_LAYOUT, bases, take_over)


def _rate_rows(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in RATE.fields])


# -- published models -----------------------------------------------------------------

def publish_prices_in_currencies(store: TableStore, prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Rebuild the stored converted closes in full and return them."""
    log.info("rebuilding %s", PUBLISHED_CLOSES)
    load.overwrite(store, PUBLISHED_CLOSES, pricing.prices_in_currencies(prices, rates))
    return store.read(PUBLISHED_CLOSES)


def publish_stock_profiles(store: TableStore) -> DataFrame:
    """Rebuild the stored profiles from the stored converted closes."""
    log.info("rebuilding %s", PUBLISHED_PROFILES)
    load.overwrite(store, PUBLISHED_PROFILES, profiles.stock_profiles(store.read(PUBLISHED_CLOSES)))
    return store.read(PUBLISHED_PROFILES)


# -- feed ingests -------------------------------------------------------------------------

def quarantine_fx_responses(store: TableStore, responses: DataFrame) -> DataFrame:
    """Keep rate responses that cannot become a rate row, with the reason."""
    return load.keep_rejects(store, "fx_response_quarantine", feeds.quarantine_fx_responses(responses), ["response_id"])


def quarantine_eod_responses(store: TableStore, responses: DataFrame) -> DataFrame:
    """Keep price responses that yield no records, with the reason."""
    return load.keep_rejects(store, "eod_response_quarantine", feeds.quarantine_eod_responses(responses),
                             ["response_id"])


def quarantine_price_records(store: TableStore, records: DataFrame) -> DataFrame:
    """Keep landed price records that cannot be keyed, with the reason."""
    return load.keep_rejects(store, "price_record_quarantine", merge.quarantine_price_records(records),
                             ["batch_id", "fetched_at", "date", "symbol", "reason", "copies"])


def ingest_fx_rates(store: TableStore, responses: DataFrame, order_by=merge.RESPONSE_ORDER) -> dict:
    """Quarantine rejected rate responses and upsert the newest accepted rate
    per day into the raw rate table."""
    log.info("ingesting rate responses")
    checked = feeds.checked_fx_responses(responses).checkpoint()  # bodies are parsed once
    load.keep_rejects(store, "fx_response_quarantine", feeds.rejected(checked), ["response_id"])
    winners = merge.rate_winners(checked.where(F.col("reason").isNull()), order_by).checkpoint()
    return load.upsert(store, RAW_RATES, _rate_rows(winners), RATE_KEYS, count_changes=True)


def ingest_eod_prices(store: TableStore, responses: DataFrame, order_by=merge.RESPONSE_ORDER) -> dict:
    """Quarantine bad envelopes and unkeyable records, refuse a response that
    reports one key two ways, and upsert the newest record per day and
    symbol into the raw price table."""
    log.info("ingesting price responses")
    checked = feeds.checked_eod_responses(responses).checkpoint()  # bodies are parsed once
    load.keep_rejects(store, "eod_response_quarantine", feeds.rejected(checked), ["response_id"])
    records = merge.with_trade_date(feeds.records_of(checked))
    reason = F.when(F.col("symbol").isNull(), F.lit("null_symbol")).when(F.col("trade_date").isNull(), F.lit("bad_date"))
    bad = records.select("response_id", "position", "date", "symbol", reason.alias("reason"))
    load.keep_rejects(store, "eod_record_quarantine", bad.where(F.col("reason").isNotNull()), ["response_id", "position"])
    valid = records.where("symbol IS NOT NULL AND trade_date IS NOT NULL")
    merge.fail_on_conflicts(merge.record_hashes(valid, "response_id"))
    winners = merge.as_stock_price(merge.newest_records(valid, order_by)).checkpoint()
    return load.upsert(store, RAW_PRICES, winners, STOCK_PRICE_KEYS, count_changes=True)


def ingest_raw(store: TableStore, fx_responses: DataFrame, eod_responses: DataFrame) -> DataFrame:
    """Both feed ingests, rates first, with per-table counts of the run."""
    spark = store.spark
    rows = []
    for table, run in ((RAW_RATES, lambda: ingest_fx_rates(store, fx_responses)),
                       (RAW_PRICES, lambda: ingest_eod_prices(store, eod_responses))):
        before = store.read(table).count() if store.exists(table) else 0
        stats = run()
        after = store.read(table).count()
        rows.append((table, before, stats["keys_inserted"], stats["keys_updated"], after))
    return spark.createDataFrame(
        rows, "table_name string, rows_before long, keys_inserted long, keys_updated long, rows_after long")


# -- fetching the feeds ---------------------------------------------------------------------

LANDED = "landed_replies"


def fetch_and_publish_closes(store: TableStore, requests: DataFrame, send: rest.Sender, **options) -> DataFrame:
    """Fetch both feeds, update the raw tables and rebuild the converted closes.

    Requests with a requested_date are for rates, the others for prices. Of replies
    on the same day or price the one to the larger request id wins, so the order of
    fetching doesn't matter. Requests that fail add nothing and stop nothing.
    """
    landed = rest.land_replies(store, LANDED, requests, send, **options)
    ingest_fx_rates(store, landed.where("requested_date IS NOT NULL"), ("response_id",))
    ingest_eod_prices(store, landed.where("requested_date IS NULL"), ("response_id",))
    return publish_prices_in_currencies(store, store.read(RAW_PRICES), store.read(RAW_RATES))


def backfill_fx_rates(store: TableStore, requests: DataFrame, send: rest.Sender, **options) -> DataFrame:
    """Fetch the rates of days that have usable prices but no rate, add them to
    the raw rate table, and return the closes that can be converted now.

    Only requests for such days are sent. A reply about another day than the one
    asked for is rejected. A day without an accepted reply is asked for again in the
    next run. Rates that are there already never change.
    """
    missing = pricing.fx_backfill_requests(store.read(RAW_PRICES), store.read(RAW_RATES))
    days = missing.select(F.date_format("request_date", "yyyy-MM-dd").alias("requested_date"))  # at most the calendar's days
    wanted = requests.join(F.broadcast(days), "requested_date", "left_semi")
    landed = rest.land_replies(store, LANDED, wanted, send, again=True, **options)
    checked = feeds.checked_fx_responses(landed, more=["requested_date"]).withColumn(
        "reason", F.when(F.col("reason").isNull() & (F.col("requested_date") != F.col("date").cast("string")), "other_day")
        .otherwise(F.col("reason"))).checkpoint()
    load.keep_rejects(store, "fx_response_quarantine", feeds.rejected(checked), ["response_id"])
    added = _rate_rows(merge.rate_winners(checked.where(F.col("reason").isNull()), ("response_id",))).checkpoint()
    load.insert(store, RAW_RATES, added, RATE_KEYS)
    return pricing.prices_in_currencies(store.read(RAW_PRICES), added)


# -- merging landed batches -------------------------------------------------------------------

def upsert_price_batches(store: TableStore, records: DataFrame) -> DataFrame:
    """Merge landed price batches into the raw price table, the newest batch
    winning per day and symbol; rewrites only the months that receive records."""
    log.info("merging landed price batches")
    quarantine_price_records(store, records)
    winners = merge.as_stock_price(merge.batch_winners(records)).checkpoint()
    load.upsert(store, RAW_PRICES, winners, STOCK_PRICE_KEYS)
    return store.read(RAW_PRICES)


def insert_new_prices(store: TableStore, records: DataFrame) -> DataFrame:
    """Append the winning records whose key the raw table lacks."""
    batch = merge.as_stock_price(merge.batch_winners(records))
    with store.writing(RAW_PRICES):
        if store.exists(RAW_PRICES):
            batch = batch.join(store.read(RAW_PRICES).select(*STOCK_PRICE_KEYS), list(STOCK_PRICE_KEYS), "left_anti")
        load.insert(store, RAW_PRICES, batch.checkpoint(), STOCK_PRICE_KEYS)
    return store.read(RAW_PRICES)


PROGRESS = "price_batches_applied"


def resume_price_ingest(store: TableStore, records: DataFrame, stop_after: int | None = None) -> DataFrame:
    """Restartable merge of landed batches, one fetch month at a time.

    Each applied batch is recorded with its number of records. A later run
    takes the batches that are not recorded or have more records by now,
    whenever they were fetched. The version of each stored price is kept too,
    so an old batch that lands late never replaces a newer one. Progress is
    recorded last: a month that was stopped half-way is merged again, which
    gives the same rows. `stop_after` ends the run after that many months, as an
    interrupted job would.

    The winners of all months are found in one pass and stored by month, so the
    records are read and shuffled equally often however many months there are.
    """
    batches = records.groupBy("batch_id").agg(F.count("*").alias("n"), F.min("fetched_at").alias("fetched_at"))
    if store.exists(PROGRESS):
        applied = store.read(PROGRESS).groupBy("batch_id").agg(F.max("n").alias("applied"))
        batches = batches.join(applied, "batch_id", "left").where("applied IS NULL OR applied < n")
    batches = batches.select("batch_id", "n", month_of(F.col("fetched_at")).alias("fetch_month")).checkpoint()
    pending = records.join(batches, "batch_id")
    quarantine_price_records(store, pending)
    # Hashes are joined, not whole records, and only those that differ.
    hashes = merge.record_hashes(merge.valid_price_records(records))
    merge.fail_on_conflicts(hashes.join(batches, "batch_id", "left_semi"))
    winners = merge.newest_records(merge.valid_price_records(pending), within=["fetch_month"])
    path = fresh_dir(store.spark, "month-winners")
    winners.write.partitionBy("fetch_month").parquet(path)
    winners = store.spark.read.schema(winners.schema).parquet(path)
    # One value per calendar month of fetches: a set bounded by the calendar.
    months = sorted(r[0] for r in batches.select("fetch_month").distinct().collect())
    for month in months[:stop_after]:
        own = batches.where(F.col("fetch_month") == month)
        load.merge_newer(store, RAW_PRICES, f"{RAW_PRICES}_versions", winners.where(F.col("fetch_month") == month), STOCK_PRICE_KEYS, merge.BATCH_ORDER, PRICE_VALUES)
        store.append(PROGRESS, own.select("batch_id", "n"))
    return store.read(RAW_PRICES)


# -- replication ---------------------------------------------------------------------------

def replicate(store: TableStore, source: str, target: str, keys, cursor: str = "date",
              lookback_days: int = 0) -> dict:
    """Copy source rows newer than the target's largest cursor value (less a
    lookback) into the target by upsert, creating the target with the
    source's columns and types when it is absent."""
    src_schema = store.schema(source)
    load.create_like(store, target, src_schema)
    mark = extract.high_water_mark(store.read(target), cursor)
    bound = extract.incremental_bound(mark, lookback_days)
    if bound is not None and source in store.month_layout:
        rows = store.read(source, from_month=f"{bound:%Y-%m}")
    else:
        rows = store.read(source)
    rows = extract.extract_incremental(rows, cursor, mark, lookback_days)
    n = rows.count()
    if n:
        load.upsert(store, target, rows, keys)
    after = store.read(target).count()
    log.info("copied %d rows from %s to %s after %s", n, source, target, mark)
    return {"table_name": target, "mark": mark, "rows_copied": n, "rows_after": after}


def replicate_tables(store: TableStore) -> DataFrame:
    """Incremental copy of every configured table, rates first, with the
    cursor and counts of each."""
    rows = [replicate(store, s, t, k, c) for s, t, k, c in REPLICATIONS]
    return store.spark.createDataFrame(
        [(r["table_name"], r["mark"], r["rows_copied"], r["rows_after"]) for r in rows],
        "table_name string, mark date, rows_copied long, rows_after long")


def refresh_serving(store: TableStore) -> DataFrame:
    """Copy new raw rows to serving, then rebuild converted closes from the
    serving tables and profiles from the stored converted closes."""
    replicate_tables(store)
    publish_prices_in_currencies(store, store.read(SERVING_PRICES), store.read(SERVING_RATES))
    return publish_stock_profiles(store)


# -- replay of daily runs ----------------------------------------------------------------------

def replay_daily_runs(store: TableStore, records: DataFrame) -> DataFrame:
    """Serving prices after replaying one run per fetch day: merge that day's
    polls into raw, then copy raw rows newer than serving's largest date.

    Instead of looping over days, the replay is derived in one plan. The
    serving cursor after day d is the largest of serving's and raw's starting
    dates and every trade date merged up to d, so for each trade date T the
    last day that still copies it is the last day whose cursor lies below T.
    A key then ends in serving with its raw value as of that day. The
    per-day and per-date tables are bounded by the calendar.
    """
    spark = store.spark
    serving0 = store.read(SERVING_PRICES)
    raw0 = store.read(RAW_PRICES)
    serving_mark = extract.high_water_mark(serving0)
    raw_max = extract.high_water_mark(raw0)
    valid = merge.valid_price_records(records).withColumn("fetch_day", F.to_date("fetched_at"))
    bounds = records.agg(F.min(F.to_date("fetched_at")).alias("a"), F.max(F.to_date("fetched_at")).alias("b")).first()
    if bounds["a"] is None:
        return serving0
    merge.fail_on_conflicts(merge.record_hashes(valid))

    days = spark.createDataFrame([(bounds["a"], bounds["b"])], "a date, b date") \
        .select(F.explode(F.sequence("a", "b")).alias("day"))
    merged_max = valid.groupBy("fetch_day").agg(F.max("trade_date").alias("m"))
    through = days.join(merged_max, days.day == merged_max.fetch_day, "left") \
        .select("day", F.max("m").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
                .alias("merged_through"))
    prev = F.lag("merged_through").over(Window.orderBy("day"))
    start = F.lit(serving_mark).cast("date")
    marks = through.select("day", F.when(F.col("day") == F.lit(bounds["a"]), start)
                           .otherwise(F.greatest(start, F.lit(raw_max).cast("date"), prev)).alias("mark"))
    # Last day whose cursor lies below each trade date; a null cursor copies everything.
    floor_day = F.lit("0001-01-01").cast("date")
    trade_dates = valid.select(F.col("trade_date").alias("v")).union(raw0.select(F.col("date").alias("v"))).distinct()
    events = marks.select(F.coalesce("mark", floor_day).alias("v"), F.lit(1).alias("kind"), "day") \
        .unionByName(trade_dates.select("v", F.lit(0).alias("kind"), F.lit(None).cast("date").alias("day")))
    running = F.max("day").over(Window.orderBy("v", "kind").rowsBetween(Window.unboundedPreceding, 0))
    cutoff = events.select("v", "kind", running.alias("last_copy_day")) \
        .where((F.col("kind") == 0) & F.col("last_copy_day").isNotNull()) \
        .select(F.col("v").alias("trade_date"), "last_copy_day")
    cutoff = pricing.bounded_broadcast(cutoff)

    copied_records = valid.join(cutoff, "trade_date").where(F.col("fetch_day") <= F.col("last_copy_day"))
    from_records = merge.newest_records(copied_records)
    from_raw = raw0.join(cutoff.select(F.col("trade_date").alias("date")), "date", "left_semi") \
        .join(from_records.select(*STOCK_PRICE_KEYS), list(STOCK_PRICE_KEYS), "left_anti")
    copied = merge.as_stock_price(from_records).unionByName(merge.as_stock_price(from_raw)).checkpoint()

    upsert_price_batches(store, records)
    load.upsert(store, SERVING_PRICES, copied, STOCK_PRICE_KEYS)
    return store.read(SERVING_PRICES)
