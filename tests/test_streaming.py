import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from closingbell.operators import merge
from closingbell.plans import jobs, tasks
from closingbell.session import fresh_dir
from closingbell.sources.tables import read_table
from closingbell.streaming import ingest


def rows(df):
    return sorted(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def landed_in_pieces(spark, folder, name, pieces=4):
    """Copy a landed table into several files, newest fetches first, so that
    a stream sees older polls after newer ones."""
    out = tempfile.mkdtemp(prefix="landed-")
    df = read_table(spark, folder, name).withColumn(
        "piece", F.ntile(pieces).over(Window.orderBy(F.col("fetched_at").desc())))
    for i in range(1, pieces + 1):
        df.where(F.col("piece") == i).drop("piece").coalesce(1).write.parquet(os.path.join(out, f"part{i:02d}"))
    return out


def test_stream_merge_equals_batch_merge_and_restarts_cleanly(spark, sf0001):
    landed = landed_in_pieces(spark, sf0001, "eod_records")
    store = tasks.store_over(spark, sf0001, ["stock_price"])
    stream = spark.readStream.schema(read_table(spark, sf0001, "eod_records").schema) \
        .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landed)
    checkpoint = fresh_dir(spark, "test-stream")
    q = ingest.start(stream, lambda df, name: ingest.price_record_batch(store, df, name), checkpoint)
    q.awaitTermination()
    assert q.exception() is None
    expected = rows(jobs.upsert_price_batches(tasks.store_over(spark, sf0001, ["stock_price"]),
                                              read_table(spark, sf0001, "eod_records")))
    assert rows(store.read("stock_price")) == expected
    again = ingest.start(stream, lambda df, name: ingest.price_record_batch(store, df, name), checkpoint)
    again.awaitTermination()
    assert rows(store.read("stock_price")) == expected


def test_stream_rates_equal_batch_ingest(spark, sf0001):
    from closingbell.streaming import boards
    streamed = rows(boards.stream_ingest_fx_rates(spark, sf0001))
    assert streamed == rows(tasks.ingest_fx_rates(spark, sf0001))


def test_live_closes_recover_after_a_stop(spark, sf0001):
    records = read_table(spark, sf0001, "eod_records")
    rates = read_table(spark, sf0001, "currency_exchange_rate")
    whole, stopped = (tasks.store_over(spark, sf0001) for _ in range(2))
    ingest.converted_batch(whole, records, "stream/0", rates)
    # The run ends after the winners are stored and before the live table is.
    ingest.price_record_batch(stopped, records, "stream/0", table="stream_price_winners")
    ingest.converted_batch(stopped, records, "stream/0", rates)
    live = "live_prices_in_currencies"
    assert rows(stopped.read(live)) == rows(whole.read(live))


def test_poll_split_over_files_with_two_prices_is_refused(spark, sf0001):
    one = read_table(spark, sf0001, "eod_records").where(
        "symbol IS NOT NULL AND close > 0 AND to_date(left(date, 10)) IS NOT NULL").limit(1).checkpoint()
    store = tasks.store_over(spark, sf0001)
    ingest.price_record_batch(store, one, "stream/0")
    ingest.price_record_batch(store, one, "stream/1")
    with pytest.raises(merge.KeyConflictError):
        ingest.price_record_batch(store, one.withColumn("close", F.col("close") + 1), "stream/2")


def test_rejects_are_kept_once_for_each_micro_batch(spark, sf0001):
    store = tasks.store_over(spark, sf0001)
    # Two made-up rejects that differ only in what the report leaves out.
    rejects = spark.createDataFrame([(1, "null_symbol"), (1, "null_symbol")], "batch_id long, reason string")
    for name in ("stream/0", "stream/0", "stream/1"):
        ingest.quarantine(store, "rejects", rejects, name)
    assert store.read("rejects").count() == 4


@pytest.mark.parametrize("first", ["price", "rate"])
def test_late_rates_and_prices_correct_each_other(spark, first):
    store = jobs.open_store(spark, fresh_dir(spark, "test-late"))
    day, body = "2025-01-02", '{{"success": true, "base": "EUR", "date": "2025-01-02", "rates": {{"USD": {}}}}}'

    def batch(number, prices=(), rates=()):
        records = spark.createDataFrame([(i, f"2025-01-02 0{i}:00:00", day, s, c) for i, s, c in prices],
                                        "batch_id long, fetched_at string, date string, symbol string, close double")
        records = records.selectExpr("batch_id", "timestamp(fetched_at) fetched_at", "date", "symbol", "string(null) exchange", "close",
                                     *[f"double(null) {c}" for c in ("open", "high", "low", "volume")])
        responses = spark.createDataFrame([(i, 200, body.format(usd)) for i, usd in rates], "response_id long, http_status int, body string") \
            .selectExpr("response_id", "timestamp_seconds(response_id) fetched_at", "http_status", "body")
        ingest.corrected_batch(store, ingest.both_feeds(records, responses), f"stream/{number}")
        live = "live_prices_in_currencies"
        return {r.symbol: float(r.close_eur) for r in store.read(live).collect()} if store.exists(live) else {}

    if first == "price":
        assert batch(0, prices=[(1, "A", 5.0), (1, "B", 2.0)]) == {}
        assert batch(1, rates=[(1, 1.25)]) == {"A": 4.0, "B": 1.6}
    else:
        assert batch(0, rates=[(1, 1.25)]) == {}
        assert batch(1, prices=[(1, "A", 5.0), (1, "B", 2.0)]) == {"A": 4.0, "B": 1.6}
    assert batch(2, rates=[(3, 2.0)]) == {"A": 2.5, "B": 1.0}  # a revised rate changes the whole day
    assert batch(3, rates=[(2, 9.0)], prices=[(3, "A", 0.0)]) == {"B": 1.0}  # an old rate doesn't; a bad close retracts
    assert batch(3, rates=[(2, 9.0)], prices=[(3, "A", 0.0)]) == {"B": 1.0}  # replayed after a stop
    assert batch(4, prices=[(2, "A", 7.0), (4, "B", 3.0)]) == {"B": 1.5}


def test_old_poll_with_two_prices_is_refused_too(spark, sf0001):
    one = read_table(spark, sf0001, "eod_records").where(
        "symbol IS NOT NULL AND close > 0 AND to_date(left(date, 10)) IS NOT NULL").limit(1).checkpoint()
    newer = one.withColumns({"batch_id": F.col("batch_id") + 1, "fetched_at": F.expr("fetched_at + INTERVAL 1 DAY")})
    store = tasks.store_over(spark, sf0001)
    ingest.price_record_batch(store, one.unionAll(newer), "stream/0")
    with pytest.raises(merge.KeyConflictError):
        ingest.price_record_batch(store, one.withColumn("fetched_at", F.expr("fetched_at + INTERVAL 1 HOUR")), "stream/1")
