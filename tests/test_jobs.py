import pytest
from pyspark.sql import functions as F

from closingbell.operators import merge
from closingbell.plans import audit, jobs, tasks
from closingbell.schemas import STOCK_PRICE_KEYS
from closingbell.sources.tables import read_table


def table_rows(df):
    rows = [tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda row: [(v is None, v) for v in row])


def test_resumed_ingest_equals_uninterrupted_run(spark, sf0001):
    records = read_table(spark, sf0001, "eod_records")
    whole = tasks.store_over(spark, sf0001, ["stock_price"])
    expected = table_rows(jobs.resume_price_ingest(whole, records))
    stopped = tasks.store_over(spark, sf0001, ["stock_price"])
    jobs.resume_price_ingest(stopped, records, stop_after=1)
    jobs.resume_price_ingest(stopped, records, stop_after=2)
    resumed = jobs.open_store(spark, stopped.root, stopped.bases)
    assert table_rows(jobs.resume_price_ingest(resumed, records)) == expected
    assert expected == table_rows(jobs.upsert_price_batches(tasks.store_over(spark, sf0001, ["stock_price"]), records))


def test_late_polls_are_merged_and_never_win_over_newer_ones(spark, sf0001):
    records = read_table(spark, sf0001, "eod_records")
    late = F.dayofmonth("fetched_at") % 3 == 0
    store = tasks.store_over(spark, sf0001, ["stock_price"])
    jobs.resume_price_ingest(store, records.where(~late))
    jobs.resume_price_ingest(store, records)
    expected = jobs.upsert_price_batches(tasks.store_over(spark, sf0001, ["stock_price"]), records)
    assert table_rows(store.read("stock_price")) == table_rows(expected)


def test_records_are_read_equally_often_for_any_number_of_months(spark, sf0001):
    records = read_table(spark, sf0001, "eod_records")
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert records.select(F.date_format("fetched_at", "yyyy-MM")).distinct().count() > 6
    store = tasks.store_over(spark, sf0001, ["stock_price"])
    jobs.resume_price_ingest(store, records.mapInArrow(count, records.schema))
    assert read.value <= 6 * records.count()


def test_replay_matches_day_by_day_loop(spark, sf0001):
    """The loop works on plain dictionaries, one merge and one copy for each day."""
    records = merge.valid_price_records(read_table(spark, sf0001, "eod_records"))
    store = tasks.store_over(spark, sf0001, ["stock_price", "serving_stock_price"])
    raw, serving = ({(r.date, r.symbol): tuple(r) for r in store.read(t).collect()} for t in ("stock_price", "serving_stock_price"))
    got = table_rows(jobs.replay_daily_runs(store, records.drop("trade_date")))
    polls = {}
    for r in records.collect():
        polls.setdefault(r.fetched_at.date(), []).append(r)
    clean = lambda v: None if v != v else v
    for day in sorted(polls):
        for r in sorted(polls[day], key=lambda r: (r.fetched_at, r.batch_id)):
            raw[r.trade_date, r.symbol] = (r.trade_date, r.symbol, *map(clean, (r.open, r.high, r.low, r.close, r.volume)), r.exchange)
        mark = max(date for date, _ in serving)
        serving.update({key: row for key, row in raw.items() if key[0] > mark})
    plain = [tuple("nan" if v != v else v for v in row) for row in serving.values()]
    key = lambda row: row[:2]
    assert sorted(got, key=key) == sorted(plain, key=key)


def test_ingest_twice_changes_nothing(spark, sf0001):
    store = tasks.store_over(spark, sf0001, ["stock_price", "currency_exchange_rate"])
    fx, eod = read_table(spark, sf0001, "fx_responses"), read_table(spark, sf0001, "eod_responses")
    first = {r.table_name: r for r in jobs.ingest_raw(store, fx, eod).collect()}
    snapshot = {t: table_rows(store.read(t)) for t in ("stock_price", "currency_exchange_rate")}
    second = {r.table_name: r for r in jobs.ingest_raw(store, fx, eod).collect()}
    for t, r in second.items():
        assert r.keys_inserted == 0 and r.rows_before == r.rows_after == first[t].rows_after
        assert r.keys_updated == first[t].keys_inserted + first[t].keys_updated
        assert table_rows(store.read(t)) == snapshot[t]


def test_second_replication_copies_nothing(spark, sf0001):
    store = tasks.store_over(spark, sf0001, ["stock_price", "serving_stock_price", "currency_exchange_rate",
                                              "serving_currency_exchange_rate"])
    jobs.replicate_tables(store)
    again = jobs.replicate_tables(store).collect()
    assert all(r.rows_copied == 0 for r in again)


def test_audited_run_records_start_and_outcome(spark, sf0001):
    store = tasks.store_over(spark, sf0001, ["stock_price", "serving_stock_price", "currency_exchange_rate",
                                              "serving_currency_exchange_rate", "pipeline_logs"])
    fx, eod = read_table(spark, sf0001, "fx_responses"), read_table(spark, sf0001, "eod_responses")
    out = audit.run_audited(store, fx, eod).orderBy("timestamp", F.col("status") != "start").collect()
    assert [r.status for r in out] == ["start", "success"]
    assert out[0].logs is None and out[1].timestamp >= out[0].timestamp
    assert out[0].run_id == out[1].run_id


def test_failed_audited_run_is_recorded_then_raised(spark, sf0001):
    store = tasks.store_over(spark, sf0001, ["pipeline_logs"])
    broken = read_table(spark, sf0001, "fx_responses").drop("body")
    with pytest.raises(Exception):
        audit.run_audited(store, broken, read_table(spark, sf0001, "eod_responses"), pipeline="p_test")
    rows = store.read("pipeline_logs").where("pipeline_name = 'p_test'").collect()
    assert sorted(r.status for r in rows) == ["fail", "start"]
    assert "access_key=" not in (next(r.logs for r in rows if r.status == "fail") or "").replace("access_key=***", "")


def test_conflicting_batch_is_refused(spark, tmp_path):
    base = spark.createDataFrame(
        [(1, "2025-01-02T00:00:00+0000", "A", 1.0), (1, "2025-01-02T00:00:00+0000", "A", 2.0)],
        "batch_id long, date string, symbol string, close double").withColumn(
        "fetched_at", F.lit("2025-01-02 10:00:00").cast("timestamp"))
    for c in ("exchange",):
        base = base.withColumn(c, F.lit(None).cast("string"))
    for c in ("open", "high", "low", "volume", "adj_open", "adj_high", "adj_low", "adj_close",
              "adj_volume", "split_factor", "dividend"):
        base = base.withColumn(c, F.lit(None).cast("double"))
    store = jobs.open_store(spark, str(tmp_path / "wh"))
    with pytest.raises(merge.KeyConflictError):
        jobs.upsert_price_batches(store, base)
    assert not store.exists("stock_price")


def test_versions_of_a_key_are_told_apart_by_any_column(spark):
    """Null, NaN and both zeros equal themselves; a missing batch_id is a batch of its own."""
    nan = float("nan")
    rows = [(1, "2024-01-02", "A", nan, None), (1, "2024-01-02", "A", nan, None), (1, "2024-01-02", "A", None, nan),
            (1, "2024-01-02", "A", None, 1.0), (1, "2024-01-02T00:00", "A", None, 1.0),
            (1, "2024-01-02", "B", 0.0, 1.0), (1, "2024-01-02", "B", -0.0, 1.0), (2, "2024-01-02", "B", 3.0, 1.0),
            (None, "2024-01-03", "C", 1.0, 1.0), (None, "2024-01-03", "C", 1.0, 2.0),
            (1, "2024-01-04", None, 1.0, 1.0), (1, "2024-01-04", None, 1.0, 2.0), (1, "soon", "D", 1.0, 1.0), (1, "soon", "D", 1.0, 2.0)]
    records = spark.createDataFrame(rows, "batch_id long, date string, symbol string, close double, volume double")
    found = {(r.batch_id, str(r.date), r.symbol, r.versions) for r in merge.key_conflicts_in_batches(records).collect()}
    assert found == {(1, "2024-01-02", "A", 4), (None, "2024-01-03", "C", 2)}
