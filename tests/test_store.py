import datetime as dt

import pytest
from pyspark.sql import functions as F

from closingbell.operators.merge import KeyCheckError
from closingbell.plans import jobs
from closingbell.schemas import STOCK_PRICE, STOCK_PRICE_KEYS
from closingbell.session import fresh_dir
from closingbell.sinks import load
from closingbell.sinks.load import LoadError
from closingbell.sinks.store import TableBusyError


def prices(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), s, c, c, c, c, v, x) for d, s, c, v, x in rows], STOCK_PRICE)


@pytest.fixture
def store(spark):
    s = jobs.open_store(spark, fresh_dir(spark, "test-store"))
    s.replace("stock_price", prices(spark, [
        ("2025-01-02", "A", 1.0, 10.0, "XNAS"), ("2025-02-03", "A", 2.0, 20.0, "XNAS"),
        ("2025-02-04", "B", 3.0, 30.0, None)]))
    return s


def rows(store, name="stock_price"):
    return sorted((r.date.isoformat(), r.symbol, r.close, r.volume, r.exchange) for r in store.read(name).collect())


def test_upsert_replaces_every_column_and_keeps_other_months(spark, store):
    january = store.read("stock_price", ["2025-01"]).inputFiles()
    batch = prices(spark, [("2025-02-03", "A", None, 21.0, "XNYS"), ("2025-02-05", "C", 5.0, 50.0, "XNAS")])
    stats = load.upsert(store, "stock_price", batch, STOCK_PRICE_KEYS, count_changes=True)
    assert stats == {"keys_inserted": 1, "keys_updated": 1}
    assert rows(store) == [("2025-01-02", "A", 1.0, 10.0, "XNAS"), ("2025-02-03", "A", None, 21.0, "XNYS"),
                           ("2025-02-04", "B", 3.0, 30.0, None), ("2025-02-05", "C", 5.0, 50.0, "XNAS")]
    assert store.read("stock_price", ["2025-01"]).inputFiles() == january
    load.upsert(store, "stock_price", batch, STOCK_PRICE_KEYS)
    assert len(rows(store)) == 4


@pytest.mark.parametrize("batch_rows", [
    [("2025-02-03", "A", 9.0, 9.0, "X"), ("2025-02-03", "A", 8.0, 9.0, "X")],
    [("2025-02-03", None, 9.0, 9.0, "X")],
])
def test_bad_batch_keys_leave_target_unchanged(spark, store, batch_rows):
    before = rows(store)
    with pytest.raises(KeyCheckError):
        load.upsert(store, "stock_price", prices(spark, batch_rows), STOCK_PRICE_KEYS)
    assert rows(store) == before


def test_insert_rejects_existing_key(spark, store):
    before = rows(store)
    with pytest.raises(KeyCheckError):
        load.insert(store, "stock_price", prices(spark, [("2025-01-02", "A", 5.0, 5.0, "X")]), STOCK_PRICE_KEYS)
    assert rows(store) == before
    load.insert(store, "stock_price", prices(spark, [("2025-03-02", "A", 5.0, 5.0, "X")]), STOCK_PRICE_KEYS)
    assert len(rows(store)) == 4


def test_failed_overwrite_keeps_old_rows(spark, store):
    before = rows(store)
    failing = store.read("stock_price").withColumn("close", F.raise_error(F.lit("made-up failure")).cast("double"))
    with pytest.raises(Exception):
        load.overwrite(store, "stock_price", failing)
    assert rows(store) == before


def test_load_by_name_and_methods(spark, store):
    frame = prices(spark, [("2025-02-04", "B", 4.0, 40.0, "XNAS")]).select("volume", "close", "symbol", "date")
    load.load(store, "stock_price", frame, STOCK_PRICE, STOCK_PRICE_KEYS, method="upsert")
    assert ("2025-02-04", "B", 4.0, 40.0, None) in rows(store)
    with pytest.raises(LoadError):
        load.load(store, "stock_price", frame, STOCK_PRICE, STOCK_PRICE_KEYS, method="merge")
    with pytest.raises(LoadError):
        load.load(store, "stock_price", frame.withColumn("extra", F.lit(1)), STOCK_PRICE, STOCK_PRICE_KEYS, "upsert")


def test_create_like_leaves_existing_table(spark, store):
    assert load.create_like(store, "copy", store.schema("stock_price"))
    assert store.read("copy").count() == 0 and store.read("copy").schema == STOCK_PRICE
    load.upsert(store, "copy", prices(spark, [("2025-01-02", "A", 1.0, 1.0, "X")]), STOCK_PRICE_KEYS)
    assert not load.create_like(store, "copy", store.schema("stock_price"))
    assert store.read("copy").count() == 1


def test_base_is_read_and_only_changed_months_are_written(spark, store):
    base = fresh_dir(spark, "test-base")
    store.read("stock_price").write.parquet(base)
    over = jobs.open_store(spark, fresh_dir(spark, "test-over"), {"stock_price": base, "missing": base + "-none"})
    assert not over.exists("missing") and over.months("stock_price") == []
    load.upsert(over, "stock_price", prices(spark, [("2025-02-03", "A", 9.0, 9.0, "X")]), STOCK_PRICE_KEYS)
    assert over.months("stock_price") == ["2025-02"]
    assert rows(over) == [("2025-01-02", "A", 1.0, 10.0, "XNAS"), ("2025-02-03", "A", 9.0, 9.0, "X"),
                          ("2025-02-04", "B", 3.0, 30.0, None)]
    load.insert(over, "stock_price", prices(spark, [("2025-01-03", "A", 1.5, 1.0, "X")]), STOCK_PRICE_KEYS)
    assert len(rows(over)) == 4 and spark.read.parquet(base).count() == 3
    over.replace("stock_price", store.read("stock_price").where("symbol = 'B'"))
    assert rows(over) == [("2025-02-04", "B", 3.0, 30.0, None)]


def test_month_can_lose_all_its_rows(spark, store):
    gone = store.read("stock_price", ["2025-02"]).select(*STOCK_PRICE_KEYS)
    load.merge_rows(store, "stock_price", prices(spark, []), STOCK_PRICE_KEYS, deletes=gone)
    assert rows(store) == [("2025-01-02", "A", 1.0, 10.0, "XNAS")]


def test_second_writer_is_refused_and_loses_nothing(spark, store):
    other = jobs.open_store(spark, store.root)
    with store.writing("stock_price"):
        with pytest.raises(TableBusyError):
            load.upsert(other, "stock_price", prices(spark, [("2025-02-05", "B", 5.0, 5.0, "X")]), STOCK_PRICE_KEYS)
        load.upsert(store, "stock_price", prices(spark, [("2025-02-05", "C", 5.0, 5.0, "X")]), STOCK_PRICE_KEYS)
    load.upsert(other, "stock_price", prices(spark, [("2025-02-05", "B", 5.0, 5.0, "X")]), STOCK_PRICE_KEYS)
    assert [r[1] for r in rows(store)] == ["A", "A", "B", "B", "C"]


def test_table_of_a_killed_writer_can_be_taken_over(spark, store):
    killed = store.writing("stock_price")
    killed.__enter__()  # as left by a job that never came to its end
    batch = prices(spark, [("2025-02-05", "C", 5.0, 5.0, "X")])
    with pytest.raises(TableBusyError):
        load.upsert(jobs.open_store(spark, store.root), "stock_price", batch, STOCK_PRICE_KEYS)
    load.upsert(jobs.open_store(spark, store.root, take_over=True), "stock_price", batch, STOCK_PRICE_KEYS)
    assert len(rows(store)) == 4


def test_rejects_of_all_runs_are_kept_once(spark, store):
    def run(*ids):
        rejects = spark.createDataFrame([(i, "bad_date") for i in ids], "response_id long, reason string")
        return load.keep_rejects(store, "rejects", rejects, ["response_id"])
    run(1, 2)
    run(2, 3)
    assert sorted(r.response_id for r in run(2, 3).collect()) == [1, 2, 3]
