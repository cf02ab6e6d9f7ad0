"""Merging landed price records and rate versions into keyed tables.

Landed records come in batches (polls); the same (date, symbol) arrives in
many of them. The newest batch wins: batches are ordered by fetch time, then
id. Winners are found with grouped `max` over a struct led by the version, an
aggregate Spark combines map-side, so a ticker present in every poll never
gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.functions.dates import trade_day
from closingbell.functions.values import nan_to_null, same_price_value
from closingbell.schemas import PRICE_VALUES, RATE, STOCK_PRICE, STOCK_PRICE_KEYS

RECORD_COLUMNS = (
    "batch_id", "fetched_at", "date", "symbol", "exchange",
    "open", "high", "low", "close", "volume",
    "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume",
    "split_factor", "dividend",
)


# Batches by age, and equally old ones by id.
BATCH_ORDER = ("fetched_at", "batch_id")
RESPONSE_ORDER = ("fetched_at", "response_id")


class KeyConflictError(RuntimeError):
    """One batch reports a key with two different records."""


class KeyCheckError(RuntimeError):
    """A batch has null keys, repeated keys, or keys already in the target."""


def with_trade_date(records: DataFrame) -> DataFrame:
    return records.withColumn("trade_date", trade_day(F.col("date")))


def valid_price_records(records: DataFrame) -> DataFrame:
    """Records that can be keyed: a symbol (kept exactly as sent) and a real
    calendar day in the first ten characters of the date."""
    return with_trade_date(records).where(
        F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())


def quarantine_price_records(records: DataFrame) -> DataFrame:
    """Records that cannot be keyed, with reason null_symbol or bad_date.
    Identical input rows give one row, with `copies` counting them."""
    td = trade_day(F.col("date"))
    reason = F.when(F.col("symbol").isNull(), F.lit("null_symbol")).when(td.isNull(), F.lit("bad_date"))
    cols = [c for c in RECORD_COLUMNS if c in records.columns]
    bad = records.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())
    return bad.groupBy(*cols, "reason").agg(F.count("*").alias("copies")) \
        .select("batch_id", "fetched_at", "date", "symbol", "reason", "copies")


def record_hash(records: DataFrame, batch: str = "batch_id") -> Column:
    """A hash of all columns of a record but its `batch`, by which the records of a
    key are told apart. Null equals null and NaN equals NaN."""
    cols = [F.col(c) for c in RECORD_COLUMNS if c in records.columns and c != batch]
    # A hash skips nulls, so their places are hashed too.
    return F.xxhash64(*cols, *[c.isNull() for c in cols])


def record_hashes(valid: DataFrame, batch: str = "batch_id") -> DataFrame:
    """For each key of each batch the least and the greatest hash of its records.

    They differ where a batch reports a key in two ways, in any column. Copies of
    a record don't. Only these few bytes of a record are moved to find out.
    """
    record = record_hash(valid, batch)
    return valid.groupBy(batch, "trade_date", "symbol").agg(F.min(record).alias("least"), F.max(record).alias("greatest"))


def fail_on_conflicts(hashes: DataFrame) -> None:
    """Raise when a batch reports a key in two ways."""
    bad = hashes.where("least != greatest").select("trade_date", "symbol").limit(5).collect()
    if bad:
        keys = ", ".join(f"({r['trade_date']}, {r['symbol']})" for r in bad)
        raise KeyConflictError(f"a batch holds different records for the same key: {keys}")


def key_conflicts_in_batches(records: DataFrame) -> DataFrame:
    """Keys for which one batch reports two or more distinct valid records. They are
    counted by their hashes, so that whole records needn't be moved."""
    valid = valid_price_records(records)
    hashed = valid.select("batch_id", "trade_date", "symbol", record_hash(valid).alias("record"))
    versions = hashed.groupBy("batch_id", "trade_date", "symbol").agg(F.count_distinct("record").alias("versions"))
    return versions.where(F.col("versions") > 1).select(
        "batch_id", F.col("trade_date").alias("date"), "symbol", "versions")


def newest_records(valid: DataFrame, order_by=BATCH_ORDER, more=(), within=()) -> DataFrame:
    """The newest valid record per (date, symbol) in the raw price table's shape,
    with the columns it is newest by and those named in `more`. Columns named in
    `within` divide the records; each part has winners of its own."""
    fields = [*order_by, *PRICE_VALUES, *more]
    won = valid.groupBy(F.col("trade_date").alias("date"), "symbol", *within).agg(F.max(F.struct(*fields)).alias("w"))
    return won.select("date", "symbol", *within, *[
        (F.col(f"w.{c}") if c in order_by or c == "exchange" else nan_to_null(F.col(f"w.{c}"))).alias(c)
        for c in (*PRICE_VALUES, *more, *order_by)])


def batch_winners(records: DataFrame, more=()) -> DataFrame:
    """The record of the newest batch per (date, symbol), see `newest_records`.
    Raises when a batch reports a key in two ways, since then none of them wins.

    A batch is all records with one batch_id; of batches fetched at the same time
    the one with the larger id is newer.
    """
    valid = valid_price_records(records)
    fail_on_conflicts(record_hashes(valid))
    return newest_records(valid, more=more)


def as_stock_price(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in STOCK_PRICE.fields])


def check_batch_keys(batch: DataFrame, keys: tuple | list) -> None:
    """Raise on a null key or a key repeated in the batch, in one pass."""
    null_key = None
    for k in keys:
        cond = F.col(k).isNull()
        null_key = cond if null_key is None else (null_key | cond)
    per_key = batch.groupBy(*keys).agg(F.count("*").alias("n"))
    found = per_key.agg(F.max("n").alias("most"),
                        F.count(F.when(null_key, 1)).alias("null_keys")).first()
    if found["null_keys"]:
        raise KeyCheckError(f"batch has a null key in {list(keys)}")
    if found["most"] is not None and found["most"] > 1:
        raise KeyCheckError(f"batch repeats a key in {list(keys)}")


def upsert_rows(target: DataFrame, batch: DataFrame, keys: tuple | list) -> DataFrame:
    """Target rows whose key the batch lacks, plus every batch row: a match
    has all its non-key columns replaced, nulls included."""
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def key_changes(batch_keys: DataFrame, target: DataFrame, keys: tuple | list) -> DataFrame:
    """Batch keys flagged `present` when the target already holds them."""
    present = target.select(*keys).distinct().withColumn("present", F.lit(True))
    return batch_keys.join(present, list(keys), "left") \
        .withColumn("present", F.coalesce("present", F.lit(False)))


def price_corrections(winners: DataFrame, prices: DataFrame) -> DataFrame:
    """Raw rows a merge would change: winning keys already held whose open,
    high, low, close, volume or exchange differ (NaN read as null)."""
    old = prices.select(*STOCK_PRICE_KEYS, *[F.col(c).alias(f"old_{c}") for c in PRICE_VALUES])
    joined = winners.join(old, list(STOCK_PRICE_KEYS), "inner")
    differs = None
    for c in PRICE_VALUES:
        d = ~same_price_value(F.col(f"old_{c}"), F.col(c), numeric=c != "exchange")
        differs = d if differs is None else (differs | d)
    return joined.where(differs).select(
        "date", "symbol",
        nan_to_null(F.col("old_close")).alias("old_close"), F.col("close").alias("new_close"),
        nan_to_null(F.col("old_volume")).alias("old_volume"), F.col("volume").alias("new_volume"))


def months_touched(winners: DataFrame, prices: DataFrame) -> DataFrame:
    """Per month of a winning key: keys the merge inserts and keys it updates."""
    flagged = key_changes(winners.select(*STOCK_PRICE_KEYS), prices, STOCK_PRICE_KEYS)
    return flagged.groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.when(~F.col("present"), 1)).alias("keys_inserted"),
        F.count(F.when(F.col("present"), 1)).alias("keys_updated"))


def duplicate_landed_batches(records: DataFrame) -> DataFrame:
    """Batches holding identical repeated rows, with their row count and
    distinct row count. Rows are compared on every column."""
    cols = list(records.columns)
    per_row = records.groupBy(*cols).agg(F.count("*").alias("n"))
    per_batch = per_row.groupBy("batch_id").agg(
        F.sum("n").alias("rows"), F.count("*").alias("distinct_rows"))
    return per_batch.where(F.col("rows") > F.col("distinct_rows")) \
        .select("batch_id", F.col("rows").cast("long"), F.col("distinct_rows").cast("long"))


def late_price_records(records: DataFrame, mark) -> DataFrame:
    """Valid landed keys dated on or before the serving cursor `mark`, which
    a strict incremental copy never delivers, with the number of batches
    carrying each and the latest fetch."""
    valid = valid_price_records(records)
    if mark is None:
        return valid.limit(0).select(
            F.col("trade_date").alias("date"), "symbol",
            F.lit(0).cast("long").alias("batches"), F.col("fetched_at").alias("last_fetched_at"))
    late = valid.where(F.col("trade_date") <= F.lit(mark).cast("date"))
    return late.groupBy(F.col("trade_date").alias("date"), "symbol").agg(
        F.count_distinct("batch_id").alias("batches"), F.max("fetched_at").alias("last_fetched_at"))


def approx_symbols_per_exchange(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbols per exchange, null
    exchange forming its own group."""
    return records.where(F.col("symbol").isNotNull()).groupBy("exchange").agg(
        F.approx_count_distinct("symbol", rsd).cast("long").alias("symbols_approx"))


def rate_winners(accepted: DataFrame, order_by=RESPONSE_ORDER) -> DataFrame:
    """Newest accepted rate row per date."""
    fields = [*order_by, *[f.name for f in RATE.fields if f.name != "date"]]
    won = accepted.groupBy("date").agg(F.max(F.struct(*fields)).alias("w"))
    return won.select("date", *[F.col(f"w.{c}").alias(c) for c in fields])
