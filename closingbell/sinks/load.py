"""Load methods for keyed tables in a `TableStore`: insert, upsert, overwrite.

Key checks run before anything is written, so a rejected batch leaves the
target unchanged. Upserts of month-laid-out tables read and rewrite only the
months the batch touches, and hold the table for that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closingbell.operators.merge import (
    KeyCheckError, check_batch_keys, key_changes, upsert_rows,
)
from closingbell.sinks.store import TableStore

LOAD_METHODS = ("insert", "upsert", "overwrite")


class LoadError(ValueError):
    """A load was asked for an unknown method or a frame that does not fit."""


def merge_rows(store: TableStore, name: str, batch: DataFrame, keys, deletes: DataFrame | None = None,
               count_changes: bool = False) -> dict:
    """Upsert `batch` into table `name` and drop the keys in `deletes`.

    A matched key has every non-key column replaced, nulls included; absent
    keys are added; other rows stay. The batch must have unique, non-null keys.
    Returns counts of inserted and updated keys when `count_changes` is set.
    """
    keys = list(keys)
    check_batch_keys(batch, keys)
    with store.writing(name):
        if not store.exists(name):
            store.replace(name, batch)
            n = batch.count() if count_changes else None
            return {"keys_inserted": n, "keys_updated": 0 if count_changes else None}
        batch = batch.select(*store.schema(name).fieldNames())
        touched = batch if deletes is None else batch.select(*keys).unionByName(deletes.select(*keys))
        months = store.months_in(name, touched)
        if not months:
            return {"keys_inserted": 0, "keys_updated": 0}
        scope = store.read(name, months if name in store.month_layout else None)
        stats = {"keys_inserted": None, "keys_updated": None}
        if count_changes:
            flagged = key_changes(batch.select(*keys), scope, keys)
            row = flagged.agg(F.count(F.when(~F.col("present"), 1)).alias("i"),
                              F.count(F.when(F.col("present"), 1)).alias("u")).first()
            stats = {"keys_inserted": row["i"], "keys_updated": row["u"]}
        content = upsert_rows(scope, batch, keys)
        if deletes is not None:
            content = content.join(deletes.select(*keys), keys, "left_anti")
        store.replace_months(name, content, months)
        return stats


def upsert(store: TableStore, name: str, batch: DataFrame, keys, count_changes: bool = False) -> dict:
    """Insert new keys and replace every non-key column of matched keys."""
    return merge_rows(store, name, batch, keys, count_changes=count_changes)


def merge_newer(store: TableStore, table: str, versions_table: str, winners: DataFrame,
                keys, version_cols, value_cols) -> None:
    """Upsert the winners whose version is newer than the one stored for their
    key in `versions_table`, so that late versions never replace newer ones.

    The versions are written last. A run stopped before that finds its winners
    newer again and stores the same rows.
    """
    keys, version_cols = list(keys), list(version_cols)
    newer = winners.select(*keys, *version_cols, *value_cols)
    with store.writing(versions_table):
        if store.exists(versions_table):
            months = store.months_in(versions_table, newer)
            stored = store.read(versions_table, months if versions_table in store.month_layout else None)
            newer = newer.join(stored.select(*keys, F.struct(*version_cols).alias("stored_version")), keys, "left") \
                .where(F.col("stored_version").isNull() | (F.struct(*version_cols) > F.col("stored_version"))) \
                .drop("stored_version")
        newer = newer.checkpoint()
        months = store.months_in(table, newer) if newer.limit(1).count() else []
        # The winners have one row for each key, so their keys need no check.
        for name, columns in ((table, value_cols), (versions_table, version_cols)) if months else ():
            with store.writing(name):
                rows = newer.select(*keys, *columns)
                if store.exists(name):
                    held = store.read(name, months if name in store.month_layout else None)
                    rows = upsert_rows(held, rows.select(*held.columns), keys)
                store.replace_months(name, rows, months)


def keep_rejects(store: TableStore, name: str, rejects: DataFrame, known_by) -> DataFrame:
    """Add rejected rows to a quarantine table and return the table.

    Rows whose `known_by` columns equal those of a row kept earlier are not
    added again, so repeating a run changes nothing."""
    if store.exists(name):
        known = store.read(name).select(*[F.col(c).alias(f"known_{c}") for c in known_by]).distinct()
        same = F.lit(True)
        for c in known_by:
            same &= F.col(c).eqNullSafe(F.col(f"known_{c}"))
        rejects = rejects.join(known, same, "left_anti")
    store.append(name, rejects)
    return store.read(name)


def insert(store: TableStore, name: str, batch: DataFrame, keys) -> None:
    """Append a batch of new keys; any null, repeated or existing key rejects
    the whole batch before anything is written."""
    keys = list(keys)
    check_batch_keys(batch, keys)
    with store.writing(name):
        if store.exists(name):
            batch = batch.select(*store.schema(name).fieldNames())
            months = store.months_in(name, batch)
            if not months:
                return
            held = store.read(name, months if name in store.month_layout else None)
            if batch.select(*keys).join(held.select(*keys), keys, "left_semi").limit(1).count():
                raise KeyCheckError(f"batch keys already present in {name}")
        store.append(name, batch)


def overwrite(store: TableStore, name: str, df: DataFrame) -> None:
    """Replace schema and rows. A failed computation or write leaves the
    former contents in place."""
    store.replace(name, df)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match a frame to declared columns by name: absent ones become null,
    undeclared ones are an error."""
    declared = {f.name for f in schema.fields}
    extra = [c for c in df.columns if c not in declared]
    if extra:
        raise LoadError(f"columns not declared by the target: {extra}")
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def load(store: TableStore, name: str, df: DataFrame, schema: T.StructType, keys,
         method: str = "overwrite") -> None:
    """Load a frame into a declared keyed table by column name, as insert,
    upsert or overwrite."""
    if method not in LOAD_METHODS:
        raise LoadError(f"unknown load method {method!r}; use one of {LOAD_METHODS}")
    frame = conform(df, schema)
    if method == "insert":
        insert(store, name, frame, keys)
    elif method == "upsert":
        upsert(store, name, frame, keys)
    else:
        check_batch_keys(frame, keys)
        overwrite(store, name, frame)


def create_like(store: TableStore, target: str, schema: T.StructType) -> bool:
    """Create an empty table with the given column names and types when it
    is absent. Returns True when it was created; an existing table is left as
    it is."""
    if store.exists(target):
        return False
    store.replace(target, store.spark.createDataFrame([], schema))
    return True


def append_run_events(store: TableStore, name: str, events: DataFrame, keys) -> None:
    """Append run events; an event whose key already exists, or repeats within
    the batch, is an error and nothing is written."""
    insert(store, name, events, keys)
