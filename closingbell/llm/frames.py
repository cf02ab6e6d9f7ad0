"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.session import fresh_dir

# A word is a run of characters other than the six ASCII white-space ones.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the session's shared folder and read it back.

    Cuts lineage, so that an expensive step runs once and a lost executor
    costs a re-read instead of a recomputation.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name built from `base` that `df` does not use in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def lasting(docs: DataFrame) -> DataFrame:
    """`docs` if it only reads Parquet files, filters them or picks columns, so
    that each row keeps its place in a file; anything else is written first."""
    plan = docs._jdf.queryExecution().analyzed().toString()
    steps = {re.sub(r"\W*(\w*).*", r"\1", line) for line in plan.splitlines() if line.strip()}
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return saved(docs, "rows")
    return docs if steps <= {"Project", "Filter", "Relation"} else saved(docs, "rows")


def numbered(docs: DataFrame, row: str = "row") -> DataFrame:
    """`docs` with a number for each row in the column `row`, by file and place.

    It tells repeated rows apart and stays the same in each scan, however files
    are dealt out to tasks. `docs` must come from `lasting`. What is broadcast
    has a row for each file, as the list has that the driver reads them by.
    """
    place = docs.metadataColumn("_metadata")
    path, at = free_name(docs, "row_path"), free_name(docs, "row_place")
    file, number = free_name(docs, "file_path"), free_name(docs, "file_number")
    paths = docs.select(place["file_path"].alias(file)).distinct()
    files = saved(paths.select(file, F.row_number().over(Window.orderBy(file)).cast("long").alias(number)), "files")
    placed = docs.select("*", place["file_path"].alias(path), place["row_index"].alias(at))
    joined = placed.join(F.broadcast(files), F.col(path) == F.col(file))
    return joined.withColumn(row, F.shiftleft(number, 40) + F.col(at)).drop(path, at, file, number)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = 1 << 21) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches so that the texts of a piece hold about `size` bytes.

    Keeps the arrays derived from them small, however many rows a batch has;
    a longer text comes alone. Gives each piece with its texts, null as "".
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        lengths = pc.binary_length(texts).to_pylist()
        start = total = 0
        for i, length in enumerate(lengths):
            if i > start and total + length > size:
                yield batch.slice(start, i - start), texts.slice(start, i - start)
                start, total = i, 0
            total += length
        if start < len(lengths):
            yield batch.slice(start), texts.slice(start)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Batches sorted by the columns `keys`, cut anew so that each key's rows stay together."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rest.append(batch)
        changes = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy()
            changes[1:] |= values[1:] != values[:-1]
            changes[0] |= len(rest) > 1 and values[0] != rest[-2].column(key)[-1].as_py()
        starts = np.flatnonzero(changes)
        if len(starts):
            last = int(starts[-1])
            yield pa.concat_batches([*rest[:-1], batch.slice(0, last)])
            rest = [batch.slice(last)]
    if rest:
        yield pa.concat_batches(rest)
