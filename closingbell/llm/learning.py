"""Learning a small model from labelled documents inside one Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """Marks a third of the documents, whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, fit: Callable[[Iterator[pa.RecordBatch]], bytes | None],
          max_examples: int) -> bytes | None:
    """What `fit` makes of the labelled documents, as batches of text and label.

    `labels` has doc_id and label, 0 or 1. Of more than `max_examples` of them
    a fixed sample is used, by hash of doc_id; that bound makes it safe to
    broadcast their ids and to learn in one task. Null labels and labels
    without a document are left out. None where nothing is left to learn from.
    """
    chosen = (labels.where("label IS NOT NULL AND doc_id IS NOT NULL")
              .select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(max_examples))

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(batches)
        if model is not None:
            yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], names=["model"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    ordered = sample.repartition(1).sortWithinPartitions("doc_id", "label", F.xxhash64("text"))
    found = ordered.select("text", "label").mapInArrow(fit_all, "model binary").collect()
    return bytes(found[0].model) if found else None
