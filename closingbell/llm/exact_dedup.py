"""Exact dedup by chunk recipes.

Texts are cut into content-defined chunks. Equal chunks are brought together
once, to verify that their digests identify them; from then on a text is the
ordered list of its chunks' digests, and long texts are compared without
being moved again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.chunking import chunk_ends
from closingbell.llm.frames import free_name, lasting, numbered, saved, slices
from closingbell.llm.wordhash import text_bytes

SHORTEST, BITS, LONGEST = 1024, 11, 16384
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def normalized(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray, list[list[int]]]]:
    """Pieces of batches with their texts' bytes, A-Z lower-cased, and chunks."""
    for batch, texts in slices(batches):
        data, offsets = text_bytes(texts)
        data = _LOWER[data]
        yield batch, data.tobytes(), offsets, chunk_ends(data, offsets, SHORTEST, BITS, LONGEST)


def recipes(docs: DataFrame, seed: int) -> DataFrame:
    """row, doc_id, text_sha256 and recipe (the chunks' digests in order) of
    each row of `docs` (row, doc_id, text)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets, ends in normalized(batches):
            digests, whole = [], []
            for i, own in enumerate(ends):
                text = data[offsets[i]:offsets[i + 1]]
                digests.append([xxhash.xxh3_128_digest(text[a:b], seed) for a, b in zip([0, *own], own)])
                whole.append(hashlib.sha256(text).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(whole, pa.string()),
                 pa.array(digests, pa.list_(pa.binary()))], names=["row", "doc_id", "text_sha256", "recipe"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("row", "doc_id", "text").mapInArrow(
        read, f"row long, doc_id {kind}, text_sha256 string, recipe array<binary>")


def ambiguous_digests(docs: DataFrame, seed: int) -> DataFrame:
    """Digests that chunks of different content share."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets, ends in normalized(batches):
            chunks = {}
            for i, own in enumerate(ends):
                start = int(offsets[i])
                for a, b in zip([0, *own], own):
                    chunk = data[start + a:start + b]
                    chunks[chunk] = xxhash.xxh3_128_digest(chunk, seed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunks.values(), pa.binary()), pa.array(chunks, pa.binary())], names=["digest", "chunk"])

    chunks = docs.select("text").mapInArrow(read, "digest binary, chunk binary")
    return chunks.distinct().groupBy("digest").count().where("count > 1").select("digest")


def exact_groups(docs: DataFrame) -> DataFrame:
    """For each row of `docs` (doc_id, text) its group of equal texts: row,
    doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null
    counts as empty. The row with the largest doc_id stays, a null doc_id only
    where the group has no other; of rows repeated with that doc_id, one.
    text_sha256 is that of the lower-cased text in UTF-8.
    """
    docs = lasting(docs.select("doc_id", "text"))
    seed = next(s for s in count() if ambiguous_digests(docs, s).isEmpty())
    texts = saved(recipes(numbered(docs), seed), "exact-recipes")
    groups = texts.groupBy("recipe").agg(
        F.max("doc_id").alias("largest"), F.count("*").alias("n"),
        F.coalesce(F.max_by("row", "doc_id"), F.max("row")).alias("keep_row")).where("n > 1")
    # Stored, since Spark splits the rows of a large group over tasks only where
    # the join doesn't share its stage with the grouping.
    alone = F.col("n").isNull()
    return texts.join(saved(groups, "exact-groups"), "recipe", "left").select(
        "row", "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("largest")).alias("keep_id"),
        F.coalesce("n", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), "text_sha256")


def exact_dedup(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay, with all their columns; see `exact_groups`."""
    docs = lasting(docs)
    row = free_name(docs, "exact_row")
    kept = exact_groups(docs).where("kept").select(F.col("row").alias(row))
    return numbered(docs, row).join(kept, row, "left_semi").drop(row)
