"""Vectors as short codes: each part of a vector becomes the number of the nearest
entry in that part's codebook.

Works on whole numbers, so that results don't depend on the order of the rows.
Vectors have few different values in a dimension. The squared differences of each
of them to all entries are tabulated once for a batch of vectors, and the distance
of a part is the sum of the rows that its values have in these tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4

# Squared differences of larger numbers, summed over a part, could exceed 64 bits.
LARGEST = 1 << 26
_ROWS = 1024


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is there and has only finite numbers."""
    return vectors.where(F.col(column).isNotNull() & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """floor(1024 * x) of each component: an array of vectors by components."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.unique(vectors.value_lengths().to_numpy())
    if len(sizes) != 1 or sizes[0] % parts:
        raise ValueError(f"vectors must be of one length, a multiple of {parts}; found {sizes.tolist()[:5]}")
    if np.abs(flat).max(initial=0) * SCALE >= LARGEST:
        raise ValueError(f"components must lie within {LARGEST // SCALE} of zero")
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(vectors), -1)


def nearest_entries(values: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the entries (`book`) for each row of `values`, of equally
    near ones the first, and its squared distance."""
    width = values.shape[1]
    spread = int(max(np.abs(values).max(initial=0), np.abs(book).max(initial=0))) * 2
    kind = np.int32 if spread * spread * width < 2**31 else np.int64
    tables, codes = [], []
    for i in range(width):
        encoded = pa.array(values[:, i]).dictionary_encode()
        gaps = encoded.dictionary.to_numpy()[:, None] - book[:, i]
        tables.append((gaps * gaps).astype(kind))
        codes.append(encoded.indices.to_numpy())
    best, error = np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
    part = np.empty((min(_ROWS, len(values)), len(book)), kind)
    for start in range(0, len(values), _ROWS):
        rows = slice(start, min(start + _ROWS, len(values)))
        total = np.zeros((rows.stop - start, len(book)), kind)
        for table, code in zip(tables, codes, strict=True):
            total += np.take(table, code[rows], axis=0, out=part[:len(total)], mode="clip")
        best[rows] = total.argmin(axis=1)
        error[rows] = total[np.arange(len(total)), best[rows]]
    return best, error


def _refined(vectors: DataFrame, column: str, books: np.ndarray) -> np.ndarray:
    """`books` with each entry replaced by the mean, rounded down, of the parts
    nearest to it. Each task adds up its own parts, so few rows are moved."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            if batch.num_rows:
                values = whole_numbers(batch.column(0), parts)
                for part, own in enumerate(np.split(values, parts, axis=1)):
                    best, _ = nearest_entries(own, books[part])
                    counts[part] += np.bincount(best, minlength=entries)
                    np.add.at(sums[part], best, own)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])

    added = vectors.select(column).mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
    totals = added.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    books = books.copy()
    for row in totals.collect():  # at most parts * entries rows
        books[row.part, row.entry] = [total // row.n for total in row.sums]
    return books


def fit_codebooks(vectors: DataFrame, column: str = "embedding", id_column: str = "vec_id", parts: int = PARTS,
                  entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks as an array of parts by entries by components, or None where no
    vector is usable.

    They start as the parts of the usable vectors with the smallest ids, and are
    refined over all usable vectors in each round. Entries that no part is nearest
    to stay. Fewer vectors than entries give fewer entries. Vectors with the same id
    start in the order of their values; those without an id come last.
    """
    kept = usable(vectors, column)
    first = kept.select(column, id_column).orderBy(F.col(id_column).asc_nulls_last(), column).limit(entries).toArrow()
    if not first.num_rows:
        return None
    seeds = whole_numbers(first.column(0).combine_chunks(), parts)
    books = np.stack(np.split(seeds, parts, axis=1))
    for _ in range(rounds):
        books = _refined(kept, column, books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray | None, column: str = "embedding") -> DataFrame:
    """The usable rows of `vectors` with `code`, the numbers of the nearest entries
    in the order of the parts, two hex digits each, and `error`, their squared
    distances added up, in place of the vector.

    Other columns stay, except any that are called code or error in any case.
    """
    others = [c for c in vectors.columns if c.lower() not in ("code", "error", column.lower())]
    schema = ", ".join([*[f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in others], "code string", "error long"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or books is None:
                continue
            values = whole_numbers(batch.column(column), len(books))
            found = [nearest_entries(own, book) for own, book in zip(np.split(values, len(books), axis=1), books, strict=True)]
            text = np.stack([best for best, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            digits = 2 * len(books)
            codes = pa.array([text[i:i + digits] for i in range(0, len(text), digits)])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], codes, pa.array(sum(error for _, error in found))],
                names=[*others, "code", "error"])

    return usable(vectors, column).select(*others, column).mapInArrow(encode, schema)
