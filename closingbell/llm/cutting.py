"""Cutting repeated bytes out of texts that travel compressed."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from closingbell.llm.frames import slices

CUT_COLUMNS = "n_bytes long, n_removed long, n_spans long, kept binary"


def compressed(docs: DataFrame) -> DataFrame:
    """row, doc_id and packed (the text's UTF-8 bytes, null as empty) of each row
    of `docs` (row, doc_id, text). Texts shuffle at about a third of their size
    that way."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch, texts in slices(batches):
            packed = [press.compress(text.as_buffer()) if text.as_py() else b"" for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(packed, pa.binary())],
                names=["row", "doc_id", "packed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("row", "doc_id", "text").mapInArrow(
        pack, f"row long, doc_id {kind}, packed binary")


def unpack(packed: bytes | None) -> bytes:
    return zstandard.decompress(packed) if packed else b""


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Marks the places below `size` that lie in one of the ranges."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def cut_documents(joined: DataFrame, repeated: Callable[[bytes, dict], np.ndarray], lot: int = 1 << 24) -> DataFrame:
    """`joined` (doc_id, packed, and more) with the bytes that `repeated` marks
    taken out: doc_id, n_bytes, n_removed, n_spans (maximal runs) and kept.

    Results are handed on in lots of at most `lot` bytes of text; a longer text
    comes alone."""
    names = [c for c in joined.columns if c not in ("doc_id", "packed")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int, bytes]] = []
            start = total = 0
            for i in range(batch.num_rows):
                data = unpack(batch.column("packed")[i].as_py())
                if out and total + len(data) > lot:
                    yield lines(batch.slice(start, len(out)), out)
                    out, start, total = [], i, 0
                gone = repeated(data, {name: batch.column(name)[i].as_py() for name in names})
                runs = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if runs else data
                out.append((len(data), int(gone.sum()), runs, kept))
                total += len(data)
            if out:
                yield lines(batch.slice(start), out)

    def lines(batch: pa.RecordBatch, out: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(part, kind) for part, kind in zip(zip(*out), kinds, strict=True)]],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = joined.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {kind}, {CUT_COLUMNS}")
