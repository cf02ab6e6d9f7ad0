"""Substring dedup by content-defined chunks.

Texts are cut into short chunks by a gear rolling hash, which finds the same
chunks in a passage wherever it stands. Chunks are compared by digest over all
documents; the first document with a chunk keeps it, and runs of repeated
chunks are cut out of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.chunking import least_ends
from closingbell.llm.cutting import compressed, cut_documents
from closingbell.llm.frames import lasting, numbered, saved, slices
from closingbell.llm.wordhash import text_bytes

# Chunks end at the least of the hashes of so many bytes to either side, which
# makes them 33 bytes long on average.
REACH = 16
# Repeated chunks are cut from this many bytes in a row on. A passage of 50
# words, about 300 bytes, has so many in whole chunks; shorter phrases stay.
LEAST_RUN = 128


def chunk_digests(docs: DataFrame) -> DataFrame:
    """row and the 128-bit digest (high, low) of each different chunk of a
    text of `docs` (row, text)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            data, offsets = text_bytes(texts)
            content = data.tobytes()
            rows, digests = [], []
            for row, start, ends in zip(batch.column("row").to_pylist(), offsets.tolist(),
                                        least_ends(data, offsets, REACH)):
                own = {xxhash.xxh3_128_digest(content[start + a:start + b]) for a, b in zip([0, *ends], ends)}
                rows.append(len(own))
                digests += own
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("row").to_numpy(), rows)), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                names=["row", "high", "low"])

    return docs.select("row", "text").mapInArrow(read, "row long, high long, low long")


def repeated_chunks(data: bytes, extra: dict) -> np.ndarray:
    """Marks the bytes of `data` in runs of chunks that an earlier document, or
    an earlier place of the text, has too."""
    size = len(data)
    gone = np.zeros(size, bool)
    seen = set(extra["earlier"] or ())
    ends = least_ends(np.frombuffer(data, np.uint8), np.array([0, size]), REACH)[0]
    start = last = 0
    for end in ends:
        digest = xxhash.xxh3_128_digest(data[last:end])
        if digest not in seen:
            seen.add(digest)
            if last - start >= LEAST_RUN:
                gone[start:last] = True
            start = end
        last = end
    if last - start >= LEAST_RUN:
        gone[start:last] = True
    return gone


def substring_dedup(docs: DataFrame) -> DataFrame:
    """Each row of `docs` (doc_id, text) without passages that an earlier row
    has: doc_id, n_bytes, n_removed, n_spans and kept, the remaining bytes.

    Earlier is meant in the order of the files. Null counts as empty. Of
    repeated rows the first one keeps its text. Texts without a repeated run
    of 128 bytes stay as they are.
    """
    docs = numbered(lasting(docs.select("doc_id", "text")))
    chunks = chunk_digests(docs)
    # Stored, so that Spark may split a chunk that most texts have over tasks in the join.
    firsts = saved(chunks.groupBy("high", "low").agg(F.min("row").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "first-chunks")
    # xxHash gives bytes; longs only carry them through the shuffle.
    repeats = (chunks.join(firsts, ["high", "low"]).where("row != first")
               .groupBy("row").agg(F.collect_list(F.struct("high", "low")).alias("chunks")))
    joined = compressed(docs).join(repeats, "row", "left").select("doc_id", "packed", "chunks")

    def repeated(data: bytes, extra: dict) -> np.ndarray:
        halves = [(c["high"], c["low"]) for c in extra["chunks"] or ()]
        whole = np.array(halves, "<i8").tobytes()
        return repeated_chunks(data, {"earlier": [whole[i:i + 16] for i in range(0, len(whole), 16)]})

    return cut_documents(joined, repeated)
