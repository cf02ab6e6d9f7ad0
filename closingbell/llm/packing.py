"""Pack tokenised documents into sequences without mixing documents.

A document's tokens are cut into pieces whose lengths are powers of two: full
pieces first, then the binary digits of the rest. Each piece is a sequence of
its own, so nothing is padded, no sequence crosses documents, and batches are
drawn from buckets of equal length.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.frames import slices

MAX_LENGTH = 1024
END_OF_DOCUMENT = 0
# How byte-level BPE splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Vocabularies write a byte as the character of that number where it is
# visible; the others take the characters from 256 on, in order.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = sorted(set(range(256)).difference(_VISIBLE))
BYTE_OF = {chr(b): b for b in _VISIBLE} | {chr(256 + i): b for i, b in enumerate(_HIDDEN)}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def binary_lengths(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """Powers of two, at most `longest`, that add up to n, largest first."""
    full, rest = divmod(n, longest)
    return [longest] * full + [1 << bit for bit in reversed(range(longest.bit_length())) if rest >> bit & 1]


class Encoder:
    """Token ids of texts by a byte-level BPE tokenizer's file.

    tiktoken merges by the same vocabulary several times faster than the
    tokenizers library, whose ids these are. The two could differ only in what
    their versions of Unicode call a letter, so texts with characters beyond
    Latin-1, where that is settled, go to tokenizers itself. So does every
    text where the file's ids don't stand in the order of its merges.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        model = json.loads(self.tokenizer.to_str())
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        vocabulary, merges = model["model"]["vocab"], model["model"]["merges"]
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in merges]
        plain = not model["normalizer"] and not model["pre_tokenizer"]["add_prefix_space"]
        self.fast = None
        if plain and merged == sorted(merged):
            ranks = {bytes(map(BYTE_OF.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
            self.fast = tiktoken.Encoding("fast", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        if self.fast:
            try:
                text.encode("latin-1")
                return self.fast.encode_to_numpy(text, allowed_special="all")
            except UnicodeEncodeError:
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@cache
def load(path: str) -> Encoder:
    """The encoder of a file, read once by each Python worker."""
    return Encoder(path)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, max_length: int = MAX_LENGTH) -> DataFrame:
    """Sequences of token ids from `docs` (doc_id, text), a row for each.

    Columns: doc_id; start, the number of its document's ids before it;
    length, a power of two up to `max_length`, itself one; ids, as
    little-endian unsigned 32-bit numbers; doc_tokens, the document's ids with
    the closing 0; sequence_id; offset, the place in the sequence, always 0.

    Null and empty texts give one piece that holds the closing 0. A null
    doc_id is kept. Repeated rows are packed each for itself. Special tokens'
    strings in a text are read as the tokenizer reads them by default.
    """
    path = tokenizer or default_tokenizer()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(path)
        for batch, texts in slices(batches):
            ids, starts, lengths, totals, pieces = [], [], [], [], []
            owners = []
            for i, own in enumerate(map(encoder.encode, texts.to_pylist())):
                data = np.append(own, np.uint32(END_OF_DOCUMENT)).astype("<u4").tobytes()
                at, n = 0, len(data) // 4
                for length in binary_lengths(n, max_length):
                    owners.append(i)
                    starts.append(at)
                    lengths.append(length)
                    totals.append(n)
                    pieces.append(data[4 * at:4 * (at + length)])
                    at += length
            ids = batch.column("doc_id").take(pa.array(owners, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(pieces, pa.binary()),
                 pa.array(totals, pa.int64())], names=["doc_id", "start", "length", "ids", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    packed = docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")
    return packed.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
