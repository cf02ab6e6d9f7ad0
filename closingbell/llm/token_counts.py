"""Count a document's tokens, in parts where it is huge.

A huge text is encoded in chunks that overlap. Two neighbours are spliced at a
place in the overlap where both have a token boundary and which no token of
the vocabulary can span; what stands before such a place has no influence on
the tokens after it, so the sum is that of the whole text. Where an overlap
holds no such place, it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closingbell.llm.frames import slices

# Bytes of a chunk and of the overlap with the next.
CHUNK = 30_000
OVERLAP = 200
WORD_MARK = "▁".encode()


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@cache
def load(path: str):
    """The model, and whether a word's start always ends the token before it:
    no piece has the word mark after another character."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return model, not any("▁" in piece.lstrip("▁") for piece in pieces)


def token_starts(model, data: bytes, start: int, end: int) -> list[int]:
    """Where the tokens of data[start:end] start in the data."""
    tokens = model.encode(data[start:end].decode(), return_type="proto").pieces
    return [start + token.begin for token in tokens]


def character_start(data: bytes, at: int) -> int:
    """The start of the UTF-8 character that the byte at `at` belongs to."""
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return at


def count_tokens(text: str, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of the whole text."""
    model, splits_at_words = load(path)
    if len(text) <= chunk or not splits_at_words:
        return len(model.encode(text))
    data = text.encode()
    total = counted = 0
    end = character_start(data, chunk)
    tokens = token_starts(model, data, 0, end)
    while end < len(data):
        until = character_start(data, min(end + chunk, len(data)))
        width = overlap
        while True:
            after = character_start(data, max(end - width, counted))
            following = token_starts(model, data, after, until)
            common = set(tokens).intersection(following)
            stable = [i for i in common if after < i < end and data[i] == 32
                      and data[i - 1] != 32 and data[i - 3:i] != WORD_MARK]
            if stable or after == counted:
                break
            width *= 2
        if stable:
            splice = max(stable)
            total += sum(counted <= i < splice for i in tokens)
            counted, tokens = splice, following
        else:
            # No safe place since the last splice: go on with one longer chunk.
            tokens = token_starts(model, data, counted, until)
        end = until
    return total + sum(i >= counted for i in tokens)


def token_counts(docs: DataFrame, model: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """For each row of `docs` (doc_id, text): doc_id, n_bytes (UTF-8) and
    n_tokens, without begin or end tokens.

    Null and empty texts have 0 of both. Repeated rows and null doc_ids give
    a row each.
    """
    path = model or default_model()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            tokens = [count_tokens(text, path, chunk, overlap) for text in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
