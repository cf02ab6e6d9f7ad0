"""Removal of every repeated string of 200 bytes, by sorting suffixes.

Sorting a suffix for every byte of a corpus would move many times its size.
So suffixes are first taken only where the text itself says so: at the least
hash of 24 bytes among 64 places in a row. Each string of 200 bytes has such an
anchor among its first 64 places, and equal strings have it at the same one.
Anchors are sorted by what follows them and then by their wider surroundings.
Where neighbours in that order have equal surroundings, all strings around
them are repeated; where only what follows is equal, the strings around them
are sorted in turn.

Sorting works on hashes of 64 bits. Splitters are sampled, and suffixes are
dealt out by range; each range is sorted on its own, and its first and last
suffix are compared with those of the ranges beside it. Suffixes that equal
several splitters are spread over all ranges between them, so even one string
with a third of all places spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.cutting import compressed, covered, cut_documents, unpack
from closingbell.llm.frames import lasting, numbered, saved, slices, whole_groups
from closingbell.llm.wordhash import mix, powers, text_bytes

LENGTH = 200
WINDOW = 64
GRAM = 24
_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
# How a suffix compares with a neighbour in the order.
SAME, PARTLY = 2, 1
# Splitters come from pieces of so many characters, one of EVERY, and from so
# many suffixes for each range.
PIECE, EVERY, SAMPLED = 4096, 64, 64


class Strings:
    """Hashes of the strings of any length in some bytes, by running sums."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * power[:-1], out=self.sums[1:])

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mix((self.sums[starts + length] - self.sums[starts]) * self.inverse[starts])

    def all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def anchors(strings: Strings) -> np.ndarray:
    """Places with the least hash of GRAM bytes in some WINDOW places."""
    if len(strings.sums) < GRAM + WINDOW:
        return np.zeros(0, np.int64)
    hashes = (strings.all(GRAM) >> np.uint64(32)).astype(np.uint32)
    least = hashes
    reach = 1
    while reach < WINDOW:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    # The largest of the minima of all windows that hold a place.
    edge = np.zeros(WINDOW - 1, np.uint32)
    least = np.concatenate([edge, least, edge])
    reach = 1
    while reach < WINDOW:
        least = np.maximum(least[:-reach], least[reach:])
        reach *= 2
    return np.flatnonzero(hashes == least)


def range_of(splits: tuple[np.ndarray, np.ndarray], lead: np.ndarray, rest: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The range of each suffix (lead, rest) between the sorted `splits`. Those
    that equal some of them are spread over the ranges beside these by `own`."""
    leads, rests = splits
    low, high = np.searchsorted(leads, lead), np.searchsorted(leads, lead, side="right")
    for value in np.unique(lead[low < high]):
        at = np.flatnonzero(lead == value)
        start, end = low[at[0]], high[at[0]]
        low[at] = start + np.searchsorted(rests[start:end], rest[at])
        high[at] = start + np.searchsorted(rests[start:end], rest[at], side="right")
    return low + (own % (high - low + 1).astype(np.uint64)).astype(np.int64)


def sampled_splits(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """lead and rest of the suffixes that cut those of all `docs` into about
    equal ranges, one for each shuffle partition.

    They are sampled from pieces of the texts, long ones giving more, since
    finding all suffixes twice would take longer than sorting them.
    """
    size = F.length("text")
    drawn = docs.select("row", "text", F.floor(F.greatest(size / PIECE, F.lit(1)) / EVERY + F.rand(1)).alias("n")).where("n > 0")
    start = F.floor(F.rand(2) * F.greatest(size - PIECE, F.lit(0))).cast("int") + 1
    pieces = drawn.select("row", "text", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).select(
        "row", F.substr("text", start, F.lit(PIECE)).alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    none = np.zeros(0, np.int64)
    some = anchor_suffixes(pieces, (none, none)).orderBy(F.rand(3)).limit(SAMPLED * ranges).select("lead", "rest").toArrow()
    lead, rest = some.column("lead").to_numpy(), some.column("rest").to_numpy()
    order = np.lexsort((rest, lead))
    chosen = order[np.unique(np.arange(1, ranges) * len(order) // ranges)] if len(order) else order
    return lead[chosen], rest[chosen]


def anchor_suffixes(docs: DataFrame, splits: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """row, place, lead (what follows an anchor in each string of LENGTH bytes
    that has it among its first WINDOW places), rest (all those strings) and
    range, see `range_of`."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, size=1 << 20):
            data, offsets = text_bytes(texts)
            strings = Strings(data)
            at = anchors(strings)
            text = np.searchsorted(offsets, at, side="right") - 1
            place = at - offsets[text]
            left = offsets[text + 1] - at
            lead_length = LENGTH - WINDOW + 1
            keep = left >= lead_length
            at, text, place, left = at[keep], text[keep], place[keep], left[keep]
            rows = batch.column("row").to_numpy()[text]
            # Surroundings that a text's ends cut off equal no others.
            rest = mix(mix(rows.astype(np.uint64)) + place.astype(np.uint64))
            inside = (place >= WINDOW - 1) & (left >= LENGTH)
            rest[inside] = strings.at(at[inside] - (WINDOW - 1), LENGTH + WINDOW - 1)
            lead, rest = strings.at(at, lead_length).view(np.int64), rest.view(np.int64)
            dealt = range_of(splits, lead, rest, mix(rows.astype(np.uint64) + place.astype(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(place.astype(np.int32)), pa.array(lead), pa.array(rest), pa.array(dealt.astype(np.int32))],
                names=["row", "place", "lead", "rest", "range"])

    return docs.select("row", "text").mapInArrow(read, "row long, place int, lead long, rest long, range int")


def compare_neighbours(ranges: DataFrame, label: str) -> DataFrame:
    """Sort suffixes (row, place, lead, rest), whose partitions are `ranges` of
    lead and rest in order, and return those that equal a neighbour at least in
    lead: row, place, before and after, which tell how they compare with the one
    on either side (SAME, PARTLY or 0)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        groups = whole_groups(batches, ["lead"])
        first, group = True, next(groups, None)
        while group is not None:
            following = next(groups, None)
            yield neighbours(group, number, first, following is None)
            first, group = False, following

    def neighbours(group: pa.RecordBatch, number: int, first: bool, last: bool) -> pa.RecordBatch:
        lead = group.column("lead").to_numpy()
        equal = lead[1:] == lead[:-1]
        keep = np.append(equal, last)
        keep[1:] |= equal
        keep[0] |= first
        row, place, lead, rest = (group.column(c).to_numpy()[keep] for c in ("row", "place", "lead", "rest"))
        order = np.lexsort((rest, lead))
        row, place, rest = row[order], place[order], rest[order]
        alike = (lead[1:] == lead[:-1]).astype(np.int8)
        alike += alike & (rest[1:] == rest[:-1])
        beside = np.concatenate([[0], alike, [0]]).astype(np.int8)[:len(lead) + 1]
        edge = np.zeros(len(lead), np.int8)
        edge[:1] += first
        edge[-1:] += 2 * last
        # Only the ends of a range are compared again.
        inner = edge == 0
        return pa.RecordBatch.from_arrays(
            [pa.array(row), pa.array(place), pa.array(beside[:-1]), pa.array(beside[1:]), pa.array(edge),
             pa.array(np.full(len(lead), number, np.int32)), pa.array(lead, mask=inner), pa.array(rest, mask=inner)],
            names=["row", "place", "before", "after", "edge", "range", "lead", "rest"])

    # By one number, which Spark sorts fastest; equal ones are put in order above.
    found = saved(ranges.select("row", "place", "lead", "rest").sortWithinPartitions("lead").mapInArrow(
        compare, "row long, place int, before byte, after byte, edge byte, range int, lead long, rest long"), label)
    # Two suffixes for each range at most, so one task can put them in order.
    along = Window.orderBy("range", "edge")

    def beside(step: int) -> Column:
        lead, rest = F.lag("lead", step).over(along), F.lag("rest", step).over(along)
        return F.when(lead != F.col("lead"), 0).when(rest != F.col("rest"), PARTLY).when(lead.isNotNull(), SAME).otherwise(0)

    edges = found.where("edge > 0").select("*", beside(1).alias("previous"), beside(-1).alias("next")).select(
        "row", "place",
        F.when(F.col("edge").bitwiseAND(1) > 0, F.col("previous")).otherwise(F.col("before")).cast("byte").alias("before"),
        F.when(F.col("edge").bitwiseAND(2) > 0, F.col("next")).otherwise(F.col("after")).cast("byte").alias("after"))
    return found.where("edge = 0").select("row", "place", "before", "after").unionAll(edges).where("before > 0 OR after > 0")


def around(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The range of starts of strings that have these anchors in their first places."""
    starts = np.maximum(places - (WINDOW - 1), 0)
    return starts, np.maximum(np.minimum(places + 1, size - LENGTH + 1), starts)


def open_strings(texts: DataFrame, found: DataFrame) -> DataFrame:
    """The strings around anchors that equal a neighbour only in part."""
    partly = found.where(f"before = {PARTLY} OR after = {PARTLY}").groupBy("row").agg(F.collect_list("place").alias("places"))
    joined = texts.select("row", "packed").join(partly, "row")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, packed, places in zip(*[batch.column(c) for c in ("row", "packed", "places")], strict=True):
                data = np.frombuffer(unpack(packed.as_py()), np.uint8)
                starts = np.flatnonzero(covered(*around(places.values.to_numpy(), len(data)), len(data)))
                lead = Strings(data).at(starts, LENGTH).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), row.as_py())), pa.array(starts.astype(np.int32)), pa.array(lead)],
                    names=["row", "place", "lead"])

    return joined.mapInArrow(read, "row long, place int, lead long").withColumn("rest", F.lit(0).cast("long"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each row of `docs` (doc_id, text) without the bytes that lie in a string
    of 200 bytes which starts anywhere else too, in the same or another text:
    doc_id, n_bytes, n_removed, n_spans (maximal runs) and kept, the rest.

    Strings are judged on the input and don't cross texts. All copies go, so
    repeated rows of 200 bytes or more end up empty. Null counts as empty.
    Two different strings count as equal with a chance of 2**-64.
    """
    docs = numbered(lasting(docs.select("doc_id", "text")))
    texts = compressed(docs)
    splits = sampled_splits(docs)
    suffixes = anchor_suffixes(docs, splits).repartitionById(len(splits[0]) + 1, "range")
    found = compare_neighbours(suffixes, "anchors")
    strings = compare_neighbours(open_strings(texts, found).repartitionByRange("lead", "row", "place"), "strings")
    same = found.where(f"before = {SAME} OR after = {SAME}").groupBy("row").agg(F.collect_list("place").alias("anchors"))
    repeats = strings.groupBy("row").agg(F.collect_list("place").alias("starts"))
    joined = texts.join(same.join(repeats, "row", "full"), "row", "left").select("doc_id", "packed", "anchors", "starts")

    def repeated(data: bytes, extra: dict) -> np.ndarray:
        if not extra["anchors"] and not extra["starts"]:
            return np.zeros(len(data), bool)
        low, high = around(np.array(extra["anchors"] or [], np.int64), len(data))
        starts = np.array(extra["starts"] or [], np.int64)
        some = high > low
        return covered(np.concatenate([low[some], starts]),
                       np.concatenate([high[some] + LENGTH - 1, starts + LENGTH]), len(data))

    return cut_documents(joined, repeated)
