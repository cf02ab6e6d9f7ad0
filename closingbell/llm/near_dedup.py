"""Near-duplicate documents by Order MinHash.

A sketch holds the few smallest hashes among a text's runs of five words, with
repeated runs told apart by their occurrence, in the order they have in the
text. Two texts share a sketch the likelier the smaller their edit distance
is. Texts that share one of many sketches are compared by a banded alignment
of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.components import connected_components
from closingbell.llm.cutting import compressed, unpack
from closingbell.llm.frames import free_name, lasting, numbered, saved, slices, whole_groups
from closingbell.llm.wordhash import mix, sequence_hashes, text_bytes, word_hashes

RUN = 5
SIMILARITY = 0.8
# Where one word of five differs, at random places, two texts have about 20% of
# their runs in common and a sketch of two runs with a probability of 4%. With
# PARTS * ORDERS sketches, 99% of such texts share at least one.
PARTS, ORDERS = 8, 16
# Bytes that tell whether two texts are worth comparing.
SIGNS = 64
# Bins of word counts, which tell apart texts that have a passage in common.
BAG = 128
# So many of the most frequent words are known to every task.
FREQUENT = 1 << 18
# So many of their rarest words must two texts have in common.
COMMON = 8
# So many texts with a common word meet so many others in one task at once.
BLOCK = 4096
# So many pairs of them are looked at in one step.
STEP = 1 << 18
# Pairs of one text are spread over this many groups, which each read it once.
SPREAD = 8
_SEEDS = np.random.default_rng(11).integers(1, 2**63, ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGN_SEEDS = np.random.default_rng(12).integers(1, 2**63, SIGNS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def occurrences(runs: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """How many equal runs of the same text stand before each run."""
    keys = mix(runs + text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    firsts = np.flatnonzero(new)
    seen = np.empty(len(keys), np.int64)
    seen[order] = np.arange(len(keys)) - np.repeat(firsts, np.diff(np.append(firsts, len(keys))))
    return seen


def sketches(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different sketches of the texts that have words, and for each such
    text the number of sketches before it (one more entry than texts).

    A text's runs are dealt to PARTS parts by their hash, and each order of the
    hashes gives a sketch of each part. That takes the time of one sketch of
    all runs.
    """
    runs, run_bounds = sequence_hashes(words, bounds, RUN)
    counts = np.diff(run_bounds)
    counts = counts[counts > 0]
    text_of = np.repeat(np.arange(len(counts)), counts)
    runs = mix(runs + occurrences(runs, text_of).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    part_of = text_of * PARTS + (runs >> np.uint64(40)).astype(np.int64) % PARTS
    dealt = np.argsort(part_of, kind="stable")
    runs, part_of = runs[dealt], part_of[dealt]
    starts = np.flatnonzero(np.append(True, part_of[1:] != part_of[:-1]))
    sizes = np.diff(np.append(starts, len(runs)))
    value = np.empty((len(starts), ORDERS), np.uint64)
    top = np.uint64(2**64 - 1)
    for i, seed in enumerate(_SEEDS):
        order = runs * seed
        order ^= order >> np.uint64(29)
        at = []
        for _ in range(2):
            least = np.minimum.reduceat(order, starts)
            places = np.flatnonzero(order == np.repeat(least, sizes))
            own = part_of[places]
            places = places[np.append(True, own[1:] != own[:-1])]
            at.append(places)
            order[places] = top
        # In text order; the only run of a part stands twice.
        value[:, i] = mix(runs[np.minimum(*at)] * np.uint64(3) + runs[np.maximum(*at)])
    owner, value = np.repeat(part_of[starts] // PARTS, ORDERS), value.ravel()
    ranked = np.lexsort((value, owner))
    owner, value = owner[ranked], value[ranked]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def sketch_table(docs: DataFrame) -> DataFrame:
    """row, doc_id, content (a digest of the words), n_words, signs (see
    `fingerprints`), bag (see `word_bags`) and sketches of each row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            words, _, bounds = word_hashes(*text_bytes(texts))
            data = words.tobytes()
            content = [xxhash.xxh3_128_digest(data[8 * a:8 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
            found, before = sketches(words, bounds) if len(words) else (np.zeros(0, np.uint64), np.zeros(1, np.int64))
            counts = np.diff(bounds)
            offsets = before[np.concatenate([[0], np.cumsum(counts > 0)])]
            signs = np.zeros((len(counts), SIGNS), np.uint8)
            if len(words):
                signs[counts > 0] = fingerprints(words, bounds)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(content, pa.binary()),
                 pa.array(counts, pa.int64()), pa.array([x.tobytes() for x in signs], pa.binary()),
                 pa.array([x.tobytes() for x in word_bags(words, bounds)], pa.binary()), lists],
                names=["row", "doc_id", "content", "n_words", "signs", "bag", "sketches"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("row", "doc_id", "text").mapInArrow(
        read, f"row long, doc_id {kind}, content binary, n_words long, signs binary, bag binary, sketches array<long>")


def fingerprints(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of SIGNS bytes for each text that has words. Two texts agree in
    about the share of their pairs of neighbouring words that both have."""
    pairs, pair_bounds = sequence_hashes(words, bounds, 2)
    counts = np.diff(pair_bounds)
    counts = counts[counts > 0]
    text_of = np.repeat(np.arange(len(counts)), counts)
    pairs = mix(pairs + occurrences(pairs, text_of).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    starts = np.cumsum(counts) - counts
    out = np.empty((len(counts), SIGNS), np.uint8)
    for i, seed in enumerate(_SIGN_SEEDS):
        out[:, i] = np.minimum.reduceat(pairs * seed, starts).astype(np.uint8)
    return out


def word_bags(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many words of each text fall into each of BAG bins, 255 at most."""
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    counts = np.bincount(text_of * BAG + (words % np.uint64(BAG)).astype(np.int64), minlength=BAG * (len(bounds) - 1))
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, BAG)


def least_edits(bags: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many edits turn the texts a into b at least, by the rows of `bags` and
    their sums: each word that one text has more often than the other costs one."""
    return np.maximum(sizes[a], sizes[b]) - np.minimum(bags[a], bags[b]).sum(axis=1, dtype=np.int64)


def least_agreement(longer: np.ndarray, similarity: float) -> np.ndarray:
    """In how many signs similar texts agree at least, by the words of the longer.

    An edit changes two pairs of neighbouring words at most, so similar texts
    have a known share of pairs in common. Signs of such texts agree less often
    than 3.5 standard deviations below it in one case of some thousands.
    """
    pairs, changed = np.maximum(longer - 1, 1), 2 * (1 - similarity) * longer
    share = np.maximum(pairs - changed, 0) / (pairs + changed)
    return SIGNS * share - 3.5 * np.sqrt(SIGNS * share * (1 - share))


def edit_distance(a: np.ndarray, b: np.ndarray, limit: int) -> int:
    """Words to insert, delete or replace to turn a into b; limit + 1 if more.

    Follows the diagonal band that `limit` edits can reach, as a bit vector
    that holds a column's differences and moves down one word with each step.
    """
    same = min(len(a), len(b))
    differ = np.flatnonzero(a[:same] != b[:same])
    start = int(differ[0]) if len(differ) else same
    a, b = a[start:], b[start:]
    same = min(len(a), len(b))
    differ = np.flatnonzero(a[::-1][:same] != b[::-1][:same])
    end = int(differ[0]) if len(differ) else same
    a, b = a[:len(a) - end], b[:len(b) - end]
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > limit:
        return limit + 1
    if not len(a):
        return len(b)
    # Every word of b that a lacks costs an edit, whatever the order.
    if len(b) - int(np.isin(b, a).sum()) > limit:
        return limit + 1
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    # Bit i of the band is row column - limit + i of the alignment.
    width = 2 * limit + 1
    mask = (1 << width) - 1
    up, down = mask & ~((1 << limit) - 1), 0
    score = min(limit, len(a))
    top = 1 << (width - 1)
    for column, word in enumerate(b.tolist()):
        equal = places.get(word, 0)
        shift = column - limit
        equal = (equal >> shift if shift >= 0 else equal << -shift) & mask
        across = (((equal & up) + up ^ up) | equal | down) & mask
        raised, lowered = down | ~(across | up) & mask, across & up
        if column + limit < len(a):
            score += not across & top
        else:
            bit = 1 << (len(a) - 1 - shift)
            score += bool(raised & bit) - bool(lowered & bit)
        across >>= 1
        up, down = lowered | ~(across | raised) & mask, across & raised
    return min(score, limit + 1)


def most_edits(n_words: int, similarity: float) -> int:
    """So many edits at most turn a text of n_words into a similar one that is no longer."""
    return int((1 - similarity) * n_words + 1e-9)


def alike(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether at most 1 - similarity of the longer text's words need an edit."""
    limit = most_edits(max(len(a), len(b)), similarity)
    return edit_distance(a, b, limit) <= limit


def verified_links(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The `pairs` (a, b) of rows whose `texts` (row, packed) are similar.

    Texts with many partners are compared in several groups. A group's rows
    are sorted so that its common text comes first and the others stream past.
    Texts are always joined by shuffling them, at any number of pairs, so that
    what the join needs can be told from a small input.
    """
    spread = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(SPREAD)).cast("int"))
    texts = texts.select("row", "packed").hint("merge")
    common = spread.select("a", "part").distinct().join(texts, F.col("a") == F.col("row")).select(
        "a", "part", F.lit(None).cast("long").alias("b"), "packed")
    others = spread.join(texts, F.col("b") == F.col("row")).select("a", "part", "b", "packed")
    grouped = common.unionAll(others).repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for a, b, packed in zip(*[batch.column(c) for c in ("a", "b", "packed")], strict=True):
                data = np.frombuffer(unpack(packed.as_py()), np.uint8)
                words = word_hashes(data, np.array([0, len(data)]))[0]
                if not b.is_valid:
                    first = words
                elif alike(first, words, similarity):
                    found.append((a.as_py(), b.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return grouped.mapInArrow(compare, "a long, b long")


def central_rows(shared: DataFrame) -> DataFrame:
    """The most central row of each sketch of `shared` (row, sketch, n, rank), as
    top (rank, minus: its negative number).

    That is the row whose sketches are the most common ones, such as the text
    that many edited copies were made from.
    """
    return shared.groupBy("sketch").agg(F.max(F.struct("rank", (-F.col("row")).alias("minus"))).alias("top"))


def central_pairs(shared: DataFrame) -> DataFrame:
    """A pair (a, b) of each row b of `shared` with the most central row a that
    has one of its sketches."""
    best = shared.join(central_rows(shared), "sketch").groupBy("row").agg(F.max("top").alias("top"))
    return best.select((-F.col("top.minus")).alias("a"), F.col("row").alias("b")).where("a != b")


def common_sketches(keys: DataFrame) -> DataFrame:
    """The rows of `keys` (row, sketch) whose sketch another row has too, with the
    number n of such rows, and the row's rank, the sum of n over its sketches."""
    counts = keys.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(keys.join(counts, "sketch").select("row", "sketch", "n"), "shared")
    return shared.join(shared.groupBy("row").agg(F.sum("n").alias("rank")), "row")


def word_marks(packed: pa.Scalar) -> np.ndarray:
    """A hash of each word of a compressed text, repeated words told apart by their occurrence."""
    data = np.frombuffer(unpack(packed.as_py()), np.uint8)
    words = word_hashes(data, np.array([0, len(data)]))[0]
    return mix(words + occurrences(words, np.zeros(len(words), np.int64)).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))


def frequent_marks(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The FREQUENT marks that most of `texts` (packed) have, sorted, and how many have each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for i, packed in enumerate(batch.column("packed"), 1):
                held.append(word_marks(packed))
                size += len(held[-1])
                if size > STEP or i == batch.num_rows:
                    marks, counts = np.unique(np.concatenate(held), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(counts)], names=["mark", "n"])
                    held, size = [], 0

    counts = texts.select("packed").mapInArrow(count, "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n"))
    most = counts.where("n > 1").orderBy(F.desc("n"), "mark").limit(FREQUENT).toArrow()
    marks, counts = most.column("mark").to_numpy().view(np.uint64), most.column("n").to_numpy()
    order = np.argsort(marks)
    return marks[order], counts[order]


def rare_marks(texts: DataFrame, similarity: float) -> DataFrame:
    """The rarest marks of each of `texts` (row, packed), so many that similar texts
    have COMMON of them in common, or all they share: row, mark and place, the
    number of rarer ones.

    Similar texts share all but 1 - `similarity` of the longer one's words. So if
    both are put in the same order, at most that part of each stands before or
    between the first ones they share. Rare words come first, so that few other
    texts have them. How well frequencies are known changes the number of texts
    that meet, not the result.
    """
    frequent, counts = frequent_marks(texts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, packed in zip(batch.column("row"), batch.column("packed"), strict=True):
                marks = word_marks(packed)
                often = np.zeros(len(marks), np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, marks), len(frequent) - 1)
                    often = np.where(frequent[at] == marks, counts[at], 0)
                first = marks[np.lexsort((marks, often))[:most_edits(len(marks), similarity) + COMMON]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), row.as_py(), np.int64)), pa.array(first.view(np.int64)),
                     pa.array(np.arange(len(first), dtype=np.int32))], names=["row", "mark", "place"])

    return texts.select("row", "packed").mapInArrow(read, "row long, mark long, place int")


def in_blocks(marks: DataFrame) -> DataFrame:
    """Blocks in which any two rows of a mark meet, from `marks` (row, mark, place,
    root, n, the number of the mark's rows): mark, block, row, place, root, side.

    A mark's rows are dealt to parts. There is a block for each part alone, with
    side 0, and one for each two parts, whose rows meet those of the other side.
    """
    parts = F.ceil(F.col("n") / BLOCK)
    dealt = marks.select("mark", "row", "place", "root", parts.alias("parts"), F.pmod(F.xxhash64("row"), parts).alias("part"))
    met = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    return met.select("mark", (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).alias("block"),
                      "row", "place", "root", F.signum(F.col("part") - F.col("other")).cast("int").alias("side"))


def open_pairs(texts: DataFrame, nodes: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of `texts` (row, packed) that are not connected yet by `roots`
    (node, root) and may be similar by n_words, signs and bag of `nodes`, with
    edits, the least number that these allow.

    Only texts with a rare word in common meet, and pairs need several of them, so a
    passage that very many different texts have does not bring them all together.
    """
    known = texts.select("row").join(roots, F.col("row") == F.col("node"), "left").select(
        "row", F.coalesce("root", "row").alias("root"))
    marks = saved(rare_marks(texts, similarity).join(known, "row"), "marks")
    several = marks.groupBy("mark").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    met = in_blocks(marks.join(several.where("low < high").select("mark", "n"), "mark"))
    placed = met.join(nodes.select("row", "n_words", "signs", "bag"), "row")
    grouped = placed.repartition("mark", "block").sortWithinPartitions("mark", "block", "n_words")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in whole_groups(batches, ["mark", "block"]):
            mark, block, row, place, root, side, n_words = (
                groups.column(c).to_numpy() for c in ("mark", "block", "row", "place", "root", "side", "n_words"))
            signs, bags = (np.frombuffer(b"".join(groups.column(c).to_pylist()), np.uint8).reshape(len(row), -1)
                           for c in ("signs", "bag"))
            sizes, left_over = bags.sum(axis=1, dtype=np.int64), n_words - place
            first = np.arange(len(row))
            # Each row meets the next one, then the one after that, until the group
            # ends or texts get too long.
            for step in range(1, len(row)):
                first = first[first < len(row) - step]
                then = first + step
                first = first[(mark[first] == mark[then]) & (block[first] == block[then])
                              & (n_words[first] >= similarity * n_words[then] - 1e-6)]
                if not len(first):
                    break
                x, y = first, first + step
                # Fewer than COMMON words they share come before one that counts.
                likely = ((root[x] != root[y]) & ((side[x] == 0) | (side[x] != side[y]))
                          & (np.minimum(left_over[x], left_over[y]) + COMMON > similarity * n_words[y] - 1e-6))
                x, y = x[likely], y[likely]
                likely = (signs[x] == signs[y]).sum(axis=1) >= least_agreement(n_words[y], similarity)
                x, y = x[likely], y[likely]
                edits = least_edits(bags, sizes, x, y)
                likely = edits <= (1 - similarity) * n_words[y] + 1e-6
                if likely.any():
                    a, b = row[x[likely]], row[y[likely]]
                    needed = np.minimum(np.ceil(similarity * n_words[y[likely]] - 1e-6).astype(np.int64), COMMON)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (np.minimum(a, b), np.maximum(a, b), edits[likely], needed)],
                        names=["a", "b", "edits", "needed"])

    found = grouped.mapInArrow(search, "a long, b long, edits long, needed long")
    return found.groupBy("a", "b", "edits", "needed").count().where("count >= needed").select("a", "b", "edits")


def between_groups(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The `pairs` (a, b, edits) whose rows are in different groups by `roots`
    (node, root), with these groups as low and high."""
    for own in ("a", "b"):
        known = roots.select(F.col("node").alias(own), F.col("root").alias(f"{own}_root"))
        pairs = pairs.join(known, own, "left").withColumn(f"{own}_root", F.coalesce(f"{own}_root", own))
    return pairs.where("a_root != b_root").select(
        "a", "b", "edits", F.least("a_root", "b_root").alias("low"), F.greatest("a_root", "b_root").alias("high"))


def likeliest(pairs: DataFrame) -> DataFrame:
    """The pair with the fewest edits of each two groups, from `between_groups`."""
    best = pairs.groupBy("low", "high").agg(F.min(F.struct("edits", "a", "b")).alias("best"))
    return best.select("best.a", "best.b")


def near_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """For each row of `docs` (doc_id, text) its group of similar texts: row,
    doc_id, keep_id, group_size, kept.

    Texts are similar when at most 1 - `similarity` of the longer one's words
    must be edited to get the other; groups are what such links connect. The
    first row of a group stays, and keep_id is its doc_id. Texts of the same
    words are one text, so null, empty and blank texts form one group, and
    repeated rows fall into their own.

    Each text is first compared with the most central one that shares a sketch
    with it, which connects most copies without looking at all pairs. Then any two
    of these texts that are in different groups are compared, unless their rarest
    words, their words' numbers or signs show that they can't be similar. The
    likeliest pair of each two groups comes first, since one link is enough.
    """
    docs = numbered(lasting(docs.select("doc_id", "text")))
    table = saved(sketch_table(docs), "sketches")
    copies = table.groupBy("content").agg(F.min("row").alias("node"))
    nodes = table.join(copies.select(F.col("node").alias("row")), "row", "left_semi")
    shared = saved(common_sketches(nodes.select("row", F.explode("sketches").alias("sketch"))), "ranked")
    texts = saved(compressed(docs).select("row", "packed").hint("merge").join(
        shared.select("row").distinct(), "row", "left_semi"), "texts")
    roots = connected_components(verified_links(texts, saved(central_pairs(shared), "pairs"), similarity))
    pairs = saved(open_pairs(texts, nodes, roots, similarity), "open")
    for chosen in (likeliest, lambda left: left.select("a", "b")):
        some = saved(chosen(between_groups(pairs, roots)), "pairs")
        known = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
        roots = connected_components(known.unionAll(verified_links(texts, some, similarity)))
    classes = saved(copies.join(roots, "node", "left").select("content", F.coalesce("root", "node").alias("keep_row")),
                    "classes")
    members = saved(table.select("row", "doc_id", "content").join(classes, "content").drop("content"), "members")
    sizes = members.groupBy("keep_row").agg(
        F.count("*").alias("n"), F.max(F.when(F.col("row") == F.col("keep_row"), F.col("doc_id"))).alias("first_id"))
    # Stored, so that Spark may split a large group's rows over tasks in the join.
    return members.join(saved(sizes.where("n > 1"), "sizes"), "keep_row", "left").select(
        "row", "doc_id", F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1).cast("long")).alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept"))


def near_dedup(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each group of similar `docs`, with all columns; see `near_groups`."""
    docs = lasting(docs)
    row = free_name(docs, "near_row")
    kept = near_groups(docs, similarity).where("kept").select(F.col("row").alias(row))
    return numbered(docs, row).join(kept, row, "left_semi").drop(row)
