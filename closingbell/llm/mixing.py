"""Mix sources to target weights by systematic sampling.

Each source gets a target number of words. A source's documents are lined up,
each with the same expected number of copies (target over size), and a random
offset is added to the running sum of those numbers; a document is emitted
once for each whole number that the sum crosses at it. Of a few such offsets a
source uses the one whose words come nearest to its target, which matters where
few long documents hold much of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.frames import WORD, free_name, lasting, numbered, saved

# Weights that sources take in turn, in the order of their names.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
# Documents of a source are ranked in this many parts for each class of size,
# so that a source with most of the rows is spread over many tasks.
PARTS = 256
# Offsets drawn for each source; the one whose words come nearest is used.
OFFSETS = 16


def n_words(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The target of each source: source, source_size, target, weight.

    `sizes` has a row for each document with source and size. Sources in the
    order of their names' code points, null last, weigh `weights` in turn and
    share the sum of all sizes by weight. No target exceeds `max_repeats`
    times its source's size; what is over goes to the others by weight.

    With a common level, a source gets min(cap, weight * level). Sources reach
    their caps in the order of cap / weight, so running sums in that order
    give the level at which all targets add up to the total.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    totals = (totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats))))
    whole = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    levels = totals.withColumn("level", level).withColumn(
        "open", F.col("level") <= F.col("cap") / F.col("weight"))
    # The level that holds is that of the first source which stays under its cap.
    chosen = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(whole)
    return levels.select(
        "source", "source_size", "weight",
        F.least("cap", F.coalesce(F.col("weight") * chosen["level"], F.col("cap"))).alias("target"))


def sample_copies(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: `sized` (row, source, size, and
    more) with source_size, target and copies.

    Documents stand in order of size, so that short and long ones are taken
    in the same share and the words taken come near the target. The running
    sum is the expected number of copies times a document's place in its
    source. Places come from counts of small groups, never from sorting a
    whole source in one task.
    """
    size_class = F.when(F.col("size") > 0, F.floor(F.log2(F.col("size").cast("double")) * 4)).otherwise(-1)
    parts = sized.withColumn("class", size_class.cast("int")).withColumn(
        "part", F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(PARTS)).cast("int"))
    group = ["source", "class", "part"]
    before = Window.partitionBy("source").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy(*group).agg(F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
              .select(*[F.col(c).alias(f"at_{c}") for c in group], "before", "source_size", "target"))
    within = Window.partitionBy(*group).orderBy("size", "row")
    ranked = parts.withColumn("place", F.row_number().over(within))
    placed = ranked.join(starts, F.col("source").eqNullSafe(F.col("at_source"))
                         & (F.col("class") == F.col("at_class")) & (F.col("part") == F.col("at_part")))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("before") + F.col("place")

    def copies(offset: Column) -> Column:
        crossed = F.floor(place * each + offset) - F.floor((place - 1) * each + offset)
        return F.least(crossed, F.ceil(each)).cast("long")

    # An offset of few bits keeps sums exact where the expected number is whole.
    draws = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(k)), F.lit(1 << 16)) / F.lit(float(1 << 16))
             for k in range(OFFSETS)]
    misses = [F.struct(F.abs(F.sum(F.col("size") * copies(u)) - F.first("target")).alias("miss"),
                       F.first(u).alias("offset")) for u in draws]
    offsets = placed.groupBy("source").agg(F.array_min(F.array(*misses))["offset"].alias("offset")).select(
        F.col("source").alias("of_source"), "offset")
    return (placed.join(offsets, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", copies(F.col("offset")))
            .select(*sized.columns, "source_size", "target", "copies"))


def mix_counts(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
               max_repeats: float = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """For each row of `docs` (doc_id, text, source): row, doc_id, source,
    size (words), source_size, target (its source's words in the mix), copies.

    A null source is a source of its own. Null and empty texts have size 0;
    sources of such texts alone have target 0 and give nothing. Repeated rows
    count as separate documents. No rows in, no rows out. The same rows and
    seed give the same mix.
    """
    texts = numbered(lasting(docs.select("doc_id", "source", "text")))
    sized = saved(texts.select("row", "doc_id", "source", n_words(F.col("text")).alias("size")), "mix-sizes")
    return sample_copies(sized, source_targets(sized, weights, max_repeats), seed)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                max_repeats: float = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of `docs`, each as often as the mix takes it.

    See `mix_counts` for nulls, empty texts and repeated rows.
    """
    docs = lasting(docs)
    row = free_name(docs, "mix_row")
    copies = free_name(docs, "mix_copies")
    taken = (mix_counts(docs, weights, max_repeats, seed).where("copies > 0")
             .select(F.col("row").alias(row), F.expr("sequence(1, copies)").alias(copies)))
    return (numbered(docs, row).join(taken, row)
            .withColumn(copies, F.explode(copies)).select(*[docs_column(c) for c in docs.columns]))


def docs_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
