"""The corpus operators over the tables of a folder, as (spark, folder) jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm import quality_model, toxicity
from closingbell.llm.exact_dedup import exact_groups
from closingbell.llm.frames import saved
from closingbell.llm.learning import is_held_out
from closingbell.llm.mixing import mix_counts
from closingbell.llm.near_dedup import near_groups
from closingbell.llm.packing import pack_documents
from closingbell.llm.quality_rules import quality_verdicts
from closingbell.llm.substring_dedup import substring_dedup
from closingbell.llm.suffix_dedup import remove_repeats
from closingbell.llm.token_counts import token_counts
from closingbell.llm.vector_codes import encode_vectors, fit_codebooks
from closingbell.llm.web_archives import convert_arcs, read_warcs
from closingbell.llm.word_runs import collapse_runs
from closingbell.operators.joins import bounded_broadcast
from closingbell.session import fresh_dir
from closingbell.sources.tables import read_table

CONTEXT_TOKENS = 4096


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    counts = mix_counts(read_table(spark, folder, "documents"))
    return counts.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, and whether it is the one to keep."""
    return exact_groups(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = pack_documents(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4096."""
    return token_counts(read_table(spark, folder, "documents")).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates, and whether it is the one to keep."""
    return near_groups(read_table(spark, folder, "documents")).select("doc_id", "keep_id", "group_size", "kept")


def training_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """doc_id and label of the documents that are not held out."""
    labels = read_table(spark, folder, "labels")
    return labels.where(~is_held_out(F.col("doc_id"))).select("doc_id", F.col(column).alias("label"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = read_table(spark, folder, "documents")
    weights = quality_model.fit_quality(docs, training_labels(spark, folder, "quality"))
    return quality_model.quality_scores(docs, weights).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic; it is called so from 0.7 on."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, folder, "toxic"))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in each document, and their joint verdict."""
    return quality_verdicts(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")


def cut_report(cut: DataFrame) -> DataFrame:
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses where passages stay only in the first that has them."""
    return cut_report(substring_dedup(read_table(spark, folder, "documents")))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses where every repeated string of 200 bytes goes."""
    return cut_report(remove_repeats(read_table(spark, folder, "documents")))


def run_report(docs: DataFrame) -> DataFrame:
    """Each text's number of word runs, the run with the most periods (of equal
    ones the first, then the shortest period), and digests of all runs and of
    the text without its repeats."""
    # Equal ratios give equal doubles, and unequal ones differ in texts of less than 2**26 words.
    ranked = F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("periods"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = collapse_runs(docs).withColumn("best", F.array_max(ranked))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable vector's code and error, the error of all vectors with its
    label, and a digest of the codebooks."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors)
    numbers = [] if books is None else books.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
    codes = saved(encode_vectors(vectors, books), "codes")
    totals = saved(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    joined = codes.join(bounded_broadcast(totals), F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def converted_pages(spark: SparkSession, arc_path: str) -> DataFrame:
    """What the WARC archives made from ARC files hold for each page.

    The addresses in the ARC files end with the page's number, as in #page=17. Of
    pages with the same payload the one with the smallest number keeps it.
    """
    def number(url: str) -> Column:
        return F.regexp_extract(url, r"#page=(-?\d+)$", 1).cast("long")

    warc_path = fresh_dir(spark, "warc")
    convert_arcs(spark, arc_path, warc_path, first_by=number("url"))
    found = read_warcs(spark, warc_path)
    digest = F.coalesce(F.sha2("payload", 256), "payload_digest")
    return found.select(number("url").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
                        F.when(F.col("refers_to").isNotNull(), number("refers_to_url")).alias("refers_to"))
