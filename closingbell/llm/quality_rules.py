"""Quality rules combined by weak supervision.

Each rule looks at one measure of a text and votes that the text is bad, that
it is good, or abstains. No rule decides alone: expectation-maximisation over
the votes of all documents estimates how often each rule votes which way on
good and on bad texts, and a text is kept by its probability of being good.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.llm.frames import saved

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
LEAST_WORDS = 50
MAX_REPEATED = 50  # percent of the words

# Rules by name: the part and the whole of a share, the value up to which
# a text is good and that from which it is bad. Between them a rule abstains.
RULES: dict[str, tuple[str, str, float, float]] = {
    "symbols": ("n_symbols", "n_words", 0.05, 0.2),
    "symbol_share": ("n_symbols", "word_chars", 0.01, 0.05),
    "other_characters": ("word_chars - n_letters", "word_chars", 0.06, 0.1),
    "capitals": ("n_capitals", "word_chars", 0.1, 0.3),
    "exclamations": ("n_exclamations", "n_words", 0.05, 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.1, 0.4),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.1, 0.4),
    "sentences": ("n_words", "1 + n_stops", 60, 150),
}
STEPS = 25
# What EM starts from: the share of good texts, and how often a rule votes
# bad, abstains or votes good on a good and on a bad text.
GOOD_SHARE = 0.8
ON_GOOD, ON_BAD = (0.02, 0.08, 0.9), (0.4, 0.1, 0.5)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of three that the text has more than once.

    Runs are compared by a 64-bit hash. They are sorted only where some are
    equal, which few texts need.
    """
    def covered(runs: Column) -> Column:
        numbered = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("i"))))

        def places(runs: Column) -> Column:
            repeated = F.filter(runs, lambda x, i: (x["run"] == F.get(runs, i - 1)["run"])
                                | (x["run"] == F.get(runs, i + 1)["run"]))
            return F.sort_array(F.transform(repeated, lambda x: x["i"]))

        # A run adds its three words, less those that the run before it covers.
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(let(numbered, places), start, lambda sum_, i: F.struct(
            i.alias("last"), (sum_["n"] + F.least(F.lit(3), i - sum_["last"])).alias("n")))["n"]

    runs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                       lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    return let(runs, lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(covered(runs)))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of each row of `docs` (doc_id, text), null as empty; all are long.

    n_words; word_chars, the characters in words; n_symbols; n_dup_lines,
    lines with a word that equal an earlier one; n_repeat_words, the words in
    runs of three found twice or more; and what else the rules look at.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    read = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text")).select(
        "*", F.array_remove(F.split("text", SPACES), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), repeated_words),
        "n_lines": F.size("lines"),
        "n_letters": F.length(F.regexp_replace("text", r"[\x00-@\[-`{-\x7f]+", "")),
        "n_capitals": F.regexp_count("text", F.lit("[A-Z]")),
        "n_exclamations": F.regexp_count("text", F.lit("!")),
        "n_stops": F.regexp_count("text", F.lit(r"[.?!](\s|$)")),
    }
    return read.select("row", "doc_id", *[n.cast("long").alias(name) for name, n in counts.items()])


def vote(part: str, whole: str, good: float, bad: float) -> Column:
    """0 for bad, 1 to abstain, 2 for good; a text without words gets abstentions."""
    value = F.try_divide(F.expr(part), F.expr(whole))
    return F.when(value >= bad, 0).when(value <= good, 2).otherwise(1)


def chance_of_good(share: float, rates: dict[str, tuple[tuple[float, ...], tuple[float, ...]]]) -> Column:
    """The probability that a text with the votes in the columns is good."""
    odds = F.lit(math.log(share / (1 - share)))
    for rule, (on_good, on_bad) in rates.items():
        steps = [math.log(g / b) for g, b in zip(on_good, on_bad, strict=True)]
        odds += F.element_at(F.array(*map(F.lit, steps)), F.col(rule) + 1)
    return 1 / (1 + F.exp(-odds))


def estimate(votes: DataFrame) -> tuple[float, dict[str, tuple[tuple[float, ...], tuple[float, ...]]]]:
    """Share of good texts and each rule's rates on good and on bad texts.

    `votes` has a column for each rule. It is first reduced to the different
    sets of votes, 3 to the power of the number of rules at most, so that the
    steps don't depend on the number of documents.
    """
    share, rates = GOOD_SHARE, {rule: (ON_GOOD, ON_BAD) for rule in RULES}
    patterns = saved(votes.groupBy(*RULES).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    for _ in range(STEPS):
        weighed = patterns.withColumn("good", F.col("n") * chance_of_good(share, rates))
        sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
        for rule in RULES:
            for v in range(3):
                cast = F.col(rule) == v
                sums += [F.sum(F.when(cast, F.col("good"))).alias(f"{rule}_{v}_good"),
                         F.sum(F.when(cast, F.col("n") - F.col("good"))).alias(f"{rule}_{v}_bad")]
        found = weighed.agg(*sums).first()
        if not found.n:
            break
        # A few texts' worth of the starting rates keeps all rates above zero.
        prior = 2 + 0.01 * found.n
        good, bad = found.good, found.n - found.good
        before, share = share, (good + prior * GOOD_SHARE) / (found.n + prior)
        rates = {rule: (
            tuple(((found[f"{rule}_{v}_good"] or 0) + prior * ON_GOOD[v]) / (good + prior) for v in range(3)),
            tuple(((found[f"{rule}_{v}_bad"] or 0) + prior * ON_BAD[v]) / (bad + prior) for v in range(3)),
        ) for rule in RULES}
        if abs(share - before) < 1e-5:
            break
    return share, rates


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The measures of each row of `docs` (doc_id, text) and what follows:
    base_failed, quality (the probability that the text is good) and kept.

    Texts of under 50 words, or with more than half of their words in repeated
    runs, fail at the base and are never kept; so are null and empty texts.
    Repeated rows and null doc_ids get a row each.
    """
    measures = saved(text_measures(docs), "text-measures")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    votes = measures.select("*", failed.alias("base_failed"), *[vote(*rule).alias(name) for name, rule in RULES.items()])
    share, rates = estimate(votes.where("NOT base_failed"))
    judged = votes.withColumn("quality", chance_of_good(share, rates))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
