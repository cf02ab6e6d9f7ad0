"""The corpus operators on small made-up texts, against brute force."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from closingbell.llm import (
    exact_dedup, mixing, near_dedup, packing, quality_model, quality_rules, substring_dedup, suffix_dedup,
    token_counts, toxicity,
)

SCHEMA = "doc_id long, text string, source string, row string, size long"
CHANCE = random.Random(4)
WORDS = ["".join(CHANCE.choices("abcdeéß", k=CHANCE.randint(1, 9))) for _ in range(3000)]


def prose(n):
    return " ".join(CHANCE.choices(WORDS, k=n))


def edited(text, edits, word="edited"):
    words = text.split(" ")
    for i in CHANCE.sample(range(len(words)), edits):
        words[i] = word
    return " ".join(words)


BASE, SHARED = prose(200), prose(60)
TEXTS = [
    BASE, BASE, BASE.upper().replace("É", "é").replace("SS", "ß"), edited(BASE, 6), edited(BASE, 5), None, "", " \n\t", "x", "x",
    f"{prose(80)} {SHARED} {prose(70)}", f"{prose(90)}\n{SHARED}\n{prose(90)}", prose(9000), "ab " * 400, "ab " * 400,
    "日本語 œuf <|endoftext|> don't  stop\n\n", prose(300), prose(4), *[prose(120) for _ in range(12)],
]


@pytest.fixture(scope="module")
def docs(spark):
    # The last two columns are named as the operators name columns of their own.
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "mine", -1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, prose(60), "s1", None, None)], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_empty_tables(none):
    for frame in (mixing.mix_sources(none), exact_dedup.exact_dedup(none), near_dedup.near_dedup(none),
                  packing.pack_documents(none), token_counts.token_counts(none), quality_rules.quality_verdicts(none),
                  substring_dedup.substring_dedup(none), suffix_dedup.remove_repeats(none)):
        assert frame.count() == 0


def test_exact_groups(docs):
    groups = defaultdict(list)
    lower = {c: c + 32 for c in range(65, 91)}
    for doc_id, text in texts_of(docs):
        groups[text.translate(lower)].append(doc_id)
    found = exact_dedup.exact_groups(docs).collect()
    expected = Counter((hashlib.sha256(text.encode()).hexdigest(), max((i for i in ids if i is not None), default=None), len(ids))
                       for text, ids in groups.items() for _ in ids)
    assert Counter((r.text_sha256, r.keep_id, r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.exact_dedup(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_near_copies_fall_into_one_group(docs):
    found = {r.doc_id: r.keep_id for r in near_dedup.near_groups(docs).collect()}
    assert len({found[i] for i in (0, 1, 3, 4)}) == 1
    assert len({found[i] for i in (5, 6, 7)}) == 1 and found[8] == found[9]
    alone = [10, 11, 12, *range(16, len(TEXTS))]
    assert all(found[i] == i for i in alone)


def test_a_large_family_of_edited_copies_stays_together(spark):
    original = prose(250)
    family = [edited(original, 30, f"edited{i}") for i in range(100)]
    family.insert(50, original)
    frame = spark.createDataFrame(list(enumerate(family)), "doc_id long, text string").repartition(1).checkpoint()
    assert {r.group_size for r in near_dedup.near_groups(frame).collect()} == {101}


def test_common_passage_adds_few_pairs_and_hides_no_copy(spark):
    """Different texts with one passage; every tenth has a copy with 15% of its other words edited."""
    def pairs_of(n):
        texts = [f"{prose(90)} {SHARED} {prose(90)}" for _ in range(n)]
        copies = [edited(text, 36, f"changed{i}") for i, text in enumerate(texts[::10])]
        frame = spark.createDataFrame(list(enumerate(texts + copies)), "doc_id long, text string").repartition(2).checkpoint()
        compared = []
        plain = near_dedup.verified_links

        def counted(texts, pairs, similarity):
            compared.append(pairs.count())
            return plain(texts, pairs, similarity)

        near_dedup.verified_links = counted
        try:
            groups = {r.doc_id: r.keep_id for r in near_dedup.near_groups(frame).collect()}
        finally:
            near_dedup.verified_links = plain
        found = sum(groups[n + i] == groups[10 * i] for i in range(len(copies)))
        assert found >= 0.9 * len(copies)
        assert len(set(groups.values())) == len(groups) - found
        return sum(compared)

    few, many = pairs_of(300), pairs_of(600)
    assert many < 2.6 * few


def test_a_common_passage_does_not_bring_all_texts_together(spark, monkeypatch):
    """Half of each text is one passage; only texts 0 and 1 have other words in common."""
    texts = [f"{SHARED} {' '.join(f'own{max(i, 1)}x{k}' for k in range(60))}" for i in range(400)]
    texts[0] = edited(texts[0], 12)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2).checkpoint()
    met = []
    plain = near_dedup.in_blocks

    def counted(marks):
        blocks = plain(marks)
        met.append(sum(r["count"] ** 2 for r in blocks.groupBy("mark", "block").count().collect()))
        return blocks

    monkeypatch.setattr(near_dedup, "in_blocks", counted)
    groups = {r.doc_id: r.keep_id for r in near_dedup.near_groups(frame).collect()}
    assert groups[0] == groups[1] and len(set(groups.values())) == 399
    assert sum(met) < 400


def test_a_repeated_line_adds_few_pairs(spark, monkeypatch):
    """Three quarters of each text are one line, again and again; the rest differs."""
    texts = [f"{prose(65)} {'all rights reserved here. ' * 45}" for _ in range(300)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2).checkpoint()
    compared = []
    plain = near_dedup.verified_links

    def counted(texts, pairs, similarity):
        compared.append(pairs.count())
        return plain(texts, pairs, similarity)

    monkeypatch.setattr(near_dedup, "verified_links", counted)
    assert near_dedup.near_dedup(frame).count() == 300
    assert sum(compared) < 3 * 300


def test_copies_unlike_the_centre_of_their_groups_are_found(spark):
    """Two families of edited copies are linked only by two texts that are no centre."""
    first = prose(200).split()
    middle = [*(f"middle{i}" for i in range(36)), *first[36:]]
    second = [*middle[:164], *(f"second{i}" for i in range(36))]
    last = [*second[:36], *(f"last{i}" for i in range(36)), *second[72:]]
    chain = [" ".join(words) for words in (first, middle, second, last)]
    copies = [edited(text, 4, f"end{i}x{k}") for i, text in enumerate((chain[0], chain[3])) for k in range(15)]
    frame = spark.createDataFrame(list(enumerate(chain + copies)), "doc_id long, text string").repartition(2).checkpoint()
    assert {r.group_size for r in near_dedup.near_groups(frame).collect()} == {34}


def test_copies_that_share_only_a_common_passage_are_found(spark):
    """Most of each text is one form; the copies differ in most of what was filled in."""
    form = prose(150)
    texts = [f"{form} {prose(50)}" for _ in range(150)]
    copies = [f"{form} {edited(text.split(' ', 150)[150], 35, f'changed{i}')}" for i, text in enumerate(texts[:10])]
    frame = spark.createDataFrame(list(enumerate(texts + copies)), "doc_id long, text string").repartition(2).checkpoint()
    groups = {r.doc_id: r.keep_id for r in near_dedup.near_groups(frame).collect()}
    assert all(groups[150 + i] == groups[i] for i in range(10))
    assert len(set(groups.values())) == 150
    assert sorted(r.doc_id for r in near_dedup.near_dedup(frame).collect()) == sorted(set(groups.values()))


def test_texts_at_the_limit_share_a_sketch():
    chance = np.random.default_rng(3)
    texts = chance.integers(1, 2**63, (1000, 250)).astype(np.uint64)
    copies = texts.copy()
    for copy in copies:
        copy[chance.choice(250, 50, replace=False)] = chance.integers(1, 2**63, 50)
    assert all(near_dedup.alike(a, b) for a, b in zip(texts[:50], copies[:50]))
    bounds = np.arange(1001) * 250
    (own, at), (other, there) = (near_dedup.sketches(x.ravel(), bounds) for x in (texts, copies))
    shared = [bool(np.isin(own[at[i]:at[i + 1]], other[there[i]:there[i + 1]]).any()) for i in range(1000)]
    assert np.mean(shared) > 0.98


def test_edit_distance_equals_the_full_table():
    def full(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            corner, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
        return row[-1]

    for _ in range(1500):
        a, b = ([CHANCE.randint(0, 4) for _ in range(CHANCE.randint(0, 18))] for _ in range(2))
        limit = CHANCE.randint(0, 12)
        assert near_dedup.edit_distance(np.array(a, np.uint64), np.array(b, np.uint64), limit) == min(full(a, b), limit + 1)


def test_equal_suffixes_spread_over_ranges_in_order():
    rng = np.random.default_rng(5)
    lead, rest = rng.integers(0, 9, 4000), rng.integers(0, 3, 4000)
    lead[:2000] = rest[:1500] = 1
    order = np.lexsort((rest, lead))
    chosen = order[np.arange(1, 20) * 200]
    dealt = suffix_dedup.range_of((lead[chosen], rest[chosen]), lead, rest, rng.integers(0, 2**63, 4000).astype(np.uint64))
    keys = [sorted(zip(lead[dealt == i].tolist(), rest[dealt == i].tolist())) for i in range(20)]
    assert sum(keys, []) == sorted(zip(lead.tolist(), rest.tolist()))
    assert max(map(len, keys)) < 500


def test_every_repeated_string_goes(docs):
    data = [(i, text.encode()) for i, text in texts_of(docs)]
    seen = Counter(b[i:i + 200] for _, b in data for i in range(len(b) - 199))
    expected = []
    for doc_id, b in data:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                gone[i:i + 200] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected.append((doc_id, len(b), int(gone.sum()), runs, np.frombuffer(b, np.uint8)[~gone].tobytes()))
    found = suffix_dedup.remove_repeats(docs)
    assert Counter((r[0], *r[1:4], bytes(r[4])) for r in found.collect()) == Counter(expected)


def test_a_shared_passage_stays_once(docs):
    kept = {r.doc_id: r for r in substring_dedup.substring_dedup(docs).where("doc_id IN (10, 11, 16)").collect()}
    assert sorted(kept[i].n_removed > 0 for i in (10, 11)) == [False, True] and kept[16].n_removed == 0
    assert sum(SHARED.encode() in bytes(kept[i].kept) for i in (10, 11)) == 1


def test_passages_of_51_words_go_after_any_surroundings():
    chance = random.Random(8)
    words = ["".join(chance.choices("abcdefghij", k=chance.randint(3, 8))) for _ in range(3000)]
    some = lambda n: " ".join(chance.choices(words, k=n))
    for i in range(600):
        passage = some(51)
        first, later = (f"{some(n)} {passage} {some(40)}".encode() for n in (i % 50, 30))
        ends = substring_dedup.least_ends(np.frombuffer(first, np.uint8), np.array([0, len(first)]), substring_dedup.REACH)[0]
        earlier = [substring_dedup.xxhash.xxh3_128_digest(first[a:b]) for a, b in zip([0, *ends], ends)]
        gone = substring_dedup.repeated_chunks(later, {"earlier": earlier})
        assert gone.sum() >= substring_dedup.LEAST_RUN


def test_chunks_do_not_depend_on_neighbouring_texts():
    texts = [(t or "").encode() for t in TEXTS]
    offsets = np.cumsum([0, *map(len, texts)])
    together = substring_dedup.least_ends(np.frombuffer(b"".join(texts), np.uint8), offsets, substring_dedup.REACH)
    assert together == [substring_dedup.least_ends(np.frombuffer(t, np.uint8), np.array([0, len(t)]), substring_dedup.REACH)[0]
                        for t in texts]


def test_mix_comes_near_its_targets(spark):
    rows = [(i, prose(CHANCE.randint(1, 60)), "big" if i % 10 else CHANCE.choice(["a", "b", None])) for i in range(1500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_counts(frame).collect()
    total = sum(r.size for r in found)
    by = defaultdict(list)
    for r in found:
        by[r.source].append(r)
    assert abs(sum(own[0].target for own in by.values()) - total) < 1e-6 * total
    for own in by.values():
        assert own[0].target <= 3 * own[0].source_size + 1e-6 and max(r.copies for r in own) <= 3
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 60
    assert mixing.mix_sources(frame).count() == sum(r.copies for r in found)


def test_pieces_join_to_the_tokenizers_ids(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = defaultdict(list)
    for r in packing.pack_documents(docs.where("doc_id != 3")).collect():
        assert r.length & (r.length - 1) == 0 and r.length <= 1024 and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
    for doc_id, text in texts_of(docs.where("doc_id != 3")):
        ids = np.frombuffer(b"".join(data for _, data in sorted(pieces[doc_id])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_spliced_counts_equal_whole_ones(docs):
    path = token_counts.default_model()
    model, _ = token_counts.load(path)
    for _, text in texts_of(docs) + [(0, "▁" * 300 + " a ▁b" * 90), (0, " " * 900), (0, "é€ x" * 400)]:
        for chunk, overlap in ((300, 1), (700, 40)):
            assert token_counts.count_tokens(text, path, chunk, overlap) == len(model.encode(text))


def test_rule_measures(docs):
    import re

    for r in quality_rules.quality_verdicts(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


@pytest.mark.parametrize("column, fit, score", [
    ("quality", quality_model.fit_quality, quality_model.quality_scores),
    ("toxic", toxicity.fit_toxicity, toxicity.toxicity_scores),
])
def test_held_out_accuracy(spark, data_root, column, fit, score):
    documents, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    labels = labels.select("doc_id", F.col(column).alias("label"))
    held_out = F.col("doc_id") % 3 == 1
    scores = score(documents, fit(documents, labels.where(~held_out)))
    right = scores.join(labels.where(held_out), "doc_id").select(F.avg(((F.col("score") >= 0.5) == (F.col("label") == 1)).cast("int")))
    assert right.first()[0] > 0.95


def test_nothing_to_learn_from(docs, none):
    labels = none.select("doc_id", F.col("size").alias("label"))
    assert quality_model.fit_quality(docs, labels) is None and toxicity.fit_toxicity(docs, labels) is None
    assert {r.score for r in quality_model.quality_scores(docs, None).collect()} == {0.5}
    assert {r.score for r in toxicity.toxicity_scores(docs, None).collect()} == {0.0}
