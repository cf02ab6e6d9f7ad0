"""Runs of repeated words against a plain search, and odd rows."""

import re

import numpy as np
import pytest

from closingbell.llm.word_runs import WaveletMatrix, collapse_runs


def plain_runs(words):
    """All runs, by trying each period and each start."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(6, 4 * q):
                block = words[i:i + length]
                if not any(block[p:] == block[:-p] for p in range(1, q)):
                    found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(words):
    gone = {i for s, length, q in plain_runs(words) for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = np.random.default_rng(5)
    texts = ["", " \t\n", None, "one", "a a a a a", "a a a a a a", "x" + " a b" * 4, "a\x0bA a a é  é é é é é"]
    for n in (7, 20, 60, 200):
        for letters in (1, 2, 3, 9):
            for _ in range(12):
                words = rng.integers(0, letters, n).astype(str).tolist()
                at, period = int(rng.integers(0, n)), int(rng.integers(1, max(2, n // 3)))
                if rng.random() < 0.7:  # a repeating end
                    words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
                texts.append(" ".join(words))
    texts.append(" ".join(["same"] * 5000))
    return texts


def test_runs_equal_plain_search(spark):
    texts = made_up_texts()
    rows = [(i, t, "other", i) for i, t in enumerate(texts)] + [(3, "a a a a a a", "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int").repartition(3)
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows)
    expected = {}
    for i, t, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = [(0, 5000, 1)] if len(words) == 5000 else plain_runs(words)
        text = "same" if len(words) == 5000 else plain_collapse(words)
        expected.setdefault(i, []).append((runs, text))
    for row in got:
        assert ([tuple(r) for r in row.runs], row.collapsed) in expected[row.doc_id]


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []


@pytest.mark.parametrize("n", [1, 2, 37])
def test_wavelet_matrix(n):
    rng = np.random.default_rng(n)
    values = rng.permutation(n)
    matrix = WaveletMatrix(values)
    for _ in range(50):
        low, high = sorted(rng.integers(0, n + 1, 2))
        limit = rng.choice(values)
        part = np.sort(values[low:high])
        one = lambda x: np.array([x])
        assert matrix.count_below(one(low), one(high), one(limit))[0] == (part < limit).sum()
        for k, value in enumerate(part):
            assert matrix.smallest(one(low), one(high), one(k))[0] == value
