"""Vector codes against a plain computation, and odd rows."""

import math

import numpy as np
import pytest

from closingbell.llm.vector_codes import encode_vectors, fit_codebooks


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by loops over whole numbers."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(parts)]
    books = [list(b) for b in zip(*[cut(v) for _, v in sorted(kept)[:entries]], strict=True)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v in kept:
                groups.setdefault(nearest(cut(v)[p], book)[1], []).append(cut(v)[p])
            books[p] = [[sum(x) // len(x) for x in zip(*groups[j], strict=True)] if j in groups else e
                        for j, e in enumerate(book)]
    found = {}
    for i, v in kept:
        near = [nearest(part, book) for part, book in zip(cut(v), books, strict=True)]
        found.setdefault(i, []).append(("".join(f"{j:02x}" for _, j in near), sum(d for d, _ in near)))
    return found, books


@pytest.mark.parametrize("entries", [3, 40])
def test_codes_equal_plain_computation(spark, entries):
    rng = np.random.default_rng(entries)
    rows = [(int(i), [round(float(x), 3) for x in rng.normal(0, 0.2, 8)]) for i in rng.permutation(150)]
    rows += [(200, None), (201, [0.1] * 7 + [None]), (202, [float("nan")] * 8), (203, [float("inf")] + [0.0] * 7)]
    rows += [rows[0], (7, [0.5] * 8), (204, [-0.0001] * 8)]
    table = [(i, v, "mine", i % 3) for i, v in rows]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>, Code string, label int").repartition(4)
    books = fit_codebooks(vectors, entries=entries)
    expected, expected_books = plain_codes(rows, 4, entries, 4)
    assert books.tolist() == expected_books
    coded = encode_vectors(vectors, books)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    got = {}
    for row in coded.collect():
        got.setdefault(row.vec_id, []).append((row.code, row.error))
    assert {i: sorted(x) for i, x in got.items()} == {i: sorted(x) for i, x in expected.items()}


def test_no_usable_vector(spark):
    vectors = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert fit_codebooks(vectors) is None
    assert encode_vectors(vectors, None).collect() == []


def test_lengths_must_agree(spark):
    vectors = spark.createDataFrame([(1, [1.0] * 4), (2, [1.0] * 8)], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="of one length"):
        fit_codebooks(vectors)
