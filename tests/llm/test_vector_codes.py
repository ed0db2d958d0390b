"""Vector codes against plain Lloyd's rounds over made-up vectors."""

import numpy as np
import pytest

from visitflow.llm import vector_codes


def plain_codes(x, parts, entries, rounds):
    """Codes, errors and codebooks by comparing everything in whole numbers."""
    codes, errors, books = [], 0, []
    for p in np.split(x, parts, axis=1):
        book = p[:entries].copy()
        nearest = lambda: ((p[:, None, :] - book[None]) ** 2).sum(axis=2)
        for _ in range(rounds):
            chosen = nearest().argmin(axis=1)
            for e in set(chosen.tolist()):
                book[e] = p[chosen == e].sum(axis=0) // (chosen == e).sum()
        codes.append(nearest().argmin(axis=1))
        errors = errors + nearest().min(axis=1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in row) for row in np.array(codes).T], errors, books


def made_up(kind):
    rng = np.random.default_rng(3)
    if kind == "spread":
        return rng.normal(size=(700, 8)) * 0.2
    if kind == "groups":
        return np.repeat(rng.normal(size=(40, 10)), 30, axis=0) + rng.normal(size=(1200, 10)) * 0.01
    if kind == "grid":  # many ties
        return rng.integers(-2, 3, size=(500, 8)) / 1024
    return np.repeat(rng.normal(size=(3, 8)), 100, axis=0) * 20_000


@pytest.mark.parametrize("kind", ["spread", "groups", "grid", "large"])
def test_same_as_plain_rounds(spark, kind):
    x = made_up(kind)
    frame = spark.createDataFrame([(i, v.tolist(), i % 3) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    coded, books = vector_codes.compress_vectors(frame.repartition(3), label="label", parts=2, entries=20)
    got = sorted(map(tuple, coded.collect()))
    codes, errors, want = plain_codes(np.floor(x * 1024).astype(np.int64), 2, 20, 4)
    assert [(r[0], r[2], r[3]) for r in got] == [(i, c, e) for i, (c, e) in enumerate(zip(codes, errors.tolist()))]
    assert all((a == b).all() for a, b in zip(books, want))
    assert {r[1] for r in got} == {"0", "1", "2"}
    decoded = vector_codes.decode(got[5][2], books)
    assert ((decoded - np.floor(x[5] * 1024)) ** 2).sum() == got[5][3]


def test_odd_rows(spark):
    rows = [
        (1, None), (2, [None] * 4), (3, [float("nan")] * 4), (4, [float("inf"), 0.0, 0.0, 0.0]), (5, []), (6, [0.0] * 4), (6, [0.0] * 4),
        (None, [1.0, 2.0, 3.0]), (7, [-0.0001, 0.5, 0.25, 1.0, 7.0]), (2**60 + 1, [1e300, 0.0, 0.0, 0.0]),
    ]
    frame = spark.createDataFrame([(*r, 0, "x") for r in rows], "vec_id long, embedding array<double>, code int, label string")
    coded, books = vector_codes.compress_vectors(frame)
    assert sorted((r.vec_id or 0, r.error) for r in coded.collect()) == [(0, 0), (5, 0), (6, 0), (6, 0), (7, 0), (2**60 + 1, 0)]
    assert [b.shape for b in books] == [(6, 2)] * 4
    empty, _ = vector_codes.compress_vectors(frame.limit(0))
    assert empty.count() == 0 and empty.columns == ["vec_id", "label", "code", "error"]
