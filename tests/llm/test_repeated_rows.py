"""Repeated rows and extreme sizes, in packing and vector search."""

import numpy as np

from martforge.llm.packing import best_fit_decreasing, windows_to_reopen
from martforge.llm.vector_search import nearest_vectors


def test_windows_that_never_fill_are_not_held():
    """Documents a little over half a window: each window has room that no other one can use."""
    held, seen = [], 0
    for _ in range(50):
        sizes = [*held, *[600] * 100]
        packed = best_fit_decreasing(sizes, 1024)
        reopened = windows_to_reopen([sum(sizes[i] for i in w) for w in packed], 1024, 30_000)
        held = [sizes[i] for at in reopened for i in packed[at]]
        assert sum(held) <= 30_000
        seen += sum(len(w) for at, w in enumerate(packed) if at not in reopened)
    assert seen + len(held) == 5000
    assert windows_to_reopen([1024, 1020, 10, 500], 1024, 505) == {2}
    assert windows_to_reopen([1024, 10], 1024, 0) == set()


def test_repeated_and_extreme_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((60, 24))
    vectors[7] *= 1e200
    vectors[8] *= 1e-200
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += rows[3:4] * 6  # made-up repeats of one row
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id in (0, 3, 7)")).collect()
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    for query in (0, 3, 7):
        wanted = [int(i) for i in np.argsort(-(unit @ unit[query])) if i != query][:5]
        got = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [g[1] for g in got] == wanted and np.allclose([g[2] for g in got], (unit @ unit[query])[wanted])
