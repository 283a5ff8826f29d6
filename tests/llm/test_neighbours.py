"""Near-duplicate vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from loanrisk.llm.neighbours import Search, near_duplicate_vectors


def plain(vectors: list[list[float | None] | None], threshold: float) -> list[tuple[int, int]]:
    """Links of each vector, and the least place it is linked to, over any way."""
    n = len(vectors)
    sound = [v is not None and None not in v and np.isfinite(v).all() and any(v) for v in vectors]
    linked = np.zeros((n, n), bool)
    for i in range(n):
        for j in range(i):
            if sound[i] and sound[j] and len(vectors[i]) == len(vectors[j]):
                a, b = (np.array(vectors[k], float) / np.abs(vectors[k]).max() for k in (i, j))
                linked[i, j] = linked[j, i] = a @ b / np.sqrt((a @ a) * (b @ b)) >= threshold
    root = np.arange(n)
    for _ in range(n):
        root = np.minimum(root, np.where(linked, root[None], n).min(1))
    return list(zip(linked.sum(1).tolist(), root.tolist()))


@pytest.mark.parametrize("tile", [24, 1024])
def test_links_equal_all_pairs(spark, tile):
    # Made-up vectors: a dense group, a chain, pairs, equal vectors, and rows that can't be linked.
    rng = np.random.default_rng(8)
    centre = rng.normal(size=16)
    dense = [centre + rng.normal(size=16) * 0.12 for _ in range(80)]
    angles = np.arange(40) * 0.4
    chain = [np.concatenate([[np.cos(a), np.sin(a)], np.zeros(14)]) for a in angles[:12]]
    loose = list(rng.normal(size=(250, 16)))
    pairs = [v * 3 + rng.normal(size=16) * 0.1 for v in loose[:20]]
    vectors = [v.tolist() for v in [*loose, *dense, *chain, *pairs, *[loose[30]] * 5]]
    vectors += [None, [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf"), *[1.0] * 15], [1.0, 2.0], [2.0, 4.1], [1e300] * 16, []]
    order = rng.permutation(len(vectors))
    vectors = [vectors[k] for k in order]
    rows = [(k, v, 1, "mine") for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string").repartition(4)
    got = near_duplicate_vectors(table, 0.9, Search(neighbours=6, tile=tile, crowd=16)).orderBy("vec_id").collect()
    want = plain(vectors, 0.9)
    assert [(r.n_links, r.component_id) for r in got] == want
    assert [r.kept for r in got] == [root == k for k, (_, root) in enumerate(want)]


def test_one_link_between_dense_groups(spark):
    # Made-up vectors: three dense groups in a row, each held to the next by a single pair.
    rng = np.random.default_rng(3)

    def at(degrees: float) -> np.ndarray:
        return np.concatenate([[np.cos(np.radians(degrees)), np.sin(np.radians(degrees))], np.zeros(14)])

    groups = [at(d) + np.concatenate([[0, 0], rng.normal(size=14) * 0.005]) for d in (0, 30, 60) for _ in range(20)]
    vectors = [v.tolist() for v in [*groups, *map(at, (2.5, 27.5, 32.5, 57.5)), *rng.normal(size=(100, 16))]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = near_duplicate_vectors(table, 0.9, Search(neighbours=6)).orderBy("vec_id").collect()
    want = plain(vectors, 0.9)
    assert want[60][0] == 21 and want[59][1] == 0
    assert [(r.n_links, r.component_id) for r in got] == want


def test_no_vectors_and_no_links(spark):
    schema = "vec_id long, embedding array<float>"
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    one = near_duplicate_vectors(spark.createDataFrame([(5, [1.0, 0.0]), (None, None)], schema)).collect()
    assert {tuple(r) for r in one} == {(5, 0, 5, True), (None, 0, None, True)}
