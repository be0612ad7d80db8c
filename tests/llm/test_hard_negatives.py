"""Hard negatives against a comparison of every anchor with all rows."""

from __future__ import annotations

from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from cuvee.llm import negatives


def made_up_vectors(clusters: int) -> list[tuple]:
    """Vectors around a few directions or in all, with copies, ties, zeros, odd lengths and unusable rows."""
    chance = np.random.default_rng(clusters)
    centres = chance.normal(size=(clusters, 8))
    rows = [(i, [float(x) for x in np.float32(centres[i % clusters] + chance.normal(size=8) * 0.2)], int(chance.integers(0, 3))) for i in range(700)]
    rows += [(1000 + i, [0.5] * 8, i % 2) for i in range(90)] + [(1200, [0.0] * 8, 1), (1210, [], 2), (1220, [3.0, 1.0], 0), (1230, [0.5] * 12, 0)]
    rows += [(1300, None, 1), (1310, [1.0] * 8, None), (1320, [nan] * 8, 1), (1330, [1.0, None], 1), (1340, [inf] * 8, 1), (20, [9.0] * 8, 9), (None, [1.0], 1)]
    return rows


@pytest.mark.parametrize(("clusters", "unit"), [(4, 150), (700, negatives.UNIT_ROWS)])
def test_negatives_match_a_full_comparison(spark, monkeypatch, clusters, unit):
    monkeypatch.setattr(negatives, "UNIT_ROWS", unit)
    rows, vectors, labels = made_up_vectors(clusters), {}, {}
    for i, vector, label in sorted((r for r in rows if None not in r and all(x is not None and isfinite(x) for x in r[1])), key=lambda r: (r[0], r[2])):
        if i not in vectors:
            vectors[i], labels[i] = [floor(256 * x) for x in vector], label
    want = []
    for a in (i for i in vectors if i % 10 == 0):
        scores = sorted((-sum(x * y for x, y in zip(vectors[a], v)), i) for i, v in vectors.items() if i != a)
        for p, positive in [x for x in scores if labels[x[1]] == labels[a]][:5]:
            inside = [(s, i) for s, i in scores if labels[i] != labels[a] and -80 * p <= -100 * s <= -100 * p]
            want += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(inside[:5], 1)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, label int, rank int, score int")
    got = negatives.hard_negatives(table, "vec_id % 10 = 0").collect()
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 500
    assert negatives.hard_negatives(table.limit(0), "true").count() == 0


def test_searches_skip_balls_outside_their_window():
    chance = np.random.default_rng(1)
    vectors = np.floor(256 * np.repeat(np.eye(20), 100, axis=0) + chance.normal(size=(2000, 20)))
    tree = negatives.CoverTree(vectors, np.arange(2000), np.zeros(2000))
    bounds, items = tree.leaves(vectors[:1], np.array([50_000.0]), np.array([np.inf]))
    assert sorted(np.concatenate(items)) == list(range(2000))
    assert sum(len(own) for bound, own in zip(bounds[0], items) if bound > -np.inf) == 100
