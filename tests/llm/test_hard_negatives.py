"""Hard negatives against brute force, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from shipflow.llm import hard_negatives
from shipflow.llm.vector_search import whole_vectors

SCALE = 256


def vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    rows = [(n, [float(x) for x in (centres[n % 5] + rng.normal(size=6)) * rng.choice([0.1, 1, 3])], int(rng.integers(4))) for n in range(400)]
    rows += [(400 + n, rows[n % 2][1], n % 3) for n in range(60)]  # many equal vectors
    rows += [(500, None, 1), (505, [1.0, None], 1), (510, [float("nan")] * 6, 1), (515, [float("inf")] * 6, 1), (520, [1.0] * 6, None)]
    rows += [(525, [], 1), (530, [0.0] * 6, 1), (535, [2.0, 2.0], 0), rows[5], rows[5]]
    return rows


def brute_force(rows):
    rows = {n: (np.floor(np.array(v) * SCALE), label) for n, v, label in rows if label is not None and v is not None and None not in v and np.isfinite(v).all()}
    wide = {n: (np.pad(v, (0, 6 - len(v))), label) for n, (v, label) in rows.items()}
    found = []
    for a in (n for n in wide if n % 5 == 0):
        scores = sorted((-int(v @ wide[a][0]), n) for n, (v, _) in wide.items() if n != a)
        for positive, p in [(-s, n) for s, n in scores if wide[n][1] == wide[a][1]][:5]:
            fit = [(-s, n) for s, n in scores if wide[n][1] != wide[a][1] and 50 * positive <= -100 * s <= 95 * positive]
            found += [(a, p, rank + 1, n, positive, s) for rank, (s, n) in enumerate(fit[:3])]
    return sorted(found)


@pytest.mark.parametrize(("bucket", "block"), [(16, 30), (4096, 8192)])
def test_equals_brute_force(spark, bucket, block):
    rows = vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    whole = whole_vectors(table, "vec_id", "embedding", SCALE, "label")
    found = hard_negatives.mine(whole, whole.filter("vec_id % 5 = 0"), 5, 3, 50, 95, bucket, block)
    expected = brute_force(rows)
    assert len(expected) > 500
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_ranges_leave_out_no_row_within_reach():
    rng = np.random.default_rng(1)
    unit = rng.normal(size=(3000, 4))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    order = np.argsort(unit, axis=0)
    lists = np.take_along_axis(unit, order, axis=0)
    for direction in unit[:50]:
        near = hard_negatives._near(lists, order, direction, np.argsort(-np.abs(direction))[:3], 0.9)
        reached = np.flatnonzero(unit @ direction >= 0.9)
        assert set(reached) <= set(near) and len(near) < 1500


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<double>, label int")
    assert hard_negatives.mine(empty, empty, 5, 3, 50, 95).collect() == []
