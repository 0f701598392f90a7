"""Hard negatives against a full sort of all rows for every anchor."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from thalassa.llm import hard_negatives as hn


def expected(rows, every, positives=5, negatives=3):
    whole = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and None not in vector and np.isfinite(vector).all():
            whole[i] = (label, [int(np.floor(256 * x)) for x in vector])
    out = []
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scored = [(-sum(a * b for a, b in zip(vector, v)), i, own) for i, (own, v) in whole.items()]
        ranked = [(-s, i, own) for s, i, own in sorted(scored)]
        for high, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:positives]:
            inside = [r for r in ranked if r[2] != label and 50 * high <= 100 * r[0] <= 95 * high][:negatives]
            out += [(anchor, positive, k, i, high, s) for k, (s, i, _) in enumerate(inside, start=1)]
    return sorted(out)


@pytest.mark.parametrize("seed, digits", [(1, 3), (2, 1)])  # one digit makes many ties
def test_against_a_full_sort(spark, monkeypatch, seed, digits):
    rng = np.random.default_rng(seed)
    rows = [(i, int(rng.integers(4)), (rng.normal(size=3) + 0.3).round(digits).tolist()) for i in range(300)]
    rows += [(300, None, [1.0] * 3), (301, 1, None), (302, 1, [1.0, None, 1.0]), (303, 2, [float("nan")] * 3),
             (None, 1, [1.0] * 3), (310, 3, [0.0] * 3), (315, 1, [0.4, 0.9])]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, score int")
    got = hn.hard_negatives(table.repartition(5), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, 5)
    assert hn.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).collect() == []


def test_slots_answer_overlapping_windows():
    """The best rows of a slot and all lower ones are the best below its limit."""
    rng = np.random.default_rng(3)
    scores, ids = rng.integers(0, 50, size=400), np.arange(400)
    top = hn.best(scores, ids, 3)
    assert [(scores[k], ids[k]) for k in top] == sorted(zip(scores, ids), key=lambda x: (-x[0], x[1]))[:3]
    assert hn.best(scores[:2], ids[:2], 3).size == 2
