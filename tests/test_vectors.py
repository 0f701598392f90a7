"""Vector search: exact against brute force, approximate against exact."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq

from thalassa.plans import vectors


def test_exact_matches_brute_force(spark, sf001):
    got = vectors.vector_search_job(spark, sf001).collect()
    cand = pq.read_table(f"{sf001}/profile_vectors.parquet").to_pylist()
    cand = [c for c in cand if c["embedding"] is not None]
    mat = np.array([c["embedding"] for c in cand], dtype=np.float64)
    mat /= np.linalg.norm(mat, axis=1, keepdims=True)
    ids = np.array([c["vector_id"] for c in cand])
    for q in pq.read_table(f"{sf001}/vector_queries.parquet").to_pylist():
        v = np.array(q["embedding"], dtype=np.float64)
        s = mat @ (v / np.linalg.norm(v))
        order = np.lexsort((ids, -s))[: q["k"]]
        mine = sorted((r for r in got if r["query_id"] == q["query_id"]), key=lambda r: r["rank"])
        assert [r["vector_id"] for r in mine] == [int(ids[i]) for i in order]
        assert np.allclose([r["score"] for r in mine], s[order], atol=1e-9)


def test_approximate_recall(spark, sf001):
    exact = vectors.vector_search_job(spark, sf001).collect()
    approx = vectors.vector_search_approx_job(spark, sf001).collect()
    want, got = {}, {}
    for r in exact:
        want.setdefault(r["query_id"], set()).add(r["vector_id"])
    for r in approx:
        got.setdefault(r["query_id"], set()).add(r["vector_id"])
    recall = np.mean([len(want[q] & got.get(q, set())) / len(want[q]) for q in want])
    assert recall >= 0.9
    assert len(approx) == len(exact)


def test_approximate_search_of_odd_vectors(spark, tmp_path):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [500.0, 1.0]), (5, [-1.0, 0.0]), (6, [1e-30, 1e-30])]
    table = spark.createDataFrame([(i, str(i), i, v) for i, v in rows],
                                  "vector_id bigint, platform_number string, cycle_number int, embedding array<float>")
    queries = spark.createDataFrame([(7, 3, [1.0, 0.0]), (8, 99, [0.0, 2.0])], "query_id bigint, k int, embedding array<float>")
    index = vectors.compact_index(table, str(tmp_path / "index"))
    got = {}
    for row in sorted(vectors.approximate_search(queries, table, index).collect()):
        got.setdefault(row["query_id"], []).append((row["vector_id"], row["platform_number"]))
    assert got[7] == [(1, "1"), (4, "4"), (6, "6")]
    # Fewer candidates than wanted gives them all, those without a direction last.
    assert [v for v, _ in got[8]] == [6, 4, 1, 5, 2]
