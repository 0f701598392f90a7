"""Top-k cosine search of profile summary vectors.

Exact search scores every candidate against every query, but never emits the
pairs: each task scores its own slice of candidates against the query block
with NumPy and keeps only its best k per query.  A final ranking per query
sees at most (tasks x k) rows.  Queries travel to the tasks as a broadcast
block whose size is checked; a larger query set is processed in blocks.

Approximate search runs the same way over an index that holds a byte per
component.  It reads a quarter of the data, and only the few candidates that it
picks are looked up and scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thalassa.session import new_output_path, ship_code, use_utc
from thalassa.sources import catalog as cat

RESULT_SCHEMA = "query_id bigint, rank int, vector_id bigint, platform_number string, cycle_number int, score double"
PARTIAL_SCHEMA = "query_id bigint, vector_id bigint, platform_number string, cycle_number int, score double"
# Queries broadcast to the tasks at once; more are handled block by block.
QUERY_BLOCK = 4096
# Candidates that approximate search scores exactly for each one that a query wants.
SPARE = 3


def candidates(vectors: DataFrame) -> DataFrame:
    return vectors.where(F.col("embedding").isNotNull()).select(
        "vector_id", "platform_number", "cycle_number", "embedding")


def _normalize(m: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    norms[norms == 0] = np.nan
    return m / norms


def _partial_topk(query_ids: np.ndarray, query_mat: np.ndarray, ks: np.ndarray):
    qn = _normalize(query_mat.astype(np.float64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kmax = int(ks.max()) if len(ks) else 0
        best: dict[int, list] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            emb = batch.column("embedding")
            dim = len(emb[0].as_py())
            mat = np.asarray(emb.values.to_numpy(zero_copy_only=False), dtype=np.float64).reshape(-1, dim)
            scores = qn @ _normalize(mat).T
            ids = batch.column("vector_id").to_numpy()
            plats = batch.column("platform_number").to_pylist()
            cycles = batch.column("cycle_number").to_pylist()
            for qi in range(len(query_ids)):
                k = int(ks[qi])
                # Vectors without a direction come last.
                row = np.nan_to_num(scores[qi], nan=-np.inf)
                take = min(k, len(row))
                # Highest score first, ties by vector id ascending.
                order = np.lexsort((ids, -row))[:take]
                cur = best.setdefault(qi, [])
                cur.extend((float(row[j]), int(ids[j]), plats[j], cycles[j]) for j in order)
                if len(cur) > 4 * max(kmax, 1):
                    cur.sort(key=lambda t: (-t[0], t[1]))
                    del cur[k:]
        out = {"query_id": [], "vector_id": [], "platform_number": [], "cycle_number": [], "score": []}
        for qi, rows in best.items():
            rows.sort(key=lambda t: (-t[0], t[1]))
            for s, vid, p, c in rows[: int(ks[qi])]:
                out["query_id"].append(int(query_ids[qi]))
                out["vector_id"].append(vid)
                out["platform_number"].append(p)
                out["cycle_number"].append(c)
                out["score"].append(None if s == -np.inf else s)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("query_id", pa.int64()), ("vector_id", pa.int64()), ("platform_number", pa.string()),
            ("cycle_number", pa.int32()), ("score", pa.float64())]))

    return run


def _rank(partials: DataFrame, ks: DataFrame) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vector_id").asc())
    ranked = partials.withColumn("rank", F.row_number().over(w)).join(ks, "query_id")
    return ranked.where(F.col("rank") <= F.col("k")).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vector_id", "platform_number", "cycle_number", "score")


def exact_search(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Exact top-k cosine search for every query row (query_id, k, embedding)."""
    spark = queries.sparkSession
    ship_code()
    cand = candidates(vectors)
    n_queries = queries.count()
    parts = []
    for start in range(0, n_queries, QUERY_BLOCK):
        block = queries.orderBy("query_id").offset(start).limit(QUERY_BLOCK).collect()
        ids = np.array([r["query_id"] for r in block], dtype=np.int64)
        mat = np.array([list(r["embedding"]) for r in block], dtype=np.float64)
        ks = np.array([r["k"] for r in block], dtype=np.int64)
        parts.append(cand.mapInArrow(_partial_topk(ids, mat, ks), PARTIAL_SCHEMA))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    partials = parts[0]
    for p in parts[1:]:
        partials = partials.unionByName(p)
    return _rank(partials, queries.select("query_id", "k"))


def compact_index(vectors: DataFrame, path: str) -> DataFrame:
    """Write the direction of every candidate in a byte per component, and nothing else of it, to ``path``."""
    largest = F.array_max(F.transform("embedding", F.abs))

    def code(x: Column) -> Column:
        return F.coalesce(F.round(F.try_divide(x, F.col("largest")) * 127).try_cast("tinyint"), F.lit(0).cast("tinyint"))

    rows = candidates(vectors).withColumn("largest", largest)
    rows.select("vector_id", F.transform("embedding", code).alias("embedding")).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def approximate_search(queries: DataFrame, vectors: DataFrame, index: DataFrame) -> DataFrame:
    """Top-k search over the :func:`compact_index` of ``vectors``.

    The index picks ``SPARE`` times as many candidates as a query wants, and
    only these are looked up and scored exactly.
    """
    wanted = queries.select("query_id", (F.col("k") * SPARE).alias("k"), "embedding")
    bare = index.select("vector_id", F.lit(None).cast("string").alias("platform_number"),
                        F.lit(None).cast("int").alias("cycle_number"), "embedding")
    picked = exact_search(wanted, bare).select("query_id", "vector_id")
    rows = picked.join(queries.select("query_id", F.col("embedding").alias("q")), "query_id").join(candidates(vectors), "vector_id")
    scored = rows.select("query_id", "vector_id", "platform_number", "cycle_number", _cosine(F.col("q"), F.col("embedding")).alias("score"))
    return _rank(scored, queries.select("query_id", "k"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)


def _cosine(a: Column, b: Column) -> Column:
    return F.try_divide(_dot(a, b), F.sqrt(_dot(a, a)) * F.sqrt(_dot(b, b)))


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return cat.read_table(spark, data_dir, name)


def vector_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top-k cosine search of profile vectors for each query vector."""
    return exact_search(_read(spark, data_dir, "vector_queries"), _read(spark, data_dir, "profile_vectors"))


def vector_search_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top-k search: build a compact index of the vectors and search that."""
    vectors = _read(spark, data_dir, "profile_vectors")
    index = compact_index(vectors, new_output_path(spark, "vector_index"))
    return approximate_search(_read(spark, data_dir, "vector_queries"), vectors, index)
