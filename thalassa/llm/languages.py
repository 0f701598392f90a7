"""Language identification by nearest centroid.

A text becomes a vector of its letter trigrams, weighted by TF-IDF and
normalised.  Each language has several centroids, found by spherical k-means,
since texts in one language differ by kind.  The language of the centroid with
the greatest cosine wins.  Its answer is ``rejected`` if the text is farther from
it than nearly all texts that the language was learnt from.

The document frequencies count every text that may be learnt from.  The
centroids are fitted on a bounded sample per language, each language in a task
of its own.

Defined results: NULL text and text without letters get ``und``, score 0 and are
rejected; a text rejected by distance keeps its nearest language.  Ties go to the language first in
alphabetical order.  Repeated rows get equal results.  Other columns are not
read.  With nothing to learn from, every text is ``und`` and rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thalassa.llm.labels import id_remainder
from thalassa.session import ship_code
from thalassa.sources.catalog import read_table

UNKNOWN = "und"
# Labels of these documents are kept for judging the model.
HELD_OUT = (3, 1)
# Texts per language that its centroids are fitted on, about.
TRAINING_TEXTS = 1_500
CENTROIDS = 4
ROUNDS = 12
# Share of a language's own texts that may lie beyond its distance limit.
BEYOND_LIMIT = 0.005

DIMENSIONS = 1 << 13
# Texts scored at once, and bytes of a text counted at once.
BLOCK_TEXTS = 256
BLOCK_BYTES = 1 << 20

# ASCII other than letters separates words; bytes beyond ASCII count as letters.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each trigram slot occurs in a whole text; zero without letters."""
    counts = np.zeros(DIMENSIONS, dtype=np.float32)
    if not text or not any(map(str.isalpha, text)):
        return counts
    data = np.frombuffer(b" " + text.lower().encode().translate(LETTERS_ONLY) + b" ", dtype=np.uint8)
    for at in range(0, len(data) - 2, BLOCK_BYTES):
        part = data[at : at + BLOCK_BYTES + 2].astype(np.uint32)
        slots = ((part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)) >> np.uint32(19)
        counts += np.bincount(slots, minlength=DIMENSIONS)
    return counts


def text_vectors(texts: list[str | None], idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF vectors, with term frequencies on a log scale."""
    vectors = np.log1p(np.stack([trigram_counts(text) for text in texts])) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, most: int = CENTROIDS, rounds: int = ROUNDS) -> np.ndarray:
    """Up to ``most`` unit centroids of unit vectors by spherical k-means."""
    centroids = vectors[:1]
    while len(centroids) < min(most, len(vectors)):  # start far apart
        nearest = (vectors @ centroids.T).max(axis=1)
        centroids = np.concatenate([centroids, vectors[[nearest.argmin()]]])
    for _ in range(rounds):
        member = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[member == k].sum(axis=0) for k in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centroids)
    return centroids.astype(np.float32)


@dataclass
class LanguageModel:
    """Centroids of all languages; row ``i`` of ``centroids`` belongs to ``languages[i]``,
    whose texts have at least the cosine ``limits[i]`` to their nearest centroid."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language and cosine similarity of each text, and whether it is rejected."""
        names: list[str] = []
        scores: list[np.ndarray] = [np.zeros(0)]
        rejected: list[np.ndarray] = [np.zeros(0, dtype=bool)]
        for at in range(0, len(texts) if self.languages else 0, BLOCK_TEXTS):
            vectors = text_vectors(texts[at : at + BLOCK_TEXTS], self.idf)
            similarity = vectors @ self.centroids.T
            nearest, best = similarity.argmax(axis=1), similarity.max(axis=1)
            unknown = ~vectors.any(axis=1)
            names += [UNKNOWN if u else self.languages[k] for u, k in zip(unknown, nearest)]
            scores.append(np.clip(best, 0, 1))
            rejected.append(unknown | (best < self.limits[nearest]))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
        return names, np.concatenate(scores), np.concatenate(rejected)


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts and how many of them have each trigram slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(DIMENSIONS, dtype=np.int64)
        texts = 0
        for batch in batches:
            texts += batch.num_rows
            for text in batch.column(0):
                found += trigram_counts(text.as_py()) > 0
        slots = np.r_[-1, np.flatnonzero(found)]
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(np.r_[texts, found[slots[1:]]])], ["slot", "n"])

    ship_code()
    rows = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(DIMENSIONS + 1)
    for slot, n in rows:
        frequency[slot] = n  # slot -1 is the last place: the number of texts
    return int(frequency[-1]), frequency[:-1]


def train_languages(docs: DataFrame) -> LanguageModel:
    """Learn from the texts of ``docs`` (``doc_id, text, lang``) whose language is known."""
    known = docs.select("doc_id", "text", "lang").where("lang is not null")
    total, frequency = document_frequencies(known)
    idf = (np.log((1 + total) / (1 + frequency)) + 1).astype(np.float32)
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    shares = {lang: min(1.0, TRAINING_TEXTS / size) for lang, size in sizes.items()}

    def fit(texts: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values("doc_id")
        vectors = np.concatenate(
            [text_vectors(texts["text"].iloc[i : i + BLOCK_TEXTS].tolist(), idf) for i in range(0, len(texts), BLOCK_TEXTS)]
        )
        vectors = vectors[vectors.any(axis=1)]
        rows = cluster(vectors) if len(vectors) else vectors
        limit = float(np.quantile((vectors @ rows.T).max(axis=1), BEYOND_LIMIT)) if len(vectors) else 0.0
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": [row.tobytes() for row in rows], "limit": limit})

    ship_code()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")] if shares else F.lit(0.0)
    fitted = known.where(place < share).groupBy("lang").applyInPandas(fit, "lang string, centroid binary, limit double").collect()
    fitted = sorted((row["lang"], bytes(row["centroid"]), row["limit"]) for row in fitted)
    centroids = [np.frombuffer(centroid, dtype=np.float32) for _, centroid, _ in fitted]
    matrix = np.stack(centroids) if centroids else np.zeros((0, DIMENSIONS), dtype=np.float32)
    return LanguageModel(idf, [lang for lang, _, _ in fitted], matrix, np.array([limit for _, _, limit in fitted]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document ``held_out``, ``lang_pred``, the cosine ``score`` behind it and ``rejected``."""
    modulus, remainder = HELD_OUT

    def identify(texts: pd.Series) -> pd.DataFrame:
        names, scores, rejected = model.identify(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores.astype(float), "rejected": rejected})

    ship_code()
    found = F.pandas_udf(identify, "lang_pred string, score double, rejected boolean")(F.col("text"))
    held_out = (id_remainder(F.col("doc_id"), modulus) == remainder).alias("held_out")
    return docs.select("doc_id", held_out, found.alias("found")).select("doc_id", "held_out", "found.*")


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text of the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    modulus, remainder = HELD_OUT
    return identify_languages(docs, train_languages(docs.where(id_remainder(F.col("doc_id"), modulus) != remainder)))
