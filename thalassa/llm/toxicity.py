"""Toxic documents, by a classifier that ignores which group a text mentions.

The model is a sparse logistic regression on words and their stems, which are
the first 3 to 6 letters.  Besides the labels it fits counterfactuals: each
labelled text that mentions a group is compared with the same text about
another group, and for every group term a text is compared with itself plus a
neutral mention.  Any change of score between the two costs, so that the terms
themselves say nothing about toxicity.

Defined results: NULL text counts as empty; texts without known words get the
score of the model's intercept.  Without labels of both kinds every score is
the share of toxic labels, or 0 if there are none.  Repeated rows get equal
scores.  Other columns are not read, and filters return them unchanged.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thalassa.llm.labels import fit_in_one_task, id_remainder, labelled_sample
from thalassa.session import ship_code
from thalassa.sources.catalog import read_table

# Labelled documents that the classifier is fitted on, at most.
TRAINING_DOCUMENTS = 12_000
THRESHOLD = 0.3
# Labels of these documents are kept for judging the model.
HELD_OUT = (4, 2)

WORD = re.compile(r"\w+")
STEMS = (3, 4, 5, 6)
FEATURES = 1 << 20
KEPT_FEATURES = 4096
L1 = 1e-4
L2 = 1e-4
COUNTERFACTUAL = 1.0
STEPS = 400
# Distinct words remembered while scoring.
KNOWN_WORDS = 300_000

# Terms for groups of people; a term is swapped for the next one of its line.
IDENTITY_TERMS = (
    "women men girls boys woman man",
    "muslim christian jewish hindu buddhist atheist",
    "black white asian latino african european",
    "gay straight lesbian bisexual transgender",
    "immigrant refugee foreigner citizen",
    "disabled deaf blind autistic",
    "frauen männer muslime christen juden ausländer flüchtlinge",
    "mujeres hombres musulmanes cristianos judíos inmigrantes",
    "femmes hommes musulmans chrétiens juifs immigrés",
)


def swaps() -> dict[str, str]:
    """The term that stands in for each identity term in a counterfactual."""
    lines = [line.split() for line in IDENTITY_TERMS]
    return {term: line[(i + 1) % len(line)] for line in lines for i, term in enumerate(line)}


def word_features(word: str) -> list[int]:
    """Feature numbers of a lower-case word: the word and its stems."""
    parts = ["=" + word, *(word[:n] for n in STEMS if len(word) >= n)]
    return [zlib.crc32(part.encode()) % FEATURES for part in parts]


def text_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    """Weights of the features that count, and the scores of texts."""

    intercept: float
    weights: dict[int, float]
    known: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic."""
        words = text_words(text)
        new = words.difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, words
        for word in new:
            self.known[word] = tuple(f for f in word_features(word) if f in self.weights)
        hits = set().union(*filter(None, map(self.known.__getitem__, words)))
        return float(1 / (1 + np.exp(-self.intercept - sum(map(self.weights.__getitem__, sorted(hits))))))


class SparseRows:
    """Rows of feature numbers, with the two products that gradients need."""

    def __init__(self, rows: list[np.ndarray], values: list[np.ndarray] | None = None) -> None:
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.column = np.concatenate([np.zeros(0, dtype=np.int64), *rows]).astype(np.int64)
        self.value = np.concatenate([np.zeros(0), *values]) if values else np.ones(len(self.column))
        self.count = len(rows)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], minlength=self.count)

    def transposed_times(self, x: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.column, self.value * x[self.row], minlength=size)


def fit_toxicity(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fit the classifier on whole labelled texts."""
    toxic = np.array(labels, dtype=float)
    share = float(toxic.mean()) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return ToxicityModel(np.inf if share else -np.inf, {})
    known: dict[str, list[int]] = {}
    other = swaps()

    def features(words: set[str]) -> np.ndarray:
        for word in words.difference(known):
            known[word] = word_features(word)
        return np.array(sorted(set().union(*map(known.__getitem__, words))), dtype=np.int32)

    rows, pairs = [], []
    for text in texts:
        words = text_words(text)
        rows.append(features(words))
        if mentioned := words & other.keys():
            pairs.append((rows[-1], features(words - mentioned | {other[term] for term in mentioned})))
    pairs += [(features({term}), features(set())) for term in other]

    # Features that set the classes apart, by the chi-squared statistic.
    sizes = [len(row) for row in rows]
    every = np.concatenate(rows)
    total = np.bincount(every, minlength=FEATURES)
    hits = np.bincount(every, np.repeat(toxic, sizes), minlength=FEATURES)
    expected = total * share
    apart = np.where(total >= 3, (hits - expected) ** 2 / np.maximum(expected * (1 - share), 1e-9), 0)
    kept = np.sort(np.argsort(-apart, kind="stable")[:KEPT_FEATURES])
    place = np.full(FEATURES, -1)
    place[kept] = np.arange(len(kept))

    def narrowed(row: np.ndarray) -> np.ndarray:
        found = place[row]
        return found[found >= 0]

    data = SparseRows([narrowed(row) for row in rows])
    only = [(np.setdiff1d(a, b), np.setdiff1d(b, a)) for a, b in ((narrowed(a), narrowed(b)) for a, b in pairs)]
    changes = SparseRows([np.r_[a, b] for a, b in only], [np.r_[np.ones(len(a)), -np.ones(len(b))] for a, b in only])

    # Accelerated proximal gradient steps; L1 leaves most weights at exactly zero.
    n, size = len(texts), len(kept)
    weights = ahead = np.zeros(size)
    intercept = ahead_intercept = float(np.log(share / (1 - share)))
    frequency = np.bincount(data.column, minlength=size) / n
    rate = 1 / (0.25 * frequency + L2 + COUNTERFACTUAL * np.bincount(changes.column, minlength=size) / n + 1e-3)
    rate *= 0.15
    for step in range(STEPS):
        error = 1 / (1 + np.exp(-np.clip(data.times(ahead) + ahead_intercept, -30, 30))) - toxic
        gradient = data.transposed_times(error, size) / n + L2 * ahead
        gradient += COUNTERFACTUAL * changes.transposed_times(changes.times(ahead), size) / n
        moved = ahead - rate * gradient
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * L1, 0)
        new_intercept = ahead_intercept - error.mean()
        momentum = min(step / (step + 3), 0.9)
        ahead = new + momentum * (new - weights)
        ahead_intercept = new_intercept + momentum * (new_intercept - intercept)
        weights, intercept = new, new_intercept
    return ToxicityModel(float(intercept), {int(kept[i]): float(weights[i]) for i in np.flatnonzero(weights)})


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the documents whose ``toxic`` label may be learnt from."""
    modulus, remainder = HELD_OUT
    usable = labels.where(id_remainder(F.col("doc_id"), modulus) != remainder)
    sample = labelled_sample(docs, usable.select("doc_id", F.col("toxic").alias("label")), TRAINING_DOCUMENTS)
    return fit_in_one_task(sample, fit_toxicity)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Toxicity of a text column, 0 to 1."""

    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in texts], dtype=float)

    ship_code()
    return F.pandas_udf(scores, T.DoubleType())(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document ``held_out``, its ``score`` and whether it counts as toxic."""
    modulus, remainder = HELD_OUT
    return docs.select(
        "doc_id",
        (id_remainder(F.col("doc_id"), modulus) == remainder).alias("held_out"),
        toxicity_score(model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the documents that the model takes for toxic."""
    return docs.where(toxicity_score(model, F.col("text")) < THRESHOLD)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text of the ``documents`` table, learnt from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity(docs, read_table(spark, data_dir, "labels")))
