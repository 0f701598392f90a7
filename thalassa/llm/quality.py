"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages, of which only the bag has a label.  Every
passage of the whole text is encoded by a small network from the kinds of
characters in it, how they follow each other and how much it repeats itself.
Gated attention learns from the document labels how much each passage counts,
and the weighted sum of the encoded passages is scored.

Defined results: NULL text counts as empty, and an empty text is one empty
passage.  Without labels of both kinds every score is the share of good
labels, or 1 if there are none, so nothing is dropped.  Repeated rows get equal
scores.  Other columns are not read, and filters return them unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thalassa.llm.labels import fit_in_one_task, id_remainder, labelled_sample
from thalassa.session import ship_code
from thalassa.sources.catalog import read_table

# Labelled documents that the network is fitted on, at most.
TRAINING_DOCUMENTS = 8_000
THRESHOLD = 0.3
# Labels of these documents are kept for judging the model.
HELD_OUT = (5, 0)

PASSAGE_BYTES = 512
# Passages encoded at once.
BLOCK_PASSAGES = 4096
GRAM_SLOTS = 1024

ENCODED = 24
ATTENTION = 12
EPOCHS = 30
BATCH = 256
RATE = 0.01
DECAY = 1e-4

# Kinds of bytes: 0 space, 1 line end, 2 lower case, 3 capital, 4 digit,
# 5 beyond ASCII, 6 control, then every ASCII mark on its own.
COARSE = 8


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, 6, dtype=np.int64)
    kinds[[32, 9]], kinds[10] = 0, 1
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[128:] = 2, 3, 4, 5
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    kinds[marks] = np.arange(7, 7 + len(marks))
    return kinds


KINDS = _byte_kinds()
N_KINDS = int(KINDS.max()) + 1
N_FEATURES = N_KINDS + COARSE * COARSE + 1


def passage_features(data: np.ndarray) -> np.ndarray:
    """Features of consecutive passages of one text, given as its UTF-8 bytes."""
    count = max(1, -(-len(data) // PASSAGE_BYTES))
    out = np.zeros((count, N_FEATURES), dtype=np.float32)
    for first in range(0, count, BLOCK_PASSAGES):
        block = data[first * PASSAGE_BYTES : (first + BLOCK_PASSAGES) * PASSAGE_BYTES]
        if not len(block):
            break
        n = -(-len(block) // PASSAGE_BYTES)
        passage = np.arange(len(block)) // PASSAGE_BYTES
        sizes = np.bincount(passage, minlength=n)[:, None]
        kinds = KINDS[block]
        coarse = np.minimum(kinds, COARSE - 1)
        rows = out[first : first + n]
        single = np.bincount(passage * N_KINDS + kinds, minlength=n * N_KINDS).reshape(n, -1)
        double = np.bincount(
            passage[1:] * COARSE**2 + coarse[:-1] * COARSE + coarse[1:], minlength=n * COARSE**2
        ).reshape(n, -1)
        rows[:, :N_KINDS] = np.sqrt(single / sizes)
        rows[:, N_KINDS:-1] = np.sqrt(double / sizes)
        wide = block.astype(np.uint32)
        grams = ((wide[:-3] * 31 + wide[1:-2]) * 31 + wide[2:-1]) * 31 + wide[3:] if len(wide) > 3 else wide[:0]
        seen = np.zeros(n * GRAM_SLOTS, dtype=bool)
        seen[passage[: len(grams)] * GRAM_SLOTS + grams % GRAM_SLOTS] = True
        rows[:, -1] = seen.reshape(n, -1).sum(axis=1) / sizes[:, 0]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageNetwork:
    """Passage encoder, gated attention and document score."""

    def __init__(self, constant: float | None = None) -> None:
        self.constant = constant
        random = np.random.default_rng(7)
        shapes = {
            "encode": (N_FEATURES, ENCODED), "encode_bias": (ENCODED,),
            "attend": (ENCODED, ATTENTION), "gate": (ENCODED, ATTENTION), "weigh": (ATTENTION,),
            "score": (ENCODED,), "score_bias": (1,),
        }
        self.weights = {
            name: random.normal(0, 1 / np.sqrt(shape[0]), shape) * (not name.endswith("bias"))
            for name, shape in shapes.items()
        }
        self.mean, self.spread = np.zeros(N_FEATURES), np.ones(N_FEATURES)

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for bags of passages; ``starts`` is the first row of each bag."""
        w = self.weights
        x = (passages - self.mean) / self.spread
        bag = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(x)]))
        encoded = np.tanh(x @ w["encode"] + w["encode_bias"])
        attend, gate = np.tanh(encoded @ w["attend"]), _sigmoid(encoded @ w["gate"])
        energy = (attend * gate) @ w["weigh"]
        energy = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
        share = energy / np.add.reduceat(energy, starts)[bag]
        pooled = np.add.reduceat(encoded * share[:, None], starts)
        score = _sigmoid(pooled @ w["score"] + w["score_bias"])
        return dict(x=x, bag=bag, encoded=encoded, attend=attend, gate=gate, share=share, pooled=pooled, score=score)

    def gradients(self, layers: dict[str, np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        w, encoded, attend, gate, share, bag = self.weights, *(layers[k] for k in ("encoded", "attend", "gate", "share", "bag"))
        error = (layers["score"] - labels) / len(labels)
        to_pooled = (error[:, None] * w["score"])[bag]
        # A passage's pull on the score, relative to the mean pull in its bag.
        pull = (to_pooled * encoded).sum(axis=1)
        to_energy = share * (pull - np.bincount(bag, share * pull)[bag])
        to_attend = to_energy[:, None] * w["weigh"] * gate * (1 - attend**2)
        to_gate = to_energy[:, None] * w["weigh"] * attend * gate * (1 - gate)
        to_encoded = to_pooled * share[:, None] + to_attend @ w["attend"].T + to_gate @ w["gate"].T
        to_encoded = to_encoded * (1 - encoded**2)
        return {
            "encode": layers["x"].T @ to_encoded, "encode_bias": to_encoded.sum(axis=0),
            "attend": encoded.T @ to_attend, "gate": encoded.T @ to_gate, "weigh": (attend * gate).T @ to_energy,
            "score": layers["pooled"].T @ error, "score_bias": error.sum(keepdims=True),
        }

    def scores(self, texts: Iterator[str | None]) -> list[float]:
        """Probability of good quality of each text."""
        if self.constant is not None:
            return [self.constant for _ in texts]
        out: list[float] = []
        waiting: list[np.ndarray] = []

        def flush() -> None:
            if waiting:
                starts = np.cumsum([0, *(len(bag) for bag in waiting[:-1])])
                out.extend(self.forward(np.concatenate(waiting), starts)["score"].tolist())
                waiting.clear()

        held = 0
        for text in texts:
            waiting.append(passage_features(np.frombuffer((text or "").encode(), dtype=np.uint8)))
            held += len(waiting[-1])
            if held >= BLOCK_PASSAGES:
                flush()
                held = 0
        flush()
        return out


def fit_quality(texts: list[str], labels: list[int]) -> PassageNetwork:
    """Fit the network on whole labelled texts."""
    good = np.array(labels, dtype=float)
    if not len(good) or good.min() == good.max():
        return PassageNetwork(constant=float(good.mean()) if len(good) else 1.0)
    bags = [passage_features(np.frombuffer(text.encode(), dtype=np.uint8)) for text in texts]
    network = PassageNetwork()
    passages = np.concatenate(bags)
    network.mean, network.spread = passages.mean(axis=0), passages.std(axis=0) + 0.02
    random = np.random.default_rng(11)
    first, second = ({name: np.zeros_like(w) for name, w in network.weights.items()} for _ in range(2))
    steps = 0
    for epoch in range(EPOCHS):
        order = random.permutation(len(bags))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            starts = np.cumsum([0, *(len(bags[i]) for i in chosen[:-1])])
            layers = network.forward(np.concatenate([bags[i] for i in chosen]), starts)
            steps += 1
            rate = RATE * (1 - epoch / EPOCHS)
            for name, gradient in network.gradients(layers, good[chosen]).items():  # Adam
                weight = network.weights[name]
                gradient = gradient + DECAY * weight
                first[name] = 0.9 * first[name] + 0.1 * gradient
                second[name] = 0.999 * second[name] + 0.001 * gradient**2
                scale = np.sqrt(second[name] / (1 - 0.999**steps)) + 1e-8
                network.weights[name] = weight - rate * first[name] / (1 - 0.9**steps) / scale
    return network


def train_quality(docs: DataFrame, labels: DataFrame) -> PassageNetwork:
    """Fit on the documents whose ``quality`` label may be learnt from."""
    modulus, remainder = HELD_OUT
    usable = labels.where(id_remainder(F.col("doc_id"), modulus) != remainder)
    sample = labelled_sample(docs, usable.select("doc_id", F.col("quality").alias("label")), TRAINING_DOCUMENTS)
    return fit_in_one_task(sample, fit_quality)


def quality_score(network: PassageNetwork, text: Column) -> Column:
    """Quality of a text column, 0 to 1."""

    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(network.scores(iter(texts)), dtype=float)

    ship_code()
    return F.pandas_udf(scores, T.DoubleType())(text)


def score_quality(docs: DataFrame, network: PassageNetwork) -> DataFrame:
    """Per document ``held_out``, its ``score`` and whether it counts as good."""
    modulus, remainder = HELD_OUT
    return docs.select(
        "doc_id",
        (id_remainder(F.col("doc_id"), modulus) == remainder).alias("held_out"),
        quality_score(network, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_poor(docs: DataFrame, network: PassageNetwork) -> DataFrame:
    """``docs`` without the documents that the network takes for poor."""
    return docs.where(quality_score(network, F.col("text")) >= THRESHOLD)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every text of the ``documents`` table, learnt from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality(docs, read_table(spark, data_dir, "labels")))
