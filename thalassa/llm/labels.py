"""Learning from labelled documents: held-out rows, bounded samples, fitting in one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thalassa.session import ship_code


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """A stable share of documents: CRC-32 of the id as text, modulo ``modulus``."""
    return F.crc32(doc_id.cast("string")) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` documents with their labels: ``doc_id, text, label``.

    ``labels`` holds ``doc_id, label``; rows without a label are left out.  The
    sample is the one with the smallest hashes of ids, so it is the same in
    every run.  Only its ids are broadcast.
    """
    ids = labels.where("label is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    ids = ids.select(F.col("doc_id").alias("_labelled_id"), "label")
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), F.col("doc_id") == F.col("_labelled_id"))
    return rows.select("doc_id", "text", "label")


def fit_in_one_task(sample: DataFrame, fit: Callable[[list[str], list[Any]], Any]) -> Any:
    """``fit(texts, labels)`` over a bounded sample, run by one executor.

    The rows come in the order of their ids.  Only the attributes of the fitted
    model reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
        rows.sort(key=lambda row: (row[0], row[1] or ""))
        model = fit([text or "" for _, text, _ in rows], [label for _, _, label in rows])
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(vars(model))]})

    ship_code()
    model = fit([], [])
    if fitted := sample.repartition(1).mapInArrow(run, "model binary").first():
        vars(model).update(pickle.loads(fitted["model"]))
    return model
