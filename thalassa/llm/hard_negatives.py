"""Hard negatives: for an anchor and a positive, rows of other labels that score almost as high.

The negatives of a positive lie in a window of scores: at most ``HIGHEST``
percent of the positive's score, and at least ``LOWEST`` percent.  The windows of
an anchor's positives overlap.  Their upper limits cut the scores into disjoint
slots, so each row falls into one slot of an anchor, and every task keeps the
best few rows of each slot.  The best rows below an upper limit are then the best
of its slot and all lower ones: one list in descending order answers all
windows, each with the end of the list from its slot on.

Rows stay where they are.  Anchors, the stated share of rows to search for, are
written to the shared checkpoint folder, and each task reads them in blocks and
scores them against its own rows.  Only the best rows of a task are shuffled.

Defined results: rows take no part without an id, a label or a whole vector of
finite components.  Vectors of different lengths are compared over the
components that both have.  A row is no positive of an anchor with its id.
Repeated rows count as often as they occur, but an id is one anchor, by its
smallest label and vector.  Scores of zero or less have windows too: zero
matches zero, and a negative score nothing.  Other columns are not read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thalassa.llm.fixed_point import fixed_point, matrix
from thalassa.session import checkpoint_root, ship_code

POSITIVES = 5
NEGATIVES = 3
LOWEST = 50
HIGHEST = 95

# Rows held by a task, and anchors scored against them, at once.
ROWS_AT_ONCE = 1 << 15
ANCHORS_AT_ONCE = 128
# Whole numbers up to here are exact as doubles.
EXACT = 1 << 53

FOUND_DDL = "anchor_id long, slot int, vec_id long, score long"
FOUND = pa.schema([("anchor_id", pa.int64()), ("slot", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


class LabelledRows:
    """Rows of a task, in the order of their labels."""

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        rows = pa.Table.from_batches(batches).combine_chunks().sort_by([("label", "ascending")]).combine_chunks()
        self.ids, self.labels = (rows[name].to_numpy() for name in ("vec_id", "label"))
        self.vectors = matrix(rows["components"].chunk(0))

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products, a row for each anchor."""
        width = min(anchors.shape[1], self.vectors.shape[1])
        a, b = anchors[:, :width], self.vectors[:, :width]
        if width and width * int(np.abs(a).max()) * int(np.abs(b).max()) < EXACT:
            return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
        return a @ b.T

    def with_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > most:
        places = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return places[np.lexsort((ids[places], -scores[places]))[:most]]


def positives_of(anchor: dict, rows: LabelledRows, scores: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The best rows with the label of the anchor, as slot 0."""
    same = rows.with_label(anchor["label"])
    ids, scores = rows.ids[same], scores[same]
    other = ids != anchor["vec_id"]
    ids, scores = ids[other], scores[other]
    top = best(scores, ids, most)
    yield 0, ids[top], scores[top]


def negatives_of(anchor: dict, rows: LabelledRows, scores: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The best rows of other labels in each slot.

    Slot ``i`` reaches from the upper limit of positive ``i`` down to that of
    the next one, the last slot to the lowest score that any window allows.
    """
    same = rows.with_label(anchor["label"])
    upper, lower = anchor["upper"], anchor["lower"]
    useful = (scores <= upper[0]) & (scores >= min(lower))
    useful[same] = False
    ids, scores = rows.ids[useful], scores[useful]
    for slot, (high, low) in enumerate(zip(upper, [*upper[1:], min(lower) - 1])):
        inside = (scores <= high) & (scores > low)
        if inside.any():
            own_ids, own_scores = ids[inside], scores[inside]
            top = best(own_scores, own_ids, most)
            yield slot, own_ids[top], own_scores[top]


def search(rows: DataFrame, anchors: DataFrame, choose: Callable, most: int) -> DataFrame:
    """What ``choose`` takes for each anchor from the rows of each task, cut to
    the best ``most`` per anchor and slot."""
    folder = f"{checkpoint_root(rows.sparkSession)}/anchors/{uuid.uuid4().hex}"
    anchors.repartition("vec_id").write.parquet(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in in_blocks(batches):
            here = LabelledRows(held)
            system, path = fs.FileSystem.from_uri(folder)
            for block in ds.dataset(path, filesystem=system, format="parquet").to_batches(batch_size=ANCHORS_AT_ONCE):
                if not block.num_rows:
                    continue
                scores = here.scores(matrix(block.column("components")))
                found = []
                for anchor, own in zip(block.drop_columns(["components"]).to_pylist(), scores):
                    for slot, ids, values in choose(anchor, here, own, most):
                        found.append((np.full(len(ids), anchor["vec_id"]), np.full(len(ids), slot, np.int32), ids, values))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], schema=FOUND)

    ship_code()
    found = rows.select("vec_id", "label", "components").mapInArrow(run, FOUND_DDL)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Batches gathered until they hold enough rows to search at once."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS_AT_ONCE:
            yield held
            held = []
    if held:
        yield held


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
) -> DataFrame:
    """Hard negatives for every anchor of ``vectors`` (``vec_id, label, embedding``) and each of its positives.

    A score is the inner product of two vectors whose components count as
    ``floor(256 * x)``.  The positives of an anchor are the ``positives`` best
    rows of its label.  Returns the best ``negatives`` rows of each window:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        fixed_point(F.col("embedding")).alias("components"),
        is_anchor.alias("is_anchor"),
    ).where("vec_id is not null and label is not null and components is not null")
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "components")).alias("least"))
    anchors = anchors.select("vec_id", "least.*")

    near = search(rows, anchors, positives_of, positives).checkpoint()
    by_anchor = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("near"))
    limits = by_anchor.select(
        F.col("anchor_id").alias("vec_id"),
        F.expr(f"transform(near, x -> cast(floor(cast({highest} * x.score as decimal(38, 0)) / 100) as long))").alias("upper"),
        F.expr(f"transform(near, x -> cast(ceil(cast({lowest} * x.score as decimal(38, 0)) / 100) as long))").alias("lower"),
    )
    far = search(rows, anchors.join(limits, "vec_id"), negatives_of, negatives)

    # At most positives x negatives rows an anchor, best first.
    entry = F.struct((-F.col("score")).alias("worse"), F.col("vec_id").alias("negative_id"), "slot")
    lists = far.groupBy("anchor_id").agg(F.sort_array(F.collect_list(entry)).alias("rows"))
    windows = near.select(
        "anchor_id",
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        (F.col("rank") - 1).alias("first_slot"),
    ).join(lists, "anchor_id")
    below = F.slice(F.filter("rows", lambda x: x["slot"] >= F.col("first_slot")), 1, negatives)
    return (
        windows.select("anchor_id", "positive_id", "positive_score", F.posexplode(below).alias("place", "row"))
        .withColumn("negative_score", -F.col("row.worse"))
        .where(100 * F.col("negative_score") >= lowest * F.col("positive_score"))
        .select(
            "anchor_id",
            "positive_id",
            (F.col("place") + 1).cast("int").alias("rank"),
            F.col("row.negative_id").alias("negative_id"),
            "positive_score",
            "negative_score",
        )
    )
