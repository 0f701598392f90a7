"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit for each of the 64 bits of a hash, set where
more than half of its word shingles have it set.  Documents link when their
fingerprints differ in at most ``MAX_BITS`` bits, and components of links are
groups of near copies.

Each distinct fingerprint is mapped to the number of set bits in each of its
``SEGMENTS`` segments.  The Manhattan distance of two such points is never more
than the number of bits in which the fingerprints differ.  The points lie on a
grid, and those within distance 2 have a cell in common among the cells at
distance 0 or 1 from them.  That range join gives the candidates, which are then
verified on the bits.  Cells with more than ``FEW_MEMBERS`` fingerprints, as large
groups of near copies make them, are not paired: two fingerprints differ in at
most two bits if and only if some bit pattern is at most one bit from both, and a
pattern has at most 65 fingerprints around it.  So no step makes all pairs of a
group, however large.

Defined results: NULL text counts as empty.  A text with fewer words than a
shingle is one shingle; one without words has fingerprint 0 and links like any
other.  Repeated rows share a component.  A NULL ``doc_id`` never names a
component unless it has no partner.  Columns other than ``doc_id`` and ``text``
are neither read nor changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thalassa.llm.components import smallest_reachable
from thalassa.llm.exact_dedup import with_row_keys, without_rows
from thalassa.session import checkpoint_root, ship_code
from thalassa.sources.catalog import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2

# Short segments leave hardly any strangers in a cell, however many documents.
SEGMENTS = 32
SEGMENT_BITS = 64 // SEGMENTS
# Fingerprints of a cell that are compared pair by pair.
FEW_MEMBERS = 8

LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
# Shingles whose bits are counted at once.
COUNTED = 1 << 16


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of one text."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    ends = ends[shingle - 1 :] or ends[-1:]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), COUNTED):
        part = zip(starts[at : at + COUNTED], ends[at : at + COUNTED])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in part], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the SimHash of its text, as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([text_fingerprint(text.as_py(), shingle) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    ship_code()
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _with_cells(points: DataFrame) -> DataFrame:
    """A row for each grid ``cell`` at distance 0 or 1 from the point of a fingerprint.

    The coordinates are the digits of a cell number in base ``SEGMENT_BITS + 1``.
    """
    mask = F.lit((1 << SEGMENT_BITS) - 1)
    coordinates = [
        F.bit_count(F.shiftrightunsigned("fingerprint", SEGMENT_BITS * k).bitwiseAND(mask)) for k in range(SEGMENTS)
    ]
    units = [F.lit((SEGMENT_BITS + 1) ** k).cast("long") for k in range(SEGMENTS)]
    home = F.col("home")
    beside = []
    for c, unit in zip(coordinates, units):
        beside += [F.when(c < SEGMENT_BITS, home + unit), F.when(c > 0, home - unit)]
    placed = points.withColumn("home", sum(c * unit for c, unit in zip(coordinates, units)))
    return placed.withColumn("cell", F.explode(F.array(home, *beside))).where("cell is not null").drop("home")


def _patterns(fingerprint: Column) -> Column:
    """The bit patterns that differ from a fingerprint in at most one bit."""
    bits = [1 << k for k in range(63)] + [-(1 << 63)]
    return F.array(fingerprint, *(fingerprint.bitwiseXOR(F.lit(bit).cast("long")) for bit in bits))


def near_links(points: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``MAX_BITS`` apart.

    ``points`` holds distinct fingerprints and the ``node`` each stands for.
    Candidates are fingerprints that share a grid cell.  In a cell of few they
    are compared pair by pair.  Those of crowded cells meet at bit patterns
    instead, and link to the smallest node around each; every such link is a true
    one, and none that connects two groups is lost.
    """
    # Few bytes, but each row makes many: spread them before they grow.
    spread = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = _with_cells(points.repartition(spread)).select("cell", "fingerprint", "node")
    shared = cells.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("cell"))).where("members > 1")
    member = F.struct("node", "fingerprint")

    few = shared.where(F.col("members") <= FEW_MEMBERS).groupBy("cell").agg(F.sort_array(F.collect_list(member)).alias("row"))
    each = few.select("row", F.posexplode("row").alias("place", "least"))
    pairs = each.select("least", F.explode(F.slice("row", F.col("place") + 2, FEW_MEMBERS)).alias("other"))

    crowded = shared.where(F.col("members") > FEW_MEMBERS).select("node", "fingerprint").distinct()
    around = crowded.withColumn("pattern", F.explode(_patterns(F.col("fingerprint"))))
    groups = around.groupBy("pattern").agg(F.sort_array(F.collect_list(member)).alias("row"))
    pairs = pairs.union(groups.where(F.size("row") > 1).select(F.col("row")[0], F.explode(F.slice("row", 2, 64))))

    differing = F.bit_count(F.col("least.fingerprint").bitwiseXOR(F.col("other.fingerprint")))
    return pairs.where(differing <= MAX_BITS).select(F.col("least.node").alias("a"), F.col("other.node").alias("b")).distinct()


def near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per document its ``fingerprint`` (16 hexadecimal digits) and its
    ``component_id``, the smallest ``doc_id`` reachable over links."""
    checkpoint_root(docs.sparkSession)
    marks = fingerprints(docs, shingle).checkpoint()
    points = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = smallest_reachable(near_links(points.where("node is not null")))
    found = points.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marks.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each group of near copies, the first of the table.

    Rows are told apart by numbers of their own, so repeated and missing ids do
    no harm.
    """
    rows, key = with_row_keys(docs)
    groups = near_copies(rows.select(F.col(key).alias("doc_id"), "text"))
    return without_rows(rows, key, groups.where("doc_id != component_id").select("doc_id"))


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document in the ``documents`` table."""
    return near_copies(read_table(spark, data_dir, "documents"))
