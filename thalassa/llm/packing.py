"""Packing tokenised documents into training sequences of several lengths.

Each task tokenises its documents and packs them as they come.  A document
longer than the longest window fills windows of its own; what is left of it,
and every shorter document, is routed to the tier of the smallest window that
holds it.  Windows are packed longest tier first: the longest waiting piece
opens a window, the longest pieces that still fit fill it, mostly from shorter
tiers, and one piece is cut to close the last gap.  So every window is full
except the last one of a task.

Windows of one length form step groups with the same number of tokens in each,
whatever their tier, so that training steps are balanced.

Defined results: NULL text counts as empty, and an empty document still has
its end token.  Repeated rows are packed as often as they occur.  Columns other
than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thalassa.llm.token_ids import kept_encoder, text_slices, tokenizer_path
from thalassa.session import ship_code
from thalassa.sources.catalog import read_table

TIERS = (256, 512, 1024, 2048)
END_ID = 1
# Tokens of a step group; a multiple of every window length.
STEP_TOKENS = 16 * TIERS[-1]
# Tokens that wait for a good place before windows are packed.
WAITING_TOKENS = 128 * TIERS[-1]

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("ids", pa.binary()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("window", pa.int32()),
        ("step_group", pa.int64()),
    ]
)
PIECES_DDL = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, "
    "sequence_id long, offset long, window int, step_group long"
)


class TierPacker:
    """Packs the documents of one task; ``rows`` collects the placed pieces."""

    def __init__(self, first_id: int) -> None:
        self.next_sequence = self.next_group = first_id
        self.groups = {tier: [0, 0] for tier in TIERS}  # tier: [group, tokens still to come]
        # Waiting pieces by tier, each list sorted by length: (length, order, doc_id, start, ids, doc_tokens).
        self.waiting: dict[int, list[tuple]] = {tier: [] for tier in TIERS}
        self.waiting_tokens = 0
        self.order = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Take a document given as little-endian unsigned 32-bit ids."""
        tokens = len(ids) // 4
        longest = TIERS[-1]
        full = tokens - tokens % longest
        for start in range(0, full, longest):
            self._emit(longest, [(longest, 0, doc_id, start, ids[4 * start : 4 * (start + longest)], tokens)])
        if full < tokens:
            self._wait(doc_id, full, ids[4 * full :], tokens)
        if self.waiting_tokens >= WAITING_TOKENS:
            self.pack()

    def _wait(self, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> None:
        length = len(ids) // 4
        self.order += 1
        tier = next(t for t in TIERS if length <= t)
        insort(self.waiting[tier], (length, self.order, doc_id, start, ids, doc_tokens), key=lambda piece: piece[:2])
        self.waiting_tokens += length

    def _take(self, tiers: tuple[int, ...], most: int) -> tuple | None:
        """The longest waiting piece of at most ``most`` tokens."""
        for tier in reversed(tiers):
            pieces = self.waiting[tier]
            at = bisect_right(pieces, most, key=lambda piece: piece[0])
            if at:
                self.waiting_tokens -= pieces[at - 1][0]
                return pieces.pop(at - 1)
        return None

    def pack(self) -> None:
        """Fill windows of every tier while the pieces for a full one are there."""
        for k in reversed(range(len(TIERS))):
            window, tiers = TIERS[k], TIERS[: k + 1]
            there = sum(piece[0] for tier in tiers for piece in self.waiting[tier])
            while self.waiting[window] and there >= window:
                self._emit(window, self._fill(window, tiers))
                there -= window

    def _fill(self, window: int, tiers: tuple[int, ...]) -> list[tuple]:
        placed, gap = [], window
        while gap:
            piece = self._take(tiers, gap)
            if piece is None:  # every waiting piece is longer than the gap: cut the shortest
                tier = next((t for t in tiers if self.waiting[t]), None)
                if tier is None:
                    break
                length, order, doc_id, start, ids, doc_tokens = self.waiting[tier].pop(0)
                self.waiting_tokens -= length
                piece = (gap, order, doc_id, start, ids[: 4 * gap], doc_tokens)
                self._wait(doc_id, start + gap, ids[4 * gap :], doc_tokens)
            placed.append(piece)
            gap -= piece[0]
        return placed

    def finish(self) -> None:
        """Place everything that still waits; only the very last window may be short."""
        self.pack()
        while self.waiting_tokens:
            self._emit(TIERS[-1], self._fill(TIERS[-1], TIERS))

    def _emit(self, window: int, placed: list[tuple]) -> None:
        group = self.groups[window]
        if not group[1]:
            group[:] = self.next_group, STEP_TOKENS
            self.next_group += 1
        group[1] -= window
        offset = 0
        for length, _, doc_id, start, ids, doc_tokens in placed:
            self.rows.append((doc_id, start, length, doc_tokens, ids, self.next_sequence, offset, window, group[0]))
            offset += length
        self.next_sequence += 1


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents with their places in sequences.

    ``tokenizer`` is a tokenizer file that every executor can open.  Returns
    per piece ``doc_id, start, length, doc_tokens``, its ``ids`` as
    little-endian unsigned 32-bit integers, ``sequence_id`` and ``offset``
    there, the length of its ``window`` and its ``step_group``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_encoder(tokenizer)
        end = end_id.to_bytes(4, "little")
        packer = TierPacker(TaskContext.get().partitionId() << 40)

        def placed() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * len(PIECES)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for texts in text_slices(batch.column(1).to_pylist()):
                for tokens, doc_id in zip(encoder.encode(texts), ids):
                    packer.add(doc_id, tokens + end)
                yield placed()
        packer.finish()
        yield placed()

    ship_code()
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES_DDL)


def training_sequences(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return pack_documents(docs, tokenizer).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        "step_group",
    )


def training_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed for training."""
    return training_sequences(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
