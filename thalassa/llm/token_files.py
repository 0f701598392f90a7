"""Token ids of a corpus in compressed files that open at any document.

A file holds one Zstandard frame per document, in ascending ``doc_id`` order,
then a skippable frame with the documents' ids, then the seek table of the
Zstandard seekable format: the compressed and the plain size of every frame
and the low 32 bits of the XXH64 of its content.  ``zstd -d`` reads such a file
as a whole; :func:`read_documents` decompresses only what is asked for.

Each task writes a file of its own under a name no other attempt uses, and the
``manifest`` table beside the files lists those that count.  A lost executor
therefore leaves at most a file that nothing names.

Defined results: NULL text counts as empty, and an empty document still has
its end token.  Rows that repeat a ``doc_id`` are written once each, ordered by
text; NULL ids come first.  An empty table gives an empty manifest.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thalassa.llm.token_ids import SHORT_SLICE_CHARS, kept_encoder, text_slices, tokenizer_path
from thalassa.session import checkpoint_root, ship_code
from thalassa.sources.catalog import read_table

END_ID = 2
ID_BYTES = 4

# Zstandard: first number of a skippable frame with document ids and of the
# seek table, and the number that ends a seek table.
DOCUMENTS_MAGIC = 0x184D2A5D
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEK_FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SEEK_FOOTER = "<IBI"
SEEK_ENTRY = "<III"
FOOTER_BYTES = struct.calcsize(SEEK_FOOTER)
ENTRY_BYTES = struct.calcsize(SEEK_ENTRY)
NO_DOC_ID = -(1 << 63)

MANIFEST_DDL = "part int, path string, n_docs long, n_tokens long"
DOCUMENTS_DDL = "doc_id long, start long, n_tokens long, ids binary"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
# Plain bytes handed on at once when a file is read.
READ_BYTES = 8 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Writes documents one after another to an open binary file."""

    def __init__(self, out: BinaryIO) -> None:
        self.out = out
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.doc_ids = bytearray()
        self.entries = bytearray()
        self.n_docs = self.n_tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.out.write(frame)
        self.doc_ids += struct.pack("<q", NO_DOC_ID if doc_id is None else doc_id)
        self.entries += struct.pack(SEEK_ENTRY, len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF)
        self.n_docs += 1
        self.n_tokens += len(ids) // ID_BYTES

    def finish(self) -> None:
        self.out.write(struct.pack("<II", DOCUMENTS_MAGIC, len(self.doc_ids)) + self.doc_ids)
        footer = struct.pack(SEEK_FOOTER, self.n_docs, HAS_CHECKSUMS, SEEK_FOOTER_MAGIC)
        self.out.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(self.entries) + len(footer)) + self.entries + footer)


def read_documents(file: BinaryIO, size: int, wanted: set[int | None] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """``(doc_id, ids before it in the file, its ids)`` of the wanted documents, or of all.

    Other documents are skipped without being read.  A frame that does not
    match its checksum raises ``ValueError``.
    """
    file.seek(size - FOOTER_BYTES)
    count, _, magic = struct.unpack(SEEK_FOOTER, file.read(FOOTER_BYTES))
    if magic != SEEK_FOOTER_MAGIC:
        raise ValueError("not a seekable Zstandard file")
    table = FOOTER_BYTES + count * ENTRY_BYTES
    file.seek(size - table - 8 - 8 * count)
    tail = file.read(8 * count + 8 + count * ENTRY_BYTES)
    doc_ids = struct.unpack_from(f"<{count}q", tail)
    decompressor = zstandard.ZstdDecompressor()
    at = start = position = 0
    file.seek(0)
    for doc_id, (packed, plain, check) in zip(doc_ids, struct.iter_unpack(SEEK_ENTRY, tail[8 * count + 8 :])):
        doc_id = None if doc_id == NO_DOC_ID else doc_id
        if wanted is None or doc_id in wanted:
            if position != at:
                file.seek(at)
            ids = decompressor.decompress(file.read(packed), max_output_size=plain)
            position = at + packed
            if len(ids) != plain or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != check:
                raise ValueError(f"document {doc_id} does not match its checksum")
            yield doc_id, start, ids
        at += packed
        start += plain // ID_BYTES


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write all documents' ids under ``folder`` and return the stored manifest.

    ``tokenizer`` and ``folder`` must be within reach of every executor.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_encoder(tokenizer)
        end = end_id.to_bytes(ID_BYTES, "little")
        part = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        system, local = _open(path)
        writer = None
        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for texts in text_slices(batch.column(1).to_pylist(), SHORT_SLICE_CHARS):
                writer = writer or TokenFileWriter(system.open_output_stream(local, compression=None))
                for tokens, doc_id in zip(encoder.encode(texts), ids):
                    writer.add(doc_id, tokens + end)
        if writer:
            writer.finish()
            writer.out.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "path": [path], "n_docs": [writer.n_docs], "n_tokens": [writer.n_tokens]}
            )

    ship_code()
    system, local = _open(folder)
    system.create_dir(local, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST_DDL).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST_DDL).parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files in a manifest: ``doc_id``, ``start`` (the
    number of ids of all documents before it), ``n_tokens`` and its ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(*(batch.column(i).to_pylist() for i in range(2))):
                system, local = _open(path)
                with system.open_input_file(local) as file:
                    rows, held = [], 0
                    for doc_id, start, ids in read_documents(file, file.size()):
                        rows.append((doc_id, before + start, len(ids) // ID_BYTES, ids))
                        held += len(ids)
                        if held >= READ_BYTES:
                            yield _document_batch(rows)
                            rows, held = [], 0
                    yield _document_batch(rows)

    ship_code()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return files.repartitionByRange(max(1, manifest.count()), "path").mapInArrow(read, DOCUMENTS_DDL)


def _document_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(DOCUMENTS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, DOCUMENTS)], schema=DOCUMENTS)


def token_files(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Write the documents' ids, read the files back and sum each document up."""
    return read_token_files(write_token_files(docs, tokenizer, folder)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table as token files in a new folder of the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/token-files/{uuid.uuid4().hex}"
    return token_files(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), folder)
