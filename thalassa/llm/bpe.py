"""Byte-pair encoding and decoding of whole texts in batched NumPy rounds.

New words are encoded together.  Their symbols lie in one flat array, and each
round looks up every neighbouring pair by binary search over the sorted keys
of the merge rules, finds the lowest rank of each word and merges that pair.
Words are dropped from the array as soon as nothing more can be merged.

Works with tokenizer files of the kind "BPE with word ends": text in normal
form C and lower case, split into contractions, letters, single digits and
runs of other characters, white space dropped, the last symbol of a word
marked.  Special tokens in a text are found first, as the ``tokenizers``
library does, and ids and decoded text equal that library's.

Defined results: NULL and empty texts have no ids and decode to empty text.
Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thalassa.llm.token_ids import PieceMemory, text_slices, tokenizer_path
from thalassa.session import ship_code
from thalassa.sources.catalog import read_table

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NO_RANK = np.iinfo(np.int64).max
ENCODED_DDL = "doc_id long, ids array<int>, decoded string"


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class MergeRules:
    """The vocabulary and merges of a tokenizer file, ready for batched use."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary, merges, suffix = model["vocab"], model["merges"], model["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.base = len(vocabulary)
        symbols = byte_symbols()
        self.inside = np.array([vocabulary[s] for s in symbols], dtype=np.int64)
        self.final = np.array([vocabulary[s + suffix] for s in symbols], dtype=np.int64)
        left, right = (np.array([vocabulary[pair[side]] for pair in merges], dtype=np.int64) for side in (0, 1))
        made = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        if len(np.unique(made)) != len(made):
            # All places of a pair may be merged at once only while a new token has no earlier rule.
            raise ValueError("two merges make the same token")
        keys = left * self.base + right
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, made
        tokens = vocabulary | self.special
        self.tokens = [""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.tokens[i] = token

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word, given as its UTF-8 bytes."""
        lengths = np.array([len(word) for word in words])
        ends = np.cumsum(lengths) - 1
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols = self.inside[data]
        symbols[ends] = self.final[data[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        done: list[np.ndarray] = [symbols[:0]] * len(words)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            keys = symbols[:-1] * self.base + symbols[1:]
            found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1] = np.where((self.keys[found] == keys) & (word[1:] == word[:-1]), self.ranks[found], NO_RANK)
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, len(symbols)])
            finished = lowest == NO_RANK
            for at, size in zip(starts[finished].tolist(), sizes[finished].tolist()):
                done[word[at]] = symbols[at : at + size]
            merged = (rank == np.repeat(lowest, sizes)) & (rank != NO_RANK)
            places = np.flatnonzero(merged)
            if not len(places):
                break
            # Of places that overlap, as in "aaa", every second one counts.
            run_starts = np.r_[True, np.diff(places) != 1]
            first = places[run_starts][np.cumsum(run_starts) - 1]
            places = places[(places - first) % 2 == 0]
            symbols = symbols.copy()  # finished words are views of the old array
            symbols[places] = self.made[rank[places]]
            stays = np.repeat(~finished, sizes)
            stays[places + 1] = False
            symbols, word = symbols[stays], word[stays]
        return done


class WordEncoder(PieceMemory):
    """Encodes texts by :class:`MergeRules` and decodes ids."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.rules = MergeRules(path)
        self.words = regex.compile(WORDS)
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.rules.special)) + ")")

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        words: dict[bytes, int] = {}
        plans: list[list[int]] = []  # per piece: the number of a word, or -1 - id of a special token
        for piece in pieces:
            plan: list[int] = []
            for part in self.special.split(piece) if "<" in piece else (piece,):
                if part in self.rules.special:
                    plan.append(-1 - self.rules.special[part])
                else:
                    plan += (words.setdefault(w.encode(), len(words)) for w in self.words.findall(normal_form(part)))
            plans.append(plan)
        ids = [i.astype("<u4").tobytes() for i in self.rules.merge(list(words))] if words else []
        return [b"".join(ids[w] if w >= 0 else (-1 - w).to_bytes(4, "little") for w in plan) for plan in plans]

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids``, special ones too, joined by spaces."""
        return " ".join(map(self.rules.tokens.__getitem__, ids))


def normal_form(text: str) -> str:
    """Normal form C in lower case, each character on its own."""
    text = unicodedata.normalize("NFC", text)
    return text.lower() if "Σ" not in text else "".join(map(str.lower, text))


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, the ``ids`` of its text and the text ``decoded`` from them.

    ``tokenizer`` is a tokenizer file that every executor can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for texts in text_slices(batch.column(1).to_pylist()):
                encoded = [np.frombuffer(ids, dtype="<u4").astype(np.int32) for ids in encoder.encode(texts)]
                offsets = np.r_[0, np.cumsum([len(ids) for ids in encoded])]
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(encoded)))
                decoded = pa.array([encoder.decode(ids.tolist()) for ids in encoded], pa.string())
                rows = pa.array([doc_id for _, doc_id in zip(texts, doc_ids)], pa.int64())
                yield pa.RecordBatch.from_arrays([rows, ids, decoded], ["doc_id", "ids", "decoded"])

    ship_code()
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ENCODED_DDL)


def token_round_trips(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document its number of tokens and digests of its ids, written in
    decimal with spaces between, and of its decoded text."""
    return encode_and_decode(docs, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_round_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text of the ``documents`` table encoded and decoded."""
    return token_round_trips(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
