"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library.

The library spends most of its time on words it has seen before.  Here each
task cuts texts into pieces that a tokenizer with word-wise splitting encodes
independently - a word with the white space before it - and asks the library
once for each distinct piece.  The ids are those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import compress
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode white space, as the tokenizers' patterns see it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
SPACES_IN_A_ROW = f"[{SPACE}]{{2}}"
# A word with at most a space before it.
WORD = re.compile(f" ?[^{SPACE}]+")
# Byte-level patterns also cut at line ends and between a letter and a mark.  In texts without
# white space in a row, a space and a tab can stand for such a cut.
CUT = " \t"
LETTER_AND_MARK = "([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?])"

# Characters of text worked on at once.
SLICE_CHARS = 4_000_000
SHORT_SLICE_CHARS = 1_000_000
# Memory for remembered pieces, which start anew beyond it, and what each
# takes besides its characters and ids.
MEMORY_BYTES = 96 << 20
PIECE_OVERHEAD = 190
# Pieces given to the library as one text, and texts given to it at once.
JOINED_PIECES = 100
JOINED_TEXTS = 200
# Where a Python worker keeps its encoders, by tokenizer file.
KEPT_ENCODERS = "thalassa_kept_encoders"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(texts: Iterable[str | None], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order, NULL as empty, in lists of about ``chars`` characters."""
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


class PieceMemory:
    """Ids of pieces seen before; subclasses encode the new ones.

    Ids are little-endian unsigned 32-bit integers in ``bytes``.  ``spaced``
    says whether white space has ids of its own or is part of words, and
    ``byte_level`` whether texts are split by the pattern of byte-level tokenizers.
    """

    spaced = byte_level = False

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}
        self.size = 0

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        raise NotImplementedError

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        if self.size > MEMORY_BYTES:
            self.known, self.size = {}, 0
        column = pa.array(texts, pa.string())
        if not self.spaced:
            return self._encode_words(pc.replace_substring(column, "\n", " "))
        # Cutting at single spaces is exact only where no other white space touches them.
        plain = pc.invert(pc.match_substring_regex(column, SPACES_IN_A_ROW)).to_numpy(zero_copy_only=False)
        words = iter(self._encode_words(column.filter(pa.array(plain))))
        return [next(words) if is_plain else self._encode_runs(text) for is_plain, text in zip(plain, texts)]

    def _lookup(self, pieces: list[str]) -> list[bytes]:
        new = list(set(pieces).difference(self.known))
        if new:
            ids = self.encode_pieces(new)
            self.known.update(zip(new, ids))
            self.size += sum(map(len, new)) + sum(map(len, ids)) + PIECE_OVERHEAD * len(new)
        return list(map(self.known.__getitem__, pieces))

    def _encode_runs(self, text: str) -> bytes:
        return b"".join(self._lookup(PIECE.findall(text)))

    def _encode_words(self, column: pa.Array) -> list[bytes]:
        """Texts cut at single spaces, all distinct words looked up at once."""
        if not len(column):
            return []
        if self.byte_level:
            column = pc.replace_substring(column, "\n", f"{CUT}\n{CUT}")
            column = pc.replace_substring_regex(column, LETTER_AND_MARK, f"\\1{CUT}\\2")
        words = pc.split_pattern(column, " ")
        coded = words.values.dictionary_encode()
        word, borders = coded.indices.to_numpy().copy(), words.offsets.to_numpy()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # quicker than to_pylist
        if self.spaced:  # only the first word of a text has no space before it
            first = [pieces[i] for i in word[borders[:-1]]]
            word[borders[:-1]] = len(pieces) + np.arange(len(first))
            pieces = [piece[1:] if piece[:1] == "\t" else " " + piece for piece in pieces] + first
        ids = self._lookup(pieces)
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(ids), dtype="<u4")
        counts = sizes[word]
        ends = np.r_[0, np.cumsum(counts)]
        out = data[np.repeat(starts[word] - ends[:-1], counts) + np.arange(ends[-1])]
        cuts = ends[borders].tolist()
        return [out[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


class LibraryEncoder(PieceMemory):
    """Encodes with a tokenizer file, without adding special tokens.

    New pieces go to the library many at a time with a special token between
    them, at which it always splits.  Byte-level tokenizers get words with line
    ends between them, which takes less time.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.border_id, border = next((i, t) for i, t in added.items() if t.special)
        self.border = border.content
        one, other, both = (ids.tolist() for ids in self._ids(["a", "b", "a b"]))
        self.spaced = both != one + other
        spec = json.loads(self.tokenizer.to_str())
        splitter = spec["pre_tokenizer"] or {}
        self.byte_level = (self.spaced and not spec["normalizer"] and splitter["type"] == "ByteLevel"
                           and splitter["use_regex"] and not splitter["add_prefix_space"])
        if self.byte_level:
            self.line_end_id = int(next(self._ids(["\n"]))[0])
            if spec["model"]["type"] == "BPE":  # the library's own memory of words costs more than it saves here
                options = {k: v for k, v in spec["model"].items() if k not in ("type", "vocab", "merges") and v is not None}
                merges = [tuple(pair) for pair in spec["model"]["merges"]]
                self.tokenizer.model = BPE(spec["model"]["vocab"], merges, cache_capacity=0, **options)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        if not self.byte_level:
            return self._encode_between(pieces, self.border, self.border_id)
        is_word = [WORD.fullmatch(piece) is not None for piece in pieces]
        words = iter(self._encode_between(list(compress(pieces, is_word)), "\n", self.line_end_id))
        others = iter(self._encode_between([p for p, word in zip(pieces, is_word) if not word], self.border, self.border_id))
        return [next(words if word else others) for word in is_word]

    def _encode_between(self, pieces: list[str], border: str, border_id: int) -> list[bytes]:
        """Ids of the pieces, encoded with ``border`` between them."""
        parts = [pieces[i : i + JOINED_PIECES] for i in range(0, len(pieces), JOINED_PIECES)]
        out: list[bytes] = []
        for part, ids in zip(parts, self._ids([border.join(part) for part in parts])):
            ends = np.flatnonzero(ids == border_id)
            if len(ends) == len(part) - 1:
                data = ids.tobytes()
                bounds = zip([0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)])
                out += (data[4 * a : 4 * b] for a, b in bounds)
            else:  # a piece holds the border itself
                out += (ids.tobytes() for ids in self._ids(part))
        return out

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), JOINED_TEXTS):
            encoded = self.tokenizer.encode_batch_fast(texts[at : at + JOINED_TEXTS], add_special_tokens=False)
            yield from (np.array(e.ids, dtype="<u4") for e in encoded)


def kept_encoder(path: str) -> LibraryEncoder:
    """The encoder of a tokenizer file, with the pieces it remembers.

    It stays in the Python worker for the next task.  Functions that Spark ships
    to a worker find their module anew in each task, so the encoder is held by a
    module of its own.
    """
    kept = vars(sys.modules.setdefault(KEPT_ENCODERS, ModuleType(KEPT_ENCODERS)))
    if path not in kept:
        kept[path] = LibraryEncoder(path)
    return kept[path]
