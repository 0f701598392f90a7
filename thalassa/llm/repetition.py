"""Quality rules: short texts, and texts that repeat themselves.

The words of a text are sorted by what follows them (a suffix array).
Neighbours in that order begin with the same words, and how many is their
longest common prefix.  Runs of neighbours with at least ``n`` words in common
(the intervals of the array) are the places of a repeated passage, and for each
place the larger prefix of its two neighbours is the longest repeat that starts
there.  These maximal repeats are united into spans; a text fails when the spans
cover too much of it, or when one repeat is too long.

The arrays of many texts are built together in NumPy by prefix doubling: words
are ranked by one word, then by two, four and so on, and only ranks that are
still shared are sorted again.  The ranks of each step then give the common
prefixes.

Defined results: NULL text counts as empty, and a text without words fails as
too short.  Words are runs of anything but ASCII white space.  Whole texts are
ranked, whatever their length; memory grows with the longest one.  Repeated rows
get equal verdicts.  Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thalassa.llm.token_ids import SHORT_SLICE_CHARS, text_slices
from thalassa.session import ship_code
from thalassa.sources.catalog import read_table

SYMBOLS = "#*$%&|<>"
WHITESPACE = " \t\n\x0b\x0c\r"

# Base rules: fewest words, and most words in repeated windows of three.
LEAST_WORDS = 50
WINDOW_WORDS = 3
MOST_WINDOW_SHARE = 0.5

# A repeated passage has at least this many words; headings, signatures and refrains have fewer.
PASSAGE_WORDS = 20
# Most words of a text inside repeated passages, as a share, and the longest passage.
MOST_COVERED = 0.3
LONGEST_REPEAT = 100

REPEATS_DDL = (
    "n_words long, n_repeat_words long, covered_words long, longest_repeat long, repeats array<struct<start: long, length: long>>"
)


def common_prefixes(words: np.ndarray) -> np.ndarray:
    """For each place in ``words`` the longest passage from there on that also
    starts somewhere else: the depth of its innermost interval."""
    count = len(words)
    order = np.argsort(words, kind="stable")
    fresh = np.r_[True, words[order[1:]] != words[order[:-1]]][:count]
    start = np.flatnonzero(fresh)
    rank = np.empty(count + 1, dtype=np.int32)
    rank[order] = np.repeat(start, np.diff(np.r_[start, count])) + 1  # places in the array, from 1
    rank[count] = 0  # the end
    ranks = [rank]  # by 1, 2, 4, ... words
    size = np.diff(np.r_[start, count])
    shared = order[np.repeat(size > 1, size)]
    places = np.empty(count, dtype=np.int64)  # the suffix array
    places[:] = order
    step = 1
    while shared.size:
        after = rank[np.minimum(shared + step, count)].astype(np.int64)
        key = rank[shared].astype(np.int64) * (count + 1) + after
        by_key = np.argsort(key, kind="stable")
        shared, key = shared[by_key], key[by_key]
        old = key // (count + 1)
        first_old = np.flatnonzero(np.r_[True, old[1:] != old[:-1]])
        new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        within = np.arange(len(shared)) - np.repeat(first_old, np.diff(np.r_[first_old, len(shared)]))
        places[old - 1 + within] = shared
        size = np.diff(np.r_[new, len(shared)])
        rank = rank.copy()
        rank[shared] = np.repeat(old[new] + within[new], size)
        ranks.append(rank)
        shared = shared[np.repeat(size > 1, size)]
        step *= 2
    # Neighbours in the array: take the longest equal steps first.
    left, right = places[:-1].copy(), places[1:].copy()
    prefix = np.zeros(max(0, count - 1), dtype=np.int64)
    for power in reversed(range(len(ranks))):
        equal = ranks[power][left] == ranks[power][right]
        length = equal.astype(np.int64) << power
        prefix += length
        left, right = np.minimum(left + length, count), np.minimum(right + length, count)
    longest = np.zeros(count, dtype=np.int64)
    longest[places] = np.maximum(np.r_[prefix, 0], np.r_[0, prefix])[:count]
    return longest


def united(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans given in order of their start, those that overlap joined: starts and ends."""
    if not start.size:
        return start, start
    reach = np.maximum.accumulate(start + length)
    first = np.r_[True, start[1:] >= reach[:-1]]
    return start[first], reach[np.r_[np.flatnonzero(first)[1:] - 1, len(start) - 1]]


def text_repeats(texts: list[str]) -> list[tuple]:
    """Per text a row of ``REPEATS_DDL``."""
    words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    text_of = pc.list_parent_indices(words).to_numpy()
    flat = words.flatten()
    real = pc.not_equal(flat, "")
    text_of, flat = text_of[real.to_numpy(zero_copy_only=False)], flat.filter(real)
    coded = flat.dictionary_encode()
    # Words of different texts differ, and a word of its own ends each text.
    vocabulary = len(coded.dictionary) + 1
    counts = np.bincount(text_of, minlength=len(texts))
    begins = np.r_[0, np.cumsum(counts + 1)]
    codes = np.arange(1, len(texts) + 1).repeat(counts + 1) * vocabulary - 1
    codes[np.arange(len(flat)) + text_of] = text_of * vocabulary + coded.indices.to_numpy()
    longest = common_prefixes(codes)
    rows = []
    passages = np.flatnonzero(longest >= WINDOW_WORDS)
    cuts = np.searchsorted(passages, begins)
    for n_words, begin, a, b in zip(counts.tolist(), begins.tolist(), cuts.tolist(), cuts[1:].tolist()):
        if a == b:
            rows.append((n_words, 0, 0, 0, []))
            continue
        start = passages[a:b]
        length = longest[start]
        low, high = united(start, length)
        long_enough = length >= PASSAGE_WORDS
        first, end = united(start[long_enough], length[long_enough])
        spans = [{"start": s, "length": n} for s, n in zip((first - begin).tolist(), (end - first).tolist())]
        rows.append((n_words, int((high - low).sum()), int((end - first).sum()), int(length.max()), spans))
    return rows


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measure_texts(docs: DataFrame) -> DataFrame:
    """Per document what the rules look at.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier one), ``n_repeat_words`` (words in windows of three
    that occur twice), ``covered_words`` and the ``repeats`` they lie in (first
    word and number of words), and ``longest_repeat``.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(_without(line, WHITESPACE)) > 0)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        F.length(_without(text, WHITESPACE)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )
    kept = ["doc_id", "word_chars", "n_symbols", "n_dup_lines"]
    found = pa.schema(
        [(name, pa.int64()) for name in ("n_words", "n_repeat_words", "covered_words", "longest_repeat")]
        + [("repeats", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))]
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text").to_pylist(), SHORT_SLICE_CHARS):
                columns = [pa.array(c, f.type) for c, f in zip(zip(*text_repeats(texts)), found)]
                own = [batch.column(name).slice(at, len(texts)) for name in kept]
                yield pa.RecordBatch.from_arrays([*own, *columns], [*kept, *found.names])
                at += len(texts)

    ship_code()
    return rows.mapInArrow(measure, ", ".join(f"{name} long" for name in kept) + ", " + REPEATS_DDL)


def apply_rules(docs: DataFrame, most_covered: float = MOST_COVERED, longest_repeat: int = LONGEST_REPEAT) -> DataFrame:
    """:func:`measure_texts` with ``base_failed``, true for texts that are short
    or mostly repeated windows, and ``kept``, false for those and for texts with
    too many words in repeated passages or too long a passage."""
    words = F.col("n_words")
    failed = (words < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_WINDOW_SHARE * words)
    fine = (F.col("covered_words") <= most_covered * words) & (F.col("longest_repeat") <= longest_repeat)
    return measure_texts(docs).withColumns({"base_failed": failed, "kept": ~failed & fine})


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules applied to every document of the ``documents`` table."""
    return apply_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "covered_words", "longest_repeat",
    )
