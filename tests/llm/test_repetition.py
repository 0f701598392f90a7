"""Repeated passages against a comparison of all pairs of places."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from thalassa.llm import repetition


def longest_repeats(words):
    """For each place the longest passage from there on that starts elsewhere too."""
    out = [0] * len(words)
    for i in range(len(words)):
        for j in range(len(words)):
            length = 0
            while i != j and max(i, j) + length < len(words) and words[i + length] == words[j + length]:
                length += 1
            out[i] = max(out[i], length)
    return out


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_common_prefixes(words):
    assert repetition.common_prefixes(np.array(words, dtype=np.int64)).tolist() == longest_repeats(words)


def plain(text):
    """The row of a text, worked out from its words."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lengths = longest_repeats(words)
    covered = {i + k for i, n in enumerate(lengths) if n >= repetition.PASSAGE_WORDS for k in range(n)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    longest = max((n for n in lengths if n >= 3), default=0)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    kept = not failed and len(covered) <= repetition.MOST_COVERED * len(words) and longest <= repetition.LONGEST_REPEAT
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated), len(covered), longest, failed, kept)


def test_rules_on_odd_texts(spark):
    random.seed(4)
    prose = [" ".join(f"w{random.randrange(5000)}" for _ in range(n)) for n in (49, 50, 90, 150, 260, 25, 110)]
    texts = [None, "", " \n\t ", "one", "a b c a b c", "é\x85ü ½ 漢字 \x1c 🙂 # | <b> $5 & 100%", "same line\n\n same line\nsame line\n" * 3,
             "x " * 120, *prose[:5], prose[3] + "\n" + prose[5] + " | " + prose[5],  # a short passage twice
             prose[0] + " " + prose[5] + " , " + prose[5] + " . " + prose[3][:60],  # it covers too much
             prose[4] + " - " + prose[6] + " " + prose[3] + " = " + prose[6]]  # too long a passage
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(3, "one", 1), (None, prose[2], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat", "base_failed", "kept"]
    got = repetition.apply_rules(docs).select("doc_id", *names).collect()
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(map(tuple, got), key=key) == sorted(((i, *plain(text)) for i, text, _ in rows), key=key)
    verdicts = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in got}
    last = len(texts) - 1
    assert verdicts[last] == verdicts[last - 1] == (False, False) and verdicts[last - 2] == (False, True)
    assert repetition.apply_rules(docs.limit(0)).collect() == []


def test_repeats_name_the_passages(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"a b {passage} c {passage}")], "doc_id long, text string")
    row = repetition.measure_texts(docs).first()
    assert [tuple(span) for span in row["repeats"]] == [(2, 30), (33, 30)]
