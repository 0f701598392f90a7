"""License notices in documents, found by conditional compression.

Around each word typical of licenses, a window of text is compared with each
notice in :data:`NOTICES`.  It is as long as the notice and :data:`SLACK` words
on either side, so it crosses line breaks and comment marks, and does not grow
with the line.  A window that has enough of the notice's words is compressed on
its own and with the license's notices as a raw Zstandard dictionary; the more
that saves, the more of the wording it has.  What is left is confirmed by the
exact wording: the words that the text lacks, has in addition, or has in other
places.  Differences in the words that name the license, its variant or its
version rule a notice out, unless a word is only misspelt.

Returned are ``doc_id``, ``start`` and ``length`` of the notice in characters,
its text as ``block``, the ``license``, the ``reduction`` (compressed bytes
saved, as a share of the compressed notice), ``same_words`` (share of the
notice's words found in order) and the ``differences``.  Candidates are ranked by
the bytes saved.  Where several fit the same words, the first in that order
whose wording is confirmed is returned; a passage that names several licenses
gives a row for each.  Headings and labels of a few words, such as
``License: MIT``, count where they have their lines to themselves.

Defined results: NULL and empty texts have no notices.  Ties go to the notice
first in :data:`NOTICES`.  Repeated rows and repeated notices are reported each
time.  Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thalassa.session import ship_code
from thalassa.sources.catalog import read_table

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met"
)
BSD_TWO_CLAUSES = (
    f"{BSD_CONDITIONS}: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)


def _gnu_header(name: str, version: str) -> str:
    return (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"{{{name}}} as published by the Free Software Foundation, either {{version {version}}} of the License."
    )


def _gnu(name: str, short: str, version: str, published: str) -> tuple[str, ...]:
    return (
        f"{{{name} Version {version}}}, {published}",
        f"This work is licensed under the {{{name}, version {version}}}.",
        _gnu_header(name, version),
        f"Licensed under the {{{short} {version}}}.",
        f"Licensed under the {{{short}v{version}}}.",
    )


def _creative_commons(short: str, name: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under {{CC {short} {version}}}.",
        f"This work is licensed under a {{Creative Commons {name} {version}}} International License.",
    )


# Notices of common licenses, as projects write them.  Braces enclose the words
# that name the license, its variant and its version.
NOTICES = {
    "MIT": (
        "Released under the {MIT License}.",
        "Licensed under the {MIT License}.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
    ),
    "Apache-2.0": (
        "Licensed under the {Apache License, Version 2.0}.",
        "{Apache License Version 2.0}, January 2004",
        "Licensed under the {Apache License, Version 2.0}; you may not use this file except in compliance with the License.",
    ),
    "GPL-3.0": _gnu("GNU General Public License", "GPL", "3", "29 June 2007"),
    "GPL-2.0": _gnu("GNU General Public License", "GPL", "2", "June 1991"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "LGPL", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "LGPL", "2.1", "February 1999"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "AGPL", "3", "19 November 2007"),
    "BSD-3-Clause": (
        "Licensed under the {BSD 3-Clause License}.",
        f"{BSD_CONDITIONS}.",
        f"{BSD_TWO_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    "BSD-2-Clause": (
        "Licensed under the {BSD 2-Clause License}.",
        f"{BSD_TWO_CLAUSES} This software is provided by the copyright holders and contributors as is.",
    ),
    "ISC": (
        "Licensed under the {ISC License}.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
        "Licensed under the {Mozilla Public License, version 2.0}.",
    ),
    "EPL-2.0": (
        "This program is made available under the terms of the {Eclipse Public License 2.0}.",
        "Licensed under the {Eclipse Public License, version 2.0}.",
    ),
    "CC-BY-4.0": _creative_commons("BY", "Attribution", "4.0"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike", "4.0"),
    "CC-BY-SA-3.0": _creative_commons("BY-SA", "Attribution-ShareAlike", "3.0"),
    "CC-BY-3.0": _creative_commons("BY", "Attribution", "3.0"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial", "4.0"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives", "4.0"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "4.0"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "4.0"),
    "CC0-1.0": ("Released under {CC0 1.0} into the public domain.", "Licensed under {CC0 1.0}."),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "All-rights-reserved": ("{All rights reserved}.",),
}
# Names that stand alone as a heading.
HEADINGS = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
}
# Licenses that have no short name.
UNNAMED = {"All-rights-reserved"}
# What makes a short name that of another license, such as BSD-3-Clause-Clear.
LONGER_NAME = re.compile(r"-(?!only|or-later)\w")
GNU_NAME = re.compile(r"([AL]?GPL)-(\d(?:\.[1-9])?)(?:\.0)?")

CUES = re.compile(
    r"licen[sc]e|copyright|rights\W+reserved|public\W+domain|permission\W+(?:is|to)|redistribution", re.IGNORECASE
)
WORDS = re.compile(r"[^\W_]+(?:\.[^\W_]+)*")
VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)*")
SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}
# Words that a license's name can have or lack and still be that name.
OPTIONAL = {"gnu", "license", "version", "the", "international"}

# Words that a notice can be longer than its standard wording, and the distance
# of the windows in words.
SLACK = 12
STEP = 8
# What a notice needs at least.
LEAST_REDUCTION = 0.15
LEAST_SAME_WORDS = 0.8
LEVEL = 19

FOUND_DDL = (
    "doc_id long, start long, length long, block string, license string, "
    "reduction double, same_words double, differences string"
)
FOUND = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("block", pa.string()),
     ("license", pa.string()), ("reduction", pa.float64()), ("same_words", pa.float64()), ("differences", pa.string())]
)


def plain_word(word: str) -> str:
    """``word`` in one spelling: lower case, and versions as ``2`` for ``v2.0``."""
    word = word.lower()
    version = VERSION.fullmatch(word)
    return version[1] if version else SPELLINGS.get(word, word)


def misspelt(name: str, word: str) -> bool:
    """Whether ``word`` is ``name`` with letters swapped, or a long name with a slip."""
    if not (name.isalpha() and word.isalpha() and len(name) > 2):
        return False
    return sorted(name) == sorted(word) or (len(name) > 4 and SequenceMatcher(None, name, word).ratio() > 0.8)


class Found(NamedTuple):
    """A confirmed notice; ``start`` and ``length`` are in characters."""

    start: int
    length: int
    block: str
    license: str
    reduction: float
    same_words: float
    differences: str


class Notice:
    """The standard wording of a notice, and where it names the license."""

    def __init__(self, license: str, marked: str, short: bool = False, alone: bool = False) -> None:
        self.license, self.text = license, re.sub("[{}]", "", marked)
        self.short, self.alone = short, alone  # its words in a row; no other word on its lines
        self.words, self.names = [], []
        for i, part in enumerate(re.split("[{}]", marked)):
            words = [plain_word(w) for w in WORDS.findall(part)]
            if i % 2:
                self.names.append((len(self.words), len(self.words) + len(words)))
            self.words += words
        self.counts = Counter(self.words)
        self.least = LEAST_SAME_WORDS * len(self.words)
        self.longest = len(self.words) + (0 if short else SLACK)

    def renamed(self, changes: list[tuple[str, int, int, int, int]], words: list[str], known: set[str]) -> bool:
        """Whether differences touch the words that name the license."""
        for kind, a, b, c, d in changes:
            for first, last in self.names:
                inside = first < a < last if kind == "insert" else a < last and b > first
                if kind == "equal" or not inside:
                    continue
                lacks = self.words[max(a, first) : min(b, last)]
                # Of words in place of others, only those in the name's own place count.
                has = words[c + max(first - a, 0) : d] if b <= last else words[c : c + last - a] if a >= first else words[c:d]
                if len(lacks) == len(has) and all(x == y or (y not in known and misspelt(x, y)) for x, y in zip(lacks, has)):
                    continue
                if not OPTIONAL.issuperset(lacks + has):
                    return True
        return False

    def places(self, words: list[str], begin: int, end: int, known: set[str]) -> Iterator[tuple[int, int, int, int, int, str]]:
        """Where ``words[begin:end]`` has this notice.

        Gives the first and last word of the notice and of the part that tells
        it from others, the number of same words, and the differences.
        """
        if (self.counts & Counter(words[begin:end])).total() < self.least:
            return
        part = words[begin:end]
        matcher = SequenceMatcher(None, self.words, part, autojunk=False)
        changes = matcher.get_opcodes()
        equal = [change for change in changes if change[0] == "equal"]
        same = sum(b - a for _, a, b, _, _ in equal)
        first, last = equal[0][3], equal[-1][4]
        # Words before the first and after the last shared one are not part of the notice.
        changes = [c for i, c in enumerate(changes) if c[0] != "insert" or 0 < i < len(changes) - 1]
        if same >= self.least and last - first <= self.longest and not self.renamed(changes, part, known):
            named = [c + i - a for _, a, b, c, _ in equal for i in range(a, b) if any(x <= i < y for x, y in self.names)]
            differences = "; ".join(
                f"[{' '.join(self.words[a:b])}] > [{' '.join(part[c:d])}]" for kind, a, b, c, d in changes if kind != "equal"
            )
            yield begin + first, begin + last, begin + min(named, default=first), begin + max(named, default=last - 1) + 1, same, differences
        else:
            longest = max(equal, key=lambda c: c[2] - c[1])
            first, last = longest[3], longest[4]
        yield from self.places(words, begin, begin + first, known)
        yield from self.places(words, begin + last, end, known)


def short_notices(license: str) -> Iterator[Notice]:
    """Labels and headings that name a license in a few words."""
    for name in dict.fromkeys((license, GNU_NAME.sub(r"\1v\2", license))) if license not in UNNAMED else ():
        yield Notice(license, f"SPDX-License-Identifier: {{{name}}}", short=True)
        yield Notice(license, f"Licensed under {{{name}}}", short=True)
        yield Notice(license, f"License: {{{name}}}", short=True, alone=True)
    for heading in HEADINGS.get(license, ()):
        yield Notice(license, f"{{{heading}}}", short=True, alone=True)


def stands(notice: Notice, text: str, start: int, stop: int) -> bool:
    """Whether what surrounds ``text[start:stop]`` lets it be the notice."""
    if notice.short and LONGER_NAME.match(text, stop):
        return False
    if not notice.alone:
        return True
    before = text[text.rfind("\n", 0, start) + 1 : start]
    after = text[stop:].partition("\n")[0] if stop < len(text) else ""
    return not WORDS.search(before) and not WORDS.search(after)


class NoticeFinder:
    """Finds the notices of all licenses in texts."""

    def __init__(self) -> None:
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        self.notices = [Notice(name, marked) for name, notices in NOTICES.items() for marked in notices]
        self.notices += [notice for name in NOTICES for notice in short_notices(name)]
        self.sizes = [len(self.plain.compress(notice.text.encode())) for notice in self.notices]
        self.known = {word for notice in self.notices for a, b in notice.names for word in notice.words[a:b]}
        self.templates = {}
        for name in NOTICES:
            wording = "\n".join(notice.text for notice in self.notices if notice.license == name)
            known = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.templates[name] = zstandard.ZstdCompressor(level=LEVEL, dict_data=known)

    def find(self, text: str | None) -> list[Found]:
        """The notices in ``text``, in text order."""
        cues = [cue.start() for cue in CUES.finditer(text or "")]
        if not cues:
            return []
        spans = [word.span() for word in WORDS.finditer(text)]
        words = [plain_word(text[a:b]) for a, b in spans]
        candidates, at, done = {}, 0, -1
        for cue in cues:
            while at < len(spans) and spans[at][1] <= cue:
                at += 1
            if at >= done:
                done = at + STEP
                for order, begin, end, saved in self.windows(text, spans, words, at):
                    notice = self.notices[order]
                    for first, last, *core, same, differences in notice.places(words, begin, end, self.known):
                        if not stands(notice, text, spans[first][0], spans[last - 1][1]):
                            continue
                        key = (-saved, -same, last - first, order, first, last)
                        candidates[key] = (*core, saved / self.sizes[order], same / len(notice.words), differences)
        taken, found = set(), []
        for (*_, order, first, last), (a, b, reduction, share, differences) in sorted(candidates.items()):
            if taken.isdisjoint(range(a, b)):
                taken.update(range(a, b))
                start, stop = spans[first][0], spans[last - 1][1]
                found.append(Found(start, stop - start, text[start:stop], self.notices[order].license, reduction, share, differences))
        return sorted(found)

    def windows(self, text: str, spans: list[tuple[int, int]], words: list[str], at: int) -> Iterator[tuple[int, int, int, int]]:
        """Notices that the text around word ``at`` may have: number, window and bytes saved."""
        for order, notice in enumerate(self.notices):
            reach = len(notice.words) + SLACK
            begin, end = max(at - reach, 0), min(at + STEP + reach, len(words))
            near = set(words[begin:end])
            if sum(word in near for word in notice.words) >= notice.least:
                data = text[spans[begin][0] : spans[end - 1][1]].encode()
                saved = len(self.plain.compress(data)) - len(self.templates[notice.license].compress(data))
                if saved >= LEAST_REDUCTION * self.sizes[order]:
                    yield order, begin, end, saved


def find_licenses(docs: DataFrame) -> DataFrame:
    """The license notices of all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder()
        for batch in batches:
            rows = [
                (doc_id, *found)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                for found in finder.find(text.as_py())
            ]
            columns = list(zip(*rows)) or [()] * len(FOUND)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FOUND)], schema=FOUND)

    ship_code()
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FOUND_DDL)


def licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in the ``documents`` table."""
    return find_licenses(read_table(spark, data_dir, "documents"))
