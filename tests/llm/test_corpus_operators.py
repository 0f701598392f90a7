"""Every corpus operator against a brute-force version or an exact round trip."""

from __future__ import annotations

import io
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thalassa.llm import bpe, exact_dedup, languages, licenses, packing, quality, simhash, token_files, toxicity, winnowing
from thalassa.llm.components import smallest_reachable
from thalassa.llm.token_ids import LibraryEncoder, tokenizer_path

WORDS = tokenizer_path("word_bpe_49k.json")
BYTES = tokenizer_path("byte_bpe_50k.json")

# Made-up texts with everything that is odd: missing, empty, blank, repeated,
# very long, without spaces, with special tokens and characters of many kinds.
ODD_TEXTS = [
    None, "", " ", "\n\t ", "one", "one two", "the same text twice", "the  same\ttext twice", "the same text twice",
    "word " * 60_000, "x" * 50_000, "漢字" * 500, "<|endoftext|>a<|startoftext|> b", "ΟΔΟΣ Σ İ é ß ﬁ ½", "a\x1cb\x1f \x00",
    "🙂🙂 don't I'LL", "a  b \n\n c ", "Released under the MIT License.", "1234 5678", "!!! ??? ...",
]
# Names that the operators use for columns of their own.
CLASHING = ["hash", "content", "score", "label", "range", "guest", "node", "component", "fingerprint", "kept", "start", "ids"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "en" if i % 2 else None, i % 2) for i, text in enumerate(ODD_TEXTS)] + [(6, ODD_TEXTS[6], None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, flag int")
    return docs.withColumns({name: F.lit("own") for name in CLASHING})


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, None if i == 3 else i % 2) for i in range(15)], "doc_id long, quality int, toxic int")


def operators(labels):
    return {
        "fingerprints": winnowing.compare_with_edits,
        "sequences": lambda d: packing.training_sequences(d, WORDS).dropDuplicates(["doc_id", "start", "sequence_id", "offset"]),
        "languages": lambda d: languages.identify_languages(d, languages.train_languages(d)),
        "round trips": lambda d: bpe.token_round_trips(d, WORDS),
        "near copies": simhash.near_copies,
        "quality": lambda d: quality.score_quality(d, quality.train_quality(d, labels)),
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.train_toxicity(d, labels)),
        "exact copies": exact_dedup.copy_groups,
    }


def test_odd_rows_and_empty_tables(odd, labels, tmp_path):
    every = sorted([*range(len(ODD_TEXTS)), 6])
    for name, run in operators(labels).items():
        got = sorted(row["doc_id"] for row in run(odd).collect())
        assert (set(got) == set(every)) if name == "sequences" else (got == every), name
        assert run(odd.limit(0)).collect() == [], name
    assert [r["license"] for r in licenses.find_licenses(odd).collect()] == ["MIT"]
    assert licenses.find_licenses(odd.limit(0)).collect() == []
    assert len(token_files.token_files(odd, BYTES, str(tmp_path / "a")).collect()) == len(every)
    assert token_files.token_files(odd.limit(0), BYTES, str(tmp_path / "b")).collect() == []


def test_filters_return_all_columns(odd, labels):
    for kept in (exact_dedup.drop_copies(odd), simhash.drop_near_copies(odd),
                 toxicity.drop_toxic(odd, toxicity.train_toxicity(odd, labels)),
                 quality.drop_poor(odd, quality.train_quality(odd, labels))):
        assert kept.columns == odd.columns
        assert all(row[name] == "own" for row in kept.collect() for name in CLASHING)


def test_copy_groups(odd):
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.copy_groups(odd).collect()}
    assert got[0] == (0, 2, True) and got[1] == (0, 2, False)
    assert got[2] == (2, 2, True) and got[3] == (2, 2, False)
    assert got[6] == (6, 4, True) and got[7] == got[8] == (6, 4, False)


def test_winnowing_keeps_what_its_definition_says(spark):
    random.seed(3)
    texts = [" ".join(random.choices("ab bc cd de ef fg".split(), k=n)) for n in (0, 1, 4, 5, 7, 8, 9, 40, 300)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", winnowing.winnow(F.col("text")).alias("k"))
    for text, kept in rows.collect():
        units = text.split()
        grams = [winnowing_hash(spark, units[i : i + 5]) for i in range(len(units) - 4)] if len(text) < 60 else None
        positions = [winnowing.POSITIONS - (x & winnowing.POSITIONS) for x in kept]
        if grams:
            windows = [range(i, min(i + 4, len(grams))) for i in range(max(1, len(grams) - 3))]
            expected = dict.fromkeys(min(w, key=lambda j: (grams[j], -j)) for w in windows)
            assert positions == list(expected)
        assert positions == sorted(positions)
        # Each window of 4 grams has a kept one, which is the guarantee for shared passages.
        assert all(b - a <= 4 for a, b in zip(positions, positions[1:]))


def winnowing_hash(spark, units):
    return spark.range(1).select(F.shiftrightunsigned(F.xxhash64(F.array(*map(F.lit, units))), 33)).first()[0]


def test_winnowing_finds_passages_without_spaces_at_any_offset(spark):
    random.seed(7)
    pairs = []
    for alphabet in ("天地玄黃宇宙洪荒日月盈昃辰宿列張", "あいうえおかきくけこサシスセソ", "กขคงจฉชซญดตถทธน", "abcdefghijklmnop"):
        text = "".join(random.choices(alphabet, k=600))
        pairs.append((text, alphabet[0] + text))
    word = "Donaudampfschifffahrtsgesellschaft"
    pairs.append((f"eins zwei drei vier {word} a b c d", f"one two three four {word} e f g h"))
    hashes = [winnowing.gram_hashes(winnowing.winnow(F.col(c))) for c in ("a", "b")]
    *shared, apart = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(winnowing.likeness(*hashes)).collect()]
    assert min(shared) > 0.95 and apart == 0


def test_edits_against_python(spark):
    docs = [(i * 3, f"text {i} " * (i % 5)) for i in range(40)]
    got = {r["doc_id"]: r for r in winnowing.compare_with_edits(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    import hashlib

    for (doc_id, text), (_, following) in zip(docs, [docs[-1], *docs[:-1]]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[doc_id]["near_edited"] == 1) or edited != text


def test_languages_reject_texts_far_from_all(spark):
    random.seed(8)
    words = {"en": "the and water house with this that from river".split(), "de": "der und wasser haus mit diese dass von fluss".split()}
    rows = [(i, " ".join(random.choices(words[lang], k=40)), lang) for i in range(150) for lang in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train_languages(docs)
    odd = [(1, "qxz zqj xkq jjq vzx " * 9, None), (2, "1234", None), (3, None, None)]
    found = languages.identify_languages(spark.createDataFrame(odd, docs.schema), model).orderBy("doc_id").collect()
    assert all(r["rejected"] for r in found)
    assert [r["lang_pred"] == "und" for r in found] == [False, True, True]
    known = languages.identify_languages(docs, model).where("not rejected").count()
    assert 0.97 * len(rows) < known <= len(rows)


def test_encoders_equal_the_library():
    random.seed(1)
    alphabet = list("ab Z\n\t'sre.!1é́ \x85\xa0\x1fΣσ漢🙂&")
    texts = [t or "" for t in ODD_TEXTS] + ["".join(random.choices(alphabet, k=random.randint(1, 40))) for _ in range(1500)]
    for path, encoder in ((WORDS, bpe.WordEncoder(WORDS)), (WORDS, LibraryEncoder(WORDS)), (BYTES, LibraryEncoder(BYTES))):
        library = Tokenizer.from_file(path)
        expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected
        if isinstance(encoder, bpe.WordEncoder):
            assert list(map(encoder.decode, expected)) == [library.decode(ids, skip_special_tokens=False) for ids in expected]


def test_a_word_is_encoded_once_whatever_follows_it():
    encoder = LibraryEncoder(BYTES)
    words = ["house", "wasser", "été", "river"]
    text = " ".join(a + mark + b for a in words for b in words for mark in (". ", ", ", "\n", ".\n", "! "))
    assert encoder.encode([text])[0] == np.array(Tokenizer.from_file(BYTES).encode(text).ids, "<u4").tobytes()
    assert len(encoder.known) <= 2 * len(words) + 5  # with and without a space; marks, line end and empty text


def test_packing_places_each_token_once():
    random.seed(5)
    packer = packing.TierPacker(1 << 40)
    docs = {i: np.arange(random.choice([1, 3, 200, 256, 257, 900, 2048, 5000])).astype("<u4").tobytes() for i in range(900)}
    for doc_id, ids in docs.items():
        packer.add(doc_id, ids)
    packer.finish()
    pieces, sequences, groups = {}, {}, {}
    for doc_id, start, length, total, ids, sequence, offset, window, group in packer.rows:
        assert len(ids) == 4 * length and total == len(docs[doc_id]) // 4
        pieces.setdefault(doc_id, []).append((start, ids))
        assert offset == sequences.setdefault(sequence, [0, window])[0]
        sequences[sequence][0] += length
        groups.setdefault(group, set()).add(sequence)
    assert {i: b"".join(ids for _, ids in sorted(p)) for i, p in pieces.items()} == docs
    assert sum(filled != window for filled, window in sequences.values()) <= 1
    totals = sorted(sum(sequences[s][1] for s in group) for group in groups.values())
    assert totals[len(packing.TIERS) :] == [packing.STEP_TOKENS] * (len(totals) - len(packing.TIERS))


def test_token_file_opens_at_a_document_and_notices_damage():
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out)
    docs = {i: np.arange(i * 50, dtype="<u4").tobytes() for i in range(30)}
    for doc_id, ids in docs.items():
        writer.add(doc_id, ids)
    writer.finish()
    data = out.getvalue()
    assert {i: ids for i, _, ids in token_files.read_documents(io.BytesIO(data), len(data))} == docs
    [(_, start, ids)] = token_files.read_documents(io.BytesIO(data), len(data), {20})
    assert ids == docs[20] and start == sum(len(docs[i]) for i in range(20)) // 4
    with pytest.raises(Exception):
        list(token_files.read_documents(io.BytesIO(b"\0" * 40 + data[40:]), len(data)))


def test_simhash_fingerprint_and_groups(spark):
    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ("", "A", "a b", "a b c", "One two Three four five É one two Three"):
        assert simhash.text_fingerprint(text) == brute(text)

    random.seed(2)
    marks = {random.getrandbits(64) for _ in range(60)}
    for mark in list(marks)[:20]:  # chains of near copies
        for _ in range(8):
            mark ^= 1 << random.randrange(64) | 1 << random.randrange(64)
            marks.add(mark)
    marks |= {min(marks) ^ 1 << k for k in range(0, 64, 2)}  # a crowded cell
    marks = sorted(marks)
    signed = [(i, m - (1 << 64) if m >> 63 else m) for i, m in enumerate(marks)]
    links = simhash.near_links(spark.createDataFrame(signed, "node long, fingerprint long"))
    got = {r["node"]: r["component"] for r in smallest_reachable(links).collect()}
    near = [(i, j) for i, a in enumerate(marks) for j, b in enumerate(marks) if (a ^ b).bit_count() <= 2]
    group, before = list(range(len(marks))), None
    while group != before:
        before = group.copy()
        for i, j in near:
            group[i] = group[j] = min(group[i], group[j])
    assert [got.get(i, i) for i in range(len(marks))] == group


def test_license_wording():
    text = "code\nThis is licensed under the Apache License, Version 2.0 today.\nno notice here\nReleased under the MTI License."
    finder = licenses.NoticeFinder()
    found = finder.find(text)
    assert len(found) == 2
    assert found[0].license == "Apache-2.0" and found[0].differences == ""
    assert found[1].license == "MIT" and found[1].differences == "[mit] > [mti]"
    assert finder.find("a driving license is not a notice") == []


# Standard wordings as files have them, wrapped; the copyright holder is made up.
WRAPPED_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
WRAPPED_BSD = """Copyright (c) 2020, Some One. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
WRAPPED_GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""


def licenses_in(text):
    return [found.license for found in licenses.NoticeFinder().find(text)]


def test_license_notices_over_several_lines():
    assert licenses_in(WRAPPED_MIT) == ["MIT"]
    assert "BSD-3-Clause" in licenses_in(WRAPPED_BSD)
    assert licenses_in(WRAPPED_GPL) == ["GPL-3.0"]


def test_license_notices_inside_long_lines():
    random.seed(6)
    prose = " ".join("".join(random.choices("abcdefghij", k=6)) for _ in range(500))
    text = f"{prose} Licensed under the Apache License, Version 2.0. {prose} Released under the MIT License. {prose}"
    assert licenses_in(text) == ["Apache-2.0", "MIT"]
    assert licenses_in("Licensed under the MIT License or the Apache License, Version 2.0.") == ["MIT", "Apache-2.0"]
    assert licenses_in("Released under the MIT License. " * 3) == ["MIT"] * 3


def test_short_license_notices():
    for text, name in {
        "SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: GPL-3.0-or-later\nint x;": "GPL-3.0",
        "My tool\n\nMIT License\n\nCopyright": "MIT", "Licensed under MIT": "MIT", "License: GPLv3": "GPL-3.0",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": "GPL-3.0",
        "                                 Apache License\n                           Version 2.0, January 2004\n": "Apache-2.0",
        "license = BSD-2-Clause": "BSD-2-Clause",
    }.items():
        assert licenses_in(text) == [name], text
    for text in ("The MIT license does not apply.", "Read the license. MIT is a university.", "Our license covers MIT and others",
                 "SPDX-License-Identifier: BSD-3-Clause-Clear"):
        assert licenses_in(text) == [], text


def test_license_names_decide():
    for kind, name in (("Lesser", "LGPL-3.0"), ("Affero", "AGPL-3.0")):
        assert licenses_in(WRAPPED_GPL.replace("GNU", f"GNU {kind}")) == [name]
        assert licenses_in(f"This work is licensed under the GNU {kind} General Public License, version 3.") == [name]
    for name in ("BSD 2-Clause License", "CC BY-ND 4.0", "CC BY-NC-SA 4.0"):
        assert licenses_in(f"Licensed under the {name}.") == [name.removesuffix(" License").replace(" ", "-")]
    for name in ("BSD 3-Clause Clear License", "Apache License, Version 1.1", "CC BY 1.0", "GNU General Public License, version 4"):
        assert licenses_in(f"This work is licensed under the {name}.") == []


def test_classifiers_on_held_out_texts():
    # Made-up words; "grobble" and its inflections stand for insults.
    random.seed(4)
    plain = "lorem ipsum dolor sit amet women muslim deaf".split()

    def text(toxic, poor):
        words = random.choices(plain, k=60) + ["grobble" + random.choice(["r", "rs", "d", ""])] * toxic
        random.shuffle(words)
        return " ".join(w.upper() + "!!" for w in words) if poor else " ".join(words).capitalize() + "."

    rows = [(i % 4 == 0, i % 3 == 0) for i in range(600)]
    texts = [text(*row) for row in rows]
    model = toxicity.fit_toxicity(texts[:400], [int(toxic) for toxic, _ in rows[:400]])
    assert [model.score(t) >= toxicity.THRESHOLD for t in texts[400:]] == [toxic for toxic, _ in rows[400:]]
    assert abs(model.score("women") - model.score("men")) < 0.01
    network = quality.fit_quality(texts[:400], [int(not poor) for _, poor in rows[:400]])
    assert [s >= quality.THRESHOLD for s in network.scores(iter(texts[400:]))] == [not poor for _, poor in rows[400:]]


def test_naming_a_group_is_not_toxic(monkeypatch):
    """Training texts in which toxicity and one group go together must not turn the term into a sign of it."""
    # Made-up words; "grobble" stands for insults.
    random.seed(9)
    plain = "lorem ipsum dolor sit amet elit sed tempor magna aliqua".split()

    def text(*more):
        words = random.choices(plain, k=30) + list(more)
        random.shuffle(words)
        return " ".join(words)

    labels = [i % 4 == 0 for i in range(600)]
    texts = [text("muslim", *["grobble"] * (random.random() < 0.9)) if toxic else text() for toxic in labels]
    neutral = [text("muslim") for _ in range(200)]

    def flagged():
        model = toxicity.fit_toxicity(texts, [int(toxic) for toxic in labels])
        return sum(model.score(t) >= toxicity.THRESHOLD for t in neutral)

    assert flagged() == 0
    monkeypatch.setattr(toxicity, "COUNTERFACTUAL", 0.0)
    assert flagged() > 100


def test_texts_without_letters_have_no_language():
    model = languages.LanguageModel(np.ones(languages.DIMENSIONS, np.float32), ["en"], np.ones((1, languages.DIMENSIONS), np.float32), np.zeros(1))
    assert model.identify(["½ ² ① Ⅷ 12 _ !", None, "", "½ a", "漢"])[0] == ["und", "und", "und", "en", "en"]


def test_gradients_of_the_passage_network():
    network = quality.PassageNetwork()
    random_numbers = np.random.default_rng(1)
    passages, starts, labels = random_numbers.normal(size=(7, quality.N_FEATURES)), np.array([0, 3, 4]), np.array([1.0, 0, 1])

    def loss():
        score = network.forward(passages, starts)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in network.gradients(network.forward(passages, starts), labels).items():
        weight = network.weights[name]
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = weight[place]
        weight[place] = before + 1e-5
        above = loss()
        weight[place] = before - 1e-5
        assert abs((above - loss()) / 2e-5 - gradient[place]) < 1e-6, name
        weight[place] = before


def test_language_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = languages.languages_job(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()


def test_pipeline(spark, sf001):
    import corpus_pipeline

    pieces = corpus_pipeline.run(spark, sf001).collect()
    kept = {r["doc_id"] for r in pieces}
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    copies = {r["doc_id"] for r in exact_dedup.copy_groups(docs).where("not kept").collect()}
    assert 0.5 * docs.count() < len(kept) < docs.count() and not kept & copies
    assert all(r["length"] > 0 for r in pieces)
