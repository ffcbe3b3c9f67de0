"""Corpus jobs on small invented rows with nulls, copies and empty tables, and on the test tables."""

import hashlib
import os

import numpy as np
import pytest
import xxhash

from tessera.llm import components, decontamination, licences, perspectives, queries, repeated_text, sentencepiece_bpe, similar_vectors, simhash, toxicity


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="module", autouse=True)
def prepared(spark):
    queries.prepare(spark)


def texts(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, spans int")


ODD = [(1, None, "x", 1), (2, "", None, None), (3, "word", "y", 2), (3, "word", "y", 2), (None, "word", "z", 3)]


def test_operators_take_odd_rows_and_empty_tables(spark):
    vocabulary = queries.piece_vocabulary()
    benchmark = spark.createDataFrame([(1, None), (None, "word"), (2, "word")], "item_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
    for rows in (ODD, []):
        docs = texts(spark, rows)
        model = toxicity.train_toxicity(docs, labels)
        for found in (sentencepiece_bpe.encode_documents(docs, vocabulary), decontamination.find_contamination(docs, benchmark),
                      simhash.simhash_groups(docs), repeated_text.remove_repeated_text(docs), licences.find_licences(docs), toxicity.score_toxicity(docs, model)):
            assert found.count() == len(rows)
    hits = {r.doc_id: (r.n_hit, r["items"], r.contaminated) for r in decontamination.find_contamination(texts(spark, ODD), benchmark).collect()}
    assert hits[3] == (1, ["2"], True) and hits[1] == (0, [], False)


def test_components_follow_long_chains(spark, monkeypatch):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    for few in (10_000, 0):
        monkeypatch.setattr(components, "_FEW_LINKS", few)
        named = components.connected_components(links).collect()
        assert len(named) == 63 and len({r.component for r in named}) == 2


def test_fingerprints_and_groups_equal_a_comparison_of_all_pairs(spark):
    rows = spark.read.parquet(f"{folder('odd')}/documents.parquet").select("doc_id", "text").dropna(subset=["doc_id"]).collect()

    def plain(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = np.array([plain(r.text) for r in rows], np.uint64)
    ids, group = np.array([r.doc_id for r in rows]), np.arange(len(rows))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    first = ids.copy()
    while (lower := np.where(near, first[None, :], 1 << 60).min(axis=1)).tolist() != first.tolist():
        first = lower
    got = sorted((r.doc_id, int(r.fingerprint, 16), r.component_id) for r in queries.simhash_components(spark, folder("odd")).dropna(subset=["doc_id"]).collect())
    assert got == sorted(zip(ids.tolist(), prints.tolist(), first.tolist()))


def test_repeated_text_equals_a_scan_of_all_strings(spark):
    rows = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{folder('sf0.001')}/documents.parquet").collect()]
    first = {}
    for doc, text in sorted(rows):
        for p in range(len(text) - 49):
            first.setdefault(text[p:p + 50], doc)
    want = {}
    for doc, text in rows:
        gone = bytearray(len(text))
        for p in range(len(text) - 49):
            if first[text[p:p + 50]] < doc:
                gone[p:p + 50] = b"1" * 50
        want[doc] = (sum(map(bool, gone)), hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest())
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in queries.documents_without_repeats(spark, folder("sf0.001")).collect()} == want


def test_similar_vectors_are_linked(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    rows = [(k, [float(x) for x in centres[k % 60] + 0.1 * rng.normal(size=16)]) for k in range(600)]
    rows += [(600, rows[0][1]), (601, None), (602, [0.0] * 16), (603, [float("nan")] * 16), (604, [None] + [1.0] * 15)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in similar_vectors.link_similar_vectors(frame, overlap=2).collect()}
    x = np.array([v for _, v in rows[:601]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = (x @ x.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[k].n_links for k in range(601)])
    assert (found <= want).all() and found.sum() >= 0.95 * want.sum()
    assert all(got[k].n_links == 0 and got[k].kept for k in range(601, 605))


def test_pairs_beside_a_large_group_are_linked(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(501, 64))
    x = np.vstack([centres[:1] + 0.1 * rng.normal(size=(500, 64)), np.repeat(centres[1:], 2, axis=0) + 0.1 * rng.normal(size=(1000, 64))])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b = similar_vectors.range_search(x, similar_vectors.pruned_neighbours(x), 0.9)
    found = np.zeros((1500, 1500), bool)
    found[a, b] = found[b, a] = True  # a link is found from either end
    assert (found == (x @ x.T >= 0.9)).all()


def test_links_that_the_search_misses_are_found_by_comparing_all(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(101, 16))
    x = np.vstack([centres[:1] + 0.02 * rng.normal(size=(100, 16)), np.repeat(centres[1:], 2, axis=0) + 0.02 * rng.normal(size=(200, 16))])
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    search = similar_vectors.find_links
    monkeypatch.setattr(similar_vectors, "find_links", lambda *a: search(*a).where("b < 100"))  # the large group alone
    monkeypatch.setattr(similar_vectors, "_BLOCK_ROWS", 70)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got = {r.vec_id: r.n_links for r in similar_vectors.link_similar_vectors(frame).collect()}
    assert [got[k] for k in range(300)] == ((x @ x.T >= 0.9).sum(axis=1) - 1).tolist()


def test_held_out_toxicity(spark):
    # the largest test table: with a few dozen toxic rows in four languages there is little to learn
    labels = spark.read.parquet(f"{folder('sf0.1')}/labels.parquet").where("toxic IS NOT NULL")
    rows = queries.toxicity_scores(spark, folder("sf0.1")).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.95 * len(rows)


def test_licence_rules_take_the_longest_sequence(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
           "The above copyright notice and this permission notice shall be included in all copies.")
    rows = [(1, mit), (2, "Text.\nLicensed under CC BY-NC 4.0. More"), (3, "Licensed under the Apache License, Version 2.0.\nAll rights reserved."), (4, "the licence fee")]
    got = {r.doc_id: r.licences for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: ["Apache-2.0", "all-rights-reserved"], 4: []}


BSD = """Copyright (c) 1990 The Regents. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software."""
GPL = """This program is free software: you can redistribute it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


def test_licence_sentences_run_over_line_breaks(spark):
    rows = [(1, BSD), (2, GPL), (3, "/*\n * " + BSD.replace("\n", "\n * ")), (4, "-- " + GPL.replace("\n", "\n-- ")), (5, "MIT License\nApache License 2.0")]
    got = {r.doc_id: r.licences for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    bsd, gpl = ["all-rights-reserved", "BSD-3-Clause"], ["GPL-3.0-or-later"]
    assert got == {1: bsd, 2: gpl, 3: bsd, 4: gpl, 5: ["MIT", "Apache-2.0"]}


def test_every_known_licence_sentence_is_looked_at(spark):
    rows = [(1, "Released under CC BY-SA 4.0."), (2, "Released under CC0."), (3, "Creative\nCommons Zero"),
            (4, "Neither the name of the University nor the names of its contributors may be used to endorse or promote products."),
            (5, "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is granted.")]
    got = {r.doc_id: r.sentences for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["cc-by-sa-4.0"], 2: ["cc0"], 3: ["cc0"], 4: ["bsd-names"], 5: ["isc-grant"]}


def test_each_speaker_becomes_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, None, None, "who"), (None, 0, "system", "x")]  # invented turns
    got = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("speaker").collect()
    assert [(r.conv_id, r.speaker, r.trained) for r in got] == [(1, "ann", [False, False, True, False]), (1, "bob", [False, False, False, True])]
    assert got[0].text == ("<|start|>user name=unknown\nwho<|end|>\n<|start|>system\nBe kind.<|end|>\n"
                           "<|start|>assistant\nHi <\\|end|><|end|>\n<|start|>user name=bob\n<|end|>\n")


def test_parts_of_a_long_dialogue_know_all_speakers_and_the_opening(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yes"), (1, 4, None, "who"), (2, 0, "eve", "Alone")]  # invented turns
    got = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), turns_each=2).collect()
    assert sorted((r.conv_id, r.part, r.speaker, len(r.pieces)) for r in got) == [
        (1, 0, "ann", 2), (1, 0, "bob", 2), (1, 1, "ann", 2), (1, 1, "bob", 2), (1, 2, "ann", 2), (1, 2, "bob", 2), (2, 0, "eve", 1)]
    assert all(r.pieces[0] == "<|start|>system\nBe kind.<|end|>\n" and not r.trained[0] for r in got if r.conv_id == 1)
