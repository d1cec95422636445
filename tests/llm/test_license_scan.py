import random
import re

from ledgerflow.llm import license_scan
from ledgerflow.llm.license_scan import PHRASES

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    found = WORD.findall((text or "").encode().lower())
    hits = []
    for phrase, label in PHRASES:
        p = phrase.encode().split()
        hits += [(label, i, i + len(p)) for i in range(len(found)) if found[i : i + len(p)] == p]
    return len(found), sorted(hits)


def test_phrases_same_as_comparing_every_place(spark):
    rng = random.Random(2)
    parts = ["under", "the", "mit", "license", "Apache", "version", "2", "CC", "by", "nc", "é", "reserved", "cc by nc", "under the MIT License", "gnu"]
    texts = [None, "", "...", "x" * 5000, "under the mit license under the mit license", "CC-BY-NC", "cc by nc by nc", "2" * 9]
    texts += [rng.choice([" ", ", ", "\n"]).join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(400)]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, phrases int")
    out = license_scan.scan(rows).collect()
    assert len(out) == len(texts)
    for r in out:
        assert (r.n_words, sorted((s.label, s.first_word, s.end_word) for s in r.phrases)) == plain(texts[r.doc_id])


def test_templates_survive_small_edits(spark):
    mit = license_scan.TEMPLATES[0][0]
    edited = mit.replace("free of charge", "at no charge").replace("associated", "all related")
    texts = [f"some words {mit} and more", f"Intro. {edited}", "permission is hereby granted", "All rights reserved.", "This work is licensed under the GNU General Public License, version 3."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    labels = {r.doc_id: [s.label for s in r.templates] for r in license_scan.scan(rows).collect()}
    assert labels == {0: ["mit"], 1: ["mit"], 2: [], 3: ["all-rights-reserved"], 4: ["gpl"]}


def test_licences_with_nearly_the_same_wording(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation"
    stated = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License": ["cc-by"],
        "This work is licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License": ["cc-by-sa"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": ["cc-by-nc"],
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike licence": ["cc-by-nc-sa"],
        "Licensed under a Creative Commons Zero dedication": ["cc0"],
        gnu.format(""): ["gpl"], gnu.format("Lesser"): ["lgpl"], gnu.format("Affero"): ["agpl"],
        "# SPDX-License-Identifier: MIT": ["mit"], "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"], "SPDX-License-Identifier: Other": [],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "Licensed under a creative arrangement": [], "": [],
    }
    texts = [*stated, ". And now: ".join(stated)]
    rows = spark.createDataFrame(list(enumerate([*texts, *texts])), "doc_id int, text string")
    found = {r.doc_id: [s.label for s in r.templates] for r in license_scan.scan(rows).collect()}
    for i, text in enumerate([*texts, *texts]):
        assert found[i] == stated.get(text, [label for labels in stated.values() for label in labels]), text


def test_empty_table(spark):
    assert license_scan.scan(spark.createDataFrame([], "doc_id int, text string")).count() == 0
