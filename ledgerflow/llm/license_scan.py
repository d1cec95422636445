"""Licence statements in texts, found with a generalised suffix automaton of licence wording.

The automaton holds every run of words that occurs in any template. Streaming a text through it
gives the matching statistics: at each word, the length of the longest run ending there that
some template contains. Maximal matches of at least ``MIN_MATCH`` words are then chained when
they follow each other closely in one template, and a chain that covers enough of its template
labels the text. Licences that share most of their wording are told apart by the words that a chain
must hold, such as "lesser"; of chains that overlap, the one with the most matched words counts. Short fixed phrases are templates too, found wherever the statistics contain
them whole. Only stretches made of template words can match, so the automaton never sees the rest.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import ALPHANUMERIC, read, slices, words

#: Phrases whose every occurrence counts, and the licence that each names.
PHRASES = [("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")]

#: Terms of Creative Commons licences, and the label of each.
CREATIVE_COMMONS = [
    ("attribution", "cc-by"),
    ("attribution sharealike", "cc-by-sa"),
    ("attribution share alike", "cc-by-sa"),
    ("attribution noderivatives", "cc-by-nd"),
    ("attribution noderivs", "cc-by-nd"),
    ("attribution noncommercial", "cc-by-nc"),
    ("attribution non commercial", "cc-by-nc"),
    ("attribution noncommercial sharealike", "cc-by-nc-sa"),
    ("attribution non commercial share alike", "cc-by-nc-sa"),
    ("attribution noncommercial noderivatives", "cc-by-nc-nd"),
    ("attribution noncommercial noderivs", "cc-by-nc-nd"),
    ("zero", "cc0"),
]

#: Variants of the GNU licence: the words before "general public license", and the label of each.
GNU = [("gnu", "gpl"), ("gnu lesser", "lgpl"), ("gnu library", "lgpl"), ("gnu affero", "agpl")]

#: Short identifiers as they stand after "SPDX-License-Identifier:", and the label of each.
IDENTIFIERS = [
    ("mit", "mit"), ("apache 2 0", "apache-2"), ("bsd 2 clause", "bsd"), ("bsd 3 clause", "bsd"), ("isc", "isc"), ("mpl 2 0", "mpl"),
    ("gpl 2 0", "gpl"), ("gpl 3 0", "gpl"), ("lgpl 2 1", "lgpl"), ("lgpl 3 0", "lgpl"), ("agpl 3 0", "agpl"), ("cc0 1 0", "cc0"),
    ("cc by 4 0", "cc-by"), ("cc by sa 4 0", "cc-by-sa"), ("cc by nc 4 0", "cc-by-nc"), ("unlicense", "unlicense"),
]

#: Characteristic sentences of common licences, the label of each, and the words that must be found.
TEMPLATES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", "mit"),
    ("licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl", "mozilla"),
    ("this is free and unencumbered software released into the public domain", "unlicense", "unencumbered"),
    ("all rights reserved", "all-rights-reserved"),
    *[(f"licensed under the {name} general public license", label, name) for name, label in GNU],
    *[(f"this program is free software you can redistribute it and or modify it under the terms of the {name} general public license as published by the free software foundation", label, name) for name, label in GNU],
    *[(f"licensed under {article} creative commons {terms}", label, terms) for article in ("a", "the") for terms, label in CREATIVE_COMMONS],
    *[(f"spdx license identifier {name}", label, name) for name, label in IDENTIFIERS],
]

MIN_MATCH = 3
MAX_GAP = 4
MIN_COVER = 0.6


class Automaton:
    """Suffix automaton over the word ids of several templates."""

    def __init__(self, texts: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size, self.where = [-1], [0], [(-1, -1)]
        for t, text in enumerate(texts):
            last = 0
            for i, word in enumerate(text):
                last = self._add(last, word, (t, i + 1))

    def _state(self, size: int, link: int, edges: dict[int, int], where: tuple[int, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.size.append(size)
        self.where.append(where)
        return len(self.next) - 1

    def _split(self, at: int, word: int, old: int) -> int:
        copy = self._state(self.size[at] + 1, self.link[old], dict(self.next[old]), self.where[old])
        self.link[old] = copy
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _add(self, last: int, word: int, where: tuple[int, int]) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.size[known] == self.size[last] + 1 else self._split(last, word, known)
        new = self._state(self.size[last] + 1, 0, {}, where)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            old = self.next[at][word]
            self.link[new] = old if self.size[old] == self.size[at] + 1 else self._split(at, word, old)
        return new

    def statistics(self, text: list[int]) -> Iterator[tuple[int, int]]:
        """For each word: the state reached, and the words matched up to and with this one."""
        state = length = 0
        for word in text:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.size[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length


def _hashes(text: str) -> list[int]:
    data = np.frombuffer(text.encode(), np.uint8)
    return words(data, np.array([0, len(data)]), ALPHANUMERIC).hashes.tolist()


class Scanner:
    """The automaton of phrases and templates, with what is needed to read its matches."""

    def __init__(self, phrases: tuple[tuple[str, str], ...], templates: tuple[tuple[str, ...], ...]):
        texts = [_hashes(t[0]) for t in phrases + templates]
        self.labels = [t[1] for t in phrases + templates]
        self.n_phrases, self.lengths = len(phrases), [len(t) for t in texts]
        self.vocabulary = np.array(sorted({w for t in texts for w in t}), dtype=np.uint64)
        number = {w: i for i, w in enumerate(self.vocabulary.tolist())}
        numbered = [[number[w] for w in t] for t in texts]
        self.automaton = automaton = Automaton(numbered)
        self.shortest = min([MIN_MATCH, *self.lengths[: self.n_phrases]])
        # Every run of MIN_MATCH words or more of a template, to place a match in all that hold it.
        self.places: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
        for t, text in enumerate(numbered[self.n_phrases :]):
            for i in range(len(text) - MIN_MATCH + 1):
                self.places[tuple(text[i : i + MIN_MATCH])].append((t, i))
        self.templates = numbered[self.n_phrases :]
        # Places in each template of the words that a chain must hold.
        wanted = [set(_hashes(t[2])) if len(t) > 2 else set() for t in templates]
        self.needed = [{i for i, w in enumerate(t) if w in ws} for t, ws in zip(texts[self.n_phrases :], wanted)]
        # A phrase ends wherever the state lies below the phrase's own in the tree of suffix links.
        home = {}
        for p, text in enumerate(numbered[: self.n_phrases]):
            state = 0
            for word in text:
                state = automaton.next[state][word]
            home.setdefault(state, []).append(p)
        self.phrases_at: list[list[int]] = []
        for state in range(len(automaton.next)):
            found, at = [], state
            while at >= 0:
                found += home.get(at, [])
                at = automaton.link[at]
            self.phrases_at.append(found)

    def scan(self, ids: np.ndarray) -> tuple[list[tuple[int, int, int]], list[tuple[str, int, int, float]]]:
        """Phrases found as (phrase, start, end), and template spans as (label, start, end, share covered).

        ``ids`` has each word's number in the vocabulary, or -1.
        """
        known = np.flatnonzero(np.diff(np.concatenate(([0], ids >= 0, [0])).astype(np.int8)))
        phrases, matches = [], []
        for a, b in known.reshape(-1, 2)[(known[1::2] - known[::2]) >= self.shortest].tolist():
            text = ids[a:b].tolist()
            before = 0
            for i, (state, length) in enumerate(self.automaton.statistics(text)):
                for p in self.phrases_at[state]:
                    if self.lengths[p] <= length:
                        phrases.append((p, a + i + 1 - self.lengths[p], a + i + 1))
                if length <= before and before >= MIN_MATCH:
                    matches.append((a + i - before, text[i - before : i]))
                before = length
            if before >= MIN_MATCH:
                matches.append((b - before, text[len(text) - before :]))
        return phrases, self._chains(matches)

    def _chains(self, matches: list[tuple[int, list[int]]]) -> list[tuple[str, int, int, float]]:
        """Join matches that continue a template, and keep chains that cover enough of it."""
        open_, done = {}, []
        for start, match in matches:
            for t, i in self.places.get(tuple(match[:MIN_MATCH]), ()):
                if self.templates[t][i : i + len(match)] != match:
                    continue
                chain, held = open_.get(t), self.needed[t].intersection(range(i, i + len(match)))
                if chain and 0 <= start - chain[1] <= MAX_GAP and 0 <= i - chain[2] <= MAX_GAP:
                    open_[t] = (chain[0], start + len(match), i + len(match), chain[3] + len(match), chain[4] | held)
                elif not chain or start >= chain[1] or len(match) > chain[3]:
                    if chain:
                        done.append((t, chain))
                    open_[t] = (start, start + len(match), i + len(match), len(match), held)
        done += open_.items()
        whole = [(t, c) for t, c in done if c[3] >= MIN_COVER * len(self.templates[t]) and c[4] == self.needed[t]]
        # Chains with most matched words first; later ones count only where no earlier one stands.
        kept: list[tuple[int, int, str, float]] = []
        for t, (start, end, _, matched, _) in sorted(whole, key=lambda x: (-x[1][3], len(self.templates[x[0]]), x[0], x[1][0])):
            at = bisect(kept, (start, end))
            if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or kept[at][0] >= end):
                kept.insert(at, (start, end, self.labels[self.n_phrases + t], matched / len(self.templates[t])))
        return [(label, start, end, share) for start, end, label, share in kept]


@lru_cache(4)
def _scanner(phrases: tuple[tuple[str, str], ...], templates: tuple[tuple[str, ...], ...]) -> Scanner:
    return Scanner(phrases, templates)


SPANS = "array<struct<label:string,first_word:bigint,end_word:bigint,cover:double>>"


def scan(texts: DataFrame, key: str = "doc_id", text: str = "text", phrases: list[tuple[str, str]] = PHRASES, templates: list[tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Find licence wording in each text: (key, ``n_words``, ``phrases``, ``templates``).

    Both span lists hold the label, the first word, the word after the last, and the share of
    the wording that was found (1 for phrases). Words are runs of ASCII letters and digits and of
    non-ASCII characters, A-Z lower-cased. Phrase spans are complete: every place counts, also
    overlapping ones. A null text counts as empty and has no words; repeated rows are scanned as
    they are, and other columns are left out.
    """
    phrases, templates = tuple(map(tuple, phrases)), tuple(map(tuple, templates))
    rows = texts.select(texts[key].alias("key"), texts[text].cast("string").alias("text"))
    of_key = rows.schema["key"].dataType.simpleString()
    spans = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("cover", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(phrases, templates)
        vocabulary = scanner.vocabulary
        for batch in batches:
            for at, data, bounds in slices(batch.column(1)):
                found = words(data, bounds, ALPHANUMERIC)
                ids = np.searchsorted(vocabulary, found.hashes).clip(max=len(vocabulary) - 1)
                ids = np.where(vocabulary[ids] == found.hashes, ids, -1)
                phrase_spans, template_spans = [], []
                for a, b in zip(found.first[:-1], found.first[1:]):
                    hits, chains = scanner.scan(ids[a:b])
                    phrase_spans.append([(scanner.labels[p], s, e, 1.0) for p, s, e in hits])
                    template_spans.append(chains)
                n = len(bounds) - 1
                names = ("label", "first_word", "end_word", "cover")
                as_rows = lambda lists: pa.array([[dict(zip(names, s)) for s in x] for x in lists], spans)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), pa.array(np.diff(found.first), pa.int64()), as_rows(phrase_spans), as_rows(template_spans)],
                    names=["key", "n_words", "phrases", "templates"],
                )

    return rows.mapInArrow(run, f"key {of_key}, n_words bigint, phrases {SPANS}, templates {SPANS}").withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document states, with the number and place of the fixed phrases.

    ``score`` is the largest share of a phrase or template that the document holds.
    """
    found = scan(read(spark, root, "documents"))
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "templates.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.cover", "templates.cover")), F.lit(0.0)).alias("score"),
    )
