"""Find licence statements: exact phrases, and text blocks that contain a licence notice.

Notices are matched by an exact set-similarity join of templates with text
blocks: a block matches when it holds at least ``CONTAINMENT`` of a template's
distinct words. Blocks are the lines and, as notices are often wrapped, all
windows of ``WINDOW`` times a template's words, across line breaks. The words of each template are put in one global
order, rarest in the corpus first. A matching block must hold one of the first
``size - needed + 1`` words (prefix filter), have enough words at all (length
filter), and still be able to reach the needed overlap after the place of its
first shared word (positional filter); what passes is counted exactly.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.textbytes import NOT_ALPHANUMERIC, bounded_batches, hash_spans, only, slices, spans, utf8
from marketlens.sources.tables import scan_table

CONTAINMENT = 0.9
WINDOW = 1.25

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: common short notices and the openings of licence texts, as published by the licences' authors
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "mit": "Released under the MIT License",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "gpl-3.0": "licensed under the GNU General Public License version 3",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """The hashed words of each text: runs of a-z (A-Z read as such), 0-9 and characters beyond ASCII."""
    data, offsets = utf8(pa.array(texts, pa.string()))
    starts, ends = spans(data, NOT_ALPHANUMERIC)
    hashes = hash_spans(data, starts, ends, fold=True)
    bounds = np.searchsorted(starts, offsets)
    return [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def template_word_counts(docs: DataFrame, words: np.ndarray) -> dict[int, int]:
    """How often each template word occurs in the whole corpus; one count per template word leaves a task."""
    words = np.unique(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(words), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                data, _ = utf8(part.column("text"))
                found = hash_spans(data, *spans(data, NOT_ALPHANUMERIC), fold=True)
                at = np.minimum(np.searchsorted(words, found), len(words) - 1)
                counts += np.bincount(at[words[at] == found], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(counts)], names=["word", "n"])

    bounded_batches(docs.sparkSession)
    rows = only(docs, "text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {int(words[r.word]): r.n for r in rows}


class TemplateIndex:
    """Templates with their words in rarest-first order, found through their prefixes."""

    def __init__(self, templates: Mapping[str, str], counts: Mapping[int, int], containment: float):
        sets = dict(zip(templates, word_hashes(list(templates.values()))))
        self.vocabulary = np.unique(np.concatenate([*sets.values(), np.zeros(0, np.uint64)]))
        place = {int(w): i for i, w in enumerate(self.vocabulary)}
        self.templates: list[tuple[str, list[int], int]] = []
        self.widths: list[int] = []
        self.by_prefix: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for label, words in sets.items():
            ordered = [place[w] for w in sorted(set(map(int, words)), key=lambda w: (counts.get(w, 0), w))]
            needed = math.ceil(containment * len(ordered) - 1e-9)
            for position, word in enumerate(ordered[: len(ordered) - needed + 1]):
                self.by_prefix[word].append((len(self.templates), position))
            self.templates.append((label, ordered, needed))
            self.widths.append(math.ceil(WINDOW * len(words)))
        self.in_prefix = np.zeros(len(self.vocabulary), bool)
        self.in_prefix[list(self.by_prefix)] = True

    def matches(self, block: list[int], n_words: int) -> Iterator[tuple[str, float]]:
        """Labels of the templates that the block contains, with the contained share."""
        held, seen = set(block), set()
        for word in held:
            for t, position in self.by_prefix.get(word, ()):
                label, ordered, needed = self.templates[t]
                if t in seen or n_words < needed or any(w in held for w in ordered[:position]):
                    continue  # too short, or found through an earlier word of the prefix
                seen.add(t)
                if min(len(ordered) - position, len(held)) >= needed:
                    overlap = sum(w in held for w in ordered[position:])
                    if overlap >= needed:
                        yield label, overlap / len(ordered)


    def in_windows(self, at: np.ndarray, place: np.ndarray, begin: int, end: int) -> Iterator[tuple[str, int, float]]:
        """Label, first word and contained share of each template's best windows in one text.

        ``at`` are the sorted positions of the template words between ``begin``
        and ``end``, ``place`` their places in the vocabulary. Only windows
        around a prefix word are looked at, and reported ones don't overlap.
        """
        passed = [begin] * len(self.templates)
        for i in np.flatnonzero(self.in_prefix[place]):
            for t, _ in self.by_prefix[int(place[i])]:
                (label, ordered, needed), width = self.templates[t], self.widths[t]
                if at[i] < passed[t]:
                    continue
                a, z = np.searchsorted(at, [max(at[i] - width + 1, passed[t]), min(at[i] + width, end)])
                wanted = set(ordered)
                near = [(int(p), w) for p, w in zip(at[a:z], place[a:z].tolist()) if w in wanted]
                if len({w for _, w in near}) < needed:
                    continue
                overlaps = [(len({w for q, w in near[k:] if q < p + width}), -p) for k, (p, _) in enumerate(near) if p <= at[i]]
                overlap, first = max(overlaps)
                if overlap >= needed:
                    passed[t] = width - first
                    yield label, -first, overlap / len(ordered)


MATCHES = "doc_id long, n_words long, matches array<struct<kind: string, label: string, word: long, share: double>>"


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """All licence statements in every whole text of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per input row with ``n_words`` and ``matches``: each has
    its kind (``phrase`` or ``notice``), label, first word (from 0) and
    contained share. Null and empty texts have no words and no matches.
    """
    bounded_batches(docs.sparkSession)
    known = np.concatenate([*word_hashes(list(templates.values())), np.zeros(0, np.uint64)])
    index = TemplateIndex(templates, template_word_counts(docs, known) if len(known) else {}, containment)
    sequences = list(zip(phrases.values(), word_hashes(list(phrases))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = utf8(part.column("text"))
                starts, ends = spans(data, NOT_ALPHANUMERIC)
                words = hash_spans(data, starts, ends, fold=True)
                bounds = np.searchsorted(starts, offsets)
                found: list[list[dict]] = [[] for _ in range(len(part))]

                def add(kind: str, label: str, word: int, share: float) -> None:
                    text = int(np.searchsorted(bounds, word, "right")) - 1
                    found[text].append({"kind": kind, "label": label, "word": word - int(bounds[text]), "share": share})

                for label, sequence in sequences:
                    at = np.flatnonzero(words[: max(len(words) - len(sequence) + 1, 0)] == sequence[0])
                    for k in range(1, len(sequence)):
                        at = at[words[at + k] == sequence[k]]
                    last = np.searchsorted(bounds, at + len(sequence) - 1, "right")
                    for word in at[np.searchsorted(bounds, at, "right") == last]:
                        add("phrase", label, int(word), 1.0)

                if len(index.vocabulary) and len(words):
                    place = np.minimum(np.searchsorted(index.vocabulary, words), len(index.vocabulary) - 1)
                    shared = np.flatnonzero(index.vocabulary[place] == words)
                    # words of one line have the same number of newlines before them
                    newlines = np.flatnonzero(data == 10)
                    block = np.searchsorted(newlines, starts)
                    in_line: set[tuple[str, int]] = set()
                    for b in np.unique(block[shared[index.in_prefix[place[shared]]]]):
                        a, z = np.searchsorted(block, [b, b + 1])
                        inside = shared[np.searchsorted(shared, a) : np.searchsorted(shared, z)]
                        for label, share in index.matches(place[inside].tolist(), len(np.unique(words[a:z]))):
                            add("notice", label, int(a), share)
                            in_line.add((label, int(b)))
                    # the same notice within one line has been found above
                    hopeful = np.unique(np.searchsorted(bounds, shared[index.in_prefix[place[shared]]], "right") - 1)
                    for text in hopeful:
                        inside = shared[slice(*np.searchsorted(shared, bounds[text : text + 2]))]
                        for label, word, share in index.in_windows(inside, place[inside], int(bounds[text]), int(bounds[text + 1])):
                            if (label, int(block[word])) not in in_line:
                                add("notice", label, word, share)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(found, _MATCH_TYPE)],
                    names=["doc_id", "n_words", "matches"],
                )

    return only(docs, "doc_id", "text").mapInArrow(run, MATCHES)


_MATCH_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("label", pa.string()), ("word", pa.int64()), ("share", pa.float64())])
)


def license_summary(scanned: DataFrame) -> DataFrame:
    """Per text: places and labels of exact phrases, all labels, and the best contained share as score."""
    base = F.filter("matches", lambda m: m["kind"] == "phrase")
    labels = lambda found: F.array_join(F.sort_array(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda m: m["word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda m: m["word"])).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )


def run_license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence labels and their places for every document."""
    return license_summary(scan_licenses(scan_table(spark, sf_dir, "documents")))
