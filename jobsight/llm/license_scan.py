"""Licence notices in documents by an exact set-similarity join of text blocks with templates.

A template is a notice as a set of words. A text is cut into overlapping blocks
whose length fits the template's, so every stretch as long as the template lies
whole in one block. A block matches if it contains a given share of the
template's words.

Words are ordered by their number of occurrences in all documents, rarest first.
Three filters leave few blocks to count out, and lose none that matches:

* prefix: a block that holds k of a template's n words holds one of its n - k + 1 rarest;
* length: a block with fewer than k words of templates cannot match;
* position: neither can one in which too few words follow the first shared one.

Phrases are templates whose words must also stand next to each other. They are
looked for only in the blocks that contain all their words.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.text import fold_words, pieces, word_lists

SCAN_SCHEMA = (
    "doc_id long, n_words long, places array<struct<label: string, word: long>>, "
    "blocks array<struct<label: string, word: long, containment: double>>"
)


@dataclass(frozen=True)
class Template:
    """A notice found by the share of its words in a block, or, as a phrase, word by word."""

    label: str
    text: str
    phrase: bool = False


#: Wording that the licences themselves prescribe or that is usual for naming them.
NOTICES = (
    Template("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("cc", "This work is licensed under a Creative Commons Attribution International License"),
    Template("gpl", "Licensed under the GNU General Public License"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)


@dataclass(frozen=True)
class _Entry:
    """A template with its words as ranks: in order of the text, and distinct from the rarest on."""

    template: Template
    sequence: np.ndarray
    ranks: np.ndarray
    needed: int
    width: int

    @property
    def prefix(self) -> np.ndarray:
        return self.ranks[: len(self.ranks) - self.needed + 1]


class TemplateIndex:
    """Templates under the rarest of their words."""

    def __init__(self, templates: Sequence[Template], frequency: dict[bytes, int], containment: float):
        words = {t: fold_words(t.text.encode()).split() for t in templates}
        if not all(words.values()):
            raise ValueError("a template has no words")
        vocabulary = sorted({w for ws in words.values() for w in ws}, key=lambda w: (frequency.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(vocabulary)}
        self.entries = []
        self.holders: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template, text in words.items():
            sequence = np.array([self.rank[w] for w in text])
            ranks = np.unique(sequence)
            needed = len(ranks) if template.phrase else math.ceil(containment * len(ranks) - 1e-9)
            entry = _Entry(template, sequence, ranks, needed, 1 << (len(text) - 1).bit_length())
            for place, rank in enumerate(entry.prefix):
                self.holders[int(rank)].append((len(self.entries), place))
            self.entries.append(entry)
        self.rarest = {vocabulary[rank] for rank in self.holders}

    def _blocks(self, at: np.ndarray, ranks: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Block number and rank of every distinct template word of a block, its place there, and the block's size."""
        both = np.concatenate([at // width, at // width - 1])
        block, held = np.divmod(np.unique((both * len(self.rank) + np.tile(ranks, 2))[both >= 0]), len(self.rank))
        _, first, size = np.unique(block, return_index=True, return_counts=True)
        return block, held, np.arange(len(block)) - np.repeat(first, size), np.repeat(size, size)

    def search(self, at: np.ndarray, ranks: np.ndarray) -> tuple[list[tuple[str, int]], list[tuple[str, int, float]]]:
        """Places of phrases and matching blocks, by first word, in a text with these template words at these places."""
        places, blocks = [], []
        cut = {width: self._blocks(at, ranks, width) for width in {e.width for e in self.entries}}
        candidates: dict[int, list[np.ndarray]] = defaultdict(list)
        for rank in np.unique(ranks):
            for number, place in self.holders.get(int(rank), ()):
                entry = self.entries[number]
                block, held, position, size = cut[entry.width]
                here = np.flatnonzero(held == rank)
                # If this is the rarest shared word, no more words than these can be shared.
                most = np.minimum(len(entry.ranks) - place, size[here] - position[here])
                candidates[number].append(block[here[(size[here] >= entry.needed) & (most >= entry.needed)]])
        for number, found in candidates.items():
            entry, likely = self.entries[number], np.unique(np.concatenate(found))
            block, held, _, _ = cut[entry.width]
            counted = np.isin(block, likely) & np.isin(held, entry.ranks)
            shared = np.bincount(np.searchsorted(likely, block[counted]), minlength=len(likely))
            enough = shared >= entry.needed
            if entry.template.phrase:
                places += [(entry.template.label, word) for word in self._phrase(at, ranks, entry, likely[enough])]
            else:
                label, share = entry.template.label, shared / len(entry.ranks)
                blocks += [(label, int(b) * entry.width, float(s)) for b, s in zip(likely[enough], share[enough])]
        return places, blocks

    @staticmethod
    def _phrase(at: np.ndarray, ranks: np.ndarray, entry: _Entry, blocks: np.ndarray) -> list[int]:
        """Where the phrase's words stand next to each other in the given blocks, each place once."""
        n = len(entry.sequence)
        if len(at) < n:
            return []
        starts = np.flatnonzero(np.isin(at[: len(at) - n + 1] // entry.width, blocks))
        for offset, rank in enumerate(entry.sequence):
            starts = starts[(ranks[starts + offset] == rank) & (at[starts + offset] == at[starts] + offset)]
        return at[starts].tolist()


def word_frequency(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How often each of ``words`` occurs in all texts; there are never more rows than ``words``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in pieces(batches, "text"):
            for text in batch.column("text").to_pylist():
                for found in word_lists(text or b""):
                    total.update(filter(words.__contains__, found))
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], names=["word", "n"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_text(index: TemplateIndex, text: bytes) -> tuple[int, list[tuple[str, int]], list[tuple[str, int, float]]]:
    """Number of words, places of phrases and matching blocks of a whole text."""
    n_words, likely = 0, False
    for words in word_lists(text):
        n_words += len(words)
        likely = likely or not index.rarest.isdisjoint(words)
    if not likely:
        return n_words, [], []
    at, ranks, before = [], [], 0
    for words in word_lists(text):
        found = [(before + i, index.rank[w]) for i, w in enumerate(words) if w in index.rank]
        at.append(np.array([f[0] for f in found], np.int64))
        ranks.append(np.array([f[1] for f in found], np.int64))
        before += len(words)
    return n_words, *index.search(np.concatenate(at), np.concatenate(ranks))


def find_notices(docs: DataFrame, templates: Sequence[Template] = NOTICES, containment: float = 0.8) -> DataFrame:
    """Scan the whole texts of ``docs`` (doc_id, text) for licence notices; one row per document.

    ``places`` are those of phrases, by their first word counted from 0, and
    ``blocks`` those that hold at least the share ``containment`` of another
    template's distinct words, by the block's first word. Case, punctuation and
    line breaks do not matter.

    A null or empty text has no words and no notices. Repeated documents give
    repeated rows, an empty table none. Only doc_id and text are read.
    """
    vocabulary = {w for t in templates for w in fold_words(t.text.encode()).split()}
    index = TemplateIndex(templates, word_frequency(docs, vocabulary), containment)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.struct([("label", pa.string()), ("word", pa.int64())])
        block = pa.struct([("label", pa.string()), ("word", pa.int64()), ("containment", pa.float64())])
        for batch in pieces(batches, "text"):
            found = [scan_text(index, text or b"") for text in batch.column("text").to_pylist()]
            places = [[{"label": label, "word": word} for label, word in sorted(f[1])] for f in found]
            blocks = [[{"label": label, "word": word, "containment": share} for label, word, share in sorted(f[2])] for f in found]
            columns = [batch.column("doc_id"), pa.array([f[0] for f in found], pa.int64())]
            columns += [pa.array(places, pa.list_(place)), pa.array(blocks, pa.list_(block))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "places", "blocks"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scan, SCAN_SCHEMA)


def describe_notices(found: DataFrame) -> DataFrame:
    """Scan results with counts, places and label lists in place of the arrays; a score of 1 is a whole notice."""
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{c}.label") for c in columns]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        labels("places").alias("base_labels"),
        labels("places", "blocks").alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"),
    )
