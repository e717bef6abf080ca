"""Find licence notices in texts.

Two things are looked for: short phrases whose words stand next to each other, and
notices that a text contains nearly whole. The second is an exact set-similarity
join of the notice templates with all windows of words somewhat longer than the
longest template. Windows run across line feeds, as notices are often wrapped. The
words of a template are put in order of how many lines of the corpus have them, rarest
first. A window that contains a share t of n words must have one of the first
n - ceil(t n) + 1, so only windows with such a word are looked at; they must also be
long enough, and after the first shared word enough words must be left in the template.
Notices of different licences can differ in one word only, so a window must also have
the words that tell a template's licence from others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import map_batches, with_columns
from tillroll.llm.words import ASCII_MARKS, Words, alphabet, hash_words, slices, split_words, text_buffers

LETTERS = alphabet(ASCII_MARKS, lower=True)
CONTAINMENT = 0.8
# Words a window has beyond the longest notice: room for links, markup and comment signs.
ROOM = 16
CONTEXT = 2
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def _named(name: str) -> str:
    """A licence called by its name: "the MIT license", "under the terms of the MIT"."""
    return rf"\b{name}( \S+){{0,3}} licen[cs]e\b|\bunder( the| terms| of| licen[cs]e| an?)* {name}\b"


def _numbered(name: str, number: int) -> str:
    """The first number after the name, or one joined to it by "or" or "and"."""
    return rf"{name}( (?!under )[^ \d]+)*( [^ \d]*\d+( \d+)?( any)?( or| and)( version)?)* ?[^ \d]*{number}\b"


# Not the Lesser, Library or Affero one, which have the same words around them.
_GPL = r"\b(gnu|(?<!lesser )(?<!library )(?<!affero )general) public"
_LGPL = r"\b(lesser|library) general public"
# Licence identifiers as their words stand in source files after "SPDX-License-Identifier:".
IDENTIFIERS = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "mpl-2": "MPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "isc": "ISC",
    "cc-by": "CC-BY-4.0",
    "cc-by-sa": "CC-BY-SA-4.0",
    "cc-by-nc": "CC-BY-NC-4.0",
}
# Opening or key sentences of public licence notices, with the label each stands for and
# a pattern of the words that tell it from other licences.
NOTICES = [
    ("mit", "Released under the MIT License.", _named("mit")),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        r"\bcopy of this\b|\bthis software\b",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0", _numbered(r"\bapache", 2)),
    ("mpl-2", "Licensed under the Mozilla Public License, Version 2.0", _numbered(r"\bmozilla", 2)),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2.", _numbered(_GPL, 2)),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3.", _numbered(_GPL, 3)),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License", _GPL),
    ("bsd", "Released under the BSD License.", _named("bsd")),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0.", r"\b(cc|by) nc\b"),
    (
        "cc-by-nc",
        "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.",
        r"\battribution non ?commercial\b",
    ),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0.", r"\b(cc|by) sa\b"),
    (
        "cc-by-sa",
        "Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.",
        r"\battribution share ?alike\b",
    ),
    ("cc-by", "Licensed under CC BY 4.0.", r"\bcc by \d"),
    ("cc-by", "Licensed under the Creative Commons Attribution 4.0 International License.", r"\battribution \d"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", _numbered(r"\bmozilla", 2)),
    ("gpl-2", "Licensed under the GPLv2", r"\bgplv2\b"),
    ("gpl-3", "Licensed under the GPLv3", r"\bgplv3\b"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", _LGPL),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee", r"\bwithout fee\b"),
    *[
        (label, f"SPDX-License-Identifier: {name}", rf"\bidentifier {re.sub('[-.]', ' ', name.lower())}\b")
        for label, name in IDENTIFIERS.items()
    ],
    ("bsd", "SPDX-License-Identifier: BSD-3-Clause", r"\bidentifier bsd \d clause\b"),
]


def _words(text: str) -> list[bytes]:
    return _split(text.encode())


def _split(text: bytes) -> list[bytes]:
    return text.lower().translate(bytes(32 if b in ASCII_MARKS else b for b in range(256))).split()


class _Terms:
    """Numbers for the words of phrases and notices; words of neither get one past the last."""

    def __init__(self, texts: list[str]) -> None:
        known = sorted({word for text in texts for word in _words(text)})
        hashes = hash_words(known)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.numbers = {known[i]: n for n, i in enumerate(order)}

    def of(self, text: str) -> list[int]:
        return [self.numbers[w] for w in _words(text)]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, len(self.hashes))


def _lines(words: Words) -> np.ndarray:
    """A number for the line each word stands on; lines end with a text or a line feed."""
    if not len(words.starts):
        return np.zeros(0, dtype=np.int64)
    base = words.starts[0]
    feeds = np.zeros(words.ends[-1] - base + 1, dtype=np.int64)
    np.cumsum(words.data[base : words.ends[-1]] == 0x0A, out=feeds[1:])
    return feeds[words.starts - base] + words.text_of_word()


def line_counts(documents: DataFrame, terms: _Terms) -> np.ndarray:
    """In how many lines of all texts each term stands."""

    def change(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = text_buffers(batch.column(0))
        total = np.zeros(len(terms.hashes), dtype=np.int64)
        for first, last in slices(offsets):
            words = split_words(data, offsets[first : last + 1], LETTERS)
            found = terms.find(words.hashes)
            own = found < len(terms.hashes)
            pairs = np.unique(_lines(words)[own] * len(total) + found[own])
            total += np.bincount(pairs % len(total), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    counted = map_batches(documents.select("text"), change, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    out = np.zeros(len(terms.hashes), dtype=np.int64)
    for row in counted.collect():
        out[row["term"]] = row["n"]
    return out


class _Notices:
    """Templates as word sets in order of frequency, found by the words of their prefixes."""

    def __init__(self, notices: list[tuple[str, ...]], terms: _Terms, counts: np.ndarray, least: float) -> None:
        self.rank = np.lexsort((np.arange(len(counts)), counts)).argsort()
        self.templates = []
        self.by_word: dict[int, list[int]] = {}
        for label, text, *telling in notices:
            own = sorted(set(terms.of(text)), key=lambda t: self.rank[t])
            needed = ceil(least * len(own) - 1e-9)
            for term in own[: len(own) - needed + 1]:
                self.by_word.setdefault(term, []).append(len(self.templates))
            self.templates.append((label, own, needed, re.compile("".join(telling))))
        self.window = max((len(terms.of(text)) for _, text, *_ in notices), default=0) + ROOM
        self.prefix = np.zeros(len(counts) + 1, dtype=bool)
        self.prefix[list(self.by_word)] = True

    def windows(self, found: np.ndarray, words: Words) -> Iterator[tuple[int, int, int]]:
        """Text, first and last word of each window to look at; it starts with a template's word."""
        starts = np.flatnonzero(found < len(self.rank))
        rare = np.flatnonzero(self.prefix[found])
        text = np.searchsorted(words.firsts, starts, side="right") - 1
        stops = np.minimum(starts + self.window, words.firsts[text + 1])
        near = np.searchsorted(rare, starts) < np.searchsorted(rare, stops)
        return zip(text[near].tolist(), starts[near].tolist(), stops[near].tolist(), strict=True)

    def matches(self, window: set[int], text: Callable[[], str] = str) -> Iterator[tuple[str, float]]:
        """Label and containment of each template that a window's words contain.

        ``text`` gives the words in their order, for the templates with telling words.
        """
        for number in {n for term in window for n in self.by_word.get(term, ())}:
            label, own, needed, telling = self.templates[number]
            first = next(i for i, term in enumerate(own) if term in window)
            if len(window) >= needed and len(own) - first >= needed:
                shared = sum(term in window for term in own[first:])
                if shared >= needed and (not telling.pattern or telling.search(text())):
                    yield label, shared / len(own)


def _text(words: Words, first: int, last: int) -> str:
    """The words of a window, and up to ``CONTEXT`` of its text before it: "lesser" may stand there."""
    first = max(first - CONTEXT, int(words.firsts[np.searchsorted(words.firsts, first, side="right") - 1]))
    return b" ".join(_split(words.data[words.starts[first] : words.ends[last - 1]].tobytes())).decode(errors="replace")


def _phrase_places(found: np.ndarray, text: np.ndarray, phrase: list[int]) -> np.ndarray:
    size = len(found) - len(phrase) + 1
    if size <= 0:
        return np.zeros(0, dtype=np.int64)
    same = text[:size] == text[len(phrase) - 1 :]
    for i, term in enumerate(phrase):
        same &= found[i : i + size] == term
    return np.flatnonzero(same)


def license_labels(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, ...]] = NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """``documents`` (with ``text``) and what licences each text names.

    Words are runs of digits, letters and anything outside ASCII, lower-cased. Added are
    ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number of phrases and
    the first and last word where one starts (null without any); ``base_labels`` of
    the phrases, ``labels`` of phrases and notices, each sorted and joined by commas; and
    ``score``, the highest share of a notice in one window, 1 for a phrase, else 0. A null
    text has no words. Columns of these names are replaced. Each notice has a label, a
    template and, if it needs one, a pattern that the window's words must match, in lower
    case and with single spaces between them.
    """
    added = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
    documents = documents.drop(*(part.split()[0] for part in added.split(", ")))
    terms = _Terms([*phrases.values(), *(text for _, text, *_ in notices)])
    templates = _Notices(notices, terms, line_counts(documents, terms), containment)
    wanted = [(label, terms.of(phrase)) for label, phrase in phrases.items()]

    def change(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = text_buffers(batch.column(batch.schema.get_field_index("text")))
        counts: list[int] = []
        places: dict[int, list[int]] = {}
        base: dict[int, set[str]] = {}
        every: dict[int, set[str]] = {}
        scores = np.zeros(batch.num_rows)
        for start, stop in slices(offsets):
            words = split_words(data, offsets[start : stop + 1], LETTERS)
            found, text = terms.find(words.hashes), words.text_of_word()
            counts += words.counts().tolist()
            for label, phrase in wanted:
                for at in _phrase_places(found, text, phrase).tolist():
                    row = start + int(text[at])
                    places.setdefault(row, []).append(at - int(words.firsts[text[at]]))
                    base.setdefault(row, set()).add(label)
                    scores[row] = 1.0
            for own, first, last in templates.windows(found, words):
                row = start + own
                window = set(found[first:last].tolist()) - {len(terms.hashes)}
                for label, share in templates.matches(window, partial(_text, words, first, last)):
                    every.setdefault(row, set()).add(label)
                    scores[row] = max(scores[row], share)
        rows = range(batch.num_rows)
        joined = [",".join(sorted(base.get(r, ()))) for r in rows]
        labels = [",".join(sorted(base.get(r, set()) | every.get(r, set()))) for r in rows]
        told = [
            pa.array(counts, pa.int64()),
            pa.array([len(places.get(r, ())) for r in rows], pa.int64()),
            pa.array([min(places[r]) if r in places else None for r in rows], pa.int64()),
            pa.array([max(places[r]) if r in places else None for r in rows], pa.int64()),
            pa.array(joined, pa.string()),
            pa.array(labels, pa.string()),
            pa.array(scores),
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns, *told], with_names(batch, added))

    return map_batches(documents, change, with_columns(documents, added))


def with_names(batch: pa.RecordBatch, added: str) -> list[str]:
    return [*batch.schema.names, *(part.split()[0] for part in added.split(", "))]
