"""Licence notices in texts, by phrases and by templates with optional and free regions.

Templates follow the usual matching rules for licence texts: mandatory wording has to
match word for word, ``[[ ]]`` marks a region that may be missing, and ``{{n}}`` a region
that may hold any words, n at most.  Letter case, punctuation and line breaks don't count.
Each template is compiled into a small automaton over words; it starts wherever the
template's first two words, which are mandatory, stand in a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taxkin.llm.words import LETTER_OR_DIGIT, Texts, ids_and_texts, split_words, text_slices

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Notices by which works and programs are put under well-known licences.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "Licensed under the Apache 2.0 License"),
    ("cc-by-4.0", "Licensed under [[a]] CC BY 4.0"),
    ("cc-by-nc-4.0", "Licensed under [[a]] CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under [[a]] CC BY-SA 4.0"),
    ("cc-by-4.0", "Licensed under [[a]] Creative Commons Attribution 4.0 [[International]] License"),
    ("gpl-2.0", "Licensed under the [[terms of the]] [[GNU]] General Public License[[,]] version 2"),
    ("gpl-3.0", "Licensed under the [[terms of the]] [[GNU]] General Public License[[,]] version 3"),
    ("mit", "Released under the [[terms of the]] MIT License"),
    ("mit", "Licensed under the [[terms of the]] MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of {{6}} and associated "
        "documentation files (the {{3}}), to deal in {{3}} without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of {{3}}, and to "
        "permit persons to whom {{3}} is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice [[(including the next paragraph)]] shall be included in all "
        "copies or substantial portions of {{3}}",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("all-rights-reserved", "Copyright {{8}} All rights reserved"),
]


def _words(text: str) -> list[int]:
    raw = np.frombuffer(text.encode(), np.uint8)
    return split_words(Texts(0, raw, np.array([0, len(raw)])), LETTER_OR_DIGIT).hashes.tolist()


@dataclass
class Template:
    """States 0..n: state i waits for ``word[i]`` (None: a free region of ``free[i]`` words).

    ``skip[i]`` is the state behind the optional region that starts at i, if one does.
    """

    label: str
    word: list[int | None]
    free: dict[int, int]
    skip: dict[int, int]

    @classmethod
    def compile(cls, label: str, markup: str) -> "Template":
        word: list[int | None] = []
        free, skip, opened = {}, {}, 0
        for token in re.split(r"(\[\[|\]\]|\{\{\d+\}\})", markup):
            if token == "[[":
                opened = len(word)
            elif token == "]]":
                if len(word) > opened:
                    skip[opened] = len(word)
            elif token.startswith("{{"):
                free[len(word)] = int(token[2:-2])
                word.append(None)
            else:
                word += _words(token)
        return cls(label, word, free, skip)

    def match_end(self, words: np.ndarray, at: int, end: int) -> int | None:
        """Position behind the longest match that starts at ``at``, or None."""
        found, states = None, {(0, 0)}
        while True:
            closed, todo = set(), list(states)
            while todo:  # moves that read no word
                state = todo.pop()
                if state in closed:
                    continue
                closed.add(state)
                i, _ = state
                if i in self.skip:
                    todo.append((self.skip[i], 0))
                if i in self.free:
                    todo.append((i + 1, 0))
            if (len(self.word), 0) in closed:
                found = at
            if at >= end:
                return found
            w, states = int(words[at]), set()
            for i, used in closed:
                if i in self.free:
                    if used < self.free[i]:
                        states.add((i, used + 1))
                elif i < len(self.word) and self.word[i] == w:
                    states.add((i + 1, 0))
            if not states:
                return found
            at += 1


@lru_cache(maxsize=4)
def _compiled(templates: tuple[tuple[str, str], ...]) -> list[Template]:
    return [Template.compile(*t) for t in templates]


def _starts(hashes: np.ndarray, texts: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where the words of ``phrase`` stand one after the other within one text."""
    at = np.flatnonzero(hashes == np.uint64(phrase[0]))
    at = at[at + len(phrase) <= len(hashes)]
    for k, word in enumerate(phrase[1:], 1):
        at = at[hashes[at + k] == np.uint64(word)]
    return at[texts[at] == texts[at + len(phrase) - 1]]


def scan_licences(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Licence evidence in every whole text: one row per row of ``docs`` (doc_id, text).

    * n_words; n_base, first_word, last_word: places of ``phrases``, and the smallest and
      largest word position where one starts (null without any);
    * base_labels: labels of the phrases found; labels: these and those of the templates,
      distinct and sorted;
    * notices: every template match as (label, first_word, n_words), in text order;
    * score: 1 with a complete notice, 0.5 with phrases only, else 0.

    Null and empty texts have no words.  Other columns are ignored; repeated rows and null
    ids are kept; an empty table gives an empty result.
    """
    known = [(label, _words(phrase)) for phrase, label in phrases.items()]
    markup = tuple(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = _compiled(markup)
        for batch in batches:
            rows: list[dict] = []
            for texts in text_slices(batch.column("text")):
                rows += _scan_slice(texts, known, compiled)
            ids = batch.column("doc_id").to_pylist()
            yield pa.RecordBatch.from_pylist([{"doc_id": i, **row} for i, row in zip(ids, rows)], schema=_SCHEMA)

    docs = ids_and_texts(docs)
    return docs.mapInArrow(
        run,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
        "labels array<string>, notices array<struct<label: string, first_word: long, n_words: long>>, score double",
    )


_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))),
    ("score", pa.float64()),
])


def _scan_slice(texts: Texts, phrases: list[tuple[str, list[int]]], templates: list[Template]) -> list[dict]:
    words = split_words(texts, LETTER_OR_DIGIT)
    text_of = words.text_of_word()
    places: list[list[tuple[int, str]]] = [[] for _ in range(len(texts))]
    notices: list[list[dict]] = [[] for _ in range(len(texts))]
    for label, phrase in phrases:
        for at in _starts(words.hashes, text_of, phrase):
            places[text_of[at]].append((int(at - words.offsets[text_of[at]]), label))
    for template in templates:
        start = [w for w in template.word[:2] if w is not None]
        for at in _starts(words.hashes, text_of, start):
            text = text_of[at]
            end = template.match_end(words.hashes, int(at), int(words.offsets[text + 1]))
            if end is not None:
                first = int(at - words.offsets[text])
                notices[text].append({"label": template.label, "first_word": first, "n_words": end - int(at)})
    rows = []
    for n, base, full in zip(np.diff(words.offsets).tolist(), places, notices):
        labels = {label for _, label in base}
        rows.append({
            "n_words": n, "n_base": len(base), "first_word": min(base)[0] if base else None,
            "last_word": max(base)[0] if base else None, "base_labels": sorted(labels),
            "labels": sorted(labels | {x["label"] for x in full}),
            "notices": sorted(full, key=lambda x: (x["first_word"], x["label"])),
            "score": 1.0 if full else 0.5 if base else 0.0,
        })
    return rows
