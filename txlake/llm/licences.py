"""Licence detection with a positional index of rare words.

Notices and licence texts are kept as templates, whose words are indexed with
their positions.  Of the template words in a text, those that fewest documents
of the corpus use vote for the place where the template would start; where
enough votes agree, the template is compared word by word and its mandatory
phrases must be there.  Plain licence names are reported as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.session import read_table

# Names that stand for a licence wherever they occur, and their labels.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label, mandatory phrases and wording of standard licence notices.
TEMPLATES = (
    ("apache-2.0", ("apache license", "version 2 0"), "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", ("apache license", "version 2 0"),
     'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
     "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable "
     'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES '
     "OR CONDITIONS OF ANY KIND, either express or implied."),
    ("mit", ("mit license",), "Released under the MIT License"),
    ("mit", ("permission is hereby granted free of charge", "without restriction"),
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
     'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
     "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("gpl-3.0", ("gnu general public license", "version 3"), "licensed under the GNU General Public License, version 3"),
    ("gpl-2.0", ("gnu general public license", "version 2"), "licensed under the GNU General Public License, version 2"),
    ("gpl-3.0-or-later", ("gnu general public license", "version 3", "any later version"),
     "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("lgpl", ("gnu lesser general public license",), "under the terms of the GNU Lesser General Public License"),
    ("bsd", ("redistribution and use in source and binary forms",),
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
     "conditions are met"),
    ("isc", ("permission to use copy modify and or distribute this software",),
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl-2.0", ("mozilla public license",), "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-4.0", ("creative commons attribution 4 0",),
     "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-4.0", ("cc by 4 0",), "licensed under CC BY 4.0"),
)

VOTERS = 5  # rarest words of a template that a text has
AGREE = 0.6  # share of them that must agree on the place
SHIFT = 0.1  # how far their places may differ, as a share of the template's length
COVERAGE = 0.8  # share of the template's words found there, in order
NAMED_ONLY = 0.5  # score of a text with a licence name but no template

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in LOWER)
COLUMNS = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters of a UTF-8 text."""
    return text.translate(WORDS).split()


class Template(NamedTuple):
    label: str
    words: list[bytes]
    phrases: list[bytes]
    places: dict[bytes, list[int]]  # where each word stands


def templates(notices: Iterable[tuple[str, Iterable[str], str]] = TEMPLATES) -> list[Template]:
    """Templates from labels, mandatory phrases (words in lower case with single spaces) and wordings; empty wordings are left out."""
    known = []
    for label, phrases, text in notices:
        words, at = split_words(text.encode()), {}
        for n, word in enumerate(words):
            at.setdefault(word, []).append(n)
        if words:
            known.append(Template(label, words, [f" {p} ".encode() for p in phrases], at))
    return known


def document_frequencies(docs: DataFrame, known: list[Template]) -> dict[bytes, int]:
    """In how many of all documents each word of the templates occurs; one number per template word reaches the driver."""
    vocabulary = frozenset(w for t in known for w in t.places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = dict.fromkeys(vocabulary, 0)
        for batch in batches:
            for text in batch.column("text"):
                for word in vocabulary.intersection(split_words(text.as_py() or b"")):
                    counts[word] += 1
        yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def starts(words: list[bytes], present: set[bytes], template: Template, frequencies: dict[bytes, int]) -> Iterator[int]:
    """Places where the rarest words that a text shares with a template agree that the template starts."""
    shared = template.places.keys() & present
    # With more words missing than this, too little of the template can be there.
    if len(template.places) - len(shared) > (1 - COVERAGE) * len(template.words):
        return
    voters = sorted(shared, key=lambda w: (frequencies.get(w, 0), w))[:VOTERS]
    needed, shift = min(len(voters), max(2, math.ceil(AGREE * len(voters)))), round(SHIFT * len(template.words))
    votes = sorted((at - place, word) for at, word in enumerate(words) if word in voters for place in template.places[word])
    first, counts = 0, dict.fromkeys(voters, 0)
    for start, word in votes:
        counts[word] += 1
        while votes[first][0] < start - shift:
            counts[votes[first][1]] -= 1
            first += 1
        if sum(n > 0 for n in counts.values()) >= needed:
            yield votes[first][0]


def matches(words: list[bytes], known: list[Template], frequencies: dict[bytes, int]) -> dict[str, float]:
    """Labels of the templates found in a text, with the best share of their words."""
    found: dict[str, float] = {}
    present = set(words)
    for template in known:
        size, compared = len(template.words), None
        for start in starts(words, present, template, frequencies):
            if start == compared or found.get(template.label) == 1:
                continue
            # Words may have been put in before the voters, or after them.
            compared, slack = start, size // 8 + 2
            here = words[max(start - slack, 0):max(start + size + 2 * slack, 0)]
            spoken = b" %s " % b" ".join(here)
            if all(p in spoken for p in template.phrases):
                same = SequenceMatcher(None, template.words, here, autojunk=False).get_matching_blocks()
                share = sum(b.size for b in same) / size
                if share >= COVERAGE:
                    found[template.label] = max(share, found.get(template.label, 0))
    return found


def places(words: list[bytes]) -> dict[str, list[int]]:
    """Word positions where each licence name stands."""
    spoken, found = b" %s " % b" ".join(words), {}
    for name, label in NAMES.items():
        phrase, at = f" {name} ".encode(), -1
        word, counted = 0, 0
        while (at := spoken.find(phrase, at + 1)) >= 0:
            word, counted = word + spoken.count(b" ", counted, at), at
            found.setdefault(label, []).append(word)
    return found


def scan(docs: DataFrame, notices: Iterable[tuple[str, Iterable[str], str]] = TEMPLATES) -> DataFrame:
    """Licence names and ``notices`` in every whole text; NULL and empty texts have none and score 0.

    ``score`` is the best share of a template's words, or 0.5 where only a
    licence name was found.
    """
    known = templates(notices)
    frequencies = document_frequencies(docs, known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = split_words(text.as_py() or b"")
                named, full = places(words), matches(words, known, frequencies)
                named_at = [p for at in named.values() for p in at]
                score = max([NAMED_ONLY if named else 0.0, *full.values()])
                rows.append((doc_id, len(words), len(named_at), min(named_at, default=None), max(named_at, default=None),
                             ",".join(sorted(named)), ",".join(sorted({*named, *full})), score))
            if rows:
                kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=[c.split()[0] for c in COLUMNS.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(run, COLUMNS)


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document, with word frequencies counted over all of them."""
    return scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
