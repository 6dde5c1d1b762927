"""Finds licence notices in texts by the Dice coefficient over word bigrams.

Lines, paragraphs and, wherever template bigrams cluster, runs of as many words
as a template has are normalised to lower-case words without punctuation and
compared with licence templates.  A coefficient of ``t`` needs sizes that
differ by a factor of at most ``(2 - t) / t``, and as many common bigrams as
the larger size divided by it, which rules out most comparisons.

Near-equal notices of different licences differ in a few words, such as
"Lesser" or the version.  A template only names a notice that has the same
ones of these words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mailroll.llm.words import Words, shingles, split_words, text_bytes, text_pieces

#: Least Dice coefficient of a notice.
MIN_DICE = 0.8

#: Licences by what notices call them (SPDX identifiers, or the family where the notice leaves the rest open).
_NAMES = [
    ("MIT", "MIT License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("BSD", "BSD License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("ISC", "ISC License"),
    ("Unlicense", "Unlicense"),
    ("Zlib", "zlib License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("MPL-1.1", "Mozilla Public License, version 1.1"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("EPL-1.0", "Eclipse Public License 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    *((f"{short}-{full}", f"GNU {kind}General Public License{form}{version}")
      for short, kind, full, version in [
          ("GPL", "", "2.0", "2"), ("GPL", "", "3.0", "3"), ("LGPL", "Library ", "2.0", "2"), ("LGPL", "Lesser ", "2.1", "2.1"),
          ("LGPL", "Lesser ", "3.0", "3"), ("AGPL", "Affero ", "3.0", "3"),
      ] for form in (", version ", " v")),
]

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
        "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_CLAUSES = (
    _BSD + " Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in "
    "the documentation and/or other materials provided with the distribution. "
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Common notices by licence.
TEMPLATES = [
    *((licence, f"{start} the {name}.") for licence, name in _NAMES for start in (
        "Released under", "Licensed under", "Distributed under", "This work is licensed under", "This project is licensed under the terms of")),
    *((f"CC-{kind}-{version}", text.format(version)) for kind, words in [
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ] for version in ("1.0", "2.0", "2.5", "3.0", "4.0") for text in (
        f"Licensed under CC {kind} {{}}.", f"This work is licensed under a Creative Commons {words} {{}} International License.")),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights "
     "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
     "whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at"),
    *((f"{short}-{full}-or-later", _GNU.format(kind, version)) for short, kind, full, version in [
        ("GPL", "", "2.0", "2"), ("GPL", "", "3.0", "3"), ("LGPL", "Lesser ", "2.1", "2.1"), ("LGPL", "Lesser ", "3.0", "3"), ("AGPL", "Affero ", "3.0", "3")]),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD_CLAUSES + "This software is provided by the copyright holders and contributors \"as is\" and any express or "
     "implied warranties, including, but not limited to, the implied"),
    ("BSD-3-Clause", _BSD_CLAUSES + "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
     "promote products derived from this software without specific prior written permission."),
    ("0BSD", _ISC + "."),
    ("ISC", _ISC + ", provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
     "for any damages arising from the use of this software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

#: Words that tell near-equal notices apart, and versions, which only count if the template has one.
_TELLING = (
    "mit apache bsd isc unlicense zlib boost mozilla eclipse gnu library lesser affero neither warranties "
    "cc cc0 nc nd sa noncommercial noderivatives noderivs sharealike"
)
_VERSIONS = "0 1 2 3 4 5 v1 v2 v3 v4"

_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _split(texts: list[str]) -> Words:
    return split_words(*text_bytes(pa.array(texts)), _PUNCTUATION)


def _units(data: np.ndarray, offsets: np.ndarray, words: Words) -> Iterator[np.ndarray]:
    """Where lines begin, then where paragraphs do, as word numbers; texts end both, and a line without words ends a paragraph."""
    breaks = np.flatnonzero(data == 0x0A) + 1
    lines = np.searchsorted(words.starts, np.unique(np.concatenate((breaks, offsets))))
    yield np.unique(lines)
    yield np.unique(np.concatenate((lines[1:][np.diff(lines) == 0], words.first)))


class _Templates:
    """Licence templates as sets of bigrams, and what of a text is a notice by them."""

    def __init__(self, templates: list[tuple[str, str]], min_dice: float):
        words = _split([text for _, text in templates])
        pairs, first = shingles(words, 2)
        self.names, self.lengths = [name for name, _ in templates], np.diff(words.first)
        self.known = [np.unique(pairs[a:b]) for a, b in zip(first[:-1], first[1:])]
        self.sizes, self.every = np.array([len(x) for x in self.known]), np.unique(pairs)
        self.member = np.stack([np.isin(self.every, x) for x in self.known], axis=1)
        self.telling, self.versions = (set(_split([x]).hashes.tolist()) for x in (_TELLING, _VERSIONS))
        self.own = [set(words.hashes[a:b].tolist()) for a, b in zip(words.first[:-1], words.first[1:])]
        self.min_dice, self.factor = min_dice, (2 - min_dice) / min_dice

    def _names(self, i: int, words: set[int]) -> bool:
        """Whether the words have what tells template ``i`` from others."""
        own = self.own[i]
        versions = own & self.versions
        return words & self.telling == own & self.telling and (not versions or words & self.versions == versions)

    def notices(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, str, float, str]]:
        """Text number, licence, coefficient and notice, in order."""
        words = split_words(data, offsets, _PUNCTUATION)
        if not len(words.hashes):
            return
        pairs, _ = shingles(Words(words.hashes, words.starts, words.ends, np.array([0, len(words.hashes)])), 2)
        hits = np.flatnonzero(np.isin(pairs, self.every))
        found = []

        def compare(low: int, high: int, among: np.ndarray) -> None:
            own = np.unique(pairs[low: high - 1])
            fits = among[(self.sizes[among] <= self.factor * len(own)) & (len(own) <= self.factor * self.sizes[among])]
            if not len(fits):
                return
            at = np.minimum(np.searchsorted(self.every, own), len(self.every) - 1)
            common = self.member[at[self.every[at] == own]][:, fits].sum(axis=0)
            dice = 2 * common / (len(own) + self.sizes[fits])
            near = np.flatnonzero(dice >= self.min_dice)
            inside = set(words.hashes[low:high].tolist()) if len(near) else set()
            rank = len(own) + self.sizes[fits] - 3 * common
            found.extend((int(rank[k]), -float(dice[k]), int(fits[k]), low, high) for k in near if self._names(fits[k], inside))

        for begins in _units(data, offsets, words):
            units, counts = np.unique(np.searchsorted(begins, hits, side="right") - 1, return_counts=True)
            ends = np.append(begins, len(words.hashes))[units + 1]
            for low, high, count in zip(begins[units], ends, counts):
                if high - low > 1 and count * self.factor >= self.sizes.min():
                    compare(int(low), int(high), np.flatnonzero(self.sizes <= self.factor * count))
        # A run that begins between two hits has no more in common than the one from the next hit on.
        holds = self.member[np.searchsorted(self.every, pairs[hits])]
        for i in np.flatnonzero(holds.sum(axis=0) * self.factor >= self.sizes):
            own = hits[holds[:, i]]
            ends = np.minimum(own + self.lengths[i], words.first[np.searchsorted(words.first, own, side="right")])
            common = np.searchsorted(own, ends - 1) - np.arange(len(own))
            for k in np.flatnonzero((common * self.factor >= self.sizes[i]) & (ends - own > 1)):
                compare(int(own[k]), int(ends[k]), np.array([i]))

        # Of notices that overlap, the one with most in common stays; what only one side has counts against it.
        taken, kept = np.zeros(len(words.hashes), bool), []
        for _, dice, i, low, high in sorted(found):
            if not taken[low:high].any():
                taken[low:high] = True
                kept.append((low, high, i, -dice))
        for low, high, i, dice in sorted(kept):
            notice = data[words.starts[low]: words.ends[high - 1]].tobytes().decode("utf-8", "replace")
            yield int(np.searchsorted(words.first, low, side="right")) - 1, self.names[i], dice, notice


def find_licences(docs: DataFrame, *, templates: list[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """``doc_id, licence, dice, notice`` for each licence notice in ``docs(doc_id, text)``, wherever it begins and ends.

    Of the templates that agree with a notice in the words that tell licences
    apart, the one with most bigrams in common names it, less those that only
    one of both has.  Notices do not overlap.  Null and empty texts have
    none; other columns are ignored.
    """
    known = _Templates(templates, min_dice)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                found = [(piece["doc_id"][row].as_py(), *rest) for row, *rest in known.notices(*text_bytes(piece["text"]))]
                columns = list(zip(*found)) or [[], [], [], []]
                kinds = (piece.schema.field("doc_id").type, pa.string(), pa.float64(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], names=["doc_id", "licence", "dice", "notice"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.selectExpr("doc_id", "cast(text as string) text").mapInArrow(scan, f"doc_id {kind}, licence string, dice double, notice string")
