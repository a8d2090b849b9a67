"""License notices inside documents, whole or slightly changed.

Five-word shingles of a document are covered by overlapping windows.  Each window's
MinHash signature is cut into bands, and a band shared with a window of a notice makes
that notice a candidate.  The number of bands follows from the least similarity to be
found and the chance wanted for it.  A candidate counts only if the text around the
window really contains enough of the notice's shingles.  Licenses quote each other's
wording, so of different licenses found at one place only the best match stays.

The notices are a fixed, small table, sent to every task; documents are read once, in
place, and never meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.decontamination import WORD_BYTES
from kestrel.llm.spans import LOWER, SpanHasher, mix, slices, word_spans
from kestrel.sources.tables import table_path

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
WINDOW = 16  # shingles; a shorter notice is one window of its own length
BAND_ROWS = 2
LEAST_SIMILARITY = 0.7  # of a document window and the notice window it overlaps best
CHANCE = 0.999  # that such a pair shares a band
BANDS = ceil(log(1 - CHANCE) / log(1 - LEAST_SIMILARITY**BAND_ROWS))

# How texts name a license after "licensed under the" and the like, by SPDX identifier.
_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License v3", "GNU Affero General Public License, version 3", "AGPL v3 license"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 license", "Apache-2.0 license"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "BSL-1.0": ["Boost Software License"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "GPL-2.0": ["GNU General Public License v2", "GNU General Public License, version 2", "GPL v2 license"],
    "GPL-3.0": ["GNU General Public License v3", "GNU General Public License, version 3", "GPL v3 license"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License v2.1", "GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License v3", "GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
}
_VERBS = ["licensed under the", "released under the", "distributed under the", "available under the", "under the terms of the"]
_GNU = "is free software{0} you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation{2} either version {3} of the License, or (at your option) any later version."

# Whole licenses and customary wording by which texts declare their license.
NOTICES = [
    *((path.stem, path.read_text()) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))),
    *((license, f"{verb} {name}") for license, names in _NAMES.items() for name in names for verb in _VERBS),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("AGPL-3.0", _GNU.format(":", "Affero General Public License", ",", "3")),
    ("GPL-2.0", _GNU.format(";", "General Public License", ";", "2")),
    ("LGPL-2.1", _GNU.format(";", "Lesser General Public License", ";", "2.1")),
    ("LGPL-3.0", _GNU.format(":", "Lesser General Public License", ",", "3")),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
_MATCHES = "array<struct<license:string,first_word:int,containment:double>>"
_MATCH = pa.struct([("license", pa.string()), ("first_word", pa.int32()), ("containment", pa.float64())])
_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 63, BANDS * BAND_ROWS, np.uint64) | np.uint64(1)


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key of the shingle that begins at each word, and the number of words per text."""
    low = LOWER[data]
    starts, ends, words = word_spans(low, offsets, WORD_BYTES)
    keys = SpanHasher(low).keys(starts, ends)
    count = max(len(keys) - SHINGLE_WORDS + 1, 0)
    shingles = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(SHINGLE_WORDS):
            shingles = shingles * np.uint64(0x100000001B3) + keys[k : k + count]
    return mix(shingles), words


def _bands(shingles: np.ndarray, window: int) -> Iterator[np.ndarray]:
    """Band keys of all windows of ``window`` shingles, one array per band."""
    for band in range(BANDS):
        key = np.uint64(band)
        for row in range(BAND_ROWS):
            with np.errstate(over="ignore"):
                least = shingles * _MULTIPLIERS[band * BAND_ROWS + row]
            width = 1
            while width < window:
                step = min(width, window - width)
                least = np.minimum(least[:-step], least[step:])
                width += step
            with np.errstate(over="ignore"):
                key = (key + least) * np.uint64(0x9E3779B97F4A7C15)
        yield key


class NoticeTable:
    """Shingles of the notices and their windows' band keys, by window length."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names, self.shingles = [name for name, _ in notices], []
        tables: dict[int, list] = {}
        for number, (_, text) in enumerate(notices):
            data = np.frombuffer(text.encode(), np.uint8)
            shingles, _ = _shingles(data, np.array([0, len(data)]))
            if not len(shingles):
                raise ValueError(f"a notice needs {SHINGLE_WORDS} words: {text!r}")
            self.shingles.append(np.unique(shingles))
            window = min(len(shingles), WINDOW)
            for keys in _bands(shingles, window):
                tables.setdefault(window, []).append((keys, np.full(len(keys), number)))
        self.windows = {}
        for window, parts in tables.items():
            pairs = np.unique(np.stack([np.concatenate([k for k, _ in parts]), np.concatenate([n for _, n in parts]).astype(np.uint64)]), axis=1)
            bits = len(pairs[0]).bit_length() + 4
            quick, shift = np.zeros(1 << bits, bool), np.uint64(64 - bits)
            quick[(pairs[0] >> shift).astype(np.int64)] = True
            self.windows[window] = quick, shift, pairs[0], pairs[1].astype(np.int64)

    def candidates(self, shingles: np.ndarray) -> set[tuple[int, int]]:
        """(notice, shingle) pairs where a window of the text shares a band with the notice."""
        found = set()
        for window, (quick, shift, keys, notices) in self.windows.items():
            if len(shingles) < window:
                continue
            stride = max(1, window // 4)
            for band in _bands(shingles, window):
                band = band[::stride]
                at = np.flatnonzero(quick[(band >> shift).astype(np.int64)])
                first, last = np.searchsorted(keys, band[at]), np.searchsorted(keys, band[at], "right")
                known = first < last
                for place, i, j in zip((at[known] * stride).tolist(), first[known].tolist(), last[known].tolist()):
                    found.update((int(n), place) for n in notices[i:j])
        return found

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
        """Verified notices of each text, by first word."""
        shingles, words = _shingles(data, offsets)
        ends = np.cumsum(words)
        found: list[list[tuple]] = [[] for _ in words]
        pairs = np.array(sorted(self.candidates(shingles)), np.int64).reshape(-1, 2)
        texts = np.searchsorted(ends, pairs[:, 1], "right")
        sizes = np.array([len(wanted) for wanted in self.shingles])[pairs[:, 0]]
        # Candidates of one notice whose checked ranges may touch are checked in one pass.
        apart = (np.diff(pairs[:, 0]) != 0) | (np.diff(texts) != 0) | (np.diff(pairs[:, 1]) > 4 * sizes[1:])
        for part in np.split(np.arange(len(pairs)), np.flatnonzero(apart) + 1) if len(pairs) else ():
            notice, text = int(pairs[part[0], 0]), int(texts[part[0]])
            first = int(ends[text] - words[text])
            for share, start in self._verified(notice, shingles, pairs[part, 1], first, int(ends[text]) - SHINGLE_WORDS + 1):
                found[text].append((share, len(self.shingles[notice]), start - first, self.names[notice]))
        return [_best_matches(f) for f in found]

    def _verified(self, notice: int, shingles: np.ndarray, places: np.ndarray, first: int, last: int) -> Iterator[tuple[float, int]]:
        """Containment and first shingle of the notice near the given places of one text.

        The text's shingles are ``first`` to ``last``.  The checked range moves on with the
        places, so each shingle enters and leaves the count of contained ones once.
        """
        wanted = self.shingles[notice]
        low = max(first, int(places[0]) - len(wanted))
        near = shingles[low : min(last, int(places[-1]) + 2 * len(wanted))]
        number = np.minimum(np.searchsorted(wanted, near), len(wanted) - 1)
        hit = wanted[number] == near
        upto = np.append(0, np.cumsum(hit))
        number, times = number[hit], np.zeros(len(wanted), np.int64)
        begin = end = done = 0
        for place in (places - low).tolist():
            start = min(len(near), max(begin, place - len(wanted), done))
            stop = max(start, end, min(len(near), place + 2 * len(wanted)))
            np.add.at(times, number[upto[end] : upto[stop]], 1)
            np.subtract.at(times, number[upto[begin] : upto[start]], 1)
            begin, end = start, stop
            share = np.count_nonzero(times) / len(wanted)
            if share >= CONTAINMENT:
                at = np.arange(begin, end)
                fullest = begin + int(np.argmax(upto[np.minimum(at + len(wanted), end)] - upto[at]))
                start = fullest + int(np.argmax(hit[fullest:end]))
                done = start + len(wanted)
                yield share, low + start


def _best_matches(found: list[tuple[float, int, int, str]]) -> list[dict]:
    """One match for each place, from (containment, shingles, first word, license).

    Of different licenses the one with the highest containment stays, then the longer
    notice; of one license's notices the longest.
    """
    kept: list[tuple] = []
    for match in sorted(found, reverse=True):
        if all(match[3] == other[3] for other in kept if _overlap(match, other)):
            kept.append(match)
    kept = [m for m in kept if not any(_overlap(m, other) and (other[1], other[0]) > (m[1], m[0]) for other in kept)]
    places = sorted({(start, license): share for share, _, start, license in reversed(kept)}.items())
    return [{"license": license, "first_word": start, "containment": share} for (start, license), share in places]


def _overlap(a: tuple, b: tuple) -> bool:
    return a[2] < b[2] + b[1] and b[2] < a[2] + a[1]


def find_notices(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``doc_id, matches`` of every row of ``documents(doc_id, text)``.

    Each match names the license, the first word of the notice in the text and the share
    of the notice's shingles found there.  Null texts and those of under five words have none.
    """
    table = documents.sparkSession.sparkContext.broadcast(NoticeTable(notices))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [m for _, data, offsets in slices(batch.column("text")) for m in table.value.matches(data, offsets)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(matches, pa.list_(_MATCH))], ["doc_id", "matches"])

    return documents.select("doc_id", "text").mapInArrow(search, f"doc_id long, matches {_MATCHES}")


def scan_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices of every document: ``doc_id, licenses`` (distinct, sorted) and ``matches``."""
    found = find_notices(spark.read.parquet(table_path(base_dir, "documents")))
    return found.selectExpr("doc_id", "array_sort(array_distinct(matches.license)) AS licenses", "matches")
