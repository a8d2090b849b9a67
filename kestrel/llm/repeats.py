"""Stretches of a text that repeat themselves, such as a phrase written over and over.

A run is a stretch of words that equals itself moved by its period and that neither
neighbouring word continues.  Runs are found exactly, whatever their period: every run has
a root that is a longest Lyndon word under the usual or the reversed order of words, so
each word of a text names at most two candidates.  A candidate is extended to both sides by
longest common extensions, which are lowest common ancestors in the suffix trees of the
words and of their reversal.  The trees are built with Ukkonen's algorithm; a tour of each
notes the branching depths between neighbouring leaves, and a table of minima over the tour
answers any ancestor query in constant time.

A run of four periods and six words holds each of its word triples three times or more.
Words that are in no such stretch are left out first, so that trees are built for the
repetitive parts of the texts only; the parts of many texts share one tree, with a mark
between them that occurs once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.spans import NOT_BLANK, SpanHasher, mix, ragged, slices, word_spans

LEAST_WORDS = 6
LEAST_PERIODS = 4
SLICE_BYTES = 1 << 19
_TRIPLE = 3
_ROUNDS = 12
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SuffixTree:
    """Constant-time longest common extensions of any two suffixes of ``words``.

    ``words`` are small non-negative numbers; a last word that occurs nowhere else is added.
    ``rank`` is the place of each suffix among the sorted ones.
    """

    def __init__(self, words: list[int]):
        kinds = max(words, default=-1) + 2
        edges, starts, depths, suffixes = self._build([*words, kinds - 1], kinds)
        order, low = self._tour(edges, kinds, len(starts), depths, suffixes)
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self._lows = [np.array(low, np.int32)]
        while 2 << len(self._lows) - 1 <= len(order):
            last, half = self._lows[-1], 1 << len(self._lows) - 1
            self._lows.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _build(words: list[int], kinds: int) -> tuple[dict[int, int], list[int], list[int], list[int]]:
        """Ukkonen's algorithm.  An edge is found by its upper node and its first word; a
        node has the start of its edge, its depth in words and, if a leaf, its suffix."""
        last = len(words)
        edges, starts, ends, links, depths, suffixes = {}, [0], [0], [0], [0], [-1]
        node = at = length = waiting = 0
        for place, word in enumerate(words):
            waiting += 1
            fresh = 0
            while waiting:
                if not length:
                    at = place
                key = node * kinds + words[at]
                below = edges.get(key)
                if below is None:
                    edges[key] = len(starts)
                    if fresh:
                        links[fresh] = node
                        fresh = 0
                else:
                    begin = starts[below]
                    size = ends[below] - begin
                    if length >= size:
                        at, length, node = at + size, length - size, below
                        continue
                    if words[begin + length] == word:
                        length += 1
                        if fresh:
                            links[fresh] = node
                        break
                    split = len(starts)
                    starts.append(begin), ends.append(begin + length), links.append(0), suffixes.append(-1)
                    depths.append(depths[node] + length)
                    edges[key], starts[below] = split, begin + length
                    edges[split * kinds + words[begin + length]] = below
                    edges[split * kinds + word] = len(starts)
                    if fresh:
                        links[fresh] = split
                    fresh = split
                waiting -= 1
                starts.append(place), ends.append(last), links.append(0), depths.append(0), suffixes.append(place - waiting)
                if node:
                    node = links[node]
                elif length:
                    length, at = length - 1, place - waiting + 1
        return edges, starts, depths, suffixes

    @staticmethod
    def _tour(edges: dict[int, int], kinds: int, nodes: int, depths: list[int], suffixes: list[int]) -> tuple[list[int], list[int]]:
        """Suffixes in order, and the least depth that the tour passes before each of them."""
        below: list[list[int]] = [[] for _ in range(nodes)]
        for key in sorted(edges, reverse=True):
            below[key // kinds].append(edges[key])
        order, low, waiting = [], [], [(0, 0)]
        while waiting:
            node, passed = waiting.pop()
            if suffixes[node] >= 0:
                order.append(suffixes[node])
                low.append(passed)
                continue
            depth, children = depths[node], below[node]
            waiting += [(child, depth) for child in children[:-1]]
            waiting.append((children[-1], passed))
        return order, low

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of words that the suffixes at ``a`` and ``b`` (never equal) share at their start."""
        a, b = self.rank[a], self.rank[b]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(last - first)[1] - 1
        out = np.empty(len(first), np.int64)
        for k in np.unique(level):
            of = np.flatnonzero(level == k)
            out[of] = np.minimum(self._lows[k][first[of]], self._lows[k][last[of] - (1 << k)])
        return out


def _next_lower(values: list[int]) -> np.ndarray:
    """Place of the next lower value after each one, or the end."""
    found, open_places = [len(values)] * len(values), []
    for place, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            found[open_places.pop()] = place
        open_places.append(place)
    return np.array(found, np.int64)


def runs_of(words: list[int], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """``start, length, period`` of every run, as rows by start and period."""
    size = len(words)
    if not size:
        return np.zeros((0, 3), np.int64)
    tree, turned = SuffixTree(words), SuffixTree(words[::-1])
    ranks = tree.rank
    at = np.tile(np.arange(size), 2)
    # The longest Lyndon word at a place ends before the next lower suffix.
    moved = np.concatenate([_next_lower(ranks.tolist())[:-1], _next_lower((-ranks).tolist())[:-1]])
    at, moved = at[moved < size], moved[moved < size]
    start = at - turned.common(size - at, size - moved)
    length, period = moved + tree.common(at, moved) - start, moved - at
    real = length >= np.maximum(least_words, least_periods * period)
    return np.unique(np.column_stack([start, period, length])[real], axis=0)[:, [0, 2, 1]]


def _repetitive(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of all stretches that may hold runs; ``text`` numbers each word's text.

    Words whose triple occurs less than three times in its stretch are cut out, which cuts
    the stretches anew.  More rounds leave less for the trees and change no result.
    """
    if len(keys) < LEAST_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    with np.errstate(over="ignore"):
        triples = mix(mix(keys[:-2]) + keys[1:-1]) + keys[2:]
    _, triples = np.unique(triples, return_inverse=True)
    place = np.flatnonzero(text[:-2] == text[2:])
    for _ in range(_ROUNDS):
        stretch = np.cumsum(np.diff(place, prepend=-9) != 1)
        _, which, counts = np.unique(stretch * len(keys) + triples[place], return_inverse=True, return_counts=True)
        kept = (counts[which] >= _TRIPLE) & (np.bincount(stretch)[stretch] >= LEAST_WORDS - _TRIPLE + 1)
        if kept.all():
            break
        place = place[kept]
    heads = np.flatnonzero(np.diff(place, prepend=-9) != 1)
    return place[heads], np.append(place[heads[1:] - 1], place[-1:]) + _TRIPLE


def find_runs(keys: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of many texts, given the key of every word: the text of each run, and its
    ``start, length, period`` in words of that text."""
    text = np.repeat(np.arange(len(per_text)), per_text)
    starts, ends = _repetitive(keys, text)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    sizes = ends - starts
    words = np.full(int(sizes.sum()) + len(sizes), -1)
    begin = np.cumsum(sizes + 1) - sizes - 1
    inner = ragged(begin, sizes)
    _, words[inner] = np.unique(keys[ragged(starts, sizes)], return_inverse=True)
    words[begin + sizes] = words.max() + 1 + np.arange(len(sizes))
    runs = runs_of(words.tolist())
    stretch = np.searchsorted(begin, runs[:, 0], "right") - 1
    of = text[starts[stretch]]
    runs[:, 0] += starts[stretch] - begin[stretch] - (np.cumsum(per_text) - per_text)[of]
    return of, runs


def _collapse(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, per_text: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Texts of the kept words, joined by single blanks."""
    text = np.repeat(np.arange(len(per_text)), per_text)[kept]
    starts, ends = starts[kept], ends[kept]
    joined = np.diff(text, prepend=-1) == 0
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    data, blanks = data.copy(), starts[joined] - 1
    inside[blanks], data[blanks] = True, 32
    sizes = np.bincount(text, ends - starts + joined, len(per_text)).astype(np.int32)
    offsets = np.append(np.int32(0), np.cumsum(sizes, dtype=np.int32))
    return pa.StringArray.from_buffers(len(per_text), pa.py_buffer(offsets), pa.py_buffer(data[inside]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in slices(batch.column("text"), SLICE_BYTES):
            starts, ends, per_text = word_spans(data, offsets, NOT_BLANK)
            of, runs = find_runs(SpanHasher(data).keys(starts, ends), per_text)
            first = (np.cumsum(per_text) - per_text)[of]
            repeated = np.zeros(len(starts) + 1, np.int64)
            np.add.at(repeated, first + runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeated, first + runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(repeated[:-1]) == 0
            borders = np.searchsorted(of, np.arange(len(per_text) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(borders), pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(_RUN)))
            columns = [batch.column("doc_id").slice(row, len(per_text)), pa.array(per_text), lists, _collapse(data, starts, ends, per_text, kept)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])


def find_repeats(documents: DataFrame) -> DataFrame:
    """Runs of every row of ``documents(doc_id, text)`` and the text without the repetitions.

    Returns ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words,
    by start and period) and ``collapsed``, where each run keeps only its first period and
    single blanks part the words.  Runs have six words and four periods at least.  A null
    text counts as empty: no words, no runs and an empty collapsed text.  A worker needs
    about half a kilobyte of memory for each word of the longest repetitive stretch.
    """
    schema = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return documents.select("doc_id", "text").mapInArrow(_search, schema)


def summarize_repeats(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods, and digests.

    ``start, length, period, exponent_milli`` are null without runs; ``runs_sha256`` covers
    a line ``start,length,period`` for every run and ``collapsed_sha256`` the collapsed text.
    """
    strongest = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
