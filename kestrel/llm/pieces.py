"""SentencePiece segmentation: the best split of each text, the next best ones, and back.

The pieces that fit a text form a lattice.  A forward Viterbi pass gives the least cost
of reaching each byte; a backward A-star search then lists complete segmentations in
order of cost, with these scores as its exact estimate of what remains.

No piece spans the end of a word, so the lattice of a text is a chain of word lattices.
The forward pass runs over all new words of a batch at once in NumPy and also finds how
much each word's second-best split costs more.  The ``n`` best splits of a text differ
from the best one only in the ``n - 1`` words where that difference is smallest, so the
search runs on those words alone and the result is still exact.

A piece costs its negative log-likelihood, as stored in a unigram model.  Models that store
merge ranks have none; there a piece costs the logarithm of its rank.  Bytes that no piece
covers are written as byte pieces, so decoding returns every text exactly.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.spans import SpanHasher, ragged, slices
from kestrel.llm.units import unit_borders, worker_cache
from kestrel.sources.tables import table_path

MODEL_FILE = "piece_bpe_32k.model"
BEST = 3
REMEMBERED_SPLITS = 50_000
BYTE_COST = 30_000  # in thousandths, like all costs
_NONE = np.int64(1) << 40
_COLUMNS = ["doc_id", "ids", "others", "restored"]
_SCHEMA = (
    "doc_id long, ids array<int>, others array<struct<cost:long,changes:array<struct<at:int,size:int,ids:array<int>>>>>, restored boolean"
)
_CHANGE = pa.struct([("at", pa.int32()), ("size", pa.int32()), ("ids", pa.list_(pa.int32()))])
_OTHER = pa.struct([("cost", pa.int64()), ("changes", pa.list_(_CHANGE))])


class Lattice:
    """Pieces of a model by their bytes; blanks stand for the model's word marks."""

    def __init__(self, pieces: list[bytes], costs: list[int], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, np.array(byte_ids)
        self.known = {p: (i, c) for i, (p, c) in enumerate(zip(pieces, costs)) if c >= 0}
        if any(b" " in p.lstrip(b" ") or b"\n" in p for p in self.known):
            raise ValueError("pieces that span word ends are not supported")
        self.by_size = []
        for size in range(1, max(map(len, self.known)) + 1):
            same = [(p, i, c) for p, (i, c) in self.known.items() if len(p) == size]
            data = np.frombuffer(b"".join(p for p, _, _ in same), np.uint8)
            at = np.arange(len(same)) * size
            keys = SpanHasher(data).keys(at, at + size)
            order = np.argsort(keys)
            self.by_size.append((size, keys[order], *(np.array([x[k] for x in same], np.int64)[order] for k in (1, 2))))
        sizes = np.array([len(p) for p in pieces])
        self._bytes = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes, sizes
        self.digest = hashlib.sha1(repr((pieces, costs)).encode()).hexdigest()
        self._splits: dict[tuple[bytes, int], list] = {}

    @classmethod
    def load(cls, path: str) -> Lattice:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        costs, pieces, byte_ids = [-1] * size, [b""] * size, [0] * 256
        scores = {i: model.get_score(i) for i in plain}
        ranks = all(score <= 0 and score == round(score) for score in scores.values())
        for rank, i in enumerate(sorted(plain, key=lambda i: (-scores[i], i))):
            pieces[i], costs[i] = model.id_to_piece(i).replace("▁", " ").encode(), round(1000 * (np.log(rank + 2) if ranks else -scores[i]))
        for i in filter(model.is_byte, range(size)):
            value = int(model.id_to_piece(i)[3:-1], 16)
            pieces[i], byte_ids[value] = bytes([value]), i
        return cls(pieces, costs, byte_ids)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids and the text borders among them; ``ends`` are the borders among the ids."""
        data, starts, sizes = self._bytes
        return data[ragged(starts[ids], sizes[ids])], np.append(0, np.cumsum(sizes[ids]))[ends]

    def restores(self, ids: np.ndarray, ends: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> list[bool]:
        """Whether the ids of each text decode to the text."""
        text, borders = self.decode(ids, ends)
        if np.array_equal(text, data) and np.array_equal(borders, offsets):
            return [True] * (len(offsets) - 1)
        spans = zip(borders, borders[1:], offsets, offsets[1:])
        return [bool(np.array_equal(text[a:b], data[i:j])) for a, b, i, j in spans]

    def _edges(self, text: np.ndarray, unit_end: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces in the text as (start, end, id, cost); ``unit_end`` is per byte."""
        place = np.arange(len(text))
        found = [(place, place + 1, self.byte_ids[text], np.full(len(text), BYTE_COST))]
        hasher = SpanHasher(text)
        for size, keys, ids, costs in self.by_size:
            place = place[place + size <= unit_end[place]]
            if len(keys) and len(place):
                wanted = hasher.keys(place, place + size)
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                hit = keys[at] == wanted
                found.append((place[hit], place[hit] + size, ids[at[hit]], costs[at[hit]]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def best(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best split of many units: flat ids, ids per unit, extra cost of the second best."""
        sizes = ends - starts
        text, unit = data[ragged(starts, sizes)], np.repeat(np.arange(len(sizes)), sizes)
        stop = np.cumsum(sizes)
        begin = stop - sizes
        left, right, ids, costs = self._edges(text, stop[unit])
        # Each unit gets one node more than it has bytes: its end is not the next one's start.
        owner = unit[left]
        left, right, first, last = left + owner, right + owner, begin + np.arange(len(sizes)), stop + np.arange(len(sizes))
        forward, entry = _sweep(left, right, right - first[owner], costs, first, len(text) + len(sizes))
        backward, _ = _sweep(right, left, last[owner] - left, costs, last, len(text) + len(sizes))
        node, chosen = last.copy(), []
        live = np.arange(len(sizes))
        while len(live):
            edge = entry[node[live]]
            chosen.append(edge)
            node[live] = left[edge]
            live = live[node[live] > first[live]]
        chosen = np.concatenate(chosen) if chosen else np.zeros(0, np.int64)
        chosen = chosen[np.argsort(left[chosen])]
        through = forward[left] + costs + backward[right] - forward[last][owner]
        through[chosen] = _NONE
        gap = np.full(len(sizes), _NONE)
        np.minimum.at(gap, owner, through)
        return ids[chosen], np.bincount(owner[chosen], minlength=len(sizes)), gap

    def nearest(self, unit: bytes, n: int) -> list[tuple[int, list[int]]]:
        """The ``n`` cheapest splits of one unit, remembered for the next text that has it."""
        if (unit, n) not in self._splits:
            if len(self._splits) >= REMEMBERED_SPLITS:
                self._splits.clear()
            self._splits[unit, n] = self._search(unit, n)
        return self._splits[unit, n]

    def _search(self, unit: bytes, n: int) -> list[tuple[int, list[int]]]:
        """Forward scores of the unit's lattice, then A-star from its end."""
        size, longest = len(unit), len(self.by_size)
        into: list[list[tuple[int, int, int]]] = [[] for _ in range(size + 1)]
        reach = [0] + [int(_NONE)] * size
        for end in range(1, size + 1):
            into[end] = [(end - 1, int(self.byte_ids[unit[end - 1]]), BYTE_COST)]
            into[end] += [(s, *self.known[unit[s:end]]) for s in range(max(0, end - longest), end) if unit[s:end] in self.known]
            reach[end] = min(reach[s] + cost for s, _, cost in into[end])
        queue, found = [(reach[size], 0, size, ())], []
        while queue and len(found) < n:
            total, spent, node, ids = heapq.heappop(queue)
            if not node:
                found.append((total, list(ids)))
            for start, piece, cost in into[node]:
                heapq.heappush(queue, (spent + cost + reach[start], spent + cost, start, (piece, *ids)))
        return found


def _sweep(source: np.ndarray, target: np.ndarray, step: np.ndarray, costs: np.ndarray, origin: np.ndarray, nodes: int):
    """Least cost from the origins to every node, and the edge that attains it."""
    reach, entry = np.full(nodes, _NONE), np.zeros(nodes, np.int64)
    reach[origin] = 0
    order = np.lexsort((target, step))
    cuts = np.flatnonzero(np.diff(step[order])) + 1
    for edges in np.split(order, cuts) if len(order) else ():
        cost = reach[source[edges]] + costs[edges]
        heads = np.flatnonzero(np.diff(target[edges], prepend=-1))
        least = np.minimum.reduceat(cost, heads)
        hit = np.flatnonzero(cost == np.repeat(least, np.diff(np.append(heads, len(edges)))))
        reach[target[edges[heads]]] = least
        entry[target[edges[hit]]] = edges[hit]  # of equal ways the one that ends in the longest piece
    return reach, entry


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where words begin: at a blank after another byte, and around line ends."""
    cuts = np.zeros(len(data), bool)
    cuts[1:] = (data[1:] == 32) & (data[:-1] != 32) | (data[1:] == 10) | (data[:-1] == 10)
    return cuts


def _alternatives(lattice: Lattice, words: list[tuple[int, bytes, list[int]]], n: int) -> list[dict]:
    """Splits 2..n of a text; ``words`` has (first id, bytes, ids) where they can differ."""
    lists, ways = [], [(0, ())]
    for _, word, ids in words:
        near = lattice.nearest(word, n)
        w = [(near[0][0], ids), *(split for split in near if split[1] != ids)][:n]
        lists.append(w)
        ways = sorted((extra + cost - w[0][0], (*way, k)) for extra, way in ways for k, (cost, _) in enumerate(w))[:n]
    return [
        {"cost": extra, "changes": [{"at": at, "size": len(ids), "ids": w[k][1]} for (at, _, ids), w, k in zip(words, lists, way) if k]}
        for extra, way in ways[1:n]
    ]


def _split_texts(lattice: Lattice, data: np.ndarray, offsets: np.ndarray, best: int) -> pa.StructArray:
    """``ids``, ``others`` and ``restored`` of each text of a slice."""
    cache = worker_cache(lattice.digest, lambda: lattice.best)
    starts, ends, per_text = unit_borders(_cuts(data), offsets)
    ids, counts, gaps = cache.encode(data, starts, ends)
    before, unit, others = np.cumsum(counts) - counts, 0, []
    for n in per_text.tolist():
        near = gaps[unit : unit + n]
        if n >= best:  # the smallest gaps; of equal ones the first in the text
            low = np.flatnonzero(near <= np.partition(near, best - 2)[best - 2])
            near = np.sort(low[np.argsort(near[low], kind="stable")[: best - 1]]) + unit
        else:
            near = np.arange(n) + unit
        words = [(int(before[k] - before[unit]), data[starts[k] : ends[k]].tobytes(), ids[before[k] : before[k] + counts[k]].tolist()) for k in near if gaps[k] < _NONE // 2]
        others.append(_alternatives(lattice, words, best))
        unit += n
    borders = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(per_text))]
    lists = pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(ids.astype(np.int32)))
    restored = pa.array(lattice.restores(ids, borders, data, offsets), pa.bool_())
    return pa.StructArray.from_arrays([lists, pa.array(others, pa.list_(_OTHER)), restored], ["ids", "others", "restored"])


def decode_pieces(ids: Column, lattice) -> Column:
    """The text that a list of ids stands for."""

    def decode(lists: pa.Array) -> pa.Array:
        out = [pa.array([], pa.string())]
        for k in range(0, len(lists), 256):
            part = lists.slice(k, 256)
            ends = np.append(0, np.cumsum(part.value_lengths().fill_null(0).to_numpy()))
            text, borders = lattice.value.decode(part.flatten().to_numpy(), ends)
            out.append(pa.StringArray.from_buffers(len(part), pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(text)))
        return pa.concat_arrays(out)

    return F.arrow_udf(decode, "string")(ids)


def segment_documents(documents: DataFrame, model_path: str, best: int = BEST) -> DataFrame:
    """The ``best`` cheapest splits (two or more) of every row of ``documents(doc_id, text)``.

    Returns ``doc_id``, the ``ids`` of the best split, ``others``, the next ones by rising
    extra cost, and whether the ids decode to the very text (``restored``).  Each of the
    others lists its ``changes``: from id number ``at`` on, ``size`` ids are replaced by
    ``ids``.  A null text counts as empty and has no ids.
    """
    lattice = documents.sparkSession.sparkContext.broadcast(Lattice.load(model_path))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                found = _split_texts(lattice.value, data, offsets, best)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(found)), *found.flatten()], _COLUMNS)

    return documents.select("doc_id", "text").mapInArrow(split, _SCHEMA)


def encode_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of all documents with the model in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return segment_documents(spark.read.parquet(table_path(base_dir, "documents")), path)
