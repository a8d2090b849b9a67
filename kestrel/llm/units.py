"""Token ids of repeated text units.

Subword tokenizers treat the parts of a text that no token can span independently.  Most
of these units (words, mostly) occur again and again, so each worker encodes a unit once
and then copies its ids.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from kestrel.llm.spans import SpanHasher, ragged

CACHED_UNITS = 700_000  # the cache starts anew beyond this, which bounds its memory


def unit_borders(cuts: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units between cut positions and text borders: starts, ends and number per text."""
    cuts = cuts.copy()
    cuts[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cuts)
    return starts, np.append(starts[1:], len(cuts)), np.diff(np.searchsorted(starts, offsets))


class UnitCache:
    """Ids (and one extra number) of units seen before, by the 64-bit key of the unit's bytes.

    ``encode(data, starts, ends)`` returns the flat ids of new units, the number of ids
    of each, and the extra numbers.
    """

    def __init__(self, encode: Callable):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self.keys, self.starts, self.extra = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.slots, self.ids, self.counts = (np.zeros(0, np.int32) for _ in range(3))

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flat ids of all given units in order, the number of ids of each unit, the extras."""
        keys, first, unit = np.unique(SpanHasher(data).keys(starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > CACHED_UNITS:
            self._clear()
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = self.keys[at] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            ids, counts, extra = self._encode(data, starts[first[new]], ends[first[new]])
            slots = np.arange(len(counts), dtype=np.int32) + np.int32(len(self.counts))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
            self.ids, self.counts = np.append(self.ids, ids.astype(np.int32)), np.append(self.counts, counts.astype(np.int32))
            self.extra = np.append(self.extra, extra)
            merged = np.append(self.keys, keys[new])
            order = np.argsort(merged, kind="stable")
            self.keys, self.slots = merged[order], np.append(self.slots, slots)[order]
        slot = self.slots[np.searchsorted(self.keys, keys)][unit] if len(keys) else np.zeros(0, np.int32)
        counts = self.counts[slot].astype(np.int64)
        return self.ids[ragged(self.starts[slot], counts)], counts, self.extra[slot]


_kept: dict[str, UnitCache] = {}


def worker_cache(model: str, make: Callable) -> UnitCache:
    """The cache of a model, which lives as long as the Python worker and serves all its tasks.

    A worker keeps the cache of one model only.
    """
    if model not in _kept:
        _kept.clear()
        _kept[model] = UnitCache(make())
    return _kept[model]
