r"""Conversations as single training texts with a loss mask, and back.

A turn is written as ``<|role|>text<|end|>``.  A backslash after every ``<``, ``|``, ``[``
and backslash of a role or text keeps all control strings (``<|end|>``, ``</s>``,
``[INST]`` and the like) out of what users wrote, and can be taken away again.

Turns are assembled column by column: segment lengths give output offsets, offsets give
the place of every byte, and roles, texts and markers are scattered into one buffer that
becomes the Arrow column.  A long conversation is written as several numbered segments of
whole turns, so a task never holds more than about ``SEGMENT_BYTES`` of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.spans import byte_set, ragged, slices, text_bytes

OPEN, CLOSE, END = b"<|", b"|>", b"<|end|>"
TRAINED_ROLE = "assistant"
SEGMENT_BYTES = 32 << 20  # of turns, before a conversation goes on in a new segment
_MARKED = byte_set(b"<|[\\")
_ESCAPED = re.compile(rb"([<|\[\\])\\")
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_SCHEMA = "conv_id long, segment long, text string, loss array<struct<start:long,end:long>>"


class _Segments:
    """Escaped bytes of a string column: the escaped length of each value, then the copying."""

    def __init__(self, column: pa.Array):
        self.data, offsets = text_bytes(column)
        marked = _MARKED[self.data]
        self.shift = np.append(0, np.cumsum(marked))
        self.starts, self.sizes = offsets[:-1], np.diff(offsets)
        self.lengths = self.sizes + self.shift[offsets[1:]] - self.shift[offsets[:-1]]

    def copy(self, out: np.ndarray, at: np.ndarray) -> None:
        """``out`` is filled with backslashes, so only the bytes between them are set."""
        source = ragged(self.starts, self.sizes)
        place = np.repeat(at - self.starts - self.shift[self.starts], self.sizes) + source + self.shift[source]
        out[place] = self.data[source]


def assemble(turns: pa.Table, segment: int = 0) -> pa.RecordBatch:
    """Format conversations; ``turns(conv_id, role, text)`` come in order.

    ``segment`` is the number of the first conversation's segment; all others begin here.
    """
    ids = turns["conv_id"].combine_chunks()
    roles, texts = (_Segments(turns[c].combine_chunks()) for c in ("role", "text"))
    lengths = np.stack([np.full(len(ids), len(OPEN)), roles.lengths, np.full(len(ids), len(CLOSE)), texts.lengths, np.full(len(ids), len(END))], axis=1)
    places = (np.cumsum(lengths) - lengths.ravel()).reshape(lengths.shape)
    out = np.full(int(lengths.sum()), ord("\\"), np.uint8)
    for column, mark in ((0, OPEN), (2, CLOSE), (4, END)):
        out[places[:, column, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    roles.copy(out, places[:, 1])
    texts.copy(out, places[:, 3])

    first = _first_rows(ids)
    borders = np.append(places[first, 0], len(out))
    text = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(out))
    trained = np.flatnonzero(pc.equal(turns["role"], TRAINED_ROLE).fill_null(False).to_numpy())
    origin = np.repeat(borders[:-1], np.diff(np.append(first, len(ids))))[trained]
    starts = places[trained, 3] - origin
    spans = pa.StructArray.from_arrays([pa.array(starts), pa.array(starts + texts.lengths[trained])], fields=list(_SPAN))
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(trained, np.append(first, len(ids))).astype(np.int32)), spans)
    segments = pa.array([segment, *[0] * (len(first) - 1)], pa.int64())
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), segments, text.cast(pa.string()), loss], ["conv_id", "segment", "text", "loss"])


def _first_rows(ids: pa.Array) -> np.ndarray:
    """Rows where a conversation begins; a row without an id is one by itself."""
    known, values = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
    return np.flatnonzero(np.append(True, (values[1:] != values[:-1]) | ~known[1:])) if len(ids) else np.zeros(0, np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SEGMENT_BYTES`` of text at most."""
    for batch in batches:
        for row, _, offsets in slices(batch.column("text"), SEGMENT_BYTES):
            yield batch.slice(row, len(offsets) - 1)


def _assemble_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last conversation of a part may go on in the next one and waits for it, until it fills a segment."""
    waiting: list[pa.RecordBatch] = []
    size, segment, before = 0, 0, None
    for part in _parts(batches):
        last = int(_first_rows(part.column("conv_id"))[-1])
        if before is not None and not _same_conversation(before, part):
            if waiting:
                yield assemble(pa.Table.from_batches(waiting), segment)
            waiting, size, segment = [], 0, 0
        if last:
            yield assemble(pa.Table.from_batches([*waiting, part.slice(0, last)]), segment)
            waiting, size, segment = [], 0, 0
        waiting.append(part.slice(last))
        size += len(text_bytes(waiting[-1].column("text"))[0])
        before = part.slice(part.num_rows - 1)
        if size >= SEGMENT_BYTES:
            yield assemble(pa.Table.from_batches(waiting), segment)
            waiting, size, segment = [], 0, segment + 1
    if waiting:
        yield assemble(pa.Table.from_batches(waiting), segment)


def _same_conversation(before: pa.RecordBatch, after: pa.RecordBatch) -> bool:
    known = before.column("conv_id")[-1].as_py()
    return known is not None and known == after.column("conv_id")[0].as_py()


def format_chats(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` -> ``conv_id, segment, text, loss``.

    A conversation is one row with segment 0; only one of more than ``SEGMENT_BYTES`` has
    further segments, which follow each other.  Turns are in the order of ``turn``; ties
    follow role and text, and repeated rows are repeated turns.  Null roles and texts are
    empty.  Nothing tells which rows without a ``conv_id`` belong together, so each is a
    conversation by itself and stays where it is.
    ``loss`` has the byte spans of the assistant's texts, the only part to learn from.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    ordered = turns.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    single = turns.where("conv_id is null")
    formatted = (rows.select("conv_id", "role", "text").mapInArrow(_assemble_all, _SCHEMA) for rows in (ordered, single))
    return next(formatted).unionByName(next(formatted))


def unescape(text: bytes) -> bytes:
    return _ESCAPED.sub(rb"\1", text)


def parse_turns(text: bytes) -> list[tuple[bytes, bytes]]:
    """Roles and texts of one formatted conversation, as they were before formatting."""
    turns = []
    for turn in text.split(END)[:-1]:
        role, _, said = turn[len(OPEN) :].partition(CLOSE)
        turns.append((unescape(role), unescape(said)))
    return turns


class _Digest:
    """Running digest of one conversation, segment by segment."""

    def __init__(self, conversation: int | None):
        self.conversation, self.turns, self.said, self.learnt = conversation, 0, sha256(), sha256()
        self.learnt_chars = self.chars = 0

    def add(self, raw: bytes, loss: list[dict]) -> None:
        for turn in parse_turns(raw):
            self.turns += 1
            for part in turn:
                self.said.update(part + b"\n")
        for span in loss:
            learnt = unescape(raw[span["start"] : span["end"]])
            self.learnt.update(learnt)
            self.learnt_chars += len(learnt.decode())
        self.chars += len(raw.decode())

    def row(self) -> dict:
        values = self.conversation, self.turns, self.said.hexdigest(), self.learnt_chars, self.learnt.hexdigest(), self.chars
        return dict(zip(_DIGESTS.names, values))


_DIGESTS = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        for conversation, segment, text, loss in zip(*(batch.column(c) for c in ("conv_id", "segment", "text", "loss"))):
            if segment.as_py() == 0:
                done += [current.row()] if current else []
                current = _Digest(conversation.as_py())
            current.add(text.as_buffer().to_pybytes(), loss.as_py())
        yield pa.RecordBatch.from_pylist(done, _DIGESTS)
    if current:
        yield pa.RecordBatch.from_pylist([current.row()], _DIGESTS)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest their turns and their text under the loss mask.

    ``chats`` come as ``format_chats`` returns them: the segments of a conversation in order.
    """
    return chats.select("conv_id", "segment", "text", "loss").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
