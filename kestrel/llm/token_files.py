"""Token ids of a corpus in Arrow files of equal-length sequences.

Documents are range-partitioned and sorted by id, so the files, read one after the other,
hold the corpus in order.  Every file is one part of the token stream, cut into sequences
of ``SEQUENCE`` ids beside a mask that is false for the padding of the last one.  Both are
fixed-size lists in record batches of equal length: sequence ``k`` lies at a computed
place and can be used from a memory map without copying.

A task writes under a name of its own and reports it in the index table, which Spark
commits; files of failed or repeated attempts are in no index and are never read.
"""

from __future__ import annotations

import hashlib
import os
import string
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.spans import BLANKS, byte_set, slices
from kestrel.llm.units import unit_borders, worker_cache
from kestrel.sources.tables import table_path
from kestrel.workspace import fresh_path, output_path, write_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE = 2048
BATCH_SEQUENCES = 256
_INDEX = "part int, file string, doc_id long, place long, n_tokens long"
_LETTERS = byte_set(string.ascii_letters.encode())
_MARKS = byte_set(string.punctuation.replace("'", "").encode())
_KNOWN = byte_set((string.ascii_letters + string.digits + string.punctuation).encode())


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places where the tokenizer always splits, whatever stands further away.

    These are the start of white space after a known character, a punctuation mark after a
    letter, and the text after a single line end.
    """
    plain, letter = _KNOWN[data], _LETTERS[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # accented Latin letters
    known = plain | letter
    cuts = np.zeros(len(data), bool)
    cuts[1:] = known[:-1] & BLANKS[data[1:]] | letter[:-1] & _MARKS[data[1:]]
    cuts[2:] |= known[:-2] & (data[1:-1] == 10) & (plain[2:] | (data[2:] == 0xC3))
    return cuts


def _unit_encoder(model: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True

    def encode(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        raw = data.tobytes()
        units = [raw[i:j].decode() for i, j in zip(starts.tolist(), ends.tolist())]
        ids = [e.ids for k in range(0, len(units), 5000) for e in tokenizer.encode_batch_fast(units[k : k + 5000], add_special_tokens=False)]
        counts = np.array([len(x) for x in ids])
        return np.fromiter((i for x in ids for i in x), np.int64, int(counts.sum())), counts, counts

    return encode


class SequenceWriter:
    """Appends ids to one Arrow file and fills its record batches one by one."""

    def __init__(self, path: str, kind: np.dtype):
        system, name = _open(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        self.lists = [pa.list_(pa.from_numpy_dtype(kind), SEQUENCE), pa.list_(pa.bool_(), SEQUENCE)]
        self.schema = pa.schema([("ids", self.lists[0]), ("mask", self.lists[1])])
        self._sink = system.open_output_stream(name)
        self._file = pa.ipc.new_file(self._sink, self.schema)
        self._rest, self.kind = [], kind

    def append(self, ids: np.ndarray) -> None:
        self._rest.append(ids.astype(self.kind))
        if sum(map(len, self._rest)) >= SEQUENCE * BATCH_SEQUENCES:
            ids = np.concatenate(self._rest)
            whole = len(ids) - len(ids) % (SEQUENCE * BATCH_SEQUENCES)
            for k in range(0, whole, SEQUENCE * BATCH_SEQUENCES):
                self._write(ids[k : k + SEQUENCE * BATCH_SEQUENCES])
            self._rest = [ids[whole:]]

    def _write(self, ids: np.ndarray) -> None:
        padding = -len(ids) % SEQUENCE
        columns = np.append(ids, np.zeros(padding, self.kind)), np.arange(len(ids) + padding) < len(ids)
        arrays = [pa.FixedSizeListArray.from_arrays(pa.array(c), type=t) for c, t in zip(columns, self.lists)]
        self._file.write_batch(pa.RecordBatch.from_arrays(arrays, schema=self.schema))

    def close(self) -> None:
        ids = np.concatenate(self._rest) if self._rest else np.zeros(0, self.kind)
        if len(ids):
            self._write(ids)
        self._file.close()
        self._sink.close()


class SequenceReader:
    """Ids of a range of one file's token stream, as views of its record batches."""

    def __init__(self, path: str):
        system, name = _open(path)
        source = pa.memory_map(name) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(name)
        self._file = pa.ipc.open_file(source)
        self._last: tuple = (-1, None)

    def ids(self, start: int, count: int) -> Iterator[np.ndarray]:
        size = SEQUENCE * BATCH_SEQUENCES
        while count:
            number, at = divmod(start, size)
            if self._last[0] != number:
                self._last = number, self._file.get_batch(number).column("ids").values.to_numpy()
            part = self._last[1][at : at + count]
            yield part
            start, count = start + len(part), count - len(part)


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Write ``documents(doc_id, text)`` below ``folder`` by rising ``doc_id``; return the index.

    The index has one row per document: ``part``, ``file``, ``doc_id``, the ``place`` of its
    first id in the file and ``n_tokens``.  Null texts count as empty; every document ends
    with ``END_ID``.  Rows without an id come first, and rows that share one follow the
    order of a hash of their texts.
    """
    from tokenizers import Tokenizer

    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as source:
        text = source.read()
    kind = np.min_scalar_type(max(Tokenizer.from_str(text).get_vocab_size() - 1, END_ID))
    model = spark.sparkContext.broadcast(text)
    digest = hashlib.sha1(text.encode()).hexdigest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache(digest, lambda: _unit_encoder(model.value))
        part, place, writer = TaskContext.get().partitionId(), 0, None
        path = f"{folder}/part-{part:05d}-{uuid4().hex}.arrow"
        for batch in batches:
            writer = writer or SequenceWriter(path, kind)
            for row, data, offsets in slices(batch.column("text")):
                starts, ends, per_text = unit_borders(_cuts(data), offsets)
                ids, counts, _ = cache.encode(data, starts, ends)
                ends = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(per_text))]
                writer.append(np.insert(ids, ends[1:], END_ID))
                sizes = np.diff(ends) + 1
                places = place + np.cumsum(sizes) - sizes
                place += int(sizes.sum())
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * n, pa.int32()), pa.array([path] * n), batch.column("doc_id").slice(row, n), pa.array(places), pa.array(sizes)],
                    ["part", "file", "doc_id", "place", "n_tokens"],
                )
        if writer:
            writer.close()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return write_table(ordered.mapInArrow(write, _INDEX), output_path(spark, "token-index"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader, opened = None, None
    for batch in batches:
        sums = []
        for path, place, count in zip(*(batch.column(c).to_pylist() for c in ("file", "place", "n_tokens"))):
            if path != opened:
                reader, opened = SequenceReader(path), path
            checksum = 0
            for ids in reader.ids(place, count):
                checksum = zlib.crc32(ids.astype("<u4"), checksum)
            sums.append(checksum)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def read_checksums(index: DataFrame) -> DataFrame:
    """Read every document back: ``doc_id, start`` (ids before it in the corpus), ``n_tokens, ids_crc32``."""
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    rows = index.join(F.broadcast(parts), "part").select("file", "doc_id", "place", "n_tokens", (F.col("place") + F.col("before")).alias("start"))
    return rows.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def export_token_ids(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents and read them back, one row per document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    documents = spark.read.parquet(table_path(base_dir, "documents"))
    return read_checksums(write_token_files(documents, path, fresh_path(spark, "token-files")))
