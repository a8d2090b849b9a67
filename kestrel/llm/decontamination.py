"""Benchmark passages inside training documents, found through a positional index.

``build_index`` stores the postings of every word of every document: the corpus is cut
into segments of a few megabytes of text, and each segment keeps its distinct words with
the sorted positions where they occur.  ``find_passages`` takes test passages, cuts them
into windows of consecutive words and looks each window up in every segment: beginning
with the window's rarest word, the position lists, shifted by the word's place in the
window, are intersected until none or only true occurrences are left.  The same
intersection with a tolerance of a few words gives proximity matches.

Segments are searched where they lie, so neither frequent words nor passages that many
documents share gather in one task.  Test passages are sent to the tasks in blocks of at
about ``BLOCK_WINDOWS`` windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.spans import LOWER, SpanHasher, byte_set, ragged, slices, word_spans
from kestrel.sources.tables import table_path
from kestrel.workspace import fresh_path, output_path, write_table

WINDOW_WORDS = 13
TOLERANCE = 2  # words by which a proximity match may be displaced
BLOCK_WINDOWS = 50_000
SEGMENT_BYTES = 2 << 20
_GAP = 64  # unused positions between two documents; no match reaches across
WORD_BYTES = byte_set(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
_INDEX = "segment long, doc_ids array<long>, words array<long>, terms binary, first binary, positions binary"


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids = batch.column("doc_id")
        for row, data, offsets in slices(batch.column("text"), SEGMENT_BYTES):
            low = LOWER[data]
            starts, ends, words = word_spans(low, offsets, WORD_BYTES)
            keys = SpanHasher(low).keys(starts, ends)
            order = np.argsort(keys, kind="stable")
            terms, first = np.unique(keys[order], return_index=True)
            places = np.arange(len(keys)) + np.repeat(np.arange(len(words)) * _GAP, words)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([segment], pa.int64()),
                    pa.array([ids.slice(row, len(words)).to_pylist()], pa.list_(pa.int64())),
                    pa.array([words], pa.list_(pa.int64())),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (terms, first.astype(np.uint32), places[order].astype(np.uint32))),
                ],
                ["segment", "doc_ids", "words", "terms", "first", "positions"],
            )
            segment += 1


def build_index(documents: DataFrame) -> DataFrame:
    """Store the positional index of ``documents(doc_id, text)``; null texts have no words."""
    segments = documents.select("doc_id", "text").mapInArrow(_index_segments, _INDEX)
    return write_table(segments, output_path(documents.sparkSession, "positional-index"))


class WindowBlock:
    """Windows of test passages: their words as numbers into one sorted list of word keys."""

    def __init__(self, windows: pa.Table):
        words = windows["words"].combine_chunks()
        self.items, self.sizes = windows["item_id"].to_pylist(), words.value_lengths().to_numpy()
        self.terms, flat = np.unique(words.flatten().to_numpy().view(np.uint64), return_inverse=True)
        self.words = np.full((len(words), WINDOW_WORDS), -1)
        self.words[np.arange(WINDOW_WORDS) < self.sizes[:, None]] = flat

    def search(self, terms: np.ndarray, first: np.ndarray, positions: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Per window found in a segment: its number, the place in it of its rarest word, and
        the exact and near start positions, counted back from where that word stands."""
        if not len(terms):
            return
        slot = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        counts = np.where(terms[slot] == self.terms, np.diff(np.append(first, len(positions)))[slot], 0)
        per_word = np.where(self.words >= 0, counts[self.words], len(positions) + 1)
        rarest_first = np.argsort(per_word, axis=1)
        for w in np.flatnonzero(per_word.min(axis=1) > 0):
            size = self.sizes[w]
            lists = []
            for place in rarest_first[w, :size]:
                at = slot[self.words[w, place]]
                lists.append(positions[first[at] : first[at] + per_word[w, place]].astype(np.int64) - place)
            near = _intersect(lists, TOLERANCE)
            if len(near):
                yield w, rarest_first[w, 0], _intersect([near, *lists], 0), near


def _intersect(lists: list[np.ndarray], tolerance: int) -> np.ndarray:
    """Members of the first list that every other sorted list has within the tolerance."""
    kept = lists[0]
    for other in lists[1:]:
        if not len(kept):
            break
        at = np.searchsorted(other, kept - tolerance)
        kept = kept[(at < len(other)) & (other[np.minimum(at, len(other) - 1)] <= kept + tolerance)]
    return kept


def _search_segments(block):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                segment, words = batch.column("segment")[k].as_py(), batch.column("words")[k].values.to_numpy()
                terms, first, positions = (
                    np.frombuffer(batch.column(name)[k].as_buffer(), kind)
                    for name, kind in (("terms", np.uint64), ("first", np.uint32), ("positions", np.uint32))
                )
                begin, found = np.cumsum(words + _GAP) - words - _GAP, []
                for w, rarest, exact, near in block.value.search(terms, first, positions):
                    for starts, is_exact in ((exact, True), (near, False)):
                        # A displaced window may reach over the document's first or last word.
                        document = np.searchsorted(begin, starts + rarest, "right") - 1
                        start = starts - begin[document]
                        end = np.minimum(start + block.value.sizes[w], words[document])
                        places = zip(document.tolist(), np.maximum(start, 0).tolist(), end.tolist())
                        found += [(segment, *place, block.value.items[w], is_exact) for place in places]
                yield _joined_spans(found)

    return search


def _joined_spans(found: list[tuple]) -> pa.RecordBatch:
    """Join overlapping windows of one item in one document to one span."""
    spans: list[list] = []
    for segment, document, start, end, item, exact in sorted(found, key=lambda x: (x[1], x[5], x[4] is None, x[4] or 0, x[2])):
        last = spans[-1] if spans else None
        if last and last[1] == document and last[4:] == [item, exact] and start <= last[3]:
            last[3] = max(last[3], end)
        else:
            spans.append([segment, document, start, end, item, exact])
    columns = list(zip(*spans)) or [()] * 6
    kinds = [pa.int64()] * 5 + [pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["segment", "place", "start", "end", "item_id", "exact"])


def _cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word keys of every window of every passage."""
    for batch in batches:
        for row, data, offsets in slices(batch.column("text")):
            low = LOWER[data]
            starts, ends, words = word_spans(low, offsets, WORD_BYTES)
            keys = SpanHasher(low).keys(starts, ends)
            windows = np.where(words > 0, np.maximum(words - WINDOW_WORDS + 1, 1), 0)
            passage = np.repeat(np.arange(len(words)), windows)
            begin = ragged(np.cumsum(words) - words, windows)
            sizes = np.minimum(words, WINDOW_WORDS)[passage]
            borders = np.append(0, np.cumsum(sizes)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(borders), pa.array(keys[ragged(begin, sizes)].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(row + passage)), lists], ["item_id", "words"])


def find_passages(index: DataFrame, passages: DataFrame) -> DataFrame:
    """Occurrences of ``passages(item_id, text)`` in an index.

    Returns ``segment, place, start, end, item_id, exact``: the document's place in its
    segment and the span of words; ``exact`` is false for proximity matches, which
    include the exact ones.  A passage shorter than a window is looked up whole; one
    without words matches nothing.
    """
    spark = index.sparkSession
    path, schema = fresh_path(spark, "passages"), "segment long, place long, start long, end long, item_id long, exact boolean"
    spark.createDataFrame([], schema).write.parquet(path)
    windows = passages.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(_cut_windows, "item_id long, words array<long>")
    windows = write_table(windows, output_path(spark, "passage-windows"))
    blocks = ceil(windows.count() / BLOCK_WINDOWS)
    for number in range(blocks):
        block = windows.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == number).toArrow()
        if block.num_rows:
            sent = spark.sparkContext.broadcast(WindowBlock(block))
            index.select("segment", "words", "terms", "first", "positions").mapInArrow(_search_segments(sent), schema).write.mode("append").parquet(path)
            sent.unpersist()
    return spark.read.schema(schema).parquet(path)


def contamination(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Words of each document that lie in a benchmark passage.

    Returns one row per row of ``documents``: ``doc_id, n_words, n_hit, items`` (sorted
    ids of the passages found), ``near_items`` (those found in displaced form too) and
    ``contaminated``: at least a twentieth of the words are hit.
    """
    index = build_index(documents)
    spans = F.array_sort(F.collect_list(F.when(F.col("exact"), F.struct("start", "end"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    covered = F.aggregate(
        "spans", start,
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["upto"]))).alias("n"),
            F.greatest(done["upto"], span["end"]).alias("upto"),
        ),
        lambda done: done["n"],
    )
    hits = (
        find_passages(index, passages).groupBy("segment", "place")
        .agg(
            spans.alias("spans"),
            F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
            F.sort_array(F.collect_set("item_id")).alias("near_items"),
        )
        .withColumn("n_hit", covered)
    )
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "words")).alias("place", "row"))
    rows = rows.select("segment", F.col("place").cast("long").alias("place"), "row.doc_ids", F.col("row.words").alias("n_words"))
    none = F.array().cast("array<long>")
    return rows.join(hits, ["segment", "place"], "left").select(
        F.col("doc_ids").alias("doc_id"), "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
    ).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def check_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark contamination of every document, with the found item ids as a digest."""
    documents, passages = (spark.read.parquet(table_path(base_dir, t)) for t in ("documents", "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return contamination(documents, passages).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), "contaminated", F.size("near_items").cast("long").alias("n_near_items"),
    )


def drop_contaminated(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns; rows without an id stay."""
    found = contamination(documents, passages).where("contaminated").select("doc_id").distinct()
    found = write_table(found, output_path(documents.sparkSession, "contaminated"))
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
