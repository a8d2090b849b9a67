"""Hard negatives for contrastive training: for each anchor and positive, look-alikes of another label.

Vectors are scaled to integers, so a score (the inner product) is exact and the same on
every machine.  Anchors and rows are dealt to blocks and each task scores one block of
anchors against one block of rows.  A task passes on only what can still be chosen: its
best positives in a first pass, and in a second one, now that the positives are known, its
best rows of other labels for each of them.

The pairs that are left get keys of anchor, falling score and id.  One shuffle by anchor
sorts them within its partitions, and an iterator walks down each anchor's scores: a
positive opens a window of allowed scores, and the negatives that follow fill the windows
they fall into.  Only the open windows are held, never the rows of an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.workspace import output_path, write_table

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
RANGE = (50, 95)  # a negative's score in percent of the positive's
ANCHOR_BLOCK, ROW_BLOCK = 4_096, 16_384  # most vectors of each side in one task
LEAST_ROW_BLOCKS = 32  # so that small tables use many cores too
_CHUNK = 256  # anchors scored at once
_NONE = np.iinfo(np.int64).min
_PAIR = "anchor long, id long, score long"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all of ``b``."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    if largest < 2**53:  # doubles hold every such integer, and are much faster
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _share(score: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of a score, rounded down, without products that outgrow 64 bits."""
    return score // 100 * percent + score % 100 * percent // 100


def _highest(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``n`` highest scores of every row, the first of equal ones first."""
    scores, every, found = scores.copy(), np.arange(len(scores)), []
    for _ in range(min(n, scores.shape[1])):
        at = scores.argmax(1)
        real = scores[every, at] != _NONE
        found.append((every[real], at[real]))
        scores[every, at] = _NONE
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (every[:0], every[:0])


def _positives_of(n: int):
    def choose(scores: np.ndarray, same_label: np.ndarray, anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _highest(np.where(same_label, scores, _NONE), n)

    return choose


def _negatives_of(n: int, percent: tuple[int, int]):
    def choose(scores: np.ndarray, same_label: np.ndarray, anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        opened = _matrix(anchors["positive_scores"])
        filled = np.arange(opened.shape[1]) < anchors["positive_scores"].combine_chunks().value_lengths().to_numpy()[:, None]
        found = [np.zeros((0, 2), np.int64)]
        for score, real in zip(opened.T[:, :, None], filled.T[:, :, None]):
            inside = real & ~same_label & (scores >= -_share(-score, percent[0])) & (scores <= _share(score, percent[1]))
            found.append(np.column_stack(_highest(np.where(inside, scores, _NONE), n)))
        return tuple(np.unique(np.concatenate(found), axis=0).T)

    return choose


def _score_block(choose: Callable):
    """Chosen pairs of one block of anchors with one block of rows."""

    def score(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("vec_id")
            ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])
            for start in range(0, anchors.num_rows, _CHUNK):
                part = anchors.slice(start, _CHUNK)
                owners = part["vec_id"].to_numpy()
                scores = _scores(_matrix(part["vector"]), vectors)
                scores[owners[:, None] == ids] = _NONE
                row, column = choose(scores, part["label"].to_numpy()[:, None] == labels, part)
                found.append((owners[row], ids[column], scores[row, column]))
        return pa.table([np.concatenate(x) for x in zip(*found)], names=["anchor", "id", "score"])

    return score


def _block_pairs(anchors: DataFrame, rows: DataFrame, anchor_blocks: int, row_blocks: int, choose: Callable) -> DataFrame:
    """``anchor, id, score`` of the pairs that ``choose`` picks in any block."""

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = anchors.withColumn("anchor_block", own(anchor_blocks)).withColumn("row_block", every(row_blocks))
    right = rows.withColumn("row_block", own(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    blocks = ["anchor_block", "row_block"]
    return left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInArrow(_score_block(choose), _PAIR)


def _fill_windows(n: int, percent: tuple[int, int]):
    least, most = percent
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keys come sorted by anchor and falling score, positives before equal negatives."""
        current, windows = None, []
        for batch in batches:
            found = []
            for anchor, down, negative, other in zip(*(c.to_pylist() for c in batch.column("key").flatten())):
                if anchor != current:
                    current, windows = anchor, []
                score = -down
                if not negative:
                    windows.append([other, score, 0])
                    continue
                for window in windows:
                    positive, height, taken = window
                    if taken < n and least * height <= 100 * score <= most * height:
                        window[2] += 1
                        found.append((anchor, positive, taken + 1, other, height, score))
            columns = zip(*found) if found else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return walk


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        percent: tuple[int, int] = RANGE, scale: int = SCALE) -> DataFrame:
    """Hard negatives of the rows of ``vectors(vec_id, embedding, label)`` where ``is_anchor`` holds.

    An anchor's positives are the ``positives`` rows of its label with the highest scores.
    For each of them come the ``negatives`` best rows of other labels whose score lies
    within ``percent`` of the positive's: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.  Of equal scores the smaller id comes first.

    Every vector is compared with every anchor and none is left out, except rows that lack
    an id, a label or a finite number in each place.  Rows that repeat an id count once,
    with the smallest label and vector.  A vector shorter than another one counts as if it
    ended in zeros.  An anchor without positives, or without a row in range, has no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"))).alias("row"))
    rows = write_table(rows.select("vec_id", "row.*", is_anchor.alias("is_anchor")), output_path(spark, "scaled-vectors"))
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    anchor_blocks = max(1, ceil(anchors.count() / ANCHOR_BLOCK))
    row_blocks = max(LEAST_ROW_BLOCKS, ceil(rows.count() / ROW_BLOCK))
    best_first = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = _block_pairs(anchors, rows, anchor_blocks, row_blocks, _positives_of(positives))
    near = near.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= positives).drop("place")
    near = write_table(near, output_path(spark, "positives"))

    heights = near.groupBy(F.col("anchor").alias("vec_id")).agg(F.collect_list("score").alias("positive_scores"))
    anchors = write_table(anchors.join(heights, "vec_id"), output_path(spark, "anchors"))
    far = _block_pairs(anchors, rows, anchor_blocks, row_blocks, _negatives_of(negatives, percent))
    pairs = near.withColumn("negative", F.lit(0)).unionByName(far.withColumn("negative", F.lit(1)))
    keys = pairs.select(F.struct("anchor", (-F.col("score")).alias("down"), "negative", "id").alias("key"))
    return keys.repartition("key.anchor").sortWithinPartitions("key").mapInArrow(
        _fill_windows(negatives, percent),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    )
