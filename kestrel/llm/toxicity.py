"""Toxicity scores from two class-conditional Kneser-Ney letter models.

A toxic and an ordinary model each predict the next byte of a text from the five bytes
before it, across word borders too.  Both are smoothed by interpolated Kneser-Ney and back
off to the same lower order, whose continuation counts come from the words of every
document, labelled or not; so an expression that neither class has seen costs the same
under both and says nothing, while a known start with a new ending still counts.

A text is judged by the difference of its two log-likelihoods: that of the whole text,
divided by its length; the largest of a word that follows on others; and the largest of a
word by itself, whole and divided by its length, so that one insult shows in a long text.
A logistic curve over these numbers, fitted on labelled texts that the counts left out,
turns them into a probability.

The count table has one row per distinct six-byte sequence and is built by a Spark
aggregation.  Every learned weight is kept under its whole key.  The weights go to the
tasks in blocks of about ``BLOCK_KEYS``; a text's sums grow from block to block, so a
larger vocabulary takes more passes over the texts and not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.spans import LETTERS, LOWER, distinct_words, ragged, slices, word_spans
from kestrel.sources.tables import table_path
from kestrel.workspace import output_path, write_table

ORDER = 6  # bytes in a counted sequence: five of context and the one predicted
DISCOUNT = 0.75
BLOCK_KEYS = 1 << 23  # weights that a task holds at a time, 12 bytes each
LABELLED_DOCUMENTS = 60_000  # at most so many labelled texts feed the class counts
HELD_SEQUENCES = 500_000  # counted sequences that a task keeps before it passes them on
CALIBRATION_DOCUMENTS = 8_000  # and so many others the logistic curve


def _word_sequences(data: np.ndarray, offsets: np.ndarray):
    """Distinct words of a slice as byte sequences: per sequence its key and word number,
    then the word number of every occurrence and the number of occurrences per text."""
    low = LOWER[data]
    starts, ends, per_text = word_spans(low, offsets, LETTERS)
    text, begin, framed, word_of = distinct_words(low, starts, ends)
    text = text.astype(np.int64)
    place = np.arange(len(text)) - np.repeat(begin, framed)
    keys = text.copy()
    for back in range(1, ORDER):
        keys[back:] |= np.where(place[back:] >= back, text[:-back], 0) << (8 * back)
    inner = place > 0
    return keys[inner], np.repeat(np.arange(len(begin)), framed)[inner], word_of, per_text


def _border_sequences(data: np.ndarray, offsets: np.ndarray):
    """Sequences that end early in a word and so begin in the words before it: the key and
    word of every occurrence, and whether that word is the first of its text."""
    low = LOWER[data]
    starts, ends, per_text = word_spans(low, offsets, LETTERS)
    lengths = ends - starts
    begin = np.cumsum(lengths + 1) - lengths - 1
    text = np.full(int(lengths.sum()) + len(lengths) + 1, 32, np.int64)
    text[ragged(begin + 1, lengths)] = low[ragged(starts, lengths)]
    first = np.repeat((np.cumsum(per_text) - per_text), per_text)
    early = np.minimum(lengths + 1, ORDER - 2)
    word, end = np.repeat(np.arange(len(begin)), early), ragged(begin + 1, early)
    before = end - np.repeat(begin[first], early)
    keys = text[end]
    for back in range(1, ORDER):
        keys |= np.where(before >= back, text[end - back], 0) << (8 * back)
    return keys, word, (first == np.arange(len(first)))[word]


def _sum_by_sequence(counts: list[np.ndarray]) -> np.ndarray:
    """Add up count tables, whose rows are sequences, toxic counts and ordinary counts."""
    counts = np.hstack(counts)
    sequences, place = np.unique(counts[0], return_inverse=True)
    return np.stack([sequences, *(np.bincount(place, c, len(sequences)).astype(np.int64) for c in counts[1:])])


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of a whole task, passed on whenever ``HELD_SEQUENCES`` are exceeded."""
    names = ["sequence", "toxic", "ordinary"]
    total = np.zeros((3, 0), np.int64)
    for batch in batches:
        toxic = np.nan_to_num(batch.column("toxic").to_numpy(zero_copy_only=False).astype(float), nan=-1)
        for row, data, offsets in slices(batch.column("text")):
            keys, word, word_of, per_text = _word_sequences(data, offsets)
            label = np.repeat(toxic[row : row + len(per_text)], per_text)
            words = int(word.max()) + 1 if len(word) else 0
            seen = (np.bincount(word_of[label == kind], minlength=words)[word] for kind in (1, 0))
            across, at, first = _border_sequences(data, offsets)
            across, kinds = across[~first], label[at[~first]]
            total = _sum_by_sequence([total, np.stack([keys, *seen]), np.stack([across, kinds == 1, kinds == 0])])
            if total.shape[1] > HELD_SEQUENCES:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in total], names)
                total = total[:, :0]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in total], names)


def sequence_weights(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Log-likelihood difference of every known sequence and of every known context.

    ``documents(doc_id, text)`` all feed the shared lower order; ``labels(doc_id, toxic)``
    name the class of some of them and must be small enough to send to every task.
    Returns ``key, weight``; a context's key is negative and gives the weight of any new
    byte after it.  A sequence's weight is what it adds to that of its context.
    """
    counts = (
        documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id", "left").select("text", "toxic")
        .mapInArrow(_count_sequences, "sequence long, toxic long, ordinary long")
        .groupBy("sequence").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )
    counts = write_table(counts, output_path(documents.sparkSession, "sequence-counts"))
    context = F.shiftright("sequence", 8)
    shorter = F.col("sequence").bitwiseAND(F.lit((1 << 8 * (ORDER - 1)) - 1))
    same_context, same_end = Window.partitionBy("context"), Window.partitionBy("shorter")
    counts = counts.withColumns({"context": context, "shorter": shorter}).withColumns(
        {
            "all_toxic": F.sum("toxic").over(same_context),
            "all_ordinary": F.sum("ordinary").over(same_context),
            "kinds_toxic": F.count_if(F.col("toxic") > 0).over(same_context),
            "kinds_ordinary": F.count_if(F.col("ordinary") > 0).over(same_context),
        }
    )
    endings = (
        counts.groupBy("shorter").agg(F.count("*").alias("before"))
        .withColumn("inner", F.shiftright("shorter", 8))
        .withColumn("total", F.sum("before").over(Window.partitionBy("inner")))
        .withColumn("kinds", F.count("*").over(Window.partitionBy("inner")))
        .select("shorter", ((F.col("before") - DISCOUNT + DISCOUNT * F.col("kinds") / 256) / F.col("total")).alias("shared"))
    )

    def left_over(kind: str) -> Column:
        return F.when(F.col(f"all_{kind}") > 0, DISCOUNT * F.col(f"kinds_{kind}") / F.col(f"all_{kind}")).otherwise(1.0)

    def chance(kind: str) -> Column:
        seen = F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"all_{kind}"), F.lit(1))
        return seen + left_over(kind) * F.col("shared")

    labelled = counts.where("toxic + ordinary > 0").join(endings, "shorter")
    new_byte = F.log(left_over("toxic") / left_over("ordinary"))
    rows = F.array(
        F.struct(F.col("sequence").alias("key"), (F.log(chance("toxic") / chance("ordinary")) - new_byte).alias("weight")),
        F.struct((-F.col("context") - 1).alias("key"), new_byte.alias("weight")),
    )
    return labelled.select(F.inline(rows)).groupBy("key").agg(F.first("weight").alias("weight"))


class WeightBlock:
    """Some of the weights, sorted by key."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.weights = np.append(weights[order], 0).astype(np.float32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Weight of each key, 0 for those that the block does not have."""
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.weights[at], 0)

    def word_sums(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sums of the block's weights for every word, by itself and after the words before it;
        then the length of every word and the number of words per text."""
        keys, word, word_of, per_text = _word_sequences(data, offsets)
        weights = self.find(keys) + self.find(-(keys >> 8) - 1)
        alone, late = np.bincount(word, weights), np.bincount(word, weights * (keys >> 8 * (ORDER - 1) > 0))
        keys, at, _ = _border_sequences(data, offsets)
        keys, place = np.unique(keys, return_inverse=True)
        weights = self.find(keys) + self.find(-(keys >> 8) - 1)
        early = np.bincount(at, weights[place], len(word_of))
        return np.column_stack([alone[word_of], late[word_of] + early]), np.bincount(word)[word_of], per_text


def weight_blocks(weights: DataFrame) -> list[Broadcast]:
    """All rows of ``weights(key, weight)``, in as many blocks as their number asks for."""
    spark = weights.sparkSession
    weights = write_table(weights, output_path(spark, "sequence-weights"))
    count = max(1, ceil(weights.count() / BLOCK_KEYS))
    blocks = []
    for number in range(count):
        rows = weights.where(F.pmod(F.xxhash64("key"), F.lit(count)) == number).toArrow()
        blocks.append(spark.sparkContext.broadcast(WeightBlock(rows["key"].to_numpy(), rows["weight"].to_numpy())))
    return blocks


def _sums_so_far(sums: pa.Array, row: int, texts: int) -> np.ndarray | int:
    """Word sums that earlier blocks gave to some texts; none before the first block."""
    return 0 if sums.null_count else np.frombuffer(b"".join(sums.slice(row, texts).to_pylist())).reshape(-1, 2)


def _add_sums(block: Broadcast):
    @F.arrow_udf("binary")
    def add(texts: pa.Array, sums: pa.Array) -> pa.Array:
        rows = []
        for row, data, offsets in slices(texts):
            found, _, per_text = block.value.word_sums(data, offsets)
            found = found + _sums_so_far(sums, row, len(per_text))
            rows += [part.tobytes() for part in np.split(found, np.cumsum(per_text)[:-1])]
        return pa.array(rows, pa.binary())

    return add


def _judge(block: Broadcast):
    names = ["whole", "even", "passage", "text"]

    @F.arrow_udf(f"struct<{','.join(f'{name}:double' for name in names)}>")
    def judge(texts: pa.Array, sums: pa.Array) -> pa.Array:
        whole, even, passage, text = np.zeros((4, len(texts)))
        for row, data, offsets in slices(texts):
            found, lengths, per_text = block.value.word_sums(data, offsets)
            alone, after = (found + _sums_so_far(sums, row, len(per_text))).T
            of = np.repeat(np.arange(len(per_text)), per_text)
            np.maximum.at(whole, row + of, alone)
            np.maximum.at(even, row + of, alone / lengths)
            np.maximum.at(passage, row + of, after)
            letters = np.bincount(of, lengths, len(per_text))
            text[row : row + len(per_text)] = np.bincount(of, after, len(per_text)) / np.maximum(letters, 1)
        return pa.StructArray.from_arrays([pa.array(x) for x in (whole, even, passage, text)], names)

    return judge


def judge_texts(documents: DataFrame, blocks: list[Broadcast]) -> DataFrame:
    """``document, x``: each row of ``documents`` as a struct, and the numbers its text is judged by."""
    rows = documents.select(F.struct("*").alias("document"), F.lit(None).cast("binary").alias("sums"))
    for block in blocks[:-1]:
        rows = rows.select("document", _add_sums(block)("document.text", "sums").alias("sums"))
        rows = write_table(rows, output_path(documents.sparkSession, "word-sums"))
    return rows.select("document", _judge(blocks[-1])("document.text", "sums").alias("x"))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps: intercept and one weight per column of ``x``."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [1e-1] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on ``labels(doc_id, toxic)`` and return ``document, score``: each row and P(toxic).

    Rows with a null ``doc_id`` or ``toxic`` teach nothing, and of several labels of one
    text the largest counts.  Null and empty texts get the score of a harmless text.
    Without both a toxic and an ordinary label every score is 0.
    """
    order = F.xxhash64("doc_id")
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    apart = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(5)) == 0
    learn = labels.where(~apart).orderBy(order, "doc_id").limit(LABELLED_DOCUMENTS)
    check = labels.where(apart).orderBy(order, "doc_id").limit(CALIBRATION_DOCUMENTS)

    blocks = weight_blocks(sequence_weights(documents, learn))
    known = judge_texts(documents.select("doc_id", "text").join(F.broadcast(check), "doc_id"), blocks)
    known = known.select("x.*", "document.toxic").toPandas()
    if known["toxic"].nunique() < 2:
        return documents.select(F.struct("*").alias("document"), F.lit(0.0).alias("score"))
    inputs = [name for name in known.columns if name != "toxic"]
    start, *slopes = _fit_curve(known[inputs].to_numpy(float), known["toxic"].to_numpy(float)).tolist()
    height = sum((slope * F.col("x")[name] for slope, name in zip(slopes, inputs)), F.lit(start))
    return judge_texts(documents, blocks).select("document", (1 / (1 + F.exp(-height))).alias("score"))


def _fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; labels of one fold in five are held out of the fit.

    Returns ``doc_id, held_out, score, predicted`` (1 from a score of 0.5).
    """
    documents = spark.read.parquet(table_path(base_dir, "documents"))
    labels = spark.read.parquet(table_path(base_dir, "labels")).where(_fold() != 0)
    scores = toxicity_scores(documents.select("doc_id", "text"), labels).select("document.doc_id", "score")
    return scores.select("doc_id", F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose toxicity score is below 0.5, with all their columns."""
    return toxicity_scores(documents, labels.where(_fold() != 0)).where("score < 0.5").select("document.*")
