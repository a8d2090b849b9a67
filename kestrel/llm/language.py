"""Language of texts from a linear-chain conditional random field over their words.

Every word gets a language; a text may switch between several.  A word speaks for a
language through hashed features: its two- to four-byte n-grams, those at its ends (its
affixes) kept apart from inner ones by the blank around the word, and the word itself as
a lexicon entry.  Learned transitions say how likely the language is to change from one
word to the next, and forward-backward turns both into the probability of each language
at each word.  Words of one likeliest language in a row form a run, so code-switched texts show
where they change.  The text's language is the one with the highest mean probability.

The field is fitted on a bounded sample of labelled texts.  Training chains are spliced
from runs of different texts, which is how the transitions see changes of language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.spans import LETTERS, LOWER, SpanHasher, distinct_words, slices, word_spans
from kestrel.sources.tables import table_path

DOCUMENTS_PER_LANGUAGE = 300  # labelled texts of each language that the fit uses
SLOTS = 1 << 18
UNKNOWN = "und"
_RUNS = "array<struct<lang:string,start:int,words:int,score:double>>"
_FOUND = f"struct<lang:string,score:double,runs:{_RUNS}>"
_SHARDS = 256  # of the choice of labelled texts
_CHAIN, _RUN, _BATCH, _EPOCHS = 32, 16, 512, 3
_LONGEST = 256  # words; a longer line is more than one chain


def _features(text: np.ndarray, begin: np.ndarray, framed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of distinct framed words: slot and word number of each."""
    hasher, word = SpanHasher(text), np.repeat(np.arange(len(begin)), framed)
    stop, place = (begin + framed)[word], np.arange(len(text))
    keys, words = [hasher.keys(begin, begin + framed)], [np.arange(len(begin))]
    for size in (2, 3, 4):
        at = place[place + size <= stop]
        keys.append(hasher.keys(at, at + size))
        words.append(word[at])
    return (np.concatenate(keys) % np.uint64(SLOTS)).astype(np.int64), np.concatenate(words)


def _softmax_rows(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def forward_backward(emission: np.ndarray, transition: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """Label probabilities of every word, and the forward and backward vectors.

    ``emission`` has a row of positive factors per word; chains are ranges of rows.  All
    chains advance together, the longest ones alone at the end.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    forward, backward = emission.copy(), np.ones_like(emission)
    for step, n in enumerate(running):
        at = starts[:n] + step
        if step:
            forward[at] *= forward[at - 1] @ transition
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    for step in range(len(running) - 1, 0, -1):
        at = starts[: running[step]] + step
        back = (backward[at] * emission[at]) @ transition.T
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    chance = forward * backward
    return chance / chance.sum(axis=1, keepdims=True), forward, backward


class LanguageField:
    """Feature weights and transition scores of the field."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((SLOTS, len(languages)), np.float32)
        self.moves = np.eye(len(languages))

    def _emission(self, slots: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        scores = np.stack([np.bincount(words, w[slots], n) for w in self.weights.T], axis=1) if n else np.zeros((0, len(self.languages)))
        return _softmax_rows(scores) + 1e-9

    def fit(self, texts: pa.Array, labels: np.ndarray, seed: int = 1) -> LanguageField:
        data, offsets = next(((d, o) for _, d, o in slices(texts, 1 << 40)), (np.zeros(0, np.uint8), np.zeros(1, np.int64)))
        low = LOWER[data]
        starts, ends, per_text = word_spans(low, offsets, LETTERS)
        text, begin, framed, word_of = distinct_words(low, starts, ends)
        slots, words = _features(text, begin, framed)
        order = np.argsort(words, kind="stable")
        slots, first = slots[order], np.searchsorted(words[order], np.arange(len(begin) + 1))
        label = np.repeat(labels, per_text)
        runs = np.arange(0, len(word_of) - _RUN + 1, _RUN)
        random, k = np.random.default_rng(seed), len(self.languages)
        squares, move_squares = np.full_like(self.weights, 1e-6), np.full((k, k), 1e-6)
        for _ in range(_EPOCHS):
            # Two runs of random texts make a chain, so languages change in the middle.
            chains = random.permutation(runs)[: len(runs) // 2 * 2].reshape(-1, 2)
            for part in np.array_split(chains, max(1, len(chains) // _BATCH)) if len(chains) else ():
                at = (part[:, :, None] + np.arange(_RUN)).ravel()
                used, word = np.unique(word_of[at], return_inverse=True)
                sizes = first[used + 1] - first[used]
                owner = np.repeat(np.arange(len(used)), sizes)
                slot = slots[np.arange(len(owner)) + np.repeat(first[used] - np.cumsum(sizes) + sizes, sizes)]
                emission = self._emission(slot, owner, len(used))[word]
                transition = np.exp(self.moves)
                begins = np.arange(len(part)) * _CHAIN
                chance, forward, backward = forward_backward(emission, transition, begins, np.full(len(part), _CHAIN))
                truth = np.eye(k)[label[at]]
                error = np.stack([np.bincount(word, e, len(used)) for e in (chance - truth).T], axis=1)[owner]
                touched, which = np.unique(slot, return_inverse=True)
                step = np.stack([np.bincount(which, e, len(touched)) for e in error.T], axis=1) / len(part)
                squares[touched] += step**2
                self.weights[touched] -= 0.3 * step / np.sqrt(squares[touched])
                inner = np.setdiff1d(np.arange(len(at)), begins)
                pair = forward[inner - 1][:, :, None] * transition * (emission[inner] * backward[inner])[:, None, :]
                pair /= pair.sum(axis=(1, 2), keepdims=True)
                step = (pair.sum(0) - truth[inner - 1].T @ truth[inner]) / len(part)
                move_squares += step**2
                self.moves -= 0.3 * step / np.sqrt(move_squares)
        return self

    def word_chances(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language probabilities of every word, the number of words per text, and each word's first byte."""
        low = LOWER[data]
        starts, ends, per_text = word_spans(low, offsets, LETTERS)
        text, begin, framed, word_of = distinct_words(low, starts, ends)
        emission = self._emission(*_features(text, begin, framed), len(begin))[word_of]
        borders = np.unique(np.concatenate([np.searchsorted(starts, np.flatnonzero(data == 10)), np.searchsorted(starts, offsets)]))
        parts = -(-np.diff(borders) // _LONGEST)
        chains = np.repeat(borders[:-1], parts) + _LONGEST * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        lengths = np.diff(np.append(chains, len(starts)))
        return forward_backward(emission, np.exp(self.moves), chains, lengths)[0], per_text, starts

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """``lang, score, runs`` of each text; see ``predict_language``."""
        names = pa.array([*self.languages, UNKNOWN])
        best, score, counts = np.full(len(texts), len(self.languages)), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        runs = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
        for row, data, offsets in slices(texts) if self.languages else ():
            chance, per_text, starts = self.word_chances(data, offsets)
            text, rows = np.repeat(np.arange(len(per_text)), per_text), slice(row, row + len(per_text))
            mean = np.stack([np.bincount(text, c, len(per_text)) for c in chance.T], axis=1) / np.maximum(per_text, 1)[:, None]
            best[rows] = np.where(per_text > 0, mean.argmax(axis=1), len(self.languages))
            score[rows] = mean.max(axis=1)
            if len(text):
                label = chance.argmax(axis=1)
                first = np.flatnonzero(np.append(True, (np.diff(label) != 0) | (np.diff(text) != 0)))
                lengths = np.diff(np.append(first, len(text)))
                letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                counts[rows] = np.bincount(text[first], minlength=len(per_text))
                runs.append((label[first], letters[starts[first]] - letters[offsets[text[first]]], lengths, np.add.reduceat(chance.max(axis=1), first) / lengths))
        label, start, lengths, chance = (np.concatenate(column) for column in zip(*runs))
        parts = [names.take(pa.array(label)), pa.array(start, pa.int32()), pa.array(lengths, pa.int32()), pa.array(np.clip(chance, 0, 1))]
        of_text = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.StructArray.from_arrays(parts, ["lang", "start", "words", "score"]))
        return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(np.clip(score, 0, 1)), of_text], ["lang", "score", "runs"])


def fit_field(labelled: DataFrame) -> LanguageField:
    """Fit on ``labelled(doc_id, text, lang)``; rows without a text or language teach nothing."""
    # The first texts of each shard come first, so the last choice meets a bounded number of rows.
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = labelled.where("lang is not null and text is not null").select("doc_id", "lang")
    chosen = chosen.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(_SHARDS)))
    for keys in (["lang", "shard"], ["lang"]):
        chosen = chosen.withColumn("turn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        chosen = chosen.where(F.col("turn") <= DOCUMENTS_PER_LANGUAGE)
    sample = labelled.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"]).select("text", "lang").toArrow()
    languages = sorted(sample["lang"].unique().to_pylist())
    labels = np.searchsorted(languages, sample["lang"].to_pylist()) if languages else np.zeros(0, np.int64)
    return LanguageField(languages).fit(pa.concat_arrays([pa.array([], pa.string()), *sample["text"].cast(pa.string()).chunks]), labels)


def predict_language(field, text: Column) -> Column:
    """``lang``, ``score`` and ``runs`` of a text column; ``field`` is a broadcast ``LanguageField``.

    ``runs`` lists the stretches of words of one language: ``lang``, ``start`` (character
    of the first word, from 0), ``words`` and ``score`` (mean probability).  A text that is
    null or has no letter is ``und`` with score 0 and no runs, like every text when no
    language was learned.
    """

    @F.arrow_udf(_FOUND)
    def predict(texts: pa.Array) -> pa.Array:
        return field.value.judge(texts)

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.array().cast(_RUNS).alias("runs"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in three is held out of the fit.

    Returns ``doc_id, held_out, lang_pred, score, runs``.
    """
    documents = spark.read.parquet(table_path(base_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    field = spark.sparkContext.broadcast(fit_field(documents.where(~held_out)))
    rows = documents.select("doc_id", held_out.alias("held_out"), predict_language(field, F.col("text")).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.runs")
