"""Runs of repeated words against a search of every period."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import repeats
from odd_rows import ODD, docs


def _runs(words, least_words=6, least_periods=4):
    found, size = [], len(words)
    for period in range(1, size // least_periods + 1):
        start = 0
        while start + period < size:
            end = start
            while end + period < size and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(words[start : end + period - q] == words[start + q : end + period] for q in range(1, period))
            if end > start and length >= max(least_words, least_periods * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _random_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 4, 30])) for _ in range(rng.randrange(30))]
    for _ in range(rng.randrange(3)):
        words += words[-rng.randrange(1, 7) :] * rng.randrange(8) + [rng.randrange(4) for _ in range(rng.randrange(5))]
    return words


def test_trees_find_every_run():
    rng = random.Random(2)
    for _ in range(600):
        words = _random_words(rng)
        for limits in ((6, 4), (2, 2)):
            assert [tuple(r) for r in repeats.runs_of(words, *limits).tolist()] == _runs(words, *limits)


def test_extensions_equal_comparison():
    rng = random.Random(3)
    words = [rng.randrange(2) for _ in range(60)]
    tree = repeats.SuffixTree(words)
    for a in range(60):
        for b in range(a):
            same = next((k for k in range(60 - a) if words[a + k] != words[b + k]), 60 - a)
            assert tree.common(np.array([a]), np.array([b])) == [same]


def test_documents_equal_brute_force(spark, docs):
    rng = random.Random(4)
    texts = [" ".join(f"w{w}" for w in _random_words(rng)) for _ in range(300)]
    texts += ["\n".join(f" a{k}\t b" for _ in range(9) for k in range(5)) + "  end "]
    rows = [*ODD, *((100 + k, text) for k, text in enumerate(texts))]
    found = {(r.doc_id, r.n_words): r for r in repeats.find_repeats(docs(rows)).collect()}
    for doc_id, text in rows:
        words = (text or "").split()
        got = found[doc_id, len(words)]
        wanted = _runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in got.runs] == wanted
        repeated = {w for start, length, period in wanted for w in range(start + period, start + length)}
        assert got.collapsed == " ".join(w for k, w in enumerate(words) if k not in repeated)
    assert repeats.find_repeats(docs([])).count() == 0


def test_summary_names_the_run_with_the_most_periods(spark, docs):
    text = "x " + "a b " * 5 + "y " + "c " * 7 + "z " + "d " * 7
    row = repeats.summarize_repeats(repeats.find_repeats(docs([(1, text), (2, None)]))).where("doc_id = 1").first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 12, 7, 1, 7000)
    none = repeats.summarize_repeats(repeats.find_repeats(docs([(2, None)]))).first()
    assert none.n_runs == 0 and none.start is None and none.exponent_milli is None and none.runs_sha256 == none.collapsed_sha256
