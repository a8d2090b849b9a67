"""Hard negatives against a comparison of all vectors."""

import math
import random

from pyspark.sql import functions as F

from kestrel.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor int, score string"


def _brute(rows, n_positives, n_negatives):
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            key = (label, [math.floor(256 * x) for x in vector])
            usable[vec_id] = min(usable.get(vec_id, key), key)
    found = []
    for anchor, (label, vector) in usable.items():
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in usable.items() if i != anchor)
        for down, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            near = [s for s in scored if s[2] != label and 50 * -down <= 100 * -s[0] <= 95 * -down][:n_negatives]
            found += [(anchor, positive, k + 1, i, -down, -s) for k, (s, i, _) in enumerate(near)]
    return sorted(found)


def test_all_negatives_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.5, 1.0]) for _ in range(4)], rng.randrange(3), 7, "x") for i in range(150)]
    rows += [(200 + i, [1.0, 0.5, 0.5, 0.25], i % 2, 7, "x") for i in range(40)]  # equal vectors, so equal scores
    rows += [rows[10], (15, [0.0, 0.0, 0.0, 0.0], 2, 7, "x"), (300, None, 1, 7, "x"), (305, [1.0, None], 1, 7, "x"), (None, [1.0] * 4, 1, 7, "x")]
    rows += [(310, [float("nan")] * 4, 1, 7, "x"), (315, [float("inf")] * 4, 1, 7, "x"), (320, [1.0, 0.5], 1, 7, "x"), (325, [], 1, 7, "x"), (330, [1.0] * 4, None, 7, "x")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    for sizes in ((5, 3), (2, 40)):
        found = negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0, *sizes)
        wanted = _brute(rows, *sizes)
        assert len(wanted) > 100 and sorted(tuple(r) for r in found.collect()) == wanted


def test_small_blocks_change_nothing(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i, [rng.random() for _ in range(8)], rng.randrange(4), 7, "x") for i in range(200)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(negatives, "ROW_BLOCK", 5)
    found = negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in found.collect()) == _brute(rows, 5, 3)


def test_large_components_and_empty_tables(spark):
    rows = [(0, [3e6, 1e6], 0, 7, "x"), (1, [3e6, 0.0], 0, 7, "x"), (2, [2e6, 1.0], 1, 7, "x")]
    found = negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).first()
    assert found.positive_score == 9 * 2**16 * 10**12 and found.negative_score == 2**16 * (6 * 10**12 + 10**6)
    assert negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
