"""Global ordering, folds, keyed random splits and per-group hold-outs."""

import random

from pyspark.sql import functions as F

from kestrel.operators.ordering import global_row_number, running_totals
from kestrel.operators.splits import consecutive_folds, holdout_by_sequence, random_split


def _table(spark, n=997, seed=3):
    rnd = random.Random(seed)
    # Few distinct timestamps, so many ties must be broken by the key.
    rows = [(i, rnd.randint(0, 40), rnd.random()) for i in range(n)]
    return spark.createDataFrame(rows, "id long, ts long, v double").repartition(7)


def test_global_row_number_equals_sorted_position(spark):
    df = _table(spark)
    got = {r.id: r.row_number for r in global_row_number(df, ["ts", "id"]).collect()}
    pdf = df.toPandas().sort_values(["ts", "id"]).reset_index(drop=True)
    assert got == {int(i): k + 1 for k, i in enumerate(pdf.id)}


def test_running_totals_descending(spark):
    df = _table(spark)
    out = running_totals(df, ["ts", "id"], {"acc": F.col("v")}, descending=True).toPandas()
    pdf = df.toPandas().sort_values(["ts", "id"], ascending=False)
    pdf["acc"] = pdf.v.cumsum()
    merged = out.merge(pdf, on="id", suffixes=("", "_ref"))
    assert (merged.acc - merged.acc_ref).abs().max() < 1e-9


def test_consecutive_folds_sizes_and_contiguity(spark):
    df = _table(spark)
    pdf = consecutive_folds(df, ["ts", "id"], k=5).toPandas().sort_values(["ts", "id"])
    sizes = pdf.groupby("fold").size().tolist()
    assert sizes == [200, 200, 199, 199, 199]
    assert pdf.fold.is_monotonic_increasing


def test_random_split_ignores_partitioning(spark):
    df = _table(spark)
    a = random_split(df, [0.8, 0.2], 42, ["id"], ["train", "test"]).select("id", "split")
    b = random_split(df.repartition(3), [0.8, 0.2], 42, ["id"], ["train", "test"]).select("id", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("split = 'test'").count() / df.count()
    assert abs(share - 0.2) < 4 * (0.16 / df.count()) ** 0.5


def test_holdout_numbers_within_group(spark):
    rows = [(u, m, t) for u in range(5) for m, t in enumerate(random.Random(u).sample(range(100), 15 + u))]
    df = spark.createDataFrame(rows, "user long, movie long, ts long")
    out = holdout_by_sequence(df, ["user"], ["ts", "movie"], 1, 10).toPandas()
    for u, grp in out.groupby("user"):
        grp = grp.sort_values(["ts", "movie"])
        assert grp.seq.tolist() == list(range(1, len(grp) + 1))
        assert (grp.split == ["test"] * 10 + ["train"] * (len(grp) - 10)).all()
    second = holdout_by_sequence(df, ["user"], ["ts", "movie"], 11, 20).toPandas()
    both = out.merge(second, on=["user", "movie"])
    assert not ((both.split_x == "test") & (both.split_y == "test")).any()


def test_sequence_splits_oversized_group_exactly(spark):
    from kestrel.operators.splits import sequence_within

    rnd = random.Random(9)
    # One made-up user holds most rows, with many ties on the timestamp.
    rows = [(0, m, rnd.randint(0, 50)) for m in range(3000)] + [(u, m, rnd.randint(0, 50)) for u in range(1, 30) for m in range(20)]
    df = spark.createDataFrame(rows, "user long, movie long, ts long").repartition(5)
    out = sequence_within(df, ["user"], ["ts", "movie"]).toPandas()
    assert len(out) == len(rows)
    for _, grp in out.groupby("user"):
        grp = grp.sort_values(["ts", "movie"])
        assert grp.seq.tolist() == list(range(1, len(grp) + 1))


def test_row_number_with_one_dominant_leading_value(spark):
    # Made-up rows: a third share one timestamp, so ties must be split by the key.
    rows = [(i, 7 if i % 3 == 0 else i, 0.0) for i in range(1200)]
    df = spark.createDataFrame(rows, "id long, ts long, v double").repartition(5)
    got = {r.id: r.row_number for r in global_row_number(df, ["ts", "id"]).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    assert got == {r[0]: k + 1 for k, r in enumerate(ordered)}


def test_holdout_takes_no_more_than_the_wanted_test_rows(spark):
    rows = [(user, 100 - k) for user in range(6) for k in range(2 + user)]
    frame = spark.createDataFrame(rows, "user_id long, ts long")
    numbered = [(u, t, sorted(x for v, x in rows if v == u).index(t) + 1) for u, t in sorted(rows)]
    eligible = [(u, t) for u, t, seq in numbered if 2 <= seq <= 4]
    for most in (0, 1, 7, 1000):
        found = holdout_by_sequence(frame, ["user_id"], ["ts"], 2, 4, max_test=most).collect()
        assert sorted((r.user_id, r.ts, r.seq) for r in found) == numbered
        assert sorted((r.user_id, r.ts) for r in found if r.split == "test") == (eligible[:most] if most else eligible)
