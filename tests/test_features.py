"""Feature jobs checked against NumPy and their stated laws."""

import math

import numpy as np
import pytest

from conftest import data_dir
from kestrel.operators.text import token_counts
from kestrel.plans import bikes, districts, emails, ratings, samples


def _parsed(spark):
    pdf = samples.parsed_samples(spark, data_dir()).toPandas().sort_values("sample_id")
    return pdf, np.stack(pdf.features.to_numpy())


def test_normalize_against_numpy(spark):
    pdf, x = _parsed(spark)
    out = samples.samples_normalize(spark, data_dir()).toPandas().sort_values("sample_id")
    l1 = np.abs(x).sum(axis=1, keepdims=True)
    linf = np.abs(x).max(axis=1, keepdims=True)
    assert np.allclose(np.stack(out.l1.to_numpy()), np.where(l1 > 0, x / np.where(l1 > 0, l1, 1), 0))
    assert np.allclose(np.stack(out.linf.to_numpy()), np.where(linf > 0, x / np.where(linf > 0, linf, 1), 0))


def test_dct_is_orthonormal_dct2(spark):
    pdf, x = _parsed(spark)
    n = x.shape[1]
    basis = np.array([[math.cos(math.pi * (j + 0.5) * k / n) for j in range(n)] for k in range(n)])
    basis[0] *= math.sqrt(1 / n)
    basis[1:] *= math.sqrt(2 / n)
    out = np.stack(samples.samples_dct(spark, data_dir()).toPandas().sort_values("sample_id").dct.to_numpy())
    assert np.allclose(out, x @ basis.T, atol=1e-9)
    assert np.allclose(np.linalg.norm(out, axis=1), np.linalg.norm(x, axis=1))
    assert np.allclose(out @ basis, x, atol=1e-9)


def test_vector_index_rule(spark):
    pdf, x = _parsed(spark)
    out = np.stack(samples.samples_vector_index(spark, data_dir()).toPandas().sort_values("sample_id").features.to_numpy())
    for j in range(x.shape[1]):
        values = sorted(set(x[:, j]))
        if len(values) <= 4:
            order = ([0.0] if 0.0 in values else []) + [v for v in values if v != 0.0]
            mapping = {v: float(i) for i, v in enumerate(order)}
            assert np.array_equal(out[:, j], np.array([mapping[v] for v in x[:, j]]))
        else:
            assert np.array_equal(out[:, j], x[:, j])


def test_chi_square_selection_matches_its_test_table(spark):
    pdf, x = _parsed(spark)
    out = samples.samples_chi_square_select(spark, data_dir()).toPandas()
    pos = int(out.position.iloc[0])
    assert 1 <= pos <= 4 and (out.position == pos).all()
    import glob
    import os

    from kestrel.workspace import work_dir

    local = work_dir(spark).replace("file:", "")
    table_path = sorted(glob.glob(os.path.join(local, "samples", "chi-square-*")))[-1]
    written = spark.read.parquet(table_path).toPandas()
    best = written.sort_values(["p_value", "statistic", "position"], ascending=[True, False, True]).iloc[0]
    assert int(best.position) == pos
    stats = {}
    for j in range(4):
        table = {}
        for v, lab in zip(x[:, j], pdf.label):
            table[(v, lab)] = table.get((v, lab), 0) + 1
        rows = sorted({v for v, _ in table}); cols = sorted({lab for _, lab in table})
        obs = np.array([[table.get((r, c), 0) for c in cols] for r in rows], dtype=float)
        exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
        stats[j + 1] = ((obs - exp) ** 2 / exp).sum()
    for _, r in written.iterrows():
        assert r.statistic == pytest.approx(stats[int(r.position)])
    merged = out.merge(pdf[["sample_id", "features"]], on="sample_id")
    assert all(v == f[pos - 1] for v, f in zip(merged.value, merged.features))


def test_scalers_against_numpy(spark):
    feats = districts.district_assemble(spark, data_dir()).toPandas().sort_values("district_id")
    x = np.stack(feats.features.to_numpy())
    sd = x.std(axis=0, ddof=1)
    lo, hi = x.min(axis=0), x.max(axis=0)
    ma = np.abs(x).max(axis=0)
    get = lambda job: np.stack(job(spark, data_dir()).toPandas().sort_values("district_id").scaled.to_numpy())
    assert np.allclose(get(districts.district_standard_scale), np.where(sd > 0, x / np.where(sd > 0, sd, 1), 0))
    assert np.allclose(get(districts.district_min_max_scale),
                       np.where(hi > lo, (x - lo) / np.where(hi > lo, hi - lo, 1), 0.5))
    assert np.allclose(get(districts.district_max_abs_scale), np.where(ma > 0, x / np.where(ma > 0, ma, 1), 0))


def test_quantile_buckets_are_monotone(spark):
    out = bikes.bike_hour_quantile_buckets(spark, data_dir()).toPandas()
    per_hour = out.groupby("hr").bucket.agg(["min", "max"])
    assert (per_hour["min"] == per_hour["max"]).all()
    assert per_hour["min"].is_monotonic_increasing


def test_word2vec_identical_bodies_identical_vectors(spark):
    vecs = emails.email_word2vec(spark, data_dir()).toPandas()
    bodies = spark.read.parquet(f"{data_dir()}/emails.parquet").select("msg_id", "body").toPandas()
    merged = vecs.merge(bodies, on="msg_id")
    for _, grp in merged.groupby("body"):
        first = np.array(grp.vector.iloc[0])
        assert all(np.allclose(np.array(v), first) for v in grp.vector)
    assert all(len(v) == 3 for v in vecs.vector)


def test_word_counts_of_a_task_are_bounded(spark):
    """More rows go to more tasks, and rows of one key are still counted together."""
    texts = [(k % 900, ["a", "b", "a", f"w{k % 900}"]) for k in range(1000)] + [(None, ["a"]), (1, None), (2, [])]
    counts = token_counts(spark.createDataFrame(texts, "id int, words array<string>"), "id", "words", part_rows=50)
    assert counts.rdd.getNumPartitions() >= 1000 // 50
    found = {(r["id"], r["term"]): r["count"] for r in counts.collect()}
    assert len(found) == 3 * 900 + 1
    assert (found[5, "a"], found[5, "w5"], found[500, "a"], found[None, "a"]) == (4, 2, 2, 1)


def test_random_split_share_within_bound(spark):
    out = ratings.ratings_random_split(spark, data_dir("sf0.01")).toPandas()
    n = len(out)
    share = (out.split == "test").mean()
    assert abs(share - 0.2) <= 4 * math.sqrt(0.16 * n) / n
    assert not out.duplicated(["user_id", "movie_id"]).any()
