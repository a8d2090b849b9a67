"""Registered searches against brute force over their whole tables, and learned values
against formulas or plain baselines."""

import itertools
import math

import numpy as np
import pytest

from conftest import data_dir
from kestrel.plans import emails, samples


def _jaccard(a, b):
    return 1 - len(a & b) / len(a | b)


def _word_sets(spark):
    rows = emails.word_sets(spark, data_dir("sf0.01")).where("size(tokens) > 0").collect()
    return {r.msg_id: (r.label, set(r.tokens)) for r in rows}


def test_similar_emails_are_found(spark):
    sets = _word_sets(spark)
    close = {(a, b) for a, b in itertools.combinations(sorted(sets), 2) if _jaccard(sets[a][1], sets[b][1]) < 0.6}
    got = {(r.msg_id_a, r.msg_id_b) for r in emails.near_duplicate_emails(spark, data_dir("sf0.01")).collect()}
    assert got <= close and len(got) >= 0.95 * len(close) > 0
    spam = {(a, b) for a in sets for b in sets if sets[a][0] is None and sets[b][0] == 1 and _jaccard(sets[a][1], sets[b][1]) < 0.6}
    got = {(r.msg_id, r.spam_msg_id) for r in emails.spam_lookalikes(spark, data_dir("sf0.01")).collect()}
    assert got <= spam and len(got) >= 0.95 * len(spam)


def test_nearest_emails_are_exact(spark):
    sets = _word_sets(spark)
    key = sets[min(sets)][1]
    best = sorted((_jaccard(key, words), i) for i, (_, words) in sets.items())[:2]
    got = emails.email_jaccard_neighbors(spark, data_dir("sf0.01")).orderBy("rank").collect()
    assert [(pytest.approx(d), i) for d, i in best] == [(r.distance, r.msg_id) for r in got]


def test_close_samples_are_found(spark):
    rows = samples.parsed_samples(spark, data_dir("sf0.01")).orderBy("sample_id").toPandas()
    x, ids, label = np.stack(rows.features.to_numpy()), rows.sample_id.to_numpy(), rows.label.to_numpy()
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    near = np.argwhere(distance < 0.5)
    pairs = {(ids[i], ids[j]) for i, j in near if i < j}
    got = {(r.sample_id_a, r.sample_id_b) for r in samples.sample_euclidean_self_join(spark, data_dir("sf0.01")).collect()}
    assert got <= pairs and len(got) >= 0.9 * len(pairs) > 0
    pairs = {(ids[i], ids[j]) for i, j in near if label[i] == 1 and label[j] == 2}
    got = {(r.sample_id_a, r.sample_id_b) for r in samples.sample_euclidean_join(spark, data_dir("sf0.01")).collect()}
    assert got <= pairs and len(got) >= 0.9 * len(pairs)


def test_tf_idf_weights_follow_the_formula(spark):
    counts = emails.email_hashing_tf(spark, data_dir()).toPandas()
    n = spark.read.parquet(f"{data_dir()}/emails.parquet").where("body is not null").count()
    weight = {b: math.log((n + 1) / (df + 1)) for b, df in counts.groupby("bucket").size().items()}
    got = {(r.msg_id, r.bucket): r.tfidf for r in emails.email_tf_idf(spark, data_dir()).collect()}
    assert got == {(r.msg_id, r.bucket): pytest.approx(r.tf * weight[r.bucket]) for r in counts.itertuples()}


def test_signatures_agree_as_often_as_the_sets_overlap(spark):
    signed = {r.msg_id: np.array(r.signature) for r in emails.email_minhash_signature(spark, data_dir()).collect()}
    sets = {r.msg_id: set(r.tokens) for r in emails.word_sets(spark, data_dir()).where("size(tokens) > 0").collect()}
    assert signed.keys() == sets.keys()
    for a, b in itertools.islice(itertools.combinations(sorted(sets), 2), 200):
        assert (signed[a] == signed[b]).mean() == pytest.approx(1 - _jaccard(sets[a], sets[b]), abs=0.05)


def test_projection_buckets_keep_close_samples_together(spark):
    signed = {r.sample_id: np.array(r.signature) for r in samples.sample_projection_hash(spark, data_dir()).collect()}
    x = {r.sample_id: np.array(r.features) for r in samples.parsed_samples(spark, data_dir()).collect()}
    assert signed.keys() == x.keys()
    pairs = list(itertools.islice(itertools.combinations(sorted(x), 2), 2000))
    apart = [np.linalg.norm(x[a] - x[b]) for a, b in pairs]
    moved = [np.abs(signed[a] - signed[b]).mean() for a, b in pairs]
    assert np.corrcoef(apart, moved)[0, 1] > 0.95


@pytest.mark.parametrize("job", [samples.samples_decision_tree_regress, samples.samples_random_forest_regress])
def test_regression_trees_beat_the_mean(spark, job):
    got = job(spark, data_dir("sf0.01")).toPandas()
    assert ((got.label - got.prediction) ** 2).mean() < got.label.var(ddof=0)


def test_softmax_gives_probabilities_of_three_classes(spark):
    got = samples.samples_logistic_multinomial(spark, data_dir("sf0.01")).toPandas()
    chances = np.stack(got.probability.to_numpy())
    assert chances.shape[1] == 3 and np.allclose(chances.sum(axis=1), 1)
    assert (chances[np.arange(len(got)), got.prediction.astype(int)] == chances.max(axis=1)).all()
    assert (got.label == got.prediction).mean() >= got.label.value_counts(normalize=True).max() - 1e-9
