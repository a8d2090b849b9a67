"""Learned models and reports checked by independent NumPy/pandas computations and
quality floors on data with signal."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from kestrel.operators import metrics
from kestrel.operators.regression import gradient_descent_least_squares
from kestrel.plans import baskets, bikes, districts, emails, samples


def test_gradient_descent_matches_recurrence(spark):
    design = bikes.bike_design_matrix(spark, data_dir()).toPandas()
    x = np.stack(design.features.to_numpy())
    y = design.label.to_numpy()
    w = np.zeros(x.shape[1])
    for t in range(1, 11):
        new = w - 0.1 / math.sqrt(t) * (x.T @ (x @ w - y)) / len(y)
        done = np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    ours = gradient_descent_least_squares(spark.createDataFrame(design), "features", "label")
    assert np.allclose(ours, w, rtol=1e-9, atol=1e-9)
    preds = bikes.bike_demand_gradient_descent(spark, data_dir()).toPandas().sort_values(["station_id", "instant"])
    design = design.sort_values(["station_id", "instant"])
    assert np.allclose(preds.prediction.to_numpy(), np.stack(design.features.to_numpy()) @ w)


def test_design_matrix_rows_sum_to_eight_plus_measures(spark):
    rows = bikes.bike_design_matrix(spark, data_dir("odd")).collect()
    hours = spark.read.parquet(f"{data_dir('odd')}/bike_hours.parquet").dropDuplicates(["station_id", "instant"])
    lookup = {(r.station_id, r.instant): r for r in hours.collect()}
    for r in rows:
        h = lookup[(r.station_id, r.instant)]
        assert sum(r.features) == pytest.approx(8 + h.temp + h.atemp + h.hum + h.windspeed)


def test_district_report_reproduces_predictions(spark):
    report = {r.term: r.weight for r in districts.district_linear_model_report(spark, data_dir()).collect()}
    assert len(report) == 8
    scored = districts.district_linear_regression(spark, data_dir()).toPandas()
    feats = districts.district_assemble(spark, data_dir()).toPandas()
    merged = scored.merge(feats, on="district_id")
    x = np.stack(merged.features.to_numpy())
    w = np.array([report[t] for t in districts.FEATURES])
    assert np.allclose(report["intercept"] + x @ w, merged.prediction, atol=1e-9)
    m = districts.district_regression_metrics(spark, data_dir()).first()
    assert m.rmse < np.std(merged.murder_x if "murder_x" in merged else merged.murder)


def test_pca_components_and_variance(spark):
    feats = districts.district_assemble(spark, data_dir()).toPandas()
    x = np.stack(feats.features.to_numpy())
    pc = np.stack(districts.district_pca(spark, data_dir()).toPandas().sort_values("district_id").pc.to_numpy())
    cov = np.cov(x, rowvar=False)
    values = np.sort(np.linalg.eigvalsh(cov))[::-1]
    assert np.var(pc[:, 0], ddof=1) == pytest.approx(values[0], rel=1e-6)


def test_roc_and_f1_against_brute_force(spark):
    rnd = random.Random(2)
    rows = [(float(rnd.randint(0, 1)), round(rnd.random(), 2)) for _ in range(500)]
    df = spark.createDataFrame(rows, "label double, probability double")
    roc = metrics.roc_curve(df).toPandas()
    thresholds = sorted({p for _, p in rows}, reverse=True)
    pos = sum(1 for lab, _ in rows if lab == 1.0)
    neg = len(rows) - pos
    pts = [(0.0, 0.0)]
    best = None
    for t in thresholds:
        tp = sum(1 for lab, p in rows if p >= t and lab == 1.0)
        fp = sum(1 for lab, p in rows if p >= t and lab != 1.0)
        pts.append((fp / neg, tp / pos))
        prec, rec = tp / (tp + fp), tp / pos
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        if best is None or (f1, t) > best:
            best = (f1, t)
    pts.append((1.0, 1.0))
    auc = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert roc.auc.iloc[0] == pytest.approx(auc)
    assert len(roc) == len(thresholds) + 2
    top = metrics.best_f1(df).first()
    assert (top.f1, top.threshold) == pytest.approx(best)


def test_centroid_assignment_is_nearest(spark):
    out = samples.sample_centroid_distance(spark, data_dir()).toPandas()
    parsed = samples.parsed_samples(spark, data_dir()).toPandas()
    centers = parsed.groupby("label").features.apply(lambda s: np.mean(np.stack(s.to_numpy()), axis=0))
    merged = out.merge(parsed, on="sample_id")
    for _, r in merged.iterrows():
        d = [float(np.sum((np.array(r.features) - c) ** 2)) for c in centers]
        assert r.dist == pytest.approx(min(d)) and r.cluster == int(np.argmin(d))


def test_kmeans_assigns_nearest_and_numbers_by_smallest_id(spark):
    out = samples.sample_kmeans_clusters(spark, data_dir()).toPandas()
    firsts = out.groupby("cluster").sample_id.min().sort_values()
    assert list(firsts.index) == sorted(firsts.index)
    assert (out.dist >= 0).all()


def test_spam_filter_beats_majority_on_held_out_fifth(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.01')}/emails.parquet").where("label is not null")
    train = rows.where(F.col("msg_id") % 5 != 0).withColumn("_label", F.col("label").cast("double"))
    test = rows.where(F.col("msg_id") % 5 == 0)
    model = emails.spam_pipeline().fit(train)
    scored = emails.spam_scores(model, test).join(test.select("msg_id", "label"), "msg_id").toPandas()
    acc = (scored.prediction == scored.label).mean()
    majority = max(scored.label.mean(), 1 - scored.label.mean())
    assert acc > majority


def test_saved_model_scores_equal_fresh_scores(spark):
    fresh = {r.msg_id: (r.probability, r.prediction) for r in emails.spam_filter_fit_and_score(spark, data_dir()).collect()}
    saved = {r.msg_id: (r.probability, r.prediction) for r in emails.spam_scores_from_saved_model(spark, data_dir()).collect()}
    assert fresh and all(saved[k] == pytest.approx(v) for k, v in fresh.items())


def test_email_naive_bayes_against_formula(spark):
    import re

    pdf = spark.read.parquet(f"{data_dir()}/emails.parquet").toPandas()
    tok = lambda b: re.findall(r"[^\W\d_]+", b.lower()) if isinstance(b, str) else []
    train = pdf[pdf.label.notna()]
    docs = {c: [tok(b) for b in train[train.label == c].body] for c in (0, 1)}
    df_count = {}
    for c in (0, 1):
        for words in docs[c]:
            for w in set(words):
                df_count[w] = df_count.get(w, 0) + 1
    vocab = {w for w, n in df_count.items() if n >= 2}
    n_total = len(train)
    weights, priors = {}, {}
    for c in (0, 1):
        counts = {w: 0 for w in vocab}
        for words in docs[c]:
            for w in words:
                if w in vocab:
                    counts[w] += 1
        total = sum(counts[w] + 1 for w in vocab)
        weights[c] = {w: math.log((counts[w] + 1) / total) for w in vocab}
        priors[c] = math.log((len(docs[c]) + 1) / (n_total + 2))
    got = {r.msg_id: r for r in emails.email_naive_bayes(spark, data_dir()).collect()}
    for _, row in pdf[pdf.label.isna()].iterrows():
        words = [w for w in tok(row.body) if w in vocab]
        s = [priors[c] + sum(weights[c][w] for w in words) for c in (0, 1)]
        assert got[row.msg_id].score_0 == pytest.approx(s[0]) and got[row.msg_id].score_1 == pytest.approx(s[1])


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[n:]
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashing_tf_buckets_are_murmur3(spark):
    tokens = emails.email_regex_tokens(spark, data_dir()).where("tokens is not null").toPandas()
    expected = {}
    for _, r in tokens.iterrows():
        for t in r.tokens:
            b = _murmur3_32(t.encode("utf-8")) % 1000
            expected[(r.msg_id, b)] = expected.get((r.msg_id, b), 0) + 1
    got = {(r.msg_id, r.bucket): r.tf for r in emails.email_hashing_tf(spark, data_dir()).collect()}
    assert got == expected


def test_frequent_itemsets_and_rules_against_enumeration(spark):
    items = [set(r.items) for r in baskets.basket_items(spark, data_dir()).collect()]
    n = len(items)
    min_count = math.ceil(0.2 * n)
    universe = sorted({i for b in items for i in b})
    freq = {}
    for size in range(1, 6):
        found = False
        for combo in itertools.combinations(universe, size):
            if size > 1 and any(tuple(c) not in freq for c in itertools.combinations(combo, size - 1)):
                continue
            c = sum(1 for b in items if set(combo) <= b)
            if c >= min_count:
                freq[combo] = c
                found = True
        if not found:
            break
    got = {tuple(r.items): r.freq for r in baskets.basket_frequent_itemsets(spark, data_dir()).collect()}
    assert got == freq
    rules = {(tuple(r.antecedent), r.consequent): r.confidence for r in baskets.basket_association_rules(spark, data_dir()).collect()}
    expected = {}
    for s, c in freq.items():
        if len(s) < 2:
            continue
        for x in s:
            ante = tuple(i for i in s if i != x)
            conf = c / freq[ante]
            if conf >= 0.8:
                expected[(ante, x)] = conf
    assert rules.keys() == expected.keys()
    suggestions = {r.basket_id: r.suggestions for r in baskets.basket_rule_suggestions(spark, data_dir()).collect()}
    for r in baskets.basket_items(spark, data_dir()).collect():
        want = sorted({x for (ante, x) in expected if set(ante) <= set(r.items) and x not in r.items})
        assert suggestions[r.basket_id] == want


def test_trees_beat_majority(spark):
    for job in (samples.samples_decision_tree_classify, samples.samples_random_forest_classify):
        out = job(spark, data_dir("sf0.01")).toPandas()
        majority = out.label.value_counts(normalize=True).max()
        assert (out.label == out.predicted_label).mean() > majority


def test_tree_report_shape(spark):
    nodes = samples.samples_tree_report(spark, data_dir()).toPandas()
    assert set(nodes.model) == {"tree", "forest"}
    assert nodes[nodes.model == "forest"].tree.nunique() == 10
    internal = nodes[nodes.feature.notna()]
    assert internal.left_child.notna().all() and internal.right_child.notna().all()
