"""Forecasts, smoothed curves, exact pair counts and parameter choice: their laws on small rows."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from kestrel.functions.vectors import cosine_transform, to_array, to_vector
from kestrel.operators.selection import choose_best, cross_validate
from kestrel.plans.bikes import second_year_forecast, smoothed_profiles
from kestrel.sources.tables import SCHEMAS


def _hours(rng, second_year=lambda cnt: cnt):
    rows = []
    for station in (1, 2, 3):
        for k in range(2 * 24 * 40):
            day, hr, yr = k // 24, k % 24, k // (24 * 40)
            level = 10 * station * (1 + math.sin(hr / 4))
            cnt = max(0, round(level + rng.gauss(0, 2)))
            if station == 3 and yr == 0:
                continue  # a station that opens in the second year
            hum = None if k % 97 == 0 else 0.5
            weather = 4 if yr and k % 50 == 0 else 1
            rows.append((station, k, date(2021, 1, 1) + timedelta(day), 1, yr, 1, hr, 0, day % 7, int(day % 7 < 5), weather, 0.5, 0.5, hum, 0.1, 0, cnt, second_year(cnt) if yr else cnt))
    return rows


def test_forecast_is_finite_and_blind_to_the_second_year(spark):
    rows = _hours(random.Random(5))
    frame = lambda some: spark.createDataFrame([*some, some[0], some[-1]], SCHEMAS["bike_hours"])
    found = {(r.station_id, r.instant): r for r in second_year_forecast(spark, frame(rows)).collect()}
    again = {(r.station_id, r.instant): r.prediction for r in second_year_forecast(spark, frame(_hours(random.Random(5), lambda cnt: 9999))).collect()}
    assert len(found) == sum(r[4] for r in rows) and {k: r.prediction for k, r in found.items()} == again
    assert all(math.isfinite(r.prediction) and r.prediction >= 0 for r in found.values())
    mean = np.mean([r[-1] for r in rows if r[4] == 0])
    known = [r for r in found.values() if r.station_id < 3]
    assert np.mean([(r.cnt - r.prediction) ** 2 for r in known]) < 0.2 * np.mean([(r.cnt - mean) ** 2 for r in known])


def test_smoothing_keeps_sums_and_is_idempotent(spark):
    rows = _hours(random.Random(6))
    hours = spark.createDataFrame([*rows, rows[5]] + [(9, 1, *rows[0][2:])], SCHEMAS["bike_hours"])
    whole = smoothed_profiles(hours, 24).collect()
    assert len(whole) == 3 * 2 * 24 and all(r.smoothed == pytest.approx(r.mean_cnt, abs=1e-9) for r in whole)
    smooth = smoothed_profiles(hours, 6).collect()
    curves = {}
    for r in sorted(smooth, key=lambda r: r.hr):
        curves.setdefault((r.station_id, r.workingday), []).append((r.mean_cnt, r.smoothed))
    waves = np.array([[math.sqrt((1 if k == 0 else 2) / 24) * math.cos(math.pi * (h + 0.5) * k / 24) for h in range(24)] for k in range(6)])
    for curve in curves.values():
        means, kept = np.array(curve).T
        assert kept == pytest.approx(waves.T @ (waves @ means)) and kept.sum() == pytest.approx(means.sum())
        assert waves.T @ (waves @ kept) == pytest.approx(kept)


def test_inverse_transform_restores_vectors(spark):
    frame = spark.createDataFrame([([1.0, -2.0, 3.5],), ([0.0],), ([4.0] * 50,)], "x array<double>").withColumn("v", to_vector("x"))
    back = cosine_transform(cosine_transform(frame, "v", "waves"), "waves", "back", inverse=True).select("x", to_array("back").alias("back"))
    assert all(r.back == pytest.approx(r.x) for r in back.collect())


def test_parameter_with_the_largest_area_wins(spark):
    rng = random.Random(8)
    rows = [(float(y), Vectors.dense([y + rng.gauss(0, 1), rng.gauss(0, 1)]), k % 4) for k in range(200) for y in [k // 4 % 2 if k % 4 else 1]]
    frame = spark.createDataFrame(rows, ["label", "features", "fold"]).withColumn("fold", F.col("fold").cast("int"))
    areas = cross_validate(frame, LogisticRegression(maxIter=10), "regParam", [0.01, 0.3, 1e6], "label")
    found = areas.collect()
    assert len(found) == 12 and all((r.auc is None) == (r.fold == 0) for r in found)
    best = {r.value: r for r in choose_best(areas).collect()}
    assert all(r.n_scored == 200 for r in best.values()) and sum(r.chosen for r in best.values()) == 1
    top = max((r.auc, v) for v, r in best.items())
    assert best[top[1]].chosen and top[0] > 0.6
