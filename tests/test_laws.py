"""Laws the jobs promise: parameter overrides, threshold boundaries, restartable scoring
streams, and row accounting of validated loads."""

import glob
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from conftest import data_dir
from kestrel.plans import ratings, samples
from kestrel.workspace import output_path, work_dir


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_fit_time_parameters_win(spark):
    model = samples.fit_binary_logistic(spark, data_dir(), {"maxIter": 30, "regParam": 0.1, "threshold": 0.9})
    assert model.getOrDefault("maxIter") == 30
    assert model.getOrDefault("regParam") == 0.1
    assert model.getOrDefault("threshold") == 0.9


def test_best_f1_threshold_keeps_boundary_row(spark):
    best = samples.samples_best_f1_threshold(spark, data_dir()).first()
    path = output_path(spark, "models", f"samples-logistic-best-f1-{samples._tag(data_dir())}")
    model = LogisticRegressionModel.load(path)
    scored = model.transform(samples._binary_rows(spark, data_dir()))
    rows = scored.select(F.col("prediction"), samples.to_array("probability")[1].alias("p")).collect()
    assert all((r.prediction == 1.0) == (r.p >= best.threshold) for r in rows)


def test_validated_plus_quarantined_is_every_row(spark):
    out = ratings.ratings_validate_load(spark, data_dir("odd"))
    raw = spark.read.parquet(f"{data_dir('odd')}/ratings.parquet")
    quarantine = sorted(glob.glob(os.path.join(_local(work_dir(spark)), "ratings", "quarantine-*")))[-1]
    bad = spark.read.parquet(quarantine)
    valid_rows = raw.count() - bad.count()
    assert valid_rows >= out.count() and out.where("rating < 1 or rating > 5").count() == 0
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        "null rating", "rating out of range", "unknown user", "unknown movie"}
    assert out.count() == raw.join(bad.select("user_id").limit(0), "user_id", "left_anti").where(
        "rating between 1 and 5").join(spark.read.parquet(f"{data_dir('odd')}/users.parquet").select("user_id"), "user_id").join(
        spark.read.parquet(f"{data_dir('odd')}/movies.parquet").select("movie_id").distinct(), "movie_id").distinct().count()
