"""Regression fits that Spark ML does not offer directly."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.vectors import to_vector


def _mean_gradient(rows: DataFrame, w: np.ndarray) -> np.ndarray:
    """Mean of x (x . w - y) over all rows; each task passes on one vector."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(len(w)), 0
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"].to_numpy())
                total += (x @ w - batch["y"].to_numpy(dtype=float)) @ x
                n += len(batch)
        if n:
            yield pd.DataFrame({"total": [total], "n": [n]})

    parts = rows.mapInPandas(partial, "total array<double>, n long")
    row = parts.select(Summarizer.sum(to_vector("total")).alias("total"), F.sum("n").alias("n")).first()
    return row["total"].toArray() / row["n"]


def gradient_descent_least_squares(
    df: DataFrame, features: str = "features", label: str = "label", iterations: int = 10,
    step: float = 0.1, tolerance: float = 0.001,
) -> list[float]:
    """Least squares without intercept or penalty by full-batch gradient steps.

    w_0 = 0; w_t = w_{t-1} - step / sqrt(t) * (1/n) * sum_i x_i (x_i . w_{t-1} - y_i),
    stopping early once ||w_t - w_{t-1}|| < tolerance * max(||w_t||, 1).  Every step reads
    ``df`` once, so it should be a stored table.
    """
    rows = df.select(F.col(features).cast("array<double>").alias("x"), F.col(label).cast("double").alias("y")).where("x is not null and y is not null")
    first = rows.select(F.size("x").alias("width")).first()
    if first is None:
        return []
    w = np.zeros(first["width"])
    for t in range(1, iterations + 1):
        change = step / math.sqrt(t) * _mean_gradient(rows, w)
        w = w - change
        if np.linalg.norm(change) < tolerance * max(np.linalg.norm(w), 1.0):
            break
    return w.tolist()
