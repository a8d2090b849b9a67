"""Feature scalers and projections over array<double> columns, fitted with Spark ML."""

from __future__ import annotations

from pyspark.ml.feature import PCA, MaxAbsScaler, MinMaxScaler, StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.vectors import to_array, to_vector


def _fit_apply(df: DataFrame, features: str, output: str, estimator) -> tuple[DataFrame, object]:
    staged = df.withColumn("_vec", to_vector(features))
    model = estimator.setInputCol("_vec").setOutputCol("_out").fit(staged)
    out = model.transform(staged).withColumn(output, to_array("_out")).drop("_vec", "_out")
    return out, model


def standard_scale(df: DataFrame, features: str, output: str = "scaled") -> DataFrame:
    """Divide each position by its sample standard deviation (0 where it is 0); no centring."""
    return _fit_apply(df, features, output, StandardScaler(withStd=True, withMean=False))[0]


def min_max_scale(df: DataFrame, features: str, output: str = "scaled", lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Rescale each position linearly onto [lo, hi]; a constant position maps to the midpoint."""
    return _fit_apply(df, features, output, MinMaxScaler(min=lo, max=hi))[0]


def max_abs_scale(df: DataFrame, features: str, output: str = "scaled") -> DataFrame:
    """Divide each position by its largest absolute value (0 stays 0)."""
    return _fit_apply(df, features, output, MaxAbsScaler())[0]


def pca_project(df: DataFrame, features: str, k: int, output: str = "pc"):
    """Project rows (uncentred) onto the top-k covariance eigenvectors.

    Each component is signed so that its entry of largest absolute value is positive.
    Returns the projected table, the components (k lists) and the explained variance.
    """
    staged = df.withColumn("_vec", to_vector(features))
    model = PCA(k=k, inputCol="_vec", outputCol="_pc").fit(staged)
    matrix = model.pc.toArray()  # d x k, columns are components
    comps = []
    for j in range(matrix.shape[1]):
        col = [float(v) for v in matrix[:, j]]
        pivot = max(range(len(col)), key=lambda i: abs(col[i]))
        sign = 1.0 if col[pivot] > 0 else -1.0
        comps.append([sign * v for v in col])
    projections = [
        F.aggregate(
            F.zip_with(F.col(features), F.array(*[F.lit(v) for v in comp]), lambda a, b: a * b),
            F.lit(0.0), lambda acc, x: acc + x,
        )
        for comp in comps
    ]
    out = df.withColumn(output, F.array(*projections))
    return out, comps, [float(v) for v in model.explainedVariance.toArray()]
