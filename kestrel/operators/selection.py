"""Choosing a classifier's parameter by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark.ml.base import Estimator
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FITS_AT_ONCE = 4  # small fits leave most cores idle


def cross_validate(rows: DataFrame, classifier: Estimator, param: str, values: Sequence[float], label: str) -> DataFrame:
    """``value, fold, n_scored, auc`` for every value of a parameter and every fold.

    ``rows`` has the prepared features and a column ``fold``, the same for all values.  Each
    fold is scored by a model of the others.  The area under the ROC curve is exact, and null
    where a fold has one class only; without two classes to learn from it is null as well.
    """
    folds = {r.fold: r for r in rows.groupBy("fold").agg(F.count("*").alias("n"), F.sum(label).alias("ones")).collect()}
    total, ones = sum(r.n for r in folds.values()), sum(r.ones for r in folds.values())
    score = BinaryClassificationEvaluator(labelCol=label, metricName="areaUnderROC", numBins=0)

    def area(task: tuple[float, int]) -> tuple[float, int, int, float | None]:
        value, fold = task
        here = folds[fold]
        auc = None
        if 0 < here.ones < here.n and 0 < ones - here.ones < total - here.n:
            model = classifier.copy({classifier.getParam(param): value}).fit(rows.where(F.col("fold") != fold))
            auc = score.evaluate(model.transform(rows.where(F.col("fold") == fold)))
        return value, fold, here.n, auc

    with ThreadPool(FITS_AT_ONCE) as pool:
        areas = pool.map(area, [(value, fold) for value in values for fold in folds])
    return rows.sparkSession.createDataFrame(areas, "value double, fold int, n_scored long, auc double")


def choose_best(areas: DataFrame) -> DataFrame:
    """``value, n_scored, auc, chosen``: the mean area of each value; of equal ones the larger value wins."""
    means = areas.groupBy("value").agg(F.sum("n_scored").alias("n_scored"), F.avg("auc").alias("auc"))
    best = means.orderBy(F.desc_nulls_last("auc"), F.desc("value")).first()
    return means.withColumn("chosen", F.col("value") == F.lit(best["value"] if best else None))
