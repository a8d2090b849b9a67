"""Exact evaluation curves for binary scores: ROC points, AUC and F1 by threshold.

Each distinct score is a threshold; rows scoring at or above it count as positive.
Running counts over descending scores come from ``running_totals``, which never
gathers the table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordering import running_totals


def class_totals(scores: DataFrame, label: str = "label") -> tuple[int, int]:
    """(number of label-1 rows, number of other rows)."""
    row = scores.agg(
        F.sum((F.col(label) == 1.0).cast("long")).alias("P"),
        F.sum((F.col(label) != 1.0).cast("long")).alias("N"),
    ).first()
    return int(row["P"] or 0), int(row["N"] or 0)


def threshold_counts(scores: DataFrame, score: str = "probability", label: str = "label") -> DataFrame:
    """Per distinct score, descending: pos/neg at that score and running tp/fp."""
    per_score = scores.groupBy(F.col(score).alias("threshold")).agg(
        F.sum((F.col(label) == 1.0).cast("long")).alias("pos"),
        F.sum((F.col(label) != 1.0).cast("long")).alias("neg"),
    )
    return running_totals(per_score, ["threshold"], {"tp": F.col("pos"), "fp": F.col("neg")}, descending=True)


def roc_curve(scores: DataFrame, score: str = "probability", label: str = "label") -> DataFrame:
    """(threshold, fpr, tpr, auc): exact ROC points plus (0,0) and (1,1), AUC on every row.

    The trapezoid area needs no ordered pass: the segment ending at a threshold with
    ``pos``/``neg`` rows and running true positives ``tp`` adds neg/N * (2*tp - pos)/(2*P).
    """
    spark = scores.sparkSession
    p, n = class_totals(scores, label)
    counts = threshold_counts(scores, score, label)
    if p and n:
        area = counts.agg((F.sum(F.col("neg") * (2 * F.col("tp") - F.col("pos"))) / F.lit(2.0 * p * n)).alias("a"))
        auc = area.first()["a"]
    else:
        auc = None
    curve = counts.select(
        "threshold",
        (F.col("fp") / F.lit(float(n)) if n else F.lit(None).cast("double")).alias("fpr"),
        (F.col("tp") / F.lit(float(p)) if p else F.lit(None).cast("double")).alias("tpr"),
    )
    ends = spark.createDataFrame([(None, 0.0, 0.0), (None, 1.0, 1.0)], "threshold double, fpr double, tpr double")
    return curve.unionByName(ends).withColumn("auc", F.lit(auc).cast("double"))


def f1_by_threshold(scores: DataFrame, score: str = "probability", label: str = "label") -> DataFrame:
    """(threshold, precision, recall, f1) for every distinct score; F1 is 0 when P + R is 0."""
    p, _ = class_totals(scores, label)
    counts = threshold_counts(scores, score, label)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.col("tp") / F.lit(float(p)) if p else F.lit(0.0)
    stats = counts.select("threshold", precision.alias("precision"), recall.alias("recall"))
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return stats.withColumn("f1", f1)


def best_f1(scores: DataFrame, score: str = "probability", label: str = "label") -> DataFrame:
    """One row (threshold, f1, precision, recall): the largest F1, ties to the larger threshold."""
    best = f1_by_threshold(scores, score, label).agg(F.max(F.struct("f1", "threshold", "precision", "recall")).alias("b"))
    return best.select("b.threshold", "b.f1", "b.precision", "b.recall")
