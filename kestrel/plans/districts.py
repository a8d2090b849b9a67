"""District statistics: feature assembly, scalers, PCA and the murder-rate regression.

district_stats rows that repeat a district_id are full copies and count once.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.vectors import to_vector
from kestrel.operators import scaling
from kestrel.operators.dedup import distinct_by_key
from kestrel.sources.tables import read_table, table_path
from kestrel.workspace import fingerprint, output_path, read_if_present, write_table

FEATURES = ["population", "income", "illiteracy", "life_exp", "hs_grad", "frost", "area"]
LABEL = "murder"
LINEAR_PARAMS = dict(maxIter=10, regParam=0.3, elasticNetParam=0.8, standardization=True, fitIntercept=True)

DISTRICT_ASSEMBLE_SQL = """
SELECT DISTINCT district_id, murder,
       [population, income, illiteracy, life_exp, hs_grad, frost, area]::DOUBLE[] AS features
FROM district_stats
WHERE population IS NOT NULL AND income IS NOT NULL AND illiteracy IS NOT NULL AND life_exp IS NOT NULL
  AND hs_grad IS NOT NULL AND frost IS NOT NULL AND area IS NOT NULL
"""

DISTRICT_SQL_FEATURES_SQL = """
SELECT DISTINCT district_id, population, area, income,
       CASE WHEN area = 0 THEN NULL ELSE population / area END AS density,
       population * income AS total_income
FROM district_stats
"""

# The statement the SQL stage runs; __THIS__ stands for the stage's input table.
DERIVED_COLUMNS_STATEMENT = (
    "SELECT *, try_divide(population, area) AS density, population * income AS total_income FROM __THIS__"
)


def district_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_by_key(read_table(spark, base_dir, "district_stats"), ["district_id"])


def assembled(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(rows with a 7-double features array, rows left out for nulls)."""
    rows = district_rows(spark, base_dir)
    complete = None
    for c in FEATURES:
        complete = F.col(c).isNotNull() if complete is None else complete & F.col(c).isNotNull()
    kept = rows.where(complete).select(
        "district_id", F.col(LABEL).cast("double").alias(LABEL),
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
    )
    dropped = rows.where(~complete).select("district_id")
    return kept, dropped


def district_assemble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven explanatory statistics as one feature vector; writes the count of rows left out."""
    kept, dropped = assembled(spark, base_dir)
    tag = fingerprint(table_path(base_dir, "district_stats"), "assemble")
    write_table(dropped.agg(F.count(F.lit(1)).alias("rows_with_nulls")),
                output_path(spark, "districts", f"assemble-nulls-{tag}"))
    return kept


def district_standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feature divided by its sample standard deviation (0 where that is 0), no centring."""
    kept, _ = assembled(spark, base_dir)
    return scaling.standard_scale(kept, "features").select("district_id", "scaled")


def district_min_max_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feature rescaled linearly onto 0..1 (0.5 for a constant feature)."""
    kept, _ = assembled(spark, base_dir)
    return scaling.min_max_scale(kept, "features").select("district_id", "scaled")


def district_max_abs_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feature divided by its largest absolute value (zeros stay zero)."""
    kept, _ = assembled(spark, base_dir)
    return scaling.max_abs_scale(kept, "features").select("district_id", "scaled")


def district_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three principal components of the unscaled features; writes components and variance."""
    kept, _ = assembled(spark, base_dir)
    out, comps, variance = scaling.pca_project(kept, "features", 3)
    tag = fingerprint(table_path(base_dir, "district_stats"), "pca")
    rows = [(j, i, float(v)) for j, comp in enumerate(comps) for i, v in enumerate(comp)]
    write_table(spark.createDataFrame(rows, "component int, position int, loading double"),
                output_path(spark, "districts", f"pca-components-{tag}"))
    write_table(spark.createDataFrame(list(enumerate(variance)), "component int, explained_variance double"),
                output_path(spark, "districts", f"pca-variance-{tag}"))
    return out.select("district_id", "pc")


def district_sql_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """density and total_income added by a SQL statement run as a pipeline stage."""
    stage = SQLTransformer(statement=DERIVED_COLUMNS_STATEMENT)
    out = stage.transform(district_rows(spark, base_dir))
    return out.select("district_id", "population", "area", "income", "density", "total_income")


def _model_path(spark: SparkSession, base_dir: str) -> str:
    tag = fingerprint(table_path(base_dir, "district_stats"), LINEAR_PARAMS)
    return output_path(spark, "models", f"district-linear-{tag}")


def fit_district_model(spark: SparkSession, base_dir: str, reuse: bool = True) -> LinearRegressionModel:
    """Fit (or load the stored) elastic-net regression of murder on the seven statistics.

    A freshly fitted model carries its training summary (objective history); a loaded
    one does not, so callers that report the history pass ``reuse=False``.
    """
    path = _model_path(spark, base_dir)
    if reuse and read_if_present(spark, f"{path}/data") is not None:
        return LinearRegressionModel.load(path)
    kept, _ = assembled(spark, base_dir)
    train = kept.select(to_vector("features").alias("features"), F.col(LABEL).alias("label"))
    model = LinearRegression(**LINEAR_PARAMS).fit(train)
    model.write().overwrite().save(path)
    return model


def district_linear_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions and residuals of the murder-rate regression on its training rows."""
    model = fit_district_model(spark, base_dir)
    kept, _ = assembled(spark, base_dir)
    scored = model.transform(kept.withColumn("features", to_vector("features")))
    return scored.select(
        "district_id", LABEL, "prediction",
        F.round("prediction", 1).alias("rounded"),
        (F.col(LABEL) - F.col("prediction")).alias("residual"),
    )


def district_linear_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and per-statistic weights; writes the objective history and iteration count."""
    model = fit_district_model(spark, base_dir, reuse=False)
    rows = [("intercept", float(model.intercept))] + [
        (name, float(w)) for name, w in zip(FEATURES, model.coefficients.toArray())
    ]
    tag = fingerprint(table_path(base_dir, "district_stats"), LINEAR_PARAMS)
    if model.hasSummary:
        history = list(enumerate(float(v) for v in model.summary.objectiveHistory))
        write_table(spark.createDataFrame(history, "iteration int, objective double"),
                    output_path(spark, "districts", f"objective-history-{tag}"))
        write_table(spark.createDataFrame([(int(model.summary.totalIterations),)], "iterations int"),
                    output_path(spark, "districts", f"iterations-{tag}"))
    return spark.createDataFrame(rows, "term string, weight double")


def district_regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, rmse and r2 of the regression on its training rows."""
    scored = district_linear_regression(spark, base_dir)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col(LABEL) - F.col("prediction")) ** 2).alias("sse"),
        F.avg(LABEL).alias("mean"),
        F.var_pop(LABEL).alias("vp"),
    )
    return stats.select(
        F.col("n").cast("long"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (F.lit(1.0) - F.col("sse") / (F.col("vp") * F.col("n"))).alias("r2"),
    )
