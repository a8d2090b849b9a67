"""Forecasts of non-negative counts for many places, from calendar and weather.

A place's usual level is its mean count in the training rows.  A random forest learns the
ratio of a count to that level from the other features, so all places teach one daily and
yearly rhythm.  Forecasts are a level times a mean of observed ratios: never negative, and
finite for places and categories that the training rows lack.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.partitioning import spread
from kestrel.workspace import output_path, write_table

FOREST = dict(numTrees=20, maxDepth=12, maxBins=64, minInstancesPerNode=5)
MISSING = -1.0  # stands for a feature that is null; real features are not negative


def _with_level(rows: DataFrame, levels: DataFrame, place: str) -> DataFrame:
    """``rows`` with the level of their place; the mean level serves for unknown places."""
    usual = levels.agg(F.avg("level")).first()[0] or 0.0
    return rows.join(levels, place, "left").withColumn("level", F.coalesce("level", F.lit(usual)))


def fit_demand(rows: DataFrame, place: str, count: str, features: Sequence[str], seed: int) -> tuple[PipelineModel, DataFrame]:
    """Fitted forest and stored levels (``place, level``) of ``rows``."""
    levels = write_table(rows.groupBy(place).agg(F.avg(count).alias("level")), output_path(rows.sparkSession, "demand-levels"))
    taught = _with_level(rows.fillna(MISSING, list(features)), levels, place).where("level > 0").withColumn("ratio", F.col(count) / F.col("level"))
    forest = RandomForestRegressor(featuresCol="_features", labelCol="ratio", predictionCol="_ratio", seed=seed, **FOREST)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="_features"), forest]).fit(spread(taught.select("ratio", *features)))
    return model, levels


def forecast_demand(model: PipelineModel, levels: DataFrame, rows: DataFrame, place: str, features: Sequence[str]) -> DataFrame:
    """``rows`` with their expected count as ``prediction``."""
    filled = rows.withColumns({f"_{name}": F.col(name) for name in features}).fillna(MISSING, list(features))
    forecast = model.transform(_with_level(filled, levels, place)).withColumn("prediction", F.col("level") * F.col("_ratio"))
    return forecast.select(*(F.col(f"_{name}").alias(name) if name in features else name for name in rows.columns), "prediction")
