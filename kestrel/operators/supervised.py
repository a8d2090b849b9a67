"""Classifier and regressor pipelines, their metrics and table views of fitted models."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_indexed_classifier(train: DataFrame, classifier, max_categories: int = 4) -> PipelineModel:
    labels = StringIndexer(inputCol="label", outputCol="_label_idx", handleInvalid="keep",
                           stringOrderType="frequencyDesc").fit(train)
    feats = VectorIndexer(inputCol="vec", outputCol="_feat_idx", maxCategories=max_categories,
                          handleInvalid="keep").fit(train)
    staged = feats.transform(labels.transform(train))
    clf = classifier.setLabelCol("_label_idx").setFeaturesCol("_feat_idx").setPredictionCol("_pred_idx").fit(staged)
    decode = IndexToString(inputCol="_pred_idx", outputCol="_pred_label", labels=labels.labels)
    return PipelineModel(stages=[labels, feats, clf, decode])


def classify(model: PipelineModel, df: DataFrame, key: str) -> DataFrame:
    out = model.transform(df)
    return out.select(key, "label", F.col("_pred_label").cast("double").alias("predicted_label"))


def fit_indexed_regressor(train: DataFrame, regressor, max_categories: int = 4) -> PipelineModel:
    feats = VectorIndexer(inputCol="vec", outputCol="_feat_idx", maxCategories=max_categories,
                          handleInvalid="keep")
    reg = regressor.setLabelCol("label").setFeaturesCol("_feat_idx").setPredictionCol("prediction")
    return Pipeline(stages=[feats, reg]).fit(train)


def accuracy_table(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, n_correct, accuracy and error of predictions."""
    stats = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum((F.col(label) == F.col(prediction)).cast("long")).alias("n_correct"),
    )
    acc = F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double"))
    return stats.select(
        F.col("n_test").cast("long"), F.coalesce(F.col("n_correct"), F.lit(0)).cast("long").alias("n_correct"),
        acc.alias("accuracy"), (F.lit(1.0) - acc).alias("error"),
    )


def rmse_table(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col(label) - F.col(prediction)) ** 2)).alias("rmse"),
    )


def tree_nodes(spark: SparkSession, tree_model, path: str, model_name: str) -> DataFrame:
    """One row per node of a fitted tree or forest, read from the model's stored node table.

    Leaves have null children, feature, threshold and categories.  A continuous split
    sends rows with value <= threshold left; a categorical one sends the listed
    category indices left.
    """
    tree_model.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data")
    if "treeID" in data.columns:
        nodes = data.select(F.col("treeID").cast("int").alias("tree"), "nodeData.*")
    else:
        nodes = data.select(F.lit(0).alias("tree"), "*")
    leaf = F.col("leftChild") < 0
    continuous = F.col("split.numCategories") < 0
    return nodes.select(
        F.lit(model_name).alias("model"),
        "tree",
        F.col("id").cast("int").alias("node_id"),
        F.when(~leaf, F.col("leftChild")).cast("int").alias("left_child"),
        F.when(~leaf, F.col("rightChild")).cast("int").alias("right_child"),
        F.when(~leaf, F.col("split.featureIndex")).cast("int").alias("feature"),
        F.when(~leaf & continuous, F.element_at("split.leftCategoriesOrThreshold", 1)).alias("threshold"),
        F.when(~leaf & ~continuous, F.col("split.leftCategoriesOrThreshold")).alias("categories"),
        F.col("prediction").cast("double").alias("prediction"),
    )
