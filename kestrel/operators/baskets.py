"""Market-basket mining: frequent itemsets, association rules and suggestions.

Mining uses Spark's parallel FP-growth.  Only the frequent single items and the rule
list reach the driver; both are bounded by the support threshold, not by the number
of baskets (an itemset needs at least ``minSupport * N`` baskets).
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_fpgrowth(
    baskets: DataFrame, items_col: str = "items", min_support: float = 0.2, min_confidence: float = 0.8,
    num_partitions: int | None = None,
) -> FPGrowthModel:
    """Fit FP-growth; baskets must hold distinct items (see ``basket_items``)."""
    fp = FPGrowth(itemsCol=items_col, minSupport=min_support, minConfidence=min_confidence)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    return fp.fit(baskets.select(items_col))


def frequent_itemsets(model: FPGrowthModel) -> DataFrame:
    """Itemsets (sorted by code point) with the number of baskets containing them."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def association_rules(model: FPGrowthModel) -> DataFrame:
    """Single-consequent rules reaching the model's confidence."""
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.element_at("consequent", 1).alias("consequent"),
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
        F.col("support").cast("double"),
    )


def rule_suggestions(model: FPGrowthModel, baskets: DataFrame, key: str, items_col: str = "items") -> DataFrame:
    """Distinct consequents of rules whose antecedent lies in the basket, sorted by code point."""
    scored = model.setPredictionCol("_suggest").transform(baskets.select(key, items_col))
    return scored.select(key, F.array_sort("_suggest").alias("suggestions"))
