"""Basket jobs: parse transactions, mine frequent itemsets and rules, suggest items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import distinct_items
from kestrel.operators import baskets as mining
from kestrel.sources.tables import read_table, table_path
from kestrel.workspace import fingerprint, output_path, write_table

MIN_SUPPORT = 0.2
MIN_CONFIDENCE = 0.8

# DuckDB statement of basket_items over a view named baskets.
BASKET_ITEMS_SQL = """
SELECT basket_id,
       list_filter(parts, lambda x, i: x <> '' AND list_position(parts, x) = i) AS items
FROM (SELECT basket_id, string_split(line, ' ') AS parts FROM baskets)
"""


def basket_items_of(baskets: DataFrame) -> DataFrame:
    """basket_id and its distinct items in order of first appearance."""
    return baskets.select("basket_id", distinct_items("line").alias("items"))


def basket_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse each raw basket line into its distinct item names."""
    return basket_items_of(read_table(spark, base_dir, "baskets"))


def _model(spark: SparkSession, base_dir: str):
    items = basket_items(spark, base_dir)
    return items, mining.fit_fpgrowth(items, "items", MIN_SUPPORT, MIN_CONFIDENCE)


def basket_frequent_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every itemset found in at least ceil(0.2 * N) baskets, with its count; stored as a table."""
    _, model = _model(spark, base_dir)
    tag = fingerprint(table_path(base_dir, "baskets"), MIN_SUPPORT)
    return write_table(mining.frequent_itemsets(model), output_path(spark, "baskets", f"itemsets-{tag}"))


def basket_association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-consequent rules with confidence >= 0.8, stored with a one-row count report."""
    _, model = _model(spark, base_dir)
    tag = fingerprint(table_path(base_dir, "baskets"), MIN_SUPPORT, MIN_CONFIDENCE)
    rules = write_table(mining.association_rules(model), output_path(spark, "baskets", f"rules-{tag}"))
    write_table(rules.agg(F.count(F.lit(1)).alias("n_rules")), output_path(spark, "baskets", f"rules-count-{tag}"))
    return rules


def basket_rule_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per basket, the sorted distinct consequents of rules that apply to it."""
    items, model = _model(spark, base_dir)
    return mining.rule_suggestions(model, items, "basket_id")
