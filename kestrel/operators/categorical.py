"""Categorical encodings: value dictionaries, indexers, one-hot blocks and formulas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import IndexToString, OneHotEncoder, RFormula, StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.vectors import to_array


def category_dictionary(df: DataFrame, columns: Sequence[str], value_type: str = "int") -> DataFrame:
    """Dense 0-based codes for each distinct value of each column, in ascending value order.

    One scan unpivots all columns; the distinct (column, value) pairs are reduced on the
    map side, so only the small dictionary is ranked.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.column", "kv.value")
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy("value")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def one_hot_blocks(df: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column by its indicator array: 1.0 at the value's code, no level dropped.

    ``dictionary`` (column, value, code) is joined once per column, so it may be of any
    size.  Rows with a value that it lacks, null included, are left out.
    """
    sizes = {r["column"]: r["count"] for r in dictionary.groupBy("column").count().collect()}

    def zeros(n: Column) -> Column:
        return F.array_repeat(F.lit(0.0), n)

    for c in columns:
        codes = dictionary.where(F.col("column") == c).select(F.col("value").alias(c), "code")
        after = F.lit(sizes.get(c, 1) - 1) - F.col("code")
        df = df.join(codes, c).withColumn(c, F.concat(zeros(F.col("code")), F.array(F.lit(1.0)), zeros(after))).drop("code")
    return df


def fit_string_indexer(df: DataFrame, input_col: str, output_col: str, order: str = "frequencyDesc"):
    """Index string labels by descending frequency, ties by ascending code point."""
    return StringIndexer(inputCol=input_col, outputCol=output_col, stringOrderType=order).fit(df)


def index_to_string(df: DataFrame, input_col: str, output_col: str, labels: Sequence[str]) -> DataFrame:
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=list(labels)).transform(df)


def one_hot_drop_last(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Indicator vector of width c-1; the last category is all zeros."""
    model = OneHotEncoder(inputCols=[input_col], outputCols=["_ohe"], dropLast=True).fit(df)
    return model.transform(df).withColumn(output_col, to_array("_ohe")).drop("_ohe")


def r_formula(df: DataFrame, formula: str) -> DataFrame:
    """Label and features from an R-style formula; strings become dropped-last one-hot blocks."""
    model = RFormula(formula=formula, featuresCol="_features", labelCol="label",
                     stringIndexerOrderType="frequencyDesc").fit(df)
    return model.transform(df).withColumn("features", to_array("_features")).drop("_features")
