"""Headerless delimited text with a declared schema.

Reading splits each line on a literal separator (multi-character separators such as
``::`` work), and fails the job on the first line whose field count or field syntax
does not match the schema, instead of inferring types or filling nulls.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYNTAX = {
    "bigint": r"^-?[0-9]+$",
    "int": r"^-?[0-9]+$",
    "double": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$",
    "float": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$",
}


def _fields(ddl: str) -> list[tuple[str, str]]:
    return [tuple(f.strip().split()[:2]) for f in ddl.split(",")]


def write_delimited(df: DataFrame, path: str, sep: str) -> None:
    """Write every column, cast to text, as one separator-joined line per row (no header)."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_delimited(spark: SparkSession, path: str, sep: str, ddl: str) -> DataFrame:
    """Read headerless lines into the declared columns, failing fast on malformed lines."""
    fields = _fields(ddl)
    parts = F.split(F.col("value"), re.escape(sep), -1)
    checks = F.size(parts) == F.lit(len(fields))
    for i, (_, typ) in enumerate(fields):
        pattern = _SYNTAX.get(typ.lower())
        if pattern:
            checks = checks & F.coalesce(F.element_at(parts, i + 1).rlike(pattern), F.lit(False))
    bad = F.raise_error(F.concat(F.lit("malformed delimited line: "), F.col("value")))
    staged = spark.read.text(path).select(F.when(checks, parts).otherwise(bad).alias("_p"))
    return staged.select(*[F.element_at("_p", i + 1).cast(typ).alias(name) for i, (name, typ) in enumerate(fields)])


def write_labeled_vectors(df: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    """Write ``label,f1 f2 ...`` lines: the label, a comma, then space-separated values."""
    values = F.array_join(F.transform(F.col(features), lambda v: v.cast("string")), " ")
    df.select(F.concat(F.col(label).cast("string"), F.lit(","), values).alias("value")).write.mode(
        "errorifexists").text(path)


def read_labeled_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read ``label,f1 f2 ...`` lines as (label double, features array<double>).

    A line without the comma, or with a value that is not a number, fails the job.
    """
    number = _SYNTAX["double"]
    parts = F.split(F.col("value"), ",", 2)
    values = F.split(F.element_at(parts, 2), " ", -1)
    ok = (F.size(parts) == 2) & F.element_at(parts, 1).rlike(number) & F.forall(values, lambda v: v.rlike(number))
    bad = F.raise_error(F.concat(F.lit("malformed labelled vector line: "), F.col("value")))
    staged = spark.read.text(path).select(F.when(ok, F.col("value")).otherwise(bad).alias("value"))
    parts = F.split(F.col("value"), ",", 2)
    return staged.select(
        F.element_at(parts, 1).cast("double").alias("label"),
        F.transform(F.split(F.element_at(parts, 2), " ", -1), lambda v: v.cast("double")).alias("features"),
    )


def write_labeled_text(df: DataFrame, path: str, text: str) -> None:
    """Write one document per line (line breaks inside a document become spaces)."""
    df.select(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\r\n]+", " ").alias("value")).write.mode(
        "errorifexists").text(path)


def read_labeled_text(spark: SparkSession, path: str, label: float) -> DataFrame:
    """Read one document per line and attach the folder's class label: (text, label)."""
    return spark.read.text(path).select(F.col("value").alias("text"), F.lit(float(label)).alias("label"))
