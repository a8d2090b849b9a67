"""LIBSVM text lines (``label idx:value ...``) as labelled dense feature arrays.

Parsing is a projection of built-in expressions, so it runs inside generated code on
every partition and lines are never shipped to Python.  Malformed lines are kept
apart with their key so they can be quarantined instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A finite decimal number, optionally signed, with an optional exponent.
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def parse_libsvm(df: DataFrame, width: int, line: str = "line") -> DataFrame:
    """Add ``label``, ``features`` (``width`` doubles) and ``well_formed`` to each row.

    Trailing whitespace is ignored and tokens are separated by single spaces.  The first
    token is the label; each later token must be ``i:v`` with integer i in 1..width,
    indices strictly ascending and v a finite number.  Position i-1 of ``features``
    holds v, all other positions 0.  ``label`` and ``features`` are null on malformed lines.

    Every token is checked by itself, so a line may have any number of them; the index
    rules use array functions (sort, distinct, min, max).
    """
    text = F.regexp_replace(F.col(line), r"\s+$", "")
    staged = df.select("*", text.alias("_text"))
    staged = staged.select(
        "*",
        F.split(F.col("_text"), " ", -1).alias("_toks"),
    )
    rest = F.slice(F.col("_toks"), 2, F.greatest(F.size("_toks") - 1, F.lit(0)))
    staged = staged.select(
        "*",
        F.element_at("_toks", 1).try_cast("double").alias("_label"),
        F.transform(rest, lambda t: F.substring_index(t, ":", 1).try_cast("int")).alias("_idx"),
        F.transform(rest, lambda t: F.substring_index(t, ":", -1).try_cast("double")).alias("_vals"),
    )
    idx, vals = F.col("_idx"), F.col("_vals")
    indices_ok = (F.size(idx) == 0) | (
        F.forall(idx, lambda i: i.isNotNull())
        & (F.array_min(idx) >= 1) & (F.array_max(idx) <= width)
        & (F.size(F.array_distinct(idx)) == F.size(idx)) & (F.array_sort(idx) == idx)
    )
    values_ok = F.forall(vals, _finite)
    shape = F.element_at("_toks", 1).rlike(f"^{NUMBER}$") & F.forall(rest, lambda t: t.rlike(f"^[0-9]+:{NUMBER}$"))
    ok = F.coalesce(shape, F.lit(False)) & _finite(F.col("_label")) & F.coalesce(indices_ok & values_ok, F.lit(False))
    staged = staged.select("*", ok.alias("well_formed"))
    lookup = F.when(F.col("well_formed"), F.map_from_arrays(idx, vals))
    staged = staged.select("*", lookup.alias("_map"))
    dense = F.array(*[F.coalesce(F.element_at("_map", F.lit(p)), F.lit(0.0)) for p in range(1, width + 1)])
    return staged.select(
        *df.columns,
        F.when(F.col("well_formed"), F.col("_label")).alias("label"),
        F.when(F.col("well_formed"), dense).alias("features"),
        "well_formed",
    )


def format_libsvm(label: Column, features: Column) -> Column:
    """LIBSVM line of a label and a dense array: non-zero positions as 1-based ``i:v``."""
    pairs = F.filter(
        F.transform(features, lambda v, j: F.when(v != 0.0, F.concat((j + 1).cast("string"), F.lit(":"), v.cast("string")))),
        lambda s: s.isNotNull(),
    )
    return F.concat_ws(" ", label.cast("string"), F.array_join(pairs, " "))
