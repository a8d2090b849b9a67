"""Dataset splits: seeded random, consecutive folds and per-group hold-outs.

Random splits hash a row key with the seed instead of drawing per-partition random
numbers, so the same seed and input give the same split however the data is
partitioned, and re-computing a lost partition gives the same answer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordering import global_row_number

_SCALE = float(1 << 53)


def keyed_uniform(seed: int, key: Sequence[str]) -> Column:
    """A pseudo-random number in [0, 1) that depends only on the seed and the row key."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in key])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def random_split(
    df: DataFrame, weights: Sequence[float], seed: int, key: Sequence[str], names: Sequence[str], col: str = "split"
) -> DataFrame:
    """Label each row with one of ``names``; each goes to part i with probability w_i / sum(w)."""
    total = float(sum(weights))
    u = keyed_uniform(seed, key)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for b, n in zip(bounds, names):
        expr = F.when(u < F.lit(b), F.lit(n)) if expr is None else expr.when(u < F.lit(b), F.lit(n))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(col, expr)


def split_parts(df: DataFrame, weights: Sequence[float], seed: int, key: Sequence[str]) -> list[DataFrame]:
    """The parts of ``random_split`` as separate DataFrames."""
    names = [f"part{i}" for i in range(len(weights))]
    tagged = random_split(df, weights, seed, key, names, col="_part")
    return [tagged.where(F.col("_part") == n).drop("_part") for n in names]


def consecutive_folds(df: DataFrame, order: Sequence[str], k: int = 5, col: str = "fold") -> DataFrame:
    """Cut the rows, in the total order ``order``, into ``k`` consecutive blocks.

    Block sizes differ by at most one, the larger blocks first; folds are numbered 1..k.
    """
    numbered = global_row_number(df, order, "_rn")
    n = numbered.count()
    q, r = divmod(n, k)
    i = F.col("_rn") - 1
    big = F.lit(r * (q + 1))
    fold = F.when(i < big, F.floor(i / F.lit(q + 1)) + 1).otherwise(
        F.lit(r) + F.floor((i - big) / F.lit(max(q, 1))) + 1
    )
    return numbered.withColumn(col, fold.cast("int")).drop("_rn")


def sequence_within(df: DataFrame, group: Sequence[str], order: Sequence[str], col: str = "seq") -> DataFrame:
    """1-based position of each row within its group in the order ``order``.

    All rows are numbered in the order of group and ``order`` across range partitions, and
    each group's first number is taken off, so a group of any size is shared by many tasks.
    """
    numbered = global_row_number(df, [*group, *order], "_number")
    first = numbered.groupBy(*[F.col(g).alias(f"_{g}") for g in group]).agg(F.min("_number").alias("_start"))
    same = reduce(and_, (F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group))
    return numbered.join(first, same).withColumn(col, F.col("_number") - F.col("_start") + 1).select(*df.columns, col)


def holdout_by_sequence(
    df: DataFrame, group: Sequence[str], order: Sequence[str], start: int = 1, stop: int = 10, col: str = "split", max_test: int = 0
) -> DataFrame:
    """Rows numbered ``start..stop`` within their group are 'test', the rest 'train'.

    With ``max_test`` only the first so many of them, by group and ``order``, are 'test'.
    """
    seq = sequence_within(df, group, order, "seq")
    chosen = F.col("seq").between(start, stop)
    if max_test <= 0:
        return seq.withColumn(col, F.when(chosen, "test").otherwise("train"))
    places = global_row_number(seq.where(chosen), [*group, *order], "_place")
    label = F.when(F.col("_place") <= max_test, "test").otherwise("train")
    return places.withColumn(col, label).drop("_place").unionByName(seq.where(~chosen).withColumn(col, F.lit("train")))
