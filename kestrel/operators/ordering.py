"""Global running counts and sums without funnelling rows through one task.

A window ordered over a whole table (``Window.orderBy`` with no partition) sends every
row to a single task.  ``running_totals`` cuts the table into value ranges of its
leading order column (cut points from ``approxQuantile``, a bounded list), sums inside
each range with its own window, and adds each range's predecessors' totals from a
table with one row per range; rows with equal leading values share a range, so the
result equals the single-window answer.  ``global_row_number`` uses Spark's range
partitioner on the whole order instead, so a heavily repeated leading value is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.workspace import fresh_path, write_table


def _range_count(spark) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))


def _range_id(value: Column, cuts: Sequence[float]) -> Column:
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    return F.size(F.filter(arr, lambda c: c < value.cast("double")))


def running_totals(
    df: DataFrame,
    order: Sequence[str],
    measures: dict[str, Column],
    descending: bool = False,
    n_ranges: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``measures`` in the order of ``order``.

    ``order`` must give a total order (include a unique key); its first column must
    be numeric and non-null.  With ``descending`` every order column is descending.
    """
    spark = df.sparkSession
    n_ranges = n_ranges or _range_count(spark)
    lead = order[0]
    key = F.col(lead).cast("double")
    if descending:
        key = -key
    staged = df.withColumn("_key", key)
    probs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = sorted(set(staged.approxQuantile("_key", probs, 1.0 / (4 * n_ranges)))) if probs else []
    staged = staged.withColumn("_range", _range_id(F.col("_key"), cuts))
    for name, expr in measures.items():
        staged = staged.withColumn(f"_m_{name}", expr)
    sort_cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    w = Window.partitionBy("_range").orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, 0)
    for name in measures:
        staged = staged.withColumn(f"_local_{name}", F.sum(f"_m_{name}").over(w))
    totals = staged.groupBy("_range").agg(*[F.sum(f"_m_{n}").alias(f"_tot_{n}") for n in measures])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *[F.coalesce(F.sum(f"_tot_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in measures]
    )
    # One row per value range: bounded by n_ranges, so broadcasting it is safe.
    joined = staged.join(F.broadcast(offsets), "_range")
    for name in measures:
        joined = joined.withColumn(name, F.col(f"_off_{name}") + F.col(f"_local_{name}"))
    drop = ["_key", "_range"] + [f"_{p}_{n}" for n in measures for p in ("m", "local", "off")]
    return joined.drop(*drop)


def global_row_number(df: DataFrame, order: Sequence[str], name: str = "row_number") -> DataFrame:
    """1-based position of each row in the total order ``order`` (include a unique key).

    Spark's range partitioner cuts the composite order into contiguous partitions (it
    samples the whole key, so even one leading value shared by a third of the rows is
    split by the later columns).  Rows are sorted inside their partition and tagged with
    the partition id and ``monotonically_increasing_id``; the tagged rows are written
    once so both stay fixed, and each row's number is its position in its partition
    plus the sizes of the earlier partitions (a table with one row per partition).
    """
    spark = df.sparkSession
    n = _range_count(spark)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    stored = write_table(tagged, fresh_path(spark, "ordering", "numbered"))
    sizes = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition, so broadcasting it is safe.
    out = stored.join(F.broadcast(offsets), "_pid")
    number = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return out.withColumn(name, number.cast("long")).drop("_pid", "_mid", "_first", "_offset")
