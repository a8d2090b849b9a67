"""Partition sizing before heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition only when ``df`` has fewer partitions than the cluster's parallelism.

    A table stored as a single row group is read by one task; heavy per-row work
    (tokenising, hashing, model fitting) on it would then run serially.  Large inputs
    already arrive in many splits and are returned unchanged, so no shuffle is added
    at scale.

    It is meant for tables as they are read.  After a join or a grouping, counting the
    partitions would run that step once more than needed.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input's partitioning.
        return df
    if current < target:
        return df.repartition(target)
    return df
