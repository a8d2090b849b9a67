"""Collapsing repeated rows and keeping the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is largest by ``order`` (compared left to right).

    Implemented as ``max(struct(order..., rest...))`` per key, which Spark aggregates
    partially on the map side before the shuffle, so re-sent rows are collapsed early
    and no key's rows are ever gathered into one list.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in df.columns if c not in keys])


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings whose value is present and within 1..5."""
    return ratings.where(F.col("rating").isNotNull() & F.col("rating").between(1, 5))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """The current rating of each user for each movie.

    Only valid ratings (1..5) count.  Per (user_id, movie_id) the row with the largest
    rated_ts wins, then the largest loaded_at; rows still tied are identical.
    """
    cols = ["user_id", "movie_id", "rating", "rated_ts", "loaded_at"]
    latest = latest_per_key(valid_ratings(ratings).select(*cols), ["user_id", "movie_id"], ["rated_ts", "loaded_at"])
    return latest.select(*cols)


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse rows that repeat a key whose rows are known to be full copies."""
    return df.dropDuplicates(list(keys))
