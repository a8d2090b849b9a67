"""Rating ingestion and dataset preparation: validated loads with a quarantine, the
current-rating table, seeded and ordered splits, and delimited text round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.dedup import current_ratings as latest_valid
from kestrel.operators.partitioning import spread
from kestrel.operators.splits import consecutive_folds, holdout_by_sequence, random_split
from kestrel.operators.upsert import LatestByKeyTable
from kestrel.sources.delimited import read_delimited, write_delimited
from kestrel.sources.tables import SCHEMAS, read_table, table_path
from kestrel.workspace import fingerprint, fresh_path, output_path, write_table

SPLIT_SEED = 42
CURRENT_SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_ts bigint, loaded_at timestamp"
EXPORT_SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_ts bigint"

# DuckDB: the current rating of each user for each movie.
CURRENT_RATINGS_CTE = """
cur AS (
  SELECT user_id, movie_id, rating, rated_ts, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_ts DESC, loaded_at DESC) AS rn
    FROM ratings WHERE rating BETWEEN 1 AND 5
  ) WHERE rn = 1
)
"""

RATINGS_LATEST_UPSERT_SQL = "WITH " + CURRENT_RATINGS_CTE + "SELECT * FROM cur"

RATINGS_DELIMITED_ROUNDTRIP_SQL = "WITH " + CURRENT_RATINGS_CTE + "SELECT user_id, movie_id, rating, rated_ts FROM cur"

RATINGS_KFOLD_SQL = "WITH " + CURRENT_RATINGS_CTE + """,
n AS (SELECT count(*) AS n FROM cur),
o AS (SELECT *, row_number() OVER (ORDER BY rated_ts, user_id, movie_id) - 1 AS i FROM cur)
SELECT user_id, movie_id, rating, rated_ts,
       (CASE WHEN i < (n % 5) * (n // 5 + 1) THEN i // (n // 5 + 1) + 1
             ELSE (n % 5) + (i - (n % 5) * (n // 5 + 1)) // greatest(n // 5, 1) + 1 END)::INTEGER AS fold
FROM o, n
"""

RATINGS_PER_USER_HOLDOUT_SQL = "WITH " + CURRENT_RATINGS_CTE + """
SELECT user_id, movie_id, rating, seq::INTEGER AS seq,
       CASE WHEN seq BETWEEN 1 AND 10 THEN 'test' ELSE 'train' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_ts, movie_id) AS seq FROM cur)
"""

RATINGS_SECOND_USER_HOLDOUT_SQL = "WITH " + CURRENT_RATINGS_CTE + """
SELECT user_id, movie_id, rating, seq::INTEGER AS seq,
       CASE WHEN seq BETWEEN 11 AND 20 THEN 'test' ELSE 'train' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_ts, movie_id) AS seq FROM cur)
"""

RATINGS_VALIDATE_LOAD_SQL = """
SELECT DISTINCT r.user_id, r.movie_id, r.rating, to_timestamp(r.rated_ts) AS rated_at, r.loaded_at
FROM ratings r
WHERE r.rating BETWEEN 1 AND 5
  AND r.user_id IN (SELECT user_id FROM users)
  AND r.movie_id IN (SELECT movie_id FROM movies)
"""


def _tag(base_dir: str, *params) -> str:
    return fingerprint(table_path(base_dir, "ratings"), *params)


def current_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid ratings, latest per (user_id, movie_id) by rated_ts then loaded_at."""
    return latest_valid(spread(read_table(spark, base_dir, "ratings")))


def ratings_validate_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate raw ratings, quarantine rejects with a reason, and store the valid rows.

    References are checked with left joins against the distinct user and movie ids;
    Spark broadcasts the id lists when their size statistics allow it and shuffles
    otherwise (adaptive execution splits a hot movie's partition).
    """
    ratings = spread(read_table(spark, base_dir, "ratings"))
    users = read_table(spark, base_dir, "users").select("user_id").distinct().withColumn("_user_ok", F.lit(True))
    movies = read_table(spark, base_dir, "movies").select("movie_id").distinct().withColumn("_movie_ok", F.lit(True))
    checked = ratings.join(users, "user_id", "left").join(movies, "movie_id", "left")
    reason = (
        F.when(F.col("rating").isNull(), "null rating")
        .when(~F.col("rating").between(1, 5), "rating out of range")
        .when(F.col("_user_ok").isNull(), "unknown user")
        .when(F.col("_movie_ok").isNull(), "unknown movie")
    )
    # Both outputs come from one scan and join, whose rows are written once.
    tag = _tag(base_dir, "validate")
    columns = ["user_id", "movie_id", "rating", "rated_ts", "loaded_at"]
    tagged = write_table(checked.select(*columns, reason.alias("reason")), output_path(spark, "ratings", f"checked-{tag}"))
    write_table(tagged.where(F.col("reason").isNotNull()), output_path(spark, "ratings", f"quarantine-{tag}"))
    valid = tagged.where(F.col("reason").isNull()).select(
        "user_id", "movie_id", "rating", F.timestamp_seconds("rated_ts").alias("rated_at"), "loaded_at"
    ).distinct()
    return write_table(valid, output_path(spark, "ratings", f"validated-{tag}"))


def current_table(spark: SparkSession, path: str) -> LatestByKeyTable:
    """The current-rating table stored at ``path`` (merge-on-read, keyed by user and movie)."""
    return LatestByKeyTable(spark, path, ["user_id", "movie_id"], ["rated_ts", "loaded_at"], CURRENT_SCHEMA)


def upsert_ratings(table: LatestByKeyTable, ratings: DataFrame) -> None:
    """Merge the valid rows of a ratings batch into the current-rating table."""
    valid = ratings.where(F.col("rating").isNotNull() & F.col("rating").between(1, 5))
    table.upsert(valid)


def ratings_latest_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the ratings table into a current-rating table and return that table.

    Merging is idempotent: rows that the table already holds change nothing, and rows
    added to the ratings since the last run are taken up.
    """
    table = current_table(spark, output_path(spark, "ratings", f"current-{_tag(base_dir)}"))
    upsert_ratings(table, read_table(spark, base_dir, "ratings"))
    return table.current()


def ratings_random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 80/20 train/test labels; each row's side depends only on its key and the seed."""
    cur = current_ratings(spark, base_dir)
    split = random_split(cur, [0.8, 0.2], SPLIT_SEED, ["user_id", "movie_id"], ["train", "test"])
    return split.select("user_id", "movie_id", "rating", "split")


def ratings_kfold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five consecutive folds of the current ratings ordered by rated_ts, user_id, movie_id."""
    cur = current_ratings(spark, base_dir).select("user_id", "movie_id", "rating", "rated_ts")
    folds = consecutive_folds(cur, ["rated_ts", "user_id", "movie_id"], k=5)
    return folds.select("user_id", "movie_id", "rating", "rated_ts", "fold")


def ratings_per_user_holdout(spark: SparkSession, base_dir: str, start: int = 1, stop: int = 10) -> DataFrame:
    """Each user's ratings numbered by rated_ts then movie_id; numbers start..stop are test."""
    cur = current_ratings(spark, base_dir)
    split = holdout_by_sequence(cur, ["user_id"], ["rated_ts", "movie_id"], start, stop)
    return split.select("user_id", "movie_id", "rating", F.col("seq").cast("int"), "split")


def ratings_second_user_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The second standard hold-out: each user's ratings numbered 11..20 are 'test'.

    Disjoint from the first hold-out (numbers 1..10) by construction.
    """
    return ratings_per_user_holdout(spark, base_dir, start=11, stop=20)


def ratings_delimited_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write current ratings as tab- and '::'-separated text and read both back strictly.

    Returns the rows read back from the tab layout; the '::' layout is read back too,
    so a malformed line in either fails the job.
    """
    cur = current_ratings(spark, base_dir).select("user_id", "movie_id", "rating", "rated_ts")
    tag = _tag(base_dir, "delimited")
    tab_path = fresh_path(spark, "ratings", f"tab-{tag}")
    colon_path = fresh_path(spark, "ratings", f"colons-{tag}")
    write_delimited(cur, tab_path, "\t")
    write_delimited(cur, colon_path, "::")
    colons = read_delimited(spark, colon_path, "::", EXPORT_SCHEMA)
    colons.write.format("noop").mode("overwrite").save()
    return read_delimited(spark, tab_path, "\t", EXPORT_SCHEMA)
