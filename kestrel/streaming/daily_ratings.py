"""Daily rating totals of every movie, kept up to date from the rating stream.

Spark's state holds the rows seen so far and the total of every movie and day, so a row
that comes again in a later batch changes nothing and a late row still reaches its day.
Each micro-batch merges the totals that changed into a table, where the larger number of
ratings wins; a batch that is replayed after a stop therefore changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.dedup import valid_ratings
from kestrel.operators.upsert import LatestByKeyTable
from kestrel.sources.tables import stream_path, table_path
from kestrel.streaming.ratings_upsert import ratings_stream
from kestrel.workspace import fingerprint, output_path

TOTALS_SCHEMA = "movie_id bigint, day date, n_ratings bigint, stars bigint"
COMPACT_EVERY = 100

STREAM_MOVIE_DAILY_RATINGS_SQL = """
SELECT movie_id, (to_timestamp(rated_ts) AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 1 AND 5) GROUP BY ALL
"""


def daily_totals(ratings: DataFrame) -> DataFrame:
    """``movie_id, day, n_ratings, stars`` over the distinct valid rows; days are UTC dates of ``rated_ts``."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("rated_ts") / 86_400).cast("int"))
    rows = valid_ratings(ratings).dropDuplicates()
    return rows.groupBy("movie_id", day.alias("day")).agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("stars"))


def run_daily_ratings(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                      file_glob: str = "ratings*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every rating file available now, then stop; a later call resumes from the checkpoint.

    Returns ``movie_id, day, n_ratings, mean_rating`` as of the last batch.
    """
    table = LatestByKeyTable(spark, table_dir, ["movie_id", "day"], ["n_ratings"], TOTALS_SCHEMA)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        table.upsert(batch)
        if (epoch_id + 1) % COMPACT_EVERY == 0:
            table.compact()

    totals = daily_totals(ratings_stream(spark, source_dir, file_glob, max_files_per_trigger))
    query = totals.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return table.current().select("movie_id", "day", "n_ratings", (F.col("stars") / F.col("n_ratings")).alias("mean_rating"))


def stream_movie_daily_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and mean of each movie's ratings per day, from the ratings read as a stream."""
    tag = fingerprint(table_path(base_dir, "ratings"), "daily")
    return run_daily_ratings(
        spark, stream_path(base_dir, "ratings"), output_path(spark, "ratings", f"daily-{tag}"),
        output_path(spark, "checkpoints", f"daily-ratings-{tag}"), file_glob="*.parquet",
    )
