"""Keep the current-rating table up to date from a stream of ratings.

Each micro-batch is merged into a ``LatestByKeyTable`` inside ``foreachBatch``.  The
checkpoint records which files each epoch read; after a restart Spark replays an
unfinished epoch, and merging rows again changes nothing.  Late rows (old rated_ts,
recent loaded_at) are merged like any other: the larger rated_ts still wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.plans.ratings import current_table, upsert_ratings
from kestrel.sources.tables import SCHEMAS, stream_path, table_path
from kestrel.workspace import fingerprint, output_path


def ratings_stream(spark: SparkSession, source_dir: str, file_glob: str = "ratings*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Ratings files in ``source_dir`` read as a stream, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS["ratings"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_ratings_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                       file_glob: str = "ratings*.parquet", max_files_per_trigger: int | None = None,
                       compact_every: int | None = None):
    """Consume every rating file available now into the table, then stop.

    Calling it again later (after more files arrived, or after a crash) resumes from
    the checkpoint: files already consumed are not read again.  With ``compact_every``
    the table is compacted after every that many micro-batches, so reads of a
    long-running table stay bounded.
    """
    table = current_table(spark, table_dir)
    stream = ratings_stream(spark, source_dir, file_glob, max_files_per_trigger)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        upsert_ratings(table, batch)
        if compact_every and (epoch_id + 1) % compact_every == 0:
            table.compact()

    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return table


def stream_ratings_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the ratings table into the current-rating table and return the final table."""
    tag = fingerprint(table_path(base_dir, "ratings"), "stream")
    table = run_ratings_upsert(
        spark, stream_path(base_dir, "ratings"), output_path(spark, "ratings", f"stream-current-{tag}"),
        output_path(spark, "checkpoints", f"ratings-upsert-{tag}"), file_glob="*.parquet",
        compact_every=100,
    )
    return table.current()
