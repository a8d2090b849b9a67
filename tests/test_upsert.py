"""Current-rating table: idempotent, order-independent merges and a restartable stream."""

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from conftest import data_dir
from kestrel.operators.dedup import current_ratings
from kestrel.plans.ratings import current_table, ratings_latest_upsert, upsert_ratings
from kestrel.sources.tables import read_table
from kestrel.streaming.ratings_upsert import run_ratings_upsert, stream_ratings_upsert

T0 = datetime(2021, 1, 1)


def _ratings(spark):
    # Made-up ratings: a re-rate, a late arrival, an exact repeat and invalid values.
    rows = [
        (1, 10, 3, 100, T0), (1, 10, 5, 200, T0 + timedelta(days=1)),
        (2, 10, 4, 300, T0 + timedelta(days=40)), (2, 10, 2, 250, T0 + timedelta(days=2)),
        (3, 11, 1, 50, T0), (3, 11, 1, 50, T0), (3, 12, None, 60, T0), (4, 12, 6, 70, T0),
        (4, 13, 0, 80, T0), (5, 13, 5, 90, T0), (5, 13, 4, 90, T0 + timedelta(hours=1)),
    ]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_ts long, loaded_at timestamp")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_any_split_and_order_and_replay(spark):
    batch = _ratings(spark)
    expected = _rows(current_ratings(batch))
    assert ((1, 10, 5, 200, T0 + timedelta(days=1)) in expected) and ((5, 13, 4, 90, T0 + timedelta(hours=1)) in expected)
    table = current_table(spark, tempfile.mkdtemp(prefix="kestrel-upsert-"))
    parts = batch.randomSplit([0.5, 0.5], seed=3)
    upsert_ratings(table, parts[1])
    upsert_ratings(table, parts[0])
    upsert_ratings(table, parts[0])
    assert _rows(table.current()) == expected
    upsert_ratings(table, batch)
    assert _rows(table.current()) == expected


def test_stream_resumes_without_loss_or_duplication(spark):
    ratings = read_table(spark, data_dir(), "ratings")
    src = tempfile.mkdtemp(prefix="kestrel-stream-src-")
    work = tempfile.mkdtemp(prefix="kestrel-stream-")
    cuts = ratings.select(F.percentile_approx("loaded_at", [0.33, 0.66]).alias("q")).first().q
    pieces = [
        ratings.where(F.col("loaded_at") <= cuts[0]),
        ratings.where((F.col("loaded_at") > cuts[0]) & (F.col("loaded_at") <= cuts[1])),
        ratings.where(F.col("loaded_at") > cuts[1]),
    ]
    table_dir, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(os.path.join(src, f"ratings-{i}"))
        # Each call stops once the files present have been consumed, like a stopped job.
        run_ratings_upsert(spark, src + "/*", table_dir, ckpt, file_glob="*.parquet", max_files_per_trigger=1,
                           compact_every=2)
    table = current_table(spark, table_dir)
    assert _rows(table.current()) == _rows(current_ratings(ratings))
    run_ratings_upsert(spark, src + "/*", table_dir, ckpt, file_glob="*.parquet")
    assert _rows(table.current()) == _rows(current_ratings(ratings))


def test_uncommitted_write_is_ignored_and_replayed(spark):
    batch = _ratings(spark)
    root = tempfile.mkdtemp(prefix="kestrel-upsert-crash-")
    # A made-up leftover of a write that died before committing.
    os.makedirs(os.path.join(root, "batch=dead", "_temporary"))
    table = current_table(spark, root)
    upsert_ratings(table, batch)
    assert _rows(table.current()) == _rows(current_ratings(batch))


def test_fresh_checkpoint_adds_to_an_existing_table(spark):
    ratings = read_table(spark, data_dir(), "ratings")
    older, newer = ratings.randomSplit([0.5, 0.5], seed=3)
    work = tempfile.mkdtemp(prefix="kestrel-stream-two-")
    for k, part in enumerate((older, newer)):
        part.write.parquet(f"{work}/source{k}")
        run_ratings_upsert(spark, f"{work}/source{k}", f"{work}/table", f"{work}/checkpoint{k}", file_glob="*.parquet")
    assert _rows(current_table(spark, f"{work}/table").current()) == _rows(current_ratings(ratings))


def test_jobs_take_up_appended_rows_and_read_folders(spark):
    ratings = read_table(spark, data_dir(), "ratings")
    first, second = ratings.randomSplit([0.5, 0.5], seed=4)
    base = tempfile.mkdtemp(prefix="kestrel-append-")
    for part in (first, second):
        part.repartition(3).write.mode("append").parquet(f"{base}/ratings.parquet")
        expected = _rows(current_ratings(spark.read.parquet(f"{base}/ratings.parquet")))
        assert _rows(ratings_latest_upsert(spark, base)) == expected
        assert _rows(stream_ratings_upsert(spark, base)) == expected


def test_compaction_keeps_the_table_and_later_batches(spark):
    batch = _ratings(spark)
    parts = batch.randomSplit([0.4, 0.3, 0.3], seed=5)
    table = current_table(spark, tempfile.mkdtemp(prefix="kestrel-compact-"))
    upsert_ratings(table, parts[0])
    upsert_ratings(table, parts[1])
    assert table.compact() is not None
    assert _rows(table.current()) == _rows(current_ratings(parts[0].unionByName(parts[1])))
    upsert_ratings(table, parts[2])
    assert _rows(table.current()) == _rows(current_ratings(batch))
    table.compact()
    assert _rows(table.current()) == _rows(current_ratings(batch))
