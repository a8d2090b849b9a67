"""Daily totals from the stream: any batches, repeats across batches, late rows and restarts."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

from kestrel.sources.tables import SCHEMAS
from kestrel.streaming.daily_ratings import run_daily_ratings


def _rows(rng):
    rows = []
    for k in range(300):
        rated = rng.randrange(-200_000, 600_000)
        rows.append((rng.randrange(20), rng.randrange(4), rng.choice([None, 0, 1, 2, 5, 6]), rated, datetime(2020, 1, 1) + timedelta(seconds=k)))
    return rows + rng.sample(rows, 60)


def _totals(rows):
    stars = defaultdict(list)
    for _, movie, rating, rated, _ in set(rows):
        if rating and rating <= 5:
            stars[movie, datetime.fromtimestamp(rated, timezone.utc).date()].append(rating)
    return {key: (len(of), sum(of) / len(of)) for key, of in stars.items()}


def test_batches_and_restarts_change_nothing(spark, tmp_path):
    rows = _rows(random.Random(4))
    for files, at_once in ((1, None), (6, 1), (5, 3)):
        source, table, checkpoint = (str(tmp_path / f"{name}-{files}") for name in ("source", "table", "checkpoint"))
        size = -(-len(rows) // files)
        for k in range(files):
            part = spark.createDataFrame(rows[k * size : (k + 1) * size], SCHEMAS["ratings"])
            part.coalesce(1).write.mode("append").parquet(source)
            if k == files // 2:  # stop here, then go on from the checkpoint
                found = run_daily_ratings(spark, source, table, checkpoint, "*.parquet", at_once)
                assert {(r.movie_id, r.day): (r.n_ratings, r.mean_rating) for r in found.collect()} == _totals(rows[: (k + 1) * size])
        found = run_daily_ratings(spark, source, table, checkpoint, "*.parquet", at_once)
        assert {(r.movie_id, r.day): (r.n_ratings, r.mean_rating) for r in found.collect()} == _totals(rows)
        assert any(day < date(1970, 1, 1) for _, day in _totals(rows))
