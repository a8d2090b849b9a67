"""Named Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the input tables; reads never infer types.
SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating int, rated_ts bigint, loaded_at timestamp",
    "clip_ratings": "user_id bigint, clip_id bigint, rating int, rated_ts bigint, loaded_at timestamp",
    "movies": "movie_id bigint, title string, release_date string, video_release_date string, "
    "url string, genre_flags array<int>",
    "users": "user_id bigint, age int, gender string, occupation string, zip string",
    "genres": "name string, position int",
    "bike_hours": "station_id bigint, instant bigint, dteday date, season int, yr int, mnth int, "
    "hr int, holiday int, weekday int, workingday int, weathersit int, temp double, "
    "atemp double, hum double, windspeed double, casual int, registered int, cnt int",
    "emails": "msg_id bigint, received_at timestamp, sender string, subject string, body string, "
    "label int",
    "baskets": "basket_id bigint, placed_at timestamp, line string",
    "samples": "sample_id bigint, line string",
    "district_stats": "district_id bigint, population int, income double, illiteracy double, "
    "life_exp double, murder double, hs_grad double, frost int, area int",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """Path pattern of a table for a file stream, which takes no path of a single file.

    The pattern names exactly the table, be it one file or a folder of part files.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
