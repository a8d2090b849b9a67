"""Hourly bike-rental feature jobs and the gradient-descent demand model.

Repeated rows (equal station_id and instant are full copies) count once in every job.
"""

from __future__ import annotations

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.numeric import binarize, bucketize, interaction, polynomial_expand
from kestrel.functions.vectors import cosine_transform, dot, lit_array, to_array, to_vector
from kestrel.operators.categorical import category_dictionary, one_hot_blocks
from kestrel.operators.dedup import distinct_by_key
from kestrel.operators.demand import fit_demand, forecast_demand
from kestrel.operators.regression import gradient_descent_least_squares
from kestrel.sources.tables import read_table, table_path
from kestrel.workspace import fingerprint, fresh_path, output_path, write_table

KEY = ["station_id", "instant"]
CATEGORICAL = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]
MEASURES = ["temp", "atemp", "hum", "windspeed"]
TEMP_SPLITS = [float("-inf"), 0.25, 0.5, 0.75, float("inf")]

FORECAST_FEATURES = ["season", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit", *MEASURES]
SEED = 42
HOURS = 24
SLOW_COMPONENTS = 6  # cosine components that a smoothed daily curve keeps

# DuckDB: both cosine transforms written out as sums.
BIKE_SMOOTHED_PROFILE_SQL = """
WITH m AS (
  SELECT station_id, workingday, hr, avg(cnt) AS mean_cnt FROM (SELECT DISTINCT station_id, instant, workingday, hr, cnt FROM bike_hours) GROUP BY ALL
), w AS (SELECT * FROM m QUALIFY count(*) OVER (PARTITION BY station_id, workingday) = 24),
x AS (
  SELECT station_id, workingday, k, CASE k WHEN 0 THEN 1 ELSE 2 END / 24.0 * sum(mean_cnt * cos(pi() * (hr + 0.5) * k / 24)) AS x
  FROM w, range(6) t(k) GROUP BY station_id, workingday, k
)
SELECT w.station_id, w.workingday, w.hr, w.mean_cnt, sum(x * cos(pi() * (w.hr + 0.5) * k / 24)) AS smoothed
FROM w JOIN x USING (station_id, workingday) GROUP BY ALL
"""

BIKE_CATEGORY_DICTIONARY_SQL = """
WITH b AS (SELECT DISTINCT * FROM bike_hours),
s AS (
  SELECT 'season' AS "column", season AS value FROM b UNION SELECT 'yr', yr FROM b
  UNION SELECT 'mnth', mnth FROM b UNION SELECT 'hr', hr FROM b
  UNION SELECT 'holiday', holiday FROM b UNION SELECT 'weekday', weekday FROM b
  UNION SELECT 'workingday', workingday FROM b UNION SELECT 'weathersit', weathersit FROM b
)
SELECT "column", CAST(value AS INTEGER) AS value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code
FROM s WHERE value IS NOT NULL
"""

BIKE_DESIGN_MATRIX_SQL = """
WITH d AS (""" + BIKE_CATEGORY_DICTIONARY_SQL + """),
c AS (SELECT DISTINCT * FROM bike_hours
      WHERE season IS NOT NULL AND yr IS NOT NULL AND mnth IS NOT NULL AND hr IS NOT NULL AND holiday IS NOT NULL
        AND weekday IS NOT NULL AND workingday IS NOT NULL AND weathersit IS NOT NULL AND temp IS NOT NULL
        AND atemp IS NOT NULL AND hum IS NOT NULL AND windspeed IS NOT NULL AND casual IS NOT NULL
        AND registered IS NOT NULL)
SELECT station_id, instant, (casual + registered)::DOUBLE AS label,
       list_concat(list_transform((SELECT list(value ORDER BY code) FROM d WHERE "column" = 'season'), lambda v: CASE WHEN v = season THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END),
         list_transform((SELECT list(value ORDER BY code) FROM d WHERE "column" = 'yr'), lambda v: CASE WHEN v = yr THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END),
         list_transform((SELECT list(value ORDER BY code) FROM d WHERE "column" = 'mnth'), lambda v: CASE WHEN v = mnth THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END),
         list_transform((SELECT list(value ORDER BY code) FROM d WHERE "column" = 'hr'), lambda v: CASE WHEN v = hr THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END),
         list_transform((SELECT list(value ORDER BY code) FROM d WHERE "column" = 'holiday'), lambda v: CASE WHEN v = holiday THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END),
         list_transform((SELECT list(value ORDER BY code) FROM d WHERE "column" = 'weekday'), lambda v: CASE WHEN v = weekday THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END),
         list_transform((SELECT list(value ORDER BY code) FROM d WHERE "column" = 'workingday'), lambda v: CASE WHEN v = workingday THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END),
         list_transform((SELECT list(value ORDER BY code) FROM d WHERE "column" = 'weathersit'), lambda v: CASE WHEN v = weathersit THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END),
         [temp, atemp, hum, windspeed]::DOUBLE[]) AS features
FROM c
"""

BIKE_EVENT_DAYS_SQL = """
WITH h AS (SELECT DISTINCT station_id, instant, dteday, yr, season, workingday, hr, cnt FROM bike_hours),
u AS (SELECT *, avg(cnt) OVER (PARTITION BY station_id, yr, season, workingday, hr) AS usual FROM h)
SELECT dteday, count(*) AS n_hours, sum(cnt)::BIGINT AS rentals, sum(usual) AS expected, sum(cnt) / nullif(sum(usual), 0) AS ratio
FROM u GROUP BY dteday
"""

BIKE_TEMP_BINARIZE_SQL = """
SELECT DISTINCT station_id, instant, temp,
       CASE WHEN NOT isnan(temp) AND temp > 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE AS warm
FROM bike_hours
"""

BIKE_TEMP_BUCKETIZE_SQL = """
SELECT DISTINCT station_id, instant, temp,
       (CASE WHEN temp < 0.25 THEN 0 WHEN temp < 0.5 THEN 1 WHEN temp < 0.75 THEN 2 ELSE 3 END)::DOUBLE AS bucket
FROM bike_hours
"""

BIKE_WEATHER_INTERACTION_SQL = """
SELECT DISTINCT station_id, instant,
       CASE WHEN hum IS NULL THEN NULL ELSE
         [workingday * temp * hum, workingday * temp * windspeed,
          workingday * atemp * hum, workingday * atemp * windspeed]::DOUBLE[] END AS interaction
FROM bike_hours
"""

BIKE_POLYNOMIAL_EXPAND_SQL = """
SELECT DISTINCT station_id, instant,
       CASE WHEN hum IS NULL THEN NULL ELSE
         [temp, temp * temp, temp * temp * temp, hum, temp * hum, temp * temp * hum,
          hum * hum, temp * hum * hum, hum * hum * hum]::DOUBLE[] END AS poly
FROM bike_hours
"""


def bike_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """bike_hours with repeated rows collapsed."""
    return distinct_by_key(read_table(spark, base_dir, "bike_hours"), KEY)


def bike_category_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense 0-based codes for each distinct value of the eight categorical columns."""
    return category_dictionary(read_table(spark, base_dir, "bike_hours"), CATEGORICAL)


def bike_design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled feature rows: one-hot blocks of the eight categories, then four measures.

    Codes come from every row, so a value seen only on a row with a missing measure still
    has its place.
    """
    tag = fingerprint(table_path(base_dir, "bike_hours"), "categories")
    codes = write_table(bike_category_dictionary(spark, base_dir), output_path(spark, "bikes", f"categories-{tag}"))
    rows = bike_rows(spark, base_dir).dropna(subset=CATEGORICAL + MEASURES + ["casual", "registered"])
    measures = F.array(*(F.col(m).cast("double") for m in MEASURES))
    return one_hot_blocks(rows, codes, CATEGORICAL).select(
        *KEY,
        (F.col("casual") + F.col("registered")).cast("double").alias("label"),
        F.concat(*CATEGORICAL, measures).alias("features"),
    )


def bike_demand_gradient_descent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten full-batch gradient steps of least squares, predictions for every design row."""
    tag = fingerprint(table_path(base_dir, "bike_hours"), "design")
    design = write_table(bike_design_matrix(spark, base_dir), output_path(spark, "bikes", f"design-{tag}"))
    weights = gradient_descent_least_squares(design, "features", "label", iterations=10, step=0.1)
    weight_rows = [(i, float(w)) for i, w in enumerate(weights)]
    write_table(spark.createDataFrame(weight_rows, "position int, weight double"),
                output_path(spark, "bikes", f"gd-weights-{tag}"))
    if not weights:
        return design.select(*KEY, "label", F.lit(None).cast("double").alias("prediction"))
    return design.select(*KEY, "label", dot(F.col("features"), lit_array(weights)).alias("prediction"))


def bike_temp_binarize(spark: SparkSession, base_dir: str) -> DataFrame:
    """warm = 1.0 when temp > 0.5, else 0.0."""
    return bike_rows(spark, base_dir).select(*KEY, "temp", binarize(F.col("temp"), 0.5).alias("warm"))


def bike_temp_bucketize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature interval index for splits -inf, 0.25, 0.5, 0.75, +inf."""
    return bike_rows(spark, base_dir).select(*KEY, "temp", bucketize(F.col("temp"), TEMP_SPLITS).alias("bucket"))


def bike_hour_quantile_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn three near equal-frequency buckets of hr and bucket every row; cut points are stored."""
    rows = bike_rows(spark, base_dir).select(*KEY, "hr", F.col("hr").cast("double").alias("_hr"))
    model = QuantileDiscretizer(numBuckets=3, inputCol="_hr", outputCol="bucket", relativeError=0.001).fit(rows)
    splits = [float(s) for s in model.getSplits()]
    tag = fingerprint(table_path(base_dir, "bike_hours"), "hr-quantiles")
    write_table(spark.createDataFrame([(i, s) for i, s in enumerate(splits)], "position int, split double"),
                output_path(spark, "bikes", f"hr-splits-{tag}"))
    return model.transform(rows).select(*KEY, "hr", "bucket")


def bike_weather_interaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products of workingday with (temp, atemp) and (hum, windspeed), last varying fastest."""
    rows = bike_rows(spark, base_dir)
    vec = interaction([F.col("workingday")], [F.col("temp"), F.col("atemp")], [F.col("hum"), F.col("windspeed")])
    return rows.select(*KEY, vec.alias("interaction"))


def bike_polynomial_expand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Degree-three monomials of temp and hum."""
    rows = bike_rows(spark, base_dir)
    return rows.select(*KEY, polynomial_expand([F.col("temp"), F.col("hum")], 3).alias("poly"))


def bike_event_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rentals of each day against the usual counts of its hours, over all stations.

    The usual count is the mean of the same station, year, season, kind of day and hour.
    """
    hours = read_table(spark, base_dir, "bike_hours").dropDuplicates(["station_id", "instant"])
    like = ["station_id", "yr", "season", "workingday", "hr"]
    usual = hours.groupBy(*like).agg(F.avg("cnt").alias("usual"))
    days = hours.join(usual, like).groupBy("dteday").agg(
        F.count("*").alias("n_hours"), F.sum("cnt").cast("long").alias("rentals"), F.sum("usual").alias("expected")
    )
    return days.withColumn("ratio", F.expr("rentals / nullif(expected, 0)"))


def smoothed_profiles(hours: DataFrame, keep: int = SLOW_COMPONENTS) -> DataFrame:
    """Mean rentals per hour of each station's working and other days, and their smooth curve.

    The curve keeps the ``keep`` slowest cosine components.  Days of a kind that lack an
    hour altogether are left out.
    """
    group = ["station_id", "workingday"]
    means = distinct_by_key(hours, KEY).groupBy(*group, "hr").agg(F.avg("cnt").alias("mean_cnt"))
    curves = means.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("hr", "mean_cnt"))).alias("curve")).where(F.size("curve") == HOURS)
    fast = cosine_transform(curves.withColumn("means", to_vector("curve.mean_cnt")), "means", "waves")
    slow = F.transform(to_array("waves"), lambda x, k: F.when(k < keep, x).otherwise(0.0))
    smooth = cosine_transform(fast.withColumn("slow", to_vector(slow)), "slow", "smooth", inverse=True)
    rows = smooth.select(*group, F.inline(F.arrays_zip("curve", to_array("smooth").alias("smoothed"))))
    return rows.select(*group, "curve.hr", "curve.mean_cnt", "smoothed")


def bike_smoothed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rental curve of every station, with and without its fast swings."""
    return smoothed_profiles(read_table(spark, base_dir, "bike_hours"))


def second_year_forecast(spark: SparkSession, hours: DataFrame) -> DataFrame:
    """Expected rentals of every hour of the second year, learned from the first year only.

    The fitted model and each station's level are stored.  Returns ``station_id, instant,
    dteday, hr, cnt`` as read and ``prediction``.
    """
    rows = distinct_by_key(hours, KEY)
    model, levels = fit_demand(rows.where("yr = 0"), "station_id", "cnt", FORECAST_FEATURES, SEED)
    model.write().save(fresh_path(spark, "models", "bike-demand"))
    forecast = forecast_demand(model, levels, rows.where("yr = 1"), "station_id", FORECAST_FEATURES)
    return forecast.select("station_id", "instant", "dteday", "hr", "cnt", "prediction")


def bike_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly rentals forecast for the second year; writes its root-mean-square error."""
    forecast = write_table(second_year_forecast(spark, read_table(spark, base_dir, "bike_hours")), output_path(spark, "bikes", "forecast"))
    error = forecast.agg(F.count("*").alias("n"), F.sqrt(F.avg((F.col("cnt") - F.col("prediction")) ** 2)).alias("rmse"))
    write_table(error, output_path(spark, "bikes", "forecast-error"))
    return forecast
