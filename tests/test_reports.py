"""Laws of stored models and of the jobs that compare days, accounts and words."""

import duckdb
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from kestrel.functions.vectors import to_array
from kestrel.plans import bikes, emails, samples
from kestrel.workspace import output_path


@pytest.mark.parametrize(
    ("job", "sql", "table"),
    [
        (bikes.bike_event_days, bikes.BIKE_EVENT_DAYS_SQL, "bike_hours"),
    ],
)
def test_job_equals_its_statement(spark, job, sql, table):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir()}/{table}.parquet')")
    assert_same_rows([tuple(r) for r in job(spark, data_dir()).collect()], con.execute(sql).fetchall())


def test_word_weights_belong_to_the_stored_model(spark):
    rows = emails.spam_word_weights(spark, data_dir())
    sums = rows.groupBy("word").agg(F.sum("weight").alias("both"), F.count("*").alias("n"))
    assert sums.where("n <> 2 OR abs(both) > 1e-6").count() == 0 and sums.count() > 100


def test_best_threshold_keeps_the_boundary_row(spark, monkeypatch):
    # A weak penalty gives many distinct scores.
    monkeypatch.setitem(samples.LOGISTIC_PARAMS, "regParam", 0.01)
    best = samples.samples_best_f1_threshold(spark, data_dir("sf0.01")).first()
    path = output_path(spark, "models", f"samples-logistic-best-f1-{samples._tag(data_dir('sf0.01'))}")
    scored = LogisticRegressionModel.load(path).transform(samples._binary_rows(spark, data_dir("sf0.01")))
    wrong = scored.where((to_array("probability")[1] >= best.threshold) != (F.col("prediction") == 1.0))
    assert scored.select("probability").distinct().count() > 100 and wrong.count() == 0
