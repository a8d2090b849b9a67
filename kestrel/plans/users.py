"""User profile encodings: occupation index, its inverse, one-hot vectors and a formula."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.categorical import fit_string_indexer, index_to_string, one_hot_drop_last, r_formula
from kestrel.sources.tables import read_table, table_path
from kestrel.workspace import fingerprint, output_path, stored_table

USER_OCCUPATION_INDEX_SQL = """
WITH f AS (SELECT occupation, count(*) AS n FROM users GROUP BY occupation),
r AS (SELECT occupation, (row_number() OVER (ORDER BY n DESC, occupation) - 1)::DOUBLE AS occupation_index FROM f)
SELECT u.user_id, u.occupation, r.occupation_index FROM users u JOIN r USING (occupation)
"""

OCCUPATION_INDEX_TO_STRING_SQL = """
WITH f AS (SELECT occupation, count(*) AS n FROM users GROUP BY occupation),
r AS (SELECT occupation, (row_number() OVER (ORDER BY n DESC, occupation) - 1)::DOUBLE AS occupation_index FROM f)
SELECT u.user_id, r.occupation_index, u.occupation AS occupation_label FROM users u JOIN r USING (occupation)
"""


OCCUPATION_ONE_HOT_SQL = """
WITH f AS (SELECT occupation, count(*) AS n FROM users GROUP BY occupation),
r AS (SELECT occupation, row_number() OVER (ORDER BY n DESC, occupation) - 1 AS idx, count(*) OVER () AS c FROM f)
SELECT u.user_id, r.idx::DOUBLE AS occupation_index,
       list_transform(range(0, r.c - 1), lambda j: CASE WHEN j = r.idx THEN 1.0 ELSE 0.0 END) AS vec
FROM users u JOIN r USING (occupation)
"""

USER_AGE_FORMULA_SQL = """
WITH a AS (SELECT * FROM users WHERE age IS NOT NULL),
g AS (SELECT gender, row_number() OVER (ORDER BY n DESC, gender) - 1 AS gi, count(*) OVER () AS gc
      FROM (SELECT gender, count(*) AS n FROM a GROUP BY gender)),
o AS (SELECT occupation, row_number() OVER (ORDER BY n DESC, occupation) - 1 AS oi, count(*) OVER () AS oc
      FROM (SELECT occupation, count(*) AS n FROM a GROUP BY occupation))
SELECT a.user_id, a.age::DOUBLE AS label,
       list_concat(list_transform(range(0, g.gc - 1), lambda j: CASE WHEN j = g.gi THEN 1.0 ELSE 0.0 END),
                   list_transform(range(0, o.oc - 1), lambda j: CASE WHEN j = o.oi THEN 1.0 ELSE 0.0 END)) AS features
FROM a JOIN g USING (gender) JOIN o USING (occupation)
"""


def occupation_labels(spark: SparkSession, base_dir: str) -> list[str]:
    """Occupation names in index order (descending frequency, ties by code point), stored once."""
    path = output_path(spark, "users", f"occupation-labels-{fingerprint(table_path(base_dir, 'users'))}")

    def build() -> DataFrame:
        users = read_table(spark, base_dir, "users")
        model = fit_string_indexer(users, "occupation", "occupation_index")
        return spark.createDataFrame(list(enumerate(model.labels)), "index int, label string")

    table = stored_table(spark, path, build)
    return [r["label"] for r in table.orderBy("index").collect()]


def _indexed(spark: SparkSession, base_dir: str) -> DataFrame:
    table = spark.createDataFrame(
        [(label, float(i)) for i, label in enumerate(occupation_labels(spark, base_dir))], "occupation string, occupation_index double"
    )
    return read_table(spark, base_dir, "users").join(table, "occupation", "left")


def user_occupation_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """0 for the most frequent occupation, then descending frequency."""
    return _indexed(spark, base_dir).select("user_id", "occupation", "occupation_index")


def occupation_index_to_string(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupation names recovered from indices with the stored label list."""
    labels = occupation_labels(spark, base_dir)
    indexed = _indexed(spark, base_dir).select("user_id", "occupation_index")
    return index_to_string(indexed, "occupation_index", "occupation_label", labels)


def occupation_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupation index as an indicator vector with the last category dropped."""
    indexed = _indexed(spark, base_dir).select("user_id", "occupation_index")
    return one_hot_drop_last(indexed, "occupation_index", "vec")


def user_age_formula(spark: SparkSession, base_dir: str) -> DataFrame:
    """label = age, features = one-hot gender then one-hot occupation (last level dropped)."""
    users = read_table(spark, base_dir, "users").where(F.col("age").isNotNull())
    out = r_formula(users.withColumn("age", F.col("age").cast("double")), "age ~ gender + occupation")
    return out.select("user_id", F.col("label").cast("double"), "features")
