"""Column-expression builders against Spark ML's own transformers and hand-made rows."""

import math

import pytest
from pyspark.ml.feature import Interaction, NGram, PolynomialExpansion, StopWordsRemover, Tokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from kestrel.functions.numeric import binarize, bucketize, interaction, polynomial_expand
from kestrel.functions.text import distinct_items, ngrams, remove_words, space_run_tokens, whitespace_tokens, word_tokens

TEXTS = [
    "Hello World", " leading space", "double  space", "trailing  ", "tabs\tand\nlines",
    "", "   ", "Ünïcode ÉTÉ été", "commas,no,spaces", "a b c d e f", "\t lead\ttab  \n", " \t\n",
]


def test_whitespace_tokens_match_tokenizer(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    ours = {r.id: r.t for r in df.select("id", whitespace_tokens("text").alias("t")).collect()}
    ref = {r.id: r.words for r in Tokenizer(inputCol="text", outputCol="words").transform(df).collect()}
    assert ours == ref


def test_whitespace_before_a_last_line_separator_splits(spark):
    """Line separators such as U+2028 are no whitespace to the tokenizer, also at the end of a text."""
    df = spark.createDataFrame([("one two \u2028",), ("one \u0085",), ("one\u2028 ",)], "text string")
    ref = [r.words for r in Tokenizer(inputCol="text", outputCol="words").transform(df).collect()]
    assert [r.t for r in df.select(whitespace_tokens("text").alias("t")).collect()] == ref


def test_whitespace_tokens_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "text string")
    assert df.select(whitespace_tokens("text").alias("t")).first().t is None


def test_word_tokens_unicode_and_case(spark):
    df = spark.createDataFrame([("Vülwin, SAID: hello_world 42!",), ("",), (None,)], "text string")
    rows = [r.t for r in df.select(word_tokens("text").alias("t")).collect()]
    assert rows == [["vülwin", "said", "hello_world", "42"], [], None]


def test_space_run_tokens_and_stop_words(spark):
    stop = StopWordsRemover.loadDefaultStopWords("english")
    df = spark.createDataFrame([("The cat  AND the Hat ",), ("",)], "text string")
    ours = [r.w for r in df.select(remove_words(space_run_tokens("text"), stop).alias("w")).collect()]
    tokens = df.select(space_run_tokens("text").alias("t"))
    ref = [r.w for r in StopWordsRemover(inputCol="t", outputCol="w").transform(tokens).collect()]
    assert ours == ref == [["cat", "Hat"], []]


def test_ngrams_match_ngram_stage(spark):
    rows = [(["a", "b", "c", "d"],), (["a", "b"],), ([],)]
    df = spark.createDataFrame(rows, "t array<string>")
    ours = [r.g for r in df.select(ngrams(F.col("t"), 3).alias("g")).collect()]
    ref = [r.g for r in NGram(n=3, inputCol="t", outputCol="g").transform(df).collect()]
    assert ours == ref == [["a b c", "b c d"], [], []]


def test_distinct_items_keep_first_place(spark):
    df = spark.createDataFrame([("b a  b c ",), ("",), ("x",)], "line string")
    assert [r.i for r in df.select(distinct_items("line").alias("i")).collect()] == [["b", "a", "c"], [], ["x"]]


@pytest.mark.parametrize("n_vars", [1, 2, 3])
def test_polynomial_order_matches_spark(spark, n_vars):
    rows = [(1.5, -2.0, 0.5), (0.0, 0.0, 0.0), (2.0, 3.0, -1.0)]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    cols = ["x", "y", "z"][:n_vars]
    vec = VectorAssembler(inputCols=cols, outputCol="v").transform(df)
    ref = PolynomialExpansion(degree=3, inputCol="v", outputCol="p").transform(vec)
    out = ref.select(vector_to_array("p").alias("ref"), polynomial_expand([F.col(c) for c in cols], 3).alias("ours"))
    for r in out.collect():
        assert r.ours == pytest.approx(r.ref)


def test_polynomial_null_gives_null(spark):
    df = spark.createDataFrame([(1.0, None)], "x double, y double")
    assert df.select(polynomial_expand([F.col("x"), F.col("y")], 2).alias("p")).first().p is None


def test_interaction_matches_spark(spark):
    df = spark.createDataFrame([(1, 0.5, 2.0, 3.0, 4.0), (0, 1.0, 1.0, 1.0, 1.0), (2, -1.0, 0.5, 0.25, 8.0)],
                               "w int, a double, b double, c double, d double")
    v1 = VectorAssembler(inputCols=["a", "b"], outputCol="v1")
    v2 = VectorAssembler(inputCols=["c", "d"], outputCol="v2")
    staged = v2.transform(v1.transform(df.withColumn("wd", F.col("w").cast("double"))))
    ref = Interaction(inputCols=["wd", "v1", "v2"], outputCol="i").transform(staged)
    ours = interaction([F.col("w")], [F.col("a"), F.col("b")], [F.col("c"), F.col("d")])
    for r in ref.select(vector_to_array("i").alias("ref"), ours.alias("ours")).collect():
        assert r.ours == pytest.approx(r.ref)


def test_binarize_and_bucketize_edges(spark):
    df = spark.createDataFrame([(0.5,), (0.5000001,), (float("nan"),), (-3.0,), (0.75,), (1.0,)], "x double")
    out = df.select(binarize(F.col("x"), 0.5).alias("b"),
                    bucketize(F.col("x"), [-math.inf, 0.25, 0.5, 0.75, math.inf]).alias("k")).where(~F.isnan("x"))
    assert [(r.b, r.k) for r in out.collect()] == [(0.0, 2.0), (1.0, 2.0), (0.0, 0.0), (1.0, 3.0), (1.0, 3.0)]
    assert df.where(F.isnan("x")).select(binarize(F.col("x"), 0.5).alias("b")).first().b == 0.0


def test_bucketize_rejects_value_outside_splits(spark):
    df = spark.createDataFrame([(5.0,)], "x double")
    with pytest.raises(Exception):
        df.select(bucketize(F.col("x"), [0.0, 1.0, 2.0])).collect()
