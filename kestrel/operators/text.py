"""Text features over token arrays: hashed term counts, IDF weights, learned and fixed
vocabularies, word vectors and a multinomial naive Bayes written as joins."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.ml.feature import HashingTF, Word2Vec
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_ROWS = 8_192  # token arrays counted by one task


def hashed_term_counts(df: DataFrame, key: str, tokens: str, num_features: int) -> DataFrame:
    """(key, bucket, tf): term counts per hash bucket (MurmurHash3 x86_32, seed 42, UTF-8).

    Rows with null or empty token arrays produce nothing.  Only the non-zero entries of a
    row's vector are read, whatever the number of buckets.
    """
    staged = df.where(F.col(tokens).isNotNull() & (F.size(tokens) > 0)).select(key, tokens)
    hashed = HashingTF(inputCol=tokens, outputCol="_tf", numFeatures=num_features).transform(staged)
    entries = hashed.select(key, F.unwrap_udt("_tf").alias("_tf")).select(
        key, F.explode(F.arrays_zip(F.col("_tf.indices").alias("bucket"), F.col("_tf.values").alias("tf"))).alias("e"))
    return entries.select(key, "e.bucket", "e.tf")


def idf_weights(term_counts: DataFrame, key: str, term: str, n_docs: int) -> DataFrame:
    """(term, idf) with idf = ln((N + 1) / (df + 1)); df counts documents with the term."""
    df_counts = term_counts.groupBy(term).agg(F.count(key).alias("df"))
    return df_counts.select(term, F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0)).alias("idf"))


def token_counts(df: DataFrame, key: str, tokens: str, part_rows: int = PART_ROWS) -> DataFrame:
    """(key, term, count): occurrences of each term in each row's token array.

    Hardly any term of a row is met in another row of that key, so counting before the
    shuffle would only fill memory.  Whole arrays are dealt out by key instead, about
    ``part_rows`` to a task, and counted there.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, ceil(df.select(key).count() / part_rows))
    exploded = df.select(key, tokens).repartition(parts, key).select(key, F.explode(tokens).alias("term"))
    return exploded.groupBy(key, "term").agg(F.count(F.lit(1)).alias("count"))


def learn_vocabulary(counts: DataFrame, key: str, vocab_size: int, min_df: int) -> DataFrame:
    """The ``vocab_size`` terms with the largest total count among those in >= min_df rows.

    Ties go to the term that sorts first by code point.  ``counts`` is (key, term, count).
    """
    per_term = counts.groupBy("term").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("df"))
    ranked = per_term.where(F.col("df") >= min_df).orderBy(F.col("total").desc(), F.col("term").asc()).limit(vocab_size)
    return ranked.select("term", "total", "df")


def fixed_vocabulary_counts(tokens: Column, vocabulary: Sequence[str]) -> Column:
    """Array of struct(term, pos, count) for each vocabulary term, zero counts included."""

    def occurrences(term: str) -> Column:
        return F.size(F.filter(tokens, lambda x: x == F.lit(term))).cast("double")

    return F.array(*[
        F.struct(F.lit(t).alias("term"), F.lit(i).alias("pos"), occurrences(t).alias("count"))
        for i, t in enumerate(vocabulary)
    ])


def fit_word2vec(df: DataFrame, tokens: str, vector_size: int, min_count: int, seed: int,
                 num_partitions: int | None = None):
    """Skip-gram word vectors.  Training is split over ``num_partitions`` tasks (default:
    the session's default parallelism) rather than Spark ML's single partition."""
    parts = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    w2v = Word2Vec(vectorSize=vector_size, minCount=min_count, seed=seed, inputCol=tokens, outputCol="_w2v",
                   numPartitions=max(1, int(parts)))
    return w2v.fit(df.select(tokens))


def naive_bayes_model(train_counts: DataFrame, labels: DataFrame, key: str, smoothing: float = 1.0,
                      min_df: int = 2) -> tuple[DataFrame, DataFrame]:
    """Multinomial naive Bayes for two classes as tables.

    ``train_counts`` is (key, term, count) of the training rows and ``labels`` is
    (key, label) with labels 0/1.  The vocabulary is every term found in at least
    ``min_df`` training rows.  Returns (priors: label, log_prior) and
    (weights: term, w0, w1) with w_c = ln((n_cw + s) / sum_w (n_cw + s)).
    """
    labelled = train_counts.join(labels, key)
    vocab = labelled.groupBy("term").agg(F.count(key).alias("df")).where(F.col("df") >= min_df).select("term")
    per_class = labelled.join(vocab, "term").groupBy("term").agg(
        F.sum(F.when(F.col("label") == 0, F.col("count")).otherwise(0)).alias("n0"),
        F.sum(F.when(F.col("label") == 1, F.col("count")).otherwise(0)).alias("n1"),
    )
    totals = per_class.agg(
        F.sum(F.col("n0") + smoothing).alias("t0"), F.sum(F.col("n1") + smoothing).alias("t1")
    ).first()
    t0 = float(totals["t0"] or 0.0)
    t1 = float(totals["t1"] or 0.0)
    weights = per_class.select(
        "term",
        F.log((F.col("n0") + smoothing) / F.lit(t0)).alias("w0"),
        F.log((F.col("n1") + smoothing) / F.lit(t1)).alias("w1"),
    )
    n_c = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    n = labels.count()
    priors = n_c.select("label", F.log((F.col("n") + smoothing) / F.lit(n + 2 * smoothing)).alias("log_prior"))
    return priors, weights


def naive_bayes_scores(counts: DataFrame, keys: DataFrame, key: str, priors: DataFrame, weights: DataFrame) -> DataFrame:
    """score_0, score_1 and prediction for each row of ``keys``; unknown terms add nothing."""
    prior = {int(r["label"]): float(r["log_prior"]) for r in priors.collect()}
    summed = counts.join(weights, "term").groupBy(key).agg(
        F.sum(F.col("count") * F.col("w0")).alias("s0"), F.sum(F.col("count") * F.col("w1")).alias("s1")
    )
    scored = keys.join(summed, key, "left").select(
        key,
        (F.lit(prior.get(0, float("-inf"))) + F.coalesce(F.col("s0"), F.lit(0.0))).alias("score_0"),
        (F.lit(prior.get(1, float("-inf"))) + F.coalesce(F.col("s1"), F.lit(0.0))).alias("score_1"),
    )
    return scored.withColumn("prediction", F.when(F.col("score_1") > F.col("score_0"), 1).otherwise(0))
