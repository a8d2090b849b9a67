"""Email text jobs: tokenisation, term statistics, word vectors, naive Bayes, the spam
filter pipeline and MinHash similarity search over word sets."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF, NGram, SQLTransformer, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import remove_words, space_run_tokens, whitespace_tokens, word_tokens
from kestrel.functions.vectors import to_array
from kestrel.operators import text
from kestrel.operators.partitioning import spread
from kestrel.operators.selection import choose_best, cross_validate
from kestrel.operators.similarity import JaccardLSH
from kestrel.operators.splits import keyed_uniform
from kestrel.sources.delimited import read_labeled_text, write_labeled_text
from kestrel.sources.tables import read_table, table_path
from kestrel.workspace import fingerprint, fresh_path, load_model, output_path, stored_table, write_table

REG_PARAMS = (0.001, 0.01, 0.1, 0.3)
FOLDS = 5
FOLD_SEED = 42
NUM_BUCKETS = 1000
FIXED_VOCABULARY = ["the", "and", "you"]
SEED = 42
JACCARD_THRESHOLD = 0.6
# Joins send every word set to the task of each band.  Sixty bands of three values find 98 %
# of the pairs at the very threshold and more of the closer ones.
JOIN_BANDS = dict(rows_per_band=3, num_bands=60)
SPAM_PARAMS = dict(maxIter=10, regParam=0.001)

# DuckDB statements over a view named emails.  Whitespace is the Java class [ \t\n\x0B\f\r];
# word characters are letters, letter numbers, marks, decimal digits and connectors.
EMAIL_TOKENS_SQL = """
SELECT msg_id,
       CASE WHEN body IS NULL THEN NULL
            WHEN body = '' THEN ['']
            WHEN regexp_replace(lower(body), '[ \\t\\n\\x0B\\f\\r]+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split_regex(regexp_replace(lower(body), '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]')
       END AS tokens
FROM emails
"""

EMAIL_TOKEN_COUNTS_SQL = "SELECT msg_id, len(tokens)::INTEGER AS n_tokens FROM (" + EMAIL_TOKENS_SQL + ")"

EMAIL_REGEX_TOKENS_SQL = """
SELECT msg_id, regexp_extract_all(lower(body), '[\\pL\\p{Nl}\\p{Nd}\\p{Mn}\\p{Mc}\\p{Me}\\p{Pc}]+') AS tokens FROM emails
"""

EMAIL_TRIGRAMS_SQL = """
SELECT msg_id,
       CASE WHEN tokens IS NULL THEN NULL
            WHEN len(tokens) < 3 THEN []::VARCHAR[]
            ELSE list_transform(range(1, len(tokens) - 1), lambda i: array_to_string(tokens[i:i + 2], ' '))
       END AS trigrams
FROM (""" + EMAIL_REGEX_TOKENS_SQL + ")"

EMAIL_COUNT_VECTORS_SQL = """
WITH t AS (SELECT msg_id, unnest(tokens) AS term FROM (""" + EMAIL_REGEX_TOKENS_SQL + """)),
c AS (SELECT msg_id, term, count(*) AS n FROM t GROUP BY msg_id, term),
v AS (SELECT term FROM c GROUP BY term HAVING count(*) >= 2 ORDER BY sum(n) DESC, term LIMIT 3)
SELECT c.msg_id, c.term, c.n::DOUBLE AS "count" FROM c JOIN v USING (term)
"""

EMAIL_LABELED_TEXT_UNION_SQL = """
SELECT regexp_replace(coalesce(body, ''), '[\r\n]+', ' ', 'g') AS text, label::DOUBLE AS label
FROM emails WHERE label IS NOT NULL
"""

EMAIL_FIXED_VOCAB_COUNTS_SQL = """
SELECT msg_id, term, pos::INTEGER AS pos, len(list_filter(tokens, lambda x: x = term))::DOUBLE AS "count"
FROM (SELECT msg_id, tokens, unnest(['the', 'and', 'you']) AS term, unnest([0, 1, 2]) AS pos
      FROM (""" + EMAIL_REGEX_TOKENS_SQL + """) WHERE tokens IS NOT NULL)
"""


def emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """The emails table, spread over the cluster when it arrives in few splits (tokenising
    long bodies is the heavy part of every email job)."""
    return spread(read_table(spark, base_dir, "emails"))


def _tag(base_dir: str, *params) -> str:
    return fingerprint(table_path(base_dir, "emails"), *params)


def email_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased body split at every whitespace character (trailing empty tokens dropped)."""
    return emails(spark, base_dir).select("msg_id", whitespace_tokens("body").alias("tokens"))


def email_regex_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased maximal runs of Unicode word characters."""
    return emails(spark, base_dir).select("msg_id", word_tokens("body").alias("tokens"))


def email_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of whitespace tokens per body (null for a null body)."""
    return email_tokens(spark, base_dir).select("msg_id", F.size("tokens").alias("n_tokens")).withColumn(
        "n_tokens", F.when(F.col("n_tokens") >= 0, F.col("n_tokens"))
    )


def email_stop_words_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitespace-run tokens without English stop words (case-insensitive), case kept."""
    stop = StopWordsRemover.loadDefaultStopWords("english")
    body = emails(spark, base_dir)
    return body.select("msg_id", remove_words(space_run_tokens("body"), stop).alias("words"))


def email_trigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word trigrams of the regex tokens, joined by single spaces."""
    tokens = email_regex_tokens(spark, base_dir)
    staged = tokens.withColumn("_t", F.coalesce("tokens", F.array().cast("array<string>")))
    grams = NGram(n=3, inputCol="_t", outputCol="_g").transform(staged)
    return grams.select("msg_id", F.when(F.col("tokens").isNotNull(), F.col("_g")).alias("trigrams"))


def _term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.hashed_term_counts(email_regex_tokens(spark, base_dir), "msg_id", "tokens", NUM_BUCKETS)


def email_hashing_tf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts per email hashed into 1000 buckets, non-zero buckets only."""
    return _term_counts(spark, base_dir)


def email_tf_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashed term counts weighted by ln((N + 1) / (df + 1)) over emails with a body.

    The IDF table has one row per bucket, bounded by the bucket count, so it is broadcast.
    """
    # Written once: the IDF aggregation and the final join both read it.
    counts = write_table(_term_counts(spark, base_dir), output_path(spark, "emails", f"term-counts-{_tag(base_dir)}"))
    n_docs = read_table(spark, base_dir, "emails").where(F.col("body").isNotNull()).count()
    idf = text.idf_weights(counts, "msg_id", "bucket", n_docs)
    return counts.join(F.broadcast(idf), "bucket").select(
        "msg_id", "bucket", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def email_count_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the 3 most frequent terms found in at least 2 emails; the vocabulary is stored."""
    counts = write_table(text.token_counts(email_regex_tokens(spark, base_dir), "msg_id", "tokens"),
                         output_path(spark, "emails", f"word-counts-{_tag(base_dir)}"))
    vocab = write_table(text.learn_vocabulary(counts, "msg_id", vocab_size=3, min_df=2),
                        output_path(spark, "emails", f"vocabulary-{_tag(base_dir, 3, 2)}"))
    # The vocabulary holds at most vocab_size rows.
    return counts.join(F.broadcast(vocab.select("term")), "term").select(
        "msg_id", "term", F.col("count").cast("double").alias("count")
    )


def email_fixed_vocab_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the supplied vocabulary ['the', 'and', 'you'] per email, zeros included."""
    rows = email_regex_tokens(spark, base_dir).where(F.col("tokens").isNotNull())
    counted = rows.select("msg_id", F.explode(text.fixed_vocabulary_counts(F.col("tokens"), FIXED_VOCABULARY)).alias("c"))
    return counted.select("msg_id", "c.term", F.col("c.pos").cast("int").alias("pos"), "c.count")


def email_word2vec(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-dimensional skip-gram vectors averaged per email; the word table is stored."""
    tokens = email_tokens(spark, base_dir).where(F.col("tokens").isNotNull())
    model = text.fit_word2vec(tokens, "tokens", vector_size=3, min_count=0, seed=SEED)
    write_table(model.getVectors().select("word", to_array("vector").alias("vector")),
                output_path(spark, "emails", f"word-vectors-{_tag(base_dir, 'w2v3')}"))
    return model.transform(tokens).select("msg_id", to_array("_w2v").alias("vector"))


def email_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial naive Bayes on letter-run word counts: spam scores of unlabelled emails.

    Word counts per (email, word) are written once; the vocabulary, the class totals
    and the scoring join all read that table instead of tokenising the bodies again.
    """
    rows = emails(spark, base_dir).select(
        "msg_id", "label", F.regexp_extract_all(F.lower("body"), F.lit(r"\p{L}+"), 0).alias("tokens")
    )
    counts = write_table(
        text.token_counts(rows.where(F.col("tokens").isNotNull()), "msg_id", "tokens"),
        output_path(spark, "emails", f"letter-word-counts-{_tag(base_dir)}"),
    )
    keys = read_table(spark, base_dir, "emails").select("msg_id", "label")
    labelled = keys.where(F.col("label").isNotNull())
    train_counts = counts.join(labelled.select("msg_id"), "msg_id")
    priors, weights = text.naive_bayes_model(train_counts, labelled, "msg_id")
    unlabelled = keys.where(F.col("label").isNull()).select("msg_id")
    test_counts = counts.join(unlabelled, "msg_id")
    return text.naive_bayes_scores(test_counts, unlabelled, "msg_id", priors, weights)


def email_labeled_text_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled emails exported as one text folder per class, read back with the folder's
    label and concatenated into one training table (text, label), duplicates kept."""
    labelled = emails(spark, base_dir).where(F.col("label").isNotNull())
    parts = []
    for value in (1, 0):
        path = fresh_path(spark, "emails", f"class-{value}-text-{_tag(base_dir)}")
        write_labeled_text(labelled.where(F.col("label") == value), path, "body")
        parts.append(read_labeled_text(spark, path, float(value)))
    return parts[0].unionByName(parts[1])


def spam_pipeline() -> Pipeline:
    """Null-safe text, whitespace tokens, 1000 hashed term counts, logistic regression."""
    return Pipeline(stages=[
        SQLTransformer(statement="SELECT *, coalesce(body, '') AS _text FROM __THIS__"),
        Tokenizer(inputCol="_text", outputCol="_words"),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=NUM_BUCKETS),
        LogisticRegression(featuresCol="_tf", labelCol="_label", **SPAM_PARAMS),
    ])


def spam_model_path(spark: SparkSession, base_dir: str) -> str:
    return output_path(spark, "models", f"spam-filter-{_tag(base_dir, SPAM_PARAMS, NUM_BUCKETS)}")


def fit_spam_model(spark: SparkSession, base_dir: str) -> PipelineModel:
    """Fit the spam pipeline on labelled emails and store it (overwriting this session's copy)."""
    train = emails(spark, base_dir).where(F.col("label").isNotNull()).withColumn("_label", F.col("label").cast("double"))
    model = spam_pipeline().fit(train)
    model.write().overwrite().save(spam_model_path(spark, base_dir))
    return model


def stored_spam_model(spark: SparkSession, base_dir: str) -> PipelineModel:
    """The spam filter stored in this session, fitting and storing it first if needed."""
    model = load_model(PipelineModel, spam_model_path(spark, base_dir))
    if model is None:
        fit_spam_model(spark, base_dir)
        model = PipelineModel.load(spam_model_path(spark, base_dir))
    return model


def spam_scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    """msg_id, received_at, probability of spam and prediction of a fitted spam pipeline."""
    scored = model.transform(df)
    return scored.select("msg_id", "received_at", to_array("probability")[1].alias("probability"), "prediction")


def spam_filter_fit_and_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the spam filter on labelled emails, store it, and score the unlabelled ones."""
    model = fit_spam_model(spark, base_dir)
    unlabelled = emails(spark, base_dir).where(F.col("label").isNull())
    scores = spam_scores(model, unlabelled).select("msg_id", "probability", "prediction")
    return write_table(scores, output_path(spark, "emails", f"spam-scores-{_tag(base_dir)}"))


def spam_scores_from_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every email with the stored spam filter."""
    model = stored_spam_model(spark, base_dir)
    scores = spam_scores(model, emails(spark, base_dir)).select("msg_id", "probability", "prediction")
    return write_table(scores, output_path(spark, "emails", f"saved-model-scores-{_tag(base_dir)}"))


def word_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """msg_id, label and the distinct regex tokens of each email, written once per session.

    Null bodies and empty sets are kept here and skipped by the signature step (they
    have no MinHash and so never pair); filtering them here would let Spark push the
    tokenising filter below the spread and run it in the scan task.
    """
    sets = emails(spark, base_dir).select("msg_id", "label", F.array_distinct(word_tokens("body")).alias("tokens"))
    return stored_table(spark, output_path(spark, "emails", f"word-sets-{_tag(base_dir)}"), lambda: sets)


def email_minhash_signature(spark: SparkSession, base_dir: str) -> DataFrame:
    """MinHash signatures and band keys of the email word sets."""
    lsh = JaccardLSH()
    signed = lsh.signatures(word_sets(spark, base_dir), "msg_id", "tokens")
    return signed.select(F.col("id").alias("msg_id"), "signature", "bands")


def near_duplicate_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Email pairs whose word sets have Jaccard distance below 0.6, each pair once."""
    sets = word_sets(spark, base_dir)
    pairs = JaccardLSH(**JOIN_BANDS).join(sets, sets, "msg_id", "msg_id", "tokens", JACCARD_THRESHOLD, self_join=True)
    return pairs.select(F.col("id_a").alias("msg_id_a"), F.col("id_b").alias("msg_id_b"), "distance")


def spam_lookalikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unlabelled emails whose word sets are within Jaccard distance 0.6 of a known spam email."""
    sets = word_sets(spark, base_dir)
    a = sets.where(F.col("label").isNull())
    b = sets.where(F.col("label") == 1)
    pairs = JaccardLSH(**JOIN_BANDS).join(a, b, "msg_id", "msg_id", "tokens", JACCARD_THRESHOLD)
    return pairs.select(F.col("id_a").alias("msg_id"), F.col("id_b").alias("spam_msg_id"), "distance")


def jaccard_neighbors(sets: DataFrame, key: list[str], k: int = 2) -> DataFrame:
    key_value = F.array_distinct(F.array(*[F.lit(t) for t in key]))
    near = JaccardLSH().nearest(sets, "msg_id", "tokens", key_value, k)
    ranked = near.withColumn("rank", F.row_number().over(Window.orderBy("distance", "id")).cast("int"))
    return ranked.select("rank", F.col("id").alias("msg_id"), "distance")


def email_jaccard_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two emails nearest to the word set of the email with the smallest msg_id."""
    sets = word_sets(spark, base_dir)
    first = sets.where(F.size("tokens") > 0).orderBy("msg_id").select("tokens").first()
    if first is None:
        return spark.createDataFrame([], "rank int, msg_id bigint, distance double")
    return jaccard_neighbors(sets, list(first["tokens"]), 2)


def spam_word_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of every word for normal mail (0) and spam (1), from a two-class softmax model.

    Words occur in at least two labelled emails.  The fitted model and one intercept per
    class are stored.
    """
    emails = read_table(spark, base_dir, "emails").where("label IN (0, 1)")
    words = emails.select("label", F.coalesce(word_tokens("body"), F.array().cast("array<string>")).alias("words"))
    counter = CountVectorizer(inputCol="words", outputCol="counts", minDF=2, vocabSize=2**31 - 1)
    softmax = LogisticRegression(featuresCol="counts", family="multinomial", maxIter=10, regParam=0.001)
    model = Pipeline(stages=[counter, softmax]).fit(words)
    tag = _tag(base_dir, "word-weights")
    model.write().overwrite().save(output_path(spark, "models", f"spam-words-{tag}"))
    fitted = model.stages[1]
    intercepts = [(c, float(v)) for c, v in enumerate(fitted.interceptVector)]
    write_table(spark.createDataFrame(intercepts, "class int, intercept double"), output_path(spark, "emails", f"word-intercepts-{tag}"))
    weights = fitted.coefficientMatrix.toArray()
    rows = [(c, word, float(weights[c, i])) for c in (0, 1) for i, word in enumerate(model.stages[0].vocabulary)]
    return spark.createDataFrame(rows, "class int, word string, weight double")


def spam_model_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Choose the spam filter's regularisation by five-fold cross-validation, refit and store it.

    Returns ``reg_param, n_scored, auc, chosen``; writes the area of every fold.
    """
    labelled = emails(spark, base_dir).where("label IN (0, 1)").withColumn("_label", F.col("label").cast("double"))
    *features, classifier = spam_pipeline().getStages()
    prepare = Pipeline(stages=features).fit(labelled)
    rows = prepare.transform(labelled).select("_label", "_tf", F.floor(keyed_uniform(FOLD_SEED, ["msg_id"]) * FOLDS).cast("int").alias("fold"))
    rows = write_table(rows, output_path(spark, "emails", "fold-features"))
    areas = write_table(cross_validate(rows, classifier, "regParam", REG_PARAMS, "_label"), output_path(spark, "emails", "fold-areas"))
    best = choose_best(areas)
    chosen = best.where("chosen").first()["value"]
    model = PipelineModel(stages=[*prepare.stages, classifier.copy({classifier.regParam: chosen}).fit(rows)])
    model.write().save(fresh_path(spark, "models", "selected-spam-filter"))
    return best.select(F.col("value").alias("reg_param"), "n_scored", "auc", "chosen")
