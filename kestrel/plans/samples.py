"""Jobs over the LIBSVM-formatted samples table: parsing, feature transforms, learners,
evaluation curves, clustering and Euclidean similarity search."""

from __future__ import annotations


from pyspark.ml.classification import (
    DecisionTreeClassifier, LogisticRegression, LogisticRegressionModel, NaiveBayes, RandomForestClassifier,
)
from pyspark.ml.feature import ElementwiseProduct, Normalizer, VectorAssembler, VectorIndexer, VectorSlicer
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.vectors import cosine_transform, nearest_center, to_array, to_vector
from kestrel.operators import metrics, supervised
from kestrel.operators.close_pairs import count_close_pairs
from kestrel.operators.clustering import kmeans_assign, top_members
from kestrel.operators.ordering import global_row_number
from kestrel.operators.partitioning import spread
from kestrel.operators.similarity import EuclideanLSH
from kestrel.operators.splits import random_split
from kestrel.sources.delimited import read_labeled_vectors, write_labeled_vectors
from kestrel.sources.libsvm import parse_libsvm
from kestrel.sources.tables import read_table, table_path
from kestrel.workspace import fingerprint, fresh_path, output_path, read_if_present, stored_table, write_table

WIDTH = 12
SEED = 42
SPLIT_SEED = 1234
LOGISTIC_PARAMS = dict(maxIter=10, regParam=0.3, elasticNetParam=0.8)
CENTROIDS_PER_BLOCK = 256  # compared with a sample in one row

# DuckDB: the LIBSVM parse of the samples table (shared by the statements below).
PARSED_SAMPLES_CTE = r"""
t AS (SELECT sample_id, line, string_split(regexp_replace(line, '\s+$', ''), ' ') AS toks FROM samples),
u AS (SELECT sample_id, toks[1] AS lab, toks[2:] AS rest FROM t),
v AS (SELECT sample_id, lab, rest,
             list_transform(rest, lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
             list_transform(rest, lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals FROM u),
w AS (SELECT sample_id, lab, idx, vals,
        regexp_full_match(coalesce(lab, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(lab AS DOUBLE))
        AND coalesce(list_bool_and(list_transform(rest, lambda x: regexp_full_match(x, '[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))), true)
        AND coalesce(list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i BETWEEN 1 AND 12)), true)
        AND coalesce(list_bool_and(list_transform(vals, lambda x: isfinite(x))), true)
        AND list_sort(idx) = idx AND len(list_distinct(idx)) = len(idx) AS ok
      FROM v),
parsed AS (SELECT sample_id, CAST(lab AS DOUBLE) AS label,
             list_transform(range(1, 13), lambda p: coalesce(vals[list_position(idx, p)], 0.0)) AS features
           FROM w WHERE ok)
"""

SAMPLES_READ_LIBSVM_SQL = "WITH " + PARSED_SAMPLES_CTE + "SELECT sample_id, label, features FROM parsed"

SAMPLES_VECTOR_INDEX_SQL = "WITH " + PARSED_SAMPLES_CTE + """,
e AS (SELECT sample_id, unnest(range(1, 13)) AS pos, unnest(features) AS x FROM parsed),
dv AS (SELECT DISTINCT pos, x FROM e),
nd AS (SELECT pos, count(*) AS nd, bool_or(x = 0) AS has_zero FROM dv GROUP BY pos),
cm AS (SELECT dv.pos, dv.x,
             CASE WHEN dv.x = 0 THEN 0
                  ELSE (SELECT count(*) FROM dv w WHERE w.pos = dv.pos AND w.x <> 0 AND w.x < dv.x)
                       + CASE WHEN nd.has_zero THEN 1 ELSE 0 END END AS idx
      FROM dv JOIN nd USING (pos) WHERE nd.nd <= 4)
SELECT e.sample_id, list(CASE WHEN cm.idx IS NULL THEN e.x ELSE cm.idx::DOUBLE END ORDER BY e.pos) AS features
FROM e LEFT JOIN cm ON cm.pos = e.pos AND cm.x = e.x
GROUP BY e.sample_id
"""

SAMPLES_DENSE_TEXT_ROUNDTRIP_SQL = "WITH " + PARSED_SAMPLES_CTE + "SELECT label, features FROM parsed"

SAMPLE_FEATURE_STATS_SQL = "WITH " + PARSED_SAMPLES_CTE + """
SELECT pos::INTEGER AS pos, count(*)::BIGINT AS n, avg(x) AS mean, var_samp(x) AS variance
FROM (SELECT unnest(range(1, 13)) AS pos, unnest(features) AS x FROM parsed)
GROUP BY pos
"""

SAMPLES_ELEMENTWISE_PRODUCT_SQL = "WITH " + PARSED_SAMPLES_CTE + """
SELECT sample_id, [features[1] * 0.0, features[2] * 1.0, features[3] * 2.0] AS scaled FROM parsed
"""

SAMPLES_SLICE_VECTOR_SQL = "WITH " + PARSED_SAMPLES_CTE + """
SELECT sample_id, [features[2], features[3]] AS sliced FROM parsed
"""

SAMPLE_CENTROID_DISTANCE_SQL = "WITH " + PARSED_SAMPLES_CTE + """,
m AS (SELECT label, pos, avg(x) AS mean
      FROM (SELECT label, unnest(range(1, 13)) AS pos, unnest(features) AS x FROM parsed) GROUP BY label, pos),
c AS (SELECT label, list(mean ORDER BY pos) AS center FROM m GROUP BY label),
cl AS (SELECT list({'cluster': cluster, 'center': center} ORDER BY cluster) AS cs
       FROM (SELECT (row_number() OVER (ORDER BY label) - 1)::INTEGER AS cluster, center FROM c)),
d AS (SELECT sample_id, list_min(list_transform((SELECT cs FROM cl), lambda k: {
        'dist': list_sum(list_transform(range(1, 13), lambda i: (features[i] - k.center[i]) * (features[i] - k.center[i]))),
        'cluster': k.cluster})) AS best
      FROM parsed)
SELECT sample_id, best.cluster AS cluster, best.dist AS dist FROM d
"""

SAMPLE_CLUSTER_TOP_MEMBERS_SQL = """
SELECT cluster, rank::INTEGER AS rank, sample_id, dist FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY dist, sample_id) AS rank
  FROM (""" + SAMPLE_CENTROID_DISTANCE_SQL + """)
) WHERE rank <= 20
"""


def parsed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sample line with its parse; lines are spread over the cluster before parsing."""
    return parse_libsvm(spread(read_table(spark, base_dir, "samples")), WIDTH)


def parsed_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed samples: sample_id, label, features (12 doubles).

    Parsed once per session and stored as a table: model fits read their input several
    times (indexers, training passes, scoring), and reading stored rows is cheaper than
    re-parsing text each time.
    """
    path = output_path(spark, "samples", f"parsed-{_tag(base_dir, 'parse', WIDTH)}")
    return stored_table(spark, path, lambda: parsed_lines(spark, base_dir).where("well_formed").select(
        "sample_id", "label", "features"))


def _tag(base_dir: str, *params) -> str:
    return fingerprint(table_path(base_dir, "samples"), *params)


def samples_read_libsvm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse LIBSVM lines; malformed lines go to a quarantine table, parsed rows to a table."""
    malformed = parsed_lines(spark, base_dir).where(~F.col("well_formed")).select("sample_id", "line")
    write_table(malformed, output_path(spark, "samples", f"quarantine-{_tag(base_dir, 'parse')}"))
    return parsed_samples(spark, base_dir)


def samples_dense_text_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export parsed samples as ``label,f1 ... f12`` lines and read them back strictly.

    The layout has no key, so the result is the multiset of (label, features) rows,
    equal to the parsed samples.
    """
    path = fresh_path(spark, "samples", f"dense-text-{_tag(base_dir)}")
    write_labeled_vectors(parsed_samples(spark, base_dir), path)
    return read_labeled_vectors(spark, path)


def sample_feature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and sample variance of each feature position (1-based)."""
    exploded = parsed_samples(spark, base_dir).select(F.posexplode("features").alias("p", "x"))
    return exploded.groupBy((F.col("p") + 1).cast("int").alias("pos")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.var_samp("x").alias("variance")
    )


def samples_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit 1-norm and unit max-norm versions of each feature vector."""
    df = parsed_samples(spark, base_dir).withColumn("vec", to_vector("features"))
    norm = Normalizer(inputCol="vec", outputCol="_n", p=1.0)
    l1 = norm.transform(df).withColumn("l1", to_array("_n")).drop("_n")
    both = norm.transform(l1, {norm.p: float("inf")}).withColumn("linf", to_array("_n"))
    return both.select("sample_id", "l1", "linf")


def samples_dct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orthonormal DCT-II of each feature vector."""
    df = parsed_samples(spark, base_dir).withColumn("vec", to_vector("features"))
    return cosine_transform(df, "vec", "_dct").select("sample_id", to_array("_dct").alias("dct"))


def _named_slots(df: DataFrame) -> DataFrame:
    """Feature vector whose slots carry the names f1..f12 in the column metadata."""
    cols = [F.col("features")[i].alias(f"f{i + 1}") for i in range(WIDTH)]
    wide = df.select("sample_id", "label", *cols)
    return VectorAssembler(inputCols=[f"f{i + 1}" for i in range(WIDTH)], outputCol="vec").transform(wide)


def samples_slice_vector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot f2 by index (1) and slot f3 by name, indices first."""
    named = _named_slots(parsed_samples(spark, base_dir))
    out = VectorSlicer(inputCol="vec", outputCol="_s", indices=[1], names=["f3"]).transform(named)
    return out.select("sample_id", to_array("_s").alias("sliced"))


def samples_elementwise_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """First three features times the weights [0, 1, 2]."""
    df = parsed_samples(spark, base_dir).select("sample_id", to_vector(F.slice("features", 1, 3)).alias("vec"))
    out = ElementwiseProduct(scalingVec=Vectors.dense([0.0, 1.0, 2.0]), inputCol="vec", outputCol="_p").transform(df)
    return out.select("sample_id", to_array("_p").alias("scaled"))


def samples_vector_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-index positions with at most 4 distinct values; writes the category map table."""
    df = parsed_samples(spark, base_dir).withColumn("vec", to_vector("features"))
    model = VectorIndexer(inputCol="vec", outputCol="_idx", maxCategories=4).fit(df)
    maps = [(int(pos) + 1, float(v), int(i)) for pos, m in model.categoryMaps.items() for v, i in m.items()]
    write_table(spark.createDataFrame(maps, "position int, value double, index int"),
                output_path(spark, "samples", f"category-maps-{_tag(base_dir, 'vi4')}"))
    return model.transform(df).select("sample_id", to_array("_idx").alias("features"))


def samples_chi_square_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the category-code position (1..4) most dependent on the label; writes the test table."""
    df = parsed_samples(spark, base_dir)
    codes = df.select("label", to_vector(F.slice("features", 1, 4)).alias("codes"))
    tests = ChiSquareTest.test(codes, "codes", "label", flatten=True)
    table = tests.select(
        (F.col("featureIndex") + 1).cast("int").alias("position"),
        F.col("statistic").cast("double"), F.col("pValue").cast("double").alias("p_value"),
        F.col("degreesOfFreedom").cast("int").alias("dof"),
    )
    stored = write_table(table, output_path(spark, "samples", f"chi-square-{_tag(base_dir, 'chi')}"))
    best = stored.orderBy(F.col("p_value").asc(), F.col("statistic").desc(), F.col("position").asc()).first()
    pos = int(best["position"])
    return df.select("sample_id", F.lit(pos).alias("position"), F.col("features")[pos - 1].alias("value"))


def _label_centroids(df: DataFrame) -> DataFrame:
    """Mean feature vector of each label, numbered by label, in blocks: (block, centers)."""
    means = df.select("label", F.posexplode("features").alias("p", "x")).groupBy("label", "p").agg(F.avg("x").alias("m"))
    per_label = means.groupBy("label").agg(F.sort_array(F.collect_list(F.struct("p", "m")))["m"].alias("center"))
    cluster = (F.col("number") - 1).cast("int")
    numbered = global_row_number(per_label, ["label"], "number").select(cluster.alias("cluster"), "center")
    block = F.floor(F.col("cluster") / CENTROIDS_PER_BLOCK).cast("int").alias("block")
    return numbered.groupBy(block).agg(F.collect_list(F.struct("cluster", "center")).alias("centers"))


def _centroid_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    df = parsed_samples(spark, base_dir)
    blocks = write_table(_label_centroids(df), output_path(spark, "samples", f"label-centroids-{_tag(base_dir, 'centroids')}"))
    last = blocks.agg(F.max("block")).first()[0] or 0
    rows = df.select("sample_id", "features", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("block"))
    near = rows.join(blocks, "block").select("sample_id", nearest_center(F.col("features"), F.col("centers")).alias("near"))
    return near.groupBy("sample_id").agg(F.min("near").alias("near")).select("sample_id", "near.cluster", "near.dist")


def sample_centroid_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest per-label mean centroid of each sample and its squared distance."""
    return _centroid_assignments(spark, base_dir)


def sample_cluster_top_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 samples closest to each per-label centroid."""
    top = top_members(_centroid_assignments(spark, base_dir), "cluster", ["dist", "sample_id"], 20)
    return top.select("cluster", F.col("rank").cast("int"), "sample_id", "dist")


def sample_kmeans_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five Euclidean k-means clusters numbered by smallest sample_id; writes centroids and sizes."""
    df = parsed_samples(spark, base_dir)
    assigned, centers = kmeans_assign(df, "sample_id", "features", 5, 100, SEED)
    tag = _tag(base_dir, "kmeans5")
    write_table(spark.createDataFrame([(i, c) for i, c in enumerate(centers)], "cluster int, center array<double>"),
                output_path(spark, "samples", f"kmeans-centroids-{tag}"))
    stored = write_table(assigned.select("sample_id", "cluster", "dist"),
                         output_path(spark, "samples", f"kmeans-assignments-{tag}"))
    write_table(stored.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")),
                output_path(spark, "samples", f"kmeans-sizes-{tag}"))
    return stored


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    tagged = random_split(df, [0.7, 0.3], SPLIT_SEED, ["sample_id"], ["train", "test"])
    return tagged.where("split = 'train'").drop("split"), tagged.where("split = 'test'").drop("split")


def samples_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial naive Bayes on a 70/30 split; writes test predictions, returns accuracy."""
    df = parsed_samples(spark, base_dir)
    negative = F.exists("features", lambda x: x < 0)
    tag = _tag(base_dir, "nb")
    write_table(df.where(negative).select("sample_id"), output_path(spark, "samples", f"nb-negative-{tag}"))
    usable = df.where(~negative).withColumn("vec", to_vector("features"))
    train, test = _split(usable)
    model = NaiveBayes(smoothing=1.0, modelType="multinomial", featuresCol="vec").fit(train)
    preds = write_table(model.transform(test).select("sample_id", "label", "prediction"),
                        output_path(spark, "samples", f"nb-predictions-{tag}"))
    return supervised.accuracy_table(preds, "label", "prediction")


def _binary_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    df = parsed_samples(spark, base_dir).where(F.col("label").isin(0.0, 1.0))
    return df.withColumn("vec", to_vector("features"))


def _logistic_path(spark: SparkSession, base_dir: str, params: dict) -> str:
    return output_path(spark, "models", f"samples-logistic-{_tag(base_dir, sorted(params.items()))}")


def fit_binary_logistic(spark: SparkSession, base_dir: str, fit_params: dict | None = None):
    """Fit (or load) the binary logistic model; fit-time params win over the defaults.

    The objective history is written beside the model when it is fitted.
    """
    params = dict(LOGISTIC_PARAMS)
    params.update(fit_params or {})
    path = _logistic_path(spark, base_dir, params)
    if read_if_present(spark, f"{path}/data") is not None:
        return LogisticRegressionModel.load(path)
    lr = LogisticRegression(featuresCol="vec", **LOGISTIC_PARAMS)
    overrides = {lr.getParam(k): v for k, v in (fit_params or {}).items()}
    model = lr.fit(_binary_rows(spark, base_dir), overrides) if overrides else lr.fit(_binary_rows(spark, base_dir))
    model.write().overwrite().save(path)
    history = list(enumerate(float(v) for v in model.summary.objectiveHistory))
    write_table(spark.createDataFrame(history, "iteration int, objective double"),
                output_path(spark, "samples", f"logistic-objective-{_tag(base_dir, sorted(params.items()))}"))
    return model


def binary_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    model = fit_binary_logistic(spark, base_dir)
    scored = model.transform(_binary_rows(spark, base_dir))
    return scored.select("sample_id", "label", to_array("probability")[1].alias("probability"), "prediction")


def samples_logistic_binomial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary elastic-net logistic regression of class 1 against class 0; writes its report."""
    model = fit_binary_logistic(spark, base_dir)
    tag = _tag(base_dir, "logistic-report")
    coefs = [("intercept", float(model.intercept))] + [
        (f"f{i + 1}", float(w)) for i, w in enumerate(model.coefficients.toArray())
    ]
    write_table(spark.createDataFrame(coefs, "term string, weight double"),
                output_path(spark, "samples", f"logistic-coefficients-{tag}"))
    return binary_scores(spark, base_dir)


def samples_binomial_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC points (with (0,0) and (1,1) added) and the trapezoid AUC on every row."""
    return metrics.roc_curve(binary_scores(spark, base_dir))


def samples_best_f1_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Threshold with the best F1 (ties to the larger); stores the model with that threshold."""
    result = write_table(metrics.best_f1(binary_scores(spark, base_dir)),
                         output_path(spark, "samples", f"best-f1-{_tag(base_dir, 'f1')}"))
    row = result.first()
    if row is not None and row["threshold"] is not None:
        model = fit_binary_logistic(spark, base_dir)
        # The model predicts 1 above its threshold, so that lies halfway to the next lower score.
        lower = binary_scores(spark, base_dir).where(F.col("probability") < row["threshold"]).agg(F.max("probability")).first()[0]
        model.setThreshold((float(row["threshold"]) + (lower or 0.0)) / 2)
        model.write().overwrite().save(output_path(spark, "models", f"samples-logistic-best-f1-{_tag(base_dir)}"))
    return result


def samples_logistic_multinomial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Softmax regression over the three classes; writes coefficients and intercepts."""
    df = parsed_samples(spark, base_dir).withColumn("vec", to_vector("features"))
    model = LogisticRegression(featuresCol="vec", family="multinomial", **LOGISTIC_PARAMS).fit(df)
    coef = model.coefficientMatrix.toArray()
    rows = [(int(c), f"f{j + 1}", float(coef[c][j])) for c in range(coef.shape[0]) for j in range(coef.shape[1])]
    rows += [(int(c), "intercept", float(v)) for c, v in enumerate(model.interceptVector.toArray())]
    write_table(spark.createDataFrame(rows, "class int, term string, weight double"),
                output_path(spark, "samples", f"softmax-coefficients-{_tag(base_dir, 'mlr')}"))
    scored = model.transform(df)
    return scored.select("sample_id", "label", to_array("probability").alias("probability"), "prediction")


def _tree_inputs(spark: SparkSession, base_dir: str):
    df = parsed_samples(spark, base_dir).withColumn("vec", to_vector("features"))
    return _split(df)


def _fit_classifier(spark: SparkSession, base_dir: str, kind: str):
    train, test = _tree_inputs(spark, base_dir)
    if kind == "tree":
        est = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, seed=SEED)
    else:
        est = RandomForestClassifier(numTrees=10, impurity="gini", maxDepth=5, maxBins=32, seed=SEED)
    model = supervised.fit_indexed_classifier(train, est, max_categories=4)
    return model, test


def _classify_job(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    model, test = _fit_classifier(spark, base_dir, kind)
    tag = _tag(base_dir, kind, "classify")
    model.write().overwrite().save(output_path(spark, "models", f"samples-{kind}-classifier-{tag}"))
    preds = write_table(supervised.classify(model, test, "sample_id"),
                        output_path(spark, "samples", f"{kind}-predictions-{tag}"))
    write_table(supervised.accuracy_table(preds, "label", "predicted_label"),
                output_path(spark, "samples", f"{kind}-accuracy-{tag}"))
    return preds


def samples_decision_tree_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision tree (Gini, depth 5) with label and feature indexing on a 70/30 split."""
    return _classify_job(spark, base_dir, "tree")


def samples_random_forest_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest of 10 trees with label and feature indexing on a 70/30 split."""
    return _classify_job(spark, base_dir, "forest")


def _regress_job(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    train, test = _tree_inputs(spark, base_dir)
    if kind == "tree":
        est = DecisionTreeRegressor(impurity="variance", maxDepth=5, maxBins=32, seed=SEED)
    else:
        est = RandomForestRegressor(numTrees=20, impurity="variance", maxDepth=5, maxBins=32, seed=SEED)
    model = supervised.fit_indexed_regressor(train, est, max_categories=4)
    tag = _tag(base_dir, kind, "regress")
    preds = write_table(model.transform(test).select("sample_id", "label", "prediction"),
                        output_path(spark, "samples", f"{kind}-regression-{tag}"))
    write_table(supervised.rmse_table(preds, "label", "prediction"),
                output_path(spark, "samples", f"{kind}-rmse-{tag}"))
    return preds


def samples_decision_tree_regress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression tree (variance, depth 5) with detected categorical positions on a 70/30 split."""
    return _regress_job(spark, base_dir, "tree")


def samples_random_forest_regress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest regression of 20 trees with detected categorical positions on a 70/30 split."""
    return _regress_job(spark, base_dir, "forest")


def samples_tree_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes of the fitted decision tree and random forest classifiers."""
    parts = []
    for kind in ("tree", "forest"):
        model, _ = _fit_classifier(spark, base_dir, kind)
        path = output_path(spark, "models", f"samples-{kind}-nodes-{_tag(base_dir, kind)}")
        parts.append(supervised.tree_nodes(spark, model.stages[2], path, kind))
    return parts[0].unionByName(parts[1])


# Euclidean similarity search: buckets four times the distance threshold wide, which is the
# least for joins to find every pair, and bands of eight projections.  Signatures have thirty bands.
EUCLIDEAN_THRESHOLD = 0.5
RECALL_THRESHOLDS = (0.5, 1.5)


def _euclidean_lsh(threshold: float) -> EuclideanLSH:
    return EuclideanLSH(dim=WIDTH, bucket_length=4 * threshold, rows_per_band=8, num_bands=30, seed=SEED)


def sample_projection_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-projection bucket signatures and band keys of each sample vector."""
    lsh = _euclidean_lsh(EUCLIDEAN_THRESHOLD)
    signed = lsh.signatures(spread(parsed_samples(spark, base_dir)), "sample_id", "features")
    return signed.select(F.col("id").alias("sample_id"), "signature", "bands")


def close_samples(df: DataFrame, threshold: float) -> DataFrame:
    """Pairs of a class 1 and a class 2 sample closer than ``threshold``, found through shared buckets of random projections."""
    a = df.where(F.col("label") == 1.0)
    b = df.where(F.col("label") == 2.0)
    pairs = _euclidean_lsh(threshold).join(a, b, "sample_id", "sample_id", "features", threshold)
    return pairs.select(F.col("id_a").alias("sample_id_a"), F.col("id_b").alias("sample_id_b"), "distance")


def sample_euclidean_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class 1 / class 2 sample pairs closer than 0.5, found through shared buckets of random projections."""
    return close_samples(spread(parsed_samples(spark, base_dir)), EUCLIDEAN_THRESHOLD)


def true_pairs(spark: SparkSession, base_dir: str, threshold: float) -> DataFrame:
    """``threshold, n_true``: the exact number of close class 1 / class 2 pairs, counted once and kept."""

    def count() -> DataFrame:
        df = parsed_samples(spark, base_dir)
        n_true = count_close_pairs(df.where("label = 1"), df.where("label = 2"), threshold)
        return spark.createDataFrame([(threshold, n_true)], "threshold double, n_true long")

    return stored_table(spark, output_path(spark, "samples", f"true-pairs-{_tag(base_dir, threshold)}"), count)


def sample_euclidean_join_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of all true close pairs that the approximate join finds, for two thresholds."""
    df, parts = spread(parsed_samples(spark, base_dir)), []
    for threshold in RECALL_THRESHOLDS:
        n_true = F.lit(true_pairs(spark, base_dir, threshold).first()["n_true"])
        parts.append(close_samples(df, threshold).agg(
            F.lit(threshold).alias("threshold"), n_true.alias("n_true"), F.count("*").alias("n_found"), (F.count("*") / F.nullif(n_true, F.lit(0))).alias("recall")))
    return parts[0].unionByName(parts[1])


def sample_euclidean_self_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unordered sample pairs closer than 0.5, each once with the smaller id first."""
    df = spread(parsed_samples(spark, base_dir))
    pairs = _euclidean_lsh(EUCLIDEAN_THRESHOLD).join(df, df, "sample_id", "sample_id", "features",
                                                     EUCLIDEAN_THRESHOLD, self_join=True)
    return pairs.select(F.col("id_a").alias("sample_id_a"), F.col("id_b").alias("sample_id_b"), "distance")


def euclidean_neighbors(df: DataFrame, key: list[float], k: int = 2) -> DataFrame:
    key_value = F.array(*[F.lit(float(v)) for v in key])
    near = _euclidean_lsh(EUCLIDEAN_THRESHOLD).nearest(df, "sample_id", "features", key_value, k)
    ranked = near.withColumn("rank", F.row_number().over(Window.orderBy("distance", "id")).cast("int"))
    return ranked.select("rank", F.col("id").alias("sample_id"), "distance")


def sample_euclidean_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two samples nearest to the features of the sample with the smallest id."""
    df = parsed_samples(spark, base_dir)
    first = df.orderBy("sample_id").select("features").first()
    if first is None:
        return spark.createDataFrame([], "rank int, sample_id bigint, distance double")
    return euclidean_neighbors(df, [float(v) for v in first["features"]], 2)
