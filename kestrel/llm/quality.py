"""Rule-based text quality: one table of thresholds, compiled into one Spark projection.

All measures are DataFrame expressions over the words and lines of a text.  Repeated
five-word windows are found inside the row: window hashes are sorted with their places,
equal neighbours are repeats, and the words they cover are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import table_path

WINDOW_WORDS = 5

# Frequent words of English, German, French and Spanish running text.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "als auf das dem den der des die ein eine für im ist mit nicht und von zu "
    "au avec dans du est et il le les ne pas pour que qui sur un une "
    "con de del el en la las lo los no para por se su y"
).split()

# measure, lowest and highest value allowed
THRESHOLDS = [
    ("n_words", 10, None),
    ("100 * n_repeat_words / n_words", None, 20),
    ("word_chars / n_words", 2, 20),
    ("n_symbols / n_words", None, 0.25),
    ("n_dup_lines / n_lines", None, 0.4),
    # One is added, so that a short text is not judged by a single missing stop word.
    ("(n_stop_words + 1) / n_words", 0.03, None),
]
_BASE_RULES = 2  # the first rules alone make up ``base_failed``


def _repeated_windows(hashes: Column) -> Column:
    """Places of the windows whose hash occurs more than once, in order."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(every: Column) -> Column:
        same = lambda window, k: F.get(every, k)["h"] == window["h"]
        again = lambda window, k: F.when(same(window, k - 1) | same(window, k + 1), window["i"])
        return F.array_sort(F.array_compact(F.transform(every, again)))

    return F.transform(F.array(placed), repeated)[0]  # a lambda's argument is computed once


def _covered_words(places: Column) -> Column:
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(
        places, start,
        lambda done, i: F.struct(
            (done["n"] + i + WINDOW_WORDS - F.greatest(i, done["upto"])).alias("n"), (i + WINDOW_WORDS).alias("upto")
        ),
        lambda done: done["n"],
    )


def text_measures(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the thresholds use; a null text has no words or lines."""
    stops = STOP_WORDS + [w.capitalize() for w in STOP_WORDS]
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", text.alias("text"), F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    size = F.size("words")
    window = lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW_WORDS)))
    rows = rows.select(
        "doc_id",
        size.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(stops))).cast("long").alias("n_stop_words"),
        F.when(size > WINDOW_WORDS, F.transform(F.sequence(F.lit(0), size - WINDOW_WORDS), window)).alias("windows"),
    )
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    covered = F.when(repeats, _covered_words(_repeated_windows(F.col("windows")))).otherwise(F.lit(0).cast("long"))
    return rows.withColumn("n_repeat_words", covered).drop("windows")


def broken_rules(thresholds: list[tuple]) -> Column:
    """Number of thresholds that a row of measures breaks; a ratio over nothing breaks none."""
    checks = []
    for measure, lowest, highest in thresholds:
        value = F.expr(measure.replace("/ n_", "/ nullif(n_") + ", 0)" if "/ n_" in measure else measure)
        checks += [value < lowest] if lowest is not None else []
        checks += [value > highest] if highest is not None else []
    return sum((F.coalesce(c, F.lit(False)).cast("int") for c in checks), F.lit(0))


def judge_quality(documents: DataFrame, thresholds: list[tuple] = THRESHOLDS) -> DataFrame:
    """Measures of every row of ``documents(doc_id, text)``, ``base_failed`` and ``kept``."""
    return text_measures(documents).withColumns(
        {"base_failed": broken_rules(thresholds[:_BASE_RULES]) > 0, "kept": broken_rules(thresholds) == 0}
    )


def rate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(spark.read.parquet(table_path(base_dir, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "n_stop_words"
    )
