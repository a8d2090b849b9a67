"""Credentials in text, told apart by who else has them.

Three kinds of strings look like credentials by themselves: values assigned to a key word
(``assign``), cloud access ids (``access``) and long hexadecimal runs (``hex``).  Any other
long mix of letters and digits might be one or not.  The corpus decides: every candidate
value is hashed and counted by distinct repositories and distinct owners.  A value that
many owners carry, or that one has in very many repositories, is a copied example; one that
a single owner or two have in some repositories looks live.
Live-looking mixes are reported as ``token`` spans beside the three fixed kinds.

Everything is built from DataFrame expressions.  Candidate tables hold hashes, never the
values themselves.  Values are first counted within an owner, so an example that a third
of all documents repeat reaches the last aggregation as one row per owner and task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import table_path
from kestrel.workspace import output_path, write_table

EXAMPLE_OWNERS = 3  # a value that so many owners carry is an example
EXAMPLE_REPOSITORIES = 50  # and so is one found in so many repositories

# kind, quick test, full pattern, group that holds the value, fewest characters of it
KINDS = [
    (
        "assign",
        r"""(?i)(?:word|passwd|secret|token|key)["']?\x20*[:=]""",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 8,
    ),
    ("access", "AKIA", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]{32}", "[0-9a-f]+", 0, 32),
    ("token", "[A-Za-z0-9+/_-]{20}", "[A-Za-z0-9+/_-]+", 0, 20),
]
_FIXED = 3  # the first three kinds need no proof from the corpus
_BLOCK = 256
_SPAN = "array<struct<start:int,kind:int,end:int,value_start:int,value_hash:bigint>>"
_PLACE = "array<struct<start:int,kind:int,end:int>>"


def _gather(parts: Column, kind: str, add: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Join the arrays (of type ``kind``) that a walk over ``parts`` yields.

    ``add`` gets the place reached so far and a part, and returns the next place and an
    array.  As an array is copied whenever something is added to it, results are kept in
    blocks of ``_BLOCK`` parts.
    """

    def step(done: Column, part: Column) -> Column:
        upto, found = add(done["upto"], part)
        return F.struct(upto.alias("upto"), F.concat(done["found"], found).alias("found"))

    def walk(every: Column) -> Column:
        def block(done: Column, number: Column) -> Column:
            begin = F.struct(done["upto"].alias("upto"), F.array().cast(kind).alias("found"))
            joined = lambda inner: F.struct(inner["upto"].alias("upto"), F.concat(done["found"], F.array(inner["found"])).alias("found"))
            return F.aggregate(F.slice(every, number * _BLOCK + 1, _BLOCK), begin, step, joined)

        begin = F.struct(F.lit(0).alias("upto"), F.array().cast(f"array<{kind}>").alias("found"))
        blocks = F.sequence(F.lit(0), F.floor(F.size(every) / _BLOCK).cast("int"))
        return F.aggregate(blocks, begin, block, lambda done: F.flatten(done["found"]))

    return F.transform(F.array(parts), walk)[0]  # a lambda's argument is computed once


def _spans(text: Column, kind: int) -> Column:
    """Spans of one kind in code points.  The text between matches gives their places."""
    _, quick, pattern, group, fewest = KINDS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), values.alias("value"))

    def add(upto: Column, part: Column) -> tuple[Column, Column]:
        start = upto + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        size = F.length(part["value"])
        fits = size >= fewest
        if kind >= _FIXED:
            fits = fits & part["value"].rlike("[0-9]") & part["value"].rlike("[A-Za-z]")
        span = F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
            (end - size).alias("value_start"), F.xxhash64(part["value"]).alias("value_hash"),
        )
        return end, F.when(fits, F.array(span).cast(_SPAN)).otherwise(F.array().cast(_SPAN))

    return F.when(text.rlike(quick), _gather(parts, _SPAN, add)).otherwise(F.array().cast(_SPAN))


def candidate_spans(text: Column) -> Column:
    """All spans of a text, by start and then kind; a ``token`` that meets another kind is left out."""
    every = F.array_sort(F.concat(*(_spans(text, kind) for kind in range(len(KINDS)))))
    follow = lambda spans: F.transform(spans, lambda span, k: F.struct(span.alias("span"), F.get(spans, k + 1)["start"].alias("next")))

    def add(upto: Column, part: Column) -> tuple[Column, Column]:
        # ``upto`` is where the other kinds end so far; tokens don't overlap, so only another
        # kind can begin before a token's end.
        span, fixed = part["span"], part["span"]["kind"] < _FIXED
        alone = (upto <= span["start"]) & (F.coalesce(part["next"], span["end"]) >= span["end"])
        kept = F.when(fixed | alone, F.array(span).cast(_SPAN)).otherwise(F.array().cast(_SPAN))
        return F.when(fixed, F.greatest(upto, span["end"])).otherwise(upto), kept

    return _gather(F.transform(F.array(every), follow)[0], _SPAN, add)


def scan(documents: DataFrame, owner: str, repository: str) -> tuple[DataFrame, DataFrame]:
    """Scan ``documents.text`` and count the owners of every candidate.

    Returns the rows (``row, doc_id, text_hash, spans``; one for each document) and the
    candidates (``row, text_hash``, the span's fields, ``owners``, ``repositories`` and ``live``).
    Null texts have no spans; a null owner or repository counts as one of its own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        candidate_spans(text).alias("spans"),
    )
    rows = write_table(rows, output_path(documents.sparkSession, "secret-candidates"))
    candidates = rows.where("size(spans) > 0").select("row", "text_hash", "owner", "repository", F.inline("spans"))
    carried = (
        candidates.groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    candidates = candidates.drop("owner", "repository").join(carried, "value_hash")
    return rows, candidates.withColumn("live", (F.col("owners") < EXAMPLE_OWNERS) & (F.col("repositories") < EXAMPLE_REPOSITORIES))


def _listed(spans: Column) -> Column:
    kinds = F.array(*(F.lit(k[0]) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credential spans of every document, with its source as owner.

    Returns ``doc_id``, the number of spans of each fixed kind, their digest, all ``spans``
    as ``kind:start:end``, and how many look live or are examples.
    """
    rows, candidates = scan(spark.read.parquet(table_path(base_dir, "documents")), "source", "doc_id")
    judged = candidates.groupBy("row").agg(
        F.collect_list(F.when(F.col("live") & (F.col("kind") >= _FIXED), F.struct("start", "kind", "end"))).alias("tokens"),
        F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_example"),
    )
    fixed = F.transform(F.filter("spans", lambda s: s["kind"] < _FIXED), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind][0]}")
    none = F.array().cast(_PLACE)
    return rows.join(judged, "row", "left").select(
        "doc_id", *(count(kind) for kind in range(_FIXED)),
        F.sha2(_listed(fixed), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat(fixed.cast(_PLACE), F.coalesce("tokens", none)))).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_example", F.lit(0)).alias("n_example"),
    )


def mask_live_secrets(documents: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Replace the value of every live-looking credential by ``<secret>``; all rows and columns stay."""
    _, candidates = scan(documents, owner, repository)
    live = candidates.where("live").groupBy("text_hash").agg(F.array_sort(F.collect_set(F.struct("value_start", "end"))).alias("live"))
    live = write_table(live, output_path(documents.sparkSession, "live-secrets"))

    text = F.col("document.text")

    size = F.length(text)

    def cut(upto: Column, span: Column) -> tuple[Column, Column]:
        kept = F.substring(text, upto + 1, F.greatest(span["value_start"] - upto, F.lit(0)))
        mark = F.when((span["value_start"] >= upto) & (span["value_start"] < size), "<secret>").otherwise("")
        return F.greatest(span["end"], upto), F.array(kept, mark)

    end = F.struct(size.alias("value_start"), size.alias("end"))
    pieces = _gather(F.concat("live", F.array(end)), "array<string>", cut)
    masked = F.when(F.col("live").isNotNull(), F.array_join(pieces, "")).otherwise(text)
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("text").alias("text_hash")).join(live, "text_hash", "left")
    return rows.select(F.col("document").withField("text", masked).alias("document")).select("document.*")
