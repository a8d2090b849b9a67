"""Near-duplicate documents by 64-bit SimHash fingerprints and Burkhard-Keller trees.

A fingerprint bit is the majority vote of the text's shingle hashes, so near copies
differ in a few bits only.  Fingerprints within ``RADIUS`` bits are linked, and linked
documents form one group however long the chain.

Distinct fingerprints are dealt to shards.  The 64 bits are cut into eight bytes; two
fingerprints that differ in at most two bits agree in at least six whole bytes, so each
fingerprint joins the 28 shards named by six of its bytes, and every close pair meets in
one of them.  The members of a shard differ in two bytes only: no shard can hold more
than 65,536 of them, whatever one source or one much-copied text contributes.  Each
shard's members form a tree whose children are keyed by their integer Hamming distance
to the parent; a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.components import component_roots
from kestrel.llm.spans import LOWER, text_bytes
from kestrel.sources.tables import table_path
from kestrel.workspace import output_path, write_table

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
_BYTES = 8


def _majority(hashes: list[int]) -> int:
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def text_fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a lower-cased UTF-8 text; one without words gets 0."""
    parts = text.split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    if len(parts) <= words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = list(accumulate(len(p) + 1 for p in parts))
    digest = xxhash.xxh64_intdigest
    return _majority([digest(joined[i : j - 1], SEED) for i, j in zip([0, *ends], ends[words - 1 :])])


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text as a signed long with the same 64 bits; null has no words."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        borders = offsets.tolist()
        prints = [text_fingerprint(LOWER[data[i:j]].tobytes(), words) for i, j in zip(borders, borders[1:])]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return compute(text)


def _distance(a: int, b: int) -> int:
    return ((a ^ b) & (1 << 64) - 1).bit_count()  # one of them may be negative


class DistanceTree:
    """Burkhard-Keller tree: a node's children are keyed by their Hamming distance to it."""

    def __init__(self):
        self.root: list | None = None

    def near(self, value: int, radius: int) -> list[int]:
        found, stack = [], [self.root] if self.root else []
        while stack:
            member, children = stack.pop()
            distance = _distance(member, value)
            if distance <= radius:
                found.append(member)
            stack += [child for edge, child in children.items() if abs(edge - distance) <= radius]
        return found

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        member, children = self.root
        while distance := _distance(member, value):
            if distance not in children:
                children[distance] = [value, {}]
                return
            member, children = children[distance]


def _link_shard(members: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Each member that has links, with the smallest member linked to it through the shard."""
    tree, parent = DistanceTree(), {}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in members:
        parent[value] = value
        for other in tree.near(value, radius):
            a, b = top(value), top(other)
            parent[max(a, b)] = min(a, b)
        tree.add(value)
    return ((value, low) for value in members if (low := top(value)) != value)


def _search_shards(radius: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by shard; a shard cut by the end of a batch waits for the rest."""
        rest = np.zeros((2, 0), np.int64)
        for batch in _with_end(batches):
            rows = rest if batch is None else np.hstack([rest, np.stack([c.to_numpy() for c in batch.columns])])
            cuts = np.flatnonzero(np.diff(rows[0])) + 1
            borders = np.concatenate([[0], cuts, [rows.shape[1]]]) if batch is None else np.concatenate([[0], cuts])
            rest = rows[:, borders[-1] :]
            links = [
                link
                for k in np.flatnonzero(np.diff(borders) > 1)
                for link in _link_shard(rows[1, borders[k] : borders[k + 1]].tolist(), radius)
            ]
            high, low = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64())], ["high", "low"])

    return search


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _shards(print_column: str) -> Column:
    """Names of the 28 shards of a fingerprint: which six bytes, and what they hold."""
    masks = [sum(0xFF << 8 * b for b in kept) for kept in combinations(range(_BYTES), _BYTES - RADIUS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.xxhash64(F.lit(i), F.col(print_column).bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))


def fingerprint_groups(prints: DataFrame) -> DataFrame:
    """``prints(doc_id, print)`` -> ``(print, component_id)``, one row per distinct fingerprint.

    ``component_id`` is the smallest ``doc_id`` of the group; null ids take part in the
    links but never name a group that has another id.
    """
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("least"))
    sharded = distinct.select(F.explode(_shards("print")).alias("shard"), "print")
    links = sharded.repartition("shard").sortWithinPartitions("shard").mapInArrow(_search_shards(RADIUS), "high long, low long")
    roots = component_roots(links.distinct())
    rooted = distinct.join(roots, F.col("print") == F.col("node"), "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rooted.join(named, "root").select("print", "component_id")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, print, component_id`` for every row of ``documents(doc_id, text)``.

    Fingerprints are written once, so texts are read a single time.
    """
    spark = documents.sparkSession
    prints = write_table(documents.select("doc_id", fingerprints(F.col("text")).alias("print")), output_path(spark, "fingerprints"))
    return prints.join(fingerprint_groups(prints), "print").select("doc_id", "print", "component_id")


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(base_dir, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """The documents without near copies of a document with a smaller ``doc_id``.

    Rows without a ``doc_id`` stay.  Of exactly repeated rows one stays; rows that share
    an id but not the text are judged together and all stay or all go.
    """
    copies = near_duplicate_groups(documents).where("doc_id <> component_id").select(F.col("doc_id").alias("row"), F.lit(True).alias("named")).distinct()
    copies = write_table(copies, output_path(documents.sparkSession, "near-copies"))
    # Rows without an id get one each, which ``named`` keeps apart from real ids.
    row = F.coalesce("doc_id", F.monotonically_increasing_id())
    rows = documents.select(F.struct("*").alias("document"), row.alias("row"), F.col("doc_id").isNotNull().alias("named"), F.xxhash64("text").alias("text_hash"))
    rows = rows.join(copies, ["row", "named"], "left_anti")
    turn = F.row_number().over(Window.partitionBy("row", "named", "text_hash").orderBy("row"))
    return rows.withColumn("turn", turn).where("turn = 1").select("document.*")
