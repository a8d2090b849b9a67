"""Training shards of equal size, behind a fixed number of virtual slots.

Every text hashes to one of ``SLOTS`` slots and a stored map says which shard holds each
slot.  The bytes of the slots are summed once and the map is balanced over these few sums,
never over documents.  Slots never change, so rebalancing (after new data, or for another
number of shards) edits some entries of the map and moves only the documents behind them.
Each edit is stored as a new version and earlier versions stay readable.

Equal texts share a slot and so a shard.  A slot that outweighs a fair shard, as when one
text makes up a third of the table, is the exception: its entry lists a shard for each of
``GRAINS`` parts, told apart by the document's id.
"""

from __future__ import annotations

from collections import defaultdict
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ordering import global_row_number
from kestrel.sources.tables import table_path
from kestrel.workspace import fresh_path

SLOTS = 4_096
GRAINS = 64
SHARDS = 16
TOLERANCE = 0.01  # of a fair shard, by which the largest and smallest shard may differ
FILE_BYTES = 32 << 20

Entries = dict[int, list[int]]


def record_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _slot() -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(SLOTS)).cast("int")


def _grain() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(GRAINS)).cast("int")


def balance(loads: dict[int, list[int]], shards: int, current: Entries | None = None, tolerance: float = TOLERANCE) -> Entries:
    """Shards of every slot, given the bytes in each of its grains.

    Slots of the ``current`` entries stay where they are unless their shard is gone or too
    heavy; slots without an entry go to the lightest shard, the largest first.
    """
    current = current or {}
    fair = max(1, sum(map(sum, loads.values())) / shards)
    entries, units, weights = {}, defaultdict(set), [0] * shards

    def put(slot: int, part: int, shard: int) -> None:
        entries[slot][part] = shard
        units[shard].add((slot, part))
        weights[shard] += size[slot, part]

    size, homeless = {}, []
    for slot in range(SLOTS):
        grains, held = loads.get(slot, [0] * GRAINS), current.get(slot, [-1])
        parts = GRAINS if sum(grains) > fair else len(held)
        held = held * (parts // len(held))
        entries[slot] = held[:]
        for part, shard in enumerate(held):
            size[slot, part] = grains[part] if parts > 1 else sum(grains)
            if 0 <= shard < shards:
                put(slot, part, shard)
            else:
                homeless.append((slot, part))
    for slot, part in sorted(homeless, key=lambda unit: (-size[unit], unit)):
        put(slot, part, min(range(shards), key=lambda s: (weights[s], len(units[s]), s)))
    while True:
        low, high = min(range(shards), key=weights.__getitem__), max(range(shards), key=weights.__getitem__)
        gap = weights[high] - weights[low]
        movable = [unit for unit in units[high] if 0 < size[unit] < gap]
        if gap <= tolerance * fair or not movable:
            return entries
        unit = min(movable, key=lambda unit: (abs(2 * size[unit] - gap), unit))
        units[high].remove(unit)
        weights[high] -= size[unit]
        put(*unit, low)


def slot_loads(documents: DataFrame) -> dict[int, list[int]]:
    """Bytes in every grain of every slot: at most ``SLOTS * GRAINS`` numbers for a table of any size."""
    sums = documents.groupBy(_slot().alias("slot"), _grain().alias("grain")).agg(F.sum(record_size(F.col("text"))).alias("bytes"))
    loads: dict[int, list[int]] = defaultdict(lambda: [0] * GRAINS)
    for slot, grain, size in zip(*(c.to_pylist() for c in sums.toArrow().columns)):
        loads[slot][grain] = size
    return loads


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """``version, slot, shards, bytes`` of one version of the map (default: the last), None without any."""
    try:
        stored = spark.read.schema("version int, slot int, shards array<int>, bytes long").parquet(path)
    except AnalysisException:
        return None
    return stored.where(F.col("version") == (version or stored.agg(F.max("version")).first()[0]))


def edit_map(documents: DataFrame, path: str, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Balance the map at ``path`` for ``documents(doc_id, text)`` and store it as the next version."""
    spark = documents.sparkSession
    last = read_map(spark, path)
    rows = last.collect() if last else []
    loads = slot_loads(documents)
    entries = balance(loads, shards, {r.slot: r.shards for r in rows}, tolerance)
    version = rows[0].version + 1 if rows else 1
    edited = spark.createDataFrame([(slot, held, sum(loads[slot])) for slot, held in entries.items()], "slot int, shards array<int>, bytes long").coalesce(1)
    edited.write.mode("errorifexists").parquet(f"{path}/version={version}")
    return read_map(spark, path, version)


def assign_shards(documents: DataFrame, shard_map: DataFrame) -> DataFrame:
    """``document``, each row as a struct, with its ``virtual_slot`` and ``shard``.

    A null text hashes like any other value, and rows without an id share a grain.  The map
    has one row per slot, so every task can hold it.
    """
    rows = documents.select(F.struct("*").alias("document"), _slot().alias("virtual_slot"), _grain().alias("grain"))
    entries = F.broadcast(shard_map.select(F.col("slot").alias("virtual_slot"), "shards"))
    shard = F.get("shards", F.pmod("grain", F.size("shards")))
    return rows.join(entries, "virtual_slot").select("document", "virtual_slot", "grain", shard.alias("shard"))


def write_shards(documents: DataFrame, shard_map: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``documents`` to one folder per shard, in files of about ``file_bytes``, and read them back.

    Returns ``document``, ``virtual_slot`` and ``shard``.
    """
    rows = assign_shards(documents, shard_map)
    total, last = shard_map.agg(F.sum("bytes"), F.max(F.array_max("shards"))).first()
    file = F.pmod(F.xxhash64("virtual_slot", "grain"), F.lit(max(1, ceil(total / (last + 1) / file_bytes))))
    rows.withColumn("file", file).repartition("shard", "file").drop("grain", "file").write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(rows.drop("grain").schema).parquet(path)


def shard_documents(spark: SparkSession, base_dir: str, shards: int = SHARDS) -> DataFrame:
    """Write all documents to shards of nearly equal bytes and list where each one went.

    Returns ``doc_id``, its ``size`` and ``text_crc32`` as read from the shard, the ``law``
    that holds for the shards (``bytes``), ``shard``, ``slot`` (the place in the shard, in
    the order of ids), ``grown_shard`` (null: no law fixes it) and ``virtual_slot``.
    """
    documents = spark.read.parquet(table_path(base_dir, "documents"))
    shard_map = edit_map(documents, fresh_path(spark, "shard-map"), shards)
    stored = write_shards(documents, shard_map, fresh_path(spark, "shards"))
    text = F.col("document.text")
    rows = stored.select("document.doc_id", record_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), "shard", "virtual_slot")
    numbered = global_row_number(rows, ["shard", "doc_id", "text_crc32"], "number")
    first = numbered.groupBy("shard").agg(F.min("number").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("number") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
