"""A keyed table that always answers with the latest version of each key.

Batches are appended as their own Parquet folders (``batch=<id>``); a read merges all of them and keeps, per key, the row that is largest by the order
columns.  This is merge-on-read: an upsert writes only the batch (after collapsing it
to one row per key), never rewrites existing data, and never deletes anything.  Because
"keep the largest" is idempotent and order-independent, applying a batch twice, or
batches in any order or split, gives the same table.  A replayed micro-batch is
therefore simply written again; a write that died before committing left only Spark's
``_temporary`` folder, which readers ignore.

``compact()`` bounds the read cost without deleting anything: it writes the merged
table as a snapshot (``_snapshots/<uuid>``) and then appends a manifest row naming the
snapshot and the batches it covers.  Reads take the newest manifested snapshot plus
only the batches it does not cover (pruned by the ``batch`` partition column).  A crash
between the two writes leaves a snapshot no manifest names, which readers ignore.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.dedup import latest_per_key


class LatestByKeyTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str], schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.schema = schema

    def upsert(self, batch: DataFrame) -> None:
        """Merge ``batch`` into the table."""
        columns = self._columns()
        collapsed = latest_per_key(batch.select(*columns), self.keys, self.order).select(*columns)
        collapsed.write.mode("errorifexists").parquet(f"{self.path}/batch={uuid.uuid4().hex}")

    def _columns(self) -> list[str]:
        return [f.split()[0] for f in self.schema.split(",")]

    def _batches(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(self.schema + ", batch string").parquet(self.path)
        except AnalysisException:
            return None

    def _latest_snapshot(self):
        """(snapshot id, covered batch ids) of the newest manifest row, or None."""
        try:
            manifest = self.spark.read.parquet(f"{self.path}/_manifest")
        except AnalysisException:
            return None
        row = manifest.orderBy(F.col("created_ms").desc(), F.col("snapshot_id").desc()).first()
        return None if row is None else (row["snapshot_id"], list(row["covered"]))

    def current(self) -> DataFrame:
        """The table: one row per key, the latest over the newest snapshot and later batches."""
        columns = self._columns()
        batches = self._batches()
        snapshot = self._latest_snapshot()
        parts = []
        if snapshot is not None:
            snap_id, covered = snapshot
            parts.append(self.spark.read.schema(self.schema).parquet(f"{self.path}/_snapshots/{snap_id}"))
            if batches is not None:
                parts.append(batches.where(~F.col("batch").isin(covered)).select(*columns))
        elif batches is not None:
            parts.append(batches.select(*columns))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return latest_per_key(merged.select(*columns), self.keys, self.order).select(*columns)

    def compact(self) -> str | None:
        """Write the current table as a snapshot covering every committed batch; returns its id.

        The covered list has one entry per applied batch (batches, not rows), which is what
        the manifest row holds.
        """
        batches = self._batches()
        if batches is None:
            return None
        covered = [r["batch"] for r in batches.select("batch").distinct().collect()]
        snap_id = uuid.uuid4().hex
        table = self._current_of(batches, covered)
        table.write.mode("errorifexists").parquet(f"{self.path}/_snapshots/{snap_id}")
        row = [(snap_id, int(time.time() * 1000), covered)]
        self.spark.createDataFrame(row, "snapshot_id string, created_ms long, covered array<string>").write.mode(
            "errorifexists").parquet(f"{self.path}/_manifest/{snap_id}")
        return snap_id

    def _current_of(self, batches: DataFrame, covered: list[str]) -> DataFrame:
        """The merged table over ``covered``: the previous snapshot plus only the batches
        it does not already cover."""
        columns = self._columns()
        snapshot = self._latest_snapshot()
        wanted = F.col("batch").isin(covered)
        if snapshot is not None:
            wanted = wanted & ~F.col("batch").isin(snapshot[1])
        merged = batches.where(wanted).select(*columns)
        if snapshot is not None:
            merged = merged.unionByName(
                self.spark.read.schema(self.schema).parquet(f"{self.path}/_snapshots/{snapshot[0]}"))
        return latest_per_key(merged, self.keys, self.order).select(*columns)
