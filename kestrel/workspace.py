"""Where jobs keep the tables and models they write.

Every job that stores a side output (a fitted model, a quarantine table, a vocabulary)
writes it below one per-session folder inside the cluster's shared checkpoint
directory (``spark.checkpoint.dir``).  The folder is created once per session and
remembered in the session conf, so later jobs of the same session can find models
stored by earlier ones.  Nothing outside that folder is ever written or removed.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

_WORK_KEY = "kestrel.work.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint directory, setting one only when unset.

    On a cluster the directory must be configured (it has to be a shared file system);
    only a local-mode session without one gets a fresh folder under the system temp dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="kestrel-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Per-session output folder under the checkpoint directory."""
    existing = spark.conf.get(_WORK_KEY, None)
    if existing:
        return existing
    path = f"{checkpoint_dir(spark).rstrip('/')}/kestrel-{uuid.uuid4().hex[:12]}"
    spark.conf.set(_WORK_KEY, path)
    return path


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named output inside the session's work folder."""
    return "/".join([work_dir(spark)] + [p.strip("/") for p in parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path inside the session's work folder."""
    return f"{output_path(spark, *parts)}-{uuid.uuid4().hex[:8]}"


def _files_of(path: str) -> str:
    """Names, sizes and modification times of a table's files, as one short text."""
    try:
        files = SparkSession.active().read.format("binaryFile").load(path)
    except AnalysisException:
        return path
    return f"{path}:{files.agg(F.count('*'), F.bit_xor(F.xxhash64('path', 'length', 'modificationTime'))).first()}"


def fingerprint(*items: object) -> str:
    """Short digest of job inputs and parameters, used to name reusable outputs.

    A table path stands for the files it has now, so outputs made before the table
    changed are not used again.
    """
    parts = (_files_of(i) if isinstance(i, str) and i.endswith(".parquet") else repr(i) for i in items)
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet output written earlier in this session, or None when absent."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def load_model(loader, path: str):
    """Load a stored Spark ML model, or None when nothing is stored at ``path``."""
    try:
        SparkSession.active().read.text(f"{path}/metadata")
    except AnalysisException:
        return None
    return loader.load(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh folder next to ``path`` and read it back.

    Each call gets its own folder (``path`` plus a unique suffix), so a job never
    overwrites or removes earlier output.  Reading back cuts the lineage: downstream
    steps start from stored files instead of recomputing the plan, and survive the
    loss of executors that held shuffle data.
    """
    target = f"{path}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def stored_table(spark: SparkSession, path: str, build) -> DataFrame:
    """Return the table at ``path``, building and writing it first if it is missing.

    Used for intermediates that several jobs of one session read (parsed inputs,
    current ratings, factor tables); their paths carry a fingerprint of the input path
    files and parameters.
    """
    existing = read_if_present(spark, path)
    if existing is not None:
        return existing
    build().write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
