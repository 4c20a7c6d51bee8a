"""Session settings and small planning helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of a derived lookup table (definitions, concept sets, centroids) that may be broadcast.
# Beyond this bound the join falls back to a shuffle join, with adaptive skew handling.
DEFAULT_BROADCAST_ROWS = 2_000_000

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "phenoforge", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (AQE, UTC, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Streaming checkpoints, lineage cuts and staged tables live below it, so that they survive the
    loss of any executor. Raises when the setting is absent: a machine-local folder is never
    chosen silently.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return str(root).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and restart lineage from it."""
    spark = df.sparkSession
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def sized_lookup(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """Persist a derived lookup table, count it, and mark it for broadcast when small enough.

    Returns the (possibly broadcast-hinted) frame and its row count. The count is the size check
    behind every broadcast in the library; a larger table is joined by shuffle instead.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.count()
    return (F.broadcast(df) if n <= max_rows else df), n
