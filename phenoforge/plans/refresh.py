"""Incremental refresh of the curated event tables by occurrence id.

The stored state keeps the latest version of **every** occurrence id of both domains with a
``standard`` flag, not only the standard ones: an id whose newest version is no longer standard
must disappear, and an older version arriving in a later batch must not bring it back. The
curated tables are the state rows flagged standard.

Layout under ``root``::

    state/v=<n>/bucket=<k>/   state rows of hash bucket k as rewritten by batch n (0: initial build)
    log/                      one row per committed batch: version, high-water etl_load_time,
                              bounds and the buckets the batch rewrote

The state is hash-bucketed on the occurrence id, so a batch reads and rewrites only the buckets
its rows fall in; the state as of a version takes each bucket from the latest committed version
that wrote it.

A batch is committed by appending its log row after its state version is written. On restart
the last committed version is reopened and merging goes on from where it ended, whatever bounds the
call gives, so no row is skipped and no batch applied twice; an uncommitted version is simply
rewritten. An open-ended batch ends at the highest load time it held: the next call takes up rows
from that time on, and only those that the state does not have yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoforge.operators import curate
from phenoforge.schemas import CONDITION, PROCEDURE

STATE_COLUMNS = ["domain", "occurrence_id", "person_id", "concept_id", "event_date", "etl_load_time", "standard"]
STATE_SCHEMA = [
    "domain string",
    "occurrence_id bigint",
    "person_id bigint",
    "concept_id bigint",
    "event_date date",
    "etl_load_time timestamp_ntz",
    "standard boolean",
]
LOG_SCHEMA = (
    "version int, high_water timestamp_ntz, lower_bound timestamp_ntz, upper_bound timestamp_ntz, buckets array<int>"
)
STATE_BUCKETS = 64


def bucket_of(buckets: int):
    return F.pmod(F.xxhash64("domain", "occurrence_id"), F.lit(buckets)).cast("int")


def flagged_rows(cond_raw: DataFrame, proc_raw: DataFrame, concept: DataFrame) -> DataFrame:
    """Raw rows of both tables in the shared shape, each flagged standard for its domain."""
    parts = []
    for domain, raw in ((CONDITION, cond_raw), (PROCEDURE, proc_raw)):
        ids = curate.standard_concept_lookup(concept, domain).select(F.col("concept_id").alias("_sid"), F.lit(True).alias("_std"))
        rows = curate.unify_events(raw, domain)
        rows = rows.join(ids, rows["concept_id"] == ids["_sid"], "left")
        parts.append(rows.select(*STATE_COLUMNS[:-1], F.coalesce("_std", F.lit(False)).alias("standard")))
    return parts[0].unionByName(parts[1])


def refresh_incremental(
    spark: SparkSession,
    root: str,
    cond_raw: DataFrame,
    proc_raw: DataFrame,
    concept: DataFrame,
    cut: dt.datetime,
    batch_bounds: list[dt.datetime | None],
    buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Build the state from rows loaded before ``cut``, then merge rows loaded at or after it in
    batches ``[cut, b1), [b1, b2), ..., [bn, None)``. A later call goes on from the last committed
    batch. Returns the curated rows (standard only)."""
    root = root.rstrip("/")
    rows = flagged_rows(cond_raw, proc_raw, concept).withColumn("bucket", bucket_of(buckets))
    log = _log(spark, root)
    if not log:
        initial = upsert(rows.limit(0), rows.where(F.col("etl_load_time") < _ntz(cut)))
        initial.write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/state/v=0")
        _commit(spark, root, 0, None, cut, None, None)
        log = _log(spark, root)
    version = log[-1]["version"]
    for upper in batch_bounds:
        lower, open_ended = log[-1]["upper_bound"], log[-1]["upper_bound"] is None
        if open_ended:
            lower = log[-1]["high_water"]
        if upper is not None and lower is not None and upper <= lower:
            continue
        batch = rows if lower is None else rows.where(F.col("etl_load_time") >= _ntz(lower))
        if upper is not None:
            batch = batch.where(F.col("etl_load_time") < _ntz(upper))
        if open_ended:
            batch = unmerged(batch, state_as_of(spark, root, log))
            if batch.isEmpty():
                continue
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        # At most ``buckets`` small integers reach the driver.
        touched = sorted(r[0] for r in batch.select("bucket").distinct().collect())
        if touched:
            old = state_as_of(spark, root, log).where(F.col("bucket").isin(touched))
            merged = upsert(old, batch)
            merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/state/v={version + 1}")
        version += 1
        _commit(spark, root, version, lower, upper, touched, log[-1]["high_water"])
        log = _log(spark, root)
        batch.unpersist()
    return current_curated(spark, root)


def unmerged(rows: DataFrame, state: DataFrame) -> DataFrame:
    """The rows whose occurrence the state does not have in this or a later version."""
    known = state.select("domain", "occurrence_id", F.col("etl_load_time").alias("known_time"))
    same = ["domain", "occurrence_id"]
    return rows.join(known, same, "left").where("known_time is null or known_time < etl_load_time").select(rows.columns)


def upsert(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Latest version per (domain, occurrence_id) over the state and the new rows."""
    both = state.select(*STATE_COLUMNS, "bucket").unionByName(rows.select(*STATE_COLUMNS, "bucket"))
    latest = both.groupBy("domain", "occurrence_id", "bucket").agg(
        *curate.latest_fields(["person_id", "concept_id", "event_date", "standard"])
    )
    return latest.select(*STATE_COLUMNS, "bucket")


def state_as_of(spark: SparkSession, root: str, log: list) -> DataFrame:
    """The state after the last version of ``log``: each bucket from the latest version writing it."""
    owner: dict[int, int] = {}
    for r in log:
        for b in r["buckets"] or []:
            owner[b] = r["version"]
    schema = f"{', '.join(STATE_SCHEMA)}, bucket int"
    parts = [spark.read.schema(schema).parquet(f"{root}/state/v=0").where(~F.col("bucket").isin(list(owner) or [-1]))]
    by_version: dict[int, list[int]] = {}
    for b, v in owner.items():
        by_version.setdefault(v, []).append(b)
    for v, bs in sorted(by_version.items()):
        base = f"{root}/state/v={v}"
        parts.append(
            spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/bucket={b}" for b in sorted(bs)])
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _log(spark: SparkSession, root: str) -> list:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log").orderBy("version").collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise


def _ntz(value: dt.datetime):
    # Built from text so that no time zone is involved for zone-less load times.
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _commit(spark: SparkSession, root: str, version: int, lower, upper, touched, previous_high) -> None:
    """Append the batch's log row: the version now current, the highest load time merged so far
    and the buckets the version rewrote (none for the initial build, which wrote them all)."""
    if version == 0:
        high = spark.read.parquet(f"{root}/state/v=0").agg(F.max("etl_load_time")).collect()[0][0]
    elif touched:
        new_high = spark.read.parquet(f"{root}/state/v={version}").agg(F.max("etl_load_time")).collect()[0][0]
        high = max(h for h in (previous_high, new_high) if h is not None) if (previous_high or new_high) else None
    else:
        high = previous_high
    spark.createDataFrame([(version, high, lower, upper, touched)], LOG_SCHEMA).write.mode("append").parquet(
        f"{root}/log"
    )


def current_curated(spark: SparkSession, root: str) -> DataFrame:
    """The curated rows of the last committed state version."""
    log = _log(spark, root.rstrip("/"))
    if not log:
        raise RuntimeError(f"No committed state under {root}")
    state = state_as_of(spark, root.rstrip("/"), log)
    return state.where("standard").select(*STATE_COLUMNS[:-1])
