"""Structured Streaming jobs over the event feeds.

The feeds are the raw condition and procedure tables as folders of Parquet files that grow as
loads land; each job reads them with ``readStream`` in arrival order, in micro-batches of any size,
and keeps its output current in a folder below ``root`` together with its streaming checkpoint.
Every job returns the started query; the readers at the bottom give the output as a DataFrame.

Correctness never depends on batch boundaries or on the order of rows with equal load times:
versions are reduced with commutative ``max_by`` on the load time, and counts are kept as
per-key state that later batches correct.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from phenoforge.operators.curate import latest_fields, standard_concept_lookup, standard_concepts, to_table_shape
from phenoforge.schemas import CONDITION, EVENT_TABLES, PROCEDURE, RAW_SCHEMAS
from phenoforge.streaming.changelog import ChangeLog

LATE_AFTER_DAYS = 30

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Micro-batches between compactions of a change log (see streaming.changelog).
COMPACT_EVERY = 20

RECORD_SCHEMA = StructType(
    [
        StructField("domain", StringType()),
        StructField("occurrence_id", LongType()),
        StructField("person_id", LongType()),
        StructField("concept_id", LongType()),
        StructField("event_date", DateType()),
        StructField("keep", BooleanType()),
    ]
)
PAIR_SCHEMA = StructType(
    [StructField("phenotype_id", StringType()), StructField("person_id", LongType()), StructField("n", LongType())]
)
DAILY_SCHEMA = StructType(
    [
        StructField("domain", StringType()),
        StructField("load_date", DateType()),
        StructField("occurrence_id", LongType()),
        StructField("n", LongType()),
    ]
)


def read_feed(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One raw event feed as a stream, with the table's declared schema.

    ``path`` is normally a folder that loads land in; a single Parquet file is read as the one file
    of its folder that carries its name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def unified_feed(raw: DataFrame, domain: str, *more: str) -> DataFrame:
    names = EVENT_TABLES[domain]
    return raw.select(
        F.lit(domain).alias("domain"),
        F.col(names["id"]).alias("occurrence_id"),
        F.col("person_id"),
        F.col(names["concept"]).alias("concept_id"),
        F.col(names["date"]).alias("event_date"),
        F.col("etl_load_time"),
        *more,
    )


def latest_versions(events: DataFrame) -> DataFrame:
    """Streaming latest version per record, emitted for every record a batch touched.

    The state store holds one version per record; partial aggregation before the shuffle folds
    repeated loads of a hot record inside each task.
    """
    return events.groupBy("domain", "occurrence_id").agg(
        *latest_fields(["person_id", "concept_id", "event_date"])
    ).select("domain", "occurrence_id", "person_id", "concept_id", "event_date")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB on the executors' disks instead of in memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def start_stream(df: DataFrame, root: str, handler: Callable[[DataFrame, int], None], name: str, once: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoint/{name}")
    writer = writer.trigger(availableNow=True) if once else writer
    with state_on_disk(df.sparkSession):
        return writer.foreachBatch(handler).queryName(f"{name}_{abs(hash(root)) % 10**8}").start()


# Curated event tables --------------------------------------------------------------------------------

def start_curate(
    spark: SparkSession,
    feed: DataFrame,
    concept: DataFrame,
    domain: str,
    root: str,
    once: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep the curated table of one domain current as its feed streams in.

    Each micro-batch upserts the touched records by occurrence id, flagged with whether their
    latest version's concept is a standard concept of the domain (a static lookup).
    """
    records = ChangeLog(spark, f"{root}/records", ["domain", "occurrence_id"], RECORD_SCHEMA, compact_every)
    std = standard_concept_lookup(concept, domain).withColumn("keep", F.lit(True))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.join(std, "concept_id", "left").fillna(False, ["keep"])
        records.write(flagged, batch_id)

    return start_stream(latest_versions(unified_feed(feed, domain)), root, upsert, f"curate_{domain.lower()}", once)


def curated_table(spark: SparkSession, root: str, domain: str) -> DataFrame:
    """The curated table kept by :func:`start_curate`, in the table's own column names."""
    records = ChangeLog(spark, f"{root}/records", ["domain", "occurrence_id"], RECORD_SCHEMA, COMPACT_EVERY)
    return to_table_shape(records.current().where("keep"), domain)


# Load monitoring -------------------------------------------------------------------------------------

def wall_clock_instant(col: str):
    """A zone-less load time as the instant with the same wall clock in UTC (to the second).

    Event-time windows and watermarks need TIMESTAMP; building it from the calendar day and time
    of day keeps day windows on the load time's own midnight whatever the session time zone.
    """
    c = F.col(col)
    micros = F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000_000) + (
        F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    ).cast("long") * F.lit(1_000_000)
    return F.timestamp_micros(micros)


def start_daily_load_counts(
    spark: SparkSession,
    conditions: DataFrame,
    procedures: DataFrame,
    root: str,
    once: bool = True,
    compact_every: int = COMPACT_EVERY,
    watermark: str | None = None,
) -> StreamingQuery:
    """Per (domain, load day, record) row counts as both feeds stream in.

    Rows are grouped by a one-day event-time window on the load time. With ``watermark`` (for
    example ``"2 days"``, for feeds known to arrive in load-time order within that delay) Spark
    drops the state of closed days; without it the counts are exact for any arrival order and
    the state holds one entry per (day, record).
    """
    daily = ChangeLog(spark, f"{root}/daily", ["domain", "load_date", "occurrence_id"], DAILY_SCHEMA, compact_every)
    rows = unified_feed(conditions, CONDITION).unionByName(unified_feed(procedures, PROCEDURE))
    rows = rows.withColumn("event_time", wall_clock_instant("etl_load_time"))
    if watermark:
        rows = rows.withWatermark("event_time", watermark)
    per_record = rows.groupBy("domain", F.window("event_time", "1 day").alias("day"), "occurrence_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    day = F.date_from_unix_date(F.floor(F.unix_micros("day.start") / F.lit(86_400_000_000)).cast("int"))
    return start_stream(
        per_record.select("domain", day.alias("load_date"), "occurrence_id", "n"),
        root,
        daily.write,
        "daily_load_counts",
        once,
    )


def daily_load_counts(spark: SparkSession, root: str) -> DataFrame:
    daily = ChangeLog(spark, f"{root}/daily", ["domain", "load_date", "occurrence_id"], DAILY_SCHEMA, COMPACT_EVERY)
    return daily.current().groupBy("domain", "load_date").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_records")
    )


def start_late_event_quarantine(
    conditions: DataFrame, procedures: DataFrame, root: str, days: int = LATE_AFTER_DAYS, once: bool = True
) -> StreamingQuery:
    """Append rows loaded more than ``days`` after their event date to a quarantine folder.

    A stateless filter followed by streaming de-duplication (state: the distinct late rows);
    the file sink commits each batch exactly once through its own log.
    """
    rows = unified_feed(conditions, CONDITION).unionByName(unified_feed(procedures, PROCEDURE))
    lag = F.datediff(F.to_date("etl_load_time"), F.col("event_date"))
    late = rows.where(F.col("event_date").isNotNull() & (lag > days)).select(
        "domain", "occurrence_id", "etl_load_time", "person_id", "event_date", lag.cast("int").alias("lag_days")
    ).dropDuplicates()
    writer = (
        late.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{root}/quarantine")
        .option("checkpointLocation", f"{root}/_checkpoint/quarantine")
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


QUARANTINE_SCHEMA = StructType(
    [
        StructField("domain", StringType()),
        StructField("occurrence_id", LongType()),
        StructField("etl_load_time", RAW_SCHEMAS["condition_occurrence"]["etl_load_time"].dataType),
        StructField("person_id", LongType()),
        StructField("event_date", DateType()),
        StructField("lag_days", IntegerType()),
    ]
)


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{root}/quarantine")


# Running case counts -----------------------------------------------------------------------------------

def case_keys(concept_sets: DataFrame, concept: DataFrame) -> DataFrame:
    """(domain, concept_id, phenotype_id) of every expanded case concept that is standard in its domain."""
    std = standard_concepts(concept, CONDITION).withColumn("domain", F.lit(CONDITION)).unionByName(
        standard_concepts(concept, PROCEDURE).withColumn("domain", F.lit(PROCEDURE))
    )
    case = concept_sets.where(F.col("role") == "case").select("domain", "concept_id", "phenotype_id")
    return case.join(std, ["domain", "concept_id"], "left_semi").distinct()


def start_case_candidate_counts(
    spark: SparkSession,
    conditions: DataFrame,
    procedures: DataFrame,
    keys: DataFrame,
    persons: DataFrame,
    root: str,
    once: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Running per-(definition, person) counts of dated case records as both feeds stream in.

    ``keys`` maps case concepts to definitions (static, broadcast by the caller when small) and
    ``persons`` holds the eligible person ids (static). Each micro-batch takes the touched records'
    previous versions from the record log, turns old and new versions into -1/+1 contributions per
    (definition, person), and upserts the corrected counts; a person whose only case record is
    corrected away drops to zero.
    """
    records = ChangeLog(spark, f"{root}/records", ["domain", "occurrence_id"], RECORD_SCHEMA, compact_every)
    pairs = ChangeLog(spark, f"{root}/pairs", ["phenotype_id", "person_id"], PAIR_SCHEMA, compact_every)
    person_ids = persons.select("person_id").distinct()

    def contributions(versions: DataFrame, sign: int) -> DataFrame:
        dated = versions.where(F.col("person_id").isNotNull() & F.col("event_date").isNotNull())
        return (
            dated.join(keys, ["domain", "concept_id"])
            .join(person_ids, "person_id", "left_semi")
            .select("phenotype_id", "person_id", F.lit(sign).cast("long").alias("d"))
        )

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = batch.withColumn("keep", F.lit(True)).persist()
        before = records.current(before=batch_id).join(touched.select("domain", "occurrence_id"),
                                                      ["domain", "occurrence_id"], "left_semi")
        delta = (
            contributions(touched, 1)
            .unionByName(contributions(before, -1))
            .groupBy("phenotype_id", "person_id")
            .agg(F.sum("d").alias("d"))
            .where("d != 0")
        )
        prior = pairs.current(before=batch_id).join(delta.select("phenotype_id", "person_id"),
                                                  ["phenotype_id", "person_id"], "left_semi")
        updated = delta.join(prior, ["phenotype_id", "person_id"], "left").select(
            "phenotype_id", "person_id", (F.coalesce("n", F.lit(0)) + F.col("d")).alias("n")
        )
        pairs.write(updated, batch_id)
        records.write(touched, batch_id)
        touched.unpersist()

    rows = unified_feed(conditions, CONDITION).unionByName(unified_feed(procedures, PROCEDURE))
    return start_stream(latest_versions(rows), root, apply, "case_candidate_counts", once)


def case_candidate_counts(spark: SparkSession, root: str, definitions: DataFrame) -> DataFrame:
    """Persons with a positive running count, per definition; definitions without any get 0."""
    pairs = ChangeLog(spark, f"{root}/pairs", ["phenotype_id", "person_id"], PAIR_SCHEMA, COMPACT_EVERY)
    counted = pairs.current().where(F.col("n") > 0).groupBy("phenotype_id").agg(F.count(F.lit(1)).alias("n_persons"))
    ids = definitions.select("phenotype_id").distinct()
    return ids.join(counted, "phenotype_id", "left").select(
        "phenotype_id", F.coalesce("n_persons", F.lit(0)).cast("long").alias("n_persons")
    )
