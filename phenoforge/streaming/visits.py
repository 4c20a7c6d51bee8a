"""Visits assembled from both event feeds while they stream in.

The stream's state holds the newest version of each record per loading period. It lets go of a period once the feeds
have moved on, so it holds the visits of recent months, not all visits. Every version that becomes the newest
one is also stored, and a visit is summed up from the newest stored version of its records. So a correction also
counts for visits that left the state long ago, whichever visit or person it moves the record to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from phenoforge.operators.curate import latest_fields
from phenoforge.schemas import CONDITION, PROCEDURE, RAW_SCHEMAS
from phenoforge.streaming.changelog import ChangeLog
from phenoforge.streaming.feeds import COMPACT_EVERY, start_stream, unified_feed, wall_clock_instant

# Days of load time after which a visit without new rows is no longer in the stream's state.
KEEP_DAYS = 90
FIELDS = ["person_id", "visit_occurrence_id", "event_date"]
VERSION_SCHEMA = StructType(
    [
        StructField("domain", StringType()),
        StructField("occurrence_id", LongType()),
        StructField("period", LongType()),
        StructField("person_id", LongType()),
        StructField("visit_occurrence_id", LongType()),
        StructField("event_date", DateType()),
        StructField("etl_load_time", RAW_SCHEMAS["condition_occurrence"]["etl_load_time"].dataType),
    ]
)


def _versions(spark: SparkSession, root: str, compact_every: int = COMPACT_EVERY) -> ChangeLog:
    return ChangeLog(spark, f"{root}/versions", ["domain", "occurrence_id", "period"], VERSION_SCHEMA, compact_every)


def start_visit_records(
    conditions: DataFrame, procedures: DataFrame, root: str, keep_days: int = KEEP_DAYS, once: bool = True, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Store the newest version of every record below ``root`` as both feeds stream in, in any number of batches.

    Rows may come late by up to half of ``keep_days`` of load time, measured against the slower feed.
    """
    half = f"{keep_days * 12} hours"

    def timed(feed: DataFrame, domain: str) -> DataFrame:
        # Each feed has its own watermark, and the earlier one counts: a feed that runs ahead makes no row of the other late.
        rows = unified_feed(feed, domain, "visit_occurrence_id").withColumn("loaded", wall_clock_instant("etl_load_time"))
        return rows.withWatermark("loaded", half)

    rows = timed(conditions, CONDITION).unionByName(timed(procedures, PROCEDURE))
    newest = rows.groupBy("domain", "occurrence_id", F.window("loaded", half).alias("window")).agg(*latest_fields(FIELDS))
    numbered = newest.withColumn("period", F.unix_seconds("window.start")).drop("window")
    return start_stream(numbered, root, _versions(conditions.sparkSession, root, compact_every).write, "visit_records", once)


def visit_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One row per visit and person with a current record: records of each kind, first and last date.

    Records without a visit or person belong to none. Dates are null where no record has one.
    """
    current = _versions(spark, root).current().groupBy("domain", "occurrence_id").agg(*latest_fields(FIELDS))
    return current.where("visit_occurrence_id is not null and person_id is not null").groupBy("visit_occurrence_id", "person_id").agg(
        F.count_if(F.col("domain") == CONDITION).alias("n_conditions"),
        F.count_if(F.col("domain") == PROCEDURE).alias("n_procedures"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
