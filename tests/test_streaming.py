"""Streaming jobs over feeds that land in several files and restart midway.

The feed rows are made up for these tests: re-issued versions, exact reloads, a correction that
turns a record non-standard, null dates and a row loaded long after its event.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest


from phenoforge.operators import curate
from phenoforge.schemas import RAW_SCHEMAS
from phenoforge.streaming import feeds

D = dt.date
T = dt.datetime

CONCEPTS = [
    (1, "flu", "Condition", "SNOMED", "Clinical Finding", "S", "1", None, None, None),
    (2, "cough", "Condition", "SNOMED", "Clinical Finding", "S", "2", None, None, None),
    (3, "old flu code", "Condition", "ICD10CM", "Code", None, "J11", None, None, None),
    (4, "scan", "Procedure", "SNOMED", "Procedure", "S", "4", None, None, None),
]

# (id, person, concept, date, load time) per landing file, in arrival order.
LOADS = [
    [(10, 100, 1, D(2020, 1, 1), T(2020, 1, 2)), (11, 101, 2, None, T(2020, 1, 2)), (12, 102, 1, D(2020, 1, 1), T(2020, 1, 2))],
    [(10, 100, 1, D(2020, 1, 1), T(2020, 1, 2)), (13, 103, 3, D(2020, 1, 3), T(2020, 1, 4))],
    [(12, 102, 3, D(2020, 1, 1), T(2020, 2, 9)), (14, None, 2, D(2019, 6, 1), T(2020, 2, 9))],
    [(11, 101, 2, D(2020, 1, 5), T(2020, 3, 1)), (14, None, 2, D(2019, 6, 1), T(2020, 2, 9))],
]


def condition_rows(spark, rows):
    full = [(i, p, c, d, None, None, None, None, None, None, t) for i, p, c, d, t in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["condition_occurrence"])


def land(spark, feed_dir, loads):
    for n, rows in enumerate(loads):
        condition_rows(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(feed_dir, f"load={n}"))


def feed_of(spark, feed_dir):
    return feeds.read_feed(spark, feed_dir, "condition_occurrence", max_files_per_trigger=1)


def test_curated_feed_resumes_and_matches_batch(spark, scratch):
    feed_dir, root = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    concept = spark.createDataFrame(CONCEPTS, RAW_SCHEMAS["concept"])
    land(spark, feed_dir, LOADS[:2])
    feeds.start_curate(spark, feed_of(spark, feed_dir), concept, "Condition", root, compact_every=2).awaitTermination()
    first = {r[0] for r in feeds.curated_table(spark, root, "Condition").collect()}
    assert first == {10, 11, 12}

    land(spark, feed_dir, LOADS)  # the first two loads are rewritten unchanged, two new ones land
    feeds.start_curate(spark, feed_of(spark, feed_dir), concept, "Condition", root, compact_every=2).awaitTermination()
    got = sorted(map(tuple, feeds.curated_table(spark, root, "Condition").collect()))
    batch = curate.standard_conditions(spark.read.parquet(feed_dir).drop("load"), concept)
    assert got == sorted(map(tuple, batch.collect()))
    assert got == sorted([(10, 100, 1, D(2020, 1, 1)), (11, 101, 2, D(2020, 1, 5)), (14, None, 2, D(2019, 6, 1))])


def test_daily_counts_and_quarantine(spark, scratch):
    feed_dir = os.path.join(scratch, "feed")
    proc_dir = os.path.join(scratch, "proc")
    land(spark, feed_dir, LOADS)
    spark.createDataFrame([], RAW_SCHEMAS["procedure_occurrence"]).write.parquet(proc_dir)
    procs = feeds.read_feed(spark, proc_dir, "procedure_occurrence")

    root = os.path.join(scratch, "daily")
    feeds.start_daily_load_counts(spark, feed_of(spark, feed_dir), procs, root).awaitTermination()
    counts = {(r.load_date, r.n_rows, r.n_records) for r in feeds.daily_load_counts(spark, root).collect()}
    assert counts == {(D(2020, 1, 2), 4, 3), (D(2020, 1, 4), 1, 1), (D(2020, 2, 9), 3, 2), (D(2020, 3, 1), 1, 1)}

    root = os.path.join(scratch, "late")
    feeds.start_late_event_quarantine(feed_of(spark, feed_dir), procs, root).awaitTermination()
    late = feeds.quarantined_rows(spark, root).orderBy("occurrence_id").collect()
    assert [(r.occurrence_id, r.lag_days) for r in late] == [(11, 56), (12, 39), (14, 253)]


@pytest.mark.parametrize("compact_every", [1, 3])
def test_case_counts_follow_corrections(spark, scratch, compact_every):
    feed_dir, root = os.path.join(scratch, "feed"), os.path.join(scratch, "cases")
    proc_dir = os.path.join(scratch, "proc")
    land(spark, feed_dir, LOADS[:2])
    spark.createDataFrame([], RAW_SCHEMAS["procedure_occurrence"]).write.parquet(proc_dir)
    keys = spark.createDataFrame([("Condition", 1, "FLU"), ("Condition", 2, "COUGH")], "domain string, concept_id long, phenotype_id string")
    persons = spark.range(100, 104).withColumnRenamed("id", "person_id")
    defs = spark.createDataFrame([("FLU",), ("COUGH",), ("NONE",)], "phenotype_id string")

    def run():
        procs = feeds.read_feed(spark, proc_dir, "procedure_occurrence")
        feeds.start_case_candidate_counts(
            spark, feed_of(spark, feed_dir), procs, keys, persons, root, compact_every=compact_every
        ).awaitTermination()
        return dict(feeds.case_candidate_counts(spark, root, defs).collect())

    assert run() == {"FLU": 2, "COUGH": 0, "NONE": 0}
    land(spark, feed_dir, LOADS)
    # Person 102's only flu record turns non-flu; person 101's cough record gains a date.
    assert run() == {"FLU": 1, "COUGH": 1, "NONE": 0}


def test_daily_counts_with_a_generous_watermark_stay_exact(spark, scratch):
    feed_dir, proc_dir, root = (os.path.join(scratch, n) for n in ("feed", "proc", "daily"))
    land(spark, feed_dir, LOADS)
    spark.createDataFrame([], RAW_SCHEMAS["procedure_occurrence"]).write.parquet(proc_dir)
    procs = feeds.read_feed(spark, proc_dir, "procedure_occurrence")
    feeds.start_daily_load_counts(spark, feed_of(spark, feed_dir), procs, root, watermark="400 days").awaitTermination()
    counts = {(r.load_date, r.n_rows, r.n_records) for r in feeds.daily_load_counts(spark, root).collect()}
    assert counts == {(D(2020, 1, 2), 4, 3), (D(2020, 1, 4), 1, 1), (D(2020, 2, 9), 3, 2), (D(2020, 3, 1), 1, 1)}
