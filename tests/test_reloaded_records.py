"""Records that were loaded many times: right counts, and copies folded before they are shuffled."""

from __future__ import annotations

import datetime as dt

import pytest

from phenoforge.operators.audit import duplicate_event_rows
from phenoforge.operators.curate import latest_event_versions

CONDITIONS = (
    "condition_occurrence_id long, person_id long, condition_concept_id long, condition_start_date date, etl_load_time timestamp_ntz"
)
PROCEDURES = "procedure_occurrence_id long, person_id long, procedure_concept_id long, procedure_date date, etl_load_time timestamp_ntz"
DAY = dt.date(2020, 1, 1)


@pytest.fixture
def tables(spark):
    def load(k: int) -> dt.datetime:
        return dt.datetime(2021, 1, 1) + dt.timedelta(days=k)

    # Record 1: 5 versions of 400 copies each, the last with another concept. Record 2: a single row.
    rows = [(1, 7, 101 if k == 4 else 100, DAY, load(k)) for k in range(5) for _ in range(400)] + [(2, 8, 100, DAY, load(0))]
    return spark.createDataFrame(rows, CONDITIONS).repartition(6), spark.createDataFrame([(1, 7, 5, DAY, load(0))] * 3, PROCEDURES)


def test_latest_version_and_counts_of_a_reloaded_record(tables):
    rows = latest_event_versions(*tables).select("domain", "occurrence_id", "concept_id", "n_versions", "n_rows").collect()
    assert sorted(r[1:] for r in rows) == [(1, 5, 1, 3), (1, 101, 5, 2000), (2, 100, 1, 1)]


def test_repeats_of_a_reloaded_record(tables):
    rows = duplicate_event_rows(*tables).select("occurrence_id", "n_rows", "n_versions", "n_exact_repeats", "changed").collect()
    assert sorted(map(tuple, rows)) == [(1, 3, 1, 2, False), (1, 2000, 5, 1995, True)]


@pytest.mark.parametrize("query", [latest_event_versions, duplicate_event_rows])
def test_copies_are_folded_before_every_shuffle(tables, query):
    conditions, procedures = tables
    plan = query(conditions.coalesce(1), procedures)._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [plan[k + 1] for k, line in enumerate(plan) if "Exchange hashpartitioning(domain" in line]
    assert len(below) == 2 and all("Aggregate" in line and "partial" in line for line in below)
