"""Restarts lose no rows, and faulty input is an error instead of a plausible wrong cohort."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from phenoforge.operators.cohort import keyed_definitions
from phenoforge.operators.definitions import DefinitionError, read_definitions
from phenoforge.plans.refresh import refresh_incremental
from phenoforge.sources.raw import read_raw_table
from phenoforge.streaming.changelog import ChangeLog

DAY = dt.datetime(2020, 1, 1)


def at(days: int) -> dt.datetime:
    return DAY + dt.timedelta(days=days)


def test_unfinished_compaction_is_ignored_and_replayed(spark, scratch):
    schema = spark.createDataFrame([], "id long, v long").schema
    log = ChangeLog(spark, scratch, ["id"], schema, compact_every=3)
    for batch in range(2):
        log.write(spark.createDataFrame([(batch, batch)], schema), batch)
    os.makedirs(os.path.join(scratch, "base", "upto=2", "_temporary"))  # stopped before its commit
    assert sorted(map(tuple, log.current().collect())) == [(0, 0), (1, 1)]
    for _ in range(2):  # the batch, and its replay
        log.write(spark.createDataFrame([(2, 2)], schema), 2)
        assert sorted(map(tuple, log.current().collect())) == [(0, 0), (1, 1), (2, 2)]


def events(spark, prefix: str, rows: list[tuple[int, dt.datetime]]):
    date = "condition_start_date" if prefix == "condition" else "procedure_date"
    schema = f"{prefix}_occurrence_id long, person_id long, {prefix}_concept_id long, {date} date, etl_load_time timestamp_ntz"
    return spark.createDataFrame([(k, k, 7, dt.date(2020, 1, 1), t) for k, t in rows], schema)


def test_refresh_goes_on_from_where_it_stopped(spark, scratch):
    concept = spark.createDataFrame([(7, "Condition", "S")], "concept_id long, domain_id string, standard_concept string")
    none = events(spark, "procedure", [])
    rows = [(k, at(k)) for k in range(4)]

    def refresh(rows, bounds):
        return sorted(r.occurrence_id for r in refresh_incremental(spark, scratch, events(spark, "condition", rows), none, concept, at(1), bounds, 4).collect())

    assert refresh(rows, [at(2)]) == [0, 1]
    assert refresh(rows, [at(3), None]) == [0, 1, 2, 3]  # other bounds than before the stop
    rows += [(4, at(3)), (5, at(9))]  # a later load, one row of it with the highest time merged so far
    assert refresh(rows, [at(3), None]) == [0, 1, 2, 3, 4, 5]


def test_absent_column_is_an_error(spark, scratch):
    path = os.path.join(scratch, "ancestry_preds.parquet")
    spark.range(2).withColumnRenamed("id", "research_id").write.parquet(path)
    with pytest.raises(ValueError, match="ancestry_pred"):
        read_raw_table(spark, scratch, "ancestry_preds")


@pytest.mark.parametrize("rest", ['"case.cond": 100', '"case.cond": "100,200"', '"case.cond": [1, null]', '"case.cond": ["x"]', '"case.min.age": "old"', '"notes": 1} tail {"a": 1'])
def test_mistyped_definition_is_an_error(spark, rest):
    line = '{"phenotype_id": "a", "phenotype_name": "A", ' + rest + "}"
    with pytest.raises(DefinitionError):
        read_definitions(spark.createDataFrame([(1, line)], "line_no long, line string"))


def test_numeric_id_reads_in_plain_decimal(spark):
    line = '{"phenotype_id": 1e3, "phenotype_name": 12, "case.cond": [5], "case.min.age": 18}'
    row = read_definitions(spark.createDataFrame([(1, line)], "line_no long, line string")).first()
    assert (row.phenotype_id, row.phenotype_name, row.case_cond, row.case_min_age) == ("1000", "12", [5], 18.0)


def test_definition_keys_do_not_depend_on_input_order(spark):
    rows = [(2, f"p{k}") for k in range(40)]
    keys = [
        {r.phenotype_id: r.def_key for r in keyed_definitions(spark.createDataFrame(order, "ordinal long, phenotype_id string").repartition(5)).collect()}
        for order in (rows, rows[::-1])
    ]
    assert keys[0] == keys[1] and len(set(keys[0].values())) == 40
