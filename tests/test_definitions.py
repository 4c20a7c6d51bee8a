"""Definition sheets and JSON-lines files (all cells and lines made up for the tests)."""

from __future__ import annotations

import json

import pytest

from phenoforge.operators.definitions import (
    DefinitionError,
    check_sheet_header,
    normalize_definitions,
    read_definitions,
    validate_definitions,
)
from phenoforge.plans import jobs
from phenoforge.schemas import DEFINITION_COLUMNS, RAW_SCHEMAS


def sheet(spark, *rows):
    """Sheet rows given as dicts of underscore column names; absent cells are blank."""
    full = [(r.get("sheet_name", "s"), n, *[r.get(c) for c in DEFINITION_COLUMNS]) for n, r in enumerate(rows, 1)]
    return spark.createDataFrame(full, RAW_SCHEMAS["phenotype_sheet"])


def lines(spark, *objs):
    text = [o if isinstance(o, str) else json.dumps(o) for o in objs]
    return spark.createDataFrame(list(enumerate(text, 1)), RAW_SCHEMAS["phenotype_jsonl"])


def test_list_cells_keep_order_and_repeats_and_rows_without_id_and_name_drop(spark):
    df = sheet(
        spark,
        {"phenotype_id": " P1 ", "phenotype_name": "one", "case_cond": " 1,,2 , 1", "case_min_age": " 18 "},
        {"case_cond": "5"},
    )
    rows = normalize_definitions(df).collect()
    assert len(rows) == 1
    assert rows[0].phenotype_id == "P1"
    assert rows[0].case_cond == [1, 2, 1]
    assert rows[0].case_cond_icd == [] and rows[0].case_max_age is None
    assert rows[0].case_min_age == 18.0


@pytest.mark.parametrize("cell", ["-5", "100.0", "1;2", "1e3", "99999999999999999999,100"])
def test_bad_concept_tokens_are_reported(spark, cell):
    df = sheet(spark, {"phenotype_id": "P", "phenotype_name": "n", "case_cond": cell})
    faults = [(r.message, r.column_name) for r in validate_definitions(df).collect()]
    assert ("Invalid concept id", "case.cond") in faults


def test_an_id_too_long_is_an_error_that_names_its_place(spark):
    """A null list would lose the valid id beside it and turn cases into controls."""
    df = sheet(spark, {"sheet_name": "heart", "phenotype_id": "P", "phenotype_name": "n", "case_cond": "99999999999999999999,100"})
    with pytest.raises(Exception, match="too long in sheet heart, row 1: 99999999999999999999"):
        normalize_definitions(df).collect()


@pytest.mark.parametrize("cell", ["NaN", "1e999", "-1e999", "inf"])
def test_an_age_must_be_finite(spark, cell):
    df = sheet(spark, {"phenotype_id": "P", "phenotype_name": "n", "case_cond": "1", "case_max_age": cell})
    assert [r.message for r in validate_definitions(df).collect()] == ["Invalid age value"]
    for value in (cell, f'"{cell}"'):
        with pytest.raises(DefinitionError, match="Invalid definition line 1"):
            read_definitions(lines(spark, f'{{"phenotype_id": "P", "phenotype_name": "n", "case.max.age": {value}}}'))


def test_the_header_of_the_source_is_checked(spark, scratch):
    df = sheet(spark, {"phenotype_id": "P", "phenotype_name": "n", "case_cond": "1"})
    for name, given in (("unknown", df.withColumn("notes", df.phenotype_id)), ("missing", df.drop("phenotype_name")), ("fewer", df.drop("case_proc"))):
        given.write.parquet(f"{scratch}/{name}/phenotype_sheet.parquet")
    with pytest.raises(DefinitionError, match="^Unknown columns: notes"):
        jobs.convert_definition_sheets(spark, f"{scratch}/unknown")
    with pytest.raises(DefinitionError, match="^Missing required columns: phenotype_name"):
        jobs.convert_definition_sheets(spark, f"{scratch}/missing")
    assert [r.ok for r in jobs.convert_definition_sheets(spark, f"{scratch}/fewer").collect()] == [True]


def test_bad_age_and_row_checks_in_order(spark):
    df = sheet(
        spark,
        {"phenotype_id": "P", "phenotype_name": "n", "case_cond": "1", "case_max_age": "30d"},
        {"phenotype_name": "no id", "case_cond": "1"},
        {"phenotype_id": "Q", "phenotype_name": "procedures only", "case_proc": "300"},
    )
    faults = [(r.row_number, r.message) for r in validate_definitions(df).orderBy("row_number", "check_no").collect()]
    assert faults == [
        (1, "Invalid age value"),
        (2, "Missing phenotype_id"),
        (3, "Missing case.cond or case.cond.icd"),
    ]


def test_sheet_header_checks():
    with pytest.raises(DefinitionError, match="^Missing required columns"):
        check_sheet_header(["phenotype_id"])
    with pytest.raises(DefinitionError, match="^Unknown columns"):
        check_sheet_header(["phenotype_id", "phenotype_name", "universe.min.age"])


def test_jsonl_accepts_procedure_only_and_null_lists(spark):
    defs = read_definitions(
        lines(spark, {"phenotype_id": 7, "phenotype_name": "p", "case.proc": [300], "case.cond": None}, "")
    ).collect()
    assert [(d.phenotype_id, d.case_proc, d.case_cond, d.case_min_age) for d in defs] == [("7", [300], [], None)]


@pytest.mark.parametrize(
    "objs",
    [
        [{"phenotype_id": "A", "phenotype_name": "x"}, {"phenotype_id": "a", "phenotype_name": "y"}],
        [{"phenotype_id": "person_id", "phenotype_name": "x"}],
        [{"phenotype_name": "no id"}],
        [],
    ],
)
def test_jsonl_rejections(spark, objs):
    with pytest.raises(DefinitionError):
        read_definitions(lines(spark, *objs)).collect()
