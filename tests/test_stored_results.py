"""Stored snapshots, the files written from them, and input files (all persons and codes made up)."""

from __future__ import annotations

import json
import os

from phenoforge.operators.definitions import normalize_definitions, validate_definitions
from phenoforge.operators.report import phenotype_matrix
from phenoforge.plans import jobs
from phenoforge.plans.workload import Workload
from tests.world import D, build, definition, person

EVENTS = [(2, 100, D(2010, 1, 1)), (30, 200, D(2011, 1, 1))]
DEFINITIONS = [definition("Z.last", case_cond=[100]), definition("A", case_cond=[100], universe_cond=[102])]


def text_of(folder: str) -> list[str]:
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    lines = [open(os.path.join(folder, f), encoding="utf-8").read().splitlines() for f in parts]
    return [lines[0][0], *(line for part in lines for line in part[1:])]


def test_definitions_are_evaluated_over_a_stored_snapshot_with_ancestry_from_a_file(spark, scratch):
    loc = build(spark, scratch, [person(30), person(2), person(4)], EVENTS)
    ancestry, definitions = os.path.join(scratch, "ancestry.tsv"), os.path.join(scratch, "definitions.jsonl")
    with open(ancestry, "w", encoding="utf-8") as f:
        f.write("research_id\tancestry_pred\tpca_features\tancestry_pred_other\n2\tafr\t[0.5, 1]\tafr\n30\teur\t[1]\toth\n4\tNA\t\t\n")
    with open(definitions, "w", encoding="utf-8") as f:
        f.write("\n".join(map(json.dumps, DEFINITIONS)))
    jobs.build_snapshot(spark, loc, f"{scratch}/snapshot", ancestry_file=ancestry)
    status = jobs.evaluate_stored_snapshot(spark, f"{scratch}/snapshot", definitions, f"{scratch}/out", "study")
    assert {(r.phenotype_id, r.person_id): r.status for r in status.collect()} == {
        ("Z.last", 2): 1, ("Z.last", 30): 0, ("A", 2): None, ("A", 30): None,
    }
    assert text_of(f"{scratch}/out/study.tsv") == ["person_id\tZ.last\tA", "2\t1\tNA", "30\t0\tNA"]
    counts = text_of(f"{scratch}/out/study_counts.tsv")
    assert counts[0] == "phenotype_id\tancestry\tncases\tncontrols"
    assert [c.split("\t")[0] for c in counts[1:]] == ["Z.last", "Z.last"] and all(c.endswith("<20\t<20") for c in counts[1:])


def test_matrix_table_has_a_column_per_definition_in_file_order(spark, scratch):
    loc = build(spark, scratch, [person(30), person(2)], EVENTS, definitions=DEFINITIONS)
    rows = jobs.phenotype_matrix_wide(spark, loc, f"{scratch}/wide").collect()
    assert {r.person_id: r.statuses for r in rows} == {2: [1, None], 30: [0, None]}
    assert spark.read.parquet(f"{scratch}/wide/matrix").columns == ["person_id", "Z.last", "A"]


def test_matrix_is_written_in_order_without_shuffling_its_wide_rows(spark, scratch):
    loc = build(spark, scratch, [person(p) for p in (30, 2, 11)], EVENTS, definitions=DEFINITIONS)
    w = Workload(spark, loc)
    matrix = phenotype_matrix(w.classify_with_base(w.base, keep_evidence=True))
    assert "Exchange" not in matrix._jdf.queryExecution().executedPlan().toString()
    assert [r.person_id for r in matrix.collect()] == [2, 11, 30]


def test_sheets_may_use_the_dotted_keys_of_definition_files(spark):
    sheet = spark.createDataFrame([("s", 1, "P", "name", "100, 101")], ["sheet_name", "row_number", "phenotype_id", "phenotype_name", "case.cond"])
    assert validate_definitions(sheet).count() == 0
    assert normalize_definitions(sheet).first().case_cond == [100, 101]
