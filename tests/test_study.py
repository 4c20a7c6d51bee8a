"""A study from files, on made-up persons and sheets."""

from __future__ import annotations

import os

import pytest

from phenoforge.operators import report
from phenoforge.operators.cohort import Classification
from phenoforge.plans.workload import Workload
from tests.world import D, build, definition, person

SHEETS = {
    "heart / v1": "phenotype_id\tphenotype_name\tcase.cond\tuniverse.cond\nB\tb\t100\t\n\t\t\t\nA\ta\t 100 \t102\n",
    "twice": "phenotype_id\tphenotype_name\tcase.cond\nX\tx\t100\nx\ty\t200\n",
    "faulty": "phenotype_id\tphenotype_name\tcase.cond\nX\tx\t-5\n",
    "reserved": "phenotype_id\tphenotype_name\tcase.cond\nPerson_ID\tx\t100\n",
    "nobody": "phenotype_id\tphenotype_name\tcase.cond\tuniverse.cond\nX\tx\t100\t102\n",
}


def files(scratch, sheets):
    paths = {name: os.path.join(scratch, f"sheet{k}.tsv") for k, name in enumerate(sheets)}
    for name, path in paths.items():
        with open(path, "w", encoding="utf-8") as f:
            f.write(sheets[name])
    return paths


def test_counts_and_matrix_never_expand_persons_over_definitions(spark, scratch, monkeypatch):
    definitions = [definition("A", case_cond=[100]), definition("B", case_cond=[200], universe_cond=[100])]
    folder = build(spark, scratch, [person(1), person(2)], [(1, 100, D(2010, 1, 1))], definitions=definitions)
    w = Workload(spark, folder)
    c = w.classify_with_base(w.base, keep_evidence=True)
    monkeypatch.setattr(Classification, "dense", property(lambda self: pytest.fail("persons were expanded over all definitions")))
    assert [(r.phenotype_id, r.ncases, r.ncontrols) for r in report.ancestry_counts(c).orderBy("ordinal").collect()] == [("A", 1, 1), ("B", 0, 1)]
    assert [tuple(r)[1:] for r in report.phenotype_summary(c).orderBy("ordinal").collect()] == [("A", 2, 2, 1, 1, 0), ("B", 2, 1, 0, 1, 1)]
    assert sorted(map(tuple, report.person_label_profile(c).collect())) == [(1, 1, 1, 0), (2, 0, 1, 1)]
    matrix = report.phenotype_matrix(c)
    assert sorted(map(tuple, matrix.collect())) == [(1, 1, 0), (2, 0, None)]
    physical = matrix._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in physical and "Join" not in physical
