"""Events matched with many overlapping concept sets (all data made up for the tests)."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from phenoforge.operators import set_hits
from phenoforge.plans import jobs, studies
from tests.world import D, build, definition, person


def exchanges(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]


def test_matches_are_summed_up_without_a_shuffle_per_set(spark, scratch):
    conds = [(1, 100, D(2010, 1, 1)), (1, 101, D(2010, 1, 1)), (1, 100, D(2012, 3, 4)), (2, 200, D(2011, 1, 1))]
    folder = build(spark, scratch, [person(1), person(2, dob=None)], conds, definitions=[definition(f"P{k}", case_cond=[100], ctrl_excl_cond=[200]) for k in range(3)])
    summary = jobs.occurrence_summary(spark, folder)
    assert not [line for line in exchanges(summary) if "person_id" in line and "phenotype_id" in line]
    found = {(r.phenotype_id, r.role, r.person_id, r.min_date, r.max_date, r.n_dates, r.min_age is None) for r in summary.collect()}
    expected = {(f"P{k}", "case", 1, D(2010, 1, 1), D(2012, 3, 4), 2, False) for k in range(3)}
    assert found == expected | {(f"P{k}", "ctrl.excl", 2, D(2011, 1, 1), D(2011, 1, 1), 1, True) for k in range(3)}


def test_pieces_keep_persons_whole(monkeypatch):
    monkeypatch.setattr(set_hits, "MATCHES_AT_ONCE", 40)
    draw = random.Random(5)
    events = sorted((draw.choice([-7, 1, 2, 2, 2, 3, 4, 9]), draw.randint(-50, 50), draw.sample(range(9), draw.randint(1, 5))) for _ in range(300))
    rows = pa.table({"person_id": pa.array([e[0] for e in events], pa.int64()), "day": pa.array([e[1] for e in events], pa.int32()), "sets": pa.array([e[2] for e in events], pa.list_(pa.int32()))})
    pieces = [set_hits.hits(*piece) for piece in set_hits.whole_persons(iter(rows.to_batches(max_chunksize=7)))]
    assert len(pieces) > 3
    days = defaultdict(set)
    for who, day, sets in events:
        for number in sets:
            days[who, number].add(day)
    found = list(zip(*(np.concatenate(c).tolist() for c in zip(*pieces, strict=True)), strict=True))
    assert found == [(*key, min(d), max(d), len(d)) for key, d in sorted(days.items())]


def test_labelled_pairs_come_from_stored_evidence_without_a_search_per_pair(spark, scratch):
    folder = build(spark, scratch, [person(1), person(2)], [(1, 100, D(2010, 1, 1))], definitions=[definition("P", case_cond=[100]), definition("Q", case_cond=[200], ctrl_excl_cond=[100])])
    pairs = jobs.gwas_phenotype_covariates(spark, folder)
    assert not [line for line in exchanges(pairs) if "person_id" in line]
    assert "array_except" in pairs._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.phenotype_id, r.person_id, r.status) for r in pairs.collect()} == {("P", 1, 1), ("P", 2, 0), ("Q", 2, 0)}


def test_diagnoses_far_from_procedures_are_not_matched_with_definitions(spark, scratch):
    conds = [(1, 100, D(2010, 1, 1)), (1, 100, D(2015, 1, 1))]
    folder = build(spark, scratch, [person(1)], conds, [(1, 300, D(2010, 1, 9))], definitions=[definition(f"P{k}", case_cond=[100]) for k in range(3)])
    found = studies.procedures_around_diagnosis(spark, folder)
    assert not [line for line in exchanges(found) if "phenotype_id" in line and "event_date" in line]
    assert {(r.phenotype_id, r.procedure_concept_id, r.n_after, r.n_before, r.n_same_day) for r in found.collect()} == {(f"P{k}", 300, 1, 0, 0) for k in range(3)}
