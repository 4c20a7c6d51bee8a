"""Case/control rules on hand-worked scenarios (all data made up for the tests)."""

from __future__ import annotations

import pytest

from phenoforge.plans import jobs
from tests.world import BORN, D, build, definition, person

EVENT = D(2010, 1, 1)


def statuses(spark, folder, phenotype="P"):
    rows = jobs.phenotype_status(spark, folder).where(f"phenotype_id = '{phenotype}'").collect()
    return {r.person_id: r.status for r in rows}


SCENARIOS = {
    "no events is a control": (
        [person(1)], [], [], definition(case_cond=[100]), {1: 0},
    ),
    "case exclusion makes null, not control": (
        [person(1)], [(1, 100, EVENT), (1, 200, EVENT)], [], definition(case_cond=[100], case_excl_cond=[200]), {1: None},
    ),
    "universe needs both domains": (
        [person(1)], [(1, 200, EVENT)], [], definition(universe_cond=[200], universe_proc=[300], case_cond=[100]), {1: None},
    ),
    "a case procedure alone makes a case": (
        [person(1)], [], [(1, 300, EVENT)], definition(case_cond=[100], case_proc=[300]), {1: 1},
    ),
    "unmapped universe code imposes nothing": (
        [person(1)], [], [], definition(universe_cond_icd=["Z99"], case_cond=[100]), {1: 0},
    ),
    "unknown universe concept empties the universe": (
        [person(1), person(2)], [(1, 100, EVENT)], [], definition(universe_cond=[42], case_cond=[100]), {1: None, 2: None},
    ),
    "unresolved case rule leaves only controls": (
        [person(1), person(2)], [(1, 100, EVENT)], [], definition(case_cond_icd=["Z99"]), {1: 0, 2: 0},
    ),
    "undated case event does not count": (
        [person(1)], [(1, 100, None)], [], definition(case_cond=[100]), {1: 0},
    ),
    "case without birth date is null": (
        [person(1, dob=None), person(2, dob=None)], [(1, 100, EVENT)], [], definition(case_cond=[100]), {1: None, 2: 0},
    ),
    "event before birth is null": (
        [person(1)], [(1, 100, D(1979, 12, 31))], [], definition(case_cond=[100]), {1: None},
    ),
    "only the first event's age is tested": (
        [person(1)], [(1, 100, D(2000, 1, 1)), (1, 100, D(2015, 1, 1))], [],
        definition(case_cond=[100], case_min_age=30, case_max_age=40), {1: None},
    ),
    "bounds are inclusive on exact ages": (
        [person(1)], [(1, 100, D(2000, 1, 1))], [], definition(case_cond=[100], case_min_age=20, case_max_age=20), {1: 1},
    ),
    "ages are fractional": (
        [person(1, dob=D(1981, 1, 1))], [(1, 100, D(2011, 1, 1))], [], definition(case_cond=[100], case_min_age=30), {1: None},
    ),
    "control exclusion touches controls only": (
        [person(1), person(2)], [(1, 100, EVENT), (1, 200, EVENT), (2, 200, EVENT)], [],
        definition(case_cond=[100], ctrl_excl_cond=[200]), {1: 1, 2: None},
    ),
    "case exclusion does not touch controls": (
        [person(1)], [(1, 200, EVENT)], [], definition(case_cond=[100], case_excl_cond=[200]), {1: 0},
    ),
    "descendants are one lookup deep": (
        [person(1), person(2)], [(1, 101, EVENT), (2, 102, EVENT)], [], definition(case_cond=[100]), {1: 1, 2: 0},
    ),
    "ICD codes map through the crosswalk": (
        [person(1)], [(1, 101, EVENT)], [], definition(case_cond_icd=[" A01 "]), {1: 1},
    ),
    "missing ancestry leaves the base universe": (
        [person(1, ancestry="NA"), person(2, ancestry=None), person(3)], [], [], definition(case_cond=[100]), {3: 0},
    ),
    "other sexes and missing data are not eligible": (
        [person(1, sex="Intersex"), person(2, srwgs=0), person(3, ehr=0), person(4, sex="male")], [], [],
        definition(case_cond=[100]), {},
    ),
}


@pytest.mark.parametrize("name", list(SCENARIOS))
def test_status_rules(spark, scratch, name):
    persons, conds, procs, defn, expected = SCENARIOS[name]
    folder = build(spark, scratch, persons, conds, procs, [defn])
    assert statuses(spark, folder) == expected


def test_icd_matching_is_exact(spark, scratch):
    folder = build(spark, scratch, [person(1)], definitions=[definition(case_cond_icd=["a01", "A0", "A01.1"])])
    assert jobs.map_icd_codes(spark, folder).count() == 0


def test_counts_are_masked_per_cell(spark, scratch):
    persons = [person(i) for i in range(1, 40)] + [person(100, ancestry="AFR")]
    conds = [(i, 100, EVENT) for i in range(1, 21)] + [(100, 100, EVENT)]
    folder = build(spark, scratch, persons, conds, definitions=[definition(case_cond=[100])])
    rows = {(r.ancestry, r.ncases, r.ncontrols) for r in jobs.ancestry_case_control_counts(spark, folder).collect()}
    assert rows == {("EUR", "20", "<20"), ("AFR", "<20", "<20")}
    raw = {(r.ancestry, r.ncases, r.ncontrols) for r in jobs.ancestry_counts_unmasked(spark, folder).collect()}
    assert raw == {("EUR", 20, 19), ("AFR", 1, 0)}


def test_empty_universe_has_no_count_rows(spark, scratch):
    folder = build(spark, scratch, [person(1)], [(1, 100, EVENT)], definitions=[definition(universe_cond=[42], case_cond=[100])])
    assert jobs.ancestry_case_control_counts(spark, folder).count() == 0


def test_occurrence_counts_distinct_dates(spark, scratch):
    conds = [(1, 100, EVENT), (1, 100, EVENT), (1, 101, D(2011, 1, 1))]
    folder = build(spark, scratch, [person(1)], conds, definitions=[definition(case_cond=[100])])
    row = jobs.occurrence_summary(spark, folder).where("role = 'case'").collect()
    assert [(r.person_id, r.n_dates, r.min_date, r.max_date) for r in row] == [(1, 2, EVENT, D(2011, 1, 1))]
    assert row[0].min_age == pytest.approx((EVENT - BORN).days / 365.25)
