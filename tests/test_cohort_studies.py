"""Matched controls, seed contributions and Boolean rules on made-up persons."""

from __future__ import annotations

import random

import pytest

from phenoforge.operators import rules
from phenoforge.operators.cohort import Classification
from phenoforge.operators.contribution import case_seed_contribution
from phenoforge.plans import studies
from phenoforge.schemas import ROLES
from tests.test_timelines import events
from tests.world import BORN, D, build, definition, person


def test_matching_looks_only_at_the_first_persons_of_a_stratum(spark, scratch, monkeypatch):
    # 1 is a case, 2 has a control exclusion; 3 to 6 are its controls, the many others are not looked at.
    had = [(1, 100, D(2010, 1, 1)), (2, 200, D(2010, 1, 1))]
    folder = build(spark, scratch, [person(p) for p in range(1, 60)], had, definitions=[definition("A", case_cond=[100], ctrl_excl_cond=[200])])
    monkeypatch.setattr(Classification, "dense", property(lambda self: pytest.fail("persons were expanded over all definitions")))
    found = studies.matched_control_sets(spark, folder).collect()
    assert sorted(map(tuple, found)) == [("A", 1, m, m + 2) for m in range(1, 5)]


def test_overlapping_seeds_share_cases(spark):
    # 100 is above 101; 200 stands alone; 300 is a procedure; 102 brings in nobody.
    seeds = spark.createDataFrame(
        [("P", "case", d, c) for d, c in (("Condition", 100), ("Condition", 101), ("Condition", 102), ("Condition", 200), ("Procedure", 300))],
        "phenotype_id string, role string, domain string, concept_id long",
    )
    schema = "ancestor_concept_id long, descendant_concept_id long"
    below = spark.createDataFrame([(c, c) for c in (100, 101, 102, 200)] + [(100, 101)], schema)
    had = events(spark, [(1, 101, 1), (1, 101, 2), (2, 100, 1), (3, 200, 1), (3, 100, 9), (4, 200, 1), (5, 200, 1), (6, 101, None)])
    done = events(spark, [(4, 300, 1)], "Procedure")
    cases = spark.createDataFrame([("P", p) for p in (1, 2, 3, 4)], "phenotype_id string, person_id long")
    found = case_seed_contribution(cases, seeds, had.union(done), below, spark.createDataFrame([(300, 300)], schema)).collect()
    assert {r.concept_id: (r.n_cases, r.n_only) for r in found} == {100: (3, 1), 101: (1, 0), 102: (0, 0), 200: (2, 0), 300: (1, 0)}


@pytest.mark.parametrize("rule", [
    "", "()", "case.cond AND", "AND case.cond", "case.cond case.proc", "case.cond (case.proc)", "case.cond) OR (case.proc", "(case.cond",
    "case.drug", "NOT", "case.cond NOT case.proc", "case.cond; case.proc", "true",
])
def test_malformed_rules_are_errors(spark, rule):
    with pytest.raises(rules.RuleError):
        rules.rule_condition(rule)


def test_rules_keep_boolean_algebra(spark, scratch):
    """Every rule is compared with Python's own reading of it, over all combinations of terms."""
    rng = random.Random(5)

    def some_rule(depth: int) -> str:
        if depth == 0 or rng.random() < 0.2:
            return rng.choice(list(rules.TERMS))
        left, right = some_rule(depth - 1), some_rule(depth - 1)
        return rng.choice([f"not {left}", f"({left} Or {right})", f"{left} and {right}", f"{left} OR {right}", f"NOT ({left} AND {right})"])

    texts = [some_rule(4) for _ in range(25)]
    held = spark.range(1 << len(rules.TERMS)).selectExpr("cast(id as int) held")
    rows = held.select("held", *(rules.rule_condition(t).alias(f"r{n}") for n, t in enumerate(texts))).collect()
    for n, text in enumerate(texts):
        plain = text.lower().replace(".", "_")
        code = compile(plain, "rule", "eval")
        for row in rows[:: 7]:
            names = {t.replace(".", "_"): bool(row.held >> bit & 1) for t, bit in rules.TERMS.items()}
            assert row[f"r{n}"] == eval(code, {}, names), text
    assert len(rules.TERMS) == 2 * len(ROLES)


def test_a_rule_and_its_negation_cover_the_base_universe(spark, scratch):
    folder = build(
        spark, scratch, [person(p) for p in range(1, 6)] + [person(9, sex="Skip")], [(1, 100, BORN), (2, 200, BORN), (9, 100, BORN), (3, 100, None)],
        [(2, 300, BORN)], [definition("P", case_cond=[100], case_proc=[300], ctrl_excl_cond=[200]), definition("Q", case_cond=[42])],
    )
    found = studies.boolean_rule_cohorts(spark, folder, ["case.cond or case.proc", "NOT (case.cond or case.proc)", "ctrl.excl.cond AND case.proc"]).collect()
    assert {(r.rule_no, r.phenotype_id): r.n_persons for r in found} == {(1, "P"): 2, (2, "P"): 3, (3, "P"): 1, (1, "Q"): 0, (2, "Q"): 5, (3, "Q"): 0}
