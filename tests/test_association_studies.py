"""Incidence, publishable counts and association files on made-up persons."""

from __future__ import annotations

import os
import random

from phenoforge.operators.report import shareable_counts
from phenoforge.plans import studies
from tests.world import BORN, D, build, definition, person


def hidden_by_hand(counts: dict[str, int]) -> set[str]:
    """Hide small counts, then the smallest shown one for as long as the hidden ones can be worked out."""
    hidden = {a for a, n in counts.items() if n < 20}
    while hidden and len(hidden) < len(counts) and (len(hidden) == 1 or sum(counts[a] for a in hidden) < 20):
        hidden.add(min((a for a in counts if a not in hidden), key=lambda a: (counts[a], a)))
    return hidden


def test_no_hidden_count_can_be_worked_out(spark):
    rng = random.Random(3)
    values = [0, 0, 1, 7, 13, 19, 20, 20, 21, 300]
    given = {f"P{p}": {a: (rng.choice(values), rng.choice(values)) for a in "ABCDEF"[: rng.randint(1, 6)]} for p in range(120)}
    rows = [(p, a, *n) for p, counts in given.items() for a, n in counts.items()]
    found = shareable_counts(spark.createDataFrame(rows, "phenotype_id string, ancestry string, ncases long, ncontrols long")).collect()
    expected = set()
    for p, counts in given.items():
        sides = [{a: n[side] for a, n in counts.items()} for side in (0, 1)]
        hidden = [hidden_by_hand(side) for side in sides]
        expected |= {(p, a, *("*" if a in h else str(s[a]) for s, h in zip(sides, hidden))) for a in counts}
        expected.add((p, None, *("*" if sum(s.values()) < 20 else str(sum(s.values())) for s in sides)))
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_years_between_records_count_whole(spark, scratch):
    # 1 falls ill in 2001; 2 stays well from 2000 to 2002; 3 lacks the universe condition; 4 has no record; 5 has one day.
    folder = build(
        spark, scratch, [person(p) for p in range(1, 6)],
        [(1, 200, D(2000, 12, 31)), (1, 100, D(2001, 1, 2)), (1, 102, D(2003, 5, 1)), (2, 200, D(2000, 1, 1)), (2, 200, D(2002, 1, 1)), (5, 100, D(2000, 2, 29))],
        [(3, 300, D(2001, 6, 1))], [definition("P", case_cond=[100]), definition("Q", universe_cond=[200], case_proc=[300]), definition("R", universe_proc=[42])],
    )
    found = {(r.phenotype_id, r.year): (r.n_persons, r.person_days, r.n_new) for r in studies.case_incidence_by_year(spark, folder).collect()}
    assert found == {
        ("P", 2000): (3, 1 + 366 + 1, 1), ("P", 2001): (3, 2 + 365 + 1, 1), ("P", 2002): (1, 1, 0),
        ("Q", 2000): (2, 1 + 366, 0), ("Q", 2001): (2, 365 + 365, 0), ("Q", 2002): (2, 365 + 1, 0), ("Q", 2003): (1, 121, 0),
    }


def test_study_files_hold_the_same_persons(spark, scratch):
    folder = build(
        spark, scratch, [person(p) for p in (3, 1, 2)] + [person(4, ancestry="AFR/x"), person(5, sex="Skip")],
        [(1, 100, D(2000, 1, 1))], (), [definition("odd `name`", case_cond=[100]), definition("nobody", case_cond=[42])],
    )
    out = os.path.join(scratch, "files")
    found = studies.gwas_study_files(spark, folder, out).collect()
    assert list(map(tuple, found)) == [("EUR", "odd `name`", 1, 2, 0)]  # nobody has principal components

    def lines(name: str) -> list[list[str]]:
        return [r.value.split("\t") for r in spark.read.text(os.path.join(out, name), wholetext=False).coalesce(1).collect()]

    def persons(name: str) -> list[str]:
        return [row[1] for row in lines(name) if row[0] != "FID"]

    assert persons("EUR.phenotypes.tsv") == persons("EUR.covariates.tsv") == ["1", "2", "3"]
    assert lines("EUR.phenotypes.tsv")[0] == ["FID", "IID", "odd `name`"] and lines("EUR.phenotypes.tsv")[1] == ["1", "1", "1"]
    assert lines("EUR.covariates.tsv")[1] == ["1", "1", "1", "40"] + ["NA"] * 16
    assert lines("AFR%2Fx.phenotypes.tsv") == [["FID", "IID"], ["4", "4"]]


def test_categories_join_codes_of_both_versions(spark, scratch):
    folder = build(spark, scratch, [person(1), person(2), person(3, dob=None), person(4)], [(1, 101, D(2000, 1, 1)), (3, 100, D(2000, 1, 1)), (4, 100, D(1970, 1, 1))])
    assert list(map(tuple, studies.phenome_wide_counts(spark, folder).collect())) == [("A01", "EUR", 1, 1)]
    assert BORN > D(1970, 1, 1)
