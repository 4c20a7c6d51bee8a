"""Block pair counter of the case-overlap report against brute-force pair enumeration."""

from __future__ import annotations

import itertools
import random

import pandas as pd
import pytest

from phenoforge.operators.report import _pair_counts


def brute_force(pdf: pd.DataFrame) -> dict:
    out: dict = {}
    for ids in pdf.groupby("person_id")["phenotype_id"].apply(lambda s: sorted(set(s))):
        for a in ids:
            out[(a, a)] = out.get((a, a), 0) + 1
        for a, b in itertools.combinations(ids, 2):
            out[(a, b)] = out.get((a, b), 0) + 1
    return out


@pytest.mark.parametrize("chunk,tile", [(4096, 2048), (512, 7), (3, 1)])
def test_tiled_counts_equal_enumerated_pairs(chunk, tile):
    rng = random.Random(7)
    # Made-up incidence, including ids that differ only in case and non-ASCII ids.
    names = [f"P{i}" for i in range(30)] + ["p1", "Ä", "a"]
    rows = sorted({(rng.choice(names), rng.randint(0, 3000)) for _ in range(6000)})
    pdf = pd.DataFrame(rows, columns=["phenotype_id", "person_id"])
    got = {(r.phenotype_a, r.phenotype_b): r.n_both for r in _pair_counts(pdf, chunk, tile).itertuples()}
    assert got == brute_force(pdf)
    assert all(a <= b for a, b in got)
