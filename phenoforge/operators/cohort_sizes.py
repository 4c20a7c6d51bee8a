"""Cohort sizes from stored summaries: how many persons remain when concept sets are combined or excluded.

The summary of a concept is a theta sketch of the eligible persons with a dated event on it, for each ancestry.
Sketches can be united, intersected and subtracted, so a person with events on several concepts counts once,
and any definition can be sized without reading events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoforge.operators.curate import dated
from phenoforge.session import sized_lookup

# A sketch keeps up to 2^14 hashed ids (128 KB): exact up to that many persons, then with a standard error of
# 0.8 % of the union of the sets compared.
LOG_ENTRIES = 14


def concept_summaries(curated: DataFrame, base: DataFrame) -> DataFrame:
    """``domain, concept_id, ancestry, persons``: one sketch each. Sketches are merged inside the tasks first."""
    had = dated(curated).join(base.select("person_id", "ancestry"), "person_id")
    return had.groupBy("domain", "concept_id", "ancestry").agg(F.theta_sketch_agg("person_id", LOG_ENTRIES).alias("persons"))


def approx_cohort_sizes(summaries: DataFrame, concept_sets: DataFrame) -> DataFrame:
    """Per definition and ancestry, the persons in the case set or an exclusion set, in both, and left as cases.

    A definition and ancestry for which nobody has an event in either has no row.
    """
    used = concept_sets.where("role in ('case', 'case.excl', 'ctrl.excl')").select(
        "phenotype_id", "domain", "concept_id", (F.col("role") == "case").alias("is_case")
    ).distinct()
    sketches = summaries.join(sized_lookup(used)[0], ["domain", "concept_id"])
    sets = sketches.groupBy("phenotype_id", "ancestry").agg(
        *(F.theta_union_agg(F.when(F.col("is_case") == side, F.col("persons")), LOG_ENTRIES).alias(name) for name, side in (("a", True), ("x", False)))
    )

    def size(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch)

    return sets.select(
        "phenotype_id",
        "ancestry",
        size(F.theta_union("a", "x", LOG_ENTRIES)).alias("n_any_est"),
        size(F.theta_intersection("a", "x")).alias("n_both_est"),
        size(F.theta_difference("a", "x")).alias("n_left_est"),
    )
