"""Sizes from stored sketches against exact counts, within their stated error."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from phenoforge.operators import cohort_sizes
from phenoforge.plans import studies
from phenoforge.plans.workload import Workload


def exact_sizes(matches, base) -> dict:
    used = matches.where("role in ('case', 'case.excl', 'ctrl.excl')").join(base.select("person_id", "ancestry"), "person_id")
    per_person = used.groupBy("phenotype_id", "ancestry", "person_id").agg(F.bool_or(F.col("role") == "case").alias("a"), F.bool_or(F.col("role") != "case").alias("x"))
    counts = per_person.groupBy("phenotype_id", "ancestry").agg(F.count("*"), F.count_if(F.expr("a and x")), F.count_if(F.expr("a and not x")))
    return {(r[0], r[1]): r[2:] for r in counts.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sizes_of_all_definitions(spark, data_dir, folder):
    location = os.path.join(data_dir, folder)
    w = Workload(spark, location)
    hits = w.curated.where("event_date is not null").join(w.concept_sets, ["domain", "concept_id"])
    exact = exact_sizes(hits, w.base)
    found = {(r[0], r[1]): r[2:] for r in studies.approx_cohort_sizes(spark, location).collect()}
    assert found.keys() == exact.keys()
    for key, sizes in found.items():
        assert all(abs(a - b) <= 0.05 * exact[key][0] for a, b in zip(sizes, exact[key]))


def test_large_overlapping_sets_stay_within_the_error(spark):
    # 60,000 made-up persons; everybody has several events, and the sets overlap by a third.
    people = spark.range(60_000).select(F.col("id").alias("person_id"), F.lit("eur").alias("ancestry"))
    events = people.select("person_id", F.lit("Condition").alias("domain"), F.explode(F.array(*(F.when(F.col("person_id") % 3 != k, F.lit(k).cast("long")) for k in (0, 1, 0)))).alias("concept_id"))
    events = events.where("concept_id is not null").withColumn("event_date", F.lit("2020-01-01").cast("date"))
    sets = spark.createDataFrame([("P", "case", "Condition", 0), ("P", "case.excl", "Condition", 1), ("P", "ctrl.excl", "Condition", 1), ("Q", "case", "Condition", 7)], "phenotype_id string, role string, domain string, concept_id long")
    found = cohort_sizes.approx_cohort_sizes(cohort_sizes.concept_summaries(events, people), sets).collect()
    assert [r.phenotype_id for r in found] == ["P"]
    for estimate, exact in zip(found[0][2:], (60_000, 20_000, 20_000)):
        assert abs(estimate - exact) <= 0.03 * 60_000
