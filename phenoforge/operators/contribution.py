"""What each seed concept of a case definition contributes to its cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoforge.operators.concepts import hierarchy
from phenoforge.operators.curate import dated
from phenoforge.operators.occurrence import on_concepts
from phenoforge.session import sized_lookup


def covering_seeds(seeds: DataFrame, condition_descendants: DataFrame, procedure_descendants: DataFrame) -> DataFrame:
    """``phenotype_id, domain, concept_id, covering``: the case seeds, as structs, that a concept counts for.

    These are the concept itself, if it is a seed, and all seeds above it in the curated hierarchy.
    """
    own = seeds.where("role = 'case'").select("phenotype_id", "domain", "concept_id", F.struct("domain", "concept_id").alias("seed"))
    below = hierarchy(condition_descendants, procedure_descendants).join(
        sized_lookup(own.select("phenotype_id", "domain", F.col("concept_id").alias("ancestor_concept_id"), "seed"))[0], ["domain", "ancestor_concept_id"]
    )
    pairs = own.unionByName(below.select("phenotype_id", "domain", F.col("descendant_concept_id").alias("concept_id"), "seed"))
    return pairs.groupBy("phenotype_id", "domain", "concept_id").agg(F.collect_set("seed").alias("covering"))


def case_seed_contribution(
    cases: DataFrame, seeds: DataFrame, curated: DataFrame, condition_descendants: DataFrame, procedure_descendants: DataFrame
) -> DataFrame:
    """Per case seed: the cases with an event it covers, and those with no event that another seed covers.

    Events are reduced to distinct person and concept pairs, then to one set of covering seeds per case. Such a
    set is no longer than the definition, however many events the person has.
    """
    covering, _ = sized_lookup(covering_seeds(seeds, condition_descendants, procedure_descendants))
    had = on_concepts(dated(curated), covering).select("domain", "person_id", "concept_id").distinct()
    sets = had.join(covering, ["domain", "concept_id"]).groupBy("phenotype_id", "person_id").agg(
        F.array_distinct(F.flatten(F.collect_set("covering"))).alias("covering")
    )
    of_cases = sets.join(cases.select("phenotype_id", "person_id"), ["phenotype_id", "person_id"])
    counts = of_cases.select("phenotype_id", F.explode("covering").alias("seed"), (F.size("covering") == 1).alias("alone")).groupBy("phenotype_id", "seed").agg(
        F.count(F.lit(1)).alias("n_cases"), F.count_if("alone").alias("n_only")
    )
    listed = seeds.where("role = 'case'").select("phenotype_id", "domain", "concept_id")
    out = listed.join(counts.select("phenotype_id", "seed.domain", "seed.concept_id", "n_cases", "n_only"), ["phenotype_id", "domain", "concept_id"], "left")
    return out.fillna(0, ["n_cases", "n_only"])
