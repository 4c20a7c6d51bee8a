"""Concept-set resolution: ICD codes to concepts, seeds per role and domain, descendant expansion.

Every phenotype is handled at once: definitions are unpivoted into rows
``(phenotype_id, role, domain, concept_id)``, so resolution is a few joins rather than a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoforge.functions.text import strip_space
from phenoforge.schemas import CONDITION, PROCEDURE, ROLES, list_column
from phenoforge.session import sized_lookup


def listed_concepts(defs: DataFrame) -> DataFrame:
    """Directly listed ids as ``(phenotype_id, role, domain, concept_id)``, repeats kept."""
    items = F.array(
        *[
            F.struct(F.lit(role).alias("role"), F.lit(domain).alias("domain"), F.col(list_column(role, kind)).alias("ids"))
            for role in ROLES
            for domain, kind in ((CONDITION, "cond"), (PROCEDURE, "proc"))
        ]
    )
    return (
        defs.select("phenotype_id", F.inline(items))
        .select("phenotype_id", "role", "domain", F.explode("ids").alias("concept_id"))
        .where(F.col("concept_id").isNotNull())
    )


def listed_icd_codes(defs: DataFrame) -> DataFrame:
    """Distinct trimmed ICD codes per definition and role: ``(phenotype_id, role, icd_code)``."""
    items = F.array(
        *[F.struct(F.lit(role).alias("role"), F.col(list_column(role, "cond_icd")).alias("codes")) for role in ROLES]
    )
    return (
        defs.select("phenotype_id", F.inline(items))
        .select("phenotype_id", "role", F.explode("codes").alias("raw"))
        .where(F.col("raw").isNotNull())
        .select("phenotype_id", "role", strip_space("raw").alias("icd_code"))
        .distinct()
    )


def map_icd_codes(defs: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Standard condition concepts reached by each definition role's ICD codes.

    Exact, case-sensitive matching of the trimmed code against ``icd_code``, whatever the
    vocabulary. Codes that match nothing give no rows.
    """
    lookup, _ = sized_lookup(crosswalk.select("icd_code", "omop_concept_id").distinct())
    codes = listed_icd_codes(defs)
    return codes.join(lookup, "icd_code").select("phenotype_id", "role", "icd_code", "omop_concept_id").distinct()


def concept_seeds(defs: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Seed concepts per definition, role and domain: listed ids plus ICD-derived conditions."""
    mapped = map_icd_codes(defs, crosswalk).select(
        "phenotype_id", "role", F.lit(CONDITION).alias("domain"), F.col("omop_concept_id").alias("concept_id")
    )
    return listed_concepts(defs).unionByName(mapped).distinct()


def hierarchy(condition_descendants: DataFrame, procedure_descendants: DataFrame) -> DataFrame:
    """Both curated hierarchies as ``(domain, ancestor_concept_id, descendant_concept_id)``."""
    return condition_descendants.select(
        F.lit(CONDITION).alias("domain"), "ancestor_concept_id", "descendant_concept_id"
    ).unionByName(
        procedure_descendants.select(F.lit(PROCEDURE).alias("domain"), "ancestor_concept_id", "descendant_concept_id")
    )


def expand_concept_sets(seeds: DataFrame, condition_descendants: DataFrame, procedure_descendants: DataFrame) -> DataFrame:
    """Seeds plus all their descendants in the same domain's curated hierarchy.

    The hierarchy is transitively closed, so this is one join, not a recursion. Seeds are the
    small side and are broadcast behind a size check; the hierarchy is scanned once.
    """
    small, _ = sized_lookup(seeds.select("phenotype_id", "role", "domain", F.col("concept_id").alias("ancestor_concept_id")))
    pairs = hierarchy(condition_descendants, procedure_descendants)
    below = pairs.join(small, ["domain", "ancestor_concept_id"]).select(
        "phenotype_id", "role", "domain", F.col("descendant_concept_id").alias("concept_id")
    )
    return seeds.select("phenotype_id", "role", "domain", "concept_id").unionByName(below).distinct()
