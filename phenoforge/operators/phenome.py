"""One definition for every ICD category, so that the whole phenome is classified in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoforge.operators.definitions import AGE_COLUMNS, LIST_COLUMNS


def category_definitions(crosswalk: DataFrame) -> DataFrame:
    """A typed definition for each ICD category: its cases have any condition that the category's codes map to.

    The category is the code up to its first dot. Codes of both ICD versions count alike. ``phenotype_id`` is the category.
    """
    category = F.substring_index("icd_code", ".", 1).alias("phenotype_id")
    seeds = crosswalk.groupBy(category).agg(F.collect_set("omop_concept_id").alias("case_cond"))
    kinds = {c: "array<string>" if c.endswith("_icd") else "array<bigint>" for c in LIST_COLUMNS if c != "case_cond"}
    return seeds.select(
        F.lit(0).cast("bigint").alias("ordinal"),
        "phenotype_id",
        F.col("phenotype_id").alias("phenotype_name"),
        *(F.col(c) if c == "case_cond" else F.array().cast(kinds[c]).alias(c) for c in LIST_COLUMNS),
        *(F.lit(None).cast("double").alias(c) for c in AGE_COLUMNS),
    )
