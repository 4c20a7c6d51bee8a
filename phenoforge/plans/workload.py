"""The curated views of one set of raw tables, built lazily and shared by the jobs.

Each property is a lazy DataFrame; building one adds to the logical plan and, at most, runs the
small size checks behind broadcasts. Nothing here collects event rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from phenoforge.operators import cohort, curate
from phenoforge.operators.concepts import concept_seeds, expand_concept_sets, map_icd_codes
from phenoforge.operators.definitions import read_definitions
from phenoforge.schemas import CONDITION, PROCEDURE
from phenoforge.sources.raw import RawTables


class Workload:
    """Curated snapshot, definitions and classification over the raw tables of ``location``."""

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet", project: str | None = None):
        self.spark = spark
        self.raw = RawTables(spark, location, fmt, project)

    # Curated snapshot -------------------------------------------------------------------------

    @cached_property
    def current_conditions(self) -> DataFrame:
        return curate.current_events(self.raw.condition_occurrence, CONDITION)

    @cached_property
    def current_procedures(self) -> DataFrame:
        return curate.current_events(self.raw.procedure_occurrence, PROCEDURE)

    @cached_property
    def current_conditions_with_source(self) -> DataFrame:
        """Current condition records carrying the typed source code and its ICD concept."""
        return curate.current_events(
            self.raw.condition_occurrence, CONDITION, extra=["condition_source_value", "condition_source_concept_id"]
        )

    @cached_property
    def current(self) -> DataFrame:
        """Current records of both tables, any concept."""
        return self.current_conditions.unionByName(self.current_procedures)

    @cached_property
    def curated_conditions(self) -> DataFrame:
        return curate.keep_standard(self.current_conditions, self.raw.concept, CONDITION)

    @cached_property
    def curated_procedures(self) -> DataFrame:
        return curate.keep_standard(self.current_procedures, self.raw.concept, PROCEDURE)

    @cached_property
    def curated(self) -> DataFrame:
        """Current standard records of both domains in the shared event shape."""
        return self.curated_conditions.unionByName(self.curated_procedures)

    @cached_property
    def condition_descendants(self) -> DataFrame:
        return curate.condition_descendants(self.raw.concept_ancestor, self.raw.concept)

    @cached_property
    def procedure_descendants(self) -> DataFrame:
        return curate.procedure_descendants(self.raw.concept_ancestor, self.raw.concept)

    @cached_property
    def crosswalk(self) -> DataFrame:
        return curate.icd_crosswalk(self.raw.concept, self.raw.concept_relationship)

    @cached_property
    def crosswalk_with_reason(self) -> DataFrame:
        return curate.icd_crosswalk(self.raw.concept, self.raw.concept_relationship, keep_reason=True)

    @cached_property
    def ancestry(self) -> DataFrame:
        return curate.read_ancestry(self.raw.ancestry_preds)

    @cached_property
    def demographics(self) -> DataFrame:
        return curate.person_demographics(self.raw.cb_search_person, self.ancestry)

    @cached_property
    def base(self) -> DataFrame:
        return curate.base_universe(self.demographics)

    # Definitions and concept sets --------------------------------------------------------------

    @cached_property
    def definitions(self) -> DataFrame:
        return read_definitions(self.raw.phenotype_jsonl)

    @cached_property
    def icd_matches(self) -> DataFrame:
        return map_icd_codes(self.definitions, self.crosswalk)

    @cached_property
    def seeds(self) -> DataFrame:
        return concept_seeds(self.definitions, self.crosswalk)

    @cached_property
    def concept_sets(self) -> DataFrame:
        return expand_concept_sets(self.seeds, self.condition_descendants, self.procedure_descendants)

    # Classification -----------------------------------------------------------------------------

    @cached_property
    def classification(self) -> cohort.Classification:
        return self.classify(self.definitions)

    def classify_with_base(self, base: DataFrame, keep_evidence: bool = False) -> cohort.Classification:
        return cohort.classify(
            self.definitions,
            base,
            self.curated,
            self.crosswalk,
            self.condition_descendants,
            self.procedure_descendants,
            keep_evidence=keep_evidence,
        )

    def classify(self, defs: DataFrame, curated: DataFrame | None = None) -> cohort.Classification:
        return cohort.classify(
            defs,
            self.base,
            self.curated if curated is None else curated,
            self.crosswalk,
            self.condition_descendants,
            self.procedure_descendants,
        )
