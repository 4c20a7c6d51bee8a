"""Curation: current event versions, standard-concept filters, hierarchies, crosswalk, persons.

Event tables arrive with re-issued versions (same occurrence id, later ``etl_load_time``) and exact
reloads. Every curated view first reduces each occurrence id to its latest version, then applies
the standard-concept filter, so an id whose latest version is no longer standard disappears.

Internally events use one shape for both domains::

    domain, occurrence_id, person_id, concept_id, event_date, etl_load_time
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoforge.schemas import (
    CONDITION,
    ELIGIBLE_SEXES,
    EVENT_TABLES,
    ICD_VOCABULARIES,
    MISSING_ANCESTRY_TOKENS,
    PROCEDURE,
)
from phenoforge.session import sized_lookup

EVENT_COLUMNS = ["domain", "occurrence_id", "person_id", "concept_id", "event_date", "etl_load_time"]


def unify_events(raw: DataFrame, domain: str) -> DataFrame:
    """Rename one raw event table to the shared event shape (no rows dropped)."""
    names = EVENT_TABLES[domain]
    return raw.select(
        F.lit(domain).alias("domain"),
        F.col(names["id"]).alias("occurrence_id"),
        F.col("person_id"),
        F.col(names["concept"]).alias("concept_id"),
        F.col(names["date"]).alias("event_date"),
        F.col("etl_load_time"),
    )


def latest_fields(col_names: list[str]) -> list[Column]:
    """Each field as of the latest load time of its group, plus that load time.

    Rows equal in occurrence id and load time are copies, so taking every field independently
    from a row with the greatest load time yields one consistent version. ``max_by`` keeps a
    fixed-width buffer for numeric and date fields, so Spark plans a hash aggregate with map-side
    partial aggregation rather than sorting every event.
    """
    return [F.max_by(F.col(c), "etl_load_time").alias(c) for c in col_names] + [
        F.max("etl_load_time").alias("etl_load_time")
    ]


def current_versions(events: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Latest version per (domain, occurrence_id) of unified events.

    One shuffle on the id with map-side partial aggregation; ``extra`` columns ride along in the
    chosen version.
    """
    fields = ["person_id", "concept_id", "event_date"] + list(extra or [])
    return events.groupBy("domain", "occurrence_id").agg(*latest_fields(fields)).select(
        "domain", "occurrence_id", "person_id", "concept_id", "event_date", "etl_load_time", *list(extra or [])
    )


def current_events(raw: DataFrame, domain: str, extra: list[str] | None = None) -> DataFrame:
    """Current records of one raw event table, in the shared shape."""
    names = EVENT_TABLES[domain]
    unified = raw.select(
        F.lit(domain).alias("domain"),
        F.col(names["id"]).alias("occurrence_id"),
        F.col("person_id"),
        F.col(names["concept"]).alias("concept_id"),
        F.col(names["date"]).alias("event_date"),
        F.col("etl_load_time"),
        *list(extra or []),
    )
    return current_versions(unified, extra)


def standard_concepts(concept: DataFrame, domain: str) -> DataFrame:
    """Ids of standard concepts (flag exactly 'S') of one domain."""
    return concept.where((F.col("domain_id") == domain) & (F.col("standard_concept") == "S")).select(
        "concept_id"
    )


def standard_concept_lookup(concept: DataFrame, domain: str) -> DataFrame:
    """Standard concept ids of a domain, broadcast when their measured count allows."""
    lookup, _ = sized_lookup(standard_concepts(concept, domain).distinct())
    return lookup


def keep_standard(events: DataFrame, concept: DataFrame, domain: str) -> DataFrame:
    """Keep unified events whose concept is a standard concept of ``domain``."""
    ids = standard_concept_lookup(concept, domain).withColumnRenamed("concept_id", "_cid")
    return events.join(ids, events["concept_id"] == ids["_cid"], "left_semi")


def curated_events(raw: DataFrame, concept: DataFrame, domain: str) -> DataFrame:
    """Current records of one event table whose concept is standard in its domain."""
    return keep_standard(current_events(raw, domain), concept, domain)


def curated_both(cond_raw: DataFrame, proc_raw: DataFrame, concept: DataFrame) -> DataFrame:
    """Current standard records of both domains in the shared shape."""
    return curated_events(cond_raw, concept, CONDITION).unionByName(
        curated_events(proc_raw, concept, PROCEDURE)
    )


def dated(events: DataFrame) -> DataFrame:
    """Events that can count as evidence: non-null person and date."""
    return events.where(F.col("person_id").isNotNull() & F.col("event_date").isNotNull())


def to_table_shape(events: DataFrame, domain: str) -> DataFrame:
    """Unified events back to the curated table's own column names."""
    names = EVENT_TABLES[domain]
    return events.select(
        F.col("occurrence_id").alias(names["id"]),
        "person_id",
        F.col("concept_id").alias(names["concept"]),
        F.col("event_date").alias(names["date"]),
    )


def standard_conditions(condition_occurrence: DataFrame, concept: DataFrame) -> DataFrame:
    """Current condition records whose concept is a standard Condition concept."""
    return to_table_shape(curated_events(condition_occurrence, concept, CONDITION), CONDITION)


def standard_procedures(procedure_occurrence: DataFrame, concept: DataFrame) -> DataFrame:
    """Current procedure records whose concept is a standard Procedure concept."""
    return to_table_shape(curated_events(procedure_occurrence, concept, PROCEDURE), PROCEDURE)


def latest_event_versions(condition_occurrence: DataFrame, procedure_occurrence: DataFrame) -> DataFrame:
    """Current version of every occurrence record of both tables, with version and row counts.

    Rows are counted per id and load time, then per id. Each level sums within its tasks before the
    shuffle, so a record that was loaded very often does not end up row by row in one task.
    """
    events = unify_events(condition_occurrence, CONDITION).unionByName(
        unify_events(procedure_occurrence, PROCEDURE)
    )
    per_version = (
        events.groupBy("domain", "occurrence_id", "etl_load_time")
        .agg(
            F.count(F.lit(1)).alias("n"),
            # Rows of one (id, load time) are copies: any row's fields will do.
            *[F.first(c).alias(c) for c in ("person_id", "concept_id", "event_date")],
        )
    )
    return per_version.groupBy("domain", "occurrence_id").agg(
        *latest_fields(["person_id", "concept_id", "event_date"]),
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.sum("n").cast("int").alias("n_rows"),
    ).select(
        "domain",
        "occurrence_id",
        "person_id",
        "concept_id",
        "event_date",
        "etl_load_time",
        "n_versions",
        "n_rows",
    )


def concept_descendants(concept_ancestor: DataFrame, concept: DataFrame, domain: str) -> DataFrame:
    """Hierarchy pairs whose two ends are standard concepts of ``domain``, with the descendant name."""
    std = concept.where((F.col("domain_id") == domain) & (F.col("standard_concept") == "S"))
    names, _ = sized_lookup(std.select(F.col("concept_id").alias("d_id"), F.col("concept_name").alias("descendant_name")))
    ids = names.select(F.col("d_id").alias("a_id"))
    pairs = concept_ancestor.select("ancestor_concept_id", "descendant_concept_id")
    return (
        pairs.join(ids, pairs["ancestor_concept_id"] == ids["a_id"], "left_semi")
        .join(names, pairs["descendant_concept_id"] == names["d_id"], "inner")
        .select("ancestor_concept_id", "descendant_concept_id", "descendant_name")
    )


def condition_descendants(concept_ancestor: DataFrame, concept: DataFrame) -> DataFrame:
    return concept_descendants(concept_ancestor, concept, CONDITION)


def procedure_descendants(concept_ancestor: DataFrame, concept: DataFrame) -> DataFrame:
    return concept_descendants(concept_ancestor, concept, PROCEDURE)


def icd_crosswalk(concept: DataFrame, concept_relationship: DataFrame, keep_reason: bool = False) -> DataFrame:
    """'Maps to' links from ICD-9-CM / ICD-10-CM concepts to standard Condition concepts.

    No validity filter and no de-duplication: a code may give several rows, and a code text in
    both vocabularies gives rows for each. The ``source_*`` columns describe the target concept.
    """
    src = concept.where(F.col("vocabulary_id").isin(*ICD_VOCABULARIES)).select(
        F.col("concept_id").alias("icd_concept_id"),
        F.col("concept_code").alias("icd_code"),
        F.col("concept_name").alias("icd_name"),
        F.col("vocabulary_id").alias("icd_vocabulary"),
    )
    dst = concept.where((F.col("domain_id") == CONDITION) & (F.col("standard_concept") == "S")).select(
        F.col("concept_id").alias("omop_concept_id"),
        F.col("vocabulary_id").alias("source_vocabulary"),
        F.col("concept_code").alias("source_code"),
        F.col("concept_name").alias("source_name"),
    )
    rel_cols = [F.col("concept_id_1"), F.col("concept_id_2")]
    if keep_reason:
        rel_cols += [F.col("invalid_reason"), F.col("valid_end_date")]
    rel = concept_relationship.where(F.col("relationship_id") == "Maps to").select(*rel_cols)
    out = rel.join(src, rel["concept_id_1"] == src["icd_concept_id"]).join(
        dst, rel["concept_id_2"] == dst["omop_concept_id"]
    )
    cols = [
        "icd_concept_id",
        "icd_code",
        "icd_name",
        "icd_vocabulary",
        "omop_concept_id",
        "source_vocabulary",
        "source_code",
        "source_name",
    ]
    if keep_reason:
        cols += ["invalid_reason", "valid_end_date"]
    return out.select(*cols)


def ancestry_label(col: Column | str = "ancestry_pred") -> Column:
    """The label, or null when it is a missing token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*MISSING_ANCESTRY_TOKENS), c)


def read_ancestry(ancestry_preds: DataFrame) -> DataFrame:
    """One label per person from the ancestry file; conflicting labels give null and a flag.

    Uses min and max of the non-missing labels instead of collecting sets, so a person with very
    many rows costs no more memory than one with a single row.
    """
    rows = ancestry_preds.select(
        F.col("research_id").alias("person_id"), ancestry_label("ancestry_pred").alias("label")
    )
    agg = rows.groupBy("person_id").agg(
        F.min("label").alias("lo"),
        F.max("label").alias("hi"),
        F.count(F.lit(1)).cast("int").alias("n_rows"),
    )
    conflicting = F.col("lo").isNotNull() & (F.col("lo") != F.col("hi"))
    return agg.select(
        "person_id",
        F.when(~conflicting, F.col("lo")).alias("ancestry_pred"),
        conflicting.alias("conflicting"),
        "n_rows",
    )


def ancestry_quarantine(ancestry_preds: DataFrame) -> DataFrame:
    """Persons whose ancestry rows carry two or more different labels."""
    return read_ancestry(ancestry_preds).where("conflicting").select("person_id", "n_rows")


def person_demographics(cb_search_person: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Demographics of every person with the ancestry label attached (null when unknown).

    ``ancestry`` is the output of :func:`read_ancestry` (one row per person), so the left join
    never multiplies persons.
    """
    persons = cb_search_person.select(
        "person_id",
        F.col("has_whole_genome_variant").alias("has_srwgs"),
        "has_ehr_data",
        "dob",
        "age_at_consent",
        "sex_at_birth",
    )
    return persons.join(ancestry.select("person_id", "ancestry_pred"), "person_id", "left")


def eligible(demographics: DataFrame) -> Column:
    return (
        F.col("sex_at_birth").isin(*ELIGIBLE_SEXES)
        & (F.col("has_srwgs") == 1)
        & (F.col("has_ehr_data") == 1)
        & F.col("ancestry_pred").isNotNull()
    )


def base_universe(demographics: DataFrame) -> DataFrame:
    """Persons eligible for any phenotype, with sex, ancestry and birth date."""
    return demographics.where(eligible(demographics)).select(
        "person_id", "sex_at_birth", F.col("ancestry_pred").alias("ancestry"), "dob"
    )


def eligibility_funnel(demographics: DataFrame) -> DataFrame:
    """Persons remaining after each base-eligibility criterion in turn, in one pass."""
    sex = F.col("sex_at_birth").isin(*ELIGIBLE_SEXES)
    wgs = sex & (F.col("has_srwgs") == 1)
    ehr = wgs & (F.col("has_ehr_data") == 1)
    anc = ehr & F.col("ancestry_pred").isNotNull()
    counts = demographics.agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if(sex).alias("s2"),
        F.count_if(wgs).alias("s3"),
        F.count_if(ehr).alias("s4"),
        F.count_if(anc).alias("s5"),
    )
    steps = ["all", "sex_at_birth", "whole_genome", "ehr_data", "ancestry"]
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("criterion"),
                             F.col(f"s{i + 1}").cast("bigint").alias("n_persons"))
                    for i, name in enumerate(steps)
                ]
            )
        )
    )
