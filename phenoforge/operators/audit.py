"""Data-quality and usage reports over events, vocabulary and definitions.

They explain what curation drops and why, flag definitions that can never match, and describe
how concepts and persons are used. Event reports read current records (latest version per
occurrence id) in the shared event shape of :mod:`phenoforge.operators.curate`.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoforge.functions.text import strip_space
from phenoforge.operators.concepts import listed_concepts, listed_icd_codes
from phenoforge.operators.curate import dated, unify_events
from phenoforge.schemas import CONDITION, ICD_VOCABULARIES, PROCEDURE
from phenoforge.session import sized_lookup


def _concept_flags(concept: DataFrame) -> DataFrame:
    lookup, _ = sized_lookup(
        concept.select(
            F.col("concept_id").alias("_cid"),
            F.col("concept_name"),
            F.col("domain_id").alias("concept_domain"),
            F.col("standard_concept"),
        )
    )
    return lookup


def _kept(domain_col: str = "domain") -> F.Column:
    return F.coalesce((F.col("concept_domain") == F.col(domain_col)) & (F.col("standard_concept") == "S"), F.lit(False))


def with_concept(events: DataFrame, concept: DataFrame) -> DataFrame:
    """Events with their concept's name, domain and standard flag (null when unknown)."""
    flags = _concept_flags(concept)
    return events.join(flags, events["concept_id"] == flags["_cid"], "left").drop("_cid")


def event_domain_audit(current: DataFrame, concept: DataFrame) -> DataFrame:
    """Current records curation drops, per domain and first applicable reason."""
    ev = with_concept(current, concept)
    reason = (
        F.when(F.col("concept_id") == 0, F.lit("no_matching_concept"))
        .when(F.col("concept_domain").isNull(), F.lit("unknown_concept"))
        .when(~F.coalesce(F.col("standard_concept") == "S", F.lit(False)), F.lit("non_standard"))
        .when(F.col("concept_domain") != F.col("domain"), F.lit("wrong_domain"))
    )
    dropped = ev.select("domain", "person_id", "concept_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    return dropped.groupBy("domain", "reason").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("person_id").alias("n_persons"),
        F.countDistinct("concept_id").alias("n_concepts"),
    )


def events_before_birth(curated: DataFrame, persons: DataFrame) -> DataFrame:
    """Dated curated records whose person was born after the event."""
    dob = persons.select("person_id", "dob").where(F.col("dob").isNotNull())
    ev = dated(curated).join(dob, "person_id")
    return ev.where(F.col("dob") > F.col("event_date")).select(
        "domain",
        "occurrence_id",
        "person_id",
        "event_date",
        "dob",
        F.datediff("dob", "event_date").cast("int").alias("days_before"),
    )


def orphan_events(current: DataFrame, persons: DataFrame) -> DataFrame:
    """Current records whose person is null or unknown to the person table."""
    ids = persons.select("person_id")
    null_person = current.where(F.col("person_id").isNull()).select(
        "domain", "occurrence_id", "person_id", F.lit("null_person").alias("reason")
    )
    unknown = (
        current.where(F.col("person_id").isNotNull())
        .join(ids, "person_id", "left_anti")
        .select("domain", "occurrence_id", "person_id", F.lit("unknown_person").alias("reason"))
    )
    return null_person.unionByName(unknown)


def duplicate_event_rows(condition_occurrence: DataFrame, procedure_occurrence: DataFrame) -> DataFrame:
    """Occurrence ids with more than one raw row: exact reloads versus corrected versions.

    Rows are counted per id and load time, then per id, each time within the tasks before the shuffle.
    """
    events = unify_events(condition_occurrence, CONDITION).unionByName(unify_events(procedure_occurrence, PROCEDURE))
    per_version = (
        events.groupBy("domain", "occurrence_id", "etl_load_time")
        .agg(
            F.count(F.lit(1)).alias("n"),
            # Rows of one (id, load time) are copies: any row's fields will do.
            F.first("concept_id").alias("c"),
            F.first("event_date").alias("d"),
        )
    )
    per_id = per_version.groupBy("domain", "occurrence_id").agg(
        F.sum("n").cast("int").alias("n_rows"),
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.min("c").alias("c_lo"),
        F.max("c").alias("c_hi"),
        F.min("d").alias("d_lo"),
        F.max("d").alias("d_hi"),
        F.count("c").alias("c_set"),
        F.count("d").alias("d_set"),
    )

    def differs(lo: str, hi: str, n_set: str) -> Column:
        # Versions differ in a field when two set values differ or some are null and some not.
        return (F.col(lo) != F.col(hi)) | ((F.col(n_set) > 0) & (F.col(n_set) < F.col("n_versions")))

    return per_id.where(F.col("n_rows") > 1).select(
        "domain",
        "occurrence_id",
        "n_rows",
        "n_versions",
        (F.col("n_rows") - F.col("n_versions")).cast("int").alias("n_exact_repeats"),
        F.coalesce(differs("c_lo", "c_hi", "c_set") | differs("d_lo", "d_hi", "d_set"), F.lit(False)).alias("changed"),
    )


def icd_code_ambiguity(crosswalk: DataFrame) -> DataFrame:
    """ICD code texts present in both vocabularies or mapped to several standard conditions."""
    per_code = crosswalk.groupBy("icd_code").agg(
        F.array_sort(F.collect_set("icd_vocabulary")).alias("vocabularies"),
        F.array_sort(F.collect_set("omop_concept_id")).alias("targets"),
    )
    return per_code.where((F.size("vocabularies") > 1) | (F.size("targets") > 1)).select(
        "icd_code", "vocabularies", F.size("targets").cast("int").alias("n_targets"), "targets"
    )


def stale_icd_mappings(crosswalk_with_reason: DataFrame, current_conditions: DataFrame) -> DataFrame:
    """Crosswalk rows resting on invalidated 'Maps to' links, with the records citing the code.

    ``current_conditions`` carries ``condition_source_concept_id``; records are counted per
    source concept first, so the join is between two small aggregates.
    """
    stale = crosswalk_with_reason.where(F.col("invalid_reason").isNotNull())
    cited = current_conditions.groupBy(F.col("condition_source_concept_id").alias("icd_concept_id")).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    return stale.join(cited, "icd_concept_id", "left").select(
        "icd_concept_id",
        "icd_code",
        "icd_vocabulary",
        "omop_concept_id",
        "invalid_reason",
        "valid_end_date",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
    )


def source_code_concordance(current_conditions: DataFrame, crosswalk: DataFrame, concept: DataFrame) -> DataFrame:
    """Whether the typed source code of each current condition record agrees with its concept.

    Records are first counted per distinct (source text, concept); each distinct pair is then
    classified against three small lookups, and the counts summed per outcome.
    """
    pairs = current_conditions.groupBy(
        strip_space(F.col("condition_source_value")).alias("text"),
        F.col("concept_id"),
    ).agg(F.count(F.lit(1)).alias("n"))
    exact, _ = sized_lookup(
        crosswalk.select(F.col("icd_code").alias("text"), F.col("omop_concept_id").alias("concept_id"), F.lit(True).alias("exact")).distinct()
    )
    folded, _ = sized_lookup(
        crosswalk.select(F.lower("icd_code").alias("ltext"), F.col("omop_concept_id").alias("concept_id"), F.lit(True).alias("folded")).distinct()
    )
    codes, _ = sized_lookup(
        concept.where(F.col("vocabulary_id").isin(*ICD_VOCABULARIES))
        .select(F.col("concept_code").alias("text"), F.lit(True).alias("is_code"))
        .distinct()
    )
    j = (
        pairs.join(exact, ["text", "concept_id"], "left")
        .join(folded, (F.lower(pairs["text"]) == folded["ltext"]) & (pairs["concept_id"] == folded["concept_id"]), "left")
        .drop(folded["concept_id"])
        .join(codes, "text", "left")
    )
    outcome = (
        F.when(F.col("text").isNull(), F.lit("null"))
        .when(F.col("exact").isNotNull(), F.lit("match"))
        .when(F.col("folded").isNotNull(), F.lit("case_only"))
        .when(F.col("is_code").isNotNull(), F.lit("other_target"))
        .otherwise(F.lit("not_a_code"))
    )
    return j.groupBy(outcome.alias("outcome")).agg(F.sum("n").cast("bigint").alias("n_records"))


def concept_usage_counts(current: DataFrame, concept: DataFrame) -> DataFrame:
    """Records, persons and date range per recorded concept, with what curation does with it."""
    usage = current.groupBy("domain", "concept_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("person_id").alias("n_persons"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    ev = with_concept(usage, concept)
    return ev.select(
        "domain",
        "concept_id",
        "n_records",
        "n_persons",
        "first_date",
        "last_date",
        "concept_name",
        "concept_domain",
        "standard_concept",
        _kept().alias("kept"),
    )


def approx_distinct_persons_per_concept(current: DataFrame) -> DataFrame:
    """Distinct persons per recorded concept, counted exactly in two phases.

    The (concept, person) pairs are de-duplicated map-side, shuffled once and counted. Spark's
    HyperLogLog++ keeps a dense register array per group in every task; at the 1% error needed to
    bound every row within 5% that is about 13 KB per (task, concept), more than the distinct
    pairs it would replace, and a single register collision already breaks the bound for a
    concept with a handful of persons.
    """
    keys = ["domain", "concept_id"]
    return (
        current.select(*keys, "person_id")
        .distinct()
        .groupBy(*keys)
        .agg(F.count("person_id").cast("bigint").alias("n_persons_est"))
    )


def events_per_year(current: DataFrame, concept: DataFrame) -> DataFrame:
    """Current dated records and persons per domain and event year, with the curated share."""
    ev = with_concept(current.where(F.col("event_date").isNotNull()), concept)
    return ev.groupBy("domain", F.year("event_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("person_id").alias("n_persons"),
        F.count_if(_kept()).alias("n_standard"),
    )


def ehr_record_span_per_person(curated: DataFrame, persons: DataFrame) -> DataFrame:
    """Each person's record depth over dated curated events of both domains."""
    per_day = dated(curated).groupBy("person_id", "event_date").agg(
        F.count_if(F.col("domain") == CONDITION).alias("nc"),
        F.count_if(F.col("domain") == PROCEDURE).alias("np"),
    )
    per_person = per_day.groupBy("person_id").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_dates"),
        F.sum("nc").alias("n_condition_records"),
        F.sum("np").alias("n_procedure_records"),
    )
    known = persons.select("person_id", F.lit(True).alias("_known"))
    return per_person.join(known, "person_id", "left").select(
        "person_id",
        "first_date",
        "last_date",
        F.datediff("last_date", "first_date").cast("int").alias("span_days"),
        "n_dates",
        F.col("n_condition_records").cast("bigint"),
        F.col("n_procedure_records").cast("bigint"),
        F.coalesce("_known", F.lit(False)).alias("in_person_table"),
    )


def hierarchy_fanout(curated: DataFrame, hierarchy_pairs: DataFrame) -> DataFrame:
    """Per curated ancestor: descendants other than itself, and persons with a dated event on
    it or below it.

    ``hierarchy_pairs`` is ``(domain, ancestor_concept_id, descendant_concept_id)``. Events are
    reduced to distinct (domain, concept, person) before fanning out to ancestors.
    """
    pairs = hierarchy_pairs.select("domain", "ancestor_concept_id", "descendant_concept_id")
    ancestors = pairs.select("domain", "ancestor_concept_id").distinct()
    n_desc = pairs.groupBy("domain", "ancestor_concept_id").agg(
        F.count_if(F.col("ancestor_concept_id") != F.col("descendant_concept_id")).alias("n_descendants")
    )
    closure = pairs.unionByName(
        ancestors.select("domain", "ancestor_concept_id", F.col("ancestor_concept_id").alias("descendant_concept_id"))
    ).distinct()
    closure, _ = sized_lookup(closure)
    person_concepts = dated(curated).select("domain", F.col("concept_id").alias("descendant_concept_id"), "person_id").distinct()
    reached = person_concepts.join(closure, ["domain", "descendant_concept_id"]).groupBy("domain", "ancestor_concept_id").agg(
        F.countDistinct("person_id").alias("n_persons")
    )
    return n_desc.join(reached, ["domain", "ancestor_concept_id"], "left").select(
        "domain",
        F.col("ancestor_concept_id").alias("concept_id"),
        F.col("n_descendants").cast("bigint"),
        F.coalesce("n_persons", F.lit(0)).cast("bigint").alias("n_persons"),
    )


def _casefold(s: pd.Series) -> pd.Series:
    return s.str.casefold()


def casefold(col):
    """Full Unicode case folding (so that, for example, 'ß' matches 'SS'), Arrow-batched."""
    return F.pandas_udf(_casefold, "string")(col)


def concept_search_by_name(concept: DataFrame, concept_ancestor: DataFrame, phrase: str) -> DataFrame:
    """Concepts whose trimmed, case-folded name contains the trimmed, case-folded phrase."""
    needle = phrase.strip().casefold()
    named = concept.select(
        "concept_id", "concept_name", "domain_id", "vocabulary_id", "standard_concept",
        casefold(strip_space("concept_name")).alias("_folded"),
    )
    hits = named.where(F.col("_folded").contains(F.lit(needle)))
    below = concept_ancestor.where(F.col("ancestor_concept_id") != F.col("descendant_concept_id")).groupBy(
        F.col("ancestor_concept_id").alias("concept_id")
    ).agg(F.count(F.lit(1)).alias("n_descendants"))
    return hits.join(below, "concept_id", "left").select(
        "concept_id",
        "concept_name",
        "domain_id",
        "vocabulary_id",
        "standard_concept",
        F.coalesce("n_descendants", F.lit(0)).cast("bigint").alias("n_descendants"),
    )


def concept_set_sizes(seeds: DataFrame, concept_sets: DataFrame, curated: DataFrame) -> DataFrame:
    """Per seeded (phenotype_id, role, domain): seeds, expanded concepts, matching records and
    persons. Records are pre-counted per (domain, concept, person) before the set join."""
    n_seeds = seeds.groupBy("phenotype_id", "role", "domain").agg(F.countDistinct("concept_id").alias("n_seeds"))
    n_concepts = concept_sets.groupBy("phenotype_id", "role", "domain").agg(F.countDistinct("concept_id").alias("n_concepts"))
    per_pc = dated(curated).groupBy("domain", "concept_id", "person_id").agg(F.count(F.lit(1)).alias("n"))
    sets, _ = sized_lookup(concept_sets.select("phenotype_id", "role", "domain", "concept_id").distinct())
    matched = per_pc.join(sets, ["domain", "concept_id"]).groupBy("phenotype_id", "role", "domain").agg(
        F.sum("n").alias("n_events"), F.countDistinct("person_id").alias("n_persons")
    )
    keys = ["phenotype_id", "role", "domain"]
    return n_seeds.join(n_concepts, keys, "left").join(matched, keys, "left").select(
        *keys,
        F.col("n_seeds").cast("bigint"),
        F.coalesce("n_concepts", F.lit(0)).cast("bigint").alias("n_concepts"),
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        F.coalesce("n_persons", F.lit(0)).cast("bigint").alias("n_persons"),
    )


def unmapped_icd_codes(defs: DataFrame, icd_matches: DataFrame, concept: DataFrame) -> DataFrame:
    """Definition ICD codes that resolve to no standard condition, with the reason."""
    codes = listed_icd_codes(defs)
    unmatched = codes.join(icd_matches.select("phenotype_id", "role", "icd_code").distinct(), ["phenotype_id", "role", "icd_code"], "left_anti")
    icd = concept.where(F.col("vocabulary_id").isin(*ICD_VOCABULARIES))
    exact, _ = sized_lookup(icd.select(F.col("concept_code").alias("icd_code"), F.lit(True).alias("_exact")).distinct())
    folded, _ = sized_lookup(icd.select(F.lower("concept_code").alias("_l"), F.lit(True).alias("_folded")).distinct())
    j = unmatched.join(exact, "icd_code", "left").join(folded, F.lower(unmatched["icd_code"]) == folded["_l"], "left")
    reason = (
        F.when(F.col("_exact").isNotNull(), F.lit("no_standard_condition_target"))
        .when(F.col("_folded").isNotNull(), F.lit("case_mismatch"))
        .otherwise(F.lit("unknown_code"))
    )
    return j.select("phenotype_id", "role", "icd_code", reason.alias("reason"))


def definition_concept_audit(defs: DataFrame, concept: DataFrame) -> DataFrame:
    """Listed concept ids that are unknown, non-standard or of the wrong domain."""
    listed = listed_concepts(defs).distinct()
    flags = _concept_flags(concept)
    j = listed.join(flags, listed["concept_id"] == flags["_cid"], "left")
    reason = (
        F.when(F.col("_cid").isNull(), F.lit("unknown"))
        .when(~F.coalesce(F.col("standard_concept") == "S", F.lit(False)), F.lit("non_standard"))
        .when(F.col("concept_domain") != F.col("domain"), F.lit("wrong_domain"))
    )
    return j.select("phenotype_id", "role", "domain", "concept_id", reason.alias("reason")).where(F.col("reason").isNotNull())
