"""Jobs that study the cohorts of a folder of raw tables: each takes ``(spark, location)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoforge.operators import cohort, cohort_sizes, contrast, contribution, curate, incidence, matching, phenome, report, rules, timelines
from phenoforge.plans import association, history
from phenoforge.plans.workload import Workload
from phenoforge.schemas import CONDITION
from phenoforge.session import cut_lineage, scratch_path, sized_lookup

BOOLEAN_RULES = [
    "case.cond AND case.proc",
    "case.cond OR case.proc AND NOT case.excl.cond",
    "case.cond AND NOT (case.excl.cond OR ctrl.excl.cond)",
    "NOT (case.cond OR case.proc) AND (universe.cond OR NOT (universe.proc OR ctrl.excl.cond))",
]


def matched_control_sets(spark: SparkSession, location: str, k: int = 4) -> DataFrame:
    """Up to ``k`` controls of the same ancestry, sex and birth year for every case."""
    w = Workload(spark, location)
    persons = matching.numbered_alike(matching.in_id_ranges(w.base))
    return matching.matched_controls(matching.matchable(w.classify_with_base(persons, keep_evidence=True), k), k)


def case_seed_contribution(spark: SparkSession, location: str) -> DataFrame:
    """How many cases each seed concept of a case definition brings in, and how many rest on it alone."""
    w = Workload(spark, location)
    cases = cohort.phenotype_cases(w.classification)
    return contribution.case_seed_contribution(cases, w.seeds, w.curated, w.condition_descendants, w.procedure_descendants)


def procedures_around_diagnosis(spark: SparkSession, location: str, days: int = 90) -> DataFrame:
    """Which procedures the cases have within ``days`` after or before a diagnosis."""
    w = Workload(spark, location)
    days_of_cases = timelines.case_dates(w.curated_conditions, w.concept_sets, as_lists=True)
    return timelines.procedures_around_diagnosis(cohort.phenotype_cases(w.classification), days_of_cases, w.curated_procedures, days)


def repeat_confirmed_cases(spark: SparkSession, location: str, days: int = 30) -> DataFrame:
    """How often the diagnosis of every case recurs at least ``days`` apart."""
    w = Workload(spark, location)
    return timelines.repeat_confirmed_cases(cohort.phenotype_cases(w.classification), timelines.case_dates(w.curated, w.concept_sets), days)


def boolean_rule_cohorts(spark: SparkSession, location: str, rule_texts: list[str] | None = None) -> DataFrame:
    """The size of the cohort that each nested Boolean rule selects, for every definition."""
    w = Workload(spark, location)
    return rules.boolean_rule_cohorts(BOOLEAN_RULES if rule_texts is None else rule_texts, w.definitions, w.base, w.curated, w.concept_sets)


def procedure_indications(spark: SparkSession, location: str) -> DataFrame:
    """Every procedure with the last diagnosis known for the person on that day."""
    w = Workload(spark, location)
    return timelines.procedure_indications(w.curated_procedures, w.curated_conditions)


def condition_eras(spark: SparkSession, location: str, gap: int = 30) -> DataFrame:
    """Each person's records of a condition, joined into continuous eras."""
    raw = Workload(spark, location).raw
    lasting = curate.current_events(raw.condition_occurrence, CONDITION, extra=["condition_end_date"])
    return timelines.condition_eras(curate.keep_standard(lasting, raw.concept, CONDITION), gap)


def phenotype_label_history(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Every label with the yearly releases for which it held.

    The history is kept below ``root`` (a fresh folder below the checkpoint root when not given); a later call
    with the same ``root`` only adds the releases that are missing there.
    """
    root = root or scratch_path(spark, "label-history")
    history.bring_up_to_date(Workload(spark, location), root)
    return history.label_history(spark, root)


def approx_cohort_sizes(spark: SparkSession, location: str, summaries_dir: str | None = None) -> DataFrame:
    """Estimated sizes of every definition's case and exclusion sets per ancestry, from stored summaries.

    The summaries are written to ``summaries_dir`` (a fresh folder below the checkpoint root when not given).
    """
    w = Workload(spark, location)
    summaries_dir = summaries_dir or scratch_path(spark, "concept-summaries")
    cohort_sizes.concept_summaries(w.curated, w.base).write.mode("overwrite").parquet(summaries_dir)
    return cohort_sizes.approx_cohort_sizes(spark.read.parquet(summaries_dir), w.concept_sets)


def case_comorbidities(spark: SparkSession, location: str) -> DataFrame:
    """How often every other condition occurs among the cases and the controls of each definition."""
    w = Workload(spark, location)
    return contrast.case_comorbidities(w.classify_with_base(w.base, keep_evidence=True), w.curated_conditions)


def covariate_balance(spark: SparkSession, location: str, components: int = 16) -> DataFrame:
    """How cases and controls of each definition differ in age, sex and genetic principal components."""
    w = Workload(spark, location)
    pcs = [f"pc{k}" for k in range(1, components + 1)]
    pca = report.person_pca(w.raw.ancestry_preds).select("person_id", *(F.get("pca_features", F.lit(k)).alias(pc) for k, pc in enumerate(pcs)))
    male = (F.col("sex_at_birth") == "Male").cast("double").alias("male")
    covariates = w.raw.cb_search_person.select("person_id", "age_at_consent", male).join(pca, "person_id", "left")
    return contrast.covariate_balance(w.classify_with_base(w.base, keep_evidence=True), covariates, ["age_at_consent", "male", *pcs])


def case_incidence_by_year(spark: SparkSession, location: str) -> DataFrame:
    """The yearly rate of first case events per 1,000 person-years of health record, for every definition."""
    w = Workload(spark, location)
    spans = cut_lineage(incidence.record_spans(w.curated))
    return incidence.case_incidence_by_year(w.classify_with_base(w.base, keep_evidence=True), spans)


def shareable_phenotype_counts(spark: SparkSession, location: str) -> DataFrame:
    """Cases and controls per definition and ancestry with totals, hidden so that none can be worked out."""
    return report.shareable_counts(report.ancestry_counts(Workload(spark, location).classification))


def phenome_wide_counts(spark: SparkSession, location: str) -> DataFrame:
    """Cases and controls per ancestry for every ICD category, all classified in one pass over the conditions."""
    w = Workload(spark, location)
    definitions, _ = sized_lookup(phenome.category_definitions(w.crosswalk))
    c = w.classify(definitions, w.curated_conditions)
    return report.ancestry_counts(c).select(
        F.col("phenotype_id").alias("category"), "ancestry", F.col("ncases").alias("n_cases"), F.col("ncontrols").alias("n_controls")
    )


def gwas_study_files(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Phenotype and covariate files of every ancestry for association tools, and the usable sample of each phenotype.

    The files are written to ``out_dir`` (a fresh folder below the checkpoint root when not given).
    """
    w = Workload(spark, location)
    covariates = association.study_covariates(w.raw.cb_search_person, w.raw.ancestry_preds)
    classified = w.classify_with_base(w.base, keep_evidence=True)
    return association.write_study_files(spark, classified, covariates, out_dir or scratch_path(spark, "study-files"))
