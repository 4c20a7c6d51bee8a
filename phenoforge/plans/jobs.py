"""Named jobs over a folder (or namespace) of raw tables: each takes ``(spark, location)``.

These are the entry points a scheduler or notebook calls. Each returns a lazy DataFrame (the
job's report); jobs with files to write take an output folder as an argument and run their writes
before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoforge.operators import audit, cohort, curate, estimates, hierarchy as hier, occurrence, report
from phenoforge.operators.concepts import hierarchy
from phenoforge.operators import definitions as defops
from phenoforge.plans import evaluate as evaluation
from phenoforge.plans import refresh, sheets
from phenoforge.plans import snapshot as snapshots
from phenoforge.plans.workload import Workload
from phenoforge.session import scratch_path, sized_lookup
from phenoforge.sources.raw import RawTables
from phenoforge.streaming import feeds, visits
from phenoforge.schemas import CONDITION, PROCEDURE


def _w(spark: SparkSession, location: str) -> Workload:
    return Workload(spark, location)


# Curation ---------------------------------------------------------------------------------------

def latest_event_versions(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return curate.latest_event_versions(w.raw.condition_occurrence, w.raw.procedure_occurrence)


def standard_conditions(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return curate.to_table_shape(w.curated_conditions, CONDITION)


def standard_procedures(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return curate.to_table_shape(w.curated_procedures, PROCEDURE)


def condition_descendants(spark: SparkSession, location: str) -> DataFrame:
    return _w(spark, location).condition_descendants


def procedure_descendants(spark: SparkSession, location: str) -> DataFrame:
    return _w(spark, location).procedure_descendants


def icd_crosswalk(spark: SparkSession, location: str) -> DataFrame:
    return _w(spark, location).crosswalk


def read_ancestry(spark: SparkSession, location: str) -> DataFrame:
    return _w(spark, location).ancestry


def person_demographics(spark: SparkSession, location: str) -> DataFrame:
    return _w(spark, location).demographics


def base_universe(spark: SparkSession, location: str) -> DataFrame:
    return _w(spark, location).base.select("person_id", "sex_at_birth", "ancestry")


def eligibility_funnel(spark: SparkSession, location: str) -> DataFrame:
    return curate.eligibility_funnel(_w(spark, location).demographics)


# Definitions and concept sets --------------------------------------------------------------------

def read_definitions(spark: SparkSession, location: str) -> DataFrame:
    return _w(spark, location).definitions


def map_icd_codes(spark: SparkSession, location: str) -> DataFrame:
    return _w(spark, location).icd_matches


def concept_seeds(spark: SparkSession, location: str) -> DataFrame:
    return _w(spark, location).seeds


def expand_concept_sets(spark: SparkSession, location: str) -> DataFrame:
    return _w(spark, location).concept_sets


# Event matching ----------------------------------------------------------------------------------

def match_events(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return occurrence.match_events(w.curated, w.concept_sets)


def occurrence_summary(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    concept_sets, numbers = occurrence.numbered_sets(w.concept_sets)
    return occurrence.occurrence_summary(occurrence.match_events(w.curated, concept_sets, as_lists=True), numbers, w.raw.cb_search_person)


def earliest_event_per_person_concept(spark: SparkSession, location: str) -> DataFrame:
    return occurrence.person_concept_evidence(_w(spark, location).curated)


# Cohorts -------------------------------------------------------------------------------------------

def phenotype_universe(spark: SparkSession, location: str) -> DataFrame:
    return cohort.phenotype_universe(_w(spark, location).classification)


def case_candidates(spark: SparkSession, location: str) -> DataFrame:
    return cohort.case_candidates(_w(spark, location).classification)


def control_candidates(spark: SparkSession, location: str) -> DataFrame:
    return cohort.control_candidates(_w(spark, location).classification)


def age_at_first_case_event(spark: SparkSession, location: str) -> DataFrame:
    return cohort.age_at_first_case_event(_w(spark, location).classification)


def phenotype_cases(spark: SparkSession, location: str) -> DataFrame:
    return cohort.phenotype_cases(_w(spark, location).classification)


def phenotype_controls(spark: SparkSession, location: str) -> DataFrame:
    return cohort.phenotype_controls(_w(spark, location).classification)


def phenotype_status(spark: SparkSession, location: str) -> DataFrame:
    return cohort.phenotype_status(_w(spark, location).classification)


# Reports -------------------------------------------------------------------------------------------

def ancestry_counts_unmasked(spark: SparkSession, location: str) -> DataFrame:
    counts = report.ancestry_counts(_w(spark, location).classification)
    return counts.select("phenotype_id", "ancestry", "ncases", "ncontrols")


def ancestry_case_control_counts(spark: SparkSession, location: str) -> DataFrame:
    return report.masked_counts(report.ancestry_counts(_w(spark, location).classification))


def sex_case_control_counts(spark: SparkSession, location: str) -> DataFrame:
    """Masked case and control counts per definition and sex at birth."""
    return report.sex_counts(_w(spark, location).classification)


def phenotype_summary(spark: SparkSession, location: str) -> DataFrame:
    return report.phenotype_summary(_w(spark, location).classification)


def phenotype_attrition(spark: SparkSession, location: str) -> DataFrame:
    return report.phenotype_attrition(_w(spark, location).classification)


def person_label_profile(spark: SparkSession, location: str) -> DataFrame:
    return report.person_label_profile(_w(spark, location).classification)


def phenotype_prevalence_rollup(spark: SparkSession, location: str) -> DataFrame:
    return report.prevalence_rollup(_w(spark, location).classification)


def case_age_histogram(spark: SparkSession, location: str) -> DataFrame:
    return report.case_age_histogram(cohort.phenotype_cases(_w(spark, location).classification))


def phenotype_case_overlap(spark: SparkSession, location: str) -> DataFrame:
    return report.case_overlap(cohort.phenotype_cases(_w(spark, location).classification))


def gwas_phenotype_covariates(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    covariates = w.raw.cb_search_person.select("person_id", "age_at_consent").join(
        report.person_pca(w.raw.ancestry_preds), "person_id", "left"
    )
    base = w.base.join(covariates, "person_id", "left")
    return report.gwas_covariates(w.classify_with_base(base, keep_evidence=True))


def evaluate_phenotypes_status(spark: SparkSession, location: str) -> DataFrame:
    """The long status table of the evaluation: one row per definition and base person."""
    return _w(spark, location).classification.status


def status_changes_since_cut(spark: SparkSession, location: str, cut=None) -> DataFrame:
    """Labels that change because of event rows loaded at or after ``cut``.

    Without ``cut`` the median load time of the condition table is used, so the job always has a
    refresh to review.
    """
    w = _w(spark, location)
    if cut is None:
        cut = load_time_quantiles(w.raw.condition_occurrence, [0.5])[0]
    before_raw = {
        domain: curate.keep_standard(
            curate.current_events(raw.where(F.col("etl_load_time") < F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")), domain),
            w.raw.concept,
            domain,
        )
        for domain, raw in ((CONDITION, w.raw.condition_occurrence), (PROCEDURE, w.raw.procedure_occurrence))
    }
    before = before_raw[CONDITION].unionByName(before_raw[PROCEDURE])
    c = cohort.classify(
        w.definitions,
        w.base,
        w.curated,
        w.crosswalk,
        w.condition_descendants,
        w.procedure_descendants,
        compare_curated=before,
    )
    changed = ~F.col("status").eqNullSafe(F.col("before_status"))
    # Who has no evidence either way is labelled alike both times.
    return c.seen.where(changed).select(
        "phenotype_id", "person_id", F.col("before_status").alias("status_before"), F.col("status").alias("status_after")
    )


def top_conditions_per_ancestry(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    w = _w(spark, location)
    return report.top_conditions_per_ancestry(w.curated_conditions, w.base, w.raw.concept, k)


# Audits and usage ----------------------------------------------------------------------------------

def event_domain_audit(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return audit.event_domain_audit(w.current, w.raw.concept)


def events_before_birth(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return audit.events_before_birth(w.curated, w.raw.cb_search_person)


def orphan_events(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return audit.orphan_events(w.current, w.raw.cb_search_person)


def duplicate_event_rows(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return audit.duplicate_event_rows(w.raw.condition_occurrence, w.raw.procedure_occurrence)


def icd_code_ambiguity(spark: SparkSession, location: str) -> DataFrame:
    return audit.icd_code_ambiguity(_w(spark, location).crosswalk)


def stale_icd_mappings(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return audit.stale_icd_mappings(w.crosswalk_with_reason, w.current_conditions_with_source)


def source_code_concordance(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return audit.source_code_concordance(w.current_conditions_with_source, w.crosswalk, w.raw.concept)


def concept_usage_counts(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return audit.concept_usage_counts(w.current, w.raw.concept)


def approx_distinct_persons_per_concept(spark: SparkSession, location: str) -> DataFrame:
    return audit.approx_distinct_persons_per_concept(_w(spark, location).current)


def events_per_year(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return audit.events_per_year(w.current, w.raw.concept)


def ehr_record_span_per_person(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return audit.ehr_record_span_per_person(w.curated, w.raw.cb_search_person)


def hierarchy_fanout(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return audit.hierarchy_fanout(w.curated, hierarchy(w.condition_descendants, w.procedure_descendants))


def concept_search_by_name(spark: SparkSession, location: str, phrase: str = "neoplasm") -> DataFrame:
    w = _w(spark, location)
    return audit.concept_search_by_name(w.raw.concept, w.raw.concept_ancestor, phrase)


def concept_set_sizes(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return audit.concept_set_sizes(w.seeds, w.concept_sets, w.curated)


def unmapped_icd_codes(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return audit.unmapped_icd_codes(w.definitions, w.icd_matches, w.raw.concept)


def definition_concept_audit(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return audit.definition_concept_audit(w.definitions, w.raw.concept)


# Definition sheets --------------------------------------------------------------------------------

def normalize_definitions(spark: SparkSession, location: str) -> DataFrame:
    return defops.normalize_definitions(_w(spark, location).raw.phenotype_sheet)


def validate_definitions(spark: SparkSession, location: str) -> DataFrame:
    return defops.validate_definitions(_w(spark, location).raw.phenotype_sheet)


def convert_definition_sheets(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Writes one JSON-lines file per passing sheet under ``out_dir`` (a fresh folder below the
    checkpoint root when not given) and returns the per-sheet report."""
    out_dir = out_dir or scratch_path(spark, "definitions")
    return sheets.convert_definition_sheets(_w(spark, location).raw.phenotype_sheet, out_dir)


def evaluate_sheet_definitions(spark: SparkSession, location: str) -> DataFrame:
    w = _w(spark, location)
    return sheets.evaluate_sheet_definitions(w, w.raw.phenotype_sheet)


# Snapshot and evaluation ------------------------------------------------------------------------------

def build_snapshot(
    spark: SparkSession,
    location: str,
    out_dir: str | None = None,
    created_at_utc: str = "1970-01-01T00:00:00Z",
    google_project: str = "",
    workspace_cdr: str = "",
    ancestry_source: str = "ancestry_preds",
    ancestry_file: str | None = None,
) -> DataFrame:
    """Curate ``location`` into a snapshot under ``out_dir`` (a fresh folder below the checkpoint
    root when not given); returns the row count of every written table. The ancestry predictions are
    read from the tab-separated ``ancestry_file`` if one is given."""
    out_dir = out_dir or scratch_path(spark, "snapshot")
    raw = RawTables(spark, location, ancestry_file=ancestry_file)
    return snapshots.build_snapshot(
        spark, raw, out_dir, created_at_utc, google_project, workspace_cdr, ancestry_source
    )


def evaluate_phenotypes(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Build the snapshot, classify every definition over it, write the matrix and masked counts
    under ``out_dir``, and return the long status table."""
    out_dir = (out_dir or scratch_path(spark, "evaluation")).rstrip("/")
    w = _w(spark, location)
    snapshots.build_snapshot(spark, w.raw, f"{out_dir}/snapshot", "1970-01-01T00:00:00Z", export=False)
    snap = snapshots.open_snapshot(spark, f"{out_dir}/snapshot")
    return evaluation.evaluate_phenotypes(spark, snap, w.definitions, f"{out_dir}/results")


def evaluate_stored_snapshot(spark: SparkSession, snapshot_dir: str, definitions_file: str, out_dir: str, name: str = "phenotypes") -> DataFrame:
    """Classify the definitions of a JSON-lines file over a snapshot built earlier, without the raw tables.

    Writes ``<name>.tsv`` and ``<name>_counts.tsv`` under ``out_dir`` and returns the long status table.
    """
    snapshot = snapshots.open_snapshot(spark, snapshot_dir)
    return evaluation.evaluate_phenotypes(spark, snapshot, defops.read_definitions_file(spark, definitions_file), out_dir, name)


def snapshot_round_trip(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Write the curated tables, reopen them and count the rows that storage lost or altered."""
    out_dir = out_dir or scratch_path(spark, "snapshot")
    raw = _w(spark, location).raw
    snapshots.build_snapshot(spark, raw, out_dir, "1970-01-01T00:00:00Z", export=False)
    return snapshots.compare_with_views(spark, snapshots.curated_tables(raw), out_dir)


def phenotype_matrix_wide(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Store the person x phenotype matrix as a table, check its TSV export against it, and return
    each person's statuses in definition order."""
    out_dir = (out_dir or scratch_path(spark, "matrix")).rstrip("/")
    w = _w(spark, location)
    matrix = report.phenotype_matrix(w.classify_with_base(w.base, keep_evidence=True))
    return evaluation.statuses(evaluation.stored_matrix(spark, matrix, out_dir))


# Hierarchy, estimates and imputation ------------------------------------------------------------------

def concept_closure_from_relationships(spark: SparkSession, location: str) -> DataFrame:
    return hier.concept_closure_from_relationships(_w(spark, location).raw.concept_relationship)


def hierarchy_closure_check(spark: SparkSession, location: str) -> DataFrame:
    raw = _w(spark, location).raw
    rebuilt = hier.concept_closure_from_relationships(raw.concept_relationship)
    return hier.hierarchy_closure_check(rebuilt, raw.concept_ancestor)


def approx_case_age_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return estimates.approx_case_age_quantiles(cohort.phenotype_cases(_w(spark, location).classification))


def approx_top_concepts(spark: SparkSession, location: str, share: float = 0.01) -> DataFrame:
    return estimates.frequent_concepts(_w(spark, location).current_conditions, share)


def impute_missing_ancestry(spark: SparkSession, location: str) -> DataFrame:
    return estimates.impute_missing_ancestry(_w(spark, location).raw.ancestry_preds)


# Incremental refresh --------------------------------------------------------------------------------

def load_time_quantiles(events: DataFrame, probabilities: list[float]) -> list:
    """Approximate load-time quantiles of an event table (a handful of scalars)."""
    micros = F.unix_micros(F.col("etl_load_time").cast("timestamp"))
    q = events.agg(F.percentile_approx(micros, probabilities).alias("q"))
    back = q.select(F.transform("q", lambda m: F.timestamp_micros(m).cast("timestamp_ntz")).alias("t"))
    return list(back.collect()[0]["t"])


def refresh_snapshot_incremental(
    spark: SparkSession, location: str, root: str | None = None, cut=None, batch_bounds: list | None = None
) -> DataFrame:
    """Build the curated event state from rows loaded before ``cut`` and merge later rows in
    batches (by default: cut at the median load time, then three batches of similar size)."""
    w = _w(spark, location)
    root = root or scratch_path(spark, "refresh")
    if cut is None or batch_bounds is None:
        q = load_time_quantiles(w.raw.condition_occurrence, [0.5, 0.7, 0.85])
        cut = cut or q[0]
        batch_bounds = batch_bounds if batch_bounds is not None else [q[1], q[2], None]
    return refresh.refresh_incremental(
        spark, root, w.raw.condition_occurrence, w.raw.procedure_occurrence, w.raw.concept, cut, batch_bounds
    )


# Streaming ---------------------------------------------------------------------------------------------

def _feed(spark: SparkSession, location: str, table: str, max_files_per_trigger: int | None) -> DataFrame:
    return feeds.read_feed(spark, f"{location.rstrip('/')}/{table}.parquet", table, max_files_per_trigger)


def stream_curate_conditions(
    spark: SparkSession, location: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the condition feed of ``location`` into a curated table below ``root`` until the
    feed is drained, then return the table."""
    root = root or scratch_path(spark, "stream-conditions")
    raw = _w(spark, location).raw
    feeds.start_curate(
        spark, _feed(spark, location, "condition_occurrence", max_files_per_trigger), raw.concept, CONDITION, root
    ).awaitTermination()
    return feeds.curated_table(spark, root, CONDITION)


def stream_curate_procedures(
    spark: SparkSession, location: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Procedure counterpart of :func:`stream_curate_conditions`."""
    root = root or scratch_path(spark, "stream-procedures")
    raw = _w(spark, location).raw
    feeds.start_curate(
        spark, _feed(spark, location, "procedure_occurrence", max_files_per_trigger), raw.concept, PROCEDURE, root
    ).awaitTermination()
    return feeds.curated_table(spark, root, PROCEDURE)


def stream_daily_load_counts(
    spark: SparkSession, location: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows and distinct records per domain and load day, counted while both feeds stream in."""
    root = root or scratch_path(spark, "stream-daily")
    feeds.start_daily_load_counts(
        spark,
        _feed(spark, location, "condition_occurrence", max_files_per_trigger),
        _feed(spark, location, "procedure_occurrence", max_files_per_trigger),
        root,
    ).awaitTermination()
    return feeds.daily_load_counts(spark, root)


def stream_late_event_quarantine(
    spark: SparkSession,
    location: str,
    root: str | None = None,
    days: int = feeds.LATE_AFTER_DAYS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows loaded more than ``days`` after their event date, quarantined while both feeds stream in."""
    root = root or scratch_path(spark, "stream-quarantine")
    feeds.start_late_event_quarantine(
        _feed(spark, location, "condition_occurrence", max_files_per_trigger),
        _feed(spark, location, "procedure_occurrence", max_files_per_trigger),
        root,
        days,
    ).awaitTermination()
    return feeds.quarantined_rows(spark, root)


def stream_case_candidate_counts(
    spark: SparkSession, location: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per definition, eligible persons with a dated current case record, kept while both feeds
    stream in (definitions, vocabulary and persons are static)."""
    root = root or scratch_path(spark, "stream-cases")
    w = _w(spark, location)
    keys, _ = sized_lookup(feeds.case_keys(w.concept_sets, w.raw.concept))
    feeds.start_case_candidate_counts(
        spark,
        _feed(spark, location, "condition_occurrence", max_files_per_trigger),
        _feed(spark, location, "procedure_occurrence", max_files_per_trigger),
        keys,
        w.base,
        root,
    ).awaitTermination()
    return feeds.case_candidate_counts(spark, root, w.definitions)


def stream_visit_summaries(
    spark: SparkSession, location: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every visit with its number of records and its first and last day, assembled while both feeds stream in."""
    root = root or scratch_path(spark, "stream-visits")
    visits.start_visit_records(
        _feed(spark, location, "condition_occurrence", max_files_per_trigger),
        _feed(spark, location, "procedure_occurrence", max_files_per_trigger),
        root,
    ).awaitTermination()
    return visits.visit_summaries(spark, root)
