"""Declared schemas and fixed vocabulary of the phenotyping workload."""

from __future__ import annotations

from pyspark.sql import types as T

CONDITION = "Condition"
PROCEDURE = "Procedure"
DOMAINS = (CONDITION, PROCEDURE)

# Definition roles, in the order they appear in a definition record.
ROLES = ("universe", "universe.excl", "case", "case.excl", "ctrl.excl")

# ICD vocabularies whose codes are resolved through 'Maps to' links.
ICD_VOCABULARIES = ("ICD9CM", "ICD10CM")

# Sex-at-birth values that make a person eligible (compared exactly).
ELIGIBLE_SEXES = ("Male", "Female")

# Ancestry tokens that mean "no label" (compared exactly, after nothing else is done).
MISSING_ANCESTRY_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")

# Counts below this value are masked in exported reports.
MASK_BELOW = 20
MASK_TEXT = "<20"

DAYS_PER_YEAR = 365.25


def _role_column(role: str) -> str:
    return role.replace(".", "_")


# The 19 definition keys in serialised order: id, name, then three lists per role, with the two
# age bounds just before the control-exclusion lists.
DEFINITION_KEYS = (
    "phenotype_id",
    "phenotype_name",
    "universe.cond",
    "universe.cond.icd",
    "universe.proc",
    "universe.excl.cond",
    "universe.excl.cond.icd",
    "universe.excl.proc",
    "case.cond",
    "case.cond.icd",
    "case.proc",
    "case.excl.cond",
    "case.excl.cond.icd",
    "case.excl.proc",
    "case.min.age",
    "case.max.age",
    "ctrl.excl.cond",
    "ctrl.excl.cond.icd",
    "ctrl.excl.proc",
)

# Underscore column names used inside DataFrames; dotted keys are used only in files.
DEFINITION_COLUMNS = tuple(k.replace(".", "_") for k in DEFINITION_KEYS)
LIST_KEYS = tuple(k for k in DEFINITION_KEYS if k.endswith((".cond", ".icd", ".proc")))
CONCEPT_LIST_KEYS = tuple(k for k in LIST_KEYS if not k.endswith(".icd"))
ICD_LIST_KEYS = tuple(k for k in LIST_KEYS if k.endswith(".icd"))
AGE_KEYS = ("case.min.age", "case.max.age")


def list_column(role: str, kind: str) -> str:
    """Column holding a role's list: kind is 'cond', 'cond_icd' or 'proc'."""
    return f"{_role_column(role)}_{kind}"


def definition_struct_fields() -> list[T.StructField]:
    fields = [
        T.StructField("phenotype_id", T.StringType()),
        T.StructField("phenotype_name", T.StringType()),
    ]
    for key in DEFINITION_KEYS[2:]:
        col = key.replace(".", "_")
        if key in AGE_KEYS:
            fields.append(T.StructField(col, T.DoubleType()))
        elif key.endswith(".icd"):
            fields.append(T.StructField(col, T.ArrayType(T.StringType())))
        else:
            fields.append(T.StructField(col, T.ArrayType(T.LongType())))
    return fields


RAW_SCHEMAS: dict[str, T.StructType] = {
    "condition_occurrence": T.StructType(
        [
            T.StructField("condition_occurrence_id", T.LongType()),
            T.StructField("person_id", T.LongType()),
            T.StructField("condition_concept_id", T.LongType()),
            T.StructField("condition_start_date", T.DateType()),
            T.StructField("condition_start_datetime", T.TimestampNTZType()),
            T.StructField("condition_end_date", T.DateType()),
            T.StructField("condition_type_concept_id", T.LongType()),
            T.StructField("visit_occurrence_id", T.LongType()),
            T.StructField("condition_source_value", T.StringType()),
            T.StructField("condition_source_concept_id", T.LongType()),
            T.StructField("etl_load_time", T.TimestampNTZType()),
        ]
    ),
    "procedure_occurrence": T.StructType(
        [
            T.StructField("procedure_occurrence_id", T.LongType()),
            T.StructField("person_id", T.LongType()),
            T.StructField("procedure_concept_id", T.LongType()),
            T.StructField("procedure_date", T.DateType()),
            T.StructField("procedure_datetime", T.TimestampNTZType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("procedure_type_concept_id", T.LongType()),
            T.StructField("visit_occurrence_id", T.LongType()),
            T.StructField("procedure_source_value", T.StringType()),
            T.StructField("procedure_source_concept_id", T.LongType()),
            T.StructField("etl_load_time", T.TimestampNTZType()),
        ]
    ),
    "cb_search_person": T.StructType(
        [
            T.StructField("person_id", T.LongType()),
            T.StructField("has_whole_genome_variant", T.IntegerType()),
            T.StructField("has_ehr_data", T.IntegerType()),
            T.StructField("has_array_data", T.IntegerType()),
            T.StructField("dob", T.DateType()),
            T.StructField("age_at_consent", T.IntegerType()),
            T.StructField("sex_at_birth", T.StringType()),
            T.StructField("gender", T.StringType()),
            T.StructField("race", T.StringType()),
        ]
    ),
    "ancestry_preds": T.StructType(
        [
            T.StructField("research_id", T.LongType()),
            T.StructField("ancestry_pred", T.StringType()),
            T.StructField("ancestry_pred_other", T.StringType()),
            T.StructField("pca_features", T.ArrayType(T.DoubleType())),
        ]
    ),
    "concept": T.StructType(
        [
            T.StructField("concept_id", T.LongType()),
            T.StructField("concept_name", T.StringType()),
            T.StructField("domain_id", T.StringType()),
            T.StructField("vocabulary_id", T.StringType()),
            T.StructField("concept_class_id", T.StringType()),
            T.StructField("standard_concept", T.StringType()),
            T.StructField("concept_code", T.StringType()),
            T.StructField("valid_start_date", T.DateType()),
            T.StructField("valid_end_date", T.DateType()),
            T.StructField("invalid_reason", T.StringType()),
        ]
    ),
    "concept_ancestor": T.StructType(
        [
            T.StructField("ancestor_concept_id", T.LongType()),
            T.StructField("descendant_concept_id", T.LongType()),
            T.StructField("min_levels_of_separation", T.IntegerType()),
            T.StructField("max_levels_of_separation", T.IntegerType()),
        ]
    ),
    "concept_relationship": T.StructType(
        [
            T.StructField("concept_id_1", T.LongType()),
            T.StructField("concept_id_2", T.LongType()),
            T.StructField("relationship_id", T.StringType()),
            T.StructField("valid_start_date", T.DateType()),
            T.StructField("valid_end_date", T.DateType()),
            T.StructField("invalid_reason", T.StringType()),
        ]
    ),
    "phenotype_sheet": T.StructType(
        [
            T.StructField("sheet_name", T.StringType()),
            T.StructField("row_number", T.IntegerType()),
        ]
        + [T.StructField(c, T.StringType()) for c in DEFINITION_COLUMNS]
    ),
    "phenotype_jsonl": T.StructType(
        [
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
}

# Per event table: its domain and the names of its id, concept, date and source columns.
EVENT_TABLES = {
    CONDITION: {
        "table": "condition_occurrence",
        "id": "condition_occurrence_id",
        "concept": "condition_concept_id",
        "date": "condition_start_date",
    },
    PROCEDURE: {
        "table": "procedure_occurrence",
        "id": "procedure_occurrence_id",
        "concept": "procedure_concept_id",
        "date": "procedure_date",
    },
}
