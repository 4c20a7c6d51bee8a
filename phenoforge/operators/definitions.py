"""Phenotype definitions: typed reading of JSON lines, and normalising and validating sheets.

A definition is one row: ``ordinal`` (its position in the source), ``phenotype_id``,
``phenotype_name``, fifteen lists (three per role) and two optional age bounds. Inside DataFrames
columns use underscores (``case_cond_icd``); dotted keys (``case.cond.icd``) appear only in files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phenoforge.functions.text import (
    age_from_text,
    blank_to_null,
    concept_list_from_text,
    is_concept_id,
    is_finite,
    split_list,
)
from phenoforge.schemas import AGE_KEYS, CONCEPT_LIST_KEYS, DEFINITION_KEYS, ICD_LIST_KEYS, LIST_KEYS

REQUIRED_KEYS = ("phenotype_id", "phenotype_name")
RESERVED_ID = "person_id"

# Column order of a typed definition table: id, name, the fifteen lists, then the two ages.
LIST_COLUMNS = tuple(k.replace(".", "_") for k in LIST_KEYS)
AGE_COLUMNS = tuple(k.replace(".", "_") for k in AGE_KEYS)
TYPED_COLUMNS = ("phenotype_id", "phenotype_name") + LIST_COLUMNS + AGE_COLUMNS


class DefinitionError(ValueError):
    """A definitions file or sheet breaks a rule; the message starts with the rule's name."""


def _col(key: str) -> str:
    return key.replace(".", "_")


# ---------------------------------------------------------------------------------------------
# JSON lines
# ---------------------------------------------------------------------------------------------

def _json_schema() -> T.StructType:
    # Everything is read as text first: numbers in text fields keep their JSON spelling, and a
    # quoted id in a concept list does not make the whole record unreadable.
    fields = [T.StructField(k, T.StringType()) for k in REQUIRED_KEYS]
    for key in LIST_KEYS:
        fields.append(T.StructField(key, T.ArrayType(T.StringType())))
    for key in AGE_KEYS:
        fields.append(T.StructField(key, T.StringType()))
    return T.StructType(fields)


def parse_definition_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(line_no, line)`` rows into typed definitions, without validating them.

    Blank lines are skipped. The result also carries ``_ok``: false for a non-blank line that is not
    exactly one JSON object, lacks an id or a name, or gives a list or an age as something else. An age must be finite:
    every person is younger than a NaN.
    """
    nonblank = lines.where(blank_to_null(F.col("line")).isNotNull())
    parsed = nonblank.select(
        F.col("line_no").cast("bigint").alias("ordinal"),
        F.from_json(F.col("line"), _json_schema(), {"mode": "PERMISSIVE"}).alias("j"),
        F.try_parse_json("line").alias("given"),
        # Within brackets, anything after the object makes the line invalid or a longer array.
        (F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))) == 1).alias("single"),
    )
    cols: list[Column] = [
        F.col("ordinal"),
        _plain_text("phenotype_id").alias("phenotype_id"),
        _plain_text("phenotype_name").alias("phenotype_name"),
    ]
    sound = F.coalesce("single", F.lit(False))
    for key in LIST_KEYS:
        raw = F.coalesce(F.col("j").getField(key), F.array().cast("array<string>"))
        values = raw if key in ICD_LIST_KEYS else F.transform(raw, lambda t: t.try_cast("bigint"))
        cols.append(values.alias(_col(key)))
        sound &= _absent(key) | (_kind(key).startswith("ARRAY") & F.forall(values, lambda t: t.isNotNull()))
    for key in AGE_KEYS:
        age = F.col("j").getField(key).try_cast("double")
        cols.append(age.alias(_col(key)))
        sound &= (_absent(key) & age.isNull()) | is_finite(age)
    out = parsed.select(*cols, sound.alias("_sound"))
    named = F.col("phenotype_id").isNotNull() & F.col("phenotype_name").isNotNull()
    return out.withColumn("_ok", named & F.coalesce("_sound", F.lit(False))).drop("_sound")


def _kind(key: str) -> Column:
    """The JSON type of a key's value, as Spark names it; null for an absent key."""
    return F.schema_of_variant(F.try_variant_get("given", f"$['{key}']", "variant"))


def _absent(key: str) -> Column:
    return F.coalesce(_kind(key), F.lit("VOID")) == "VOID"


def _plain_text(key: str) -> Column:
    """A text field: strings as given, numbers in plain decimal without an exponent."""
    text = F.col("j").getField(key)
    plain = F.regexp_replace(text.try_cast("decimal(38,12)").cast("string"), r"\.?0+$", "")
    return F.when((_kind(key) == "DOUBLE") & plain.isNotNull(), plain).otherwise(text)


def definition_problems(parsed: DataFrame) -> DataFrame:
    """Every reason the parsed file must be rejected, as ``(ordinal, problem)`` rows."""
    bad_lines = parsed.where(~F.col("_ok")).select(
        "ordinal", F.concat(F.lit("Invalid definition line "), F.col("ordinal").cast("string")).alias("problem")
    )
    ok = parsed.where("_ok")
    reserved = ok.where(F.lower("phenotype_id") == RESERVED_ID).select(
        "ordinal", F.concat(F.lit("Reserved phenotype_id: "), F.col("phenotype_id")).alias("problem")
    )
    dup_keys = ok.groupBy(F.lower("phenotype_id").alias("k")).agg(
        F.min("ordinal").alias("ordinal"), F.count(F.lit(1)).alias("n")
    ).where("n > 1")
    dups = dup_keys.select(
        "ordinal", F.concat(F.lit("Repeated phenotype_id: "), F.col("k")).alias("problem")
    )
    return bad_lines.unionByName(reserved).unionByName(dups)


def read_definitions(lines: DataFrame, validate: bool = True) -> DataFrame:
    """Typed definitions in file order from ``(line_no, line)`` rows of a JSON-lines file.

    Absent or null lists become ``[]`` and absent or null ages null; unknown keys are ignored and
    procedure-only definitions are accepted. With ``validate`` (the default) the whole read fails
    with :class:`DefinitionError` on a bad line, a repeated id (ignoring case), the reserved id
    ``person_id``, or a file without definitions, before any row is returned.
    """
    parsed = parse_definition_lines(lines)
    if validate:
        problems = definition_problems(parsed).orderBy("ordinal").limit(1).collect()
        if problems:
            raise DefinitionError(problems[0]["problem"])
        if parsed.where("_ok").limit(1).count() == 0:
            raise DefinitionError("No definitions in the file")
    return parsed.where("_ok").select("ordinal", *TYPED_COLUMNS)


def read_definitions_file(spark, path: str, validate: bool = True) -> DataFrame:
    """Read a JSON-lines definitions file from storage, keeping the line numbers.

    Each file is read whole by one task (definition files are small reference data) and split
    into numbered lines, so the file order survives.
    """
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )
    return read_definitions(lines, validate)


# ---------------------------------------------------------------------------------------------
# Sheets of text cells
# ---------------------------------------------------------------------------------------------

def check_sheet_header(columns: list[str]) -> None:
    """Header rules of a sheet whose columns use dotted or underscore keys."""
    keys = {c.replace("_", ".") if c not in REQUIRED_KEYS else c for c in columns}
    missing = [k for k in REQUIRED_KEYS if k not in keys]
    if missing:
        raise DefinitionError(f"Missing required columns: {', '.join(missing)}")
    allowed = set(DEFINITION_KEYS)
    extra = [c for c in columns if (c if c in REQUIRED_KEYS else c.replace("_", ".")) not in allowed]
    if extra:
        raise DefinitionError(f"Unknown columns: {', '.join(extra)}")


def _sheet_cells(sheet: DataFrame) -> DataFrame:
    """Sheet columns under their underscore names, with absent optional ones as null cells (blank)."""
    sheet = sheet.withColumnsRenamed({k: _col(k) for k in DEFINITION_KEYS})
    present = set(sheet.columns)
    missing = [_col(k) for k in DEFINITION_KEYS if _col(k) not in present]
    for c in missing:
        sheet = sheet.withColumn(c, F.lit(None).cast("string"))
    return sheet


def kept_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Rows that hold a definition: id or name non-blank after trimming."""
    sheet = _sheet_cells(sheet)
    return sheet.where(blank_to_null("phenotype_id").isNotNull() | blank_to_null("phenotype_name").isNotNull())


def normalize_definitions(sheet: DataFrame) -> DataFrame:
    """Typed definitions from sheet cells: trimmed text, typed id lists, numeric ages.

    Keeps ``sheet_name`` and ``row_number`` and does not judge validity: a concept list with a bad
    token is null, a bad age is null. A concept id too long for 64 bits is an error.
    """
    rows = kept_sheet_rows(sheet)
    place = F.format_string("sheet %s, row %s", "sheet_name", F.col("row_number").cast("string"))
    cols: list[Column] = [
        F.col("sheet_name"),
        F.col("row_number"),
        blank_to_null("phenotype_id").alias("phenotype_id"),
        blank_to_null("phenotype_name").alias("phenotype_name"),
    ]
    for key in LIST_KEYS:
        c = _col(key)
        if key in ICD_LIST_KEYS:
            cols.append(split_list(c).alias(c))
        else:
            cols.append(concept_list_from_text(c, place).alias(c))
    for key in AGE_KEYS:
        cols.append(age_from_text(_col(key)).alias(_col(key)))
    return rows.select(*cols)


def validate_definitions(sheet: DataFrame) -> DataFrame:
    """Every rule violation of the kept sheet rows, numbered in strict-check order per row.

    Cell checks run first in sheet column order (bad concept token, bad age), then the row checks
    (missing id, missing name, neither case condition list). ``column_name`` is the dotted key.
    """
    rows = kept_sheet_rows(sheet)
    checks: list[Column] = []
    for key in DEFINITION_KEYS:
        c = _col(key)
        if key in CONCEPT_LIST_KEYS:
            bad = F.exists(split_list(c), lambda t: ~is_concept_id(t))
            checks.append(F.when(bad, F.struct(F.lit("Invalid concept id").alias("message"), F.lit(key).alias("column_name"))))
        elif key in AGE_KEYS:
            text = blank_to_null(c)
            bad = text.isNotNull() & age_from_text(c).isNull()
            checks.append(F.when(bad, F.struct(F.lit("Invalid age value").alias("message"), F.lit(key).alias("column_name"))))
    checks.append(
        F.when(
            blank_to_null("phenotype_id").isNull(),
            F.struct(F.lit("Missing phenotype_id").alias("message"), F.lit("phenotype_id").alias("column_name")),
        )
    )
    checks.append(
        F.when(
            blank_to_null("phenotype_name").isNull(),
            F.struct(F.lit("Missing phenotype_name").alias("message"), F.lit("phenotype_name").alias("column_name")),
        )
    )
    no_case = (F.size(split_list("case_cond")) == 0) & (F.size(split_list("case_cond_icd")) == 0)
    checks.append(
        F.when(
            no_case,
            F.struct(F.lit("Missing case.cond or case.cond.icd").alias("message"), F.lit("case.cond").alias("column_name")),
        )
    )
    faults = rows.select("sheet_name", "row_number", F.array_compact(F.array(*checks)).alias("f"))
    return faults.select(
        "sheet_name", "row_number", F.posexplode("f").alias("pos", "fault")
    ).select(
        "sheet_name",
        "row_number",
        (F.col("pos") + 1).cast("int").alias("check_no"),
        F.col("fault.message").alias("message"),
        F.col("fault.column_name").alias("column_name"),
    )


def sheet_report(sheet: DataFrame) -> DataFrame:
    """Per sheet: pass/fail, its number of kept rows when it passes, and its first fault."""
    faults = validate_definitions(sheet)
    first = faults.groupBy("sheet_name").agg(
        F.min(F.struct("row_number", "check_no", "message")).alias("first")
    )
    kept = kept_sheet_rows(sheet).groupBy("sheet_name").agg(F.count(F.lit(1)).cast("int").alias("n_kept"))
    sheets = sheet.select("sheet_name").distinct()
    joined = sheets.join(kept, "sheet_name", "left").join(first, "sheet_name", "left")
    ok = F.col("first").isNull()
    return joined.select(
        "sheet_name",
        ok.alias("ok"),
        F.when(ok, F.coalesce(F.col("n_kept"), F.lit(0))).cast("int").alias("n_definitions"),
        F.col("first.message").alias("error"),
        F.col("first.row_number").cast("int").alias("error_row"),
    )
