"""Column expressions shared by the operators (all JVM-side built-ins, no Python UDFs)."""

from phenoforge.functions.text import (
    age_from_text,
    ages_between,
    blank_to_null,
    concept_list_from_text,
    is_decimal_number,
    is_digits,
    split_list,
    strip_space,
)

__all__ = [
    "age_from_text",
    "ages_between",
    "blank_to_null",
    "concept_list_from_text",
    "is_decimal_number",
    "is_digits",
    "split_list",
    "strip_space",
]
