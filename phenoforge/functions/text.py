"""Scalar rules for definition cells, codes and ages, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from phenoforge.schemas import DAYS_PER_YEAR

# Unicode white space at either end of a text (Java regex with Unicode character classes, so
# tabs, no-break and ideographic spaces count).
EDGE_SPACE = r"(?U)^\s+|\s+$"
DIGITS = r"^[0-9]+$"
# A decimal number: optional sign, digits with optional fraction (or a bare fraction), optional
# exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: Column | str) -> Column:
    """Remove Unicode white space from both ends."""
    return F.regexp_replace(_c(col), EDGE_SPACE, "")


def blank_to_null(col: Column | str) -> Column:
    """Strip, then turn an empty text into null."""
    return F.nullif(strip_space(col), F.lit(""))


def split_list(col: Column | str) -> Column:
    """Split a list cell on commas, strip each token and drop empty ones; null gives []."""
    tokens = F.transform(F.split(_c(col), ","), lambda t: strip_space(t))
    return F.coalesce(F.filter(tokens, lambda t: t != F.lit("")), F.array().cast("array<string>"))


def is_digits(col: Column | str) -> Column:
    return _c(col).rlike(DIGITS)


def is_decimal_number(col: Column | str) -> Column:
    return _c(col).rlike(DECIMAL_NUMBER)


def is_concept_id(token: Column) -> Column:
    """All ASCII digits, and small enough for a 64-bit id."""
    return is_digits(token) & token.try_cast("bigint").isNotNull()


def concept_list_from_text(col: Column | str, place: Column) -> Column:
    """Typed concept-id list of a cell: null when any token is not all ASCII digits.

    Digits that no 64-bit id can hold are an error that names the ``place``: a null list would silently widen
    or empty the cohort.
    """
    tokens = split_list(col)
    too_long = F.filter(tokens, lambda t: is_digits(t) & ~is_concept_id(t))
    ids = F.transform(tokens, lambda t: t.try_cast("bigint"))
    message = F.concat(F.lit("Concept id too long in "), place, F.lit(": "), F.get(too_long, F.lit(0)))
    return F.when(~F.forall(tokens, is_digits), F.lit(None)).when(F.size(too_long) > 0, F.raise_error(message)).otherwise(ids)


def is_finite(number: Column) -> Column:
    return ~F.isnan(number) & (F.abs(number) < float("inf"))


def age_from_text(col: Column | str) -> Column:
    """Age bound of a cell: the double value of a finite decimal number, else null."""
    text = blank_to_null(col)
    age = text.try_cast("double")
    return F.when(is_decimal_number(text) & is_finite(age), age)


def ages_between(start: Column | str, end: Column | str) -> Column:
    """Fractional years between two dates: whole days divided by 365.25, not rounded."""
    return F.datediff(_c(end), _c(start)) / F.lit(DAYS_PER_YEAR)
